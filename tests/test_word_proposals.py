import random
from collections import Counter, defaultdict

import pytest

from hantally.operators import blocks
from hantally.operators.grams import measure_and_sample, find_word_candidates
from tests.compare import assert_same_rows, collect_rows
from tests.frames import make_lines_df, get_shuffle_keys, make_words_df


def test_candidates_match_brute_force_without_shuffling_by_neighbour(spark):
    rng = random.Random(0)
    han_runs = [
        "".join(rng.choices("甲乙丙丁", [8, 4, 2, 1], k=rng.randrange(12)))
        for _ in range(400)
    ]
    counts = Counter()
    left_neighbours = defaultdict(set)
    right_neighbours = defaultdict(set)
    for run in han_runs:
        for start in range(len(run)):
            for end in range(start + 1, min(start + 4, len(run)) + 1):
                counts[run[start:end]] += 1
                left_neighbours[run[start:end]].add(run[:start][-1:])
                right_neighbours[run[start:end]].add(run[end : end + 1])
    expected = []
    for ngram, cnt in counts.items():
        if (
            len(ngram) > 1
            and cnt >= 5
            and ngram != "甲甲"
            and min(len(left_neighbours[ngram]), len(right_neighbours[ngram])) >= 3
        ):
            max_split_product = max(
                counts[ngram[:split_pos]] * counts[ngram[split_pos:]]
                for split_pos in range(1, len(ngram))
            )
            if (cohesion := cnt * sum(map(len, han_runs)) / max_split_product) >= 1:
                expected.append(
                    (
                        ngram,
                        cnt,
                        cohesion,
                        len(left_neighbours[ngram]),
                        len(right_neighbours[ngram]),
                    )
                )
    lines_df = make_lines_df(spark, [None, "，".join(han_runs[:100]), *han_runs[100:]])
    candidates_df = find_word_candidates(
        lines_df, make_words_df(spark, ["甲甲"]), min_cohesion=1
    )
    assert not any("neighbour" in keys for keys in get_shuffle_keys(candidates_df))
    assert {len(row[0]) for row in expected} == {2, 3, 4}
    assert_same_rows(collect_rows(candidates_df), expected)


def test_all_ngram_lengths_and_character_total_are_counted_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    lines_df = make_lines_df(spark, ["子甲乙丑", "寅甲乙卯", "甲乙"] * 2)
    candidates_df = find_word_candidates(
        lines_df.mapInArrow(count_rows_read, lines_df.schema),
        make_words_df(spark, []),
        min_cohesion=1,
    )
    assert_same_rows(collect_rows(candidates_df), [("甲乙", 6, 20 / 6, 3, 3)])
    # Three passes over the input: one to measure and sample it, one to count n-grams, and one to find neighbours.
    assert rows_read.value == 3 * 6


def test_samples_duplicate_lines_independently_and_measures_total_bytes(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "KEYS_PER_BUCKET", 2000)
    sample = collect_rows(
        measure_and_sample(make_lines_df(spark, ["甲乙", "", None] * 1000))
    )
    assert sum(n_bytes or 0 for _, n_bytes in sample) == 6000
    assert 50 < sample.count(("甲乙", 6)) < 150


@pytest.mark.parametrize("keys_per_bucket", [10**6, 2])
def test_rare_characters_and_duplicate_rows_count_towards_cohesion(
    spark, monkeypatch, keys_per_bucket
):
    monkeypatch.setattr(blocks, "KEYS_PER_BUCKET", keys_per_bucket)
    lines_df = make_lines_df(spark, ["子甲乙丑", "寅甲乙卯", "a甲乙𠀀", "鿿", "", None])
    candidates_df = find_word_candidates(
        lines_df.union(lines_df), make_words_df(spark, [None, ""]), min_cohesion=1
    )
    assert_same_rows(collect_rows(candidates_df), [("甲乙", 6, 22 / 6, 3, 3)])


@pytest.mark.parametrize("texts", [[], [None, "", "latin"]])
def test_text_without_han_characters_yields_no_candidates(spark, texts):
    assert (
        collect_rows(
            find_word_candidates(make_lines_df(spark, texts), make_words_df(spark, []))
        )
        == []
    )
