import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from hantally import (
    invert,
    merge_counts,
    sort_counts,
    summarize,
    top_n,
    with_length,
    word_frequencies,
)
from hantally.functions import arrays
from hantally.functions.numbers import fraction_sort_key
from hantally.operators.joins import LookupTable, with_group_totals
from hantally.operators.ranking import count_order, top_n_per_group, with_running_totals
from tests import naive
from tests.awkward import EDGE_CASE_TEXTS
from tests.compare import collect_rows
from tests.frames import make_counts_df, make_df, make_lines_df, get_physical_plan

GROUPED_COUNTS_SCHEMA = "source string, word string, cnt bigint"


@pytest.fixture(scope="module")
def skewed():
    """Return (source, word, cnt) rows with many tied counts, skewed toward one source."""
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["a", "z", None]
    return [
        (rng.choice(sources), f"w{number}", rng.choice([1, 1, 1, 2, 9]))
        for number in range(3000)
    ]


def test_ties_are_broken_by_code_point_in_both_sort_directions(spark):
    counts = make_counts_df(spark, {"𠮟": 1, "ｚ": 1, "b": 2, "a": 2, "公": 3})
    assert [word for word, _ in collect_rows(sort_counts(counts))] == [
        "公",
        "a",
        "b",
        "ｚ",
        "𠮟",
    ]
    assert [word for word, _ in collect_rows(sort_counts(counts, ascending=True))] == [
        "ｚ",
        "𠮟",
        "a",
        "b",
        "公",
    ]
    assert collect_rows(invert(top_n(counts, 2))) == [(3, "公"), (2, "a")]


@pytest.mark.parametrize("limit", [0, 7, 1500, 10_000])
def test_top_n_is_prefix_of_full_ranking(spark, as_if_large, skewed, limit):
    counts = {word: cnt for _, word, cnt in skewed}
    expected = [(*row, rank) for rank, row in enumerate(naive.ranked(counts), start=1)]
    assert (
        collect_rows(top_n(make_counts_df(spark, counts), limit).orderBy("rank_no"))
        == expected[: limit or None]
    )


def test_negative_length_and_limit_are_rejected(spark):
    counts = make_counts_df(spark, {})
    with pytest.raises(ValueError, match="limit"):
        top_n(counts, -1)
    with pytest.raises(ValueError, match="length"):
        with_length(counts, -1)


def test_filtering_and_merging_commute_with_counting(spark):
    lines = make_lines_df(spark, EDGE_CASE_TEXTS)
    partial_counts = [
        word_frequencies(lines.where(f"line_id % 3 = {part}")) for part in range(3)
    ]
    expected = {
        word: cnt
        for word, cnt in naive.ReferenceTokenizer().count(EDGE_CASE_TEXTS).items()
        if len(word) == 3
    }
    assert dict(collect_rows(with_length(merge_counts(*partial_counts), 3))) == expected
    assert dict(collect_rows(word_frequencies(lines, length=3))) == expected


def test_empty_input_has_zero_totals(spark):
    assert collect_rows(summarize(word_frequencies(make_lines_df(spark, [])))) == [
        (0, 0)
    ]


def test_running_totals_span_partitions_for_skewed_group(spark, as_if_large, skewed):
    df = make_df(spark, skewed, GROUPED_COUNTS_SCHEMA)
    result = with_running_totals(
        df, count_order(), ["source"], place=F.lit(1), total=F.col("cnt")
    )
    ranks, totals, expected = Counter(), Counter(), []
    for source, word, cnt in sorted(skewed, key=lambda row: (-row[2], row[1])):
        ranks[source] += 1
        totals[source] += cnt
        expected.append((source, word, cnt, ranks[source], totals[source]))
    assert Counter(collect_rows(result)) == Counter(expected)
    assert (
        result.where("source = 'hot' AND place > 0")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_top_n_per_group_applies_small_limit_before_shuffle(spark, skewed):
    result = top_n_per_group(
        make_df(spark, skewed, GROUPED_COUNTS_SCHEMA), count_order(), 5, ["source"]
    )
    assert "row_number(), 5, Partial" in get_physical_plan(result)


def test_group_totals_include_null_group(spark, as_if_large, skewed):
    df = make_df(spark, skewed, GROUPED_COUNTS_SCHEMA)
    result = with_group_totals(
        df.where("cnt = 9"), ["source"], over=df, total=F.col("cnt")
    )
    totals = Counter()
    for source, _, cnt in skewed:
        totals[source] += cnt
    assert Counter(collect_rows(result)) == Counter(
        (*row, totals[row[0]]) for row in skewed if row[2] == 9
    )


@pytest.mark.parametrize(("limit", "is_broadcast"), [("1000", True), ("100", False)])
def test_lookup_table_is_broadcast_only_within_limit(
    spark, configure, skewed, limit, is_broadcast
):
    configure({"spark.hantally.broadcastLimit": limit})
    names = {"hot": "x" * 200, "a": None}
    lookup = LookupTable.measure(
        make_df(spark, list(names.items()), "source string, name string")
    )
    joined = lookup.join(
        make_df(spark, skewed, GROUPED_COUNTS_SCHEMA).repartition(5), ["source"], "left"
    )
    assert ("BroadcastHashJoin" in get_physical_plan(joined)) == is_broadcast
    assert Counter(collect_rows(joined)) == Counter(
        (*row, names.get(row[0])) for row in skewed
    )


@pytest.mark.parametrize("size", [0, 1, 32, 33, 64, 100_000])
def test_accumulate(spark, size):
    values = [number % 7 for number in range(size)]
    totals = make_df(spark, [(values,)], "numbers array<int>").selectExpr(
        arrays.accumulate("numbers", "{} + {}".format)
    )
    assert collect_rows(totals) == [(list(accumulate(values)),)]


def test_fractions_sort_exactly_beyond_double_precision(spark):
    fractions = [(10**17 + offset + 1, 10**17 + offset) for offset in (3, 1, 2)] + [
        (7, 2),
        (0, 5),
        (2**62, 1),
    ]
    sorted_df = make_df(spark, fractions, "a bigint, b bigint").orderBy(
        fraction_sort_key(F.col("a"), F.col("b"))
    )
    assert collect_rows(sorted_df) == sorted(
        fractions, key=lambda pair: Fraction(*pair)
    )
