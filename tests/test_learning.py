"""Test the ML models on a small synthetic corpus with three topics, each with its own vocabulary."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime
from itertools import accumulate, product

import numpy as np
import pyarrow.parquet as pq
import pytest

from hantally import Dictionary, plans
from hantally.learning.reestimation import expected_counts
from hantally.learning.themes import TopicModel
from hantally.learning.vectors import train_word_vectors, find_nearest_neighbours
from hantally.sources.storage import checkpoint
from tests import awkward, naive
from tests.compare import assert_same_rows, collect_rows
from tests.frames import make_df, make_lines_df, make_words_df

NOW = datetime(2024, 1, 1)
TOPICS = ("markets", "Markets", "sport")


def generate_synthetic_corpus():
    rng = random.Random(3)
    words = sorted(
        {
            "".join(chr(0x7000 + rng.randrange(60)) for _ in range(rng.randint(2, 4)))
            for _ in range(90)
        }
    )
    topic_by_word = {word: rng.choice(TOPICS) for word in words}
    lines, labels = [], []
    for line_id in range(900):
        topic = rng.choice(TOPICS)
        tokens = rng.choices(
            words, [12 if topic_by_word[word] == topic else 1 for word in words], k=8
        )
        tokens.insert(rng.randrange(8), rng.choice(["，", "3.75", "İPO", "📈"]))
        lines.append((line_id, None, NOW, NOW, "".join(tokens)))
        labels.append((line_id, topic, list(accumulate(map(len, tokens)))))
    lines += [
        (1000 + i, None, NOW, NOW, text)
        for i, text in enumerate(awkward.EDGE_CASE_TEXTS)
    ]
    return (
        topic_by_word,
        lines + lines[:20],
        [*labels, (1000, "sport", None), (1001, None, []), (5000, "sport", [1])],
    )


TOPIC_OF, LINES, LABELS = generate_synthetic_corpus()
TEXT_BY_LINE_ID = {line[0]: line[-1] for line in LINES}


def write_input_folder(tmp_path_factory, labels):
    text_by_path = defaultdict(str)
    for line_id, topic, _ in LABELS[:900]:
        text_by_path[f"{topic}/{line_id % 20}"] += TEXT_BY_LINE_ID[line_id] + "\n"
    files = [(path, NOW, text.encode()) for path, text in text_by_path.items()] + [
        ("unreadable", NOW, None)
    ]
    lexicon = [(word,) for word in TOPIC_OF]
    tables = {
        "corpus_lines": LINES,
        "line_labels": labels,
        "lexicon": lexicon,
        "text_files": files,
    }
    return awkward.write_data_folder(tmp_path_factory.mktemp("language"), tables)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_input_folder(tmp_path_factory, LABELS)


@pytest.fixture(scope="module")
def misleading_folder(tmp_path_factory):
    """Same input as `folder`, but with incorrect labels on the held-out lines to detect label leakage."""
    wrong_labels = [
        (line_id, topic and "wrong", ends and [1])
        for line_id, topic, ends in LABELS
        if line_id % 5 == 0
    ]
    return write_input_folder(
        tmp_path_factory, wrong_labels + [label for label in LABELS if label[0] % 5]
    )


def test_word_boundaries(spark, folder, misleading_folder, tmp_path):
    rows = collect_rows(plans.learned_word_boundaries(spark, folder, f"{tmp_path}/out"))
    assert sorted(line_id for line_id, _, _ in rows) == sorted(
        line_id for line_id, text in TEXT_BY_LINE_ID.items() if text
    )
    predicted, expected = set(), set()
    for line_id, held_out, ends in rows:
        assert (
            ends == sorted(set(ends))
            and ends[0] > 0
            and ends[-1] == len(TEXT_BY_LINE_ID[line_id])
        )
        assert held_out == (line_id < 900 and line_id % 5 == 0)
        if held_out:
            predicted |= {(line_id, end) for end in ends[:-1]}
            expected |= {(line_id, end) for end in LABELS[line_id][2][:-1]}
    f1 = 2 * len(predicted & expected) / (len(predicted) + len(expected))
    assert f1 > 0.97
    assert pq.read_table(f"{tmp_path}/out/scores")["f1"].to_pylist() == [
        pytest.approx(f1)
    ]
    assert_same_rows(
        collect_rows(plans.learned_word_boundaries(spark, misleading_folder)), rows
    )


def test_line_topics(spark, folder, misleading_folder, tmp_path):
    rows = collect_rows(plans.line_topic_classifier(spark, folder, f"{tmp_path}/out"))
    tokenizer = naive.ReferenceTokenizer(TOPIC_OF)
    true_topics = {line_id: topic for line_id, topic, _ in LABELS}
    assert sorted(line_id for line_id, _, _ in rows) == sorted(TEXT_BY_LINE_ID)
    assert all(
        topic in (TOPICS if tokenizer.tokens(TEXT_BY_LINE_ID[line_id]) else [None])
        for line_id, _, topic in rows
    )
    accuracy = np.mean(
        [topic == true_topics[line_id] for line_id, held_out, topic in rows if held_out]
    )
    assert accuracy > 0.9
    assert pq.read_table(f"{tmp_path}/out/scores")["accuracy"].to_pylist() == [
        pytest.approx(accuracy)
    ]
    assert_same_rows(
        collect_rows(plans.line_topic_classifier(spark, misleading_folder)), rows
    )


def test_assigns_no_topic_without_training_data(spark, awkward_dir):
    assert {
        row[1:] for row in collect_rows(plans.line_topic_classifier(spark, awkward_dir))
    } == {(False, None)}


def test_reestimation_matches_brute_force_segmentation(spark):
    lexicon = ["甲乙", "乙丙", "甲乙丙", "丙丙", "甲乙"]
    han_runs = ["甲乙丙丙丙", "乙丙丁甲乙", "甲乙", "甲乙", "丁"]

    def enumerate_segmentations(run):
        prefixes = [
            run[:size]
            for size in range(1, len(run) + 1)
            if size == 1 or run[:size] in lexicon
        ]
        return (
            [
                [prefix, *rest]
                for prefix in prefixes
                for rest in enumerate_segmentations(run[len(prefix) :])
            ]
            if run
            else [[]]
        )

    vocabulary = {
        token
        for run in han_runs
        for segmentation in enumerate_segmentations(run)
        for token in segmentation
    }
    counts = Counter(
        token
        for token in vocabulary
        for run in han_runs
        for i in range(len(run))
        if run.startswith(token, i)
    )
    for _ in range(2):
        probabilities = {token: cnt / counts.total() for token, cnt in counts.items()}
        counts = Counter()
        for run in han_runs:
            weights = [
                math.prod(map(probabilities.get, segmentation))
                for segmentation in enumerate_segmentations(run)
            ]
            for segmentation, weight in zip(enumerate_segmentations(run), weights):
                for token in segmentation:
                    counts[token] += weight / sum(weights)
    lines_df = make_lines_df(
        spark, ["，".join(han_runs[:3]), None, "a".join(han_runs[3:]), "、"]
    )
    result_df = expected_counts(
        lines_df, make_words_df(spark, [*lexicon, None, "a丁"]), iterations=2
    )
    assert_same_rows(collect_rows(result_df), list(counts.items()))


def test_topic_model_separates_file_topics(spark, folder, tmp_path):
    mixtures = defaultdict(list)
    for path, topic, weight, top_words in collect_rows(
        plans.file_topics(spark, folder, f"{tmp_path}/model")
    ):
        mixtures[path].append((weight, topic, top_words))
    assert len(mixtures) == 60
    for path, mixture in mixtures.items():
        assert sum(weight for weight, _, _ in mixture) == pytest.approx(1)
        _, _, top_words = max(mixture)
        assert (
            Counter(map(TOPIC_OF.get, top_words)).most_common(1)[0][0]
            == path.split("/")[0]
        )
    reloaded_model = TopicModel.load(spark, f"{tmp_path}/model")
    assert sorted(collect_rows(reloaded_model.top_words())) == sorted(
        row[1:] for row in mixtures["sport/0"]
    )


def test_topic_model_uses_all_files_and_words_in_large_corpus(spark):
    rows = [
        (f"file{n}", f"word{(n + offset) % 700}", 1)
        for n in range(5000)
        for offset in range(3)
    ]
    counts_df = checkpoint(
        make_df(
            spark,
            [*rows, ("stray", "unique", 1)],
            "file_path string, word string, cnt bigint",
        )
    )
    model = TopicModel.fit(counts_df, n_terms=256, iterations=2)
    assert (
        model.lda.getSubsamplingRate(),
        model.lda.vocabSize(),
        model.vocabulary.table.count(),
    ) == (1, 256, 700)
    totals = dict(
        collect_rows(model.mixtures(counts_df).groupBy("file_path").sum("weight"))
    )
    assert "stray" in totals and list(totals.values()) == pytest.approx([1] * 5001)


def test_similar_words_share_a_topic(spark, folder):
    rows = collect_rows(plans.similar_words(spark, folder))
    topic_matches = [
        TOPIC_OF.get(neighbour) == TOPIC_OF[word]
        for word, _, neighbour, _ in rows
        if word in TOPIC_OF
    ]
    assert len(topic_matches) == 10 * len(TOPIC_OF) and np.mean(topic_matches) > 0.9


def test_finds_neighbours_for_frequent_word_with_only_rare_context_words(spark):
    rare_words = ["".join(letters) for letters in product("abcdefghijk", repeat=3)]
    background_texts = [
        " ".join(rare_words[i : i + 4]) for i in range(100, 1300) for _ in range(2)
    ]
    texts = background_texts + [
        f"{word} {context_word}"
        for word in ("loner", "hermit")
        for context_word in rare_words[:30]
    ]
    neighbours_df = find_nearest_neighbours(
        checkpoint(train_word_vectors(make_lines_df(spark, texts), Dictionary()))
    )
    neighbours = dict(
        collect_rows(
            neighbours_df.where("word = 'loner'").select("rank_no", "neighbour")
        )
    )
    assert len(neighbours) == 10 and neighbours[1] == "hermit"


def compute_nearest_neighbours(spark, vectors, n_frequent, **options):
    rows = [
        (f"w{n:04}", 100 if n < n_frequent else 1, vector.tolist())
        for n, vector in enumerate(vectors)
    ]
    return collect_rows(
        find_nearest_neighbours(
            make_df(spark, rows, "word string, cnt bigint, vector array<double>"),
            **options,
        )
    )


def brute_force_neighbours(vectors, n_frequent, limit):
    for n, cosines in enumerate(vectors[:n_frequent] @ vectors.T):
        nearest = [m for m in np.argsort(-cosines)[: limit + 1] if m != n]
        yield from (
            (f"w{n:04}", rank, f"w{m:04}", round(cosines[m], 9))
            for rank, m in enumerate(nearest, start=1)
        )


def random_unit_vectors(n_vectors, dimensions):
    vectors = np.random.default_rng(0).normal(size=(n_vectors, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_nearest_neighbours_are_exact_across_tiles_if_all_cells_are_probed(
    spark, configure, monkeypatch
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    monkeypatch.setattr("hantally.learning.vectors._WORDS_PER_TILE", 8)
    vectors = random_unit_vectors(80, 5)
    assert_same_rows(
        compute_nearest_neighbours(spark, vectors, 6, limit=3),
        list(brute_force_neighbours(vectors, 6, 3)),
    )


def test_recall_against_exact_search(spark):
    vectors = random_unit_vectors(8000, 24)
    approx_pairs = {
        (word, neighbour)
        for word, _, neighbour, _ in compute_nearest_neighbours(spark, vectors, 300)
    }
    assert (
        np.mean(
            [
                (word, neighbour) in approx_pairs
                for word, _, neighbour, _ in brute_force_neighbours(vectors, 300, 10)
            ]
        )
        > 0.9
    )


@pytest.mark.parametrize("recall", [0.6, 0.95])
def test_search_expands_to_reach_target_recall(spark, recall):
    vectors = random_unit_vectors(4000, 48)
    approx_pairs = {
        (word, neighbour)
        for word, _, neighbour, _ in compute_nearest_neighbours(
            spark, vectors, 1000, probes=2, recall=recall
        )
    }
    exact_pairs = {
        (word, neighbour)
        for word, _, neighbour, _ in brute_force_neighbours(vectors, 1000, 10)
    }
    assert len(approx_pairs & exact_pairs) / len(exact_pairs) == pytest.approx(
        recall, abs=0.04
    )
