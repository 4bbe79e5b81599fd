"""Compare sketch and sampling estimates with exact counts, on a vocabulary too large for any sketch to be exact."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product

import pytest

from hantally import plans
from tests import awkward, naive
from tests.compare import collect_rows

WATCHED_WORDS = ["1", "2", "50", "7000", "never", "公", "Ａ", "a", None, ""]


@pytest.fixture(scope="module")
def lines():
    rng = random.Random(5)
    texts = [
        " ".join(str(int(10 ** rng.uniform(0, 6))) for _ in range(30))
        for _ in range(6000)
    ] + awkward.EDGE_CASE_TEXTS
    days = [None, *(datetime(2024, 1, day) for day in (1, 2, 3, 7, 8, 20))]
    corpora = ["hot", "hot", "cold", None]
    rows = [
        (n, rng.choice(corpora), rng.choice(days), days[1], text)
        for n, text in enumerate(texts)
    ]
    return [
        *rows,
        *[rows[0]] * 300,
        (-1, "silent", datetime(2024, 1, 9), days[1], None),
    ]


@pytest.fixture(scope="module")
def folder(tmp_path_factory, lines):
    tables = {
        "corpus_lines": lines,
        "watch_words": [(word,) for word in WATCHED_WORDS],
        "stop_words": [("2",)],
    }
    return awkward.write_data_folder(tmp_path_factory.mktemp("estimates"), tables)


@pytest.fixture(scope="module")
def bags(lines):
    """Return (corpus, publication date, word counts) for each row."""
    tokenizer = naive.ReferenceTokenizer(stop_words=["2"])
    return [
        (corpus, published and published.date(), tokenizer.count([text]))
        for _, corpus, published, _, text in lines
    ]


@pytest.fixture(scope="module")
def exact(bags):
    return sum_counters(counts for _, _, counts in bags)


def sum_counters(bags):
    total = Counter()
    for counts in bags:
        total.update(counts)
    return total


def assert_estimates_match(token_total, vocabulary_estimate, counts):
    assert token_total == counts.total()
    assert vocabulary_estimate == pytest.approx(len(counts), rel=0.05, abs=2)


def test_vocabulary_size(spark, folder, bags):
    rows = collect_rows(plans.approx_vocabulary_size(spark, folder))
    assert Counter(row[:2] for row in rows) == Counter(
        [(True, None), (False, None), (False, "hot"), (False, "cold")]
    )
    for is_total, corpus, *metrics in rows:
        assert_estimates_match(
            *metrics,
            sum_counters(
                counts for source, _, counts in bags if is_total or source == corpus
            ),
        )


def test_rolling_vocabulary(spark, folder, bags):
    rows = collect_rows(plans.approx_rolling_vocabulary(spark, folder))
    assert sorted(row[0].day for row in rows) == [1, 2, 3, 7, 8, 20]
    for window_end, *metrics in rows:
        window_days = {window_end - timedelta(days=offset) for offset in range(7)}
        assert_estimates_match(
            *metrics,
            sum_counters(counts for _, day, counts in bags if day in window_days),
        )


def test_frequent_words(spark, folder, exact):
    rows = collect_rows(plans.approx_frequent_words(spark, folder))
    total = exact.total()
    assert len(exact) > 50_000
    assert {word for word, _, _ in rows} >= {
        word for word, cnt in exact.items() if cnt >= total / 1000
    }
    for word, estimate, token_total in rows:
        assert token_total == total and exact[word] >= total / 1250
        assert 0 <= estimate - exact[word] <= total / 5000


def test_watch_word_counts(spark, folder, exact):
    rows = collect_rows(plans.approx_watch_word_counts(spark, folder))
    assert sorted(word for word, _, _ in rows) == [
        "1",
        "2",
        "50",
        "7000",
        "a",
        "never",
        "公",
    ]
    for word, estimate, total in rows:
        assert total == exact.total() and 0 <= estimate - exact[word] <= total / 10_000


def test_count_quantiles(spark, folder, exact):
    counts_by_length = defaultdict(list)
    for word, cnt in exact.items():
        counts_by_length[len(word)].append(cnt)
    rows = collect_rows(plans.approx_count_quantiles(spark, folder))
    assert sorted(row[:2] for row in rows) == sorted(
        product(counts_by_length, (50, 75, 90, 99))
    )
    for length, pct, n_words, estimate in rows:
        counts = counts_by_length[length]
        assert n_words == len(counts) and estimate in counts
        assert 100 * sum(cnt <= estimate for cnt in counts) >= (pct - 0.5) * n_words
        assert 100 * sum(cnt < estimate for cnt in counts) <= (pct + 0.5) * n_words


def test_sampled_top_words(spark, folder, bags, exact, configure):
    sums_of_squares = sum_counters(
        {word: cnt * cnt for word, cnt in counts.items()} for _, _, counts in bags
    )
    margins = {
        word: 50 + 15 * math.sqrt(sum_sq) for word, sum_sq in sums_of_squares.items()
    }
    rows = collect_rows(plans.sampled_top_words(spark, folder))
    estimates = {word: estimate for _, word, estimate in rows}
    assert (
        rows
        == [(rank, *row) for rank, row in enumerate(naive.ranked(estimates), start=1)]
        and len(rows) == 50
    )
    assert all(
        abs(estimate - exact[word]) <= margins[word]
        for word, estimate in estimates.items()
    )
    assert all(
        cnt - rows[-1][2] <= margins[word]
        for word, cnt in exact.items()
        if word not in estimates
    )

    configure({"spark.sql.files.maxPartitionBytes": "50000"})
    assert collect_rows(plans.sampled_top_words(spark, folder)) == rows
    assert collect_rows(plans.sampled_top_words(spark, folder, seed=1)) != rows


@pytest.mark.parametrize(
    "name", [name for name in plans.__all__ if name.startswith(("approx_", "sampled_"))]
)
def test_input_without_tokens(spark, tmp_path, name):
    expected = [(True, None, 0, 0)] if name == "approx_vocabulary_size" else []
    assert (
        collect_rows(
            getattr(plans, name)(spark, awkward.write_data_folder(tmp_path, {}))
        )
        == expected
    )
