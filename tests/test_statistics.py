"""Test statistics on tables small enough to verify by hand, with rows on both sides of each threshold."""

import math
from datetime import date

from hantally.operators import (
    corpora,
    distributions,
    files,
    grams,
    saved_runs,
    timelines,
)
from hantally.sources.tables import SCHEMAS
from tests.compare import assert_same_rows, collect_rows
from tests.frames import make_counts_df, make_df, make_lines_df, make_words_df

CORPUS_COUNTS_SCHEMA = "corpus string, word string, cnt bigint"


def test_zipf_fit_of_an_exact_power_law(spark):
    rows = [("exact", word, cnt) for word, cnt in zip("abc", [36, 9, 4])] + [
        ("flat", "a", 2),
        ("flat", "b", 2),
    ]
    fit_df = distributions.fit_zipf(
        make_df(spark, rows, CORPUS_COUNTS_SCHEMA), ["corpus"]
    )
    assert_same_rows(collect_rows(fit_df), [("exact", 3, -2.0, math.log(36), 1.0)])


def test_coverage_curve_thresholds_are_inclusive(spark):
    rows = collect_rows(
        distributions.compute_coverage_curve(
            make_counts_df(spark, {"a": 2, "c": 1, "b": 1})
        )
    )
    curve = {pct: rest for pct, *rest in rows}
    assert len(curve) == 100
    assert [curve[pct] for pct in (50, 51, 75, 76)] == [
        [1, 2, "a"],
        [2, 3, "b"],
        [2, 3, "b"],
        [3, 4, "c"],
    ]


def test_keywords_require_statistical_significance(spark):
    # With corpora of equal size, a word unique to one corpus has a keyness of 2 ln 2 per occurrence.
    rows = [
        ("x", "eight", 8),
        ("x", "seven", 7),
        ("x", "rest", 985),
        ("y", "rest", 1000),
    ]
    assert_same_rows(
        collect_rows(
            corpora.extract_keywords(make_df(spark, rows, CORPUS_COUNTS_SCHEMA))
        ),
        [("x", "eight", 8, 0, 16 * math.log(2))],
    )


def test_keywords_require_five_occurrences(spark):
    rows = [("x", "five", 5), ("x", "four", 4), ("y", "rest", 891)]
    keywords_df = corpora.extract_keywords(
        make_df(spark, rows, CORPUS_COUNTS_SCHEMA)
    ).where("corpus = 'x'")
    assert_same_rows(
        collect_rows(keywords_df), [("x", "five", 5, 0, 10 * math.log(100))]
    )


def test_dispersion_of_evenly_distributed_and_single_corpus_words(spark):
    rows = [
        ("x", "even", 3, 2),
        (None, "even", 1, 1),
        ("x", "large", 3, 3),
        (None, "small", 1, 1),
    ]
    dispersion_df = corpora.compute_dispersion(
        make_df(spark, rows, f"{CORPUS_COUNTS_SCHEMA}, n_lines bigint")
    )
    assert_same_rows(
        collect_rows(dispersion_df),
        [("even", 4, 3, 2, 0.0), ("large", 3, 3, 1, 0.25), ("small", 1, 1, 1, 0.75)],
    )


def test_trending_requires_five_occurrences_and_triple_the_prior_week_rate(spark):
    day = date(2024, 1, 9)
    week_ago = date(2024, 1, 2)
    before_window = date(2024, 1, 1)
    rows = [
        (day, "edge", 6),
        (week_ago, "edge", 13),
        (day, "under", 6),
        (week_ago, "under", 14),
    ]
    rows += [(day, "new", 5), (before_window, "new", 99), (day, "few", 4)]
    trending = collect_rows(
        timelines.find_trending_words(
            spark.createDataFrame(rows, "pub_day date, word string, cnt bigint")
        )
    )
    assert sorted(row[1:] for row in trending if row[0] == day) == [
        (1, "new", 5, 0, 35),
        (2, "edge", 6, 13, 3),
    ]


def test_tfidf_excludes_words_present_in_every_file(spark):
    rows = [(path, "all", 9) for path in "wxyz"] + [
        ("w", "half", 2),
        ("x", "half", 1),
        ("w", "own", 1),
    ]
    tfidf_df = files.top_tfidf_words(
        make_df(spark, rows, "file_path string, word string, cnt bigint")
    )
    expected = [("w", 1, "half", 2, 2, math.log(4)), ("w", 2, "own", 1, 1, math.log(4))]
    assert_same_rows(
        collect_rows(tfidf_df), [*expected, ("x", 1, "half", 1, 2, math.log(2))]
    )


def test_word_candidates_require_cohesion_and_three_neighbours_per_side(spark):
    def collect_candidates(n_characters):
        varied_contexts = ["甲乙", "子甲乙子", "丑甲乙丑", "甲乙", "甲乙"]
        fixed_contexts = ["丙丁", "寅丙丁寅", "卯丙丁", "丙丁", "丙丁"]
        padding = ["辰"] * (
            n_characters - len("".join(varied_contexts + fixed_contexts))
        )
        return collect_rows(
            grams.find_word_candidates(
                make_lines_df(spark, varied_contexts + fixed_contexts + padding),
                make_words_df(spark, []),
            )
        )

    assert collect_candidates(500) == [("甲乙", 5, 100, 3, 3)]
    assert collect_candidates(499) == []


def test_phrases_require_ten_occurrences_and_are_closed(spark):
    texts = ["甲乙丙丁戊己"] * 10 + ["甲乙丙丁戊"] + ["子丑寅卯辰"] * 9
    phrases_df = grams.find_closed_phrases(
        make_lines_df(spark, texts), make_words_df(spark, ["甲乙丙丁戊"])
    )
    assert_same_rows(
        collect_rows(phrases_df),
        [("甲乙丙丁戊己", 10, False), ("甲乙丙丁戊", 11, True)],
    )


def test_compares_each_saved_run_with_previous_run(spark):
    runs = {3: ["same:9", "passed:5", "lost:1"], 8: ["same:9", "gained:6", "passed:5"]}
    rows = [
        (run_id, n, "colon", text)
        for run_id, texts in runs.items()
        for n, text in enumerate(texts, start=1)
    ]
    changes_df = saved_runs.compare_runs(
        make_df(spark, rows, SCHEMAS["saved_listings"])
    )
    expected = [
        (8, "gained", 3, None, 6, None, 2),
        (8, "passed", 3, 5, 5, 2, 3),
        (8, "lost", 3, 1, None, 3, None),
    ]
    assert_same_rows(collect_rows(changes_df), expected)
