from collections import Counter

import pytest

from hantally import Dictionary
from hantally.operators.counts import word_and_line_frequencies
from hantally.operators.lines import deduplicate_lines, repartition_by_size
from tests.compare import collect_rows
from tests.frames import (
    make_df,
    make_lines_df,
    get_repartition_counts,
    get_shuffle_keys,
)

CORPUS_LINES_SCHEMA = "line_id bigint, corpus string, text string"


@pytest.mark.parametrize("as_wide_as_the_session", [False, True])
def test_partition_count_scales_with_input_size(
    spark, configure, n_portions, as_wide_as_the_session
):
    if as_wide_as_the_session:
        configure({"spark.sql.shuffle.partitions": str(n_portions)})
    counts_df = word_and_line_frequencies(
        deduplicate_lines(make_lines_df(spark, ["abcd " * 20] * n_portions)),
        Dictionary(),
    )
    assert get_repartition_counts(counts_df) == [n_portions + as_wide_as_the_session]
    assert collect_rows(counts_df) == [("abcd", 20 * n_portions, n_portions)]


def test_repartition_colocates_small_groups_and_splits_skewed_group(spark, configure):
    configure({"spark.hantally.portionBytes": "2000"})
    rows = [
        (n, "large" if n % 2 else f"small {n % 200}", "abcd efghi") for n in range(4000)
    ]
    repartitioned_df = repartition_by_size(
        make_df(spark, rows, CORPUS_LINES_SCHEMA), by=["corpus"]
    )
    assignments = collect_rows(
        repartitioned_df.selectExpr("spark_partition_id() AS task", "corpus")
    )
    partition_sizes = Counter(partition_id for partition_id, _ in assignments)
    assert len(assignments) == 4000 and max(partition_sizes.values()) <= 260
    assert len(set(assignments)) < 101 + len(partition_sizes)


def test_grouped_counts_include_nulls_and_duplicates_and_shuffle_by_word(
    spark, n_portions
):
    edge_case_rows = [
        (1, None, "a a b"),
        (1, None, "a a b"),
        (2, None, "a"),
        (3, "", "a"),
        (4, "mute", None),
        (5, "blank", ""),
    ]
    rows = [
        *edge_case_rows,
        (None, "no id", "b"),
        (None, "no id", "b"),
        *((n, "large", "a c c") for n in range(10, 110)),
    ]
    raw_df = make_df(spark, rows, CORPUS_LINES_SCHEMA)
    counts_df = word_and_line_frequencies(
        deduplicate_lines(raw_df, ["corpus"]), Dictionary(), ["corpus"], raw_df
    )
    assert get_shuffle_keys(counts_df) == ["word", "line_id"]
    assert Counter(collect_rows(counts_df)) == Counter(
        [(None, "a", 5, 2), (None, "b", 2, 1), ("", "a", 1, 1), ("no id", "b", 2, 1)]
        + [("large", "a", 100, 100), ("large", "c", 200, 100)]
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_groups_without_text_have_no_counts(spark, rows):
    lines_df = deduplicate_lines(make_df(spark, rows, CORPUS_LINES_SCHEMA), ["corpus"])
    assert (
        collect_rows(word_and_line_frequencies(lines_df, Dictionary(), ["corpus"]))
        == []
    )


@pytest.mark.parametrize(
    ("extra", "shuffles"),
    [
        ([], ["word"]),
        ([(2, "another", "a"), (None, None, "b")], ["word", "line_id"]),
        ([(6, "repeated", "a d")] * 500, ["word", "line_id"]),
    ],
    ids=["a few copies", "an id in two groups", "very many copies"],
)
def test_deduplicates_within_partition_unless_ids_span_groups_or_are_skewed(
    spark, extra, shuffles
):
    edge_case_rows = [
        (1, None, "a a b"),
        (1, None, "a a b"),
        (2, None, "a"),
        (3, "", "a"),
        (4, "mute", None),
        (5, "blank", ""),
    ]
    duplicated_rows = [
        (None, "no id", "b"),
        *((n, "large", "a c c") for n in range(10, 110)),
    ] * 2
    raw_df = make_df(
        spark, edge_case_rows + duplicated_rows + extra, CORPUS_LINES_SCHEMA
    )
    counts_df = word_and_line_frequencies(
        raw_df, Dictionary(), ["corpus"], combine_copies=True
    )
    expected_df = word_and_line_frequencies(
        deduplicate_lines(raw_df, ["corpus"]), Dictionary(), ["corpus"], raw_df
    )
    assert get_shuffle_keys(counts_df) == shuffles
    assert Counter(collect_rows(counts_df)) == Counter(collect_rows(expected_df))


@pytest.mark.parametrize(
    ("rows", "by"),
    [([], ["corpus"]), ([(1, None, None)], ["corpus"]), ([(1, None, "")], [])],
)
def test_raw_lines_without_text_have_no_counts(spark, rows, by):
    raw_df = make_df(spark, rows, CORPUS_LINES_SCHEMA)
    assert (
        collect_rows(
            word_and_line_frequencies(raw_df, Dictionary(), by, combine_copies=True)
        )
        == []
    )
