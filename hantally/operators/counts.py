"""Build, merge and validate frequency tables, which have `word`, `cnt` and optional grouping columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hantally.operators.dictionary import Dictionary
from hantally.operators.joins import get_shuffle_partitions
from hantally.operators.lines import (
    deduplicate_and_repartition,
    deduplicate_lines,
    repartition_by_size,
)
from hantally.operators.ranking import check_not_negative
from hantally.operators.tokens import tokenize

# Largest count supported by the interchange formats that other jobs use.
MAX_INT32 = 2**31 - 1


def count_words(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count occurrences per word. Map-side partial aggregation prevents skew from hot keys."""
    return tokens.groupBy(*by, "word").agg(F.count("*").alias("cnt"))


def word_frequencies(
    lines: DataFrame,
    dictionary: Dictionary = Dictionary(),
    by: Sequence[str] = (),
    length: int = 0,
) -> DataFrame:
    """Tokenize and count in one pass, keeping only words of `length` characters unless it is 0."""
    check_not_negative(length=length)
    return count_words(
        tokenize(lines, dictionary, keep=by, shortest=length, longest=length or None),
        by,
    )


def word_and_line_frequencies(
    lines: DataFrame,
    dictionary: Dictionary,
    by: Sequence[str] = (),
    drawn_from: DataFrame | None = None,
    combine_copies: bool = False,
) -> DataFrame:
    """Compute `cnt` and `n_lines` per word from lines with a unique `line_id` and a `copies` count.

    With `combine_copies`, the input is raw lines instead, which are deduplicated as they are repartitioned.
    See `repartition_by_size` for `drawn_from`. Each task receives lines from only a few groups, so most
    aggregation happens before the shuffle. Grouped output is partitioned by word, which also keeps
    downstream aggregations by word small.
    """
    if not by:
        if combine_copies:
            lines, drawn_from = deduplicate_lines(lines), lines
        return _count_words_and_lines(
            repartition_by_size(lines, drawn_from), dictionary
        )
    # Spark needs two hash tables to aggregate pre-partitioned rows, so both stages use twice as many tasks.
    if combine_copies:
        # These tasks also sort their lines to deduplicate them, which leaves less memory for text.
        partitioned_lines = deduplicate_and_repartition(lines, by, cost=3)
    else:
        partitioned_lines = repartition_by_size(lines, drawn_from, cost=2, by=by)
    return (
        _count_words_and_lines(partitioned_lines, dictionary, by=["portion", *by])
        .repartition(2 * get_shuffle_partitions(lines), "word")
        .groupBy(*by, "word")
        .agg(F.sum("cnt").alias("cnt"), F.sum("n_lines").alias("n_lines"))
    )


def with_length(words: DataFrame, length: int) -> DataFrame:
    """Filter tokens or counts to words of exactly `length` code points. A length of 0 disables the filter."""
    check_not_negative(length=length)
    return words.where(F.length("word") == length) if length else words


def merge_counts(*counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Union frequency tables and sum the counts per word. Inputs may contain duplicate words."""
    combined = reduce(
        DataFrame.unionByName, (df.select(*by, "word", "cnt") for df in counts)
    )
    return combined.groupBy(*by, "word").agg(F.sum("cnt").alias("cnt"))


def invert(counts: DataFrame) -> DataFrame:
    """Select `cnt` before `word` to match the column order of the tab-separated output."""
    return counts.select("cnt", "word")


def summarize(counts: DataFrame, length: int = 0) -> DataFrame:
    """Return one row with `token_total` over all words and `vocabulary_size` over words of the given length."""
    check_not_negative(length=length)
    matches_length = F.length("word") == length if length else F.lit(True)
    return counts.agg(
        F.expr("coalesce(sum(cnt), 0) AS token_total"),
        F.count_if(matches_length).alias("vocabulary_size"),
    )


def sum_if(condition: Column, value: Column | str = "cnt") -> Column:
    """Sum `value` over the rows in a group that match `condition`, returning 0 if none match."""
    return F.coalesce(
        F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value)),
        F.lit(0),
    )


def validate_counts(partial_counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split counts from other jobs into valid rows and rejected rows with a `reason` column."""
    word, cnt = F.col("word"), F.col("cnt")
    reason = (
        F.when(word.isNull(), "null_word")
        .when(word == "", "empty_word")
        .when(cnt.isNull(), "null_count")
        .when(cnt < 0, "negative_count")
    )
    return partial_counts.where((word != "") & (cnt >= 0)), partial_counts.withColumn(
        "reason", reason
    ).dropna(subset="reason")


def _count_words_and_lines(
    lines: DataFrame, dictionary: Dictionary, by: Sequence[str] = ()
) -> DataFrame:
    tokens = tokenize(lines, dictionary, keep=["line_id", "copies", *by])
    per_line = tokens.groupBy("line_id", *by, "word").agg(F.sum("copies").alias("cnt"))
    return per_line.groupBy(*by, "word").agg(
        F.sum("cnt").alias("cnt"), F.count("*").alias("n_lines")
    )
