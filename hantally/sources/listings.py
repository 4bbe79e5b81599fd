"""Readers and writers for ranked frequency listings, stored as directories of text files."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hantally.functions.layouts import format_line, parse_line
from hantally.operators.ranking import count_order, with_row_number, sort_counts
from hantally.sources.storage import checkpoint, check_path_not_exists
from hantally.sources.text import read_concatenated_lines
from hantally.sources.versions import resolve_current


def write_listings(
    counts: DataFrame,
    paths_by_layout: Mapping[str, str],
    ascending: bool = False,
    one_file: Collection[str] = (),
) -> DataFrame:
    """Write the counts in rank order to one new directory per layout, and return the sorted counts.

    The sort runs once, in parallel. Reading a directory's files in name order gives the ranking. Layouts
    in `one_file` are written by a single task, which streams the sorted partitions sequentially.
    """
    for path in paths_by_layout.values():
        check_path_not_exists(counts.sparkSession, path)
    line_exprs = {layout: format_line(layout) for layout in paths_by_layout}
    ranking = (
        with_row_number(counts, count_order(ascending))
        if one_file
        else checkpoint(sort_counts(counts, ascending))
    )
    for layout, line_expr in line_exprs.items():
        listing = _coalesce_ordered(ranking) if layout in one_file else ranking
        listing.select(line_expr).write.text(paths_by_layout[layout])
    return ranking.select(*counts.columns)


def write_single_listing(
    counts: DataFrame, path: str, layout: str = "tsv", ascending: bool = False
) -> None:
    """Write the counts in rank order to one file in a new directory, for consumers that require a single file."""
    write_listings(counts, {layout: path}, ascending, one_file=[layout])


def read_listing_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a listing's latest version as `line_no` and `line_text`, numbering lines across files in name order."""
    return read_concatenated_lines(
        spark, resolve_current(spark, path)
    ).withColumnRenamed("text", "line_text")


def read_listing(spark: SparkSession, path: str, layout: str) -> DataFrame:
    """Parse a listing into `line_no`, `word` and `cnt`. Malformed lines have a null count or an empty word."""
    return read_listing_lines(spark, path).select(
        "line_no", parse_line(F.lit(layout), F.col("line_text"))
    )


def _coalesce_ordered(ranking: DataFrame) -> DataFrame:
    """Coalesce to one partition and assert row order, which Spark preserves in practice but does not guarantee."""
    is_in_order = F.monotonically_increasing_id() + 1 == F.col("rank_no")
    return ranking.coalesce(1).where(
        F.assert_true(is_in_order, "the sorted ranges arrived out of order").isNull()
    )
