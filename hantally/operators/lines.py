"""Splitting, cleaning, deduplicating and repartitioning DataFrames of lines, which have a `text` column."""

from __future__ import annotations

import math
from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hantally.functions.text import LINE_BREAK, is_blank, normalize
from hantally.operators.joins import get_shuffle_partitions

# Session config key for the target bytes of text per partition when grouping tokens by line.
PARTITION_BYTES_KEY = "spark.hantally.portionBytes"
DEFAULT_PARTITION_BYTES = 4 << 20
# Group sizes are measured per hash bucket, so the size table has at most this many rows for any input.
_NUM_GROUP_BUCKETS = 4096
# More duplicates of a line than this could skew a partition, so they are deduplicated before repartitioning.
_MAX_DUPLICATES = 100


def to_lines(df: DataFrame, text: Column | str, keep: Sequence[str] = ()) -> DataFrame:
    """Split a text column into one row per line."""
    return df.select(*keep, F.explode(F.split(text, LINE_BREAK)).alias("text"))


def drop_blank(lines: DataFrame) -> DataFrame:
    """Drop lines that have no character above U+0020."""
    return lines.where(~is_blank("text"))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop blank lines and apply the normalization that precedes tokenization."""
    return drop_blank(lines).withColumn("text", normalize("text"))


def deduplicate_lines(
    lines: DataFrame, keep: Sequence[str] = (), within: Sequence[str] = ()
) -> DataFrame:
    """Return one row per `line_id`, with its number of input rows as `copies`.

    Duplicates are combined before the shuffle. The result is partitioned by `line_id` and tokenization
    preserves that partitioning, so later steps can group a line's tokens without a shuffle.
    No shuffle is needed if the input is already partitioned by the `within` columns, whose values
    must be the same for all duplicates of a line.
    """
    first_values = (F.first(name).alias(name) for name in ("text", *keep))
    return lines.groupBy(*within, "line_id").agg(
        F.count("*").alias("copies"), *first_values
    )


def repartition_by_size(
    lines: DataFrame,
    drawn_from: DataFrame | None = None,
    cost: int = 1,
    by: Sequence[str] = (),
) -> DataFrame:
    """Repartition lines by `line_id`, with about the same amount of text per task at any input size.

    Grouping by line holds a task's whole partition in memory, at many times the size of its text, which
    adaptive query execution cannot predict. Work that needs `cost` times the usual memory gets smaller
    partitions. The text size is measured first; pass the source DataFrame as `drawn_from` if it is
    cheaper to scan.

    With `by`, columns present in both DataFrames, each group spans as few partitions as its size requires.
    The result is then partitioned by a new column, `portion`, instead of by `line_id`.
    """
    sizing_df = lines if drawn_from is None else drawn_from
    if by:
        return _repartition_by_group_size(lines, sizing_df, cost, by)
    num_partitions = estimate_num_partitions(sizing_df, cost)
    # Avoid the session's shuffle partition count, or Spark would drop this as a repeat of the previous shuffle.
    return lines.repartition(
        num_partitions + (num_partitions == get_shuffle_partitions(lines)), "line_id"
    )


def deduplicate_and_repartition(
    lines: DataFrame, by: Sequence[str], cost: int = 1
) -> DataFrame:
    """Apply `deduplicate_lines` and `repartition_by_size`, partitioning by group.

    Duplicates land in the same partition and are combined there, so the text is shuffled once.
    Deduplication needs a separate shuffle only if a `line_id` is in several groups or is heavily duplicated.
    """
    bucket = _group_bucket(by)
    needs_dedup_shuffle = (F.min(bucket) != F.max(bucket)) | (
        F.count("*") > _MAX_DUPLICATES
    )
    if (
        lines.groupBy("line_id")
        .agg(needs_dedup_shuffle.alias("is_irregular"))
        .where("is_irregular")
        .isEmpty()
    ):
        partitioned = repartition_by_size(
            lines.select("line_id", "text", *by), cost=cost, by=by
        )
        return deduplicate_lines(partitioned, keep=by, within=["portion"])
    return repartition_by_size(deduplicate_lines(lines, keep=by), lines, cost, by)


def estimate_num_partitions(
    lines: DataFrame, cost: int = 1, total_bytes: int | None = None
) -> int:
    """Return the partition count, at least one per core. Measures the text unless `total_bytes` is given."""
    if total_bytes is None:
        total_bytes = lines.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(
        lines.sparkSession.sparkContext.defaultParallelism,
        math.ceil(total_bytes * cost / get_partition_bytes(lines)),
    )


def get_partition_bytes(df: DataFrame) -> int:
    """Return the session's target bytes of text per partition for a `cost` of 1."""
    return int(
        df.sparkSession.conf.get(PARTITION_BYTES_KEY, str(DEFAULT_PARTITION_BYTES))
    )


def with_publication_date(lines: DataFrame) -> DataFrame:
    """Drop lines without a publication time and add the publication date as `pub_day`."""
    return lines.where(F.col("published_at").isNotNull()).withColumn(
        "pub_day", F.to_date("published_at")
    )


def _group_bucket(by: Sequence[str]) -> Column:
    return F.pmod(F.xxhash64(*by), F.lit(_NUM_GROUP_BUCKETS))


def _repartition_by_group_size(
    lines: DataFrame, sizing_df: DataFrame, cost: int, by: Sequence[str]
) -> DataFrame:
    """Assign the groups consecutive byte ranges and split the total into equal partitions.

    The hash of `line_id` determines a line's offset within its group's range.
    """
    bucket = _group_bucket(by).alias("_slot")
    sizes = (
        sizing_df.groupBy(bucket)
        .agg(F.expr("greatest(sum(octet_length(text)), 1) AS _size"))
        .toArrow()
    )
    sizes = sizes.sort_by("_slot")
    byte_ranges = lines.sparkSession.createDataFrame(
        sizes.append_column("_end", pc.cumulative_sum(sizes["_size"]))
    )
    total_bytes = pc.sum(sizes["_size"]).as_py() or 1
    num_partitions = estimate_num_partitions(sizing_df, cost, total_bytes)
    offset_expr = "coalesce(_end - _size + pmod(xxhash64(line_id), _size), 0)"
    return (
        lines.select("*", bucket)
        .join(F.broadcast(byte_ranges), "_slot", "left")
        .select(
            *lines.columns,
            F.expr(
                f"int({offset_expr} div {math.ceil(total_bytes / num_partitions)}) AS portion"
            ),
        )
        .repartitionById(num_partitions, "portion")
    )
