"""Sorting, row numbering and top-N selection without sending a whole table or group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hantally.operators.joins import join_null_safe
from hantally.sources.storage import checkpoint

# Up to this threshold, Spark applies the group limit within each input partition, before the shuffle.
SMALL_LIMIT_THRESHOLD = 1000

SortOrder = Sequence[Column | str]


def check_not_negative(**values: int) -> None:
    """Raise `ValueError`, naming the argument, if any value is negative."""
    for name, value in values.items():
        if value < 0:
            raise ValueError(f"{name} must not be negative, got {value}")


def count_order(ascending: bool = False) -> list[Column]:
    """Return sort keys that order by count, always breaking ties by word in ascending code point order."""
    return [F.asc("cnt") if ascending else F.desc("cnt"), F.asc("word")]


def sort_counts(counts: DataFrame, ascending: bool = False) -> DataFrame:
    """Sort the whole frequency table into rank order using a distributed sort."""
    return counts.orderBy(*count_order(ascending))


def top_n(counts: DataFrame, limit: int = 50, ascending: bool = False) -> DataFrame:
    """Return the first `limit` words in rank order with their `rank_no`. A limit of 0 returns all words."""
    return top_n_per_group(counts, count_order(ascending), limit)


def top_n_per_group(
    df: DataFrame, order: SortOrder, limit: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the first `limit` rows of each group with their `rank_no`. A limit of 0 returns all rows."""
    check_not_negative(limit=limit)
    if limit == 0:
        return with_row_number(df, order, by)
    if limit > SMALL_LIMIT_THRESHOLD:
        return with_row_number(df, order, by).where(F.col("rank_no") <= limit)
    if not by:
        df = df.orderBy(*order).limit(limit)
    return (
        df.withColumn(
            "rank_no", F.row_number().over(Window.partitionBy(*by).orderBy(*order))
        )
        .where(F.col("rank_no") <= limit)
        .withColumn("rank_no", F.col("rank_no").cast("bigint"))
    )


def with_row_number(
    df: DataFrame, order: SortOrder, by: Sequence[str] = (), name: str = "rank_no"
) -> DataFrame:
    """Add a 1-based row number within each group, for groups of any size.

    Without groups, one distributed sort is enough: a row's number is its position in its range partition
    plus the sizes of the preceding partitions. The offsets have one row per partition and are safe to broadcast.
    """
    if by:
        return with_running_totals(df, order, by, **{name: F.lit(1)})
    position_columns = {
        "_range": F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    partitioned = checkpoint(df.orderBy(*order).withColumns(position_columns))
    offsets = partitioned.groupBy("_range").agg(
        F.expr("sum(count(*)) OVER (ORDER BY _range) - max(_place) AS _shift")
    )
    return partitioned.join(F.broadcast(offsets), "_range").select(
        *df.columns, F.expr("_place + _shift").alias(name)
    )


def with_running_totals(
    df: DataFrame, order: SortOrder, by: Sequence[str] = (), **sums: Column
) -> DataFrame:
    """Add the named cumulative sums within each group, including the current row.

    The data is split into equal-sized range partitions that are summed in parallel. Only a partition's
    first group can have rows in earlier partitions, so the carry-over totals have at most one row per
    partition and are safe to broadcast. Range boundaries are sampled, so the checkpoint keeps them stable.
    """
    partitioned = checkpoint(
        df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id())
    )
    subtotal_keys = ["_range", *by]
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*subtotal_keys)
        .agg(*(F.sum(value).alias(name) for name, value in sums.items()))
        .select(
            *subtotal_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"_carried_{name}")
                for name in sums
            ),
        )
        .dropna(how="all", subset=[f"_carried_{name}" for name in sums])
    )
    local_window = (
        Window.partitionBy(*subtotal_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = (
        (
            F.sum(value).over(local_window) + F.coalesce(f"_carried_{name}", F.lit(0))
        ).alias(name)
        for name, value in sums.items()
    )
    return join_null_safe(
        partitioned, F.broadcast(offsets), subtotal_keys, "left"
    ).select(*df.columns, *totals)
