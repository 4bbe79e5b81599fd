"""Column expressions shared by the operators. All of them are evaluated in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def coalesce_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a document belongs to `fold`, based on the CRC32 of its id. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` or a nested lambda references it repeatedly."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan (running totals) of an array with an associative `combine`.

    Each pass doubles the range that a total covers, so the scan is O(n log n). Appending to an
    array inside `aggregate` would be O(n^2).
    """

    def scan_step(totals: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            totals,
            lambda x, i: F.when(i < stride, x).otherwise(
                combine(totals[i - stride], x)
            ),
        )

    def step_indices(array: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int"))

    return let(values, lambda array: F.aggregate(step_indices(array), array, scan_step))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct once per row."""
    field_names = df.select(struct).schema[0].dataType.names
    return df.drop(*field_names).select("*", F.inline(F.array(struct)))
