"""Joins that tolerate skewed keys, such as words and sources."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hantally.sources.storage import checkpoint

# Session config key for the broadcast size threshold, in bytes.
BROADCAST_LIMIT_KEY = "spark.hantally.broadcastLimit"
DEFAULT_BROADCAST_LIMIT = 256 << 20

_ROW_OVERHEAD_BYTES = 32
# Limits on the number and total size of replicas when a table is too large to broadcast and needs a salted join.
_MAX_REPLICAS = 32
_MAX_REPLICATED_BYTES = 64 << 30


@dataclass(frozen=True)
class LookupTable:
    """A lookup table with a measured size bound, which determines the join strategy."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def measure(cls, table: DataFrame) -> LookupTable:
        """Checkpoint a table with a flat schema and estimate its size in bytes."""
        table = checkpoint(table)
        return cls(
            table, table.selectExpr(f"sum({row_size_expr(table)})").first()[0] or 0
        )

    @property
    def is_broadcast(self) -> bool:
        return self.n_bytes <= self._limit

    @property
    def _limit(self) -> int:
        return int(
            self.table.sparkSession.conf.get(
                BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_LIMIT)
            )
        )

    def split(self, frequency_col: str) -> tuple[LookupTable, LookupTable]:
        """Split into the hot rows with the highest `frequency_col`, up to about half the broadcast limit, and the rest."""
        hot_fraction = min(1, max(self._limit, 0) / 2 / max(self.n_bytes, 1))
        is_hot = F.col(frequency_col) > max(
            self.table.approxQuantile(frequency_col, [1 - hot_fraction], 1e-4),
            default=0,
        )
        return LookupTable.measure(self.table.where(is_hot)), self.view(
            lambda table: table.where(~is_hot)
        )

    def view(self, transform: Callable[[DataFrame], DataFrame]) -> LookupTable:
        """Apply `transform` to the table without measuring it again. The result must not exceed the measured size."""
        return LookupTable(transform(self.table), self.n_bytes)

    def join(
        self, df: DataFrame, on: Column | Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join `df`, as the left side, to this table.

        A small table is broadcast. A large one is replicated and `df` is salted by partition ID,
        which spreads hot keys across the replicas. Adaptive query execution handles any remaining skew.
        """
        if self.is_broadcast:
            return df.join(
                F.broadcast(self.table), on if isinstance(on, Column) else list(on), how
            )
        n_replicas = min(
            _MAX_REPLICAS,
            get_shuffle_partitions(df),
            math.ceil(_MAX_REPLICATED_BYTES / max(self.n_bytes, 1)),
        )
        df = df.withColumn("_copy", F.spark_partition_id() % n_replicas)
        replica_ids = F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        if isinstance(on, Column):
            replicated = self.table.withColumn("_table_copy", replica_ids)
            on = on & (F.col("_copy") == F.col("_table_copy"))
        else:
            replicated = self.table.withColumn("_copy", replica_ids)
            on = [*on, "_copy"]
        return df.join(replicated.hint("merge"), on, how).drop("_copy", "_table_copy")


def row_size_expr(df: DataFrame) -> str:
    """Return a SQL expression that estimates a row's size in a broadcast hash table. Assumes a flat schema."""
    fixed_size = f"{_ROW_OVERHEAD_BYTES + 8 * len(df.columns)}L"
    variable_sizes = (
        f"coalesce(octet_length(`{name}`), 0)"
        for name, dtype in df.dtypes
        if dtype in ("string", "binary")
    )
    return " + ".join([fixed_size, *variable_sizes])


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner or left join with null-safe equality on the join keys."""
    return left.join(_rename_keys(right, keys), _null_safe_condition(keys), how).drop(
        *map(_right_key_name, keys)
    )


def with_group_totals(
    df: DataFrame, by: Sequence[str], over: DataFrame | None = None, **sums: Column
) -> DataFrame:
    """Add the named per-group sums to each row. Unlike a window, this never moves a whole group into one task.

    If `df` is a subset of a table, pass that table as `over` to aggregate all of it. The table is
    read twice, so checkpoint it first.
    """
    source_df = df if over is None else over
    totals = source_df.groupBy(*by).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    return (
        LookupTable.measure(_rename_keys(totals, by))
        .join(df, _null_safe_condition(by))
        .drop(*map(_right_key_name, by))
    )


def grand_total(df: DataFrame, value: Column | str = "cnt") -> Column:
    """Return the sum of `value` over all rows as a scalar subquery, or 0 if `df` is empty."""
    return df.agg(F.coalesce(F.sum(value), F.lit(0))).scalar()


def _right_key_name(key: str) -> str:
    return f"_other_{key}"


def _rename_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.withColumnsRenamed({key: _right_key_name(key) for key in keys})


def _null_safe_condition(keys: Sequence[str]) -> Column:
    return reduce(
        and_, (F.col(key).eqNullSafe(F.col(_right_key_name(key))) for key in keys)
    )
