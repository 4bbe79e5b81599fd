"""Helpers for reading documents and selecting rows by a key that does not require unique ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hantally.sources.storage import size_in_bytes

_MIN_TASK_BYTES = 256 << 10
_SMALL_TABLE_BYTES = 64 << 20


def read_input(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read `<data_dir>/<table_name>.parquet`, repartitioning small tables that have fewer files than cores."""
    path = f"{data_dir}/{table_name}.parquet"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        len(df.inputFiles()) < parallelism
        and (n_bytes := size_in_bytes(spark, path)) < _SMALL_TABLE_BYTES
    ):
        return df.repartition(max(1, min(parallelism, n_bytes // _MIN_TASK_BYTES)))
    return df


def row_key() -> Column:
    """Return a hash of `doc_id` and `text`. Deduplication treats rows with the same key as interchangeable."""
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    return F.unhex(F.sha2(F.concat_ws(":", doc_id, "text"), 256))


def id_sort_fields() -> list[Column]:
    """Return struct fields that sort rows by `doc_id`, nulls last, with `row_key` as the tiebreaker."""
    return [
        F.isnull("doc_id").alias("no_id"),
        F.col("doc_id"),
        row_key().alias("row_key"),
    ]


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of `docs` for each `row_key` in the single-column `keys_df`.

    The text is shuffled once, after duplicate rows are pruned within each task. Among rows that
    differ only in other columns, the one with the lowest hash over all columns is kept.
    """
    keyed_df = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    deduplicated_df = keyed_df.withColumn("place", row_number).where("place = 1")
    return deduplicated_df.join(
        keys_df.toDF("key").hint("merge"), "key", "left_semi"
    ).select("row.*")
