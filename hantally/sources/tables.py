"""Schemas and I/O helpers for Parquet tables, each stored as `<data_dir>/<name>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMAS = {
    "corpus_lines": "line_id bigint, corpus string, published_at timestamp_ntz, received_at timestamp_ntz, text string",
    "line_labels": "line_id bigint, topic string, word_ends array<int>",
    "text_files": "file_path string, modified_at timestamp_ntz, file_bytes binary",
    "file_changes": "change_id bigint, file_path string, op string, changed_at timestamp_ntz, file_bytes binary",
    "partial_counts": "batch_id bigint, word string, cnt bigint",
    "saved_listings": "run_id bigint, line_no bigint, layout string, line_text string",
    "lexicon": "word string",
    "unit_words": "word string",
    "stop_words": "word string",
    "watch_words": "word string",
    "dictionary_edits": "edit_id bigint, dict_name string, word string, op string, edited_at timestamp_ntz",
    "count_requests": (
        "request_id bigint, doc string, is_select_file boolean, word_length int, is_asc boolean, count_limit int"
    ),
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table listed in `SCHEMAS`. The explicit schema avoids inferring it from file footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores when it has no more splits than the cluster has cores.

    Such splits can be smaller than a Parquet row group, and so mostly empty. Tokenizing text costs far
    more than reading it, so a small input is worth one shuffle. A large input is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if df.rdd.getNumPartitions() <= n_cores else df


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = (
        F.lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(0).select(*columns).limit(0)


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
