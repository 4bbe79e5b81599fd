"""Readers for UTF-8 text files. Lines end at CRLF, CR or LF; a leading byte-order mark is dropped."""

from __future__ import annotations

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hantally.functions.encoding import decode_utf8, collapse_replacement_chars
from hantally.operators.joins import LookupTable
from hantally.sources.storage import checkpoint
from hantally.sources.tables import ensure_parallelism

DEFAULT_PRESET = "full"


def resolve_input(
    path: str | None = None, preset: str = DEFAULT_PRESET, base: str | None = None
) -> str:
    """Return `path` if given, otherwise the preset file `<base>/<preset>.txt`."""
    if path:
        return path
    if base is None:
        raise ValueError(
            "give an input path, or the base folder that holds the presets"
        )
    return f"{base.rstrip('/')}/{preset}.txt"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file, directory or glob into a `text` column. Fails if the path does not exist."""
    return ensure_parallelism(
        _scan_text(spark, path).select(decode_utf8(F.col("value")).alias("text"))
    )


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a `word` column from a path ending in `.parquet`, or otherwise from text with one word per line."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select("word")
    return _scan_text(spark, path).select(decode_utf8(F.col("value")).alias("word"))


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `file_path`, `modified_at` and raw `file_bytes` for every non-empty file, up to 2 GB each."""
    files_df = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    modified_at_expr = "cast(modificationTime AS timestamp_ntz) AS modified_at"
    return files_df.selectExpr(
        "path AS file_path", modified_at_expr, "content AS file_bytes"
    )


def read_all_files(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_files`, but include empty files. Spark lists but does not scan them, so `modified_at` is null."""
    files_df = read_files(spark, path)
    paths = pa.array(
        [unquote(uri).replace(":///", ":/", 1) for uri in files_df.inputFiles()],
        pa.string(),
    )
    empty_files_df = spark.createDataFrame(pa.table({"file_path": paths})).join(
        files_df, "file_path", "left_anti"
    )
    return files_df.unionByName(
        empty_files_df.withColumn("file_bytes", F.lit(b"")), allowMissingColumns=True
    )


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as `file_path`, `line_no` (1-based per file) and `text`. A run of invalid bytes becomes one U+FFFD."""
    return _number_lines(spark, path, by=["file_path"]).withColumn(
        "text", collapse_replacement_chars(F.col("text"))
    )


def read_concatenated_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines as `line_no` and `text`, numbered consecutively across files in path order."""
    return _number_lines(spark, path, by=[]).drop("file_path")


def _number_lines(spark: SparkSession, path: str, by: list[str]) -> DataFrame:
    """Number the lines, including blank ones, without sorting them.

    Large files are read in parallel splits. A line's number is its position within its split plus
    the line count of the preceding splits.
    """
    split_keys = ["file_path", "split_start"]
    lines_df = checkpoint(
        _scan_text(spark, path).select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.monotonically_increasing_id().alias("row_id"),
            decode_utf8(F.col("value")).alias("text"),
        )
    )
    cumulative_window = Window.partitionBy(*by).orderBy(*split_keys)
    offsets_df = (
        lines_df.groupBy(*split_keys)
        .agg(F.max("row_id").alias("last_row_id"), F.count("*").alias("n_lines"))
        .select(
            *split_keys,
            (F.sum("n_lines").over(cumulative_window) - F.col("last_row_id")).alias(
                "shift"
            ),
        )
    )
    # Spark URL-encodes paths but leaves plus signs unescaped.
    decoded_path = F.url_decode(F.replace("file_path", F.lit("+"), F.lit("%2B")))
    return (
        LookupTable.measure(offsets_df)
        .join(lines_df, split_keys)
        .select(
            decoded_path.alias("file_path"),
            (F.col("row_id") + F.col("shift")).alias("line_no"),
            "text",
        )
    )


def _scan_text(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, recursiveFileLookup=True)
