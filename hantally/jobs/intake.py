"""Jobs that ingest and validate input files before counting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hantally.operators.dictionary import Dictionary
from hantally.operators.files import audit_files, split_by_encoding
from hantally.operators.lines import to_lines
from hantally.operators.tokens import tokenize
from hantally.sources.storage import checkpoint, check_path_not_exists
from hantally.sources.tables import save_table, ensure_parallelism
from hantally.sources.text import read_numbered_lines


def load_lines(spark: SparkSession, text_path: str, output: str) -> DataFrame:
    """Load text files into a new table of `file_path`, `line_no` and `text`.

    Each run of invalid bytes is replaced with a single U+FFFD.
    """
    check_path_not_exists(spark, output)
    return save_table(read_numbered_lines(spark, text_path), output)


def check_files(files: DataFrame, output: str) -> DataFrame:
    """Write a file audit to `<output>/audit` and list unreadable or non-UTF-8 files in `<output>/quarantine`."""
    check_path_not_exists(files.sparkSession, output)
    audit_df = save_table(audit_files(files), f"{output}/audit")
    invalid_df = audit_df.where(F.col("status").isin("unreadable", "not_utf8"))
    invalid_df.select("file_path", "status").write.parquet(f"{output}/quarantine")
    return audit_df


def count_mixed_encodings(
    files: DataFrame, output: str, dictionary: Dictionary = Dictionary()
) -> DataFrame:
    """Count the words in a mix of UTF-8 and GB18030 files; `legacy_cnt` is the part of `cnt` from GB18030 files.

    Files that are invalid in both encodings are counted on a best-effort basis and listed in
    `<output>/undecodable`.
    """
    check_path_not_exists(files.sparkSession, output)
    utf8_df, non_utf8_df = split_by_encoding(files)
    non_utf8_df = checkpoint(non_utf8_df)
    non_utf8_df.where("encoding IS NULL").select("file_path").write.parquet(
        f"{output}/undecodable"
    )
    decoded_df = utf8_df.unionByName(non_utf8_df).selectExpr(
        "text", "encoding <=> 'gb18030' AS is_legacy"
    )
    return (
        tokenize(
            ensure_parallelism(to_lines(decoded_df, "text", keep=["is_legacy"])),
            dictionary,
            keep=["is_legacy"],
        )
        .groupBy("word")
        .agg(F.count("*").alias("cnt"), F.count_if("is_legacy").alias("legacy_cnt"))
    )
