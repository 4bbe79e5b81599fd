"""Operators on DataFrames with one row per file: a `file_path` and its raw `file_bytes` (null if unreadable)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hantally.functions.encoding import UTF8_BOM, decode_gb18030, decode_utf8, is_utf8
from hantally.functions.text import LINE_BREAK, is_blank
from hantally.operators.dictionary import Dictionary
from hantally.operators.joins import with_group_totals
from hantally.operators.ranking import top_n_per_group
from hantally.operators.tokens import tokenize
from hantally.sources.storage import checkpoint


def file_lines(files: DataFrame) -> DataFrame:
    """Decode files as UTF-8 and return `file_path`, 1-based `line_no` and `text` for each non-empty line."""
    lines = F.posexplode(F.split(decode_utf8(F.col("file_bytes")), LINE_BREAK)).alias(
        "index", "text"
    )
    return (
        files.select("file_path", lines)
        .where("text != ''")
        .selectExpr("file_path", "index + 1L AS line_no", "text")
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Report each file's validation status, size, byte-order mark, line counts and line ending style."""
    raw_bytes = F.col("file_bytes")
    body = F.col("body")
    break_types = F.col("kinds")
    has_bom = F.substring(raw_bytes, 1, len(UTF8_BOM)) == F.lit(UTF8_BOM)
    # Latin-1 maps each byte to one character, so regular expressions work on arbitrary content.
    latin1_text = F.substr(
        F.decode(raw_bytes, "ISO-8859-1"),
        F.when(has_bom, len(UTF8_BOM) + 1).otherwise(1),
    )
    invalid_lines = F.filter(
        F.split(body, LINE_BREAK), lambda line: ~is_utf8(F.encode(line, "ISO-8859-1"))
    )
    has_unterminated_line = ~F.substring(body, -1, 1).isin("", "\r", "\n")
    line_ending = (
        F.when(F.size(break_types) == 0, "none")
        .when(F.size(break_types) > 1, "mixed")
        .when(break_types[0] == "\n", "lf")
        .when(break_types[0] == "\r", "cr")
        .when(break_types[0] == "\r\n", "crlf")
    )
    status = (
        F.when(raw_bytes.isNull(), "unreadable")
        .when(~is_utf8(raw_bytes), "not_utf8")
        .when(is_blank(body), "blank")
        .otherwise("ok")
    )
    return (
        files.withColumn("body", latin1_text)
        .withColumn("breaks", F.regexp_extract_all(body, F.lit(LINE_BREAK), 0))
        .withColumn("kinds", F.array_distinct("breaks"))
        .select(
            "file_path",
            status.alias("status"),
            F.length(raw_bytes).cast("bigint").alias("n_bytes"),
            has_bom.alias("has_bom"),
            (F.array_size("breaks") + has_unterminated_line.cast("bigint")).alias(
                "n_lines"
            ),
            F.when(is_utf8(raw_bytes), 0)
            .otherwise(F.array_size(invalid_lines))
            .cast("bigint")
            .alias("invalid_lines"),
            line_ending.alias("line_ending"),
        )
    )


def split_by_encoding(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split files into UTF-8 and non-UTF-8 DataFrames, each with `file_path`, `encoding` and the full `text`.

    Only non-UTF-8 files are sent to Python for GB18030 decoding. A file that is invalid in both
    encodings gets a null `encoding` and is decoded as malformed UTF-8.
    """
    raw_bytes = F.col("file_bytes")
    utf8_files = files.where(is_utf8(raw_bytes)).selectExpr(
        "file_path", "'utf-8' AS encoding", "string(file_bytes) AS text"
    )
    non_utf8_files = (
        files.where(~is_utf8(raw_bytes))
        .withColumn("legacy", decode_gb18030(raw_bytes))
        .select(
            "file_path",
            F.when(F.col("legacy").isNotNull(), "gb18030").alias("encoding"),
            F.coalesce("legacy", decode_utf8(raw_bytes)).alias("text"),
        )
    )
    return utf8_files, non_utf8_files


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest put or delete for each path, breaking ties by the highest `change_id`.

    Deletes are returned with null `file_bytes` and are counted like empty files.
    """
    revision = F.struct("changed_at", "change_id")
    content = F.when(F.col("op") == "put", F.col("file_bytes"))
    return (
        changes.where(F.col("op").isin("put", "delete"))
        .groupBy("file_path")
        .agg(
            F.max(revision).alias("revision"),
            F.max_by(content, revision).alias("file_bytes"),
        )
    )


def build_inverted_index(lines: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return the occurrence count and sorted line numbers for each word and file."""
    return (
        tokenize(lines, dictionary, keep=["file_path", "line_no"])
        .groupBy("word", "file_path")
        .agg(
            F.count("*").alias("cnt"),
            F.sort_array(F.collect_set("line_no")).alias("line_nos"),
        )
    )


def top_tfidf_words(counts: DataFrame, limit: int = 10) -> DataFrame:
    """Return each file's top words by TF-IDF, given word counts per `file_path`.

    Scores are compared at six decimal places so that floating-point error does not affect the ranking.
    """
    counts = checkpoint(counts)
    scored = (
        with_group_totals(counts, ["word"], n_files=F.lit(1))
        .withColumn("all_files", counts.agg(F.count_distinct("file_path")).scalar())
        .where("n_files < all_files")
        .selectExpr("*", "cnt * ln(all_files / n_files) AS score")
    )
    ranked = top_n_per_group(
        scored, [F.round("score", 6).desc(), "word"], limit, by=["file_path"]
    )
    return ranked.select("file_path", "rank_no", "word", "cnt", "n_files", "score")
