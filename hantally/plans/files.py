"""Validation, word count and indexing reports over the table of input files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hantally.jobs.incremental import FileCounts
from hantally.jobs.intake import check_files, count_mixed_encodings
from hantally.operators.counts import word_frequencies
from hantally.operators.files import top_tfidf_words, build_inverted_index
from hantally.plans.inputs import DataFolder
from hantally.sources.storage import new_temp_path
from hantally.sources.tables import save_table


def audit_text_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report which files are unreadable, blank or not UTF-8, and save a quarantine list."""
    return check_files(
        DataFolder(spark, data_dir).table("text_files"),
        output or new_temp_path(spark, "file-audit"),
    )


def mixed_encoding_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words across UTF-8 and GB18030 files, and save a list of the files in neither encoding."""
    data = DataFolder(spark, data_dir)
    return count_mixed_encodings(
        data.table("text_files"),
        output or new_temp_path(spark, "encodings"),
        data.dictionary(),
    )


def file_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten words of each file by TF-IDF."""
    data = DataFolder(spark, data_dir)
    return top_tfidf_words(
        word_frequencies(data.file_lines(), data.dictionary(), by=["file_path"])
    )


def word_file_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an inverted index from words to files and lines, and save it as a new table."""
    data = DataFolder(spark, data_dir)
    return save_table(
        build_inverted_index(data.file_lines(), data.dictionary()),
        output or new_temp_path(spark, "word-index"),
    )


def refresh_changed_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the file changes to the stored word counts and return the updated counts with their previous values."""
    data = DataFolder(spark, data_dir)
    store = FileCounts(
        spark, output or new_temp_path(spark, "file-counts"), data.dictionary()
    )
    store.start_from(data.table("text_files"))
    previous_counts = store.read().withColumnRenamed("cnt", "cnt_before")
    store.apply(data.table("file_changes"))
    return previous_counts.join(store.read(), "word", "right").fillna(0, "cnt_before")
