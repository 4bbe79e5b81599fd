"""Reports that merge, export, import, validate and incrementally update stored frequency tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hantally.functions.layouts import LINE_FORMATS
from hantally.jobs import exchange
from hantally.jobs.incremental import CorpusCounts, FrequencyTable
from hantally.operators import nesting, saved_runs
from hantally.operators.counts import merge_counts, validate_counts
from hantally.plans.inputs import DataFolder
from hantally.sources.listings import read_listing_lines
from hantally.sources.sequence_file import read_sequence_counts
from hantally.sources.storage import new_temp_path


def merge_partial_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the partial counts from earlier tasks, and save the merged table and the invalid rows."""
    partial_counts = DataFolder(spark, data_dir).table("partial_counts")
    return exchange.merge_partials(
        partial_counts, output or new_temp_path(spark, "merged-counts")
    )


def sequence_file_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the merged counts to a SequenceFile and read them back. Also save the words whose counts overflow."""
    export_path = exchange.export_sequence_file(
        _load_merged_counts(spark, data_dir),
        output or new_temp_path(spark, "sequence-file"),
    )
    return read_sequence_counts(spark, export_path)


def export_count_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the ranking of the merged counts in all three text formats and return the exported lines."""
    export_path = exchange.export_listings(
        _load_merged_counts(spark, data_dir), output or new_temp_path(spark, "listings")
    )
    listings = (
        read_listing_lines(spark, f"{export_path}/{name}").withColumn(
            "layout", F.lit(name)
        )
        for name in LINE_FORMATS
    )
    return reduce(DataFrame.unionByName, listings).select(
        "layout", "line_no", "line_text"
    )


def parse_saved_listings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse the listings from earlier runs into a typed table, and save the table and the malformed lines."""
    listings = DataFolder(spark, data_dir).table("saved_listings")
    return exchange.import_listings(
        listings, output or new_temp_path(spark, "parsed-listings")
    )


def audit_saved_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each saved listing's totals and whether it is well-formed, sorted and free of duplicate words."""
    return saved_runs.audit_runs(DataFolder(spark, data_dir).table("saved_listings"))


def compare_saved_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each saved listing against the previous one for added or removed words and count or rank changes."""
    return saved_runs.compare_runs(DataFolder(spark, data_dir).table("saved_listings"))


def nested_count_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words with a lower count than a longer word that contains them in the same saved listing."""
    counts = saved_runs.count_words_per_run(
        DataFolder(spark, data_dir).table("saved_listings")
    )
    return nesting.find_undercounts(counts, by=["run_id"])


def resumable_corpus_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store and return word counts per corpus. Reusing an interrupted run's `output` skips completed corpora."""
    data = DataFolder(spark, data_dir)
    store = CorpusCounts(spark, output or new_temp_path(spark, "corpus-counts"))
    store.count(data.lines(), data.dictionary(), steps=2)
    return store.read()


def upsert_frequency_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert each month's new word counts into the totals from earlier runs and return the result."""
    data = DataFolder(spark, data_dir)
    table = FrequencyTable(spark, output or new_temp_path(spark, "frequency-table"))
    table.start_from(data.table("partial_counts"))
    table.add_by_month(data.lines(), data.dictionary())
    return table.read()


def _load_merged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    valid_counts, _ = validate_counts(
        DataFolder(spark, data_dir).table("partial_counts")
    )
    return merge_counts(valid_counts)
