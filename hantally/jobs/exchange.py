"""Jobs that import and export word counts. Rejected rows are written to separate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hantally.functions.layouts import LINE_FORMATS
from hantally.operators.counts import MAX_INT32, merge_counts, validate_counts
from hantally.operators.saved_runs import parse_listings
from hantally.sources.listings import write_listings
from hantally.sources.sequence_file import write_sequence_counts
from hantally.sources.storage import checkpoint, check_path_not_exists
from hantally.sources.tables import save_table
from hantally.sources.versions import VersionedFolder


def merge_partials(partial_counts: DataFrame, output: str) -> DataFrame:
    """Sum partial counts into `<output>/counts`; invalid rows go to `<output>/quarantine` with a reason."""
    check_path_not_exists(partial_counts.sparkSession, output)
    valid_df, invalid_df = validate_counts(partial_counts)
    invalid_df.write.parquet(f"{output}/quarantine")
    return save_table(merge_counts(valid_df), f"{output}/counts")


def import_listings(listings: DataFrame, output: str) -> DataFrame:
    """Parse saved listing lines into `<output>/parsed`; malformed lines go to `<output>/quarantine`."""
    check_path_not_exists(listings.sparkSession, output)
    parsed_df = parse_listings(listings)
    parsed_df.where("NOT is_valid").select(*listings.columns).write.parquet(
        f"{output}/quarantine"
    )
    return save_table(
        parsed_df.where("is_valid").select("run_id", "line_no", "word", "cnt"),
        f"{output}/parsed",
    )


def export_sequence_file(counts: DataFrame, output: str) -> str:
    """Write counts to `<output>/counts` in SequenceFile format and return that path.

    Words whose count overflows a 32-bit integer go to the table `<output>/overflow` with their full count.
    """
    check_path_not_exists(counts.sparkSession, output)
    counts = checkpoint(counts)
    fits_int32 = F.col("cnt") <= MAX_INT32
    counts.where(~fits_int32).write.parquet(f"{output}/overflow")
    write_sequence_counts(counts.where(fits_int32), f"{output}/counts")
    return f"{output}/counts"


def export_listings(counts: DataFrame, output: str, overwrite: bool = False) -> str:
    """Export a ranking in all three layouts, one subdirectory each, and return the parent directory.

    Words containing a line break cannot be written as a line and go to the `unwritable` table. Existing
    output is an error unless `overwrite` is set, in which case the export is published as a new version
    so that all layouts are replaced atomically. `read_listing` on `<output>/<layout>` reads the latest version.
    """
    if not overwrite:
        check_path_not_exists(counts.sparkSession, output)
    versions = VersionedFolder(counts.sparkSession, output)
    version_dir = versions.next_path()
    counts = checkpoint(counts)
    has_line_break = F.col("word").rlike("[\r\n]")
    counts.where(has_line_break).write.parquet(f"{version_dir}/unwritable")
    write_listings(
        counts.where(~has_line_break),
        {layout: f"{version_dir}/{layout}" for layout in LINE_FORMATS},
        one_file=["tsv"],
    )
    versions.publish(version_dir)
    return version_dir
