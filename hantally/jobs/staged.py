"""Word counting and ranking as two stages, decoupled by persisted counts.

Stage one writes a SequenceFile that other cluster jobs can read. Stage two ranks those counts into
one `cnt<TAB>word` file. The counts folder is versioned, so partial writes are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hantally.operators.counts import with_length, word_frequencies
from hantally.operators.dictionary import Dictionary
from hantally.operators.ranking import check_not_negative, top_n
from hantally.sources import storage
from hantally.sources.listings import write_single_listing
from hantally.sources.sequence_file import read_sequence_counts, write_sequence_counts
from hantally.sources.text import read_lines
from hantally.sources.versions import VersionedFolder

_RANKED_MARKER = "_RANKED"


def run_count_stage(
    spark: SparkSession,
    text_path: str,
    counts_folder: str,
    dictionary: Dictionary = Dictionary(),
) -> str:
    """Write word counts to a new version of the counts folder and return that version's path."""
    counts = word_frequencies(read_lines(spark, text_path), dictionary)
    versions = VersionedFolder(spark, counts_folder)
    counts_path = versions.next_path()
    write_sequence_counts(counts, counts_path)
    versions.publish(counts_path, _build_lineage(text_path, dictionary))
    return counts_path


def run_rank_stage(
    spark: SparkSession, counts_path: str, ranked_folder: str
) -> DataFrame:
    """Write the ranking of the persisted counts to a single file and return the counts."""
    counts = storage.checkpoint(
        read_sequence_counts(spark, counts_path).selectExpr(
            "word", "bigint(cnt) AS cnt"
        )
    )
    write_single_listing(counts, ranked_folder)
    storage.write_small_file(spark, f"{counts_path}/{_RANKED_MARKER}", ranked_folder)
    return counts


def count_and_rank(
    spark: SparkSession,
    text_path: str,
    counts_folder: str,
    ranked_folder: str,
    dictionary: Dictionary = Dictionary(),
) -> None:
    """Run both stages, failing fast if `ranked_folder` exists.

    If a previous run persisted counts for the same input and dictionary but did not rank them,
    the job resumes from those counts without reading the text.
    """
    storage.check_path_not_exists(spark, ranked_folder)
    counts_path = _find_unranked_counts(
        spark, counts_folder, _build_lineage(text_path, dictionary)
    )
    run_rank_stage(
        spark,
        counts_path or run_count_stage(spark, text_path, counts_folder, dictionary),
        ranked_folder,
    )


def recount_top_words(
    spark: SparkSession,
    text_path: str,
    counts_folder: str,
    ranked_folder: str,
    dictionary: Dictionary = Dictionary(),
    length: int = 0,
    limit: int = 50,
) -> DataFrame:
    """Rerun both stages and return the top `limit` words of `length` characters (0 for all).

    Publishes a new version to both folders, superseding the output of previous runs. The saved
    ranking contains every word, regardless of `length` and `limit`.
    """
    check_not_negative(length=length, limit=limit)
    counts_path = run_count_stage(spark, text_path, counts_folder, dictionary)
    ranking_versions = VersionedFolder(spark, ranked_folder)
    ranking_path = ranking_versions.next_path()
    counts = run_rank_stage(spark, counts_path, ranking_path)
    ranking_versions.publish(ranking_path, {"counts": counts_path})
    return top_n(with_length(counts, length), limit)


def _build_lineage(text_path: str, dictionary: Dictionary) -> dict[str, str]:
    return {"input": text_path, "dictionary": dictionary.fingerprint}


def _find_unranked_counts(
    spark: SparkSession, counts_folder: str, lineage: dict[str, str]
) -> str | None:
    latest = VersionedFolder(spark, counts_folder).current()
    if latest is None or latest.manifest != lineage:
        return None
    return (
        None
        if storage.exists(spark, f"{latest.path}/{_RANKED_MARKER}")
        else latest.path
    )
