"""Frequency tables that are built or updated incrementally and can resume after an interruption at any point."""

from __future__ import annotations

import math
from collections.abc import Collection
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hantally.functions.numbers import checksum
from hantally.operators.counts import (
    merge_counts,
    validate_counts,
    sum_if,
    word_frequencies,
)
from hantally.operators.dictionary import Dictionary
from hantally.operators.files import file_lines, get_latest_changes
from hantally.operators.joins import LookupTable, get_shuffle_partitions
from hantally.operators.lines import estimate_num_partitions, get_partition_bytes
from hantally.sources.storage import checkpoint
from hantally.sources.store import TableSpec, TableStore
from hantally.sources.tables import ensure_parallelism

# Corpora are partitioned by hash bucket, since null, empty and arbitrary names are not safe as paths.
# Collisions are rare for up to a few hundred corpora. Changing the bucket count requires a rebuild.
CORPUS_BUCKETS = 4096
_MIN_FILE_BUCKETS = 16
# Per-file counting stores the full path with every word, so its input partitions are smaller by this factor.
_FILE_COST = 4
_LOAD, _UNTIL = "load ", "received until "


def _corpus_bucket(corpus: Column) -> Column:
    return F.pmod(F.xxhash64(corpus), F.lit(CORPUS_BUCKETS))


class CorpusCounts:
    """Per-corpus word counts, computed in batches of corpora.

    Each batch's counts and completion markers are committed atomically.
    """

    TABLES = {
        "counts": TableSpec(
            "corpus string, word string, cnt bigint, bucket bigint",
            partition_by="bucket",
        ),
        "finished": TableSpec("corpus string"),
    }

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root, self.TABLES)

    def count(
        self,
        lines: DataFrame,
        dictionary: Dictionary,
        steps: int = 8,
        stop_after: int | None = None,
    ) -> int:
        """Count the pending corpora in up to `steps` batches and return the number of batches processed.

        Each batch scans `lines` once and tokenizes only its own corpora. `stop_after` limits the number
        of batches processed, for time-limited runs; the next call resumes with the remaining corpora.
        """
        pending_df = lines.select("corpus").distinct().subtract(self.finished())
        assignments = LookupTable.measure(
            pending_df.repartitionByRange(steps, "corpus").withColumn(
                "step", F.spark_partition_id()
            )
        )
        batch_ids = sorted(assignments.table.agg(F.collect_set("step")).first()[0])[
            :stop_after
        ]
        for batch_id in batch_ids:
            batch_corpora = LookupTable(
                assignments.table.where(F.col("step") == batch_id).selectExpr(
                    "corpus AS member"
                ),
                assignments.n_bytes,
            )
            batch_lines = batch_corpora.join(
                lines, F.expr("corpus <=> member"), "left_semi"
            )
            counts = word_frequencies(batch_lines, dictionary, by=["corpus"])
            changes = {
                "counts": counts.withColumn("bucket", _corpus_bucket(F.col("corpus"))),
                "finished": batch_corpora.table.toDF("corpus"),
            }
            self.store.commit(changes, "groups", self.store.next_sequence("groups"))
        return len(batch_ids)

    def finished(self) -> DataFrame:
        return self.store.read("finished")

    def read(self) -> DataFrame:
        return self.store.read("counts").drop("bucket")

    def read_corpus(self, corpus: str | None) -> DataFrame:
        """Return the counts for one corpus, scanning only its bucket."""
        corpus_name = F.lit(corpus).cast("string")
        bucket_df = self.store.read("counts").where(
            F.col("bucket") == _corpus_bucket(corpus_name)
        )
        return bucket_df.where(F.col("corpus").eqNullSafe(corpus_name)).select(
            "word", "cnt"
        )


def _sum_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(
        F.sum("initial_cnt").alias("initial_cnt"), F.sum("cnt").alias("cnt")
    )


class FrequencyTable:
    """Word totals seeded from earlier runs, with each named incremental load applied exactly once."""

    TABLES = {
        "totals": TableSpec("word string, initial_cnt bigint, cnt bigint", _sum_totals)
    }

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root, self.TABLES)

    def start_from(self, partial_counts: DataFrame) -> bool:
        """Initialize the totals from the valid partial counts. No-op if already initialized."""
        totals = validate_counts(partial_counts)[0].selectExpr(
            "word", "cnt AS initial_cnt", "cnt"
        )
        return self.store.commit({"totals": totals}, source="start")

    def add_load(self, name: str, lines: DataFrame, dictionary: Dictionary) -> bool:
        """Merge the word counts of `lines` into the totals. Return False if the load is empty or already applied.

        Reusing a load name with different lines raises ValueError, as both adding and skipping them would be wrong.
        """
        source = _LOAD + name
        n_lines, load_checksum = lines.selectExpr("count(*)", checksum("text")).first()
        if n_lines == 0:
            return False
        if self.store.notes().get(source, load_checksum) != load_checksum:
            raise ValueError(
                f"the table already holds the load {name!r}, with other lines"
            )
        counts = word_frequencies(lines, dictionary).selectExpr(
            "word", "bigint(NULL) AS initial_cnt", "cnt"
        )
        return self.store.commit({"totals": counts}, source, note=load_checksum)

    def add_by_month(self, lines: DataFrame, dictionary: Dictionary) -> None:
        """Add one load per calendar month of `received_at`, oldest first.

        Each load's latest timestamp is its high-water mark, so the next call picks up newer lines in the same month.
        """
        prefix = _LOAD + _UNTIL
        stored_watermarks = [
            source.removeprefix(prefix)
            for source in self.store.notes()
            if source.startswith(prefix)
        ]
        latest_by_month = lines.groupBy(F.trunc(F.to_date("received_at"), "month")).agg(
            F.max("received_at").cast("string")
        )
        for month_start, latest_ts in sorted(latest_by_month.collect()):
            month = f"{month_start:%Y-%m}"
            watermarks = sorted(
                end for end in stored_watermarks if end.startswith(month)
            )
            watermarks += [latest_ts] if latest_ts > max(watermarks, default="") else []
            for start, end in pairwise([None, *watermarks]):
                lower_bound = (
                    f"> TIMESTAMP_NTZ '{start}'"
                    if start
                    else f">= TIMESTAMP_NTZ '{month}-01'"
                )
                batch_lines = lines.where(
                    f"received_at {lower_bound} AND received_at <= TIMESTAMP_NTZ '{end}'"
                )
                self.add_load(_UNTIL + end, batch_lines, dictionary)

    def read(self) -> DataFrame:
        """Return `word`, its total `cnt` and its `initial_cnt`, which is null for words first added by a load."""
        return self.store.read("totals")


class FileCounts:
    """Word counts for a set of files, maintained incrementally as files are upserted and deleted.

    Per-file counts are stored alongside the totals, bucketed by path. A change subtracts the file's
    stored counts and adds its new ones, so it reads only one bucket and no other input files.
    """

    TABLES = {
        "totals": TableSpec(
            "word string, cnt bigint", lambda rows: merge_counts(rows).where("cnt != 0")
        ),
        "per_file": TableSpec(
            "bucket bigint, file_path string, word string, cnt bigint",
            lambda rows: merge_counts(rows, by=["bucket", "file_path"]).where(
                "cnt != 0"
            ),
            partition_by="bucket",
        ),
        "revisions": TableSpec(
            "bucket bigint, file_path string, revision struct<changed_at: timestamp_ntz, change_id: bigint>",
            lambda rows: rows.groupBy("bucket", "file_path").agg(
                F.max("revision").alias("revision")
            ),
            partition_by="bucket",
        ),
    }

    def __init__(self, spark: SparkSession, root: str, dictionary: Dictionary):
        self.store = TableStore(spark, root, self.TABLES)
        self.dictionary = dictionary

    def start_from(self, files: DataFrame, n_buckets: int | None = None) -> None:
        """Initialize the counts from a snapshot of the files. No-op if already initialized.

        `n_buckets` defaults to the number of shuffle partitions, with a minimum of `_MIN_FILE_BUCKETS`.
        """
        if not self.store.has_applied("snapshot"):
            n_buckets = n_buckets or max(
                _MIN_FILE_BUCKETS, get_shuffle_partitions(files)
            )
            counts = self._count(files, n_buckets, by_bucket=True)
            # A dictionary too large to broadcast forces a shuffle of the tokens, which loses the bucket partitioning.
            prepartitioned_tables = ["per_file"] if self.dictionary.is_broadcast else []
            self._commit(
                counts, "snapshot", note=str(n_buckets), arranged=prepartitioned_tables
            )

    def apply(self, changes: DataFrame) -> bool:
        """Apply each path's latest change if it is newer than the stored revision. Return False if none are."""
        if not self.store.has_applied("snapshot"):
            raise RuntimeError(
                "store the snapshot with start_from before applying changes to it"
            )
        n_buckets = int(self.store.notes()["snapshot"])
        changes = _with_path_bucket(get_latest_changes(changes), n_buckets)
        applied_revisions = self.store.read_touched("revisions", changes).selectExpr(
            "file_path", "revision AS applied"
        )
        new_changes = checkpoint(
            changes.join(applied_revisions, "file_path", "left").where(
                "applied IS NULL OR revision > applied"
            )
        )
        if new_changes.isEmpty():
            return False
        revisions = LookupTable.measure(
            new_changes.select("bucket", "file_path", "revision")
        )
        stale_counts = revisions.join(
            self.store.read_touched("per_file", revisions.table),
            ["file_path"],
            "left_semi",
        )
        count_deltas = self._count(new_changes, n_buckets).unionByName(
            stale_counts.withColumn("cnt", -F.col("cnt"))
        )
        return self._commit(count_deltas, "changes", revisions=revisions.table)

    def read(self) -> DataFrame:
        """Return a snapshot of the current totals, which stays readable and unchanged after later updates."""
        return self.store.read("totals")

    def _count(
        self, files: DataFrame, n_buckets: int, by_bucket: bool = False
    ) -> DataFrame:
        """Compute per-file counts and buckets, keeping partition size roughly constant at any input size.

        A small file's counts are larger than its text, so the whole file goes to one partition to avoid shuffling them.
        `by_bucket` rounds the partition count up to a multiple of `n_buckets`, so each partition maps to one bucket.
        Files larger than a partition are repartitioned by line, and their counts are aggregated afterwards.
        """
        file_size = F.coalesce(F.octet_length("file_bytes"), F.lit(0))
        is_large = file_size > get_partition_bytes(files) // _FILE_COST
        small_bytes, large_bytes = files.agg(
            sum_if(~is_large, file_size), sum_if(is_large, file_size)
        ).first()

        n_partitions = estimate_num_partitions(files, _FILE_COST, small_bytes)
        if by_bucket:
            n_partitions = n_buckets * math.ceil(n_partitions / n_buckets)
        partition_id = _path_bucket(n_partitions).cast("int")
        # Shuffle before splitting into lines: a scan task buffers all of its shuffle output, and a whole
        # file is smaller than its lines with the path repeated on each.
        lines = file_lines(
            ensure_parallelism(files.where(~is_large)).repartitionById(
                n_partitions, partition_id
            )
        )
        small_file_counts = word_frequencies(
            lines.withColumn("portion", partition_id),
            self.dictionary,
            by=["portion", "file_path"],
        )
        counts = _with_path_bucket(small_file_counts.drop("portion"), n_buckets)
        if not large_bytes:
            return counts

        n_partitions = estimate_num_partitions(files, _FILE_COST, large_bytes)
        lines = ensure_parallelism(file_lines(files.where(is_large))).repartition(
            n_partitions, "file_path", "line_no"
        )
        large_file_counts = _with_path_bucket(
            word_frequencies(lines, self.dictionary, by=["file_path"]), n_buckets
        )
        return counts.unionByName(
            large_file_counts.hint("rebalance", "bucket")
            if by_bucket
            else large_file_counts
        )

    def _commit(
        self,
        per_file_counts: DataFrame,
        source: str,
        note: str = "",
        arranged: Collection[str] = (),
        **extra_tables: DataFrame,
    ) -> bool:
        per_file_counts = checkpoint(per_file_counts)
        changes = {
            "per_file": per_file_counts,
            "totals": per_file_counts.select("word", "cnt"),
            **extra_tables,
        }
        return self.store.commit(
            changes, source, self.store.next_sequence(source), note, arranged
        )


def _path_bucket(n_buckets: int) -> Column:
    return F.pmod(F.xxhash64("file_path"), F.lit(n_buckets))


def _with_path_bucket(rows: DataFrame, n_buckets: int) -> DataFrame:
    return rows.withColumn("bucket", _path_bucket(n_buckets))
