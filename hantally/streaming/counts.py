"""Streaming jobs that maintain word frequency tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hantally.functions.numbers import checksum
from hantally.operators.counts import (
    merge_counts,
    validate_counts,
    word_and_line_frequencies,
    word_frequencies,
)
from hantally.operators.dictionary import Dictionary
from hantally.operators.edits import (
    build_temporal_dictionary,
    initial_states,
    validate_edits,
)
from hantally.operators.lines import with_publication_date, deduplicate_lines
from hantally.operators.ranking import top_n
from hantally.sources.store import TableSpec
from hantally.sources.tables import SCHEMAS
from hantally.streaming.job import StreamJob

_COUNTS_TABLE = TableSpec("word string, cnt bigint", merge_counts)
_ID_BUCKET_EXPR = "pmod(shiftright(line_id, 24), 1024) AS bucket"


class FolderTopWords(StreamJob):
    """Maintains running word counts for a text stream and publishes the top N words after each micro-batch."""

    TABLES = {
        "top": TableSpec("rank_no bigint, word string, cnt bigint", replace=True),
        "counts": _COUNTS_TABLE,
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dictionary: Dictionary = Dictionary(),
        limit: int = 50,
    ):
        super().__init__(spark, root)
        self.dictionary = dictionary
        self.limit = limit

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        return {"counts": word_frequencies(batch_df, self.dictionary)}

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        super().apply_batch(batch_df, batch_id)
        self.store.commit(
            {"top": top_n(self.read("counts"), self.limit)}, "top list", batch_id
        )


def _sum_counts_and_lines(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(
        F.sum("cnt").alias("cnt"), F.sum("n_lines").alias("n_lines")
    )


class WordCounts(StreamJob):
    """Counts words in a stream, deduplicating on `line_id` however late a duplicate arrives.

    Processed IDs are stored in a table committed with the counts. IDs are bucketed by range, so with
    sequential IDs each micro-batch is checked against only one or two buckets.
    """

    TABLES = {
        "counts": TableSpec(
            "word string, cnt bigint, n_lines bigint", _sum_counts_and_lines
        ),
        "seen": TableSpec("line_id bigint, bucket bigint", partition_by="bucket"),
    }

    def __init__(
        self, spark: SparkSession, root: str, dictionary: Dictionary = Dictionary()
    ):
        super().__init__(spark, root)
        self.dictionary = dictionary

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        seen_df = self.store.read_touched("seen", batch_df.selectExpr(_ID_BUCKET_EXPR))
        new_lines_df = (
            deduplicate_lines(batch_df)
            .join(seen_df, "line_id", "left_anti")
            .withColumn("copies", F.lit(1))
        )
        counts_df = word_and_line_frequencies(
            new_lines_df, self.dictionary, drawn_from=batch_df
        )
        return {
            "counts": counts_df,
            "seen": new_lines_df.selectExpr("line_id", _ID_BUCKET_EXPR),
        }


class DailyCounts(StreamJob):
    """Counts words per publication date. Undated and late-arriving lines are quarantined in `set_aside`.

    Lateness depends on a line's own timestamps, not a watermark, so batch boundaries do not affect the result.
    """

    TABLES = {
        "counts": TableSpec(
            "pub_day date, word string, cnt bigint",
            lambda rows: merge_counts(rows, by=["pub_day"]),
            "pub_day",
        ),
        "set_aside": TableSpec(f"{SCHEMAS['corpus_lines']}, reason string"),
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dictionary: Dictionary = Dictionary(),
        grace_hours: int = 24,
    ):
        super().__init__(spark, root)
        self.dictionary = dictionary
        self.grace_hours = grace_hours

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        reason_expr = f"""
            CASE WHEN published_at IS NULL THEN 'undated'
                 WHEN received_at > published_at + INTERVAL {self.grace_hours} HOURS THEN 'late' END
        """
        lines_df = batch_df.withColumn("reason", F.expr(reason_expr))
        return {
            "counts": word_frequencies(
                with_publication_date(lines_df.where("reason IS NULL")),
                self.dictionary,
                by=["pub_day"],
            ),
            "set_aside": lines_df.where("reason IS NOT NULL"),
        }


def _sum_partials(rows: DataFrame) -> DataFrame:
    return rows.groupBy("word").agg(
        F.sum("cnt").alias("cnt"),
        F.sum("n_rows").alias("n_rows"),
        F.max("last_batch_id").alias("last_batch_id"),
    )


class PartialCountTotals(StreamJob):
    """Aggregates partial counts from other jobs into totals and quarantines invalid rows."""

    TABLES = {
        "totals": TableSpec(
            "word string, cnt bigint, n_rows bigint, last_batch_id bigint",
            _sum_partials,
        ),
        "quarantine": TableSpec(f"{SCHEMAS['partial_counts']}, reason string"),
    }

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        valid_df, invalid_df = validate_counts(batch_df)
        totals_df = valid_df.selectExpr(
            "word", "cnt", "1L AS n_rows", "batch_id AS last_batch_id"
        )
        return {"totals": totals_df, "quarantine": invalid_df}


class LiveDictionaryCounts(StreamJob):
    """Counts words while the word lists change, tokenizing each line with the dictionary as of its `received_at`.

    `read_edits` returns the full edit log and is called for every micro-batch, so new edits need no
    restart. An edit must be in the log before the lines it applies to are processed.
    """

    TABLES = {"counts": _COUNTS_TABLE}

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        word_lists: Mapping[str, DataFrame],
        read_edits: Callable[[], DataFrame],
    ):
        super().__init__(spark, root)
        self.initial_states = initial_states(word_lists)
        self.read_edits = read_edits
        self._dictionary = Dictionary()
        self._log_checksum = None

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        return {"counts": word_frequencies(batch_df, self._current_dictionary())}

    def _current_dictionary(self) -> Dictionary:
        """Return the cached temporal dictionary, rebuilding it only when the edit log has changed."""
        edits_df = self.read_edits()
        (log_checksum,) = edits_df.selectExpr(checksum("*")).first()
        if log_checksum != self._log_checksum:
            states_df = self.initial_states.unionByName(validate_edits(edits_df)[0])
            self._dictionary, self._log_checksum = (
                build_temporal_dictionary(states_df, clock="received_at"),
                log_checksum,
            )
        return self._dictionary
