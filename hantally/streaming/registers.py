"""Streaming jobs that track when words occur. Late data updates the results however late it arrives."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hantally.operators.dictionary import Dictionary
from hantally.operators.tokens import tokenize
from hantally.operators.watching import (
    aggregate_mentions,
    merge_episodes,
    build_watchlist,
)
from hantally.sources.store import TableSpec
from hantally.streaming.job import StreamJob

EPISODE_GAP_HOURS = 6

_OCCURRENCE_COLUMNS = ["published_at", "line_id", "corpus"]


def _get_first_occurrences(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("word")
        .agg(F.min(F.struct(*_OCCURRENCE_COLUMNS)).alias("first"))
        .select("word", "first.*")
    )


class FirstSeenWords(StreamJob):
    """Tracks the earliest published line containing each word, breaking ties by lowest `line_id`."""

    TABLES = {
        "register": TableSpec(
            "word string, published_at timestamp_ntz, line_id bigint, corpus string",
            _get_first_occurrences,
        )
    }

    def __init__(
        self, spark: SparkSession, root: str, dictionary: Dictionary = Dictionary()
    ):
        super().__init__(spark, root)
        self.dictionary = dictionary

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        return {
            "register": tokenize(
                batch_df.where("published_at IS NOT NULL"),
                self.dictionary,
                keep=_OCCURRENCE_COLUMNS,
            )
        }

    def first_days(self) -> DataFrame:
        """Return each word's first occurrence, with `published_at` converted to the date column `first_day`."""
        return self.read().selectExpr(
            "word", "to_date(published_at) AS first_day", "line_id", "corpus"
        )


class WatchEpisodes(StreamJob):
    """Sessionizes mentions of each watched word into episodes, separated by gaps of more than six hours.

    A late-arriving line can extend an episode or merge two; superseded episodes are removed from the table.
    """

    TABLES = {
        "episodes": TableSpec(
            "word string, started_at timestamp_ntz, ended_at timestamp_ntz, cnt bigint",
            lambda rows: merge_episodes(rows, EPISODE_GAP_HOURS),
        )
    }

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        dictionary: Dictionary,
        watch_words: DataFrame,
    ):
        super().__init__(spark, root)
        self.dictionary = dictionary
        self.watched = build_watchlist(watch_words)

    def changes(self, batch_df: DataFrame) -> Mapping[str, DataFrame]:
        return {
            "episodes": aggregate_mentions(
                batch_df, self.dictionary, self.watched, EPISODE_GAP_HOURS
            )
        }
