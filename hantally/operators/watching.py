"""Concordances and sessionized mentions for the words on a watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hantally.functions.text import normalize
from hantally.operators.dictionary import Dictionary, distinct_words
from hantally.operators.joins import LookupTable
from hantally.operators.lines import deduplicate_lines
from hantally.operators.tokens import tokenize

_MAX_PREFILTER_BYTES = 32 << 10


def build_watchlist(words: DataFrame) -> LookupTable:
    """Build a lookup table of distinct watchlist words, normalized the same way as the text."""
    return LookupTable.measure(distinct_words(words))


def build_concordance(
    lines: DataFrame, dictionary: Dictionary, watchlist: LookupTable, width: int = 10
) -> DataFrame:
    """Return each watchlist token with up to `width` characters of context on each side.

    Lines are deduplicated by `line_id`. Only those containing a watchlist word are shuffled and tokenized,
    unless the watchlist is so large that this substring prefilter would cost more than it saves.
    """
    if watchlist.n_bytes <= _MAX_PREFILTER_BYTES:
        words = watchlist.table.agg(F.collect_list("word")).scalar()
        lines = lines.withColumn("words", words).where(
            F.exists(
                F.array(normalize("text")),
                lambda text: F.exists("words", lambda word: text.contains(word)),
            )
        )
    lines = deduplicate_lines(lines).where("text IS NOT NULL")
    hits = (
        watchlist.join(
            tokenize(lines, dictionary, keep=["line_id"], positions=True),
            ["word"],
            "left_semi",
        )
        .groupBy("line_id")
        .agg(F.collect_list(F.struct("start_pos", "word")).alias("hits"))
    )
    return (
        hits.join(lines.hint("merge"), "line_id")
        .withColumn("characters", F.split(normalize("text"), ""))
        .selectExpr("line_id", "characters", "inline(hits)")
        .selectExpr("*", f"least(start_pos - 1, {width}) AS n_left")
        .selectExpr(
            "line_id",
            "start_pos",
            "word",
            "array_join(slice(characters, start_pos - n_left, n_left), '') AS left_text",
            f"array_join(slice(characters, start_pos + length(word), {width}), '') AS right_text",
        )
    )


def aggregate_mentions(
    lines: DataFrame, dictionary: Dictionary, watchlist: LookupTable, gap_hours: int
) -> DataFrame:
    """Aggregate mentions of each watchlist word into tumbling windows of `gap_hours`.

    Mentions in the same window always belong to the same episode, so each word needs at most one
    row per window, regardless of its frequency.
    """
    tokens = tokenize(
        lines.where("published_at IS NOT NULL"), dictionary, keep=["published_at"]
    )
    time_bucket = F.expr(
        f"floor((unix_date(to_date(published_at)) * 24L + hour(published_at)) / {gap_hours})"
    ).alias("slot")
    return (
        watchlist.join(tokens, ["word"], "left_semi")
        .groupBy("word", time_bucket)
        .agg(
            F.min("published_at").alias("started_at"),
            F.max("published_at").alias("ended_at"),
            F.count("*").alias("cnt"),
        )
        .drop("slot")
    )


def merge_episodes(episodes: DataFrame, gap_hours: int) -> DataFrame:
    """Merge each word's time intervals that overlap or are at most `gap_hours` apart."""
    word_window = Window.partitionBy("word").orderBy("started_at", "ended_at")
    previous_max_end = F.max("ended_at").over(
        word_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        episodes.withColumn(
            "after_gap",
            F.col("started_at")
            > previous_max_end + F.expr(f"INTERVAL {gap_hours} HOURS"),
        )
        .withColumn("episode", F.count_if("after_gap").over(word_window))
        .groupBy("word", "episode")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("cnt").alias("cnt"),
        )
        .drop("episode")
    )
