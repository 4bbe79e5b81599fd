"""Word frequency distributions by length, count and rank."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hantally.functions.text import detect_script
from hantally.operators.joins import grand_total, get_shuffle_partitions
from hantally.operators.ranking import count_order, top_n_per_group, with_running_totals
from hantally.sources.storage import checkpoint

_RANKS_PER_BLOCK = 1 << 16


def top_words_per_length(
    counts: DataFrame, limit: int = 50, max_length: int = 7
) -> DataFrame:
    """Return the most frequent words for each `word_length` up to `max_length`. Length 0 holds the overall ranking."""
    by_length = counts.withColumn(
        "word_length", F.explode(F.array(F.lit(0), F.length("word")))
    )
    ranked = top_n_per_group(
        by_length.where(F.col("word_length") <= max_length),
        count_order(),
        limit,
        by=["word_length"],
    )
    return ranked.select("word_length", "rank_no", "word", "cnt")


def compute_length_profile(counts: DataFrame) -> DataFrame:
    """Return the vocabulary size, token total and most frequent word for each script and word length."""
    return counts.groupBy(
        detect_script("word").alias("script"), F.length("word").alias("word_length")
    ).agg(
        F.count("*").alias("vocabulary_size"),
        F.sum("cnt").alias("token_total"),
        F.min_by("word", F.struct(-F.col("cnt"), "word")).alias("top_word"),
    )


def compute_frequency_spectrum(counts: DataFrame) -> DataFrame:
    """Return the number of words with each count, and the words and tokens retained with that count as a minimum."""
    histogram = counts.groupBy("cnt").agg(F.count("*").alias("n_words"))
    return with_running_totals(
        histogram,
        [F.desc("cnt")],
        words_kept=F.col("n_words"),
        tokens_kept=F.expr("n_words * cnt"),
    )


def compute_coverage_curve(counts: DataFrame) -> DataFrame:
    """Return the minimum number of top-ranked words needed to cover each integer percentage of the tokens."""
    counts = checkpoint(counts)
    # Emit a row for each percentage threshold that the running total reaches when this word is added.
    return (
        with_running_totals(
            counts, count_order(), n_words=F.lit(1), covered_cnt=F.col("cnt")
        )
        .withColumn("total", grand_total(counts))
        .selectExpr("*", "int((covered_cnt - cnt) * 100 div total) + 1 AS low")
        .selectExpr("*", "int(covered_cnt * 100 div total) AS high")
        .where("low <= high")
        .selectExpr(
            "explode(sequence(low, high)) AS pct",
            "n_words",
            "covered_cnt",
            "word AS last_word",
        )
    )


def fit_zipf(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a least-squares regression of log count on log rank for each group with at least two distinct counts.

    Words with equal counts have consecutive ranks, so only the distinct counts are sorted. The ranks
    are then expanded in blocks to avoid skew, since half of a vocabulary may have a count of 1.
    """
    histogram = counts.groupBy(*by, "cnt").agg(F.count("*").alias("n_words"))
    points = (
        with_running_totals(histogram, [F.desc("cnt")], by, last_rank=F.col("n_words"))
        .selectExpr(
            "*",
            f"explode(sequence(last_rank - n_words + 1, last_rank, {_RANKS_PER_BLOCK}L)) AS block",
        )
        .repartition(get_shuffle_partitions(counts), *by, "block")
        .selectExpr(
            "*",
            f"explode(sequence(block, least(block + {_RANKS_PER_BLOCK - 1}, last_rank))) AS rank_no",
        )
        .selectExpr("*", "ln(cnt) AS y", "ln(rank_no) AS x")
    )
    return (
        points.groupBy(*by)
        .agg(
            F.count("*").alias("vocabulary_size"),
            F.regr_slope("y", "x").alias("slope"),
            F.regr_intercept("y", "x").alias("intercept"),
            F.regr_r2("y", "x").alias("r_squared"),
            F.expr("min(cnt) < max(cnt) AS varies"),
        )
        .where("varies")
        .drop("varies")
    )
