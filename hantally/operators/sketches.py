"""Approximate statistics from sketches whose size does not grow with the text or its vocabulary."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hantally.operators.joins import grand_total, get_shuffle_partitions
from hantally.operators.timelines import DAYS_PER_WEEK
from hantally.session import default_settings
from hantally.sources.storage import checkpoint

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_PRECISION = 14
# Above this many groups, a task falls back to sort-based aggregation. Spark's default is 128; 4096 sketches take 64 MB.
_SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}

# Each count-min row overestimates by less than e / width of the token total (1 in 48,000), with
# probability at least 1 - 1/e; the estimate is the minimum across rows.
COUNT_MIN_WIDTH = 1 << 17
COUNT_MIN_DEPTH = 5


def build_vocabulary_sketches(tokens: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute, per group, the exact `token_total` and a mergeable HyperLogLog `sketch` of its words."""
    sketch = F.hll_sketch_agg("word", HLL_PRECISION).alias("sketch")
    with default_settings(tokens.sparkSession, _SKETCH_AGGREGATION_CONF):
        return checkpoint(
            tokens.groupBy(*by).agg(F.count("*").alias("token_total"), sketch)
        )


def estimate_vocabularies(sketches: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each group's token total and estimated vocabulary size, plus an `is_total` row for their union."""
    per_group = (
        sketches.groupBy(*by)
        .agg(*_sketch_union_aggregates())
        .select(F.lit(False).alias("is_total"), "*")
    )
    overall = sketches.agg(*_sketch_union_aggregates()).withColumn(
        "is_total", F.lit(True)
    )
    return per_group.unionByName(overall, allowMissingColumns=True)


def estimate_weekly_vocabularies(daily_sketches: DataFrame) -> DataFrame:
    """Return the trailing seven-day token total and estimated vocabulary size for each day with a sketch."""
    return (
        daily_sketches.withColumn("lag", F.explode(F.lit(list(range(DAYS_PER_WEEK)))))
        .groupBy(F.date_add("pub_day", "lag").alias("pub_day"))
        .agg(*_sketch_union_aggregates(), F.expr("min(lag) = 0 AS has_text"))
        .where("has_text")
        .selectExpr("pub_day", "token_total AS week_tokens", "vocabulary_estimate")
    )


def find_heavy_hitters(tokens: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find every word that accounts for at least 1 / `one_in` of all tokens, using a frequent-items sketch.

    The sketch tracks 20 * `one_in` words. It never underestimates, and overestimates by less than
    a seventh of the threshold. Sketches are merged with a two-level tree aggregation, so no task
    receives one from every input partition. Empty input has no sketch to merge and returns no rows.
    """
    max_items_tracked = 20 * one_in
    fan_in = math.isqrt(get_shuffle_partitions(tokens)) * 8
    return (
        tokens.withColumn("branch", F.spark_partition_id() % fan_in)
        .groupBy("branch")
        .agg(
            F.expr(f"approx_top_k_accumulate(word, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n_tokens"),
        )
        .groupBy(F.expr("n_tokens > 0 AS has_tokens"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("n_tokens").alias("token_total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {2 * one_in})) AS (word, cnt_estimate)",
            "token_total",
        )
        .where(f"cnt_estimate * {one_in} >= token_total")
    )


def build_count_min_sketch(tokens: DataFrame) -> DataFrame:
    """Build a count-min sketch as rows of `depth`, `cell` and `cnt`. Sketches are merged by summing `cnt`."""
    return (
        tokens.select(_explode_sketch_cells())
        .groupBy("depth", "cell")
        .agg(F.count("*").alias("cnt"))
    )


def estimate_counts(sketch: DataFrame, words: DataFrame) -> DataFrame:
    """Estimate the count of each distinct `word` from a count-min sketch, which never underestimates."""
    return (
        words.select("word", _explode_sketch_cells())
        .join(sketch, ["depth", "cell"], "left")
        .groupBy("word")
        .agg(F.expr("min(coalesce(cnt, 0)) AS cnt_estimate"))
        .withColumn("token_total", grand_total(sketch.where("depth = 0")))
    )


def estimate_count_quantiles(
    counts: DataFrame,
    percentiles: Sequence[int] = (50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate count percentiles for each word length, with a relative rank error of at most 1 / `accuracy`."""
    quantiles = F.percentile_approx("cnt", [pct / 100 for pct in percentiles], accuracy)
    return (
        counts.groupBy(F.length("word").alias("word_length"))
        .agg(F.count("*").alias("vocabulary_size"), quantiles.alias("cnt_estimate"))
        .withColumn("pct", F.lit(list(percentiles)))
        .selectExpr(
            "word_length", "vocabulary_size", "inline(arrays_zip(pct, cnt_estimate))"
        )
        .select("word_length", "pct", "vocabulary_size", "cnt_estimate")
    )


def sample_stored_rows(parquet_df: DataFrame, one_in: int, seed: int) -> DataFrame:
    """Sample each row of a Parquet scan with probability 1 / `one_in`, treating duplicates independently.

    Sampling uses a hash of the row's file and row index. Unlike `DataFrame.sample`, it returns the
    same rows regardless of how the files are split across tasks.
    """
    row_hash = F.xxhash64(
        F.lit(seed), "_metadata.file_name", "_metadata.file_size", "_metadata.row_index"
    )
    return parquet_df.where(F.pmod(row_hash, F.lit(one_in)) == 0)


def _sketch_union_aggregates() -> list[Column]:
    return [
        F.expr("coalesce(sum(token_total), 0) AS token_total"),
        F.expr(
            "hll_sketch_estimate(hll_union_agg(sketch, true)) AS vocabulary_estimate"
        ),
    ]


def _explode_sketch_cells() -> Column:
    cells = (
        F.expr(f"pmod(xxhash64({depth}, word), {COUNT_MIN_WIDTH})")
        for depth in range(COUNT_MIN_DEPTH)
    )
    return F.posexplode(F.array(*cells)).alias("depth", "cell")
