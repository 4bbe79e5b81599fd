"""Approximate reports based on sketches and sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hantally.operators import sketches
from hantally.operators.counts import word_frequencies
from hantally.operators.dictionary import distinct_words
from hantally.operators.lines import with_publication_date
from hantally.operators.ranking import top_n
from hantally.operators.tokens import tokenize
from hantally.plans.inputs import DataFolder
from hantally.sources.storage import new_temp_path
from hantally.sources.tables import save_table, ensure_parallelism


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the vocabulary size per corpus and overall."""
    data = DataFolder(spark, data_dir)
    tokens = tokenize(data.lines(), data.dictionary(), keep=["corpus"])
    return sketches.estimate_vocabularies(
        sketches.build_vocabulary_sketches(tokens, ["corpus"]), ["corpus"]
    )


def approx_rolling_vocabulary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save one sketch per day and use them to estimate the vocabulary size of each rolling seven-day window."""
    data = DataFolder(spark, data_dir)
    tokens = tokenize(
        with_publication_date(data.lines()), data.dictionary(), keep=["pub_day"]
    )
    daily_sketches = sketches.build_vocabulary_sketches(tokens, ["pub_day"])
    return sketches.estimate_weekly_vocabularies(
        save_table(daily_sketches, output or new_temp_path(spark, "daily-sketches"))
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all heavy hitters (words above 0.1% of tokens) using memory independent of the vocabulary size."""
    data = DataFolder(spark, data_dir)
    return sketches.find_heavy_hitters(tokenize(data.lines(), data.dictionary()))


def approx_watch_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a count-min sketch of all words and use it to estimate the counts of the watchlist words."""
    data = DataFolder(spark, data_dir)
    tokens = tokenize(data.lines(), data.dictionary())
    sketch = save_table(
        sketches.build_count_min_sketch(tokens),
        output or new_temp_path(spark, "count-sketch"),
    )
    return sketches.estimate_counts(sketch, distinct_words(data.table("watch_words")))


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of the counts for each word length."""
    return sketches.estimate_count_quantiles(DataFolder(spark, data_dir).counts())


def sampled_top_words(
    spark: SparkSession, data_dir: str, sampling_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the top 50 words from a random sample of one in `sampling_factor` lines."""
    data = DataFolder(spark, data_dir)
    sample = ensure_parallelism(
        sketches.sample_stored_rows(data.table("corpus_lines"), sampling_factor, seed)
    )
    top_words = top_n(word_frequencies(sample, data.dictionary()))
    return top_words.selectExpr(
        "rank_no", "word", f"cnt * {sampling_factor} AS cnt_estimate"
    )
