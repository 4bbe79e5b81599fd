"""Vocabulary statistics: frequency distributions, trends over time and corpus comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hantally.operators import corpora, distributions, timelines
from hantally.operators.counts import summarize, word_and_line_frequencies
from hantally.operators.watching import build_concordance, build_watchlist
from hantally.plans.inputs import DataFolder


def overall_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total token count and distinct word count across all lines."""
    return summarize(DataFolder(spark, data_dir).counts())


def word_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vocabulary size and token count by script and word length."""
    return distributions.compute_length_profile(DataFolder(spark, data_dir).counts())


def frequency_spectrum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words at each frequency and how much each minimum-count threshold would retain."""
    return distributions.compute_frequency_spectrum(
        DataFolder(spark, data_dir).counts()
    )


def cumulative_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of top words needed to cover each percentage of all tokens."""
    return distributions.compute_coverage_curve(DataFolder(spark, data_dir).counts())


def zipf_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Zipf's law to each corpus. A steeper slope indicates a more concentrated vocabulary."""
    return distributions.fit_zipf(
        DataFolder(spark, data_dir).counts("corpus"), by=["corpus"]
    )


def corpus_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line count, token count and vocabulary size per corpus and overall."""
    data = DataFolder(spark, data_dir)
    return corpora.totals_by_corpus(data.table("corpus_lines"), data.counts("corpus"))


def word_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each word's dispersion across corpora, to distinguish stop-word candidates from jargon."""
    data = DataFolder(spark, data_dir)
    raw_lines = data.table("corpus_lines")
    counts = word_and_line_frequencies(
        raw_lines, data.dictionary(), by=["corpus"], combine_copies=True
    )
    return corpora.compute_dispersion(counts)


def corpus_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words that are significantly more frequent in each corpus than in the rest."""
    return corpora.extract_keywords(DataFolder(spark, data_dir).counts("corpus"))


def corpus_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise corpus similarity by vocabulary and by word counts."""
    return corpora.compute_corpus_similarity(
        DataFolder(spark, data_dir).counts("corpus")
    )


def vocabulary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative token count and vocabulary size by day."""
    return timelines.compute_vocabulary_growth(
        DataFolder(spark, data_dir).daily_counts()
    )


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 50 trending words relative to the preceding week."""
    return timelines.find_trending_words(DataFolder(spark, data_dir).daily_counts())


def top_list_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that enter or leave the daily top 50, to show how quickly a saved ranking goes stale."""
    return timelines.compute_top_n_turnover(DataFolder(spark, data_dir).daily_counts())


def watch_word_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily frequency series for each watchlist word."""
    data = DataFolder(spark, data_dir)
    return timelines.build_watchlist_timeline(
        data.lines(), data.dictionary(), build_watchlist(data.table("watch_words"))
    )


def watch_word_concordance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every occurrence of a watchlist word with its surrounding context."""
    data = DataFolder(spark, data_dir)
    return build_concordance(
        data.table("corpus_lines"),
        data.dictionary(),
        build_watchlist(data.table("watch_words")),
    )
