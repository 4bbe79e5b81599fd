"""Reports for maintaining the word lists and measuring their coverage of the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hantally.jobs.dictionaries import DictionaryStore, clean_word_lists
from hantally.operators import coverage, edits, grams
from hantally.operators.dictionary import LEXICON, UNIT_WORDS
from hantally.plans.inputs import DataFolder
from hantally.sources.storage import new_temp_path


def audit_dictionaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report empty, unusable, stop-listed and duplicate entries in the three word lists, and save cleaned lists."""
    return clean_word_lists(
        DataFolder(spark, data_dir).word_lists(),
        output or new_temp_path(spark, "clean-lists"),
    )


def apply_dictionary_edits(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the edit log into the stored word lists and return the result."""
    data = DataFolder(spark, data_dir)
    store = DictionaryStore(spark, output or new_temp_path(spark, "dictionaries"))
    store.start_from(data.word_lists())
    store.apply(data.table("dictionary_edits"))
    return store.words()


def dictionary_edit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word counts that would change if the pending edits were applied."""
    data = DataFolder(spark, data_dir)
    return edits.compute_edit_impact(
        data.lines(), data.word_lists(), data.table("dictionary_edits")
    )


def lexicon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match frequency and recency of each lexicon entry, including unused entries."""
    data = DataFolder(spark, data_dir)
    return coverage.compute_entry_usage(
        data.table("corpus_lines"), data.dictionary(LEXICON)
    )


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dictionary coverage of each corpus's Chinese text."""
    data = DataFolder(spark, data_dir)
    return coverage.compute_coverage(
        data.lines(), data.dictionary(LEXICON, UNIT_WORDS), by=["corpus"]
    )


def new_word_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Han n-grams that are likely to be words but are missing from the lexicon."""
    data = DataFolder(spark, data_dir)
    return grams.find_word_candidates(data.lines(), data.table(LEXICON))


def missed_hand_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count manually annotated words that the tokenizer misses, as candidates for the lexicon."""
    data = DataFolder(spark, data_dir)
    return coverage.count_missed_words(
        data.table("corpus_lines"), data.table("line_labels"), data.dictionary()
    )
