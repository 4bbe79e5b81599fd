"""Reports on the tokenizer's output for the corpus lines, overall and per rule."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hantally.functions import patterns
from hantally.operators import coverage
from hantally.operators.counts import count_words
from hantally.operators.dictionary import LEXICON, UNIT_WORDS
from hantally.operators.lines import clean_lines
from hantally.operators.matching import match_entries
from hantally.operators.tokens import extract_pattern_tokens, tokenize
from hantally.plans.inputs import DataFolder


def normalize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank lines with character width and case normalized."""
    return clean_lines(
        DataFolder(spark, data_dir).table("corpus_lines").select("line_id", "text")
    )


def tokenize_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token occurrence with its line ID and position."""
    data = DataFolder(spark, data_dir)
    return tokenize(data.lines(), data.dictionary(), keep=["line_id"], positions=True)


def lexicon_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all lexicon matches at every offset of every line, including stop words."""
    data = DataFolder(spark, data_dir)
    return match_entries(data.lines(), data.dictionary(LEXICON), keep=["line_id"])


def letter_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count runs of Latin letters, including those inside codes and compounds."""
    return count_words(
        extract_pattern_tokens(DataFolder(spark, data_dir).lines(), patterns.LETTER_RUN)
    )


def number_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numbers as written and their comma-separated segments."""
    return count_words(
        extract_pattern_tokens(
            DataFolder(spark, data_dir).lines(),
            patterns.NUMBER,
            patterns.NUMBER_SEGMENT,
        )
    )


def compound_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count model codes, abbreviations and other compounds of letters, digits and connectors."""
    return count_words(
        extract_pattern_tokens(DataFolder(spark, data_dir).lines(), patterns.COMPOUND)
    )


def numeral_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count maximal runs of Chinese numerals."""
    return count_words(
        extract_pattern_tokens(
            DataFolder(spark, data_dir).lines(), patterns.NUMERAL_RUN
        )
    )


def unit_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unit (measure) words that directly follow a number."""
    data = DataFolder(spark, data_dir)
    return coverage.count_units(data.lines(), data.dictionary(UNIT_WORDS))


def uncovered_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Han characters emitted as single-character tokens because no word, numeral or unit covers them."""
    data = DataFolder(spark, data_dir)
    return coverage.count_uncovered(data.lines(), data.dictionary(LEXICON, UNIT_WORDS))


def stop_word_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens removed by each stop word."""
    data = DataFolder(spark, data_dir)
    return coverage.count_stop_words(data.lines(), data.dictionary())
