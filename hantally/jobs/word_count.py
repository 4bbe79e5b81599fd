"""The main jobs: count the words of a text, rank them and save the ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hantally.operators.counts import word_frequencies
from hantally.operators.dictionary import Dictionary
from hantally.operators.lines import to_lines
from hantally.operators.ranking import check_not_negative, top_n
from hantally.sources.listings import read_listing, write_listings
from hantally.sources.storage import check_path_not_exists
from hantally.sources.tables import save_table
from hantally.sources.text import DEFAULT_PRESET, read_lines, resolve_input


def save_ranking(
    lines: DataFrame,
    output: str,
    dictionary: Dictionary = Dictionary(),
    length: int = 0,
    ascending: bool = False,
) -> DataFrame:
    """Save the full ranking of words with `length` characters (0 for all) and return the counts.

    Writes `(word,cnt)` lines to `<output>/tuple` and `word:cnt` lines to `<output>/colon`. Fails
    before reading any text if `output` exists.
    """
    check_path_not_exists(lines.sparkSession, output)
    counts = word_frequencies(lines, dictionary, length=length)
    return write_listings(
        counts,
        {layout: f"{output}/{layout}" for layout in ("tuple", "colon")},
        ascending,
    )


def rank_text_files(
    spark: SparkSession,
    output: str,
    dictionary: Dictionary = Dictionary(),
    path: str | None = None,
    preset: str = DEFAULT_PRESET,
    base: str | None = None,
) -> DataFrame:
    """Save the word ranking for `path` (default: `<base>/<preset>.txt`), then read it back and return it."""
    save_ranking(
        read_lines(spark, resolve_input(path, preset, base)), output, dictionary
    )
    return read_ranking(spark, output)


def read_ranking(spark: SparkSession, output: str) -> DataFrame:
    """Read a ranking written by `save_ranking` as `word`, `cnt` and `rank_no` columns."""
    return read_listing(spark, f"{output}/tuple", "tuple").selectExpr(
        "word", "cnt", "line_no AS rank_no"
    )


def top_words(
    lines: DataFrame,
    output: str,
    dictionary: Dictionary = Dictionary(),
    length: int = 0,
    limit: int = 50,
    ascending: bool = False,
) -> DataFrame:
    """Save the full ranking and return its first `limit` words (0 for all) with a `vocabulary_size` column."""
    check_not_negative(length=length, limit=limit)
    ranking = save_ranking(lines, output, dictionary, length, ascending)
    return top_n(ranking, limit, ascending).withColumn(
        "vocabulary_size", ranking.agg(F.count("*")).scalar()
    )


def count_column(
    df: DataFrame,
    column: str,
    output: str,
    dictionary: Dictionary = Dictionary(),
    by: Sequence[str] = (),
) -> DataFrame:
    """Count the words in a text column per group and write the counts to a new Parquet table."""
    return save_table(
        word_frequencies(to_lines(df, column, keep=by), dictionary, by), output
    )
