"""Finding words that are substrings of longer words in the same frequency table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hantally.functions.text import han_slice, is_han_word, is_numeral_word
from hantally.operators.graphs import connected_components
from hantally.operators.joins import LookupTable
from hantally.operators.ranking import with_row_number


def filter_han_words(counts: DataFrame) -> DataFrame:
    """Keep the rows whose word consists of two or more Han characters."""
    return counts.where(is_han_word("word") & (F.length("word") > 1))


def find_nested_pairs(words: LookupTable, by: Sequence[str] = ()) -> DataFrame:
    """Return the Han `words` that are proper substrings of another, with that word's `outer_id` and `outer_cnt`.

    `words` must have a unique `id`. Each word is exploded into substrings of the lengths that occur
    in the table, and these are joined back to it, which avoids pairwise comparison.
    """
    lengths = words.table.agg(F.collect_set(F.length("word"))).scalar()
    substrings = (
        words.table.withColumns(
            {
                "lengths": lengths,
                "size": F.length("word"),
                "bytes": F.col("word").cast("binary"),
            }
        )
        .selectExpr("*", "explode(lengths) AS width")
        .where("width < size")
        .selectExpr("*", "explode(sequence(0, size - width)) AS offset")
        .select(
            *by,
            F.col("id").alias("outer_id"),
            F.col("cnt").alias("outer_cnt"),
            han_slice("bytes", F.col("offset"), F.col("width")).alias("word"),
        )
    )
    return words.join(substrings, [*by, "word"]).distinct()


def find_undercounts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the pairs in which a word has a lower count than a word that contains it.

    Such pairs violate an invariant of overlapping tokenization. Numerals are exempt as inner words,
    since numeral sequences are only counted whole.
    """
    words = LookupTable.measure(
        filter_han_words(counts).withColumn("id", F.monotonically_increasing_id())
    )
    violations = find_nested_pairs(words, by).where(
        (F.col("cnt") < F.col("outer_cnt")) & ~is_numeral_word("word")
    )
    outer_words = words.view(
        lambda df: df.selectExpr("id AS outer_id", "word AS outer_word")
    )
    return outer_words.join(violations, ["outer_id"]).select(
        *by,
        F.col("word").alias("inner_word"),
        "outer_word",
        F.col("cnt").alias("inner_cnt"),
        "outer_cnt",
    )


def group_families(counts: DataFrame) -> DataFrame:
    """Group Han words into families of nested variants, adding `head_word` and `family_size`.

    An edge links a word to each longer word that contains it and has at least half its count. A family
    is a connected component; its head is the most frequent word, with ties going to the longest and
    then the lexicographically smallest.
    """
    # Assign ids in that order so that the minimum id in each component is its head.
    words = LookupTable.measure(
        with_row_number(
            filter_han_words(counts),
            [F.desc("cnt"), F.length("word").desc(), "word"],
            name="id",
        )
    )
    edges = (
        find_nested_pairs(words)
        .where("2 * outer_cnt >= cnt")
        .selectExpr("id AS a", "outer_id AS b")
    )
    components = connected_components(edges)
    families = LookupTable.measure(
        components.groupBy("root")
        .agg(F.expr("count(*) + 1 AS family_size"))
        .join(words.table.selectExpr("id AS root", "word AS head_word"), "root")
    )
    members = families.join(components, ["root"]).unionByName(
        families.table.withColumn("node", F.col("root"))
    )
    return words.table.join(members, F.expr("id = node"), "left").selectExpr(
        "word",
        "cnt",
        "coalesce(head_word, word) AS head_word",
        "coalesce(family_size, 1) AS family_size",
    )
