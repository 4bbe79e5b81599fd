"""Prepare the lexicon, unit words and stop words as lookup tables to join against text."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hantally.functions.alphabet import FIRST_HAN, LAST_HAN
from hantally.functions.numbers import checksum
from hantally.functions.text import is_valid_entry, normalize
from hantally.operators.cursors import ContextWindow
from hantally.operators.joins import LookupTable, row_size_expr
from hantally.sources.storage import checkpoint

LEXICON = "lexicon"
UNIT_WORDS = "unit_words"
STOP_WORDS = "stop_words"
DICTIONARY_NAMES = (LEXICON, UNIT_WORDS, STOP_WORDS)

_IS_MATCHABLE = f"({LEXICON} OR {UNIT_WORDS})"

# SQL predicates that, along with `STOP_WORDS`, select the subsets of `Dictionary.words` joined to text.
SINGLE_CHAR_FILTER = f"{_IS_MATCHABLE} AND length(entry) = 1"
MULTI_CHAR_FILTER = f"{_IS_MATCHABLE} AND length(entry) > 1"
_ENTRY_FILTERS = (SINGLE_CHAR_FILTER, MULTI_CHAR_FILTER, STOP_WORDS)

# Entries with more characters than this are handled separately so they do not slow down other lookups.
OVERSIZED_ENTRY_LENGTH = 32
_MAX_ANCHORS = 256

_VALIDITY_COLUMNS = ("valid_from", "valid_to")
_NUM_SPLITS = 8


@dataclass(frozen=True)
class Dictionary:
    """The three word lists in one table, with size statistics computed once and reused across inputs.

    `words` has one row per normalized `entry`, with a boolean flag for each list and the character
    bigrams to use as lookup keys. If `clock` is set, each entry has one row per validity period
    (`valid_from` to `valid_to`), and lines are matched point-in-time on the timestamp column named by
    `clock`. `fingerprint` distinguishes dictionaries with different entries.

    `Dictionary()` is empty. Without a lexicon, Chinese text is tokenized into numerals and
    single characters.
    """

    words: DataFrame | None = None
    part_bytes: Mapping[str, int] = field(default_factory=dict)
    reach: ContextWindow = ContextWindow()
    clock: str | None = None
    fingerprint: str = ""

    @classmethod
    def of(
        cls,
        lexicon: DataFrame | None = None,
        unit_words: DataFrame | None = None,
        stop_words: DataFrame | None = None,
    ) -> Dictionary:
        """Build a dictionary from tables with a `word` column, ignoring null, empty, duplicate and invalid entries."""
        tables = dict(zip(DICTIONARY_NAMES, (lexicon, unit_words, stop_words)))
        provided_tables = {
            name: table for name, table in tables.items() if table is not None
        }
        if not provided_tables:
            return cls()
        flags = (f"dict_name = '{name}' AS {name}" for name in DICTIONARY_NAMES)
        return cls.of_flags(
            union_word_lists(provided_tables).selectExpr("word", *flags)
        )

    @classmethod
    def of_flags(cls, flagged_words: DataFrame, clock: str | None = None) -> Dictionary:
        """Build a dictionary from a table of normalized words with a boolean column for each list."""
        is_valid = is_valid_entry("word")
        entries = flagged_words.withColumns(
            {name: F.col(name) & is_valid for name in (LEXICON, UNIT_WORDS)}
        )
        validity_cols = _VALIDITY_COLUMNS if clock else ()
        words = checkpoint(
            _select_index_pairs(
                entries.withColumnRenamed("word", "entry"), validity_cols
            )
        )
        length = f"if({_IS_MATCHABLE}, length(entry), 0)"
        # An index has at most one row per bigram. Each row stores the entry and its UTF-32 encoding, or
        # a digest if the entry is oversized.
        full_row_bytes = f"({row_size_expr(words)} + 4 * {length})"
        n_bigrams = f"greatest({length} - 1, 1)"
        digest_row_bytes = f"({row_size_expr(words.drop('entry'))} + 80)"
        indexed_bytes = f"if({length} > {OVERSIZED_ENTRY_LENGTH}, {full_row_bytes} + {digest_row_bytes} * {n_bigrams}, {full_row_bytes} * {n_bigrams})"
        max_regular_length, max_length, min_oversized_length, fingerprint, *sizes = (
            words.selectExpr(
                f"coalesce(max({length}) FILTER (WHERE {length} <= {OVERSIZED_ENTRY_LENGTH}), 0)",
                f"coalesce(max({length}), 0)",
                f"min({length}) FILTER (WHERE {length} > {OVERSIZED_ENTRY_LENGTH})",
                checksum("entry", *DICTIONARY_NAMES, *validity_cols),
                *(
                    f"coalesce(sum({indexed_bytes}) FILTER (WHERE {condition}), 0)"
                    for condition in _ENTRY_FILTERS
                ),
            ).first()
        )
        context = ContextWindow(max_regular_length, max_length)
        if min_oversized_length:
            context = ContextWindow(
                max(max_regular_length, 1),
                max_length,
                min_oversized_length,
                _get_anchor_prefixes(
                    words.where(f"{length} > {OVERSIZED_ENTRY_LENGTH}")
                ),
            )
        return cls(words, dict(zip(_ENTRY_FILTERS, sizes)), context, clock, fingerprint)

    @property
    def longest_entry(self) -> int:
        return self.reach.widest

    @property
    def is_broadcast(self) -> bool:
        """Whether every lookup is broadcast, so tokenization needs no shuffle and each row's tokens stay contiguous."""
        return all(self.part(condition).is_broadcast for condition in self.part_bytes)

    @property
    def has_stop_words(self) -> bool:
        return self.part_bytes.get(STOP_WORDS, 0) > 0

    def only(self, *names: str) -> Dictionary:
        """Return a dictionary with all but the named word lists emptied."""
        if self.words is None:
            return self
        cleared_flags = {
            name: F.lit(False) for name in DICTIONARY_NAMES if name not in names
        }
        part_bytes = {
            condition: 0 if condition in cleared_flags else n_bytes
            for condition, n_bytes in self.part_bytes.items()
        }
        fingerprint = " without ".join([self.fingerprint, *cleared_flags])
        return replace(
            self,
            words=self.words.withColumns(cleared_flags),
            part_bytes=part_bytes,
            fingerprint=fingerprint,
        )

    def part(self, condition: str) -> LookupTable:
        """Return the subset of `words` matching `condition` as a lookup table.

        Each subset is sized separately, so a large lexicon does not prevent the others from being broadcast.
        """
        return LookupTable(self._where(condition), self.part_bytes[condition])

    def entries(self, name: str) -> DataFrame:
        """Return the normalized `word` of every valid entry in the named list."""
        return self._where(name).selectExpr("entry AS word")

    def in_force(self) -> str:
        """Return a SQL predicate that checks whether a row of `words` is valid at a line's timestamp."""
        if self.clock is None:
            return "true"
        return f"coalesce(valid_from <= {self.clock}, true) AND coalesce({self.clock} < valid_to, true)"

    def _where(self, condition: str) -> DataFrame:
        if self.words is None:
            raise ValueError(
                "this operation needs a dictionary with at least one word list"
            )
        return self.words.where(condition)


def union_word_lists(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named tables into `dict_name` and normalized `word` columns. Null words become empty strings."""
    tagged_tables = (
        table.selectExpr(f"'{name}' AS dict_name", "coalesce(word, '') AS word")
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, tagged_tables).withColumn(
        "word", normalize("word")
    )


def distinct_words(word_list: DataFrame) -> DataFrame:
    """Normalize and deduplicate a word list, dropping null and empty entries."""
    return (
        word_list.select(normalize("word").alias("word"))
        .where(F.col("word") != "")
        .distinct()
    )


def han_characters(spark: SparkSession) -> DataFrame:
    """Return every Han character as a `word`, for methods that allow any character as a standalone token."""
    return spark.range(ord(FIRST_HAN), ord(LAST_HAN) + 1, numPartitions=1).selectExpr(
        "decode(unhex(hex(id)), 'UTF-16BE') AS word"
    )


def _get_anchor_prefixes(oversized_entries: DataFrame) -> tuple[str, ...]:
    """Collect the distinct prefixes of the oversized entries.

    If there are too many to check against each text, fall back to the empty string, which matches any text.
    """
    prefix_rows = (
        oversized_entries.selectExpr(f"left(entry, {OVERSIZED_ENTRY_LENGTH})")
        .distinct()
        .take(_MAX_ANCHORS + 1)
    )
    return (
        tuple(anchor for (anchor,) in prefix_rows)
        if len(prefix_rows) <= _MAX_ANCHORS
        else ("",)
    )


def _select_index_pairs(entries: DataFrame, validity_cols: Sequence[str]) -> DataFrame:
    """Deduplicate entries and select the zero-based offsets of the character bigrams to index each by.

    Most long entries are compounds of shorter ones, and a common word can appear in hundreds. When an
    entry contains a shorter one, matching the shorter entry already shows that those characters are covered,
    so coverage checks only need the remaining bigrams, `first_own` to `last_own`.

    Matching the entry itself needs just one bigram, its `anchor`: the first bigram unless a shorter entry
    covers it, otherwise the bigram shared by the fewest entries.

    These choices only affect performance, so they are made within batches of a few input splits. This
    bounds the window partition size for a bigram that is very common in a large lexicon. Oversized
    entries are too costly to explode into one row per bigram here, so all their bigrams are indexed.
    """
    is_oversized = f"length(entry) > {OVERSIZED_ENTRY_LENGTH}"
    last_bigram_offset = "greatest(length(entry) - 2, 0)"
    bigram_window = "OVER (PARTITION BY pair, batch)"
    always_applies = " AND ".join(
        [LEXICON, *(f"{bound} IS NULL" for bound in validity_cols)]
    )
    shortest = (
        f"min(if({always_applies}, struct(length(entry) AS size, entry, offset), NULL))"
    )
    contains_shortest = f"""
        NOT {UNIT_WORDS} AND shortest.size < length(entry) AND shortest.offset <= offset
        AND substring(entry, offset - shortest.offset + 1, shortest.size) = shortest.entry
    """
    return (
        entries.selectExpr(
            "*",
            f"explode(sequence(0, if({is_oversized}, 0, {last_bigram_offset}))) AS offset",
        )
        .selectExpr(
            "*",
            "substring(entry, offset + 1, 2) AS pair",
            f"spark_partition_id() div {_NUM_SPLITS} AS batch",
        )
        .selectExpr(
            "*",
            f"{shortest} {bigram_window} AS shortest",
            f"count(*) {bigram_window} AS uses",
        )
        .selectExpr("*", f"if({contains_shortest}, NULL, offset) AS own_offset")
        .groupBy("entry", *validity_cols)
        .agg(
            *(F.bool_or(name).alias(name) for name in DICTIONARY_NAMES),
            F.expr("min_by(offset, if(own_offset = 0, 0, uses)) AS anchor"),
            F.expr(f"if({is_oversized}, 0, min(own_offset)) AS first_own"),
            F.expr(
                f"if({is_oversized}, {last_bigram_offset}, max(own_offset)) AS last_own"
            ),
        )
        .where(f"{_IS_MATCHABLE} OR ({STOP_WORDS} AND entry != '')")
    )
