"""Dictionary matching by joining text cursors to an index of character pairs.

Each cursor uses the two characters at its position as a join key, and only the one or two entries
indexed under that pair are compared in full. The same lookup, on the pair ending at a character,
determines whether it lies inside a match that started earlier. No step depends on adjacent rows,
so with a broadcast dictionary the text is never shuffled or regrouped.

A matched cursor gets the entry as `match` and the offset from the cursor to the entry's first
character as `match_offset`, which is 0 or negative. Where a function takes the SQL predicate
`only`, rows that do not satisfy it pass through as unmatched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hantally.functions.alphabet import DIGITS, NUMERALS
from hantally.functions.text import normalize
from hantally.operators import cursors
from hantally.operators.cursors import WINDOW_COL, peek
from hantally.operators.dictionary import (
    LEXICON,
    MULTI_CHAR_FILTER,
    OVERSIZED_ENTRY_LENGTH,
    SINGLE_CHAR_FILTER,
    Dictionary,
)
from hantally.operators.joins import LookupTable


def match_entries(
    lines: DataFrame, dictionary: Dictionary, keep: Sequence[str] = ()
) -> DataFrame:
    """Return `start_pos` and `word` for every dictionary match, including nested and overlapping ones."""
    cursor_df = cursors.explode_cursors(
        lines, normalize("text"), dictionary.reach, keep, shared=dictionary.is_broadcast
    )
    matched = join_matches(cursor_df, dictionary).where("match IS NOT NULL")
    return matched.select(
        *keep,
        F.expr("start_pos + match_offset AS start_pos"),
        F.col("match").alias("word"),
    )


def join_matches(
    cursor_df: DataFrame, dictionary: Dictionary, only: str = "true"
) -> DataFrame:
    """Left join cursors to the dictionary, returning one row per `match`, or a null match if there is none.

    Each occurrence of an entry is matched by exactly one cursor inside it; for a unit word, this is
    the first. A cursor at the start of any entry has at least one match.
    """
    if not dictionary.longest_entry:
        return cursor_df.selectExpr("*", "string(NULL) AS match", "0 AS match_offset")
    single_matches = _probe_index(
        cursor_df,
        _build_pair_index(dictionary.part(SINGLE_CHAR_FILTER), pairs="0"),
        dictionary,
        peek(0, 1),
        only,
    )
    # A single-character match yields two rows: one for that match and one to probe for longer entries.
    probe_flag = F.expr(
        "explode(if(entry IS NULL, array(true), array(true, false))) AS _wants_longer"
    )
    exploded = single_matches.select(
        *cursor_df.columns, F.expr("entry AS _single"), probe_flag
    )
    multi_char_index = _build_pair_index(
        dictionary.part(MULTI_CHAR_FILTER), pairs="anchor"
    )
    return (
        _probe_index(
            exploded,
            multi_char_index,
            dictionary,
            peek(0, 2),
            only=f"_wants_longer AND {only}",
        )
        .where("entry IS NOT NULL OR _single IS NULL OR NOT _wants_longer")
        .select(
            *cursor_df.columns, *_match_columns("if(_wants_longer, entry, _single)")
        )
    )


def join_long_matches(
    cursor_df: DataFrame,
    dictionary: Dictionary,
    min_length: int = 2,
    max_length: int | None = None,
) -> DataFrame:
    """Like `join_matches`, but use one join for entries of `min_length` (at least 2) to `max_length` characters."""
    length_filter = F.length("entry").between(
        min_length, max_length or dictionary.longest_entry
    )
    candidates = dictionary.part(MULTI_CHAR_FILTER).view(
        lambda entries: entries.where(length_filter)
    )
    joined = _probe_index(
        cursor_df, _build_pair_index(candidates, pairs="anchor"), dictionary, peek(0, 2)
    )
    return joined.select(*cursor_df.columns, *_match_columns())


def join_spanning_matches(cursor_df: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return one row per cursor and `match` that spans both the cursor's character and the next."""
    index = _build_pair_index(
        dictionary.part(MULTI_CHAR_FILTER),
        pairs="explode(sequence(0, length(entry) - 2))",
    )
    joined = _probe_index(
        cursor_df, index, dictionary, peek(0, 2), how="inner", by_digest=True
    )
    return joined.select(
        *cursor_df.columns, *_match_columns(cursors.decode(peek("_offset", "_length")))
    )


def drop_continuations(
    cursor_df: DataFrame, dictionary: Dictionary, only: str = "true"
) -> DataFrame:
    """Drop the cursors that lie inside a match that starts before them."""
    if not dictionary.longest_entry:
        return cursor_df
    index = _build_pair_index(
        dictionary.part(MULTI_CHAR_FILTER),
        pairs="explode(sequence(first_own, last_own))",
        behind=1,
    )
    return _probe_index(
        cursor_df, index, dictionary, peek(-1, 2), only, how="left_anti", by_digest=True
    )


def drop_covered(
    cursor_df: DataFrame, dictionary: Dictionary, only: str = "true"
) -> DataFrame:
    """Drop the cursors whose character is covered by a match."""
    unmatched = join_matches(cursor_df, dictionary, only).where("match IS NULL")
    return drop_continuations(unmatched.select(*cursor_df.columns), dictionary, only)


def _build_pair_index(entries: LookupTable, pairs: str, behind: int = 0) -> LookupTable:
    """Index each entry by the hashes of its character pairs at the offsets given by the SQL expression `pairs`.

    The index is built for cursors positioned `behind` characters after the start of the pair.
    """
    return entries.view(
        lambda df: df.selectExpr(
            "*", f"{cursors.encode('entry')} AS _encoded", f"{pairs} AS _pair"
        )
        .selectExpr(
            "*", f"xxhash64({cursors.substring_expr('_encoded', '_pair', 2)}) AS _key"
        )
        .selectExpr("*", f"-_pair - {behind} AS _offset", "length(entry) AS _length")
    )


def _to_digest_index(index: DataFrame) -> DataFrame:
    """Drop the entry text from the index and replace the encoded form of oversized entries with a digest."""
    encoded_or_digest = (
        f"if(_length > {OVERSIZED_ENTRY_LENGTH}, {_digest_expr('_encoded')}, _encoded)"
    )
    return index.withColumn("_encoded", F.expr(encoded_or_digest)).drop("entry")


def _digest_expr(encoded_expr: str) -> str:
    return f"unhex(sha2({encoded_expr}, 256))"


def _probe_index(
    cursor_df: DataFrame,
    index: LookupTable,
    dictionary: Dictionary,
    pair_expr: str,
    only: str = "true",
    how: str = "left",
    by_digest: bool = False,
) -> DataFrame:
    """Join cursors to the entries that are indexed under `pair_expr` and match the text.

    Hash collisions are harmless because each entry is compared in full. Use `by_digest` when entries
    are indexed under all their pairs, to keep the index size linear in the entry length.
    """
    text_slice = f"substring({WINDOW_COL}, {cursors.cursor_position_expr('_offset')}, length(_encoded))"
    if by_digest and dictionary.reach.anchors:
        index = index.view(_to_digest_index)
        text_slice = peek("_offset", "_length")
        text_slice = f"if(_length > {OVERSIZED_ENTRY_LENGTH}, {_digest_expr(text_slice)}, {text_slice})"
    key_condition = f"if({only}, xxhash64({pair_expr}), NULL) = _key"
    if not index.is_broadcast:
        # Salt the join key of pass-through rows; a null key would skew them into a few tasks.
        cursor_df = cursor_df.withColumn(
            "_wanted",
            F.expr(f"if({only}, xxhash64({pair_expr}), spark_partition_id())"),
        )
        key_condition = f"_wanted = _key AND {only}"
    join_condition = f"""
        {key_condition} AND {text_slice} = _encoded
        AND ({LEXICON} OR {cursors.is_one_of(peek("_offset - 1"), DIGITS + NUMERALS)})
        AND {dictionary.in_force()}
    """
    return index.join(cursor_df, F.expr(join_condition), how).drop("_wanted")


def _match_columns(match_expr: str = "entry") -> list[Column]:
    return [
        F.expr(f"{match_expr} AS match"),
        F.expr("coalesce(_offset, 0) AS match_offset"),
    ]
