"""Tokenization of unsegmented Chinese and mixed-script text into overlapping tokens."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hantally.functions.alphabet import NUMERALS
from hantally.functions.arrays import accumulate
from hantally.functions.patterns import (
    ALPHANUMERIC_PATTERNS,
    SINGLE_HAN,
    NUMERAL_RUN,
    TokenPattern,
    extract_alphanumeric_text,
)
from hantally.functions.text import has_han, normalize
from hantally.operators.cursors import (
    WINDOW_COL,
    decode,
    is_han,
    is_numeral,
    explode_cursors,
    peek,
)
from hantally.operators.dictionary import STOP_WORDS, Dictionary
from hantally.operators.matching import (
    join_long_matches,
    join_matches,
    drop_continuations,
)

_FOUND_START_EXPR = "_found_end - length(_found) + 1"

# A dictionary match that spans an entire numeral run duplicates the token from the numeral pattern.
_IS_DUPLICATE_NUMERAL = f"""(
    {is_numeral(peek())} AND match NOT RLIKE '[^{NUMERALS}]'
    AND NOT {is_numeral(peek("match_offset - 1"))} AND NOT {is_numeral(peek("match_offset + length(match)"))}
)"""
_IS_LONE_HAN = f"{is_han(peek())} AND NOT {is_numeral(peek())}"


def tokenize(
    lines: DataFrame,
    dictionary: Dictionary = Dictionary(),
    keep: Sequence[str] = (),
    positions: bool = False,
    shortest: int = 1,
    longest: int | None = None,
) -> DataFrame:
    """Tokenize `text` into one row per token: the `keep` columns, `start_pos` if requested, and `word`.

    The text is normalized first, and positions are 1-based code point offsets into it. Tokens are:

    - letter runs, numbers and their comma-separated segments, and compounds such as `tft-lcd`;
    - every lexicon entry at every offset, every maximal run of Chinese numerals, and every
      unit word directly after a number. A span matched by several of these rules is emitted once;
    - each Han character not covered by any of those spans.

    Stop words are removed last, so their characters still count as covered. `shortest` and `longest`
    bound the token length and skip the work of matching tokens outside that range.

    The input is scanned once. If the dictionary is small enough to broadcast, the input is not
    shuffled and its partitioning is preserved.
    """
    passthrough_cols = list(
        dict.fromkeys([*keep, dictionary.clock] if dictionary.clock else keep)
    )
    texts = lines.where("text IS NOT NULL").select(
        *passthrough_cols, normalize("text").alias("_text")
    )
    if dictionary.longest_entry:
        tokens = _tokenize_with_dictionary(
            texts, dictionary, passthrough_cols, positions, shortest, longest
        )
    else:
        tokens = _tokenize_with_patterns(texts, passthrough_cols, positions)
    if shortest > 1:
        tokens = tokens.where(f"length(word) >= {shortest}")
    if longest is not None:
        tokens = tokens.where(f"length(word) <= {longest}")
    return drop_stop_words(tokens, dictionary).select(
        *keep, *(["start_pos"] if positions else []), "word"
    )


def extract_pattern_tokens(lines: DataFrame, *patterns: TokenPattern) -> DataFrame:
    """Return one `word` row per pattern match in the normalized text."""
    words = F.explode(F.concat(*(pattern.tokens("text") for pattern in patterns)))
    return (
        lines.select(normalize("text").alias("text"))
        .select(words.alias("word"))
        .where("word != ''")
    )


def drop_stop_words(tokens: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Drop rows whose `word` exactly matches a stop word."""
    if not dictionary.has_stop_words:
        return tokens
    return dictionary.part(STOP_WORDS).join(
        tokens, F.expr(f"word = entry AND {dictionary.in_force()}"), "left_anti"
    )


def _tokenize_with_patterns(
    texts: DataFrame, passthrough_cols: Sequence[str], positions: bool
) -> DataFrame:
    pattern_matches, array_cols = _find_patterns(
        texts, (NUMERAL_RUN, SINGLE_HAN), positions
    )
    tokens = pattern_matches.select(
        *passthrough_cols, F.inline(F.arrays_zip(*array_cols))
    ).where("_found != ''")
    return tokens.selectExpr(
        "*",
        "_found AS word",
        *([f"{_FOUND_START_EXPR} AS start_pos"] if positions else []),
    )


def _tokenize_with_dictionary(
    texts: DataFrame,
    dictionary: Dictionary,
    passthrough_cols: Sequence[str],
    positions: bool,
    shortest: int,
    longest: int | None,
) -> DataFrame:
    """Return one row per pattern token, dictionary match or uncovered Han character."""
    pattern_matches, array_cols = _find_patterns(texts, (NUMERAL_RUN,), positions)
    han_text = F.when(has_han("_text"), F.col("_text"))
    candidates = explode_cursors(
        pattern_matches,
        han_text,
        dictionary.reach,
        passthrough_cols,
        riders=array_cols,
        shared=dictionary.is_broadcast,
    )
    is_span = f"if(match IS NULL, _found != '', NOT {_IS_DUPLICATE_NUMERAL})"
    if shortest > 1:
        candidates = join_long_matches(candidates, dictionary, shortest, longest).where(
            is_span
        )
        output_exprs = ["coalesce(match, _found) AS word"]
    else:
        # Filtering with `explode` starts a new method in the generated code, which the JVM JIT-compiles much sooner.
        is_single_char = (
            "if(match IS NULL AND _found IS NULL, array(true), array(false))"
        )
        filter_expr = f"explode(if(coalesce({is_span}, {_IS_LONE_HAN}), {is_single_char}, array())) AS _is_lone"
        candidates = join_matches(candidates, dictionary).selectExpr("*", filter_expr)
        if not dictionary.is_broadcast:
            candidates = candidates.withColumn(
                WINDOW_COL, F.expr(f"if(_is_lone, {WINDOW_COL}, X'')")
            )
        candidates = drop_continuations(candidates, dictionary, only="_is_lone")
        output_exprs = [f"coalesce(match, _found, {decode(peek())}) AS word"]
    if positions:
        output_exprs.append(
            f"coalesce({_FOUND_START_EXPR}, start_pos + match_offset) AS start_pos"
        )
    return candidates.select(*passthrough_cols, *map(F.expr, output_exprs))


def _find_patterns(
    texts: DataFrame, han_patterns: Sequence[TokenPattern], positions: bool
) -> tuple[DataFrame, list[str]]:
    """Add the array columns `_found` (pattern tokens) and, if `positions` is set, `_found_end` (their end positions)."""
    patterns = {
        f"_found_{index}": pattern
        for index, pattern in enumerate((*ALPHANUMERIC_PATTERNS, *han_patterns))
    }
    texts = texts.withColumn(
        "_alphanumeric", extract_alphanumeric_text("_text")
    ).withColumns(
        {
            name: pattern.tokens(
                "_text" if pattern in han_patterns else "_alphanumeric"
            )
            for name, pattern in patterns.items()
        }
    )
    array_cols = {"_found": F.concat(*patterns)}
    if positions:
        # Rescan the full text only for patterns that matched a token; empty tokens need no position.
        consumed_segments = (
            F.coalesce(
                F.when(
                    F.array_max(name) > "",
                    F.slice(pattern.advances("_text"), 1, F.size(name)),
                ),
                name,
            )
            for name, pattern in patterns.items()
        )
        texts = texts.withColumn("_advances", F.array(*consumed_segments))
        end_positions = accumulate(
            "_pieces", lambda acc, segment: f"{acc} + length({segment})"
        )
        array_cols["_found_end"] = F.expr(
            f"flatten(transform(_advances, _pieces -> {end_positions}))"
        )
    return texts.withColumns(array_cols), list(array_cols)
