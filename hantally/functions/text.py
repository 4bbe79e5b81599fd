"""String normalization and classification."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hantally.functions.alphabet import FULL_WIDTH, HALF_WIDTH, HAN, LETTERS, NUMERALS

LINE_BREAK = r"\r\n|\r|\n"

# Every character in the Han block takes three bytes in UTF-8.
HAN_BYTES = 3


def normalize_width(text: Column | str) -> Column:
    """Map full-width forms to ASCII and the ideographic space to a space."""
    # A regex check is several times cheaper than `translate`, and many texts need no change.
    translated = F.when(
        _contains_pattern(text, r"[\uFF01-\uFF5E\u3000]"),
        F.translate(text, FULL_WIDTH, HALF_WIDTH),
    )
    return F.coalesce(translated, text)


def lowercase(text: Column | str) -> Column:
    """Lowercase using Unicode's default rules. The collation makes the result independent of the JVM locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def normalize(text: Column | str) -> Column:
    """Normalize width and case for matching text against dictionary entries. Whitespace is not trimmed."""
    return lowercase(normalize_width(text))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null or has no character above U+0020."""
    return ~F.coalesce(_contains_pattern(text, r"[^\x00-\x20]"), F.lit(False))


def has_han(text: Column | str) -> Column:
    """Return true if the text contains a Han character or a Chinese numeral."""
    return _contains_pattern(text, f"[{HAN}〇]")


def is_han_word(word: Column | str) -> Column:
    """Return true if the word contains only Han characters."""
    return _contains_pattern(word, rf"\A[{HAN}]+\z")


def is_numeral_word(word: Column | str) -> Column:
    """Return true if the word contains only Chinese numerals."""
    return _contains_pattern(word, rf"\A[{NUMERALS}]+\z")


def is_valid_entry(word: Column | str) -> Column:
    """Return true if a normalized lexicon or unit entry is valid for matching.

    An entry must contain a Han character or numeral and may also contain letters and digits.
    Latin-only entries are excluded because the token patterns already match those words.
    """
    return _contains_pattern(
        word, rf"\A[{LETTERS}0-9]*+[{HAN}〇][{HAN}〇{LETTERS}0-9]*+\z"
    )


def detect_script(word: Column | str) -> Column:
    """Classify a word as 'han' (all Chinese characters), 'mixed' (some) or 'alphanumeric' (none)."""
    return (
        F.when(_contains_pattern(word, rf"\A[{HAN}〇]+\z"), "han")
        .when(has_han(word), "mixed")
        .otherwise("alphanumeric")
    )


def extract_han_runs(text: Column | str) -> Column:
    """Extract the maximal runs of Han characters."""
    return F.regexp_extract_all(text, F.lit(f"[{HAN}]+"), 0)


def han_slice(han_bytes: Column | str, offset: Column, length: Column | int) -> Column:
    """Return up to `length` characters from a zero-based offset in an all-Han string cast to binary.

    `substring` scans a string from the start, so slicing a long run at every offset takes
    quadratic time. Slicing its bytes takes constant time.
    """
    return F.substring(han_bytes, offset * HAN_BYTES + 1, length * HAN_BYTES).cast(
        "string"
    )


def _contains_pattern(text: Column | str, pattern: str) -> Column:
    return F.rlike(text, F.lit(pattern))
