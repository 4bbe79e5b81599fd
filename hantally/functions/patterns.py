"""Regex patterns for tokens that need no dictionary: letter runs, numbers, compounds and numeral runs.

All patterns expect normalized text. They use possessive quantifiers, so matching takes linear
time and constant stack space regardless of token length.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hantally.functions.alphabet import CONNECTORS, HAN, LETTERS, NUMERALS


@dataclass(frozen=True)
class TokenPattern:
    """A regex that matches at every character in the class `start` and captures the token in group 1.

    A match that does not capture group 1 marks text to skip and yields an empty token.
    `skipped` is an optional single range outside `start`, which Java scans much faster than a multi-range class.
    """

    start: str
    regex: str
    skipped: str = ""

    def tokens(self, text: Column | str) -> Column:
        """Extract the token from every match, left to right."""
        return F.regexp_extract_all(text, F.lit(self.regex), 1)

    def advances(self, text: Column | str) -> Column:
        """Split the text after every match, so the cumulative segment lengths give the match end offsets."""
        prefix_pattern = (
            f"(?:[{self.skipped}]++|[^{self.start}])*+"
            if self.skipped
            else f"[^{self.start}]*"
        )
        return F.regexp_extract_all(
            text, F.lit(rf"{prefix_pattern}(?:\z|{self.regex})"), 0
        )


_DECIMAL = r"[0-9]++(?:\.[0-9]++)*+"
_COMPOUND_CHAR = f"[{LETTERS}0-9{CONNECTORS}]"
# Java tests character class members sequentially. The leading range rejects most characters early.
_NUMERAL = f"[〇-四百零&&[{NUMERALS}]]"
_OTHER_HAN = f"[{HAN}&&[^{_NUMERAL}]]"

LETTER_RUN = TokenPattern(LETTERS, f"([{LETTERS}]++)", HAN)
NUMBER = TokenPattern("0-9", "([0-9]++(?:[.,][0-9]++)*+)")
# Comma-separated segments of a number: decimals preceded by a digit and comma, or followed by a comma and digit.
NUMBER_SEGMENT = TokenPattern(
    "0-9", f"(?=[0-9])(?:((?<=[0-9],){_DECIMAL}|{_DECIMAL}(?=,[0-9]))|{_DECIMAL})"
)
# Letters and digits joined by connectors. Plain words and plain decimals are skipped.
COMPOUND = TokenPattern(
    f"{LETTERS}0-9",
    f"(?:[{LETTERS}]++|{_DECIMAL})(?!{_COMPOUND_CHAR})|([{LETTERS}0-9]{_COMPOUND_CHAR}*+)",
    HAN,
)
NUMERAL_RUN = TokenPattern(_NUMERAL, f"({_NUMERAL}{_NUMERAL}*+)")
# Single-character fallback for Chinese text that no dictionary entry covers.
SINGLE_HAN = TokenPattern(_OTHER_HAN, f"({_OTHER_HAN})")

ALPHANUMERIC_PATTERNS = (LETTER_RUN, NUMBER, NUMBER_SEGMENT, COMPOUND)


def extract_alphanumeric_text(text: Column | str) -> Column:
    """Extract the substrings that `ALPHANUMERIC_PATTERNS` can match, joined by spaces."""
    return F.array_join(F.regexp_extract_all(text, F.lit("[ -ɏ]+"), 0), " ")
