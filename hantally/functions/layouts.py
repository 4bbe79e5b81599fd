"""The three line formats for frequency listings. None uses a header, quoting or escaping."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LineFormat:
    """A line format: a word and its count, in either order, with a separator and optional brackets."""

    separator: str
    count_first: bool = False
    opening: str = ""
    closing: str = ""

    def format(self, word: Column, cnt: Column) -> Column:
        first, second = (cnt, word) if self.count_first else (word, cnt)
        return F.concat(
            F.lit(self.opening),
            first,
            F.lit(self.separator),
            second,
            F.lit(self.closing),
        )

    def parse(self, line: Column) -> Column:
        """Parse a line into a (`word`, `cnt`) struct. Words may contain the separator, so split next to the count."""
        field_patterns = (
            ("([0-9]+)", "(.*?)") if self.count_first else ("(.*)", "([0-9]+)")
        )
        line_pattern = (
            re.escape(self.opening)
            + re.escape(self.separator).join(field_patterns)
            + re.escape(self.closing)
        )
        first, second = (
            F.regexp_extract(line, rf"(?s)\A{line_pattern}\r?\z", group)
            for group in (1, 2)
        )
        word, count_str = (second, first) if self.count_first else (first, second)
        return F.struct(word.alias("word"), count_str.try_cast("bigint").alias("cnt"))


LINE_FORMATS = {
    "tuple": LineFormat(",", opening="(", closing=")"),
    "tsv": LineFormat("\t", count_first=True),
    "colon": LineFormat(":"),
}


def format_line(layout: str) -> Column:
    """Format the `word` and `cnt` columns as a line in the given layout."""
    if layout not in LINE_FORMATS:
        raise ValueError(
            f"unknown layout {layout!r}; choose one of {', '.join(LINE_FORMATS)}"
        )
    return LINE_FORMATS[layout].format(F.col("word"), F.col("cnt").cast("string"))


def parse_line(layout: Column, line: Column) -> Column:
    """Parse a line into `word` and `cnt` columns, ignoring one trailing CR.

    A malformed line yields a null count or an empty word. The result is a generator expression, so
    each line is parsed once regardless of how many filters reference it.
    """
    parsed = F.coalesce(
        *(
            F.when(layout == name, line_format.parse(line))
            for name, line_format in LINE_FORMATS.items()
        )
    )
    return F.inline(F.array(parsed))
