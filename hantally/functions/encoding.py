"""Column expressions for decoding file contents to text."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

UTF8_BOM = b"\xef\xbb\xbf"


def is_utf8(content: Column) -> Column:
    """Return true if the bytes are strictly valid UTF-8."""
    return F.is_valid_utf8(content.cast("string"))


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, replacing invalid sequences with U+FFFD, which acts as a token separator."""
    return F.make_valid_utf8(content.cast("string"))


def collapse_replacement_chars(text: Column) -> Column:
    """Collapse each run of U+FFFD to a single character, since decoders differ in how many they emit."""
    return F.regexp_replace(text, "\ufffd{2,}", "\ufffd")


def decode_gb18030(content: Column) -> Column:
    """Decode bytes as GB18030, a superset of GBK, returning null for invalid input.

    Uses a pandas UDF because Spark's built-in `decode` supports only Unicode and Latin-1 encodings.
    """

    def try_decode(raw_bytes: bytes) -> str | None:
        try:
            return raw_bytes.decode("gb18030")
        except UnicodeDecodeError:
            return None

    @F.pandas_udf("string")
    def decode_batch(batch: pd.Series) -> pd.Series:
        return batch.map(try_decode, na_action="ignore")

    return decode_batch(content)
