"""Exact arithmetic for counts that exceed double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE_DECIMAL_TYPE = "decimal(38,0)"
_LONG_DIVISION_BASE = 10**18


def exact_product(left: Column, right: Column) -> Column:
    """Multiply two counts as decimals, since the product may overflow 64 bits."""
    return left.cast(_WIDE_DECIMAL_TYPE) * right.cast(_WIDE_DECIMAL_TYPE)


def fraction_sort_key(numerator: Column, denominator: Column) -> Column:
    """Build a sort key for a non-negative fraction: its integer part and 36 decimal places, by long division.

    This precision distinguishes any two unequal fractions with denominators below 10^18.
    """
    quotients, dividend = [], numerator
    for _ in range(3):
        quotients.append(F.call_function("div", dividend, denominator))
        dividend = exact_product(dividend % denominator, F.lit(_LONG_DIVISION_BASE))
    return F.array(*quotients)


def checksum(*columns: str) -> str:
    """Build SQL for an order-independent checksum string: the row count and the sum of the row hashes."""
    return f"concat_ws(':', count(*), sum(cast(xxhash64({', '.join(columns)}) AS decimal(38, 0))))"
