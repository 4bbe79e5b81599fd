"""Explode text into one row per character, called a cursor.

A cursor is a window of the text and a position within it. The window is UTF-32 encoded for constant-time
character access, and stays short regardless of the text's length. Processing time and data size
therefore scale linearly with the text, even for a line of millions of characters.

The helpers take and return SQL expressions for use in join and filter conditions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hantally.functions.alphabet import FIRST_HAN, LAST_HAN, NUMERALS

# Cursor columns: the encoded window, and the byte position of the current character within it.
WINDOW_COL = "_window"
POSITION_COL = "_place"

_CHAR_BYTES = 4
_CURSOR_STRIDE = 64


@dataclass(frozen=True)
class ContextWindow:
    """Number of context characters a cursor needs on each side.

    `usual` is the default size. `widest` applies only to texts that have at least `min_length`
    characters and contain one of the `anchors`.
    """

    usual: int = 0
    widest: int = 0
    min_length: int = 0
    anchors: tuple[str, ...] = ()

    def map(self, func: Callable[[int], int]) -> ContextWindow:
        return replace(self, usual=func(self.usual), widest=func(self.widest))

    def for_text(self, text: Column) -> Column:
        contains_anchor = F.exists(
            F.lit(list(self.anchors)), lambda anchor: text.contains(anchor)
        )
        return F.when(
            (F.length(text) >= self.min_length) & contains_anchor, self.widest
        ).otherwise(self.usual)


def encode(text: str) -> str:
    """Encode a string expression as UTF-32, the format that `peek` returns."""
    return f"encode({text}, 'UTF-32')"


def decode(characters: str) -> str:
    """Decode a UTF-32 expression, such as the result of `peek`, to a string."""
    return f"decode({characters}, 'UTF-32')"


def substring_expr(characters: str, offset: str | int, length: str | int) -> str:
    """Extract up to `length` encoded characters starting at a zero-based offset."""
    return f"substring({characters}, ({offset}) * {_CHAR_BYTES} + 1, ({length}) * {_CHAR_BYTES})"


def cursor_position_expr(offset: str | int) -> str:
    """Return the `POSITION_COL` value `offset` characters after the cursor, or before it if negative."""
    return f"{POSITION_COL} + ({offset}) * {_CHAR_BYTES}"


def peek(offset: str | int = 0, length: str | int = 1) -> str:
    """Read up to `length` encoded characters, starting `offset` characters from the cursor."""
    return f"substring({WINDOW_COL}, {cursor_position_expr(offset)}, ({length}) * {_CHAR_BYTES})"


def is_between(character: str, first: str, last: str) -> str:
    return f"({character} >= {_utf32_literal(first)} AND {character} <= {_utf32_literal(last)})"


def is_one_of(character: str, choices: str) -> str:
    # Set lookups are much faster on integers than on binary values, and single-character hashes never collide.
    hashes = ", ".join(f"hash({_utf32_literal(choice)})" for choice in choices)
    return f"(hash({character}) IN ({hashes}))"


def is_han(character: str) -> str:
    return is_between(character, FIRST_HAN, LAST_HAN)


def is_numeral(character: str) -> str:
    return is_one_of(character, NUMERALS)


def is_digit(character: str) -> str:
    return is_between(character, "0", "9")


def explode_cursors(
    df: DataFrame,
    text: Column,
    context: ContextWindow,
    keep: Sequence[str] = (),
    riders: Sequence[str] = (),
    shared: bool = True,
) -> DataFrame:
    """Return one cursor per character of `text`, with its one-based `start_pos` and the `keep` columns.

    `context` sets how far `peek` can read on each side; the text is left-padded with spaces.
    With `shared`, adjacent cursors use the same window, which reduces copying. Disable it for cursors
    that will be shuffled, since per-cursor windows make the rows smaller.

    `riders` names passthrough array columns of equal length. Each array index produces an extra row with
    the corresponding elements, an empty window and a null `start_pos`. This lets tokens extracted by
    other methods be emitted in the same pass, so the input is scanned only once.
    """
    context_size = str(context.usual)
    context_cols = []
    if context.anchors:
        df = df.withColumn("_opened", text).withColumn(
            "_reach", context.for_text(F.col("_opened"))
        )
        text = F.col("_opened")
        context_size = "_reach"
        context_cols = ["_reach"]
    stride = f"greatest({_CURSOR_STRIDE}, {context_size})" if shared else "1"
    padded = F.encode(F.concat(F.expr(f"space({context_size})"), text), "UTF-32")
    n_chars = f"(int(length(_padded) div {_CHAR_BYTES}) - {context_size})"

    # Non-negative slots are windows; negative slots index the passthrough arrays from the end.
    first_slot = f"-size({riders[0]})" if riders else "0"
    last_slot = f"int(ceil(greatest({n_chars}, 0) / {stride})) - 1"
    slots = (
        f"if({first_slot} <= {last_slot}, sequence({first_slot}, {last_slot}), NULL)"
    )
    window = substring_expr(
        "_padded", f"_slot * {stride}", f"{stride} + 2 * {context_size}"
    )
    slot_columns = [
        *(
            f"if(_slot < 0, element_at({array_col}, _slot), NULL) AS {array_col}"
            for array_col in riders
        ),
        f"coalesce(if(_slot < 0, NULL, {window}), X'') AS {WINDOW_COL}",
        f"if(_slot < 0, 1, least({stride}, {n_chars} - _slot * {stride})) AS _steps",
    ]
    cursor_columns = [
        f"if(_slot < 0, NULL, _slot * {stride} + _step + 1) AS start_pos",
        f"({context_size} + _step) * {_CHAR_BYTES} + 1 AS {POSITION_COL}",
    ]
    return (
        df.select(*keep, *context_cols, *riders, padded.alias("_padded"))
        .selectExpr("*", f"explode({slots}) AS _slot")
        .select(*keep, *context_cols, "_slot", *map(F.expr, slot_columns))
        .selectExpr("*", "explode(sequence(0, _steps - 1)) AS _step")
        .select(*keep, *riders, WINDOW_COL, *map(F.expr, cursor_columns))
    )


def _utf32_literal(text: str) -> str:
    return f"X'{text.encode('utf-32-be').hex()}'"
