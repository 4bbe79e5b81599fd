"""Document fingerprints for finding the paragraphs that differ between two versions of a text.

The fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011) of the set of
paragraph digests. Subtracting two tables cancels their common paragraphs, and the remainder is decoded
by peeling one digest at a time. All operations are per-row expressions, so no shuffle is needed.

A paragraph is a non-empty line. A table is stored as an array of its non-empty cells, sorted by index.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hantally.llm.expressions import let, coalesce_empty, with_struct_fields

# Each digest is hashed to one cell per subtable. A subtable has `width` cells.
NUM_SUBTABLES = 3
_WIDTH_GROWTH_FACTOR = 4
_MAX_ATTEMPTS = 20
_MAX_PEEL_ROUNDS = 32
_EMPTY_DIGESTS_SQL = "cast(array() AS array<bigint>)"


def compare_versions(
    df: DataFrame, old: str, new: Mapping[str, str], width: int = 16
) -> DataFrame:
    """Add the `fingerprint` of the text in column `old`, and compare it with each text column in `new`.

    Each key of `new` becomes a struct column with that text's `fingerprint`, the digests of the `removed`
    and `added` paragraphs, the table size `n_cells` needed to recover them, and `likeness`: the fraction
    of both texts' paragraphs that are shared. Null texts are treated as empty, and two texts without
    paragraphs have likeness 1. If a difference is too large to decode at `width`, both sketches are
    rebuilt at four times the width until decoding succeeds, so the comparison is exact for texts of any
    length. Duplicate paragraphs within a text count once.
    """
    if width < 1:
        raise ValueError(f"width must be at least 1, got {width}")

    def compare(old_sketch: Column) -> Column:
        texts = F.array(*new.values())
        changes = F.transform(
            texts,
            lambda text: let(
                _build_sketch(text, width),
                lambda sketch: _diff_versions(old_sketch, sketch, width),
            ),
        )
        fingerprint = _serialize_cells(old_sketch.cells).alias("fingerprint")
        return let(
            changes,
            lambda diffs: F.struct(
                fingerprint, *(diffs[i].alias(name) for i, name in enumerate(new))
            ),
        )

    return with_struct_fields(df, let(_build_sketch(F.col(old), width), compare))


def compare_fingerprints(old: Column, new: Column, width: int = 16) -> Column:
    """Return the digests `removed` and `added` between two stored fingerprints of the given `width`.

    The original texts are not needed. Returns null if too many paragraphs differ to decode, which
    starts at roughly twice `width`.
    """

    def digests_if_decoded(state: Column) -> Column:
        return F.when(F.size(state.cells) == 0, F.struct(*_recovered_digests(state)))

    return let(
        _peel(
            _subtract_tables(_parse_fingerprint(old), _parse_fingerprint(new)),
            F.lit(width),
        ),
        digests_if_decoded,
    )


def paragraph_digests(text: Column) -> Column:
    """Return the distinct XXH64 digests of a text's paragraphs."""
    paragraphs = F.array_remove(
        F.split(F.replace(coalesce_empty(text), F.lit("\r"), F.lit("\n")), "\n"), ""
    )
    return F.array_distinct(
        F.transform(paragraphs, lambda paragraph: F.xxhash64(paragraph))
    )


def _build_sketch(text: Column, width: int) -> Column:
    def with_table(digests: Column) -> Column:
        return F.struct(
            digests.alias("digests"),
            _aggregate_entries(_build_cell_entries(digests, 1, F.lit(width))).alias(
                "cells"
            ),
        )

    return let(paragraph_digests(text), with_table)


def _serialize_cells(cells: Column) -> Column:
    """Serialize the cells as comma-separated `cell:count:digest:check` entries in hexadecimal."""
    fields = ("cell", "count", "digest", "check")
    return F.array_join(
        F.transform(
            cells,
            lambda cell: F.concat_ws(":", *(F.hex(cell[name]) for name in fields)),
        ),
        ",",
    )


def _parse_fingerprint(fingerprint: Column) -> Column:
    def parse_signed_hex(digits: Column) -> Column:
        return F.conv(digits, 16, -10).cast("long")

    def parse_cell(serialized: Column) -> Column:
        return let(
            F.transform(F.split(serialized, ":"), parse_signed_hex),
            lambda fields: _make_cell(
                fields[0], fields[1].cast("int"), fields[2], fields[3]
            ),
        )

    return F.transform(
        F.array_remove(F.split(coalesce_empty(fingerprint), ","), ""), parse_cell
    )


def _make_cell(
    index: Column, count: Column, digest: Column, checksum: Column
) -> Column:
    return F.struct(
        index.alias("cell"),
        count.alias("count"),
        digest.alias("digest"),
        checksum.alias("check"),
    )


def _build_cell_entries(digests: Column, count: int, width: Column) -> Column:
    """Build one entry per digest and subtable. A `count` of 1 inserts the digest and -1 deletes it."""

    def build_entries(digest: Column) -> Column:
        indices = (
            subtable * width + F.pmod(F.xxhash64(digest, F.lit(subtable)), width)
            for subtable in range(NUM_SUBTABLES)
        )
        return F.array(
            *(
                _make_cell(index, F.lit(count), digest, F.xxhash64(digest))
                for index in indices
            )
        )

    return F.flatten(F.transform(digests, build_entries))


def _aggregate_entries(entries: Column) -> Column:
    """Aggregate entries by cell into a table, summing the counts and XORing the digests and checksums."""

    def merge_cells(a: Column, b: Column) -> Column:
        return _make_cell(
            a.cell,
            a["count"] + b["count"],
            a.digest.bitwiseXOR(b.digest),
            a.check.bitwiseXOR(b.check),
        )

    def aggregate_groups(sorted_entries: Column) -> Column:
        def aggregate_group(start: Column, end: Column) -> Column:
            empty = _make_cell(
                sorted_entries[start].cell,
                F.lit(0),
                F.lit(0).cast("long"),
                F.lit(0).cast("long"),
            )
            return F.aggregate(
                F.sequence(start, end - 1),
                empty,
                lambda acc, i: merge_cells(acc, sorted_entries[i]),
            )

        def is_group_start(i: Column) -> Column:
            return ~F.get(sorted_entries, i).cell.eqNullSafe(
                F.get(sorted_entries, i - 1).cell
            )

        bounds = F.filter(F.sequence(F.lit(0), F.size(sorted_entries)), is_group_start)
        return let(
            bounds,
            lambda starts: F.transform(
                starts, lambda start, i: aggregate_group(start, F.get(starts, i + 1))
            ),
        )

    return F.filter(
        let(F.sort_array(entries), aggregate_groups),
        lambda cell: (cell["count"] != 0) | (cell.check != 0),
    )


def _subtract_tables(old: Column, new: Column) -> Column:
    negated = F.transform(
        new, lambda cell: _make_cell(cell.cell, -cell["count"], cell.digest, cell.check)
    )
    return _aggregate_entries(F.concat(old, negated))


def _make_peel_state(
    cells: Column, removed: Column, added: Column, stuck: Column, width: Column
) -> Column:
    fields = {
        "cells": cells,
        "removed": removed,
        "added": added,
        "stuck": stuck,
        "width": width,
    }
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _peel(difference: Column, width: Column) -> Column:
    """Decode a difference table by repeatedly removing the digests found in pure (single-digest) cells.

    Each removal can make other cells pure. The `cells` field of the result holds the undecoded remainder.
    """

    def find_pure_digests(cells: Column, count: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (cell.check == F.xxhash64(cell.digest)),
        )
        return F.array_distinct(pure_cells.digest)

    def peel_round(state: Column, _: Column) -> Column:
        def remove_digests(digests: Column) -> Column:
            cells = _aggregate_entries(
                F.concat(
                    state.cells,
                    _build_cell_entries(digests[0], -1, width),
                    _build_cell_entries(digests[1], 1, width),
                )
            )
            stuck = F.size(F.flatten(digests)) == 0
            return _make_peel_state(
                cells,
                F.concat(state.removed, digests[0]),
                F.concat(state.added, digests[1]),
                stuck,
                width,
            )

        next_state = let(
            F.array(
                find_pure_digests(state.cells, 1), find_pure_digests(state.cells, -1)
            ),
            remove_digests,
        )
        return F.when(state.stuck, state).otherwise(next_state)

    initial_state = _make_peel_state(
        difference,
        F.expr(_EMPTY_DIGESTS_SQL),
        F.expr(_EMPTY_DIGESTS_SQL),
        F.lit(False),
        width,
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_MAX_PEEL_ROUNDS)), initial_state, peel_round
    )


def _recovered_digests(state: Column) -> list[Column]:
    return [F.sort_array(state[name]).alias(name) for name in ("removed", "added")]


def _diff_versions(old: Column, new: Column, base_width: int) -> Column:
    def try_decode(state: Column, width: Column) -> Column:
        resized = _aggregate_entries(
            F.concat(
                _build_cell_entries(old.digests, 1, width),
                _build_cell_entries(new.digests, -1, width),
            )
        )
        difference = F.when(
            width == base_width, _subtract_tables(old.cells, new.cells)
        ).otherwise(resized)
        return F.when(
            state.width.isNotNull() & (F.size(state.cells) == 0), state
        ).otherwise(_peel(difference, width))

    def build_result(state: Column) -> Column:
        n_paragraphs = F.greatest(F.size(old.digests) + F.size(new.digests), F.lit(1))
        return F.struct(
            _serialize_cells(new.cells).alias("fingerprint"),
            *_recovered_digests(state),
            (state.width * NUM_SUBTABLES).alias("n_cells"),
            (1 - (F.size(state.removed) + F.size(state.added)) / n_paragraphs).alias(
                "likeness"
            ),
        )

    widths = F.array(
        *(
            F.lit(base_width * _WIDTH_GROWTH_FACTOR**n).cast("long")
            for n in range(_MAX_ATTEMPTS)
        )
    )
    initial_state = _make_peel_state(
        old.cells,
        F.expr(_EMPTY_DIGESTS_SQL),
        F.expr(_EMPTY_DIGESTS_SQL),
        F.lit(True),
        F.lit(None).cast("long"),
    )
    return F.aggregate(widths, initial_state, try_decode, build_result)
