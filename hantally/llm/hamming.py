"""Connect all 64-bit fingerprints within a Hamming distance, using pivot-based filtering.

By the triangle inequality, the difference between two fingerprints' distances to any pivot is a lower
bound on their own distance. Pairs whose bound exceeds the threshold for some pivot are pruned, and
only the remaining candidates are compared exactly. To keep the pivot tables small enough for one task,
fingerprints are first bucketed so that every pair within the threshold shares a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hantally.operators.graphs import connected_components
from hantally.operators.joins import LookupTable, get_shuffle_partitions
from hantally.sources.storage import checkpoint

MAX_DISTANCE = 10
# Rows of the Hadamard matrix. Any two differ in 32 bits, so no pivot is redundant.
PIVOTS = np.array(
    [
        sum(((row & bit).bit_count() & 1) << bit for bit in range(64))
        for row in range(64)
    ],
    np.uint64,
)

_RANDOM_BUCKET_SIZE = 64
_MAX_MATCHING_BLOCKS = 5


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 1024
) -> DataFrame:
    """Return edges (`a`, `b`) that give the same connected components as all pairs within `max_distance`.

    `fingerprints` must be a single column of distinct longs, and is scanned several times. Buckets larger
    than `tile_size` are split into tiles, so no task holds a whole oversized bucket. Edges are first found
    within each tile, which connects most of a large near-duplicate cluster. Only the remainder is then
    compared across tiles, which preserves connectivity and avoids quadratic cost on such clusters.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must be from 0 to {MAX_DISTANCE}, got {max_distance}"
        )
    masks = build_bucket_masks(max_distance, fingerprints.count())
    masked = fingerprints.toDF("value").withColumn("mask", F.explode(F.lit(masks)))
    members = masked.select(
        F.xxhash64("mask", F.col("value").bitwiseAND(F.col("mask"))).alias("bucket"),
        "value",
    )

    tile_counts = members.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_size).alias("n_tiles")
    )
    skewed_buckets = LookupTable.measure(tile_counts.where("n_tiles > 1"))
    tile_key = F.xxhash64("bucket", _assign_tile("n_tiles")).alias("cell")
    edges = _find_edges_within_cells(
        skewed_buckets.join(members, ["bucket"], "left").select(tile_key, "value"),
        max_distance,
    )
    if not skewed_buckets.n_bytes:
        return edges
    roots = connected_components(edges)
    cells = _build_candidate_cells(
        skewed_buckets.join(members, ["bucket"], "left_semi"), roots, tile_size
    )
    return roots.toDF("a", "b").union(_find_edges_within_cells(cells, max_distance))


def build_bucket_masks(max_distance: int, n_fingerprints: int) -> np.ndarray:
    """Build bit masks such that any two fingerprints within `max_distance` match under at least one.

    The differing bits affect at most `max_distance` blocks, and there is a mask for every combination of
    remaining blocks (Manku et al., 2007). Larger inputs use more and wider masks to limit random collisions.
    """
    for n_matching in range(2, _MAX_MATCHING_BLOCKS + 1):
        n_blocks = n_matching + max_distance
        if n_fingerprints <= _RANDOM_BUCKET_SIZE << 64 * n_matching // n_blocks:
            break
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return np.array(
        [sum(selected) for selected in combinations(blocks, n_matching)], np.uint64
    ).view(np.int64)


def compute_pivot_distances(values: np.ndarray) -> np.ndarray:
    """Return a matrix of Hamming distances with one row per fingerprint and one column per pivot."""
    return np.bitwise_count(values.view(np.uint64)[:, None] ^ PIVOTS).view(np.int8)


def _assign_tile(n_tiles_column: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "value"), n_tiles_column)


def _build_candidate_cells(
    members: DataFrame, roots: DataFrame, tile_size: int
) -> DataFrame:
    """Return (`cell`, `value`) rows such that any two unconnected members of a bucket share a cell.

    A bucket's largest component is assigned to its main tiles, and all other members to its loose tiles.
    A cell pairs a loose tile with any other tile. Pairs of main tiles are skipped because they are
    already connected.
    """
    with_roots = members.join(
        roots.withColumnRenamed("node", "value").hint("merge"), "value", "left"
    )
    with_roots = checkpoint(with_roots.withColumn("root", F.coalesce("root", "value")))
    component_sizes = with_roots.groupBy("bucket", "root").count()
    layouts = component_sizes.groupBy("bucket").agg(
        F.max_by("root", "count").alias("main_root"),
        F.ceil(F.max("count") / tile_size).alias("n_main"),
        F.ceil((F.sum("count") - F.max("count")) / tile_size).alias("n_loose"),
    )
    is_main = F.col("root") == F.col("main_root")
    n_loose = F.col("n_loose")
    n_candidate_tiles = F.when(is_main, n_loose).otherwise(n_loose + F.col("n_main"))
    return (
        LookupTable.measure(layouts.where(n_loose > 0))
        .join(with_roots, ["bucket"])
        .withColumn(
            "tile",
            F.when(is_main, n_loose + _assign_tile("n_main")).otherwise(
                _assign_tile("n_loose")
            ),
        )
        .withColumn("other", F.explode(F.sequence(F.lit(0), n_candidate_tiles - 1)))
        .where("tile != other")
        .select(
            F.xxhash64(
                "bucket", F.least("tile", "other"), F.greatest("tile", "other")
            ).alias("cell"),
            "value",
        )
    )


def _find_edges_within_cells(cells: DataFrame, max_distance: int) -> DataFrame:
    """Find spanning edges among the values of each `cell`. A cell yields fewer edges than it has members."""

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell_ids, values in _rebatch_by_cell(batches):
            yield pa.record_batch(
                _connect_cell_members(cell_ids, values, max_distance), ["a", "b"]
            )

    by_cell = cells.repartition(
        get_shuffle_partitions(cells), "cell"
    ).sortWithinPartitions("cell")
    return by_cell.mapInArrow(find_edges, "a long, b long")


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch rows sorted by cell so that no cell spans two batches."""
    pending = np.empty((2, 0), np.int64)
    for batch in batches:
        rows = np.concatenate(
            [pending, [column.to_numpy() for column in batch.columns]], axis=1
        )
        complete, pending = np.split(
            rows, [np.searchsorted(rows[0], rows[0, -1])], axis=1
        )
        yield complete
    yield pending


def _connect_cell_members(
    cell_ids: np.ndarray, values: np.ndarray, max_distance: int
) -> list[np.ndarray]:
    """Return edges from each non-root fingerprint to the smallest one in its component within this batch.

    Each cell is sorted by distance to the first pivot, and a row is compared with subsequent rows only
    while that distance differs by at most `max_distance`.
    """
    distances = compute_pivot_distances(values)
    order = np.lexsort((distances[:, 0], cell_ids))
    cell_ids = cell_ids[order]
    values = values[order]
    distances = distances[order]
    unique_values, nodes = np.unique(values, return_inverse=True)
    roots = np.arange(len(unique_values))
    rows = np.arange(len(cell_ids))
    offset = 0
    while len(rows):
        offset += 1
        rows = rows[rows + offset < len(cell_ids)]
        rows = rows[
            (cell_ids[rows + offset] == cell_ids[rows])
            & (distances[rows + offset, 0] - distances[rows, 0] <= max_distance)
        ]
        unconnected = rows[roots[nodes[rows]] != roots[nodes[rows + offset]]]
        candidates = unconnected[
            np.abs(distances[unconnected] - distances[unconnected + offset]).max(axis=1)
            <= max_distance
        ]
        differing_bits = (values[candidates] ^ values[candidates + offset]).view(
            np.uint64
        )
        matches = candidates[np.bitwise_count(differing_bits) <= max_distance]
        _union_sets(roots, nodes[matches], nodes[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return [unique_values[non_roots], unique_values[roots[non_roots]]]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets of each node pair in place, compressing paths so every node points to its set's minimum."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots[:] = roots[roots]
