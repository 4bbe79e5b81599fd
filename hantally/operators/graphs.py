"""Graph algorithms for skewed edge lists, where a single hub node may account for a large share of the edges."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hantally.operators.joins import LookupTable, get_shuffle_partitions
from hantally.operators.ranking import with_row_number
from hantally.sources.storage import checkpoint

_ITERATIONS_PER_CHECKPOINT = 4
_BLOCK_SCORES_SCHEMA = "block int, scores binary"


def page_rank(
    edges: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
    slice_size: int = 2_000_000,
) -> DataFrame:
    """Compute PageRank over undirected `edges` (`a`, `b`, `weight`) and return `node`, `strength` and `score`.

    Scores start at 1 and always sum to the number of nodes. Nodes are assigned round-robin to enough blocks
    that each pair of blocks has about `slice_size` edges, which spreads a hub's edges across many tasks.
    These edge blocks are packed and partitioned once. Iterations shuffle only the scores, one vector per node block.
    """
    edges = checkpoint(edges.where("a != b").select("a", "b", "weight"))
    n_blocks = max(1, math.ceil(math.sqrt(2 * edges.count() / slice_size)))
    n_edge_blocks = n_blocks * (n_blocks + 1) // 2
    endpoints = edges.selectExpr("explode(array(a, b)) AS node", "weight")
    nodes = LookupTable.measure(
        with_row_number(
            endpoints.groupBy("node").agg(F.sum("weight").alias("strength")), ["node"]
        ).selectExpr(
            "node",
            "strength",
            f"int(rank_no % {n_blocks}) AS block",
            f"int(rank_no div {n_blocks}) AS place",
        )
    )
    block_size = nodes.table.count() // n_blocks + 1

    def aggregate_scores(contributions: pa.Table) -> pa.Table:
        scores = (
            1
            - damping
            + damping * sum(map(np.frombuffer, contributions["scores"].to_pylist()))
        )
        return pa.table(
            {"block": contributions["block"][:1], "scores": [scores.tobytes()]}
        )

    def unpack_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = pa.array(
                list(map(np.frombuffer, batch["scores"].to_pylist())),
                pa.list_(pa.float64()),
            )
            yield pa.record_batch({"block": batch["block"], "scores": scores})

    edge_blocks = (
        _pack_edge_blocks(edges, nodes)
        .repartition(n_edge_blocks, "block_a", "block_b")
        .persist()
    )
    try:
        edge_blocks.count()
        initial_scores_expr = (
            f"unhex(repeat('{np.ones(1).tobytes().hex()}', {block_size})) AS scores"
        )
        scores = (
            nodes.table.select("block")
            .distinct()
            .selectExpr("block", initial_scores_expr)
        )
        for iteration in range(1, iterations + 1):
            block_pair_scores = (
                scores.selectExpr("*", f"explode(sequence(0, {n_blocks - 1})) AS other")
                .selectExpr(
                    "least(block, other) AS block_a",
                    "greatest(block, other) AS block_b",
                    "block",
                    "scores",
                )
                .repartition(n_edge_blocks, "block_a", "block_b")
                .groupBy("block_a", "block_b")
                .agg(
                    F.min_by("scores", "block").alias("scores_a"),
                    F.max_by("scores", "block").alias("scores_b"),
                )
            )
            scores = (
                edge_blocks.join(
                    block_pair_scores.hint("shuffle_hash"), ["block_a", "block_b"]
                )
                .mapInArrow(_propagate_scores, _BLOCK_SCORES_SCHEMA)
                .groupBy("block")
                .applyInArrow(aggregate_scores, _BLOCK_SCORES_SCHEMA)
            )
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = checkpoint(scores)
        scores = scores.mapInArrow(unpack_scores, "block int, scores array<double>")
        scores = scores.selectExpr("block", "posexplode(scores) AS (place, score)")
        return nodes.table.join(scores.hint("merge"), ["block", "place"]).select(
            "node", "strength", "score"
        )
    finally:
        edge_blocks.unpersist()


def _pack_edge_blocks(edges: DataFrame, nodes: LookupTable) -> DataFrame:
    """Pack edges into one row per pair of connected node blocks.

    Each row has vectors of both endpoints' index within their block (`place`) and the edge weight
    as a fraction of their strength (`share`).
    """
    vector_cols = ["place_a", "share_a", "place_b", "share_b"]

    def pack_vectors(group: pa.Table) -> pa.Table:
        packed = {name: [group[name].to_numpy().tobytes()] for name in vector_cols}
        return pa.table(
            {"block_a": group["block_a"][:1], "block_b": group["block_b"][:1], **packed}
        )

    for endpoint in "ab":
        endpoint_struct = F.expr(
            "struct(block, place, coalesce(double(weight) / strength, 0D) AS share)"
        )
        edges = nodes.join(
            edges.withColumnRenamed(endpoint, "node"), ["node"]
        ).withColumn(endpoint, endpoint_struct)
        edges = edges.select("a", "b", "weight")
    return (
        edges.selectExpr(
            "if(a.block <= b.block, a, b) AS a", "if(a.block <= b.block, b, a) AS b"
        )
        .selectExpr(
            *(
                f"{endpoint}.{name} AS {name}_{endpoint}"
                for endpoint in "ab"
                for name in ("block", "place", "share")
            )
        )
        .groupBy("block_a", "block_b")
        .applyInArrow(
            pack_vectors,
            ", ".join(
                [
                    "block_a int, block_b int",
                    *(f"{name} binary" for name in vector_cols),
                ]
            ),
        )
    )


def _propagate_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the score contributions in both directions for each pair of node blocks."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        for source, target in ("ab", "ba"):
            scores = np.frombuffer(row[f"scores_{source}"])
            weights = np.frombuffer(row[f"share_{source}"])
            source_indices, target_indices = (
                np.frombuffer(row[f"place_{endpoint}"], np.int32)
                for endpoint in (source, target)
            )
            contributions = np.bincount(
                target_indices, scores[source_indices] * weights, len(scores)
            ).tobytes()
            yield pa.record_batch(
                {
                    "block": pa.array([row[f"block_{target}"]], pa.int32()),
                    "scores": [contributions],
                }
            )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each connected `node` to its `root`, the minimum node in its component. Roots themselves are omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Long chains collapse in a logarithmic number of iterations.
    """
    edges = checkpoint(
        input_edges.where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
        .distinct()
    )
    while not _is_forest_of_stars(edges):
        symmetric_edges = edges.unionByName(
            edges.selectExpr("other AS node", "node AS other")
        )
        large_star = checkpoint(
            _with_min_neighbour(symmetric_edges)
            .where("other > node")
            .selectExpr("other AS node", "lowest AS other")
        )
        small_star = _with_min_neighbour(large_star).selectExpr(
            "if(other = lowest, node, other) AS node", "lowest AS other"
        )
        edges = checkpoint(small_star.distinct())
    return edges.selectExpr("node", "other AS root")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add `lowest`, the minimum of each edge's node and its neighbours. The join is salted to avoid skew from hubs."""
    salted = edges.withColumn(
        "slice", F.pmod(F.xxhash64("other"), F.lit(get_shuffle_partitions(edges)))
    )
    min_neighbours = (
        salted.groupBy("node", "slice")
        .agg(F.min("other").alias("lowest"))
        .withColumn(
            "lowest", F.least("node", F.min("lowest").over(Window.partitionBy("node")))
        )
    )
    return salted.join(min_neighbours, ["node", "slice"])


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that points to a lower node has no other edges."""
    endpoints = edges.selectExpr("posexplode(array(other, node)) AS (points_down, end)")
    return (
        endpoints.groupBy("end")
        .agg(F.expr("max(points_down) = 1 AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )
