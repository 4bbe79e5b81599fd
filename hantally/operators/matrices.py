"""Products of a sparse matrix stored in coordinate (COO) format, with one row per non-zero cell."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hantally.operators.joins import get_shuffle_partitions

_CELLS_PER_SHARD = 1_000_000
_ROWS_PER_BATCH = 4096


def compute_column_dot_products(cells: DataFrame, tile_width: int = 256) -> DataFrame:
    """Compute the `dot` product and `shared_rows` count for columns `col_a <= col_b` that share a row.

    `cells` has a `row` key of any type, a zero-based `col` index and a non-zero `value`; it is read twice.
    A self-join on `row` would emit every pair of columns for every row. Instead, the matrix is
    split into tiles of bounded size, which tasks multiply as dense blocks.
    """
    num_cells, max_col = cells.agg(F.count("*"), F.max("col")).first()
    num_shards = max(
        get_shuffle_partitions(cells), math.ceil(num_cells / _CELLS_PER_SHARD)
    )
    max_tile = (max_col or 0) // tile_width
    batch_size = _ROWS_PER_BATCH

    def to_dense_block(batch: pd.DataFrame, tile: int) -> np.ndarray:
        batch = batch[batch["col"] // tile_width == tile]
        block = np.zeros((batch_size, tile_width))
        block[batch["row"] % batch_size, batch["col"] % tile_width] = batch["value"]
        return block

    def multiply_tiles(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        _, tile_a, tile_b = key
        group = group.assign(row=pd.factorize(group["row"])[0])
        dot, shared_rows = np.zeros((2, tile_width, tile_width))
        for _, batch in group.groupby(group["row"] // batch_size):
            left = to_dense_block(batch, tile_a)
            right = to_dense_block(batch, tile_b)
            dot += left.T @ right
            shared_rows += (left != 0).astype(np.float32).T @ (right != 0).astype(
                np.float32
            )
        a, b = np.nonzero(np.triu(shared_rows) if tile_a == tile_b else shared_rows)
        return pd.DataFrame(
            {
                "col_a": a + tile_a * tile_width,
                "col_b": b + tile_b * tile_width,
                "dot": dot[a, b],
                "shared_rows": shared_rows[a, b].astype(np.int64),
            }
        )

    return (
        cells.selectExpr(
            "*",
            f"col div {tile_width} AS own",
            f"explode(sequence(0L, {max_tile}L)) AS other",
        )
        .selectExpr(
            "row",
            "col",
            "value",
            f"pmod(xxhash64(row), {num_shards}) AS shard",
            "least(own, other) AS tile_a",
            "greatest(own, other) AS tile_b",
        )
        .groupBy("shard", "tile_a", "tile_b")
        .applyInPandas(
            multiply_tiles, "col_a bigint, col_b bigint, dot double, shared_rows bigint"
        )
        .groupBy("col_a", "col_b")
        .agg(F.sum("dot").alias("dot"), F.sum("shared_rows").alias("shared_rows"))
    )
