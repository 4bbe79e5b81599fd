import random
from itertools import pairwise

import numpy as np

from hantally.operators import graphs
from hantally.operators.graphs import connected_components, page_rank
from hantally.operators.matrices import compute_column_dot_products
from hantally.sources.storage import checkpoint
from tests.compare import assert_same_rows, collect_rows
from tests.frames import make_df


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(100, 200), 100)
    edges = [
        *pairwise(chain),
        *((50, leaf) for leaf in range(10, 40)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    expected = (
        dict.fromkeys(range(101, 200), 100)
        | dict.fromkeys([50, *range(11, 40)], 10)
        | {2: 1, 3: 1}
    )
    assert sorted(
        collect_rows(connected_components(make_df(spark, edges, "a bigint, b bigint")))
    ) == sorted(expected.items())


def test_page_rank_with_high_degree_node_split_across_slices(spark):
    edges = [(0, leaf, leaf) for leaf in range(1, 60)] + [
        (1, 2, 5),
        (2, 1, 1),
        (60, 61, 3),
        (4, 4, 9),
    ]
    weights = np.zeros((62, 62))
    for a, b, weight in edges:
        weights[[a, b], [b, a]] += weight * (a != b)
    strength = weights.sum(axis=0)
    scores = np.ones(62)
    for _ in range(6):
        scores = 0.15 + 0.85 * weights @ (scores / strength)
    result = page_rank(
        make_df(spark, edges, "a bigint, b bigint, weight bigint"),
        iterations=6,
        slice_size=16,
    )
    assert_same_rows(
        collect_rows(result), list(zip(range(62), map(int, strength), scores.tolist()))
    )


def test_page_rank_iterates_on_one_row_per_node_block(spark, monkeypatch):
    checkpoints = []
    monkeypatch.setattr(
        graphs,
        "checkpoint",
        lambda df: checkpoints.append(checkpoint(df)) or checkpoints[-1],
    )
    ring = make_df(
        spark,
        [(node, (node + 1) % 100, 2) for node in range(100)],
        "a bigint, b bigint, weight bigint",
    )
    assert_same_rows(
        collect_rows(page_rank(ring, iterations=2, slice_size=50)),
        [(node, 4, 1.0) for node in range(100)],
    )
    assert checkpoints[-1].count() == 2
    assert collect_rows(page_rank(ring.limit(0), iterations=1)) == []


def test_column_dot_products_across_tiles(spark):
    rng = np.random.default_rng(0)
    matrix = rng.integers(1, 9, (60, 11)) * (rng.random((60, 11)) < 0.15)
    entries = [
        (f"r{row}", int(col), float(matrix[row, col]))
        for row, col in zip(*matrix.nonzero())
    ]
    dot_products = matrix.T @ matrix
    overlaps = np.triu(np.sign(matrix).T @ np.sign(matrix))
    expected = [
        (int(a), int(b), float(dot_products[a, b]), int(overlaps[a, b]))
        for a, b in zip(*overlaps.nonzero())
    ]
    result = compute_column_dot_products(
        make_df(spark, entries, "row string, col bigint, value double"), tile_width=4
    )
    assert_same_rows(collect_rows(result), expected)
