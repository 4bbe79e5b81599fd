import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from hantally.llm import queries
from hantally.llm.hamming import (
    build_bucket_masks,
    compute_pivot_distances,
    find_spanning_edges,
)
from hantally.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.compare import assert_same_rows, collect_rows
from tests.frames import make_df
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_df,
    random_prose,
    with_conflicting_columns,
)


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def min_component_labels(n_nodes, edges):
    labels = np.arange(n_nodes)
    for a, b in edges:
        labels[labels == max(labels[a], labels[b])] = min(labels[a], labels[b])
    return labels.tolist()


def reference_components(values, max_distance=4):
    edges = [
        (i, j)
        for i, a in enumerate(values)
        for j, b in enumerate(values[:i])
        if (a ^ b).bit_count() <= max_distance
    ]
    return min_component_labels(len(values), edges)


def flip_random_bits(value, n_bits, rng):
    return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))


@pytest.mark.parametrize("distance, tile_size", [(4, 1024), (4, 5), (0, 1024), (7, 40)])
def test_spanning_edges_match_all_pairs_components(
    spark, configure, distance, tile_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    rng = random.Random(distance)
    values = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    values += [
        flip_random_bits(values[2], rng.randrange(1, 6), rng) for _ in range(200)
    ]
    for _ in range(400):
        values.append(flip_random_bits(rng.choice(values), rng.randrange(3, 9), rng))
    values = sorted(set(values))
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    edges = collect_rows(
        find_spanning_edges(
            make_df(spark, [(value,) for value in signed_values], "value bigint"),
            distance,
            tile_size,
        )
    )
    labels = min_component_labels(
        len(values),
        [(signed_values.index(a), signed_values.index(b)) for a, b in set(edges)],
    )
    assert labels == reference_components(values, distance)


def test_large_near_duplicate_cluster_avoids_pairwise_tile_comparison(spark):
    values = [(value,) for value in range(1 << 12)]
    edges = collect_rows(
        find_spanning_edges(make_df(spark, values, "value bigint"), 4, tile_size=16)
    )
    assert set(min_component_labels(len(values), set(edges))) == {0}
    assert len(edges) < 2 * len(values)


def test_finds_isolated_pairs_across_tiles_of_skewed_bucket(spark, as_if_large):
    rng = random.Random(0)
    free_bits = [bit for bit in range(63) if bit % 6 > 1]
    values = [sum(rng.getrandbits(1) << bit for bit in free_bits) for _ in range(150)]
    # Flip one bit in each of the other four blocks, so each pair shares only the skewed bucket.
    values += [value ^ 0b111100 for value in values]
    edges = collect_rows(
        find_spanning_edges(
            make_df(spark, [(value,) for value in values], "value bigint"),
            4,
            tile_size=16,
        )
    )
    labels = min_component_labels(
        len(values), [(values.index(a), values.index(b)) for a, b in set(edges)]
    )
    assert labels == reference_components(values) == [*range(150)] * 2


@pytest.mark.parametrize(
    "n_fingerprints, n_masks", [(10**6, 15), (10**9, 35), (10**11, 70)]
)
def test_close_fingerprints_share_at_least_one_bucket(n_fingerprints, n_masks):
    masks = build_bucket_masks(4, n_fingerprints).view(np.uint64).tolist()
    rng = random.Random(0)
    assert len(masks) == n_masks
    for diff_bits in (flip_random_bits(0, 4, rng) for _ in range(2000)):
        assert any(mask & diff_bits == 0 for mask in masks)


def test_pivots_prune_distant_pairs_and_keep_close_pairs():
    rng = random.Random(0)
    values = [rng.getrandbits(64) for _ in range(500)]
    distances = [
        compute_pivot_distances(
            np.array([flip_random_bits(value, n, rng) for value in values], np.uint64)
        )
        for n in (0, 4, 17)
    ]
    assert (
        np.abs(distances[0] - distances[1]).max()
        <= 4
        < np.abs(distances[0] - distances[2]).max(axis=1).min()
    )


def test_groups_match_brute_force_on_edge_cases(spark, as_if_large):
    texts = [
        *EDGE_CASE_TEXTS,
        *(random_prose(600, 1) + " " + random_prose(n, n) for n in range(25)),
    ]
    rows = collect_sorted_by_id(
        find_near_duplicate_groups(
            with_conflicting_columns(make_docs_df(spark, texts), "fingerprint", "first")
        )
    )
    values = list(map(fingerprint, texts))
    assert [row["fingerprint"] % 2**64 for row in rows] == values
    assert [row["component_id"] for row in rows] == reference_components(values)


def test_dedup_keeps_one_row_per_group(spark):
    text = random_prose(2000, 1)
    docs_df = with_conflicting_columns(
        make_docs_df(
            spark,
            [text, text + " more", "x", "x", None, "", "y"],
            [5, 3, 4, 4, 9, None, None],
        )
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduped_df.select("doc_id", "text")),
        [(3, text + " more"), (4, "x"), (9, None), (None, "y")],
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_docs):
    values = [fingerprint(doc["text"]) for doc in sample_docs]
    doc_ids = [doc["doc_id"] for doc in sample_docs]
    expected = [
        (doc_id, f"{value:016x}", doc_ids[label])
        for doc_id, value, label in zip(doc_ids, values, reference_components(values))
    ]
    assert_same_rows(collect_rows(queries.near_duplicates(spark, sample_dir)), expected)
