"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints (Charikar, 2002)."""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from hantally.llm.batches import RaggedArray, map_texts
from hantally.llm.hamming import find_spanning_edges
from hantally.llm.rows import id_sort_fields, select_rows_by_key
from hantally.llm.words import split_words
from hantally.operators.graphs import connected_components
from hantally.sources.storage import checkpoint

SEED = 42


def simhash(text: Column | str = "text", shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting every occurrence
    of a shingle. Text shorter than `shingle_words` words forms one shingle, and text with no words gives 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, got {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> list[np.ndarray]:
        hashes = _hash_shingles(texts, shingle_words)
        fingerprints = np.zeros(len(texts), np.int64)
        for bit in range(64):
            fingerprints |= (
                2 * hashes.sums(hashes.values >> bit & 1) > hashes.lengths
            ).astype(np.int64) << bit
        return [fingerprints]

    return map_texts(compute_fingerprints, "fingerprint long", text).fingerprint


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return `doc_id`, `fingerprint`, `component_id` and `keep_key` for every document.

    Documents are connected if their fingerprints differ in at most `max_distance` bits; empty and null
    texts get no special treatment. `component_id` is the smallest `doc_id` in the connected component,
    and `keep_key` is that row's key. Identical fingerprints are deduplicated before the search.

    A single fingerprint or group may cover much of the corpus, so to avoid skew both join keys are
    salted with `split`, the row's input partition id.
    """
    partition_id = F.spark_partition_id().alias("split")
    sort_key = F.struct(*id_sort_fields()).alias("row")
    fingerprints_df = checkpoint(
        docs.select(
            simhash("text", shingle_words).alias("node"), partition_id, sort_key
        )
    )
    components_df = connected_components(
        find_spanning_edges(
            checkpoint(fingerprints_df.select("node").distinct()), max_distance
        )
    )
    membership_df = checkpoint(
        fingerprints_df.groupBy("node", "split")
        .agg(F.min("row").alias("first"))
        .join(components_df.hint("merge"), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    representatives_df = membership_df.groupBy("root", "split").agg(
        F.expr("min(min(first)) OVER (PARTITION BY root) AS leader")
    )
    return (
        membership_df.join(representatives_df.hint("merge"), ["root", "split"])
        .join(fingerprints_df.hint("merge"), ["node", "split"])
        .selectExpr(
            "row.doc_id",
            "node AS fingerprint",
            "leader.doc_id AS component_id",
            "leader.row_key AS keep_key",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group: the one with the smallest `doc_id`."""
    groups_df = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return select_rows_by_key(docs, groups_df.select("keep_key").distinct())


def _hash_shingles(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Hash each text's shingles. Words are joined into one space-delimited buffer, so each shingle is a slice of it."""
    words, offsets = split_words(texts)
    word_buffer = RaggedArray.of_texts(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    n_words = np.diff(offsets)
    width = np.minimum(n_words, shingle_words)
    n_shingles = np.where(n_words > 0, n_words - width + 1, 0)
    shingles = RaggedArray.of_lengths(np.repeat(offsets[:-1], n_shingles), n_shingles)
    first_word_indices = shingles.values + shingles.places()
    starts = word_buffer.offsets[first_word_indices]
    stops = word_buffer.offsets[first_word_indices + np.repeat(width, n_shingles)] - 1

    shingle_bytes = map(
        word_buffer.values.tobytes().__getitem__,
        map(slice, starts.tolist(), stops.tolist()),
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingle_bytes, repeat(SEED)), np.uint64, len(starts)
    )
    return RaggedArray(hashes.view(np.int64), shingles.offsets)
