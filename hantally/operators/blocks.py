"""Sum weights by key when the text produces too many keys to shuffle one row per key.

A key is a row of a NumPy integer matrix. Each task pre-aggregates a bounded chunk of keys and packs
them into one binary block per bucket. Spark shuffles the blocks and groups them into buckets of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEYS_PER_BUCKET = 1_000_000
_BUCKETS_PER_TASK = 4
_HASH_FILTER_BITS = 1 << 27


def choose_num_buckets(df: DataFrame, n_keys: int) -> int:
    """Return a bucket count large enough to hold `n_keys` keys and use every core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return max(n_cores * _BUCKETS_PER_TASK, math.ceil(n_keys / KEYS_PER_BUCKET))


def shuffle_blocks(
    df: DataFrame, map_fn: Callable, n_buckets: int, reduce_fn: Callable, schema: str
) -> DataFrame:
    """Map the input to blocks, shuffle them by bucket and reduce each bucket.

    `map_fn` converts a task's batches to blocks using `pack_blocks`. `reduce_fn` converts a bucket's
    blocks to rows matching `schema`.
    """
    blocks = df.mapInArrow(map_fn, "bucket bigint, keys binary, weights binary")
    return (
        blocks.repartition(n_buckets // _BUCKETS_PER_TASK, "bucket")
        .groupBy("bucket")
        .applyInArrow(reduce_fn, schema)
    )


def build_hash_filter(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Broadcast a fixed-size bitmap of the `hash` column and return a membership test for use in tasks.

    The test has no false negatives but may return a few false positives.
    """
    nonzero_slots = (
        hashes.selectExpr(f"pmod(hash, {_HASH_FILTER_BITS}) AS bit")
        .groupBy(F.expr("bit div 64 AS slot"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(_HASH_FILTER_BITS // 64, "<i8")
    bitmap[nonzero_slots["slot"].to_numpy()] = nonzero_slots["bits"].to_numpy()
    bitmap_bc = hashes.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))

    def might_contain(values: np.ndarray) -> np.ndarray:
        return (
            bitmap_bc.value.take((values & _HASH_FILTER_BITS - 1) >> 3)
            >> (values.astype(np.uint8) & 7)
            & 1
        ).view(bool)

    return might_contain


def coalesce_batches(
    batches: Iterable[pa.RecordBatch | pa.Table], min_bytes: int
) -> Iterator[pa.Table]:
    """Concatenate consecutive batches into tables of at least `min_bytes`. The last table may be smaller."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(pa.table(batch))
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= min_bytes:
            yield pa.concat_tables(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.concat_tables(buffer)


def split_indices_by_size(sizes: np.ndarray, limit: int) -> list[np.ndarray]:
    """Split the indices of `sizes` into contiguous chunks whose sizes sum to roughly `limit`."""
    return np.split(
        np.arange(len(sizes)), np.flatnonzero(np.diff(np.cumsum(sizes) // limit)) + 1
    )


def hash_keys(keys: np.ndarray) -> np.ndarray:
    """Return a 63-bit hash of each key."""
    hashes = np.zeros(len(keys), np.uint64)
    for column in keys.T:
        hashes += column.astype(np.uint64)
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(29)
    return (hashes >> np.uint64(1)).view(np.int64)


def factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an integer code per key, shared only by equal keys, and the index of one key for each code."""
    n_bytes = keys.shape[1] * keys.itemsize
    arrow_type = {2: pa.int16(), 4: pa.int32(), 8: pa.int64()}.get(
        n_bytes, pa.binary(n_bytes)
    )
    encoded = pa.Array.from_buffers(
        arrow_type, len(keys), [None, pa.py_buffer(keys.ravel())]
    ).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[codes] = np.arange(len(keys))
    return codes, unique_indices


def sum_by_key(
    keys: np.ndarray, weights: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the total weight of each. Weights default to 1."""
    if weights is None and (n_bytes := keys.shape[1] * keys.itemsize) in (4, 8):
        # Sorting primitive integers is several times faster than hashing them.
        unique_keys, counts = np.unique(
            keys.ravel().view(f"u{n_bytes}"), return_counts=True
        )
        return unique_keys.view(keys.dtype).reshape(-1, keys.shape[1]), counts.astype(
            np.float64
        )
    codes, unique_indices = factorize_keys(keys)
    return keys.take(unique_indices, axis=0), np.bincount(codes, weights).astype(
        np.float64
    )


def pack_blocks(
    keys: np.ndarray,
    n_buckets: int,
    weights: np.ndarray | None = None,
    route: Callable = hash_keys,
) -> pa.RecordBatch:
    """Sum weights by key and serialize the result as one block per non-empty bucket.

    `route` is the partitioning hash function: keys with the same hash go to the same bucket.
    """
    keys, weights = sum_by_key(keys, weights)
    buckets = (route(keys) % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    sizes = np.bincount(buckets)
    nonempty_buckets = np.flatnonzero(sizes)

    def serialize_by_bucket(values: np.ndarray) -> pa.Array:
        parts = np.split(
            values.take(order, axis=0), np.cumsum(sizes[nonempty_buckets])
        )[:-1]
        return pa.array([part.tobytes() for part in parts], pa.binary())

    return pa.record_batch(
        {
            "bucket": nonempty_buckets,
            "keys": serialize_by_bucket(keys),
            "weights": serialize_by_bucket(weights),
        }
    )


def unpack_blocks(
    blocks: pa.Table, dtype: type, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize blocks into keys and weights. Keys are unique within a block but may repeat across blocks."""
    keys, weights = (b"".join(blocks[name].to_pylist()) for name in ("keys", "weights"))
    return np.frombuffer(keys, dtype).reshape(-1, width), np.frombuffer(
        weights, np.float64
    )
