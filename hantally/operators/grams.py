"""Count Han character n-grams without a dictionary to discover words missing from the lexicon."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hantally.functions.alphabet import FIRST_HAN, LAST_HAN
from hantally.functions.numbers import exact_product
from hantally.functions.text import HAN_BYTES, extract_han_runs, han_slice
from hantally.operators import blocks
from hantally.operators.joins import LookupTable, grand_total
from hantally.operators.ranking import top_n_per_group
from hantally.sources.storage import checkpoint

_CHUNK_BYTES = 3 << 20
# Expected occurrences, in the skew detection sample, of a prefix frequent enough to fill a bucket by itself.
_SAMPLE_KEYS_PER_BUCKET = 200
# Prefixes of one or two characters have too low a cardinality to distribute longer n-grams across buckets.
_MIN_PREFIX_LENGTH = 3


def count_ngrams(lines: DataFrame, min_length: int, max_length: int) -> DataFrame:
    """Return `gram` and `cnt` for all n-grams of `min_length` to `max_length` Han characters, including overlaps."""
    return _count_prefixes(
        _explode_longest_ngrams(lines, min_length, max_length), min_length, max_length
    )


def measure_and_sample(lines: DataFrame) -> DataFrame:
    """Return `text` and `n_bytes` for a random sample of lines, plus a null-text row with the `n_bytes` of the rest.

    This lets a single pass provide both the size estimate for bucketing and the sample for skew detection.
    """
    # Also group by the random draw so that sampled lines with identical text are not merged.
    sample_keys = (
        F.when(F.col("draw") < _sample_fraction(), F.col(name)).alias(name)
        for name in ("draw", "text")
    )
    return checkpoint(
        lines.select(
            "text",
            F.octet_length("text").alias("n_bytes"),
            F.rand(seed=0).alias("draw"),
        )
        .groupBy(*sample_keys)
        .agg(F.sum("n_bytes").alias("n_bytes"))
        .drop("draw")
    )


def find_frequent_ngrams(
    lines: DataFrame,
    min_length: int,
    max_length: int,
    min_count: int,
    n_buckets: int | None = None,
    every_character: bool = False,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of `count_ngrams` with `cnt` of at least `min_count`, pruning rarer n-grams within each bucket.

    Only the longest n-gram at each offset is shuffled. It is bucketed by prefix, so all n-grams sharing that
    prefix are counted together. N-grams with a skewed prefix are spread across all buckets and their partial
    counts are summed afterwards. Skew is detected from a sample, which affects partitioning but never results.
    N-grams shorter than the prefix are counted in the same pass, in a separate range of buckets per length.

    The text is measured and sampled first, unless a `sample` from `measure_and_sample` is provided.
    Set `every_character` to also keep unigrams below `min_count`.
    """
    texts = _to_binary_texts(lines)
    sample = measure_and_sample(lines) if sample is None else sample
    n_buckets = n_buckets or _estimate_num_buckets(sample)
    prefix_length = min(max(min_length, _MIN_PREFIX_LENGTH), max_length)
    length_ranges = [
        *((length, length) for length in range(min_length, prefix_length)),
        (prefix_length, max_length),
    ]
    total_buckets = n_buckets * len(length_ranges)
    skewed_hashes = (
        _find_skewed_prefixes(sample, prefix_length)
        if prefix_length < max_length
        else []
    )

    def assign_buckets(range_index: int, ngrams: np.ndarray) -> np.ndarray:
        hashes = blocks.hash_keys(ngrams[:, :prefix_length])
        is_skewed = np.isin(hashes, skewed_hashes)
        hashes[is_skewed] = blocks.hash_keys(ngrams[is_skewed])
        return range_index * n_buckets + hashes % n_buckets

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for code_points in _iter_han_code_points(batches, margin=max_length):
            for range_index, (min_n, max_n) in enumerate(length_ranges):
                yield blocks.pack_blocks(
                    _extract_longest_ngrams(code_points, min_n, max_n),
                    total_buckets,
                    route=partial(assign_buckets, range_index),
                )

    def count_bucket(bucket: pa.Table) -> pa.Table:
        min_n, max_n = length_ranges[bucket["bucket"][0].as_py() // n_buckets]
        ngrams, counts = blocks.unpack_blocks(bucket, np.uint16, max_n)
        threshold = 1 if every_character and max_n == 1 else min_count
        thresholds = np.where(
            np.isin(blocks.hash_keys(ngrams[:, :prefix_length]), skewed_hashes),
            1,
            threshold,
        )
        results = []
        for length in range(min_n, max_n + 1):
            group_ids, unique_indices = blocks.factorize_keys(ngrams[:, :length])
            totals = np.bincount(group_ids, counts).astype(np.int64)
            meets_threshold = totals >= thresholds[unique_indices]
            results.append(
                pa.table(
                    {
                        "gram": _decode_ngrams(
                            ngrams[unique_indices[meets_threshold], :length]
                        ),
                        "cnt": totals[meets_threshold],
                    }
                )
            )
            # Prune infrequent prefixes: an n-gram cannot be more frequent than its prefix.
            can_extend = meets_threshold[group_ids] & ngrams[
                :, length : length + 1
            ].any(axis=1)
            ngrams = ngrams[can_extend]
            counts = counts[can_extend]
            thresholds = thresholds[can_extend]
        return pa.concat_tables(results)

    ngram_counts = blocks.shuffle_blocks(
        texts, emit_blocks, total_buckets, count_bucket, "gram string, cnt bigint"
    )
    if len(skewed_hashes):
        ngram_counts = ngram_counts.groupBy("gram").agg(F.sum("cnt").alias("cnt"))
    is_frequent = F.col("cnt") >= min_count
    return ngram_counts.where(
        is_frequent | (F.length("gram") == 1) if every_character else is_frequent
    )


def top_ngrams(lines: DataFrame, max_length: int = 4, limit: int = 1000) -> DataFrame:
    """Return the most frequent n-grams of each length."""
    ngrams = count_ngrams(lines, 1, max_length).withColumn(
        "gram_length", F.length("gram")
    )
    ranked = top_n_per_group(ngrams, [F.desc("cnt"), "gram"], limit, by=["gram_length"])
    return ranked.select("gram_length", "rank_no", "gram", "cnt")


def find_word_candidates(
    lines: DataFrame,
    lexicon: DataFrame,
    max_length: int = 4,
    min_count: int = 5,
    min_cohesion: int = 100,
    min_variety: int = 3,
) -> DataFrame:
    """Find frequent n-grams missing from the lexicon that have high cohesion and accessor variety.

    `cohesion` is the ratio of an n-gram's observed count to the count expected if its two parts were independent,
    minimized over all split points. Neighbours are counted in a second pass, for the few n-grams that qualify.
    """
    sample = measure_and_sample(lines)
    n_buckets = _estimate_num_buckets(sample)
    ngram_counts = checkpoint(
        find_frequent_ngrams(
            lines,
            1,
            max_length,
            min_count,
            n_buckets,
            every_character=True,
            sample=sample,
        )
    )
    n_characters = grand_total(ngram_counts.where("length(gram) = 1"))
    frequent = ngram_counts.where(F.col("cnt") >= min_count)
    part_counts = LookupTable.measure(
        frequent.where(F.length("gram") < max_length).selectExpr(
            "gram AS piece", "cnt AS piece_cnt"
        )
    )

    splits = (
        frequent.where("length(gram) > 1")
        .join(lexicon.selectExpr("word AS gram").distinct(), "gram", "left_anti")
        .selectExpr("*", "explode(sequence(1, length(gram) - 1)) AS cut")
    )
    for count_col, part_expr in (
        ("left_cnt", "left(gram, cut)"),
        ("right_cnt", "substring(gram, cut + 1)"),
    ):
        splits = (
            part_counts.join(splits, F.expr(f"{part_expr} = piece"))
            .drop("piece")
            .withColumnRenamed("piece_cnt", count_col)
        )
    observed = exact_product(F.col("cnt"), F.col("n_characters"))
    candidates = LookupTable.measure(
        splits.groupBy("gram", "cnt")
        .agg(
            F.max(exact_product(F.col("left_cnt"), F.col("right_cnt"))).alias(
                "by_chance"
            )
        )
        .withColumn("n_characters", n_characters)
        .where(observed >= min_cohesion * F.col("by_chance"))
        .select(
            "gram",
            "cnt",
            (observed.cast("double") / F.col("by_chance").cast("double")).alias(
                "cohesion"
            ),
        )
    )
    return (
        _count_distinct_neighbours(lines, candidates, max_length, n_buckets)
        .where(F.least("left_variety", "right_variety") >= min_variety)
        .join(candidates.table, "gram")
        .selectExpr("gram AS word", "cnt", "cohesion", "left_variety", "right_variety")
    )


def find_closed_phrases(
    lines: DataFrame,
    lexicon: DataFrame,
    min_length: int = 5,
    max_length: int = 16,
    min_count: int = 10,
) -> DataFrame:
    """Find frequent n-grams not contained in a longer one with the same count, and flag those in the lexicon."""
    frequent = checkpoint(
        find_frequent_ngrams(lines, min_length, max_length, min_count)
    )
    # Checking one-character extensions is enough: if any longer n-gram has the same count, so does one of those.
    subsumed = frequent.selectExpr(
        "explode(array(left(gram, length(gram) - 1), substring(gram, 2))) AS gram",
        "cnt",
    )
    return (
        frequent.join(subsumed, ["gram", "cnt"], "left_anti")
        .join(
            lexicon.where(F.length("word") >= min_length).distinct(),
            F.expr("gram = word"),
            "left",
        )
        .selectExpr("gram AS phrase", "cnt", "word IS NOT NULL AS in_lexicon")
    )


def _to_binary_texts(lines: DataFrame) -> DataFrame:
    return lines.where("text IS NOT NULL").selectExpr("binary(text) AS text")


def _sample_fraction() -> float:
    return min(1.0, _SAMPLE_KEYS_PER_BUCKET / blocks.KEYS_PER_BUCKET)


def _max_han_characters(sample: DataFrame) -> int:
    """Return an upper bound on the number of Han characters in the full text, based on its size in bytes."""
    return (sample.agg(F.sum("n_bytes")).first()[0] or 0) // HAN_BYTES


def _estimate_num_buckets(sample: DataFrame) -> int:
    """Estimate the number of buckets needed, assuming one key per Han character."""
    return blocks.choose_num_buckets(sample, _max_han_characters(sample))


def _find_skewed_prefixes(sample: DataFrame, prefix_length: int) -> np.ndarray:
    """Return the hashes of the most frequent prefixes whose estimated count would fill a bucket."""
    fraction = _sample_fraction()
    counts = count_ngrams(sample, prefix_length, prefix_length)
    skewed_rows = (
        counts.where(F.col("cnt") >= fraction * blocks.KEYS_PER_BUCKET)
        .orderBy(F.desc("cnt"))
        .take(10_000)
    )
    code_points = np.frombuffer(
        "".join(row.gram for row in skewed_rows).encode("utf-16-le"), np.uint16
    )
    return blocks.hash_keys(code_points.reshape(-1, prefix_length))


def _iter_han_code_points(
    batches: Iterator[pa.RecordBatch], margin: int
) -> Iterator[np.ndarray]:
    """Yield chunks of whole texts as code point arrays, padded with `margin` zeros on each side.

    Non-Han characters and the separators between texts are also set to 0.
    """
    sub_batches = (
        batch.take(row_indices)
        for batch in batches
        for row_indices in blocks.split_indices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), _CHUNK_BYTES
        )
    )
    for chunk in blocks.coalesce_batches(sub_batches, _CHUNK_BYTES):
        text = b"\n".join(chunk["text"].to_pylist()).decode(errors="replace")
        code_points = np.frombuffer(text.encode("utf-16-le"), np.uint16)
        yield np.pad(
            code_points
            * ((code_points >= ord(FIRST_HAN)) & (code_points <= ord(LAST_HAN))),
            margin,
        )


def _find_ngram_offsets(
    code_points: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets that start at least `min_length` consecutive Han characters, and the run length from each."""
    boundaries = np.flatnonzero(code_points == 0)
    run_lengths = np.repeat(boundaries, np.diff(boundaries, prepend=-1)) - np.arange(
        len(code_points)
    )
    offsets = np.flatnonzero(run_lengths >= min_length)
    return offsets, run_lengths[offsets]


def _extract_longest_ngrams(
    code_points: np.ndarray, min_length: int, max_length: int
) -> np.ndarray:
    """Return the longest n-gram at each offset, zero-padded to `max_length`."""
    offsets, run_lengths = _find_ngram_offsets(code_points, min_length)
    return sliding_window_view(code_points, max_length)[offsets] * (
        np.arange(max_length) < run_lengths[:, None]
    )


def _decode_ngrams(ngrams: np.ndarray) -> pa.Array:
    """Decode rows of zero-padded code points into strings."""
    return pa.array(
        ngrams.astype(np.uint32).ravel().view(f"U{ngrams.shape[1]}"), pa.string()
    )


def _explode_offsets(lines: DataFrame, min_length: int) -> DataFrame:
    """Explode each Han `run`, as binary, into one row per `offset` with at least `min_length` characters remaining."""
    return (
        lines.select(F.explode(extract_han_runs("text")).alias("run"))
        .where(F.octet_length("run") >= min_length * HAN_BYTES)
        .selectExpr("binary(run) AS run")
        .selectExpr(
            "run",
            f"explode(sequence(0, int(length(run) div {HAN_BYTES}) - {min_length})) AS offset",
        )
    )


def _explode_longest_ngrams(
    lines: DataFrame, min_length: int, max_length: int
) -> DataFrame:
    """Return the `longest_gram` at each offset. Row size is bounded regardless of the run length."""
    return _explode_offsets(lines, min_length).select(
        han_slice("run", F.col("offset"), max_length).alias("longest_gram")
    )


def _count_prefixes(ngrams: DataFrame, min_length: int, max_length: int) -> DataFrame:
    """Count the longest n-grams, then derive the counts of their prefixes from that smaller aggregate."""
    longest_counts = ngrams.groupBy(F.col("longest_gram").alias("gram")).agg(
        F.count("*").alias("cnt")
    )
    if min_length == max_length:
        return longest_counts
    return (
        longest_counts.selectExpr(
            "*", f"explode(sequence({min_length}, length(gram))) AS width"
        )
        .groupBy(F.expr("left(gram, width) AS gram"))
        .agg(F.sum("cnt").alias("cnt"))
    )


def _count_distinct_neighbours(
    lines: DataFrame, candidates: LookupTable, max_length: int, n_buckets: int
) -> DataFrame:
    """Count the distinct characters before and after each candidate n-gram.

    A run boundary counts as one distinct neighbour. The result may include false positives from the hash filter.
    """
    texts = _to_binary_texts(lines)
    might_contain = blocks.build_hash_filter(_hash_ngrams(candidates.table, max_length))

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for code_points in _iter_han_code_points(batches, margin=max_length + 1):
            for length in range(2, max_length + 1):
                windows = sliding_window_view(code_points, length + 2)
                windows = windows[might_contain(blocks.hash_keys(windows[:, 1:-1]))]
                windows = windows[windows[:, 1:-1].all(axis=1)]
                # Key on (padded n-gram, side, neighbour) so that even the most frequent n-gram is spread across buckets.
                keys = np.zeros((2, len(windows), max_length + 2), np.uint16)
                keys[:, :, :length], keys[1, :, -2], keys[:, :, -1] = (
                    windows[:, 1:-1],
                    1,
                    windows[:, [0, -1]].T,
                )
                yield blocks.pack_blocks(keys.reshape(-1, max_length + 2), n_buckets)

    def count_bucket(bucket: pa.Table) -> pa.Table:
        keys, _ = blocks.sum_by_key(
            *blocks.unpack_blocks(bucket, np.uint16, max_length + 2)
        )
        group_ids, unique_indices = blocks.factorize_keys(keys[:, :max_length])
        n_before, n_after = (
            np.bincount(group_ids[keys[:, -2] == side], minlength=len(unique_indices))
            for side in (0, 1)
        )
        return pa.table(
            {
                "gram": _decode_ngrams(keys[unique_indices, :max_length]),
                "before": n_before,
                "after": n_after,
            }
        )

    return (
        blocks.shuffle_blocks(
            texts,
            emit_blocks,
            n_buckets,
            count_bucket,
            "gram string, before bigint, after bigint",
        )
        .groupBy("gram")
        .agg(
            F.sum("before").alias("left_variety"), F.sum("after").alias("right_variety")
        )
    )


def _hash_ngrams(ngrams: DataFrame, max_length: int) -> DataFrame:
    """Return the `hash` of each n-gram's code points."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            code_points = (
                np.array(batch["gram"].to_pylist(), f"U{max_length}")
                .view(np.uint32)
                .reshape(-1, max_length)
            )
            for length in range(2, max_length + 1):
                keys = code_points[
                    np.count_nonzero(code_points, axis=1) == length, :length
                ]
                yield pa.record_batch({"hash": blocks.hash_keys(keys)})

    return ngrams.select("gram").mapInArrow(hash_batches, "hash bigint")
