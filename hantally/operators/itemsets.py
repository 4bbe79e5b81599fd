"""Find words that frequently co-occur in a line using the Apriori algorithm (Agrawal and Srikant, 1994).

Only frequent words are paired, and a triple is only counted if all its pairs are frequent. Each level
is one pass over the lines with map-side aggregation, so only partial counts are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hantally.operators import blocks
from hantally.operators.dictionary import Dictionary
from hantally.operators.joins import LookupTable, get_shuffle_partitions
from hantally.operators.lines import deduplicate_lines, repartition_by_size
from hantally.operators.ranking import with_row_number
from hantally.operators.tokens import tokenize
from hantally.sources.storage import checkpoint

# Lines with more frequent words than this are split across tasks. Each slice generates the itemsets
# that start with one of its first this many words.
_WORDS_PER_SLICE = 32
_CHUNK_BYTES = 8 << 20
_PAIRS_PER_BATCH = 3_000_000
# Close to the square root of the hash filter's size, so pairs drawn from this many words never collide.
_PAIR_STRIDE = 11_579


def find_frequent_itemsets(
    lines: DataFrame, dictionary: Dictionary, min_lines: int = 5, one_in: int = 1000
) -> DataFrame:
    """Find word pairs and triples that co-occur in at least `min_lines` lines, with support of at least 1 / `one_in`.

    Words are in ascending order, and `word_c` is empty for a pair. Single-character words are ignored,
    as are itemsets in which one word is a substring of another.
    """
    baskets = checkpoint(
        tokenize(
            repartition_by_size(deduplicate_lines(lines), drawn_from=lines),
            dictionary,
            keep=["line_id"],
            shortest=2,
        )
        .groupBy("line_id")
        .agg(F.collect_set("word").alias("words"))
    )
    n_baskets = baskets.count()
    min_count = max(min_lines, math.ceil(n_baskets / one_in))

    def count_frequent(df: DataFrame, *item_cols: str) -> DataFrame:
        return (
            df.groupBy(*item_cols)
            .agg(F.count("*").alias("n_lines"))
            .where(F.col("n_lines") >= min_count)
        )

    # Assign IDs in ascending order of frequency, so each word forms few frequent pairs with higher IDs.
    items = baskets.select("line_id", F.explode("words").alias("word"))
    vocabulary = LookupTable.measure(
        with_row_number(
            count_frequent(items, "word"), ["n_lines", "word"], name="id"
        ).drop("n_lines")
    )
    encoded_baskets = (
        vocabulary.join(items, ["word"])
        .groupBy("line_id")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
    )
    encoded_baskets = checkpoint(encoded_baskets)

    pairs = _join_words(
        find_frequent_pairs(encoded_baskets, min_count), vocabulary, "a", "b"
    )
    pairs = LookupTable.measure(
        pairs.where("NOT contains(word_a, word_b) AND NOT contains(word_b, word_a)")
    )

    triples = _join_words(
        find_frequent_triples(encoded_baskets, pairs.table, min_count),
        vocabulary,
        "a",
        "b",
        "c",
    )
    triples = triples.where(
        " AND ".join(
            f"NOT contains(word_{x}, word_{y})" for x, y in permutations("abc", 2)
        )
    )
    return (
        pairs.table.unionByName(triples, allowMissingColumns=True)
        .selectExpr(
            "sort_array(array_compact(array(word_a, word_b, word_c))) AS words",
            "n_lines",
        )
        .selectExpr(
            "words[0] AS word_a",
            "words[1] AS word_b",
            "coalesce(get(words, 2), '') AS word_c",
            "n_lines",
        )
        .withColumn("support", F.col("n_lines") / max(n_baskets, 1))
    )


def find_frequent_pairs(baskets: DataFrame, needed: int) -> DataFrame:
    """Return `a`, `b` and `n_lines` for the pairs that occur in at least `needed` baskets.

    Each basket's `ids` must be sorted in ascending order and fit in 32 bits.
    """
    return _count_itemsets(
        baskets,
        "ab",
        lambda ids, first_idx, second_idx: [(first_idx, second_idx)],
        needed,
    )


def find_frequent_triples(
    baskets: DataFrame, pairs: DataFrame, needed: int
) -> DataFrame:
    """Return `a`, `b`, `c` and `n_lines` for the triples that occur in at least `needed` baskets.

    All frequent triples made of `pairs` are found. Hash filter false positives may add a few other frequent triples.
    """
    might_contain = blocks.build_hash_filter(
        pairs.selectExpr(f"a * {_PAIR_STRIDE} + b AS hash")
    )

    def generate_triples(
        ids: np.ndarray, first_idx: np.ndarray, second_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        hash_offsets = ids.astype(np.uint32) * _PAIR_STRIDE
        is_candidate_pair = might_contain(hash_offsets[first_idx] + ids[second_idx])
        first_idx = first_idx[is_candidate_pair]
        second_idx = second_idx[is_candidate_pair]
        for left, right in _iter_index_pairs(_count_successors(np.bincount(first_idx))):
            is_candidate_triple = might_contain(
                hash_offsets[second_idx[left]] + ids[second_idx[right]]
            )
            yield first_idx[left[is_candidate_triple]], second_idx[
                left[is_candidate_triple]
            ], second_idx[right[is_candidate_triple]]

    return _count_itemsets(baskets, "abc", generate_triples, needed)


def _count_itemsets(
    baskets: DataFrame, item_cols: str, generate_candidates: Callable, needed: int
) -> DataFrame:
    """Count the candidate itemsets built from each basket's pairs, keeping those in at least `needed` baskets.

    `generate_candidates` takes the flattened IDs and the indices of the pairs, and returns indices into the same IDs.
    """
    n_pairs, max_id = baskets.selectExpr(
        "sum(bigint(size(ids)) * size(ids) div 2)", "max(array_max(ids))"
    ).first()
    n_buckets = blocks.choose_num_buckets(baskets, n_pairs or 0)
    dtype = np.uint16 if (max_id or 0) < 1 << 16 else np.uint32

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in blocks.coalesce_batches(batches, _CHUNK_BYTES):
            ids = pc.list_flatten(chunk["ids"]).to_numpy().astype(dtype)
            sizes = pc.list_value_length(chunk["ids"]).to_numpy()
            n_successors = _count_successors(sizes)
            n_successors[np.repeat(sizes, sizes) - n_successors > _WORDS_PER_SLICE] = 0
            for indices in (
                indices
                for pairs in _iter_index_pairs(n_successors)
                for indices in generate_candidates(ids, *pairs)
            ):
                yield blocks.pack_blocks(
                    np.column_stack([ids[idx] for idx in indices]), n_buckets
                )

    def count_bucket(bucket: pa.Table) -> pa.Table:
        itemsets, counts = blocks.sum_by_key(
            *blocks.unpack_blocks(bucket, dtype, len(item_cols))
        )
        columns = dict(zip(item_cols, itemsets[counts >= needed].astype(np.int64).T))
        return pa.table(
            {**columns, "n_lines": counts[counts >= needed].astype(np.int64)}
        )

    schema = ", ".join(f"{name} bigint" for name in (*item_cols, "n_lines"))
    return blocks.shuffle_blocks(
        _slice_baskets(baskets), emit_blocks, n_buckets, count_bucket, schema
    )


def _slice_baskets(baskets: DataFrame) -> DataFrame:
    """Explode each basket's `ids` into suffixes starting every `_WORDS_PER_SLICE` items, repartitioning long baskets."""
    slices = baskets.selectExpr(
        "*", f"explode(sequence(1, size(ids), {_WORDS_PER_SLICE})) AS start"
    )
    is_long = F.size("ids") > _WORDS_PER_SLICE
    return (
        slices.where(~is_long)
        .unionByName(
            slices.where(is_long).repartition(
                get_shuffle_partitions(baskets), "line_id", "start"
            )
        )
        .selectExpr("slice(ids, start, size(ids)) AS ids")
    )


def _count_successors(group_sizes: np.ndarray) -> np.ndarray:
    """Return, for each element of consecutive groups of the given sizes, how many elements follow it in its group."""
    return (
        np.repeat(np.cumsum(group_sizes), group_sizes)
        - np.arange(group_sizes.sum())
        - 1
    )


def _iter_index_pairs(
    n_successors: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each index with the next `n_successors` indices, yielding the pairs in batches of bounded size."""
    for first_idx in blocks.split_indices_by_size(n_successors, _PAIRS_PER_BATCH):
        n = n_successors[first_idx]
        yield np.repeat(first_idx, n), np.arange(n.sum()) + np.repeat(
            first_idx + 1 + n - np.cumsum(n), n
        )


def _join_words(
    itemsets: DataFrame, vocabulary: LookupTable, *item_cols: str
) -> DataFrame:
    """Look up the word for each ID column, adding `word_a` for column `a`, and so on."""
    for item_col in item_cols:
        lookup = LookupTable(
            vocabulary.table.selectExpr(
                f"id AS {item_col}", f"word AS word_{item_col}"
            ),
            vocabulary.n_bytes,
        )
        itemsets = lookup.join(itemsets, [item_col])
    return itemsets
