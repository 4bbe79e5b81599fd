"""Word embeddings from co-occurrence counts, and nearest-neighbour search for frequent words.

Each word is represented by its positive pointwise mutual information (PMI) with every context word.
A seeded random projection reduces the contexts to a fixed number of columns, and the top singular
vectors of the result give low-dimensional, dense vectors; see Levy and Goldberg, "Neural Word
Embedding as Implicit Matrix Factorization" (2014). The vocabulary stays distributed throughout.
Only matrices whose size is bounded by the parameters are collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from hantally.operators import blocks
from hantally.operators.dictionary import Dictionary
from hantally.operators.joins import LookupTable, grand_total, get_shuffle_partitions
from hantally.operators.matrices import compute_column_dot_products
from hantally.operators.ranking import top_n_per_group, with_row_number
from hantally.operators.spans import Spans, relate_tokens, whole_lines
from hantally.sources.storage import checkpoint

_CHUNK_BYTES = 16 << 20
# Tolerance that exceeds the rounding error of a cosine similarity.
_EPSILON = 1e-8
_WORDS_PER_BATCH = 256
_WORDS_PER_TILE = 20_000
_MAX_CELLS = 1 << 15
_CELLS_PER_WORD = 2
_RECALL_SAMPLE_SIZE = 256
_TILE_KEYS = ("cell", "query_tile", "member_tile")


def train_word_vectors(
    lines: DataFrame,
    dictionary: Dictionary,
    dimensions: int = 48,
    n_columns: int = 512,
    window: int = 3,
    min_count: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return `word`, `cnt` and a unit-length `vector` for each word with at least `min_count` top-level occurrences.

    A word that never shares a line with another word has no co-occurrences and gets no vector.
    """
    if min(dimensions, n_columns, window) < 1:
        raise ValueError("dimensions, n_columns and window must be positive")
    sentences = relate_tokens(
        lines, dictionary, _extract_top_level_words, "words array<string>", shortest=2
    )
    sentences = checkpoint(
        sentences.withColumn("row_no", F.monotonically_increasing_id())
    )
    tokens = sentences.selectExpr(
        "row_no", "size(words) AS n_words", "words"
    ).selectExpr("row_no", "n_words", "posexplode(words) AS (place, word)")
    context_count = F.expr(
        f"sum(least(place, {window}) + least(n_words - 1 - place, {window})) AS total"
    )
    word_counts = (
        tokens.groupBy("word")
        .agg(F.count("*").alias("cnt"), context_count)
        .where("total > 0")
    )
    vocabulary = LookupTable.measure(with_row_number(word_counts, ["word"], name="row"))
    cooccurrences = _count_cooccurrences(tokens, vocabulary, window).selectExpr(
        "inline(array(struct(a AS row, b AS context), struct(b AS row, a AS context)))",
        "n",
    )
    target_words = vocabulary.view(lambda table: table.where(F.col("cnt") >= min_count))
    context_words = vocabulary.view(
        lambda table: table.selectExpr(
            "row AS context",
            "total AS context_total",
            f"xxhash64(word, {seed}) AS hashed",
        )
    )

    # Adding one keeps the PMI positive, and the log-count weight damps pairs that co-occur only once or twice.
    pmi = F.log1p(
        F.col("n")
        / F.col("total")
        * grand_total(vocabulary.table, "total")
        / F.col("context_total")
    )
    terms = (
        context_words.join(target_words.join(cooccurrences, ["row"]), ["context"])
        .withColumn("value", F.signum("hashed") * F.log1p("n") * pmi)
        .selectExpr(
            "int(row) AS row", f"int(pmod(hashed, {n_columns})) AS col", "value"
        )
    )
    sparse_rows = checkpoint(_build_sparse_rows(terms, _choose_num_buckets(vocabulary)))
    entries = sparse_rows.selectExpr("row", "inline(arrays_zip(col, value))")
    components = _top_singular_vectors(entries, n_columns, dimensions)

    @F.arrow_udf("array<double>")
    def project(columns: pa.Array, values: pa.Array) -> pa.Array:
        dense = np.zeros((len(columns), n_columns))
        dense[
            pc.list_parent_indices(columns).to_numpy(), columns.flatten().to_numpy()
        ] = values.flatten().to_numpy()
        vectors = dense @ components
        return _to_list_array(
            vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(min=1e-300)
        )

    vectors = sparse_rows.select("row", project("col", "value").alias("vector"))
    return target_words.join(vectors, ["row"]).select("word", "cnt", "vector")


def find_nearest_neighbours(
    vectors: DataFrame,
    min_count: int = 20,
    limit: int = 10,
    probes: int = 24,
    recall: float = 0.95,
) -> DataFrame:
    """Return `limit` approximate nearest neighbours, ranked by cosine, for each word with `cnt >= min_count`.

    Uses an inverted file (IVF) index: every word is assigned to the cells of its two nearest centroids, and each
    query probes its nearest cells. At least `probes` cells are probed, or more if an exact search on a sample shows
    they are needed to reach the target `recall`. Large cells are split into tiles. A word's own cells are searched
    first to set a similarity threshold that prunes candidates from the others. `vectors` is read more than once.
    """
    if min(limit, probes) < 1 or not 0 <= recall <= 1:
        raise ValueError("limit and probes must be positive, and recall from 0 to 1")
    centroids = _sample_vectors(
        vectors, min(_MAX_CELLS, math.isqrt(vectors.count())), seed=0
    )
    sample_queries = _sample_vectors(
        vectors.where(F.col("cnt") >= min_count), _RECALL_SAMPLE_SIZE, seed=1
    )
    probes = max(
        probes, _estimate_num_probes(vectors, centroids, sample_queries, limit, recall)
    )
    with_cells = checkpoint(
        vectors.withColumn(
            "cells", _nearest_cells(vectors.sparkSession, centroids, probes)
        )
    )
    cell_members = with_cells.selectExpr(
        "word", "vector", f"explode(slice(cells, 1, {_CELLS_PER_WORD})) AS cell"
    )
    frequent_words = with_cells.where(F.col("cnt") >= min_count)
    cell_queries = frequent_words.selectExpr("word", "vector", "explode(cells) AS cell")
    tile_counts = (
        cell_members.unionByName(cell_queries)
        .groupBy("cell")
        .agg(F.ceil(F.count("*") / _WORDS_PER_TILE).alias("n_tiles"))
    )
    tile_lookup = LookupTable.measure(tile_counts)

    def search_tile(queries: pa.Table, members: pa.Table) -> pa.Table:
        # Fetch one extra result because a word may match itself.
        rows, cols, cosines = _top_k_by_cosine(
            queries["vector"], members["vector"], limit + 1, queries["floor"].to_numpy()
        )
        words = queries["word"].take(rows)
        neighbours = members["word"].take(cols)
        return pa.table({"word": words, "neighbour": neighbours, "cosine": cosines})

    def group_by_tile(df: DataFrame, own_col: str, other_col: str) -> GroupedData:
        own_tile = f"pmod(xxhash64(word), n_tiles) AS {own_col}"
        all_tiles = f"explode(sequence(0, n_tiles - 1)) AS {other_col}"
        # Both sides of the cogroup derive from one table, so Spark needs fresh aliases to disambiguate their columns.
        aliases = (f"{name} AS {name}" for name in df.columns)
        tiled_df = tile_lookup.join(df, ["cell"]).selectExpr(
            *aliases, own_tile, all_tiles
        )
        return tiled_df.repartition(
            get_shuffle_partitions(tiled_df), *_TILE_KEYS
        ).groupBy(*_TILE_KEYS)

    def search_cells(queries: DataFrame, cells_expr: str) -> DataFrame:
        queries = queries.selectExpr(
            "word", "vector", "floor", f"explode({cells_expr}) AS cell"
        )
        return (
            group_by_tile(queries, "query_tile", "member_tile")
            .cogroup(group_by_tile(cell_members, "member_tile", "query_tile"))
            .applyInArrow(search_tile, "word string, neighbour string, cosine double")
        )

    thresholds = checkpoint(
        search_cells(
            frequent_words.withColumn("floor", F.lit(-math.inf)),
            f"slice(cells, 1, {_CELLS_PER_WORD})",
        )
        .repartition("word")
        .groupBy("word", "neighbour")
        .agg(F.min("cosine").alias("cosine"))
        .groupBy("word")
        .agg(
            (
                F.get(F.sort_array(F.collect_list("cosine"), asc=False), limit)
                - _EPSILON
            ).alias("floor")
        )
    )
    candidates = (
        search_cells(
            frequent_words.join(thresholds, "word", "left").fillna(-math.inf, "floor"),
            "cells",
        )
        .where("word != neighbour")
        .repartition("word")
        .dropDuplicates(["word", "neighbour"])
    )
    ranked = top_n_per_group(
        candidates, [F.desc("cosine"), "neighbour"], limit, by=["word"]
    )
    return ranked.select("word", "rank_no", "neighbour", "cosine")


def _extract_top_level_words(tokens: Spans) -> list[pa.Array]:
    """Return the words of each line, in order.

    Tokens nested in longer ones are skipped; otherwise a word's own substrings would dominate its context.
    """
    tokens = tokens.where(tokens.reached < tokens.ends)
    offsets = np.flatnonzero(np.diff(tokens.lines, prepend=-1, append=-2))
    return [pa.ListArray.from_arrays(offsets.astype(np.int32), tokens.words)]


def _choose_num_buckets(vocabulary: LookupTable) -> int:
    return blocks.choose_num_buckets(
        vocabulary.table, vocabulary.table.agg(F.sum("total")).first()[0] or 0
    )


def _count_cooccurrences(
    tokens: DataFrame, vocabulary: LookupTable, window: int
) -> DataFrame:
    """Count how often (`n`) each pair of word ids `a >= b` occurs at most `window` positions apart in a line."""
    n_buckets = _choose_num_buckets(vocabulary)
    indexed_tokens = vocabulary.join(tokens, ["word"])
    if not vocabulary.is_broadcast:
        indexed_tokens = indexed_tokens.repartition("row_no").sortWithinPartitions(
            "row_no", "place"
        )

    def partition_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in blocks.coalesce_batches(whole_lines(batches), _CHUNK_BYTES):
            word_ids = chunk["row"].to_numpy()
            line_ids = chunk["row_no"].to_numpy()
            pairs = []
            for distance in range(1, window + 1):
                left_indices = np.flatnonzero(
                    line_ids[:-distance] == line_ids[distance:]
                )
                a = word_ids[left_indices]
                b = word_ids[left_indices + distance]
                pairs.append(np.column_stack([np.maximum(a, b), np.minimum(a, b)]))
            yield blocks.pack_blocks(np.concatenate(pairs), n_buckets)

    def count_pairs(bucket: pa.Table) -> pa.Table:
        pairs, counts = blocks.sum_by_key(*blocks.unpack_blocks(bucket, np.int32, 2))
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1], "n": counts})

    indexed_tokens = indexed_tokens.selectExpr("row_no", "int(row) AS row")
    return blocks.shuffle_blocks(
        indexed_tokens,
        partition_pairs,
        n_buckets,
        count_pairs,
        "a int, b int, n double",
    )


def _build_sparse_rows(terms: DataFrame, n_buckets: int) -> DataFrame:
    """Sum `value` by `row` and `col`, and return each row as parallel arrays of column indices and values."""

    def partition_by_row(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in blocks.coalesce_batches(batches, _CHUNK_BYTES):
            coords = np.column_stack([chunk["row"].to_numpy(), chunk["col"].to_numpy()])
            yield blocks.pack_blocks(
                coords,
                n_buckets,
                chunk["value"].to_numpy(),
                lambda keys: blocks.hash_keys(keys[:, :1]),
            )

    def aggregate_rows(bucket: pa.Table) -> pa.Table:
        coords, values = blocks.sum_by_key(*blocks.unpack_blocks(bucket, np.int32, 2))
        order = np.argsort(coords[:, 0])
        rows, sizes = np.unique(coords[:, 0], return_counts=True)
        offsets = np.append(0, np.cumsum(sizes)).astype(np.int32)
        cols, values = (
            pa.ListArray.from_arrays(offsets, array[order])
            for array in (coords[:, 1], values)
        )
        return pa.table({"row": rows, "col": cols, "value": values})

    return blocks.shuffle_blocks(
        terms,
        partition_by_row,
        n_buckets,
        aggregate_rows,
        "row int, col array<int>, value array<double>",
    )


def _top_singular_vectors(
    entries: DataFrame, n_columns: int, dimensions: int
) -> np.ndarray:
    """Compute the top right singular vectors of a matrix from its `n_columns` by `n_columns` Gram matrix."""
    products = (
        compute_column_dot_products(entries, tile_width=n_columns)
        .select("col_a", "col_b", "dot")
        .toArrow()
    )
    gram = np.zeros((n_columns, n_columns))
    gram[products["col_b"].to_numpy(), products["col_a"].to_numpy()] = products[
        "dot"
    ].to_numpy()
    return np.linalg.eigh(gram).eigenvectors[:, ::-1][:, :dimensions]


def _sample_vectors(vectors: DataFrame, n_words: int, seed: int) -> pa.ChunkedArray:
    """Collect the vectors of a seeded random sample of `n_words` words."""
    return (
        vectors.orderBy(F.xxhash64("word", F.lit(seed)))
        .limit(n_words)
        .select("vector")
        .toArrow()["vector"]
    )


def _top_k_by_cosine(
    queries: pa.ChunkedArray,
    members: pa.Array | pa.ChunkedArray,
    k: int,
    floors: np.ndarray | float = -math.inf,
) -> list[np.ndarray]:
    """Return query indices, member indices and cosines for each query's top `k` members with cosine >= its floor."""
    floors = np.broadcast_to(floors, len(queries))
    results = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
    k = min(k, len(members))
    if len(queries) and len(members):
        query_matrix = _to_matrix(queries)
        member_matrix = _to_matrix(members).T
        for start in range(0, len(query_matrix), _WORDS_PER_BATCH):
            cosines = query_matrix[start : start + _WORDS_PER_BATCH] @ member_matrix
            is_match = cosines >= floors[start : start + _WORDS_PER_BATCH, None]
            rows_over_k = np.flatnonzero(np.count_nonzero(is_match, axis=1) > k)
            is_match[rows_over_k] = False
            is_match[
                rows_over_k[:, None], np.argpartition(cosines[rows_over_k], -k)[:, -k:]
            ] = True
            rows, cols = np.divmod(np.flatnonzero(is_match), len(members))
            results.append((start + rows, cols, cosines[rows, cols].round(9)))
    return list(map(np.concatenate, zip(*results)))


def _estimate_num_probes(
    vectors: DataFrame,
    centroids: pa.ChunkedArray,
    sample_queries: pa.ChunkedArray,
    limit: int,
    recall: float,
) -> int:
    """Estimate how many cells to probe to reach `recall`, using the exact neighbours of the sample queries."""

    def search_exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, cols, cosines = _top_k_by_cosine(
                sample_queries, batch["vector"], limit + 1
            )
            yield pa.record_batch(
                {"query": rows, "cosine": cosines, "vector": batch["vector"].take(cols)}
            )

    candidates = vectors.select("vector").mapInArrow(
        search_exact, "query long, cosine double, vector array<double>"
    )
    ground_truth = (
        top_n_per_group(candidates, [F.desc("cosine")], limit + 1, by=["query"])
        .where("rank_no > 1")
        .toArrow()
    )
    if not len(ground_truth):
        return 0
    cell_ranks = np.argsort(
        _cells_by_distance(sample_queries, centroids, len(centroids))
    )
    neighbour_cells = _cells_by_distance(
        ground_truth["vector"], centroids, _CELLS_PER_WORD
    )
    probes_needed = (
        cell_ranks[ground_truth["query"].to_numpy()[:, None], neighbour_cells].min(
            axis=1
        )
        + 1
    )
    return int(np.quantile(probes_needed, recall, method="higher"))


def _nearest_cells(
    spark: SparkSession, centroids: pa.ChunkedArray, n_nearest: int
) -> Column:
    """Return a column of the `n_nearest` cell ids for each `vector`, nearest first."""
    broadcast_centroids = spark.sparkContext.broadcast(centroids)

    @F.arrow_udf("array<long>")
    def find_nearest_cells(batch: pa.Array) -> pa.Array:
        return _to_list_array(
            _cells_by_distance(batch, broadcast_centroids.value, n_nearest)
        )

    return find_nearest_cells("vector")


def _cells_by_distance(
    vectors: pa.Array | pa.ChunkedArray, centroids: pa.ChunkedArray, n_nearest: int
) -> np.ndarray:
    negated_centroids = -_to_matrix(centroids).T
    batches = np.split(
        _to_matrix(vectors), range(_WORDS_PER_BATCH, len(vectors), _WORDS_PER_BATCH)
    )
    return np.concatenate(
        [
            np.argsort(batch @ negated_centroids)[:, :n_nearest].copy()
            for batch in batches
        ]
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )
