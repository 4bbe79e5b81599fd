"""Sharded storage for a tokenized corpus, supporting reads, counts and search without a separate index.

Each shard is a single-row, Zstandard-compressed Parquet file holding a wavelet matrix of the token ids
of consecutive documents, plus those documents' ids and lengths. Files are committed by Spark's writer,
so partially written shards are never visible on any file system.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hantally.llm.batches import RaggedArray, batch_by_size, sanitize_text
from hantally.llm.byte_bpe import TOKEN_ID_DTYPE, Encoder
from hantally.llm.wavelet import BitPlane, WaveletMatrix
from hantally.operators.joins import LookupTable
from hantally.operators.ranking import with_running_totals

# Shards are ordered by `range_no`, then `shard_no`. All binary numbers are little-endian.
SHARD_SCHEMA = (
    "range_no int, shard_no int, n_tokens long, doc_ids array<long>, doc_lengths array<long>, "
    "alphabet binary, planes array<struct<bits: binary, ranks: binary>>"
)
_SHARD_SORT_KEYS = ["range_no", "shard_no"]
_SELECT_BATCH_SIZE = 1 << 16


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    shard_tokens: int = 1 << 21,
) -> TokenShards:
    """Tokenize each text, append `end_id`, and write the token ids to a new folder in ascending `doc_id` order.

    A shard is closed at the first document boundary at or beyond `shard_tokens`, which bounds task
    memory. Rows with the same `doc_id` are ordered by text hash. Empty or null text is stored as
    just `end_id`.
    """
    spark = docs.sparkSession
    encoder = Encoder.per_worker(spark, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(SHARD_SCHEMA))

    def encode_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, int | None, np.ndarray]]:
        for batch in batches:
            token_ids = encoder.get().encode(batch["text"], end_id)
            yield from zip(
                batch["range_no"].to_pylist(), batch["doc_id"].to_pylist(), token_ids
            )

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_no, shard_docs in enumerate(
            batch_by_size(
                encode_documents(batches), lambda doc: len(doc[-1]), shard_tokens
            )
        ):
            range_nos, doc_ids, doc_tokens = zip(*shard_docs)
            token_ids = RaggedArray.of_rows(doc_tokens)
            matrix = WaveletMatrix.build(token_ids.values)
            planes = [plane.to_bytes() for plane in matrix.planes]
            shard = (
                range_nos[0],
                shard_no,
                matrix.length,
                doc_ids,
                token_ids.lengths,
                matrix.alphabet.tobytes(),
                planes,
            )
            yield pa.record_batch([[value] for value in shard], schema)

    texts_df = docs.select(F.col("doc_id").cast("long"), sanitize_text().alias("text"))
    sorted_df = texts_df.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    shards_df = sorted_df.withColumn("range_no", F.spark_partition_id()).mapInArrow(
        build_shards, SHARD_SCHEMA
    )
    shards_df.write.option("maxRecordsPerFile", 1).parquet(folder, compression="zstd")
    return TokenShards(spark, folder)


@dataclass(frozen=True)
class _Shard:
    start: int
    doc_ids: pa.Array
    doc_offsets: np.ndarray
    matrix: WaveletMatrix

    @classmethod
    def of(cls, row: pa.StructScalar) -> _Shard:
        planes = [BitPlane.of_bytes(**plane) for plane in row["planes"].as_py()]
        matrix = WaveletMatrix(
            row["n_tokens"].as_py(),
            np.frombuffer(row["alphabet"].as_py(), TOKEN_ID_DTYPE),
            planes,
        )
        offsets = np.append(0, row["doc_lengths"].values.to_numpy().cumsum())
        return cls(row["start"].as_py(), row["doc_ids"].values, offsets, matrix)

    def count(self, token_id: int) -> int:
        return int(self.matrix.rank(token_id, np.array([self.matrix.length]))[0])


class TokenShards:
    """Reader for a folder of token shards. Positions are zero-based token offsets into the whole corpus."""

    def __init__(self, spark: SparkSession, folder: str):
        shards_df = spark.read.schema(SHARD_SCHEMA).parquet(folder)
        ends_df = with_running_totals(
            shards_df.select(*_SHARD_SORT_KEYS, "n_tokens"),
            _SHARD_SORT_KEYS,
            stop=F.col("n_tokens"),
        )
        starts_df = ends_df.select(
            *_SHARD_SORT_KEYS, (F.col("stop") - F.col("n_tokens")).alias("start")
        )
        self._shards = LookupTable.measure(starts_df).join(shards_df, _SHARD_SORT_KEYS)

    def documents(self) -> DataFrame:
        """Return `doc_id`, `start` position, `n_tokens` and `token_ids` (unsigned 32-bit) for every document."""

        def decode_documents(shard: _Shard) -> Iterator[list]:
            token_ids = RaggedArray(shard.matrix.decode(), shard.doc_offsets)
            yield [
                shard.doc_ids,
                shard.start + token_ids.offsets[:-1],
                token_ids.lengths,
                token_ids.to_binary(),
            ]

        return _map_shards(
            self._shards,
            decode_documents,
            "doc_id long, start long, n_tokens long, token_ids binary",
        )

    def tokens_at(self, positions: Sequence[int]) -> DataFrame:
        """Return `position` and `token_id` for the given positions, skipping any that are out of range."""
        unique_positions = np.unique(np.array(positions, np.int64))

        def lookup_tokens(shard: _Shard) -> Iterator[list]:
            shard_positions = unique_positions[
                (unique_positions >= shard.start)
                & (unique_positions < shard.start + shard.matrix.length)
            ]
            yield [
                shard_positions,
                shard.matrix.access(shard_positions - shard.start).astype(np.int64),
            ]

        contains_position = F.exists(
            F.lit(unique_positions),
            lambda pos: (pos - F.col("start")).between(0, F.col("n_tokens") - 1),
        )
        return _map_shards(
            self._shards.where(contains_position),
            lookup_tokens,
            "position long, token_id long",
        )

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return `token_id` and `cnt` for each given id. Each id costs two rank queries per bit plane per shard."""
        unique_ids = np.unique(np.array(token_ids, np.int64))

        def count_tokens(shard: _Shard) -> Iterator[list]:
            yield [unique_ids, np.fromiter(map(shard.count, unique_ids), np.int64)]

        shard_counts_df = _map_shards(
            self._shards, count_tokens, "token_id long, cnt long"
        )
        return shard_counts_df.groupBy("token_id").agg(F.sum("cnt").alias("cnt"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return `doc_id`, `offset` within the document and corpus `position` for every occurrence of `token_id`."""

        def find_occurrences(shard: _Shard) -> Iterator[list]:
            ranks = np.arange(shard.count(token_id))
            for batch_start in ranks[::_SELECT_BATCH_SIZE]:
                local_positions = shard.matrix.select(
                    token_id, ranks[batch_start : batch_start + _SELECT_BATCH_SIZE]
                )
                doc_indices = (
                    np.searchsorted(shard.doc_offsets, local_positions, side="right")
                    - 1
                )
                yield [
                    shard.doc_ids.take(doc_indices),
                    local_positions - shard.doc_offsets[doc_indices],
                    shard.start + local_positions,
                ]

        return _map_shards(
            self._shards, find_occurrences, "doc_id long, offset long, position long"
        )


def _map_shards(
    shards_df: DataFrame, read_shard: Callable[[_Shard], Iterator[list]], schema: str
) -> DataFrame:
    column_names = StructType.fromDDL(schema).names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_struct_array():
                for columns in read_shard(_Shard.of(row)):
                    yield pa.record_batch(columns, column_names)

    return shards_df.mapInArrow(process_batches, schema)
