"""SentencePiece encoding and decoding, with each piece's byte offsets in the original text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hantally.llm.batches import WorkerSingleton, RaggedArray, map_texts
from hantally.llm.expressions import with_struct_fields
from hantally.llm.normalizer import Normalizer
from hantally.llm.vocabularies import (
    PIECE_MODEL_FILENAME,
    SentencePieceSettings,
    read_vocabulary,
    disable_normalizer,
)


class PieceCodec:
    """Normalizes a text, segments it with the model, and maps the pieces back to source byte offsets."""

    def __init__(self, model: bytes):
        self._normalizer = Normalizer(SentencePieceSettings.of(model))
        self._segmenter = SentencePieceProcessor(model_proto=disable_normalizer(model))
        self._model = processor = SentencePieceProcessor(model_proto=model)
        byte_lengths = (
            1 if processor.is_byte(i) else len(processor.id_to_piece(i).encode())
            for i in range(len(processor))
        )
        self._widths = np.fromiter(byte_lengths, np.int64)

    def encode(self, text: bytes, add_end: bool) -> np.ndarray:
        """Return a (3, n_pieces) array of ids, begin offsets and exclusive end offsets in `text`."""
        normalized, alignment = self._normalizer.normalize(text)
        ids = np.array(self._segmenter.encode(normalized), np.int32)
        byte_lengths = self._widths[ids]
        if self._model.unk_id() in ids:
            byte_lengths = [
                len(piece.encode())
                for piece in self._segmenter.encode(normalized.decode(), out_type=str)
            ]
        boundaries = alignment[RaggedArray.of_lengths(ids, byte_lengths).offsets]

        pieces = np.empty((3, len(ids) + add_end), np.int32)
        pieces[0, : len(ids)], pieces[1, : len(ids)], pieces[2, : len(ids)] = (
            ids,
            boundaries[:-1],
            boundaries[1:],
        )
        if add_end:
            pieces[:, -1] = self._model.eos_id(), len(text), len(text)
        return pieces

    def decode(self, ids: np.ndarray) -> str:
        return self._model.decode(ids.tolist()) if len(ids) else ""


def encode_pieces(
    docs: DataFrame,
    model_path: str | None = None,
    add_end: bool = True,
    with_decoded: bool = False,
) -> DataFrame:
    """Add the SentencePiece `ids` of each text, and the pieces' byte offsets as `begins` and `ends`.

    Offsets are half-open UTF-8 byte ranges in the text before normalization. When one character yields
    several pieces, the last covers its bytes and the others get an empty span, as do the added leading
    space and the EOS id. An empty or null text yields only the EOS id. `with_decoded` also adds
    `decoded`, the text decoded from the ids, in the same pass. A very long text is encoded in its own
    batch slice without being split. All rows are preserved, including duplicates.
    """
    codec = WorkerSingleton(
        docs.sparkSession, PieceCodec, read_vocabulary(model_path, PIECE_MODEL_FILENAME)
    )

    def encode(texts: pa.Array) -> list[pa.Array]:
        worker_codec = codec.get()
        encoded = [
            worker_codec.encode(text, add_end)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        columns = [RaggedArray.of_rows(rows).to_lists() for rows in zip(*encoded)]
        if with_decoded:
            columns.append(
                pa.array(
                    [worker_codec.decode(pieces[0]) for pieces in encoded], pa.string()
                )
            )
        return columns

    schema = (
        "ids array<int>, begins array<int>, ends array<int>"
        + ", decoded string" * with_decoded
    )
    return with_struct_fields(docs, map_texts(encode, schema))


def decode_pieces(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `decoded`, the text decoded from each row's `ids`. Null ids are skipped, and a null array is treated as empty."""
    codec = WorkerSingleton(
        df.sparkSession, PieceCodec, read_vocabulary(model_path, PIECE_MODEL_FILENAME)
    )

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(
                [codec.get().decode(ids.values.to_numpy()) for ids in batch],
                pa.string(),
            )

    return df.withColumn(
        "decoded", decode(F.coalesce(F.array_compact("ids"), F.array()))
    )
