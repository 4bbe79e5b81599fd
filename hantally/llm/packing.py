"""Pack examples into training sequences subject to token, segment and loss-token limits.

Uses the dot-product heuristic of Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hantally.llm.batches import batch_by_size, sanitize_text
from hantally.llm.byte_bpe import TOKEN_ID_DTYPE, Encoder

_SEQUENCE_SCHEMA = (
    "n_tokens long, n_loss_tokens long, token_ids binary, loss_mask binary, "
    "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>"
)
# Each task packs examples in pools of about _POOL_SEQUENCES sequences, capped at _POOL_EXAMPLES examples.
_POOL_SEQUENCES = 512
_POOL_EXAMPLES = 4096


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments (example slices) and loss-contributing tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError(f"every limit must be at least 1, got {self}")


class Example(NamedTuple):
    doc_id: int | None
    ids: np.ndarray
    n_prompt: int


class ExampleSlice(NamedTuple):
    """The token ids of an example from `start` (inclusive) to `stop` (exclusive)."""

    example: Example
    start: int
    stop: int

    @property
    def length(self) -> int:
        return self.stop - self.start

    @property
    def n_prompt(self) -> int:
        return min(self.length, max(0, self.example.n_prompt - self.start))

    @property
    def demand(self) -> tuple[int, int, int]:
        return self.length, 1, self.length - self.n_prompt

    def cut(
        self, max_tokens: int, max_loss_tokens: int
    ) -> tuple[ExampleSlice, ExampleSlice]:
        """Split into the longest prefix within both limits and the remainder."""
        split_index = self.start + int(
            min(self.length, max_tokens, self.n_prompt + max_loss_tokens)
        )
        return self._replace(stop=split_index), self._replace(start=split_index)


def pack_examples(
    examples: Sequence[Example], limits: SequenceLimits, max_gap: int | None
) -> Iterator[list[ExampleSlice]]:
    """Yield the example slices of each packed sequence.

    Sequences are filled greedily, one at a time. Among the slices that still fit, each step picks the one
    whose demand has the largest dot product with the remaining capacity, both normalized by the limits.
    Ties go to the earlier slice.
    """
    pieces = [piece for example in examples for piece in _split_to_fit(example, limits)]
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens], float)
    demands = np.array([piece.demand for piece in pieces], float).T.copy()
    pending = np.ones(len(pieces), bool)
    while pending.any():
        sequence, remaining = [], capacity.copy()
        while remaining[0] and remaining[1] and pending.any():
            scores = remaining / capacity**2 @ demands
            fits = pending & (demands[0] <= remaining[0]) & (demands[2] <= remaining[2])
            if fits.any():
                best = np.argmax(scores * fits)
                selected, pending[best] = pieces[best], False
            elif max_gap is not None and remaining[0] > max_gap and remaining[2]:
                best = np.argmax(scores * pending)
                selected, pieces[best] = pieces[best].cut(remaining[0], remaining[2])
                demands[:, best] = pieces[best].demand
            else:
                break
            sequence.append(selected)
            remaining -= selected.demand
        yield sequence


def pack_sequences(
    docs: DataFrame,
    limits: SequenceLimits = SequenceLimits(),
    tokenizer_path: str | None = None,
    end_id: int = 1,
    pad_id: int = 0,
    prompt_column: str | None = None,
    max_gap: int | None = 8,
) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `n_tokens`, `n_loss_tokens`, `token_ids`, `loss_mask` and `pieces`.

    An example is the tokenized prompt (if `prompt_column` is set), followed by the tokenized `text` and
    `end_id`. Only the prompt is excluded from the loss. Null strings are treated as empty. Each token
    belongs to exactly one piece, and input rows are not deduplicated.

    An example is split if it exceeds the sequence limits, or to fill a gap of more than `max_gap` tokens
    when no piece fits. Pass None to leave such gaps unfilled and keep examples intact.

    `token_ids` holds unsigned 32-bit ids and `loss_mask` one byte per token. Both are padded to the
    token limit unless their length is a power of two. Each partition is packed independently in `doc_id`
    order, so there is no shuffle and task retries produce the same sequences.
    """
    encoder = Encoder.per_worker(docs.sparkSession, tokenizer_path)
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))
    pool_tokens = _POOL_SEQUENCES * limits.tokens

    def iter_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Example]:
        for batch in batches:
            prompts = encoder.get().encode(batch["prompt"])
            completions = encoder.get().encode(batch["text"], end_id)
            for doc_id, prompt, completion in zip(
                batch["doc_id"].to_pylist(), prompts, completions
            ):
                yield Example(doc_id, np.concatenate([prompt, completion]), len(prompt))

    def example_weight(example: Example) -> float:
        return max(len(example.ids), pool_tokens / _POOL_EXAMPLES)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in batch_by_size(iter_examples(batches), example_weight, pool_tokens):
            rows = [
                _build_sequence_row(sequence, limits.tokens, pad_id)
                for sequence in pack_examples(pool, limits, max_gap)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    prompt = sanitize_text(prompt_column or F.lit("")).alias("prompt")
    texts = docs.select(
        F.col("doc_id").cast("long"), prompt, sanitize_text().alias("text")
    )
    sequences = texts.sortWithinPartitions(*texts.columns).mapInArrow(
        pack_partition, _SEQUENCE_SCHEMA
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its offsets in the example and the sequence, its `token_ids` and their checksum."""
    bytes_per_id = TOKEN_ID_DTYPE.itemsize

    def with_token_ids(piece: Column) -> Column:
        ids = F.substring(
            "token_ids",
            (piece.offset * bytes_per_id + 1).cast("int"),
            (piece.length * bytes_per_id).cast("int"),
        )
        return piece.withField("token_ids", ids)

    pieces = sequences.select(
        "sequence_id", F.inline(F.transform("pieces", with_token_ids))
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _split_to_fit(example: Example, limits: SequenceLimits) -> Iterator[ExampleSlice]:
    remainder = ExampleSlice(example, 0, len(example.ids))
    while remainder.length:
        prefix, remainder = remainder.cut(limits.tokens, limits.loss_tokens)
        yield prefix


def _build_sequence_row(
    sequence: list[ExampleSlice], max_tokens: int, pad_id: int
) -> dict:
    n_tokens = sum(piece.length for piece in sequence)
    padded_length = n_tokens if n_tokens.bit_count() == 1 else max_tokens
    ids = np.full(padded_length, pad_id, TOKEN_ID_DTYPE)
    loss_mask = np.zeros(padded_length, bool)
    pieces = []
    offset = 0
    for piece in sequence:
        ids[offset : offset + piece.length] = piece.example.ids[
            piece.start : piece.stop
        ]
        loss_mask[offset + piece.n_prompt : offset + piece.length] = True
        pieces.append(
            (
                piece.example.doc_id,
                piece.start,
                piece.length,
                len(piece.example.ids),
                offset,
            )
        )
        offset += piece.length
    return {
        "n_tokens": n_tokens,
        "n_loss_tokens": np.count_nonzero(loss_mask),
        "token_ids": ids.tobytes(),
        "loss_mask": loss_mask.tobytes(),
        "pieces": pieces,
    }
