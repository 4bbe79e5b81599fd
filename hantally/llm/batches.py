"""Helpers for processing text as NumPy buffers in Python workers, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hantally.llm.expressions import coalesce_empty

# Intermediate arrays need tens of bytes per byte of text, so limit how much text a task processes at once.
SLICE_BYTES = 512 << 10


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_rows(cls, rows: Sequence[np.ndarray]) -> RaggedArray:
        return cls.of_lengths(np.concatenate(rows), [len(row) for row in rows])

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """Build an array with one row of UTF-8 bytes per text. The texts must not be null."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def places(self) -> np.ndarray:
        """Return the index of each value within its row."""
        return np.arange(self.offsets[-1]) - np.repeat(self.offsets[:-1], self.lengths)

    def take(self, indices: np.ndarray) -> RaggedArray:
        lengths = self.lengths[indices]
        starts = RaggedArray.of_lengths(
            np.repeat(self.offsets[indices], lengths), lengths
        )
        return RaggedArray(self.values[starts.values + starts.places()], starts.offsets)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by `mask`, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, terms: np.ndarray) -> np.ndarray:
        """Return the per-row sum of `terms`, which must have one element per value."""
        non_empty = self.lengths > 0
        totals = np.zeros(len(non_empty), np.result_type(terms, np.int64))
        totals[non_empty] = np.add.reduceat(
            terms, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


class WorkerSingleton:
    """An object built once per Python worker from broadcast arguments and cached across tasks."""

    def __init__(
        self, spark: SparkSession, factory: Callable[..., Any], *arguments: Any
    ):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self) -> Any:
        cache = self._shared.value
        if "built" not in cache:
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of consecutive texts totalling at most `max_bytes`. A longer text gets its own slice, unsplit."""
    offsets = RaggedArray.of_texts(texts).offsets
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def release_free_memory() -> None:
    """Release unused memory to the operating system.

    Workers are reused across tasks, and the Arrow and NumPy allocators would otherwise each retain their peak usage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def batch_by_size(
    items: Iterable[Any], size_fn: Callable[[Any], float], target_size: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each once its total size reaches or exceeds `target_size`."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= target_size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def sanitize_text(text: Column | str = "text") -> Column:
    """Prepare text for Python workers by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(coalesce_empty(text))


def map_texts(
    func: Callable[[pa.Array], Sequence[Any]], schema: str, text: Column | str = "text"
) -> Column:
    """Map each text to a struct. `func` takes a slice of the texts and returns one array per field of `schema`."""
    struct_type = StructType.fromDDL(schema)

    @F.arrow_udf(struct_type)
    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for text_slice in iter_text_slices(texts):
                yield pa.StructArray.from_arrays(
                    func(texts[text_slice]), struct_type.names
                )
            release_free_memory()

    return map_batches(sanitize_text(text))
