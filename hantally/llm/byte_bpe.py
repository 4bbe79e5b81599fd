"""Encode text to token ids with a `tokenizers` tokenizer file, for sharding and packing."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import reduce
from itertools import batched, pairwise
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from hantally.llm.batches import (
    WorkerSingleton,
    RaggedArray,
    release_free_memory,
    iter_text_slices,
)
from hantally.llm.vocabularies import BYTE_BPE_FILENAME, read_vocabulary

# Token ids are stored in binary columns, which Spark transfers much faster than arrays.
# Decode them with `numpy.frombuffer(value, TOKEN_ID_DTYPE)`.
TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNKS_PER_PART, _PARTS_PER_CALL = 64, 16
# Each worker caches up to about a million chunks that are shorter than `_KEY_BYTES` and have at most `_MAX_IDS` ids.
_SLOT_BITS, _KEY_BYTES, _MAX_IDS = 20, 24, 10
# Row n pads a key from byte n onwards with 0xFF, which never occurs in UTF-8.
_KEY_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8))
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_WHITESPACE_BYTES = b" \n"
# Control characters, space, the lead bytes of all other UTF-8 whitespace, and the "<" that starts special tokens.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3<"


class _ChunkCache:
    """Fixed-size, direct-mapped cache of token ids for short chunks. A slot collision evicts the old entry."""

    def __init__(self, max_token_id: int):
        self._keys = np.zeros((1 << _SLOT_BITS, _KEY_BYTES // 8), np.uint64)
        self._ids = np.zeros(
            (1 << _SLOT_BITS, _MAX_IDS), np.min_scalar_type(max_token_id)
        )
        self._n_ids = np.zeros(1 << _SLOT_BITS, np.uint8)

    def ids_of(
        self, chunks: pa.DictionaryArray, encode: Callable[[pa.Array], RaggedArray]
    ) -> RaggedArray:
        """Return the token ids of every chunk, calling `encode` only on the distinct cache misses."""
        distinct = RaggedArray.of_texts(chunks.dictionary)
        keys = _keys(distinct)
        is_short = distinct.lengths < _KEY_BYTES
        hashes = reduce(
            lambda acc, word: (acc ^ acc >> 32 ^ word) * _HASH_MULTIPLIER,
            keys.T,
            np.uint64(0),
        )
        slots = (hashes >> 64 - _SLOT_BITS).astype(np.intp)
        is_hit = is_short & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        n_ids = self._n_ids[slots[hits]]
        new_ids = encode(chunks.dictionary.take(misses))
        cached_ids = self._ids.take(slots[hits], axis=0)[
            np.arange(_MAX_IDS, dtype=np.uint8) < n_ids[:, None]
        ]
        cacheable = np.flatnonzero(is_short[misses] & (new_ids.lengths <= _MAX_IDS))
        target_slots, first_indices = np.unique(
            slots[misses[cacheable]], return_index=True
        )
        self._remember(
            target_slots,
            keys[misses[cacheable[first_indices]]],
            new_ids.take(cacheable[first_indices]),
        )

        ids = RaggedArray.of_lengths(
            np.concatenate([cached_ids, new_ids.values]),
            np.concatenate([n_ids, new_ids.lengths]),
        )
        chunk_to_row = np.argsort(np.concatenate([hits, misses]), kind="stable")
        return ids.take(chunk_to_row.take(chunks.indices.to_numpy()))

    def _remember(self, slots: np.ndarray, keys: np.ndarray, ids: RaggedArray) -> None:
        self._keys[slots], self._n_ids[slots] = keys, ids.lengths
        self._ids[np.repeat(slots, ids.lengths), ids.places()] = ids.values


class Encoder:
    """Caching encoder that produces the same ids as `tokenizers`, without adding special tokens.

    A byte-level BPE tokenizer never merges across certain boundaries. Text is split there into chunks
    of about one word, and only chunks missing from this worker's cache are passed to the tokenizer.
    Other tokenizer types encode each text in full.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._can_cut = _is_plain_byte_level(json.loads(tokenizer_json))
        vocabulary = self._tokenizer.get_vocab()
        self._widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._widths[list(vocabulary.values())] = [len(token) for token in vocabulary]
        self._memory = _ChunkCache(len(self._widths) - 1)

    @classmethod
    def per_worker(
        cls, spark: SparkSession, tokenizer_path: str | None
    ) -> WorkerSingleton:
        return WorkerSingleton(
            spark, cls, read_vocabulary(tokenizer_path, BYTE_BPE_FILENAME)
        )

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the token ids of each text, with `end_id` appended if given."""
        for text_slice in iter_text_slices(texts):
            ids = (
                self._encode_in_chunks(texts[text_slice])
                if self._can_cut
                else self._encode_whole(texts[text_slice])
            )
            if end_id is not None:
                ids = RaggedArray.of_lengths(
                    np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
                )
            yield from ids.rows()
        release_free_memory()

    def _encode_whole(self, texts: pa.Array) -> RaggedArray:
        return RaggedArray.of_rows(
            [self._call_library([text]) for text in texts.to_pylist()]
        )

    def _encode_in_chunks(self, strings: pa.Array) -> RaggedArray:
        texts = RaggedArray.of_texts(strings)
        split_points = _find_split_points(texts)
        ids = self._memory.ids_of(
            RaggedArray(texts.values, split_points).to_binary().dictionary_encode(),
            self._encode_new,
        )
        return RaggedArray(
            ids.values, ids.offsets[np.searchsorted(split_points, texts.offsets)]
        )

    def _encode_new(self, strings: pa.Array) -> RaggedArray:
        """Encode uncached chunks, concatenating them where safe because the tokenizer is faster on longer inputs.

        A chunk can be appended to the previous one if its leading bytes form a split point on their own.
        Each character of a token represents one byte, so token lengths determine where each chunk's ids end.
        """
        chunks = RaggedArray.of_texts(strings)
        first_byte, second_byte = _keys(chunks).view(np.uint8)[:, :2].T
        can_append = np.isin(first_byte, list(_WHITESPACE_BYTES)) & ~np.isin(
            second_byte, [*_WHITESPACE_LEAD_BYTES, 0xFF]
        )
        can_append[::_CHUNKS_PER_PART] = False
        bounds = chunks.offsets[np.append(~can_append, True)].tolist()
        data = chunks.values.tobytes()
        parts = [data[start:stop].decode() for start, stop in pairwise(bounds)] or [""]
        ids = np.concatenate(
            [
                self._call_library(list(batch))
                for batch in batched(parts, _PARTS_PER_CALL)
            ]
        )
        return RaggedArray(
            ids,
            np.searchsorted(np.cumsum(self._widths[ids]), chunks.offsets, side="right"),
        )

    def _call_library(self, parts: list[str]) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [parts], is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


def _keys(chunks: RaggedArray) -> np.ndarray:
    """Return each chunk's cache key: its first `_KEY_BYTES` bytes, padded, as a row of 64-bit words."""
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(chunks.values, (0, _KEY_BYTES)), _KEY_BYTES
    )
    return (
        windows[chunks.offsets[:-1]]
        | _KEY_PADDING.take(chunks.lengths, axis=0, mode="clip")
    ).view(np.uint64)


def _find_split_points(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets at which the texts can be split without changing their tokens.

    These are text boundaries, the last space or newline before a visible character in the same text,
    and a period or comma after a lowercase ASCII letter.
    """
    data = texts.values.tobytes()
    is_split = np.zeros(len(texts.values) + 1, bool)

    def is_one_of(byte_set: bytes) -> np.ndarray:
        return np.frombuffer(
            data.translate(bytes(byte in byte_set for byte in range(256))), bool
        )

    is_split[:-2] = (
        is_one_of(_WHITESPACE_BYTES)[:-1] & ~is_one_of(_WHITESPACE_LEAD_BYTES)[1:]
    )
    is_split[1:-1] |= is_one_of(ascii_lowercase.encode())[:-1] & is_one_of(b".,")[1:]
    is_split[texts.offsets - 1] = False
    is_split[texts.offsets] = True
    return np.flatnonzero(is_split)


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer uses the standard byte-level pre-tokenizer with no other text processing."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]

    def is_chunk_safe(token: dict) -> bool:
        is_context_dependent = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return (
            token["content"].startswith("<")
            and not is_context_dependent
            and not set(token["content"]) & set(" \n.,")
        )

    return (
        config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(map(is_chunk_safe, config.get("added_tokens", [])))
    )
