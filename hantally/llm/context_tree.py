"""Byte-level prediction by partial matching (PPM; Cleary and Witten, 1984) with static counts.

An n-gram is a byte and its preceding context, packed into one integer with the most recent byte in the lowest bits.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from hantally.llm.batches import RaggedArray

MAX_ORDER = 6
# Pads the context before the start of a text. This byte never occurs in UTF-8.
_START_PADDING_BYTE = 0xFF


def extract_ngrams(texts: RaggedArray, order: int) -> np.ndarray:
    """Return the packed n-gram ending at each byte, with `order` bytes of context."""
    ngrams = texts.values.astype(np.int64)
    shifted = texts.values
    starts = texts.offsets[:-1][texts.lengths > 0]
    for distance in range(1, order + 1):
        shifted = np.roll(shifted, 1)
        shifted[starts] = _START_PADDING_BYTE
        ngrams |= np.left_shift(shifted, 8 * distance, dtype=np.int64)
    return ngrams


@dataclass(frozen=True)
class _SortedLookupTable:
    """Numeric columns indexed by sorted keys. Looking up a missing key returns zeros."""

    keys: np.ndarray
    columns: np.ndarray

    @classmethod
    def summing(cls, keys: np.ndarray, *columns: np.ndarray) -> _SortedLookupTable:
        keys, rows = np.unique(keys, return_inverse=True)
        return cls(keys, np.array([np.bincount(rows, column) for column in columns]))

    def get(self, keys: np.ndarray) -> np.ndarray:
        rows = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return self.columns[:, rows] * (self.keys[rows] == keys)


class ContextTree:
    """PPM model for one language, with next-byte counts for contexts of 0 to `order` bytes, one level per length."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[tuple[_SortedLookupTable, _SortedLookupTable]] = []
        for depth in range(order + 1):
            ngram_table = _SortedLookupTable.summing(
                _ngram_suffix(ngrams, depth + 1), counts
            )
            (level_counts,) = ngram_table.columns
            parent_counts = (
                self._levels[-1][0].get(_ngram_suffix(ngram_table.keys, depth))[0]
                if depth
                else level_counts
            )
            self._levels.append(
                (
                    ngram_table,
                    _SortedLookupTable.summing(
                        ngram_table.keys >> 8,
                        level_counts,
                        np.ones_like(level_counts),
                        parent_counts,
                    ),
                )
            )

    def code_lengths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the ideal code length, in bits, of the last byte of each n-gram.

        Coding starts in the longest context and escapes to shorter ones until one has seen the byte.
        The escape count is the number of distinct bytes seen in the context (method C). After an escape,
        those bytes are excluded from the next context so that no probability mass is wasted on them.
        """
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        excluded_total = n_excluded = np.zeros(len(ngrams))
        for depth, (ngram_table, context_table) in reversed(
            list(enumerate(self._levels))
        ):
            suffixes = _ngram_suffix(ngrams[pending], depth + 1)
            (count,), (total, n_distinct, parent_total) = ngram_table.get(
                suffixes
            ), context_table.get(suffixes >> 8)
            escape_count = n_distinct - n_excluded
            has_candidates = escape_count > 0
            weight = np.where(count > 0, count, escape_count)
            total_weight = total - excluded_total + escape_count
            bits[pending[has_candidates]] -= np.log2(
                weight[has_candidates] / total_weight[has_candidates]
            )
            unseen = count == 0
            pending = pending[unseen]
            excluded_total = parent_total[unseen]
            n_excluded = n_distinct[unseen]
        bits[pending] += np.log2(256 - n_excluded)
        return bits


def _ngram_suffix(ngrams: np.ndarray, n_bytes: int) -> np.ndarray:
    return ngrams & (1 << 8 * n_bytes) - 1
