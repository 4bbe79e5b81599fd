"""Segmentation lattices for batches of words over a fixed piece vocabulary, with forward-backward in log space."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from hantally.llm.batches import RaggedArray


class PieceTrie:
    """Byte trie for finding all occurrences of vocabulary pieces. Word-initial pieces start with a space."""

    def __init__(self, pieces: Sequence[bytes]):
        transitions, terminal_nodes = {}, []
        for piece in pieces:
            node = 0
            for byte in piece:
                node = transitions.setdefault(node << 8 | byte, len(transitions) + 1)
            terminal_nodes.append(node)
        self._steps = pd.Index(list(transitions))
        self._piece_at = np.full(len(transitions) + 1, -1, np.int32)
        self._piece_at[terminal_nodes] = np.arange(len(pieces))

    def occurrences(self, data: np.ndarray) -> list[np.ndarray]:
        """Return the start, end and piece id of each match. The last byte of `data` must not occur in any piece."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes = np.zeros(len(data), np.int64)
        matches = []
        while len(starts):
            nodes = (
                self._steps.get_indexer(nodes << 8 | data[starts + len(matches)]) + 1
            )
            active = np.flatnonzero(nodes)
            starts, nodes = starts[active], nodes[active]
            pieces = self._piece_at[nodes]
            terminal = np.flatnonzero(pieces >= 0)
            matches.append(
                (
                    starts[terminal],
                    starts[terminal] + len(matches) + 1,
                    pieces[terminal],
                )
            )
        return [np.concatenate(column) for column in zip(*matches)]


class Lattice:
    """Concatenated lattices of one or more words, with a node per byte and an edge per matching piece.

    Edges are grouped by their end offset within the word, so each dynamic programming step is
    vectorized across all words.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie, log_probs: np.ndarray):
        word_bytes = RaggedArray.of_texts(
            pc.binary_join_element_wise(" ", words.cast(pa.string()), "\n", "")
        )
        starts, ends, pieces = trie.occurrences(word_bytes.values)
        depths = word_bytes.places()[ends]
        order = np.argsort(depths)
        self._starts = starts[order]
        self._ends = ends[order]
        self._pieces = pieces[order]
        self._step_bounds = np.cumsum(np.bincount(depths))
        self._weights = log_probs[self._pieces]
        self._n_pieces = len(log_probs)
        self._words = word_bytes
        self._first_nodes = word_bytes.offsets[:-1]
        self._last_nodes = word_bytes.offsets[1:] - 1

    def log_likelihoods(self) -> np.ndarray:
        """Return the natural log of each word's probability, marginalized over its segmentations."""
        return self._forward()[self._last_nodes]

    def expected_counts(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece over all segmentations, weighted by `word_counts`."""
        forward = self._forward()
        log_scale = np.repeat(
            np.log(word_counts) - forward[self._last_nodes], self._words.lengths
        )
        edge_counts = np.exp(
            (forward + log_scale)[self._starts]
            + self._weights
            + self._backward()[self._ends]
        )
        return np.bincount(self._pieces, edge_counts, self._n_pieces)

    def _forward(self) -> np.ndarray:
        log_alpha = self._paths_from(self._first_nodes)
        for low, high in pairwise(self._step_bounds):
            np.logaddexp.at(
                log_alpha,
                self._ends[low:high],
                log_alpha[self._starts[low:high]] + self._weights[low:high],
            )
        return log_alpha

    def _backward(self) -> np.ndarray:
        log_beta = self._paths_from(self._last_nodes)
        for high, low in pairwise(self._step_bounds[::-1]):
            np.logaddexp.at(
                log_beta,
                self._starts[low:high],
                log_beta[self._ends[low:high]] + self._weights[low:high],
            )
        return log_beta

    def _paths_from(self, nodes: np.ndarray) -> np.ndarray:
        log_probs = np.full(len(self._words.values), -np.inf)
        log_probs[nodes] = 0
        return log_probs
