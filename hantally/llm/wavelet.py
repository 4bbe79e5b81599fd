"""Wavelet matrix (Claude, Navarro and Ordóñez, 2015) for access, rank and select queries on token IDs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hantally.llm.byte_bpe import TOKEN_ID_DTYPE

_BLOCK_BITS = 512
_WORD_STARTS = np.arange(0, _BLOCK_BITS, 64)


@dataclass(frozen=True)
class BitPlane:
    """Bit vector stored in blocks of eight 64-bit words, with the number of set bits before each block.

    The last block is never full.
    """

    blocks: np.ndarray
    ones_before: np.ndarray

    @classmethod
    def of_bits(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        n_bytes = (len(bits) // _BLOCK_BITS + 1) * _BLOCK_BITS // 8
        blocks = (
            np.pad(packed, (0, n_bytes - len(packed)))
            .view("<u8")
            .reshape(-1, len(_WORD_STARTS))
        )
        return cls(
            blocks,
            np.append(0, np.bitwise_count(blocks).sum(axis=1, dtype=np.int64).cumsum()),
        )

    @classmethod
    def of_bytes(cls, bits: bytes, ranks: bytes) -> BitPlane:
        blocks = np.frombuffer(bits, "<u8").reshape(-1, len(_WORD_STARTS))
        return cls(blocks, np.frombuffer(ranks, "<u4").astype(np.int64))

    def to_bytes(self) -> tuple[bytes, bytes]:
        return self.blocks.tobytes(), self.ones_before.astype("<u4").tobytes()

    @property
    def n_ones(self) -> int:
        return int(self.ones_before[-1])

    def bits(self, length: int) -> np.ndarray:
        return np.unpackbits(
            self.blocks.view(np.uint8), count=length, bitorder="little"
        ).view(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        block_indices, bit_offsets = np.divmod(positions, _BLOCK_BITS)
        n_low_bits = (bit_offsets[:, None] - _WORD_STARTS).clip(0, 64).astype(np.uint64)
        low_bits = self.blocks[block_indices] & ~(~np.uint64(0) << n_low_bits)
        return self.ones_before[block_indices] + np.bitwise_count(low_bits).sum(
            axis=1, dtype=np.int64
        )

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `bit` for each zero-based k in `ranks`."""
        block_ranks = (
            self.ones_before
            if bit
            else np.arange(len(self.ones_before)) * _BLOCK_BITS - self.ones_before
        )
        positions = (
            np.searchsorted(block_ranks, ranks, side="right") - 1
        ) * _BLOCK_BITS
        step = _BLOCK_BITS
        while step := step // 2:
            ones = self.rank(positions + step)
            positions += step * ((ones if bit else positions + step - ones) <= ranks)
        return positions


@dataclass(frozen=True)
class WaveletMatrix:
    """Token ID sequence stored as one bit plane per code bit, most significant first.

    An ID's code is its index in `alphabet`. After each plane, the sequence is stably partitioned with
    the zeros first. Frequent IDs get low codes, which keeps the first planes sparse and easy to compress.
    """

    length: int
    alphabet: np.ndarray
    planes: Sequence[BitPlane]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(ids)
        alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        id_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet)))
        id_to_code[alphabet] = np.arange(len(alphabet))
        codes, planes = id_to_code.take(ids), []
        for shift in reversed(range((len(alphabet) - 1).bit_length())):
            bits = codes & 1 << shift != 0
            planes.append(BitPlane.of_bits(bits))
            codes = np.concatenate([codes.compress(~bits), codes.compress(bits)])
        return cls(len(ids), alphabet.astype(TOKEN_ID_DTYPE), planes)

    def decode(self) -> np.ndarray:
        """Reconstruct the full sequence by inverting the stable partitions from the last plane to the first."""
        codes = np.zeros(self.length, np.min_scalar_type(len(self.alphabet)))
        for shift, plane in enumerate(reversed(self.planes)):
            bits = plane.bits(self.length)
            n_zeros = self.length - plane.n_ones
            prev_codes = np.empty_like(codes)
            prev_codes[np.flatnonzero(~bits)] = codes[:n_zeros]
            prev_codes[np.flatnonzero(bits)] = codes[n_zeros:] | 1 << shift
            codes = prev_codes
        return self.alphabet.take(codes)

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token ID at each position."""
        codes = np.zeros_like(positions)
        for plane in self.planes:
            bits = plane.rank(positions + 1) - plane.rank(positions)
            codes = codes << 1 | bits
            positions = self._descend(plane, bits, positions)
        return self.alphabet[codes]

    def rank(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        """Return the number of occurrences of `token_id` before each position."""
        if token_id not in self.alphabet:
            return np.zeros_like(positions)
        leaf_positions = self._follow(token_id, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def select(self, token_id: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of `token_id` for each zero-based k in `ranks`.

        Every requested occurrence must exist.
        """
        positions = self._follow(token_id, np.array([0])) + ranks
        for plane, bit in reversed(self._path(token_id)):
            positions = plane.select(
                bit, positions - bit * (self.length - plane.n_ones)
            )
        return positions

    def _path(self, token_id: int) -> list[tuple[BitPlane, int]]:
        code = int(np.flatnonzero(self.alphabet == token_id)[0])
        return [
            (plane, code >> shift & 1)
            for plane, shift in zip(self.planes, reversed(range(len(self.planes))))
        ]

    def _follow(self, token_id: int, positions: np.ndarray) -> np.ndarray:
        for plane, bit in self._path(token_id):
            positions = self._descend(plane, bit, positions)
        return positions

    def _descend(
        self, plane: BitPlane, bits: np.ndarray | int, positions: np.ndarray
    ) -> np.ndarray:
        ones = plane.rank(positions)
        return np.where(bits, self.length - plane.n_ones + ones, positions - ones)
