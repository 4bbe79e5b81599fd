"""SentencePiece text normalization with byte-level alignment to the source text."""

from __future__ import annotations

import re

import numpy as np

from hantally.llm.vocabularies import SentencePieceSettings

SPACE_MARKER = "▁".encode()
_SPACE = ord(" ")

# Maps the start offset of a rule match to its end offset and replacement.
Rewrites = dict[int, tuple[int, bytes]]


class CharacterMap:
    """Compiled rewrite rules: a double-array trie over source bytes whose leaves point to replacements."""

    def __init__(self, compiled: bytes):
        trie_end = 4 + int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4:trie_end], "<u4").astype(np.int64)
        self._labels = units & 0x800000FF
        self._has_leaf = units >> 8 & 1 == 1
        self._to_children = units >> 10 << ((units & 0x200) >> 6)
        self._leaf_values = units & 0x7FFFFFFF
        self._replacements = compiled[trie_end:]

    def longest_rules(self, text: np.ndarray, starts: np.ndarray) -> Rewrites:
        """Return the longest matching rule at each start offset that has a match.

        The trie is traversed for all offsets at once, one byte per step. Most fail to match on the first byte.
        """
        rules = {}
        if not len(self._labels):
            return rules
        nodes = np.full(len(starts), self._to_children[0])
        length = 0
        while len(starts):
            labels = text[starts + length]
            active = self._labels[nodes ^ labels] == labels
            starts = starts[active]
            nodes = (nodes ^ labels)[active]
            length = length + 1
            has_leaf = self._has_leaf[nodes]
            nodes = nodes ^ self._to_children[nodes]
            for start, offset in zip(
                starts[has_leaf].tolist(), self._leaf_values[nodes[has_leaf]].tolist()
            ):
                rules[start] = (
                    start + length,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
            in_bounds = starts + length < len(text)
            starts = starts[in_bounds]
            nodes = nodes[in_bounds]
        return rules


class Normalizer:
    """Applies a model's normalization rules to text, leaving its user-defined symbols unchanged."""

    def __init__(self, settings: SentencePieceSettings):
        self._settings = settings
        self._map = CharacterMap(settings.character_map)
        symbol_pattern = b"|".join(
            map(re.escape, sorted(settings.user_symbols, key=len, reverse=True))
        )
        self._symbols = (
            re.compile(b"(?=(%s))" % symbol_pattern) if symbol_pattern else None
        )

    def normalize(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """Return the normalized text and its alignment: the offset in `text` of each output byte and of the end."""
        settings = self._settings
        source = np.frombuffer(text, np.uint8)
        char_starts = np.flatnonzero(source & 0xC0 != 0x80)
        rewrites = self._choose_rewrites(source, char_starts)
        data, alignment = _apply_rewrites(source, char_starts, rewrites)
        begin = _skip_leading_spaces(text, rewrites) if settings.squeeze_spaces else 0
        if settings.squeeze_spaces:
            data, alignment = _collapse_spaces(data, alignment)
        space = SPACE_MARKER if settings.escape_spaces else b" "
        normalized = data.tobytes().replace(b" ", space)
        alignment = np.repeat(
            alignment, np.append(np.where(data == _SPACE, len(space), 1), 1)
        )

        add_space = settings.add_space and begin < len(text)
        if add_space and not settings.space_as_suffix:
            normalized = space + normalized
            alignment = np.insert(alignment, 0, [begin] * len(space))
        if settings.squeeze_spaces:
            end = len(normalized)
            while normalized.endswith(space, 0, end):
                end -= len(space)
            normalized = normalized[:end]
            alignment = alignment[: end + 1]
        if add_space and settings.space_as_suffix:
            normalized = normalized + space
            alignment = np.concatenate([alignment, alignment[-1:].repeat(len(space))])
        return normalized, alignment

    def _choose_rewrites(self, text: np.ndarray, char_starts: np.ndarray) -> Rewrites:
        """Select non-overlapping rules by greedy longest-prefix matching from left to right."""
        rules = self._map.longest_rules(text, char_starts)
        if self._symbols:
            rules |= {
                match.start(): (match.end(1), match[1])
                for match in self._symbols.finditer(text.tobytes())
            }
        selected, cursor = {}, 0
        for start, (end, replacement) in sorted(rules.items()):
            if start >= cursor:
                selected[start], cursor = (end, replacement), end
        return selected


def _apply_rewrites(
    text: np.ndarray, char_starts: np.ndarray, rewrites: Rewrites
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rewritten bytes and their alignment. All bytes of a character or replacement map to its first source byte."""
    alignment = np.zeros(len(text) + 1, np.int32)
    alignment[char_starts], alignment[-1] = char_starts, len(text)
    alignment = np.maximum.accumulate(alignment)

    parts, alignment_parts, cursor = [], [], 0
    for start, (end, replacement) in rewrites.items():
        parts += [text[cursor:start], np.frombuffer(replacement, np.uint8)]
        alignment_parts += [
            alignment[cursor:start],
            np.full(len(replacement), start, np.int32),
        ]
        cursor = end
    return np.concatenate([*parts, text[cursor:]]), np.concatenate(
        [*alignment_parts, alignment[cursor:]]
    )


def _skip_leading_spaces(text: bytes, rewrites: Rewrites) -> int:
    offset = 0
    while True:
        end, replacement = rewrites.get(offset, (offset + 1, text[offset : offset + 1]))
        if replacement != b" ":
            return offset
        offset = end


def _collapse_spaces(
    data: np.ndarray, alignment: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop the leading spaces of any character or replacement that follows a space or starts the text."""
    is_non_space = np.append(data != _SPACE, True)
    non_spaces_before = np.cumsum(is_non_space) - is_non_space
    unit_start = np.searchsorted(alignment, alignment)
    is_leading = non_spaces_before == non_spaces_before[unit_start]
    keep_mask = (
        is_non_space | ~is_leading | ((unit_start > 0) & is_non_space[unit_start - 1])
    )
    return data[keep_mask[:-1]], alignment[keep_mask]
