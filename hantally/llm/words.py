"""Word tokenization for scoring and near-duplicate detection: lowercase A-Z and split on ASCII whitespace."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hantally.llm.batches import RaggedArray


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all words in order, and the offsets that delimit each text's words."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    word_indices = np.flatnonzero(pc.binary_length(parts.values).to_numpy())
    return parts.values.take(word_indices), np.searchsorted(
        word_indices, parts.offsets.to_numpy()
    )


def dictionary_encode_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Return the vocabulary of distinct words, and each text encoded as indices into it."""
    words, offsets = split_words(texts)
    encoded = words.dictionary_encode()
    return encoded.dictionary, RaggedArray(encoded.indices.to_numpy(), offsets)
