import zlib
from collections import defaultdict

import numpy as np
import pytest

from hantally.llm import queries
from hantally.llm.byte_bpe import TOKEN_ID_DTYPE
from hantally.llm.packing import Example, SequenceLimits, pack_sequences, pack_examples
from tests.frames import make_df, get_physical_plan
from tests.llm.documents import EDGE_CASE_TEXTS, random_prose, with_conflicting_columns


def example(doc_id, n_prompt, n_answer):
    return Example(doc_id, np.zeros(n_prompt + n_answer, TOKEN_ID_DTYPE), n_prompt)


def assert_valid_packing(pieces, token_ids_by_doc):
    """Assert that each token is in exactly one piece, sequences have no gaps, and padding is under 3% of capacity."""
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = np.array([*token_ids_by_doc[piece.doc_id], 1], TOKEN_ID_DTYPE)
        assert (piece.start, piece.doc_tokens) == (doc_lengths[piece.doc_id], len(ids))
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(ids) + 1 for doc_id, ids in token_ids_by_doc.items()
    }
    assert max(sequence_lengths.values()) == 2048 and sum(
        sequence_lengths.values()
    ) > 0.97 * 2048 * len(sequence_lengths)


def test_dot_product_heuristic_pairs_long_prompts_with_long_answers():
    examples = [
        example(0, 45, 5),
        example(1, 45, 5),
        example(2, 5, 45),
        example(3, 5, 45),
    ]
    sequences = pack_examples(
        examples, SequenceLimits(tokens=100, segments=4, loss_tokens=50), max_gap=None
    )
    assert [[piece.example.doc_id for piece in sequence] for sequence in sequences] == [
        [2, 0],
        [3, 1],
    ]


@pytest.mark.parametrize(
    "max_gap, lengths",
    [(None, [[6], [6], [6]]), (4, [[6], [6], [6]]), (3, [[6, 4], [6, 2]])],
)
def test_splits_examples_only_when_gap_exceeds_max_gap(max_gap, lengths):
    sequences = pack_examples(
        [example(i, 0, 6) for i in range(3)], SequenceLimits(10, 4, 10), max_gap
    )
    assert [[piece.length for piece in sequence] for sequence in sequences] == lengths


def test_rejects_zero_sequence_limit():
    with pytest.raises(ValueError):
        SequenceLimits(loss_tokens=0)


def test_packing_respects_limits_and_preserves_examples(spark, library_ids):
    texts = [*EDGE_CASE_TEXTS, *(random_prose(n, n) for n in range(40))]
    rows = [
        (i, random_prose(i % 7 * 4, i) or None, text) for i, text in enumerate(texts)
    ]
    docs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id bigint, question string, text string"),
        "prompt",
        "pieces",
    )
    sequences_df = pack_sequences(
        docs_df, SequenceLimits(96, 3, 60), pad_id=9, prompt_column="question"
    )
    assert "Exchange" not in get_physical_plan(sequences_df)

    tokens_by_doc = defaultdict(list)
    for row in sequences_df.collect():
        tokens = list(
            zip(
                np.frombuffer(row.token_ids, TOKEN_ID_DTYPE).tolist(),
                row.loss_mask,
                strict=True,
            )
        )
        assert (
            row.n_tokens <= 96
            and len(row.pieces) <= 3
            and sum(row.loss_mask) == row.n_loss_tokens <= 60
        )
        assert tokens[row.n_tokens :] == [(9, 0)] * (
            0 if row.n_tokens.bit_count() == 1 else 96 - row.n_tokens
        )
        for piece in row.pieces:
            tokens_by_doc[piece.doc_id] += enumerate(
                tokens[piece.offset : piece.offset + piece.length], piece.start
            )
    for doc_id, question, text in rows:
        expected = [(i, 0) for i in library_ids(question)] + [
            (i, 1) for i in [*library_ids(text), 1]
        ]
        assert sorted(tokens_by_doc[doc_id]) == list(enumerate(expected))


def test_sample_packs_with_little_padding(spark, sample_dir, sample_docs, library_ids):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    assert_valid_packing(
        pieces, {doc["doc_id"]: library_ids(doc["text"]) for doc in sample_docs}
    )
