import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from hantally.llm import byte_bpe, queries
from hantally.llm.byte_bpe import TOKEN_ID_DTYPE, Encoder
from hantally.llm.token_shards import write_token_shards
from hantally.llm.vocabularies import BYTE_BPE_FILENAME, read_vocabulary
from hantally.llm.wavelet import WaveletMatrix
from tests.compare import assert_same_rows, collect_rows
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_df,
    random_texts,
    with_conflicting_columns,
)


@pytest.mark.parametrize("name", [BYTE_BPE_FILENAME, "word_bpe_49k.json"])
def test_encoder_matches_tokenizers_library_under_cache_eviction(monkeypatch, name):
    monkeypatch.setattr(byte_bpe, "_SLOT_BITS", 9)
    tokenizer_json = read_vocabulary(None, name)
    encoder = Encoder(tokenizer_json)
    reference = Tokenizer.from_buffer(tokenizer_json)
    fragments = [*"ast'.,1É中😀-   \n\n\t\r\x1c\x85\xa0   　", "'ll", "<|endoftext|>"]
    batches = [list(filter(None, EDGE_CASE_TEXTS)), [""], ["a"], ["a"], ["\0" * 30]]
    for texts in batches + [
        random_texts(500, fragments, 25, seed) for seed in range(4)
    ]:
        expected = [
            reference.encode(text, add_special_tokens=False).ids + [7] for text in texts
        ]
        assert [
            ids.tolist() for ids in encoder.encode(pa.array(texts), end_id=7)
        ] == expected


@pytest.mark.parametrize(
    "length, n_ids",
    [(1, 1), (700, 1), (512, 2), (1024, 256), (3000, 257), (200_000, 90_000)],
)
def test_wavelet_matrix_matches_plain_array(length, n_ids):
    ids = (
        np.random.default_rng(0)
        .permutation(np.arange(length) % n_ids * 3)
        .astype(TOKEN_ID_DTYPE)
    )
    matrix = WaveletMatrix.build(ids)
    positions = np.arange(0, length + 1, 1 + length // 5000)
    assert (matrix.decode() == ids).all()
    assert (matrix.access(positions[:-1]) == ids[positions[:-1]]).all()
    assert not matrix.rank(1, positions).any()
    for token_id in ids[:5]:
        occurrences = np.flatnonzero(ids == token_id)
        assert (
            matrix.rank(token_id, positions) == np.searchsorted(occurrences, positions)
        ).all()
        assert (
            matrix.select(token_id, np.arange(len(occurrences))) == occurrences
        ).all()


def test_shards_support_read_count_and_search_on_edge_cases(
    spark, as_if_large, tmp_path, library_ids
):
    texts = [*EDGE_CASE_TEXTS, "again", "again", "no id"]
    doc_ids = [*range(len(EDGE_CASE_TEXTS)), 99, 99, None]
    docs_df = with_conflicting_columns(
        make_docs_df(spark, texts[::-1], doc_ids[::-1]), "start"
    )
    shards = write_token_shards(docs_df, str(tmp_path / "shards"), shard_tokens=30)
    assert len(list(tmp_path.glob("shards/*.zstd.parquet"))) > 8

    expected_rows, tokens = [], []
    for doc_id, text in zip(doc_ids, texts):
        ids = [*library_ids(text), 0]
        expected_rows.append(
            (doc_id, len(tokens), len(ids), np.array(ids, TOKEN_ID_DTYPE).tobytes())
        )
        tokens += [(doc_id, offset, token_id) for offset, token_id in enumerate(ids)]
    assert_same_rows(collect_rows(shards.documents()), expected_rows)

    positions = [0, 17, 200, len(tokens) - 1]
    assert dict(collect_rows(shards.tokens_at([*positions, -1, len(tokens)]))) == {
        pos: tokens[pos][2] for pos in positions
    }
    (newline_id,) = library_ids("\n")
    newlines = [
        (doc_id, offset, pos)
        for pos, (doc_id, offset, token_id) in enumerate(tokens)
        if token_id == newline_id
    ]
    assert_same_rows(collect_rows(shards.occurrences(newline_id)), newlines)
    assert dict(collect_rows(shards.counts([newline_id, 60_000]))) == {
        newline_id: len(newlines),
        60_000: 0,
    }


def test_sample_round_trips_through_shards(spark, sample_dir, sample_docs, library_ids):
    start = 0
    for doc, row in zip(
        sample_docs,
        collect_sorted_by_id(queries.token_shard_round_trip(spark, sample_dir)),
        strict=True,
    ):
        ids = np.array([*library_ids(doc["text"]), 0], TOKEN_ID_DTYPE)
        assert list(row.values()) == [doc["doc_id"], start, len(ids), zlib.crc32(ids)]
        start += len(ids)
