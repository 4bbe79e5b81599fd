from hashlib import sha256

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from hantally.llm import queries
from hantally.llm.pieces import PieceCodec, decode_pieces, encode_pieces
from hantally.llm.vocabularies import PIECE_MODEL_FILENAME, read_vocabulary
from tests.frames import make_df, get_physical_plan
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_df,
    random_texts,
    with_conflicting_columns,
)

MODEL = read_vocabulary(None, PIECE_MODEL_FILENAME)
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL)

# Serialized protobuf fields that override the model's settings when appended to it.
NFKC_PROTO = SentencePieceNormalizer(rule_name="nmt_nfkc_cf").serialized_model_proto()
COLLAPSE_SPACES_PROTO = b"\x1a\x06\x18\x01\x20\x01\x28\x01"
KEEP_SPACES_PROTO = b"\x1a\x06\x18\x01\x20\x00\x28\x01"
SUFFIX_PROTO = b"\x12\x03\xc0\x01\x01"
USER_SYMBOL_PROTO = b"\x0a\x0a\x0a\x06" + "ＡＢ".encode() + b"\x18\x04"
MODEL_VARIANTS = {
    "plain": b"",
    "squeezed": COLLAPSE_SPACES_PROTO,
    "nfkc": NFKC_PROTO + KEEP_SPACES_PROTO,
    "nfkc-squeezed": NFKC_PROTO + COLLAPSE_SPACES_PROTO,
    "suffix": NFKC_PROTO + COLLAPSE_SPACES_PROTO + SUFFIX_PROTO,
    "user-symbol": NFKC_PROTO + COLLAPSE_SPACES_PROTO + USER_SYMBOL_PROTO,
}


@pytest.mark.parametrize("variant", MODEL_VARIANTS)
def test_ids_and_spans_match_sentencepiece(variant):
    model = MODEL + MODEL_VARIANTS[variant]
    codec = PieceCodec(model)
    reference = SentencePieceProcessor(model_proto=model)
    fragments = [
        *"aeThe ＡＢﬁ㍿①¨ｶﾞ가😀𝒳▁",
        "́",
        "̣",
        "가",
        "​",
        "\x01",
        "\x00",
        "\n",
        "　",
        "  ",
    ]
    for text in [*filter(None, EDGE_CASE_TEXTS), "", *random_texts(500, fragments, 12)]:
        ids, begins, ends = codec.encode(text.encode(), add_end=False).tolist()
        expected = reference.encode_as_offset_mapping(text.encode())
        assert (ids, list(zip(begins, ends))) == (
            expected["ids"],
            expected["offsets"],
        ), repr(text)


def test_spans_refer_to_unnormalized_text():
    text = "ＴＨＥ   ﬁrst".encode()
    ids, begins, ends = (
        PieceCodec(MODEL + NFKC_PROTO + COLLAPSE_SPACES_PROTO)
        .encode(text, add_end=True)
        .tolist()
    )
    assert REFERENCE_PROCESSOR.id_to_piece(ids) == ["▁the", "▁first", "</s>"]
    assert [text[begin:end].decode() for begin, end in zip(begins, ends)] == [
        "ＴＨＥ",
        "   ﬁrst",
        "",
    ]


def test_encodes_and_decodes_edge_cases_without_shuffle(spark):
    round_trip_df = decode_pieces(
        encode_pieces(
            with_conflicting_columns(
                make_docs_df(spark, EDGE_CASE_TEXTS), "ids", "ENDS", "decoded"
            )
        )
    )
    assert "Exchange" not in get_physical_plan(round_trip_df)
    for text, row in zip(
        EDGE_CASE_TEXTS, collect_sorted_by_id(round_trip_df), strict=True
    ):
        data = (text or "").encode()
        assert row["ids"] == REFERENCE_PROCESSOR.encode(text or "", add_eos=True)
        assert row["decoded"] == REFERENCE_PROCESSOR.decode(row["ids"])
        assert (
            b"".join(data[begin:end] for begin, end in zip(row["begins"], row["ends"]))
            == data
        )


def test_null_ids_decode_to_empty_string(spark):
    ids_df = make_df(
        spark,
        [(0, None), (1, []), (2, [None, *REFERENCE_PROCESSOR.encode("ok")])],
        "doc_id bigint, ids array<int>",
    )
    assert [row["decoded"] for row in collect_sorted_by_id(decode_pieces(ids_df))] == [
        "",
        "",
        "ok",
    ]


def test_sample_round_trip_digests_match_sentencepiece(spark, sample_dir, sample_docs):
    for doc, row in zip(
        sample_docs,
        collect_sorted_by_id(queries.piece_round_trip(spark, sample_dir)),
        strict=True,
    ):
        ids = REFERENCE_PROCESSOR.encode(doc["text"], add_eos=True)
        assert (row["n_tokens"], row["covered_bytes"]) == (
            len(ids),
            len(doc["text"].encode()),
        )
        assert row["ids_sha256"] == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert (
            row["decoded_sha256"]
            == sha256(REFERENCE_PROCESSOR.decode(ids).encode()).hexdigest()
        )
