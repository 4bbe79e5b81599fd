import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from hantally.llm import queries
from hantally.llm.batches import RaggedArray
from hantally.llm.context_tree import ContextTree, extract_ngrams
from hantally.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_confidence,
)
from tests.frames import make_df
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_df,
    random_texts,
    with_conflicting_columns,
)

LABELLED_TEXTS = [
    ("en", "the cat sat on the mat and the dog sat on the log"),
    ("en", "then the other thing"),
    ("de", "der Hund und die Katze sitzen auf der Straße"),
    ("de", None),
    ("fr", "123"),
    (None, "texte sans langue"),
]


def make_labelled_df(spark, rows=LABELLED_TEXTS):
    return make_df(spark, rows, "lang string, text string")


def ppm_code_length(train_texts, text, order):
    """Compute the reference code length in bits, byte by byte, using PPM with escape method C and exclusions."""

    def get_contexts_per_byte(text):
        data = b"\xff" * order + text.encode()
        return [
            ([data[i - k : i] for k in range(order, -1, -1)], data[i])
            for i in range(order, len(data))
        ]

    context_counts, bits = defaultdict(Counter), 0
    for contexts, byte in (
        pair for train_text in train_texts for pair in get_contexts_per_byte(train_text)
    ):
        for context in contexts:
            context_counts[context][byte] += 1
    for contexts, byte in get_contexts_per_byte(text):
        excluded = set()
        for context in contexts:
            if candidates := {
                symbol: n
                for symbol, n in context_counts[context].items()
                if symbol not in excluded
            }:
                bits -= math.log2(
                    candidates.get(byte, len(candidates))
                    / (sum(candidates.values()) + len(candidates))
                )
            if byte in candidates:
                break
            excluded |= set(candidates)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 1, 3, 6])
def test_code_lengths_match_reference_ppm(order):
    train_texts = random_texts(20, "aab cé")
    tree = ContextTree(
        *np.unique(
            extract_ngrams(RaggedArray.of_texts(pa.array(train_texts)), order),
            return_counts=True,
        ),
        order,
    )
    texts = random_texts(30, "aab céz", seed=1)
    data = RaggedArray.of_texts(pa.array(texts))
    expected = [ppm_code_length(train_texts, text, order) for text in texts]
    assert data.sums(tree.code_lengths(extract_ngrams(data, order))) == pytest.approx(
        expected
    )
    for ngram in extract_ngrams(data, order)[:50]:
        assert np.exp2(
            -tree.code_lengths(ngram >> 8 << 8 | np.arange(256))
        ).sum() == pytest.approx(1)


def test_predicts_language_with_shortest_code_length_on_edge_cases(spark):
    model = fit_language_model(
        with_conflicting_columns(make_labelled_df(spark), "draw", "gram")
    )
    assert list(model.counts) == ["de", "en"]
    texts = [*EDGE_CASE_TEXTS[:-1], "die Katze", "the mat"]
    rows = collect_sorted_by_id(
        identify_languages(
            with_conflicting_columns(make_docs_df(spark, texts), "score", "lang_pred"),
            model,
        )
    )
    for text, row in zip(texts, rows, strict=True):
        if not any(map(str.isalpha, text or "")):
            assert (row["lang_pred"], row["score"]) == ("und", 0)
            continue
        bits_by_lang = {
            lang: ppm_code_length(
                [t for label, t in LABELLED_TEXTS if label == lang and t], text, 3
            )
            for lang in model.counts
        }
        best_lang = min(bits_by_lang, key=bits_by_lang.get)
        assert row["lang_pred"] == best_lang
        assert row["score"] == pytest.approx(
            1
            / sum(
                2 ** (bits_by_lang[best_lang] - bits) for bits in bits_by_lang.values()
            )
        )
        assert row["bits_per_byte"] == pytest.approx(
            bits_by_lang[best_lang] / len(text.encode())
        )


def test_filter_drops_documents_matching_no_language(spark):
    docs_df = with_conflicting_columns(
        make_docs_df(spark, ["the dog sat", None, "42", "中文没有空格", "der Hund"]),
        "score",
    )
    filtered_df = filter_by_language_confidence(
        docs_df, fit_language_model(make_labelled_df(spark))
    )
    assert filtered_df.columns == docs_df.columns
    assert [row["doc_id"] for row in collect_sorted_by_id(filtered_df)] == [0, 4]


def test_breaks_language_ties_alphabetically(spark):
    model = fit_language_model(
        make_labelled_df(spark, [("y", "same text"), ("x", "same text")])
    )
    assert identify_languages(make_docs_df(spark, ["text"]), model).select(
        "lang_pred", "score"
    ).first() == ("x", 0.5)


def test_predicts_undetermined_without_training_labels(spark):
    assert (
        identify_languages(
            make_docs_df(spark, ["text"]),
            fit_language_model(make_labelled_df(spark, [])),
        )
        .first()
        .lang_pred
        == "und"
    )


@pytest.mark.parametrize(
    "bound, n_bytes", [({"max_documents": 3}, 30), ({"max_bytes": 45}, 50)]
)
def test_training_sample_is_bounded_despite_duplicates(spark, bound, n_bytes):
    model = fit_language_model(
        make_labelled_df(spark, [("en", f"text {i % 20:05d}") for i in range(200)]),
        **bound,
    )
    assert model.counts["en"][1].sum() == n_bytes


def test_held_out_accuracy_on_sample(spark, sample_dir, sample_docs):
    rows = collect_sorted_by_id(queries.document_languages(spark, sample_dir))
    assert [row["held_out"] for row in rows] == [
        zlib.crc32(b"%d" % doc["doc_id"]) % 5 == 0 for doc in sample_docs
    ]
    assert (
        np.mean(
            [
                row["lang_pred"] == doc["lang"]
                for doc, row in zip(sample_docs, rows)
                if row["held_out"]
            ]
        )
        > 0.95
    )
