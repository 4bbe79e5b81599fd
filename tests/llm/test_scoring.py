import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from hantally.llm import queries
from hantally.llm.lattice import Lattice, PieceTrie
from hantally.llm.scoring import PieceWeights, fit_subword_model, score_documents
from hantally.llm.vocabularies import PIECE_MODEL_FILENAME, read_vocabulary
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_df,
    random_prose,
    with_conflicting_columns,
)


def tokens(text):
    return [*(text or "").encode().lower().split(), b""]


def iter_segmentations(suffix, pieces):
    if not suffix:
        yield []
    for i, piece in enumerate(pieces):
        if piece and suffix.startswith(piece):
            yield from (
                [i, *tail] for tail in iter_segmentations(suffix[len(piece) :], pieces)
            )


def log10_marginal(word, log_probs):
    prefixed_word, log_alphas = b" " + word, [0.0]
    for end in range(1, len(prefixed_word) + 1):
        starts = (
            start
            for start in range(max(0, end - 32), end)
            if prefixed_word[start:end] in log_probs
        )
        log_alphas.append(
            np.logaddexp.reduce(
                [
                    log_alphas[start] + log_probs[prefixed_word[start:end]]
                    for start in starts
                ]
            )
        )
    return (log_alphas[-1] if word else log_probs[b""]) / math.log(10)


def test_forward_backward_matches_sum_over_all_segmentations():
    pieces = [b"", b" ", b"a", b"b", b" a", b"ab", b"ba", b" abab", b"bbb"]
    probs = np.arange(1, 10) / 45
    counts = {"a": 5, "abab": 2, "bbbabab": 1}
    likelihoods = []
    expected_counts = np.zeros(len(pieces))
    for word, count in counts.items():
        paths = list(iter_segmentations(b" " + word.encode(), pieces))
        likelihoods.append(sum(probs[path].prod() for path in paths))
        for path in paths:
            np.add.at(
                expected_counts, path, count * probs[path].prod() / likelihoods[-1]
            )
    lattice = Lattice(pa.array(counts), PieceTrie(pieces), np.log(probs))
    assert np.exp(lattice.log_likelihoods()) == pytest.approx(likelihoods)
    assert lattice.expected_counts(np.array(list(counts.values()))) == pytest.approx(
        expected_counts
    )


def test_scores_match_brute_force_for_any_broadcast_size(spark):
    train_texts = [*EDGE_CASE_TEXTS[::2], "hello hello world"]
    model = fit_subword_model(
        with_conflicting_columns(make_docs_df(spark, train_texts), "cnt"), iterations=1
    )
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    log_probs = dict(zip(model.weights.pieces, model.weights.log_probs))
    expected = []
    for doc_counts in (Counter(tokens(text)) for text in EDGE_CASE_TEXTS):
        base_score = sum(
            n * math.log10((counts[word] + 1) / (counts.total() + len(counts) + 1))
            for word, n in doc_counts.items()
        )
        score = sum(
            n * log10_marginal(word, log_probs) for word, n in doc_counts.items()
        )
        expected.append(
            pytest.approx(
                [
                    doc_counts.total(),
                    sum(n for word, n in doc_counts.items() if word in counts),
                    base_score,
                    score,
                ]
            )
        )
    for broadcast_bytes in (0, 1000, 1 << 30):
        rows = collect_sorted_by_id(
            score_documents(
                with_conflicting_columns(make_docs_df(spark, EDGE_CASE_TEXTS), "score"),
                model,
                broadcast_bytes,
            )
        )
        assert [list(row.values())[1:] for row in rows] == expected


def test_unigram_model_scores_are_used_as_log_probs(tmp_path):
    # Relabel the BPE model as a unigram model, so its scores for "in" and "er" are read as log probabilities.
    (tmp_path / "unigram.model").write_bytes(
        read_vocabulary(None, PIECE_MODEL_FILENAME) + b"\x12\x02\x18\x01"
    )
    weights = PieceWeights.read(str(tmp_path / "unigram.model"))
    log_probs = dict(zip(weights.pieces, weights.log_probs))
    assert log_probs[b"in"] - log_probs[b"er"] == pytest.approx(1)
    assert np.isfinite(weights.log_probs).all() and np.exp(
        weights.log_probs
    ).sum() == pytest.approx(1)


def test_fitting_weights_improves_held_out_likelihood(spark):
    train_df = make_docs_df(spark, [random_prose(500, seed=1)])
    held_out_df = make_docs_df(spark, [random_prose(100, seed=2)])
    initial, fitted = (
        score_documents(held_out_df, fit_subword_model(train_df, iterations=n)).first()
        for n in (0, 2)
    )
    assert initial.score < fitted.score < 0
    assert initial.base_score == pytest.approx(fitted.base_score)


def test_scoring_handles_empty_training_set(spark):
    row = score_documents(
        make_docs_df(spark, ["some text"]),
        fit_subword_model(make_docs_df(spark, []), iterations=1),
    ).first()
    assert (row.n_tokens, row.n_known, row.base_score) == (
        3,
        0,
        0,
    ) and -30 < row.score < 0


def test_only_held_out_sample_documents_have_oov_words(spark, sample_dir):
    rows = queries.document_likelihoods(spark, sample_dir).collect()
    assert {row.train_tokens for row in rows} == {
        sum(row.n_tokens for row in rows if not row.held_out)
    }
    assert {row.held_out for row in rows if row.n_known < row.n_tokens} == {True}
