"""Document likelihood under a unigram subword model, marginalized over all segmentations.

A document is a sequence of words, each segmented into pieces, followed by an end token. Pieces never
cross word boundaries, so the document lattice factorizes by word and each distinct word is scored once.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from hantally.llm.batches import (
    WorkerSingleton,
    RaggedArray,
    map_texts,
    sanitize_text,
    iter_text_slices,
)
from hantally.llm.lattice import Lattice, PieceTrie
from hantally.llm.normalizer import SPACE_MARKER
from hantally.llm.vocabularies import (
    PIECE_MODEL_FILENAME,
    SentencePieceSettings,
    read_vocabulary,
)
from hantally.llm.words import dictionary_encode_words, split_words
from hantally.sources.storage import new_temp_path
from hantally.sources.tables import save_table

# The end-of-text token is the empty word. It maps to the empty piece, at index 0.
_END_TOKEN = ""
_MIN_SCORE = -100.0
_ENTRY_OVERHEAD_BYTES = 32
_COUNT_BATCH_BYTES = 4 << 20
_LATTICE_BATCH_BYTES = 256 << 10


@dataclass(frozen=True)
class PieceWeights:
    """The subword pieces used to segment words, and their natural log probabilities."""

    pieces: list[bytes]
    log_probs: np.ndarray

    @classmethod
    def read(cls, model_path: str | None = None) -> PieceWeights:
        """Load pieces and scores from a SentencePiece model, adding single-byte fallbacks at the lowest probability.

        A unigram model's scores are log probabilities. A BPE model's scores only rank its pieces,
        so they are converted to probabilities using Zipf's law.
        """
        model_proto = read_vocabulary(model_path, PIECE_MODEL_FILENAME)
        model = SentencePieceProcessor(model_proto=model_proto)
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(is_special(i) for is_special in special_checks)
        ]
        ids.sort(key=model.get_score, reverse=True)
        scores = np.maximum(model.get_score(ids), _MIN_SCORE)
        masses = (
            np.exp(scores)
            if SentencePieceSettings.of(model_proto).is_unigram
            else 1 / np.arange(1, len(ids) + 1)
        )

        weights = defaultdict(
            float,
            dict.fromkeys([b"", *(bytes([byte]) for byte in range(256))], masses[-1]),
        )
        for i, mass in zip(ids, masses):
            weights[model.id_to_piece(i).encode().replace(SPACE_MARKER, b" ")] += mass
        word_pieces = {
            piece: mass for piece, mass in weights.items() if _is_word_piece(piece)
        }
        return cls.of_masses(list(word_pieces), np.array(list(word_pieces.values())))

    @classmethod
    def of_masses(cls, pieces: list[bytes], masses: np.ndarray) -> PieceWeights:
        return cls(pieces, np.log(masses / masses.sum()))

    def log10_likelihood(self, spark: SparkSession, word: Column) -> Column:
        """Compute a word's log10 probability with the forward algorithm. Empty or null words score as the end token."""
        trie = WorkerSingleton(spark, PieceTrie, self.pieces)
        log_probs = self.log_probs

        def score_words(words: pa.Array) -> list[np.ndarray]:
            scores = np.full(len(words), log_probs[0])
            nonempty_indices = np.flatnonzero(RaggedArray.of_texts(words).lengths)
            words = words.take(nonempty_indices)
            for chunk in iter_text_slices(words, _LATTICE_BATCH_BYTES):
                scores[nonempty_indices[chunk]] = Lattice(
                    words[chunk], trie.get(), log_probs
                ).log_likelihoods()
            return [scores / math.log(10)]

        return map_texts(score_words, "score double", word).score


@dataclass(frozen=True)
class SubwordModel:
    """Piece weights and a table with the `word`, count (`cnt`) and `score` of each distinct training token."""

    weights: PieceWeights
    words: DataFrame
    n_tokens: int
    n_distinct: int


def fit_subword_model(
    train_df: DataFrame,
    weights: PieceWeights | None = None,
    iterations: int = 3,
    prior_tokens: float = 1000.0,
) -> SubwordModel:
    """Count the words in the training documents and fit the weights of an existing vocabulary to them.

    The set of pieces is fixed. Each expectation-maximization iteration sets their weights to their
    expected counts, smoothed with `prior_tokens` pseudocounts distributed by the vocabulary's original
    scores. With 0 iterations the original scores are used unchanged.
    """
    spark = train_df.sparkSession
    prior = weights or PieceWeights.read()
    partial_counts_df = train_df.select(sanitize_text().alias("text")).mapInArrow(
        _count_words, "word string, cnt long"
    )
    counts_df = save_table(
        partial_counts_df.groupBy("word").agg(F.sum("cnt").alias("cnt")),
        new_temp_path(spark, "word-counts"),
    )
    weights = prior
    for _ in range(iterations):
        masses = _expected_counts(counts_df, weights) + prior_tokens * np.exp(
            prior.log_probs
        )
        weights = PieceWeights.of_masses(prior.pieces, masses)
    scored_df = counts_df.withColumn(
        "score", weights.log10_likelihood(spark, F.col("word"))
    )
    n_tokens, n_distinct = counts_df.agg(F.sum("cnt"), F.count("*")).first()
    return SubwordModel(
        weights,
        save_table(scored_df, new_temp_path(spark, "word-scores")),
        n_tokens or 0,
        n_distinct,
    )


def score_documents(
    docs: DataFrame, model: SubwordModel, max_broadcast_bytes: int = 128 << 20
) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for every document.

    `score` is the log10 marginal probability. `base_score` is a baseline: the log10 probability under
    whole-word training counts with add-one smoothing. `n_known` counts the tokens seen in training.
    Empty or null text has only the end token. Texts and words are never truncated, and duplicate rows
    are scored separately.

    The most frequent words, up to `max_broadcast_bytes`, are broadcast and looked up map-side. The rest
    are joined to the model's word table, which keeps hot keys out of that join and avoids skew.
    """
    spark = docs.sparkSession
    partial_df = docs.select(
        "doc_id", _score_common_words(spark, model, max_broadcast_bytes).alias("sums")
    )
    partial_df = partial_df.select(
        F.monotonically_increasing_id().alias("row_no"), "doc_id", "sums.*"
    )
    partial_df = save_table(partial_df, new_temp_path(spark, "partial-scores"))

    rare_words_df = partial_df.select(
        "row_no", F.explode("rare_words").alias("word")
    ).join(model.words, "word", "left")
    oov_score = model.weights.log10_likelihood(
        spark, F.when(F.isnull("cnt"), F.col("word"))
    )
    rare_scores_df = rare_words_df.select(
        "row_no",
        F.isnotnull("cnt").cast("long").alias("n_known"),
        F.log10(F.coalesce("cnt", F.lit(0)) + 1).alias("log_counts"),
        F.coalesce("score", oov_score).alias("score"),
    )
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return (
        partial_df.drop("rare_words")
        .unionByName(rare_scores_df, allowMissingColumns=True)
        .groupBy("row_no")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            (F.sum("log_counts") - F.sum("n_tokens") * log_total).alias("base_score"),
            F.sum("score").alias("score"),
        )
        .drop("row_no")
    )


def _is_word_piece(piece: bytes) -> bool:
    stripped = piece.removeprefix(b" ")
    return stripped == b"".join(stripped.lower().split())


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"word": [_END_TOKEN], "cnt": [len(batch)]})
        for chunk in iter_text_slices(batch["text"], _COUNT_BATCH_BYTES):
            words, _ = split_words(batch["text"][chunk])
            yield pa.record_batch(words.value_counts().flatten(), ["word", "cnt"])


def _expected_counts(counts_df: DataFrame, weights: PieceWeights) -> np.ndarray:
    """Compute each piece's expected count over all training words. Each task emits at most one row per piece."""
    trie = WorkerSingleton(counts_df.sparkSession, PieceTrie, weights.pieces)
    log_probs = weights.log_probs

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(log_probs))
        for batch in batches:
            is_nonempty = RaggedArray.of_texts(batch["word"]).lengths > 0
            piece_counts[0] += batch["cnt"].to_numpy()[~is_nonempty].sum()
            words, word_counts = batch.filter(is_nonempty).columns
            for chunk in iter_text_slices(words, _LATTICE_BATCH_BYTES):
                piece_counts += Lattice(
                    words[chunk], trie.get(), log_probs
                ).expected_counts(word_counts[chunk].to_numpy())
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts != 0],
            }
        )

    totals = (
        counts_df.mapInArrow(run_e_step, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), len(log_probs))


class _CommonWords:
    """Broadcast lookup table for a model's most frequent words."""

    def __init__(self, table: pa.Table):
        self._rows = {
            word: row
            for row, word in enumerate([_END_TOKEN, *table["word"].to_pylist()])
        }
        self._log_counts = np.append(0, np.log10(table["cnt"].to_numpy() + 1))
        self._scores = np.append(0, table["score"].to_numpy())

    def score(self, texts: pa.Array) -> list:
        """Return each text's sums over tokens in the lookup table, plus its unmatched tokens (mapped to row 0)."""
        words, word_ids = dictionary_encode_words(texts)
        tokens = RaggedArray.of_lengths(
            np.insert(word_ids.values, word_ids.offsets[1:], len(words)),
            word_ids.lengths + 1,
        )
        words = pa.concat_arrays([words, pa.array([_END_TOKEN], words.type)])
        row_indices = np.array(
            [self._rows.get(word, 0) for word in words.to_numpy(zero_copy_only=False)]
        )[tokens.values]
        rare_tokens = tokens.where(row_indices == 0)
        rare_words = pa.ListArray.from_arrays(
            pa.array(rare_tokens.offsets, pa.int32()), words.take(rare_tokens.values)
        )
        sums = [
            tokens.sums(values[row_indices])
            for values in (self._log_counts, self._scores)
        ]
        return [tokens.lengths, tokens.lengths - rare_tokens.lengths, *sums, rare_words]


def _score_common_words(
    spark: SparkSession, model: SubwordModel, max_bytes: int
) -> Column:
    """Score each text's frequent words using a broadcast lookup table.

    A word is included if its share of all tokens is at least its share of `max_bytes`, so the table always fits.
    """
    entry_bytes = F.octet_length("word") + _ENTRY_OVERHEAD_BYTES
    table = model.words.where(
        F.col("cnt") / max(model.n_tokens, 1) * max_bytes >= entry_bytes
    ).toArrow()
    common_words = WorkerSingleton(spark, _CommonWords, table)
    schema = "n_tokens long, n_known long, log_counts double, score double, rare_words array<string>"
    return map_texts(lambda texts: common_words.get().score(texts), schema)
