"""Compression-based language identification: predict the language whose context tree compresses a text best."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hantally.llm.batches import (
    WorkerSingleton,
    RaggedArray,
    map_texts,
    sanitize_text,
    iter_text_slices,
)
from hantally.llm.context_tree import MAX_ORDER, ContextTree, extract_ngrams
from hantally.llm.expressions import let, coalesce_empty, with_struct_fields
from hantally.operators.joins import LookupTable

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
_RAW_BITS_PER_BYTE = 8.0


@dataclass(frozen=True)
class LanguageModel:
    """Per-language byte n-grams of length `order` + 1 and their counts."""

    order: int
    counts: dict[str, tuple[np.ndarray, np.ndarray]]


def fit_language_model(
    labelled: DataFrame,
    order: int = 3,
    max_documents: int = 1000,
    max_bytes: int = 4 << 20,
) -> LanguageModel:
    """Count byte n-grams in a bounded sample of the rows with a non-null `lang` and a letter in `text`.

    Each language's texts are hashed into `max_documents` buckets. One text is sampled per bucket until the
    sample reaches `max_bytes`. Texts are never truncated. The model has at most one n-gram per sampled byte.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}, got {order}")

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for text_slice in iter_text_slices(texts):
                    ngrams, counts = np.unique(
                        extract_ngrams(RaggedArray.of_texts(texts[text_slice]), order),
                        return_counts=True,
                    )
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(ngrams)),
                            "gram": ngrams,
                            "cnt": counts,
                        }
                    )

    partial_counts = _sample_training_texts(
        labelled, max_documents, max_bytes
    ).mapInArrow(count_batch_ngrams, "lang string, gram long, cnt long")
    table = (
        partial_counts.groupBy("lang", "gram").agg(F.sum("cnt").alias("cnt")).toArrow()
    )
    counts = {}
    for lang in sorted(table["lang"].unique().to_pylist()):
        lang_table = table.filter(pc.equal(table["lang"], lang))
        counts[lang] = lang_table["gram"].to_numpy(), lang_table["cnt"].to_numpy()
    return LanguageModel(order, counts)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, its posterior probability `score`, and the `bits_per_byte` under its context tree.

    The prediction uses the full text and no other features. Ties go to the language that sorts first.
    Texts that are null or contain no letter get `und` with score 0, as do all texts if the model is empty.
    All rows are preserved, including duplicates.
    """
    return with_struct_fields(docs, _predict_language(docs.sparkSession, model))


def filter_by_language_confidence(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    max_bits_per_byte: float = _RAW_BITS_PER_BYTE,
) -> DataFrame:
    """Keep documents whose predicted language scores above `min_score` and compresses them below `max_bits_per_byte`."""

    def is_confident(prediction: Column) -> Column:
        return (
            (prediction.lang_pred != UNDETERMINED)
            & (prediction.score > min_score)
            & (prediction.bits_per_byte < max_bits_per_byte)
        )

    return docs.where(let(_predict_language(docs.sparkSession, model), is_confident))


def _has_letter() -> Column:
    return coalesce_empty().rlike(r"\p{L}")


def _sample_training_texts(
    labelled: DataFrame, max_documents: int, max_bytes: int
) -> DataFrame:
    """Sample the training texts. Selection runs on their hashes, so only the sampled texts are shuffled."""
    eligible = labelled.where(F.col("lang").isNotNull() & _has_letter())
    texts = eligible.select(
        "lang", sanitize_text().alias("text"), F.xxhash64("text").alias("draw")
    )
    buckets = texts.groupBy("lang", F.pmod("draw", F.lit(max_documents)))
    candidates = buckets.agg(
        F.min("draw").alias("draw"),
        F.min_by(F.octet_length("text"), "draw").alias("n_bytes"),
    )
    bytes_before = F.sum("n_bytes").over(
        Window.partitionBy("lang").orderBy("draw")
    ) - F.col("n_bytes")
    sampled_keys = LookupTable.measure(
        candidates.withColumn("fits", bytes_before < max_bytes)
        .where("fits")
        .select("lang", "draw")
    )
    if (
        n_languages := sampled_keys.table.select("lang").distinct().count()
    ) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has {n_languages} values; a model holds at most {MAX_LANGUAGES}"
        )
    return (
        sampled_keys.join(texts, ["lang", "draw"], "left_semi")
        .select("lang", "text")
        .distinct()
    )


def _build_context_trees(
    order: int, counts: list[tuple[np.ndarray, np.ndarray]]
) -> list[ContextTree]:
    return [ContextTree(*lang_counts, order) for lang_counts in counts]


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    undetermined = F.struct(
        F.lit(UNDETERMINED).alias("lang_pred"),
        F.lit(0.0).alias("score"),
        F.lit(None).cast("double").alias("bits_per_byte"),
    )
    if not model.counts:
        return undetermined
    order, languages = model.order, list(model.counts)
    trees = WorkerSingleton(
        spark, _build_context_trees, order, list(model.counts.values())
    )

    def predict(strings: pa.Array) -> list:
        texts = RaggedArray.of_texts(strings)
        ngrams = pa.array(extract_ngrams(texts, order)).dictionary_encode()
        unique_ngrams = ngrams.dictionary.to_numpy()
        ngram_indices = ngrams.indices.to_numpy().astype(np.intp)
        bits = np.array(
            [
                texts.sums(tree.code_lengths(unique_ngrams)[ngram_indices])
                for tree in trees.get()
            ]
        )
        min_bits = bits.min(axis=0)
        posterior = 1 / np.exp2(min_bits - bits).sum(axis=0)
        return [
            pa.array(languages).take(bits.argmin(axis=0)),
            posterior,
            min_bits / texts.lengths.clip(min=1),
        ]

    prediction = map_texts(
        predict, "lang_pred string, score double, bits_per_byte double"
    )
    return F.when(_has_letter(), prediction).otherwise(undetermined)
