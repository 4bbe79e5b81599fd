"""PII detection and masking using weak supervision.

Regex patterns generate candidate spans, and labeling functions vote on them. Labeler reliabilities
are estimated from their agreement across the corpus, and the weighted votes train a classifier that
also uses each span's kind and shape. Text is processed row by row with built-in Spark functions only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hantally.llm.expressions import let, running, with_struct_fields
from hantally.llm.pii_labelers import LABELERS
from hantally.llm.pii_spans import (
    BASE_KINDS,
    KINDS,
    find_candidate_spans,
    is_well_formed,
)
from hantally.llm.weak_labels import estimate_reliabilities, fit_logistic

# Shape features, computed per kind: always true (bias), has a digit, has an uppercase letter, and length >= 24.
_SHAPE_PATTERNS = ("^", "[0-9]", r"\p{Lu}", "^.{24}")
# L2 penalties for vote and shape features. Votes are penalized less, so they dominate when both explain the labels.
_L2_PENALTIES = np.repeat(
    [0.05, 1.0], [len(LABELERS), len(KINDS) * len(_SHAPE_PATTERNS)]
)


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler reliabilities and classifier weights for the vote and shape features."""

    reliabilities: dict[str, float]
    weights: tuple[float, ...]


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit the span classifier on all candidate spans in the corpus.

    Candidates are counted per distinct feature vector, and only those counts are collected to the driver.
    The features are a few votes and flags, so the number of vectors is bounded (hundreds in practice).
    """
    features_df = docs.select(
        F.explode(F.transform(find_candidate_spans(), _features)).alias("features")
    )
    rows = sorted(features_df.groupBy("features").count().collect())
    feature_matrix = np.array([row.features for row in rows], float).reshape(
        -1, len(_L2_PENALTIES)
    )
    votes = feature_matrix[:, : len(LABELERS)]
    counts = np.array([row["count"] for row in rows], float)
    reliabilities, soft_labels = estimate_reliabilities(votes, counts)
    weights = fit_logistic(
        feature_matrix, soft_labels, counts * votes.any(axis=1), _L2_PENALTIES
    )
    labeler_names = (labeler.__name__ for labeler in LABELERS)
    return SpanModel(
        dict(zip(labeler_names, reliabilities.tolist())), tuple(weights.tolist())
    )


def detect_pii(docs: DataFrame, model: SpanModel, threshold: float = 0.6) -> DataFrame:
    """Add a `spans` column with the `start`, `end`, `kind` and `probability` of each detected PII span.

    Well-formed email addresses, IP addresses, card numbers and phone numbers are always detected.
    Candidates of other kinds need a positive vote and a probability above `threshold`, and must not
    be nested in another span.

    Offsets are zero-based code points, end exclusive. Spans are sorted by start, then by `KINDS` order;
    spans of different kinds may overlap. Empty or null text has no spans.
    """

    def format_span(span: Column) -> Column:
        start = span.start.chars.alias("start")
        end = span.end.chars.alias("end")
        return F.struct(
            start, end, span.kind.alias("kind"), span.probability.alias("probability")
        )

    return with_struct_fields(
        docs,
        F.struct(
            F.transform(_detect_spans(model, threshold), format_span).alias("spans")
        ),
    )


def mask_pii(docs: DataFrame, model: SpanModel, threshold: float = 0.6) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans share the placeholder of the first. All other text and null values are unchanged.
    """
    masked = let(
        _detect_spans(model, threshold),
        lambda spans: F.when(F.size(spans) > 0, _mask_spans(spans)),
    )
    return docs.withColumn("text", F.coalesce(masked, "text"))


def _features(span: Column) -> Column:
    flags = (
        (span.kind == kind) & span.value.rlike(pattern)
        for kind in KINDS
        for pattern in _SHAPE_PATTERNS
    )
    return F.array(
        *(labeler(span) for labeler in LABELERS), *(flag.cast("int") for flag in flags)
    )


def _detect_spans(model: SpanModel, threshold: float) -> Column:
    def predict_probability(features: Column) -> Column:
        terms = F.zip_with(
            features, F.lit(list(model.weights)), lambda value, weight: value * weight
        )
        probability = 1 / (
            1 + F.exp(-F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x))
        )
        return F.when(
            F.array_contains(F.slice(features, 1, len(LABELERS)), 1), probability
        ).otherwise(0.0)

    def classify_span(span: Column) -> Column:
        def build_if_accepted(probability: Column) -> Column:
            kind_index = F.array_position(F.lit(list(KINDS)), span.kind)
            fields = {
                "start": span.start,
                "kind_no": kind_index,
                "end": span.end,
                "kind": span.kind,
            }
            detection = F.struct(
                *(value.alias(name) for name, value in fields.items()),
                probability.alias("probability"),
            )
            return F.when(
                F.coalesce(is_well_formed(span), probability > threshold), detection
            )

        return let(let(_features(span), predict_probability), build_if_accepted)

    return let(
        F.sort_array(
            F.filter(
                F.transform(find_candidate_spans(), classify_span),
                lambda span: span.isNotNull(),
            )
        ),
        _new_ground,
    )


def _new_ground(spans: Column) -> Column:
    """Drop spans contained in an earlier span. Spans of the base kinds are always kept."""

    def should_keep(span: Column, prev_max_end: Column) -> Column:
        return span.kind.isin(*BASE_KINDS) | (
            span.end.chars > F.coalesce(prev_max_end, F.lit(0))
        )

    running_max_ends = running(spans.end.chars, F.greatest)
    return let(
        running_max_ends,
        lambda max_ends: F.filter(
            spans, lambda span, i: should_keep(span, F.get(max_ends, i - 1))
        ),
    )


def _mask_spans(spans: Column) -> Column:
    """Replace spans with placeholders. Slices by byte offset, because seeking to a code point requires a scan."""

    def replace_spans(text_bytes: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            gap = F.substr(text_bytes, prev_end + 1, span.start.bytes - prev_end).cast(
                "string"
            )
            return F.when(
                span.start.bytes >= prev_end,
                F.concat(gap, F.lit("["), F.upper(span.kind), F.lit("]")),
            )

        suffix = F.substr(text_bytes, F.array_max(max_ends) + 1).cast("string")
        return F.concat(F.array_join(F.transform(spans, build_segment), ""), suffix)

    binary_text = F.make_valid_utf8("text").cast("binary")
    return let(
        binary_text,
        lambda text_bytes: let(
            running(spans.end.bytes, F.greatest),
            lambda max_ends: replace_spans(text_bytes, max_ends),
        ),
    )
