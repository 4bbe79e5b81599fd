"""Word boundary model trained on manually segmented lines.

Each gap between two characters has four feature sets, from coarse to fine. They use the classes of
the adjacent characters, the dictionary matches that end at, start at and span the gap, and finally
the characters themselves. The model counts how often each feature key was a boundary (a cut).
Prediction uses hierarchical smoothing: each level's estimate is the prior for the next finer level.

Training is a single aggregation and prediction is a few lookup joins. Both use integer counts, so
the model and its predictions are deterministic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hantally.functions.text import normalize
from hantally.operators import cursors
from hantally.operators.cursors import peek
from hantally.operators.dictionary import Dictionary
from hantally.operators.joins import LookupTable
from hantally.operators.lines import repartition_by_size
from hantally.operators.matching import join_matches
from hantally.sources.storage import checkpoint

# Gap feature sets, ordered from coarse to fine.
_FEATURE_SETS = (
    "near_classes, spanning",
    "near_classes, spanning, ending, starting",
    "near_classes, far_classes, spanning, ending, starting",
    "characters, spanning",
)
_FEATURE_KEYS = [
    f"xxhash64({level}, {features})" for level, features in enumerate(_FEATURE_SETS)
]

# Pseudo-count: the weight of the coarser estimate, in observed gaps.
_PRIOR_GAPS = 2
_SMOOTHED_PROBABILITY_SQL = (
    f"coalesce((n_cuts + {_PRIOR_GAPS} * p_cut) / (n_gaps + {_PRIOR_GAPS}), p_cut)"
)
# Characters that can occur inside a word or number. Each has its own character class.
_CONNECTOR_CHARS = ".,&+-/%: "
# Approximate memory cost of aggregating a text's gaps, relative to aggregating its tokens.
_GAP_COST = 3


@dataclass(frozen=True)
class BoundaryModel:
    """Boundary model whose `counts` hold the training `n_gaps` and `n_cuts` per feature hash (`description`).

    `is_fine` marks keys that include the exact characters. Only their cardinality keeps growing with the corpus.
    """

    counts: DataFrame

    @classmethod
    def train(
        cls, lines: DataFrame, labels: DataFrame, dictionary: Dictionary
    ) -> BoundaryModel:
        """Train on the `word_ends` column of `labels`. `line_id` must be unique in both DataFrames."""
        cuts = labels.selectExpr("line_id", "coalesce(word_ends, array()) AS cut")
        examples = checkpoint(lines.select("line_id", "text").join(cuts, "line_id"))
        return cls(
            _extract_gap_features(
                repartition_by_size(examples, cost=_GAP_COST), dictionary, labelled=True
            )
            .where("NOT is_last")
            .selectExpr(
                f"posexplode(array({', '.join(_FEATURE_KEYS)})) AS (level, description)",
                "is_cut",
            )
            .groupBy(
                "description", F.expr(f"level = {len(_FEATURE_KEYS) - 1} AS is_fine")
            )
            .agg(F.count("*").alias("n_gaps"), F.count("is_cut").alias("n_cuts"))
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoundaryModel:
        return cls(
            spark.read.schema(
                "description bigint, is_fine boolean, n_gaps bigint, n_cuts bigint"
            ).parquet(path)
        )

    def save(self, path: str) -> None:
        self.counts.write.parquet(path)

    def segment(
        self,
        lines: DataFrame,
        dictionary: Dictionary,
        source_df: DataFrame | None = None,
    ) -> DataFrame:
        """Return `line_id` and sorted `word_ends` for each non-empty line. The last end is the text length.

        `source_df` is passed through to `repartition_by_size`.
        """
        coarse_counts = LookupTable.measure(
            self.counts.where("is_fine IS NOT TRUE").drop("is_fine")
        )
        fine_counts = LookupTable.measure(
            self.counts.where("is_fine IS NOT FALSE").drop("is_fine")
        )
        gaps = _extract_gap_features(
            repartition_by_size(lines, source_df, _GAP_COST), dictionary
        )
        # With no training counts, default to a boundary wherever no dictionary entry spans the gap.
        gaps = gaps.selectExpr("*", "if(spanning = 0, 0.6D, 0.4D) AS p_cut")
        for feature_key in _FEATURE_KEYS[:-1]:
            gaps = _refine_probabilities(gaps, coarse_counts, feature_key).drop(
                *coarse_counts.table.columns
            )
        if not fine_counts.is_broadcast:
            return _predict_cuts_two_stage(gaps, *fine_counts.split("n_gaps"))
        word_ends = F.sort_array(F.collect_list("position")).alias("word_ends")
        return (
            _refine_probabilities(gaps, fine_counts, _FEATURE_KEYS[-1])
            .where("is_last OR p_cut > 0.5")
            .groupBy("line_id")
            .agg(word_ends)
        )


def evaluate_boundaries(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute boundary precision, recall and F1 on the labelled lines, excluding each line's final position."""
    return (
        predictions.join(labels.withColumnRenamed("word_ends", "truth"), "line_id")
        .selectExpr(
            "array_except(word_ends, slice(word_ends, -1, 1)) AS found",
            "array_except(truth, slice(word_ends, -1, 1)) AS wanted",
        )
        .selectExpr(
            "count(*) AS n_lines",
            "sum(size(array_intersect(found, wanted))) AS hits",
            "sum(size(found)) AS n_found",
            "sum(size(wanted)) AS n_wanted",
        )
        .selectExpr(
            "n_lines",
            "try_divide(hits, n_found) AS precision",
            "try_divide(hits, n_wanted) AS recall",
            "try_divide(2 * hits, n_found + n_wanted) AS f1",
        )
    )


def _refine_probabilities(
    gaps: DataFrame, counts: LookupTable, feature_key: str
) -> DataFrame:
    return counts.join(gaps, F.expr(f"{feature_key} = description"), "left").withColumn(
        "p_cut", F.expr(_SMOOTHED_PROBABILITY_SQL)
    )


def _predict_cuts_two_stage(
    gaps: DataFrame, common_counts: LookupTable, rare_counts: LookupTable
) -> DataFrame:
    """Resolve most gaps with a broadcast join, and sort-merge join only those between rare characters."""
    is_unresolved = "description IS NULL AND NOT is_last"
    unresolved_struct = (
        f"struct(array(position) AS ends, {_FEATURE_KEYS[-1]} AS description, p_cut)"
    )
    # Pack a line's resolved boundaries into one row with a null `p_cut`, keyed by the hashed line ID to avoid skew.
    resolved_struct = (
        "struct(ends, xxhash64(line_id) AS description, double(NULL) AS p_cut)"
    )
    return (
        _refine_probabilities(gaps, common_counts, _FEATURE_KEYS[-1])
        .groupBy("line_id")
        .agg(
            F.expr(
                f"collect_list(position) FILTER (WHERE NOT ({is_unresolved}) AND (is_last OR p_cut > 0.5)) AS ends"
            ),
            F.expr(
                f"collect_list({unresolved_struct}) FILTER (WHERE {is_unresolved}) AS open_gaps"
            ),
        )
        .selectExpr("line_id", f"inline(array({resolved_struct}) || open_gaps)")
        .join(rare_counts.table.hint("merge"), "description", "left")
        .where(f"p_cut IS NULL OR {_SMOOTHED_PROBABILITY_SQL} > 0.5")
        .groupBy("line_id")
        .agg(F.sort_array(F.flatten(F.collect_list("ends"))).alias("word_ends"))
    )


def _extract_gap_features(
    lines: DataFrame, dictionary: Dictionary, labelled: bool = False
) -> DataFrame:
    """Extract features for the gap after each character `position` of each line.

    If `labelled`, `lines` must have a `cut` array of positions. `is_cut` is true at those and null elsewhere.
    """
    # U+0130 is the only character that gets longer when lowercased, which would shift the positions.
    text = normalize(F.replace("text", F.lit("İ"), F.lit("i")))
    lookahead = dictionary.reach.map(lambda length: max(length, 2))
    cursors_df = cursors.explode_cursors(
        lines, text, lookahead, keep=["line_id"], riders=["cut"] if labelled else []
    )
    # Each cursor contributes features to the gaps before and after it, and to every other gap its match touches.
    features = {
        "starting": "if(step = match_offset, least(size, 3), 0)",
        "spanning": "if(step > match_offset AND step < match_offset + size, least(size, 4), 0)",
        "ending": "if(step = match_offset + size, least(size, 3), 0)",
        "characters": f"if(step = 1, xxhash64({peek(0, 2)}), NULL)",
        "near_classes": f"if(step = 1, xxhash64({_char_class_sql(peek(0))}, {_char_class_sql(peek(1))}), NULL)",
        "far_classes": f"if(step = 1, xxhash64({_char_class_sql(peek(-1))}, {_char_class_sql(peek(2))}), NULL)",
        "is_last": f"if(step = 1, length({peek(1)}) = 0, NULL)",
    }
    position = "start_pos + step - 1"
    is_cursor = "true"
    if labelled:
        # Each labelled boundary is a separate row at step 0, so it does not affect the gap's other features.
        position = f"coalesce(cut, {position})"
        is_cursor = "start_pos IS NOT NULL"
        features["is_cut"] = "if(cut IS NULL, NULL, true)"
    steps = f"if(size = 0, array(int({is_cursor})), sequence(match_offset, match_offset + size))"
    return (
        join_matches(cursors_df, dictionary, only=is_cursor)
        .selectExpr("*", "coalesce(length(match), 0) AS size")
        .selectExpr("*", f"explode({steps}) AS step")
        .groupBy("line_id", F.expr(f"{position} AS position"))
        .agg(
            *(F.expr(f"max({feature}) AS {name}") for name, feature in features.items())
        )
        .where("position > 0")
    )


def _char_class_sql(character: str) -> str:
    return f"""
        CASE WHEN {cursors.is_numeral(character)} THEN 1
             WHEN {cursors.is_han(character)} THEN 2
             WHEN {cursors.is_digit(character)} THEN 3
             WHEN {cursors.is_between(character, "a", "z")} OR {cursors.is_between(character, "ß", "ɏ")} THEN 4
             WHEN {cursors.is_one_of(character, _CONNECTOR_CHARS)} THEN xxhash64({character})
             ELSE 0 END
    """
