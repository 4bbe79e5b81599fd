"""Deterministic train/holdout split of labelled lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NUM_FOLDS = 5


def split_labels(labels: DataFrame, label_col: str) -> tuple[DataFrame, DataFrame]:
    """Split non-null labels into training and holdout sets, holding out each `line_id` divisible by `NUM_FOLDS`."""
    labelled_df = labels.select("line_id", label_col).dropna()
    is_held_out = F.col("line_id") % NUM_FOLDS == 0
    return labelled_df.where(~is_held_out), labelled_df.where(is_held_out)


def flag_held_out(predictions: DataFrame, held_out: DataFrame) -> DataFrame:
    """Add a boolean `held_out` column to the predictions, immediately after `line_id`."""
    flags = held_out.select("line_id", F.lit(True).alias("held_out"))
    return flags.join(predictions, "line_id", "right").fillna(False, "held_out")
