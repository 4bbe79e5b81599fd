"""Reports that train a model on the text."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hantally.learning import vectors
from hantally.learning.boundaries import BoundaryModel, evaluate_boundaries
from hantally.learning.classifier import TopicClassifier, evaluate_topics
from hantally.learning.holdout import flag_held_out, split_labels
from hantally.learning.reestimation import expected_counts
from hantally.learning.themes import TopicModel
from hantally.operators.counts import word_frequencies
from hantally.operators.dictionary import LEXICON, UNIT_WORDS
from hantally.operators.lines import deduplicate_lines
from hantally.plans.inputs import DataFolder
from hantally.sources.storage import checkpoint, new_temp_path
from hantally.sources.tables import save_table

log = logging.getLogger(__name__)


def reestimated_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute expected non-overlapping word counts, weighting each segmentation by its probability."""
    data = DataFolder(spark, data_dir)
    return expected_counts(data.lines(), data.table(LEXICON)).where(
        "expected_cnt >= 0.01"
    )


def learned_word_boundaries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the best segmentation of each line, and save the model, predictions and held-out scores."""
    data = DataFolder(spark, data_dir)
    output = output or new_temp_path(spark, "word-boundaries")
    lines = deduplicate_lines(data.table("corpus_lines"))
    dictionary = data.dictionary(LEXICON, UNIT_WORDS)
    training, held_out = split_labels(data.table("line_labels"), "word_ends")

    BoundaryModel.train(lines, training, dictionary).save(f"{output}/model")
    predictions = BoundaryModel.load(spark, f"{output}/model").segment(
        lines, dictionary, data.table("corpus_lines")
    )
    predictions = save_table(
        flag_held_out(predictions, held_out), f"{output}/predictions"
    )
    _save_and_log_scores(evaluate_boundaries(predictions, held_out), f"{output}/scores")
    return predictions


def line_topic_classifier(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the topic of each line, and save the model, predictions and held-out accuracy."""
    data = DataFolder(spark, data_dir)
    output = output or new_temp_path(spark, "line-topics")
    lines = deduplicate_lines(data.table("corpus_lines"))
    dictionary = data.dictionary()
    training, held_out = split_labels(data.table("line_labels"), "topic")

    TopicClassifier.train(lines, training, dictionary).save(f"{output}/model")
    predictions = TopicClassifier.load(spark, f"{output}/model").predict(
        lines, dictionary
    )
    predictions = save_table(
        flag_held_out(predictions, held_out), f"{output}/predictions"
    )
    _save_and_log_scores(evaluate_topics(predictions, held_out), f"{output}/scores")
    return predictions


def file_topics(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save a topic model, and return each file's topic distribution with the top words per topic."""
    data = DataFolder(spark, data_dir)
    counts = checkpoint(
        word_frequencies(data.file_lines(), data.dictionary(), by=["file_path"])
    )
    model = TopicModel.fit(counts)
    if model is None:
        default_topic_exprs = (
            "0 AS theme",
            "1D AS weight",
            "cast(array() AS array<string>) AS top_words",
        )
        return (
            counts.select("file_path")
            .distinct()
            .selectExpr("file_path", *default_topic_exprs)
        )
    model.save(output or new_temp_path(spark, "file-themes"))
    top_words_per_topic = F.broadcast(model.top_words())
    return (
        model.mixtures(counts)
        .join(top_words_per_topic, "theme")
        .select("file_path", "theme", "weight", "top_words")
    )


def similar_words(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save word vectors, and return the ten nearest neighbours of each frequent word."""
    data = DataFolder(spark, data_dir)
    word_vectors = vectors.train_word_vectors(data.lines(), data.dictionary())
    return vectors.find_nearest_neighbours(
        save_table(word_vectors, output or new_temp_path(spark, "word-vectors"))
    )


def _save_and_log_scores(scores: DataFrame, path: str) -> None:
    log.info(
        "held-out scores, saved to %s: %s",
        path,
        save_table(scores, path).first().asDict(),
    )
