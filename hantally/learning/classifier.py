"""Multinomial naive Bayes classifier that assigns a topic to each line from its word counts.

The model is a DataFrame, so it retains every training word regardless of vocabulary size. Each topic's
word counts are smoothed in proportion to the topic's size. A word therefore contributes only to the
topics it occurred in, which keeps the weights table sparse. Weights are fixed-point integers (millionths),
so sums are exact and order-independent, and identical bags of tokens always get the same topic.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hantally.operators.counts import word_frequencies
from hantally.operators.dictionary import Dictionary
from hantally.operators.joins import LookupTable, grand_total, with_group_totals
from hantally.operators.lines import repartition_by_size
from hantally.operators.tokens import tokenize
from hantally.sources.storage import checkpoint


@dataclass(frozen=True)
class TopicClassifier:
    """Naive Bayes model with log `weights` per `word` and `topic`, and log `priors` per `topic`.

    Priors are relative to the most frequent topic, whose log prior is 0.
    """

    weights: DataFrame
    priors: DataFrame

    @classmethod
    def train(
        cls,
        lines: DataFrame,
        labels: DataFrame,
        dictionary: Dictionary,
        smoothing: float = 8.0,
    ) -> TopicClassifier:
        """Train on the `topic` column of `labels`. `line_id` must be unique in both DataFrames.

        Each word gets a pseudo-count of `smoothing`, split across topics in proportion to their size.
        """
        examples = checkpoint(lines.join(labels, "line_id").select("topic", "text"))
        counts = checkpoint(word_frequencies(examples, dictionary, by=["topic"]))
        pseudo_count = smoothing * F.col("topic_total") / grand_total(counts)
        weights = with_group_totals(counts, ["topic"], topic_total=F.col("cnt")).select(
            "word",
            "topic",
            _to_fixed_point(F.log1p(F.col("cnt") / pseudo_count)).alias("weight"),
        )
        topic_counts = examples.groupBy("topic").count()
        log_prior = F.ln(F.col("count") / topic_counts.agg(F.max("count")).scalar())
        return cls(
            weights,
            topic_counts.select("topic", _to_fixed_point(log_prior).alias("prior")),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicClassifier:
        return cls(
            spark.read.schema("word string, topic string, weight bigint").parquet(
                f"{path}/weights"
            ),
            spark.read.schema("topic string, prior bigint").parquet(f"{path}/priors"),
        )

    def save(self, path: str) -> None:
        self.weights.write.parquet(f"{path}/weights")
        self.priors.write.parquet(f"{path}/priors")

    def predict(self, lines: DataFrame, dictionary: Dictionary) -> DataFrame:
        """Return `line_id` and `topic` per line. The topic is null if the line has no tokens or the model is empty."""
        tokens = tokenize(repartition_by_size(lines), dictionary, keep=["line_id"])
        weights_lookup = LookupTable.measure(
            LookupTable.measure(self.priors).join(self.weights, ["topic"])
        )
        majority_topic = self.priors.where("prior = 0").agg(F.min("topic")).scalar()
        # Weights are positive, so among topics with no matching token, only the majority topic can score highest.
        topic = F.when(F.col("best.score") > 0, F.col("best.topic")).otherwise(
            majority_topic
        )
        predictions = (
            _join_token_weights(tokens, weights_lookup)
            .groupBy("line_id", "topic")
            .agg(F.expr("sum(weight) + max(prior) AS score"))
            .groupBy("line_id")
            .agg(F.max(F.struct("score", "topic")).alias("best"))
            .select("line_id", topic.alias("topic"))
        )
        return lines.select("line_id").join(predictions, "line_id", "left")


def evaluate_topics(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute `accuracy` and the majority-class `baseline` on the labelled lines."""
    return (
        predictions.join(labels.withColumnRenamed("topic", "truth"), "line_id")
        .groupBy("truth")
        .agg(F.count("*").alias("n"), F.expr("count_if(topic = truth) AS hits"))
        .selectExpr(
            "coalesce(sum(n), 0) AS n_lines",
            "sum(hits) / sum(n) AS accuracy",
            "max(n) / sum(n) AS baseline",
        )
    )


def _join_token_weights(tokens: DataFrame, weights_lookup: LookupTable) -> DataFrame:
    """Return rows of `line_id`, `topic`, `prior` and a `weight` to sum. Out-of-vocabulary words get a null topic.

    If the model is too large to broadcast, common words are still broadcast and only rare tokens need a shuffle join.
    """
    if weights_lookup.is_broadcast:
        return weights_lookup.join(tokens, ["word"], "left")
    total_weight = F.sum("weight").over(Window.partitionBy("word"))
    common_weights, rare_weights = LookupTable.measure(
        weights_lookup.table.withColumn("demand", total_weight)
    ).split("demand")
    rare_weights = rare_weights.table.select(
        *(
            F.col(name).alias(f"rare_{name}")
            for name in ("word", "topic", "weight", "prior")
        )
    )
    # Partial sums for common words pass through the merge join unmatched, keyed by line ID to avoid null-key skew.
    return (
        common_weights.join(tokens, ["word"], "left")
        .groupBy("line_id", "topic", F.expr("if(topic IS NULL, word, NULL) AS word"))
        .agg(
            F.sum("weight").alias("weight"),
            F.max("prior").alias("prior"),
            F.count("*").alias("cnt"),
        )
        .join(
            rare_weights.hint("merge"),
            F.expr("coalesce(word, string(line_id)) = rare_word AND word IS NOT NULL"),
            "left",
        )
        .selectExpr(
            "line_id",
            "coalesce(topic, rare_topic) AS topic",
            "coalesce(weight, cnt * rare_weight) AS weight",
            "coalesce(prior, rare_prior) AS prior",
        )
    )


def _to_fixed_point(value: Column) -> Column:
    return F.round(value * 1e6).cast("bigint")
