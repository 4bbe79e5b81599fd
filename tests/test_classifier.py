"""Tests for topic prediction: bounded task sizes and models too large to broadcast."""

import random
from itertools import product

from hantally import Dictionary
from hantally.learning.classifier import TopicClassifier
from tests.compare import assert_same_rows, collect_rows
from tests.frames import (
    make_df,
    make_lines_df,
    get_physical_plan,
    get_repartition_counts,
)

LABELS_SCHEMA = "line_id bigint, topic string"


def test_partition_count_scales_with_input_size(spark, n_portions):
    lines = make_lines_df(spark, ["abcd " * 20] * n_portions)
    model = TopicClassifier.train(
        lines, make_df(spark, [(0, "x")], LABELS_SCHEMA), Dictionary()
    )
    predictions = model.predict(lines, Dictionary())
    assert get_repartition_counts(predictions) == [n_portions]
    assert sorted(collect_rows(predictions)) == [
        (line_id, "x") for line_id in range(n_portions)
    ]


def test_large_model_still_broadcasts_frequent_words(spark, configure):
    rng = random.Random(0)
    words = [*map("".join, product("abcdefghij", repeat=2)), *map(str, range(300))]
    texts = [
        " ".join(rng.choices(words, [1 / rank for rank in range(1, 401)], k=4) * 2)
        for _ in range(300)
    ]
    lines = make_lines_df(spark, [*texts, "unseen", "", None])
    labels = make_df(
        spark, [(line_id, rng.choice("xyz")) for line_id in range(200)], LABELS_SCHEMA
    )
    model = TopicClassifier.train(lines, labels, Dictionary())
    expected = collect_rows(model.predict(lines, Dictionary()))
    configure(
        {
            "spark.hantally.broadcastLimit": "8000",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    result = model.predict(lines, Dictionary())
    assert "BroadcastHashJoin [word" in get_physical_plan(
        result
    ) and "rare_word" in get_physical_plan(result)
    assert_same_rows(collect_rows(result), expected)
