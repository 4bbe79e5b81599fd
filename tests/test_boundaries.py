"""Tests for word boundary training and prediction: bounded task sizes and models too large to broadcast."""

import random

from hantally import Dictionary
from hantally.learning.boundaries import BoundaryModel
from hantally.sources.storage import checkpoint
from tests.compare import collect_rows
from tests.frames import (
    make_df,
    make_lines_df,
    get_repartition_counts,
    get_shuffle_keys,
)

LABELS_SCHEMA = "line_id bigint, word_ends array<int>"


def test_gaps_are_grouped_in_bounded_partitions_without_shuffle(spark, n_portions):
    lines = make_lines_df(spark, ["abcd " * 20] * n_portions)
    labels = make_df(
        spark, [(0, [4, 4, 5, 0, -1, None, 100, 101]), (1, None)], LABELS_SCHEMA
    )
    model = BoundaryModel.train(lines, labels, Dictionary())
    assert not any("position" in keys for keys in get_shuffle_keys(model.counts))
    assert collect_rows(model.counts.selectExpr("sum(n_gaps)", "sum(n_cuts)")) == [
        (4 * 2 * 99, 4 * 2)
    ]
    assert get_repartition_counts(model.segment(lines, Dictionary())) == [
        3 * n_portions
    ]


def test_model_over_broadcast_limit_gives_same_segments_with_one_shuffle_join(
    spark, configure
):
    rng = random.Random(0)
    alphabet = [chr(0x7000 + code) for code in range(60)]
    texts = [
        "".join(rng.choices(alphabet, [1 / rank for rank in range(1, 61)], k=20))
        for _ in range(300)
    ]
    lines = make_lines_df(spark, [*texts, alphabet[0], "", None])
    labels = make_df(
        spark,
        [(line_id, rng.sample(range(1, 21), 10)) for line_id in range(200)],
        LABELS_SCHEMA,
    )
    model = BoundaryModel(
        checkpoint(BoundaryModel.train(lines, labels, Dictionary()).counts)
    )
    expected = sorted(collect_rows(model.segment(lines, Dictionary())))
    configure({"spark.hantally.broadcastLimit": "20000"})
    result = model.segment(lines, Dictionary())
    assert [keys for keys in get_shuffle_keys(result) if keys != "line_id"] == [
        "description"
    ] * 2
    assert sorted(collect_rows(result)) == expected
