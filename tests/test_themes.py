"""Compare the blockwise LDA topic model with MLlib's implementation on synthetic word counts."""

import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from hantally.learning import themes
from hantally.learning.dirichlet import fit_lda, infer_topic_distributions
from hantally.learning.themes import TopicModel
from hantally.sources.storage import checkpoint
from tests.compare import assert_same_rows, collect_rows
from tests.frames import make_df

VOCAB_SIZE = 300


def generate_file_term_counts(n_files):
    rng = random.Random(5)
    for n in range(n_files):
        terms = rng.sample(range(VOCAB_SIZE), rng.choice([1, 3, 20, 30, VOCAB_SIZE]))
        yield f"file{n}", {
            term: rng.randint(1, 9) if term % 3 == n % 3 else 1 for term in terms
        }


@pytest.mark.parametrize("n_files, seed", [(90, 0), (1, -7)])
def test_blockwise_lda_matches_mllib_model_and_topic_distributions(
    spark, configure, n_files, seed
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rows = [
        (path, SparseVector(VOCAB_SIZE, counts))
        for path, counts in generate_file_term_counts(n_files)
    ]
    features_df = checkpoint(
        spark.createDataFrame(rows, ["file_path", "features"]).repartition(3)
    )
    unwrapped_df = features_df.withColumn("features", F.unwrap_udt("features"))
    lda = LDA(k=3, maxIter=4, subsamplingRate=1.0, learningOffset=1.0, seed=seed)
    mllib_model = lda.fit(features_df)
    model = fit_lda(lda, unwrapped_df, VOCAB_SIZE)

    np.testing.assert_allclose(
        model.topicsMatrix().toArray(), mllib_model.topicsMatrix().toArray(), rtol=1e-8
    )
    np.testing.assert_allclose(
        model.estimatedDocConcentration(),
        mllib_model.estimatedDocConcentration(),
        rtol=1e-8,
    )
    assert (model.getMaxIter(), model.getSeed()) == (4, seed)
    expected_distributions = {
        row.file_path: pytest.approx(list(row[-1]), rel=1e-8)
        for row in mllib_model.transform(features_df).collect()
    }
    assert (
        dict(infer_topic_distributions(model, unwrapped_df).collect())
        == expected_distributions
    )


def test_builds_count_vectors_once_and_runs_no_mllib_iterations(
    spark, monkeypatch, tmp_path
):
    build_calls = []
    mllib_iterations = []
    original_build = themes._count_vectors
    original_fit = LDA._fit
    monkeypatch.setattr(
        themes,
        "_count_vectors",
        lambda *args: build_calls.append(args) or original_build(*args),
    )
    monkeypatch.setattr(
        LDA,
        "_fit",
        lambda lda, df: mllib_iterations.append(lda.getMaxIter())
        or original_fit(lda, df),
    )
    rows = [
        (path, f"word{term}", cnt)
        for path, term_counts in generate_file_term_counts(30)
        for term, cnt in term_counts.items()
    ]
    counts_df = checkpoint(
        make_df(spark, rows, "file_path string, word string, cnt bigint")
    )
    model = TopicModel.fit(counts_df, iterations=1)
    distributions = collect_rows(model.mixtures(counts_df))
    assert (len(build_calls), sum(mllib_iterations), len(distributions)) == (
        1,
        0,
        30 * 6,
    )

    model.save(f"{tmp_path}/model")
    for topic_model in model, TopicModel.load(spark, f"{tmp_path}/model"):
        single_file_rows = collect_rows(
            topic_model.mixtures(counts_df.where("file_path = 'file4'"))
        )
        assert_same_rows(
            single_file_rows, [row for row in distributions if row[0] == "file4"]
        )
