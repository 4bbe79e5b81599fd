import random

import numpy as np
import pyarrow as pa
import pytest

from hantally import Dictionary
from hantally.learning import vectors
from tests.compare import collect_rows
from tests.frames import make_lines_df


def test_top_k_returns_only_candidates_meeting_similarity_threshold():
    queries = pa.chunked_array([[[1.0]] * 3])
    candidates = pa.array([[0.1], [0.9], [0.5], [0.7]])
    query_indices, _, similarities = vectors._top_k_by_cosine(
        queries, candidates, 2, floors=np.array([0.0, 0.9, 1.0])
    )
    assert sorted(zip(query_indices, similarities)) == [(0, 0.7), (0, 0.9), (1, 0.9)]


def test_similarities_are_unchanged_when_vocabulary_exceeds_broadcast_limit(
    spark, configure
):
    rng = random.Random(0)
    texts = [
        " ".join(str(rng.randrange(10, 30)) for _ in range(rng.randrange(9)))
        for _ in range(80)
    ]

    def compute_similarity_matrix():
        vector_rows = sorted(
            collect_rows(
                vectors.train_word_vectors(
                    make_lines_df(spark, texts), Dictionary(), n_columns=16
                )
            )
        )
        matrix = np.array([vector for _, _, vector in vector_rows])
        return matrix @ matrix.T

    expected = compute_similarity_matrix()
    configure(
        {
            "spark.hantally.broadcastLimit": "0",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )
    assert expected.shape == (20, 20) and compute_similarity_matrix() == pytest.approx(
        expected
    )
