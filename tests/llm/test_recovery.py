import pytest

import corpus_pipeline
from hantally.llm import queries
from tests.compare import assert_same_rows, collect_rows
from tests.failures import losing_shuffle_output

JOBS = [
    queries.exact_duplicates,
    queries.document_likelihoods,
    queries.token_shard_round_trip,
    corpus_pipeline.run,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, configure, job
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    expected = collect_rows(job(spark, sample_dir))
    with losing_shuffle_output(spark):
        assert_same_rows(collect_rows(job(spark, sample_dir)), expected)
