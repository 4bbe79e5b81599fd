import pytest

from hantally import plans
from tests.compare import assert_same_rows, collect_rows
from tests.failures import losing_shuffle_output


@pytest.mark.parametrize(
    "report",
    [plans.rarest_words_first, plans.export_count_listings],
    ids=lambda f: f.__name__,
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, configure, report
):
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "24",
        }
    )
    expected = collect_rows(report(spark, sample_dir))
    with losing_shuffle_output(spark):
        assert_same_rows(collect_rows(report(spark, sample_dir)), expected)
