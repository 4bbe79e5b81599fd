"""Compare reports that have exact results with their SQL definitions or brute-force implementations."""

import pytest

from hantally import plans
from hantally.plans.sql import load_sql_definitions
from tests.compare import assert_matches_sql

SQL_DEFINITIONS = load_sql_definitions()


@pytest.mark.parametrize(
    "name", ["tokenize_lines", "top_words_of_length", "word_file_index"]
)
def test_report_matches_sql_on_sample_data(spark, sample_dir, name):
    assert assert_matches_sql(
        getattr(plans, name)(spark, sample_dir), SQL_DEFINITIONS[name], sample_dir
    )


@pytest.mark.parametrize(
    "name", ["answer_count_requests", "compare_saved_runs", "corpus_keywords"]
)
def test_report_matches_sql_with_broadcast_disabled(
    spark, awkward_dir, as_if_large, name
):
    assert assert_matches_sql(
        getattr(plans, name)(spark, awkward_dir), SQL_DEFINITIONS[name], awkward_dir
    )
