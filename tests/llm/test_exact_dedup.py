import duckdb
import pytest
from pyspark.sql import functions as F

from hantally.llm import exact_dedup, queries
from hantally.llm.exact_dedup import (
    DUPLICATE_GROUPS_SQL,
    drop_exact_duplicates,
    find_duplicate_groups,
)
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.frames import make_df
from tests.llm.documents import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    random_texts,
    with_conflicting_columns,
)


def colliding(content):
    return F.length(content) % 2


@pytest.mark.parametrize("digest", [exact_dedup.sha256, colliding])
def test_groups_by_content_regardless_of_hash_collisions(spark, as_if_large, digest):
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts(400, "ab \n", 6),
        "twice",
        "twice",
        "no id",
        "no  id",
        "tie",
        "tie",
    ]
    docs_df = make_docs_df(
        spark, texts, [*range(len(texts) - 6), -1, -1, 7, None, None, 9]
    )
    expected = (
        duckdb.from_arrow(docs_df.toArrow())
        .query("documents", DUPLICATE_GROUPS_SQL)
        .fetchall()
    )
    groups_df = find_duplicate_groups(
        with_conflicting_columns(docs_df, "kept", "salt").repartition(20), digest
    )
    assert_same_rows(
        collect_rows(groups_df.drop("digest")), [row[:-1] for row in expected]
    )


def test_hot_key_is_pre_aggregated_and_salted(spark):
    docs_df = spark.range(32_000, numPartitions=16).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'hot', string(id)) AS text"
    )
    salted_df = exact_dedup._aggregate_salted_groups(docs_df, exact_dedup.sha256)
    sizes = [row.n_members for row in salted_df.where("content = 'hot'").collect()]
    assert sum(sizes) == 16_000 and len(sizes) == 16 and max(sizes) < 1200
    assert salted_df.where("content != 'hot'").count() < 20


def test_dedup_keeps_one_full_row_per_group(spark):
    docs_df = with_conflicting_columns(
        make_docs_df(
            spark,
            ["a b", "a  b", "ab", "c", "c", None, "", "d"],
            [1, 2, 3, 4, 4, 6, 5, 1],
        )
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_same_rows(
        collect_rows(deduped_df.select("doc_id", "text")),
        [(2, "a  b"), (4, "c"), (5, ""), (1, "d")],
    )


def test_sample_matches_reference_sql(spark, sample_dir):
    assert assert_matches_sql(
        queries.exact_duplicates(spark, sample_dir), DUPLICATE_GROUPS_SQL, sample_dir
    )


def test_tie_breaking_is_independent_of_row_order(spark):
    rows = [(1, "same", f"source {i}") for i in range(20)]
    input_dfs = (
        make_df(spark, ordered_rows, "doc_id bigint, text string, source string")
        for ordered_rows in (rows, rows[::-1])
    )
    forward_df, reversed_df = (
        drop_exact_duplicates(df.withColumn("tags", F.create_map("text", "source")))
        for df in input_dfs
    )
    assert forward_df.collect() == reversed_df.collect()
