import pytest

import corpus_pipeline
from hantally.llm import queries
from hantally.sources.tables import SCHEMAS
from tests.frames import make_df
from tests.llm.documents import (
    collect_sorted_by_id,
    random_prose,
    with_conflicting_columns,
)
from tests.llm.test_packing import assert_valid_packing

QUERIES = [
    queries.piece_round_trip,
    queries.document_languages,
    queries.document_likelihoods,
    queries.exact_duplicates,
    queries.token_shard_round_trip,
    queries.packed_pieces,
    queries.near_duplicates,
    queries.personal_data,
]
NULL_AND_DUPLICATE_ROWS = (
    [(None,) * 5] * 2
    + [(1, "some text", "en", None, None)] * 2
    + [(1, "", None, "s", 0)]
)


def write_data_folder(spark, path, rows):
    docs_df = with_conflicting_columns(
        make_df(spark, rows, SCHEMAS["documents"]), "score", "held_out"
    )
    docs_df.write.parquet(f"{path}/documents.parquet")
    return str(path)


def test_each_stage_produces_expected_output(spark, tmp_path):
    long_text = random_prose(3000, 1)
    # The email address is synthetic.
    pii_text = random_prose(50, 2) + " x@example.com"
    texts = [
        long_text,
        long_text.replace(" ", "  "),
        long_text + " onon",
        None,
        "12 34",
        pii_text,
        random_prose(40, 3),
    ]
    rows = [(i, text, "en", "source", len(text or "")) for i, text in enumerate(texts)]
    data_dir = write_data_folder(
        spark,
        tmp_path,
        [*rows, rows[-1], (None, random_prose(40, 4), None, None, None)],
    )
    pieces_df = corpus_pipeline.run(spark, data_dir, f"{data_dir}/out")

    stage_dfs = [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage_df.dtypes == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        for stage_df in stage_dfs
    )
    doc_ids_by_stage = [
        [row["doc_id"] for row in collect_sorted_by_id(stage_df)]
        for stage_df in stage_dfs
    ]
    assert doc_ids_by_stage == [
        [0, 1, 2, 5, 6, 6, None],
        [1, 2, 5, 6, None],
        [1, 5, 6, None],
        [1, 5, 6, None],
    ]
    expected = pii_text.replace("x@example.com", "[EMAIL]")
    assert stage_dfs[-1].where("doc_id = 5").select("text", "n_chars").first() == (
        expected,
        len(expected),
    )
    assert {piece.doc_id for piece in pieces_df.collect()} == {1, 5, 6, None}


def test_retains_and_packs_clean_sample_documents(
    spark, sample_dir, sample_docs, tmp_path, library_ids
):
    pieces = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    assert spark.read.parquet(f"{tmp_path}/language_id").count() == len(sample_docs)
    cleaned_docs = spark.read.parquet(f"{tmp_path}/pii").collect()
    assert (
        0.8 * len(sample_docs)
        < len(cleaned_docs)
        < len({doc["text"] for doc in sample_docs})
    )
    assert_valid_packing(
        pieces, {doc.doc_id: library_ids(doc.text) for doc in cleaned_docs}
    )


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, [])).collect()
        == []
    )


@pytest.mark.parametrize(
    "rows", [[], NULL_AND_DUPLICATE_ROWS], ids=["empty", "nulls-and-repeats"]
)
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_returns_one_row_per_input_row(spark, tmp_path, query, rows):
    result = collect_sorted_by_id(
        query(spark, write_data_folder(spark, tmp_path, rows))
    )
    assert [row["doc_id"] for row in result] == [1, 1, 1, None, None][: len(rows)]
