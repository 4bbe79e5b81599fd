"""Batch job that processes a queue of word-frequency requests."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hantally.operators.dictionary import Dictionary
from hantally.operators.requests import answer_requests, validate_requests
from hantally.sources.storage import check_path_not_exists
from hantally.sources.tables import save_table


def serve_requests(
    requests: DataFrame,
    texts: DataFrame,
    output: str,
    dictionary: Dictionary = Dictionary(),
) -> DataFrame:
    """Write results to `<output>/answers`, and rejected requests with their reasons to `<output>/rejected`."""
    check_path_not_exists(requests.sparkSession, output)
    validated_df = validate_requests(requests, texts)
    validated_df.where("rejection IS NOT NULL").write.parquet(f"{output}/rejected")
    return save_table(
        answer_requests(validated_df, texts, dictionary), f"{output}/answers"
    )
