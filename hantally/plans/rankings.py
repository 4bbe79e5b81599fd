"""Word count and frequency ranking reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hantally.jobs.requests import serve_requests
from hantally.jobs.word_count import count_column, top_words
from hantally.operators import corpora, distributions, requests
from hantally.operators.ranking import check_not_negative, top_n
from hantally.plans.inputs import DataFolder
from hantally.sources.storage import new_temp_path
from hantally.sources.tables import ensure_parallelism


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unsorted word frequencies of the corpus lines."""
    return DataFolder(spark, data_dir).counts()


def top_words_of_length(
    spark: SparkSession,
    data_dir: str,
    length: int = 2,
    limit: int = 50,
    output: str | None = None,
) -> DataFrame:
    """Return the most frequent words of the given length with the vocabulary size, and save the full ranking."""
    check_not_negative(length=length, limit=limit)
    data = DataFolder(spark, data_dir)
    return top_words(
        data.lines(),
        output or new_temp_path(spark, "top-words"),
        data.dictionary(),
        length,
        limit,
    )


def rarest_words_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the entire vocabulary by ascending count."""
    return top_n(word_counts(spark, data_dir), limit=0, ascending=True).select(
        "rank_no", "word", "cnt"
    )


def top_words_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 words overall and for each length from one to seven characters."""
    return distributions.top_words_per_length(word_counts(spark, data_dir))


def top_words_per_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 words of each corpus with their share of its tokens."""
    return corpora.top_words_with_share(DataFolder(spark, data_dir).counts("corpus"))


def table_column_word_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count words in the documents table per language, without dictionaries, and save them as a new table."""
    documents = ensure_parallelism(DataFolder(spark, data_dir).table("documents"))
    return count_column(
        documents, "text", output or new_temp_path(spark, "column-counts"), by=["lang"]
    )


def answer_count_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the ranked results of each queued request, and save the results and rejected requests."""
    data = DataFolder(spark, data_dir)
    output = output or new_temp_path(spark, "requests")
    return serve_requests(
        data.table("count_requests"), _load_input_texts(data), output, data.dictionary()
    )


def count_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's validation status, input token count and number of matching words."""
    data = DataFolder(spark, data_dir)
    texts = _load_input_texts(data)
    validated_requests = requests.validate_requests(data.table("count_requests"), texts)
    return requests.compute_request_outcomes(
        validated_requests, texts, data.dictionary()
    )


def _load_input_texts(data: DataFolder) -> DataFrame:
    return ensure_parallelism(
        requests.union_input_texts(data.table("corpus_lines"), data.table("text_files"))
    )
