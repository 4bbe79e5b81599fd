"""Batch processing of word-frequency requests in a single pass over the text.

A request identifies its input by `is_select_file` and `doc`: a corpus, `full` for all lines, a file
or a folder. Requested text is tokenized once regardless of the number of requests, other text is
not tokenized at all, and requests for the same ranking share one sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hantally.functions.encoding import decode_utf8
from hantally.operators.counts import merge_counts, word_frequencies
from hantally.operators.dictionary import Dictionary
from hantally.operators.joins import LookupTable
from hantally.operators.lines import to_lines
from hantally.operators.ranking import SMALL_LIMIT_THRESHOLD, top_n_per_group
from hantally.sources.storage import checkpoint
from hantally.sources.text import DEFAULT_PRESET

DEFAULTS = {
    "doc": DEFAULT_PRESET,
    "is_select_file": False,
    "word_length": 0,
    "is_asc": False,
    "count_limit": 50,
}

_INPUT_KEYS = ["is_select_file", "doc"]
# Columns that identify a ranking. Short rankings are truncated before the full sort and the join to requests.
_RANKING_KEYS = [*_INPUT_KEYS, "word_length", "is_asc", "is_short"]


def union_input_texts(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Union corpus lines and files, adding the two `doc` values that select each row.

    `own` is the corpus or file path; `wider` is the default preset or the parent folder.
    """
    corpus_texts = lines.selectExpr(
        "false AS is_select_file",
        f"nullif(corpus, '{DEFAULT_PRESET}') AS own",
        f"'{DEFAULT_PRESET}' AS wider",
        "text",
    )
    folder = F.when(
        F.col("file_path").contains("/"),
        F.regexp_extract("file_path", r"(?s)\A(.*)/", 1),
    )
    file_texts = files.select(
        F.lit(True), "file_path", folder, decode_utf8(F.col("file_bytes"))
    )
    return corpus_texts.union(file_texts)


def validate_requests(requests: DataFrame, texts: DataFrame) -> DataFrame:
    """Fill in request defaults and add a `rejection` reason, which is null for valid requests."""
    inputs = texts.selectExpr(
        "is_select_file", "explode(array(own, wider)) AS doc", "true AS has_input"
    ).distinct()
    rejection_expr = """
        CASE WHEN word_length < 0 THEN 'bad_length'
             WHEN count_limit < 0 THEN 'bad_limit'
             WHEN has_input IS NULL THEN 'no_input' END
    """
    validated = (
        requests.fillna(DEFAULTS)
        .join(inputs, _INPUT_KEYS, "left")
        .withColumn("rejection", F.expr(rejection_expr))
    )
    return checkpoint(validated.drop("has_input"))


def answer_requests(
    validated: DataFrame, texts: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Return `request_id`, `rank_no`, `word` and `cnt` for the requests that were not rejected."""
    is_short = F.col("count_limit").between(1, SMALL_LIMIT_THRESHOLD)
    accepted = LookupTable.measure(
        validated.where("rejection IS NULL").withColumn("is_short", is_short)
    )
    requested_rankings = accepted.view(lambda df: df.select(*_RANKING_KEYS).distinct())
    counts = _explode_length_keys(_count_input_words(accepted, texts, dictionary))
    candidates = checkpoint(
        requested_rankings.join(counts, [*_INPUT_KEYS, "word_length"])
    )

    order = [F.expr("if(is_asc, cnt, -cnt)"), "word"]
    ranked = top_n_per_group(
        candidates.where("is_short"), order, SMALL_LIMIT_THRESHOLD, by=_RANKING_KEYS
    ).unionByName(
        top_n_per_group(candidates.where("NOT is_short"), order, 0, by=_RANKING_KEYS)
    )
    return (
        accepted.join(ranked, _RANKING_KEYS)
        .where("count_limit = 0 OR rank_no <= count_limit")
        .select("request_id", "rank_no", "word", "cnt")
    )


def compute_request_outcomes(
    validated: DataFrame, texts: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Return each request's `status`, input token count and number of distinct words of the requested length."""
    counts = _count_input_words(
        LookupTable.measure(validated.where("rejection IS NULL")), texts, dictionary
    )
    totals = checkpoint(
        _explode_length_keys(counts)
        .groupBy(*_INPUT_KEYS, "word_length")
        .agg(F.sum("cnt").alias("n_tokens"), F.count("*").alias("n_words"))
    )
    return (
        validated.join(
            totals.where("word_length = 0").select(*_INPUT_KEYS, "n_tokens"),
            _INPUT_KEYS,
            "left",
        )
        .join(totals.drop("n_tokens"), [*_INPUT_KEYS, "word_length"], "left")
        .selectExpr(
            "request_id",
            "coalesce(rejection, if(n_words IS NULL, 'empty', 'ok')) AS status",
            "if(rejection IS NULL, coalesce(n_tokens, 0), NULL) AS token_total",
            "if(rejection IS NULL, coalesce(n_words, 0), NULL) AS vocabulary_size",
        )
    )


def _count_input_words(
    accepted: LookupTable, texts: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Compute word frequencies for each requested input."""
    requested_inputs = accepted.view(
        lambda df: df.selectExpr("is_select_file AS wants_file", "doc").distinct()
    )
    for doc_col in ("own", "wider"):
        texts = requested_inputs.join(
            texts, F.expr(f"is_select_file = wants_file AND {doc_col} = doc"), "left"
        )
        texts = texts.drop(doc_col, "wants_file").withColumnRenamed("doc", doc_col)
    group_keys = ["is_select_file", "own", "wider"]
    lines = to_lines(
        texts.where("own IS NOT NULL OR wider IS NOT NULL"), "text", keep=group_keys
    )
    counts = word_frequencies(lines, dictionary, by=group_keys).selectExpr(
        "*", "explode(array(own, wider)) AS doc"
    )
    return merge_counts(counts.where("doc IS NOT NULL"), by=_INPUT_KEYS)


def _explode_length_keys(counts: DataFrame) -> DataFrame:
    """Emit each word with both `word_length` values that select it: 0 (any length) and its actual length."""
    return counts.selectExpr("*", "explode(array(0, length(word))) AS word_length")
