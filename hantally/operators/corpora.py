"""Compare word frequencies across corpora.

`counts` is a frequency table grouped by `corpus`; a null corpus is treated as a separate source. The table
may be heavily skewed toward one corpus or word, so totals use joins instead of window functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hantally.functions.numbers import exact_product
from hantally.functions.text import is_blank
from hantally.operators.counts import merge_counts
from hantally.operators.joins import LookupTable, grand_total, with_group_totals
from hantally.operators.matrices import compute_column_dot_products
from hantally.operators.ranking import count_order, top_n_per_group, with_row_number
from hantally.sources.storage import checkpoint

# Critical value of the log-likelihood ratio at p = 0.001.
KEYNESS_THRESHOLD = 10.83


def totals_by_corpus(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Count lines, blank lines, tokens and distinct words per corpus, plus a grand total row flagged `is_total`."""
    counts = checkpoint(counts)
    line_counts = checkpoint(
        lines.groupBy("corpus").agg(
            F.count("*").alias("n_lines"),
            F.count_if(is_blank("text")).alias("blank_lines"),
        )
    )
    word_aggs = F.sum("cnt").alias("token_total"), F.count("*").alias("vocabulary_size")
    per_corpus = line_counts.unionByName(
        counts.groupBy("corpus").agg(*word_aggs), allowMissingColumns=True
    )
    overall = line_counts.drop("corpus").unionByName(
        merge_counts(counts).agg(*word_aggs), allowMissingColumns=True
    )
    metric_cols = ("n_lines", "blank_lines", "token_total", "vocabulary_size")
    return (
        per_corpus.withColumn("is_total", F.lit(False))
        .unionByName(
            overall.withColumn("is_total", F.lit(True)), allowMissingColumns=True
        )
        .groupBy("is_total", "corpus")
        .agg(*(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in metric_cols))
    )


def top_words_with_share(counts: DataFrame, limit: int = 50) -> DataFrame:
    """Return the most frequent words in each corpus with their share of its tokens."""
    counts = checkpoint(counts)
    top_words = top_n_per_group(counts, count_order(), limit, by=["corpus"])
    return with_group_totals(
        top_words, ["corpus"], over=counts, corpus_total=F.col("cnt")
    ).selectExpr(
        "corpus", "rank_no", "word", "cnt", "cnt / corpus_total AS token_share"
    )


def compute_dispersion(counts: DataFrame) -> DataFrame:
    """Compute how far each word's distribution across corpora deviates from that of all tokens, in [0, 1).

    This is the total variation distance: half the sum of the absolute differences in share. It equals
    the sum of the positive differences, which only occur in corpora that contain the word, so the other
    corpora need no rows. `counts` must also have an `n_lines` column.
    """
    counts = checkpoint(counts)
    df = with_group_totals(counts, ["corpus"], corpus_total=F.col("cnt"))
    df = with_group_totals(df, ["word"], over=counts, word_total=F.col("cnt"))
    return (
        df.withColumn("total", grand_total(counts))
        .groupBy("word")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.sum("n_lines").alias("n_lines"),
            F.count("*").alias("n_corpora"),
            F.expr(
                "sum(greatest(cnt / word_total - corpus_total / total, 0D)) AS unevenness"
            ),
        )
    )


def extract_keywords(
    counts: DataFrame, min_count: int = 5, min_keyness: float = KEYNESS_THRESHOLD
) -> DataFrame:
    """Return the words overrepresented in each corpus relative to the rest, scored by log-likelihood ratio."""
    counts = checkpoint(counts)
    df = counts.where(F.col("cnt") >= min_count)
    df = with_group_totals(df, ["corpus"], over=counts, own_total=F.col("cnt"))
    df = with_group_totals(df, ["word"], over=counts, word_total=F.col("cnt"))
    keyness = """2 * (
        cnt * ln(cnt / (own_total * rate)) + if(rest_cnt = 0, 0, rest_cnt * ln(rest_cnt / (rest_total * rate)))
    )"""
    is_overused = exact_product(F.col("cnt"), F.col("rest_total")) > exact_product(
        F.col("rest_cnt"), F.col("own_total")
    )
    return (
        df.withColumn("total", grand_total(counts))
        .selectExpr(
            "*", "word_total - cnt AS rest_cnt", "total - own_total AS rest_total"
        )
        .selectExpr("*", "word_total / total AS rate")
        .where(is_overused)
        .selectExpr("corpus", "word", "cnt", "rest_cnt", f"{keyness} AS keyness")
        .where(F.col("keyness") >= min_keyness)
    )


def compute_corpus_similarity(counts: DataFrame) -> DataFrame:
    """Compute the shared word count, Jaccard index and cosine similarity for each pair of non-null corpora.

    Word-level work uses a tiled matrix product; only the final report has one row per pair.
    """
    counts = checkpoint(counts.where("corpus IS NOT NULL"))
    sizes = counts.groupBy("corpus").agg(
        F.count("*").alias("size"), F.expr("sqrt(sum(double(cnt) * cnt)) AS norm")
    )
    corpora = LookupTable.measure(
        with_row_number(sizes, ["corpus"]).selectExpr(
            "corpus", "size", "norm", "rank_no - 1 AS col"
        )
    )
    dot_products = compute_column_dot_products(
        corpora.join(counts, ["corpus"]).selectExpr(
            "word AS row", "col", "cnt AS value"
        )
    )

    corpora_a, corpora_b = (
        corpora.table.toDF(*(f"{name}_{suffix}" for name in corpora.table.columns))
        for suffix in "ab"
    )
    return (
        corpora_b.where("col_b > 0")
        .selectExpr("*", "explode(sequence(0L, col_b - 1)) AS col_a")
        .join(corpora_a, "col_a")
        .join(dot_products, ["col_a", "col_b"], "left")
        .fillna(0, ["dot", "shared_rows"])
        .selectExpr(
            "corpus_a",
            "corpus_b",
            "shared_rows AS shared_words",
            "shared_rows / (size_a + size_b - shared_rows) AS jaccard",
            "dot / (norm_a * norm_b) AS cosine",
        )
    )
