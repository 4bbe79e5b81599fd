"""Auditing and comparing the listings saved by earlier runs.

`listings` has one row per line: `run_id`, `line_no`, `layout` and `line_text`. The data may be
heavily skewed towards a single run, so no step sorts a whole run in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hantally.functions.layouts import parse_line
from hantally.operators.counts import MAX_INT32, merge_counts
from hantally.operators.joins import LookupTable
from hantally.operators.ranking import with_row_number, with_running_totals
from hantally.sources.storage import checkpoint

LINES_PER_BLOCK = 1 << 16


def parse_listings(listings: DataFrame) -> DataFrame:
    """Add `word`, `cnt` and `is_valid`. Saved runs used 32-bit counts, so a larger count is malformed."""
    parsed = listings.select("*", parse_line(F.col("layout"), F.col("line_text")))
    return parsed.selectExpr(
        "*", f"coalesce(word != '' AND cnt <= {MAX_INT32}, false) AS is_valid"
    )


def count_words_per_run(listings: DataFrame) -> DataFrame:
    """Build each run's frequency table from its valid lines."""
    return merge_counts(parse_listings(listings).where("is_valid"), by=["run_id"])


def audit_runs(
    listings: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Report each run's total and malformed lines, distinct and duplicate words, token total and sort order."""
    parsed = checkpoint(parse_listings(listings).drop("layout", "line_text"))
    valid_lines = parsed.where("is_valid")
    line_stats = parsed.groupBy("run_id").agg(
        F.count("*").alias("n_lines"),
        F.expr("count_if(NOT is_valid) AS malformed_lines"),
    )
    word_stats = (
        valid_lines.groupBy("run_id", "word")
        .agg(F.sum("cnt").alias("cnt"), F.count("*").alias("listed"))
        .groupBy("run_id")
        .agg(
            F.count("*").alias("vocabulary_size"),
            F.expr("count_if(listed > 1) AS repeated_words"),
            F.sum("cnt").alias("token_total"),
        )
    )
    audit = line_stats.join(word_stats, "run_id", "left").join(
        _detect_sort_orders(valid_lines, lines_per_block), "run_id", "left"
    )
    return audit.fillna(0).fillna("descending", "sort_order")


def compare_runs(listings: DataFrame) -> DataFrame:
    """Return the words whose count or rank differs between each run and the previous run.

    Words with equal counts share a rank. The before or after columns are null if that run lacks the word.
    """
    counts = checkpoint(count_words_per_run(listings))
    histogram = counts.groupBy("run_id", "cnt").agg(F.count("*").alias("n_words"))
    cumulative = with_running_totals(
        histogram, [F.desc("cnt")], by=["run_id"], reached=F.col("n_words")
    )
    rank_lookup = LookupTable.measure(
        cumulative.selectExpr("run_id", "cnt", "reached - n_words + 1 AS rank")
    )
    ranked = rank_lookup.join(counts, ["run_id", "cnt"])

    runs = with_row_number(listings.select("run_id").distinct(), ["run_id"])
    run_pairs = runs.selectExpr("run_id AS later", "rank_no").join(
        runs.selectExpr("run_id AS earlier", "rank_no + 1 AS rank_no"), "rank_no"
    )
    pair_lookup = LookupTable.measure(
        run_pairs.selectExpr(
            "earlier", "later", "explode(array(earlier, later)) AS run_id"
        )
    )
    pivot_columns = (
        F.expr(f"max(if(run_id = {run_col}, {metric}, NULL)) AS {metric}_{suffix}")
        for metric in ("cnt", "rank")
        for run_col, suffix in (("earlier", "before"), ("later", "after"))
    )
    return (
        pair_lookup.join(ranked, ["run_id"])
        .groupBy("later", "word", "earlier")
        .agg(*pivot_columns)
        .where("NOT (cnt_before <=> cnt_after AND rank_before <=> rank_after)")
        .withColumnsRenamed({"later": "run_id", "earlier": "previous_run_id"})
    )


def _detect_sort_orders(valid_lines: DataFrame, lines_per_block: int) -> DataFrame:
    """Detect each run's sort order by comparing adjacent lines within blocks, then across block boundaries."""
    block_window = Window.partitionBy("run_id", "block").orderBy("line_no")
    block_stats = (
        valid_lines.selectExpr(
            "run_id", "line_no", "cnt", f"line_no div {lines_per_block} AS block"
        )
        .withColumn("step", F.col("cnt") - F.lag("cnt").over(block_window))
        .groupBy("run_id", "block")
        .agg(
            F.max("step").alias("rise"),
            F.min("step").alias("fall"),
            F.min_by("cnt", "line_no").alias("first_cnt"),
            F.max_by("cnt", "line_no").alias("last_cnt"),
        )
    )
    sort_order_expr = """
        CASE WHEN max(greatest(rise, step, 0)) = 0 THEN 'descending'
             WHEN min(least(fall, step, 0)) = 0 THEN 'ascending'
             ELSE 'unsorted' END
    """
    boundary_delta = F.col("first_cnt") - F.lag("last_cnt").over(
        Window.partitionBy("run_id").orderBy("block")
    )
    return (
        block_stats.withColumn("step", boundary_delta)
        .groupBy("run_id")
        .agg(F.expr(sort_order_expr).alias("sort_order"))
    )
