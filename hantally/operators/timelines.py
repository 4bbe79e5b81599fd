"""Time series of word counts by publication date.

`daily_counts` is a frequency table grouped by `pub_day`. Every window here runs over one row per
day, so its size is bounded by the date range regardless of the amount of text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hantally.functions.numbers import fraction_sort_key
from hantally.operators.counts import count_words
from hantally.operators.dictionary import Dictionary
from hantally.operators.joins import LookupTable
from hantally.operators.lines import with_publication_date
from hantally.operators.ranking import count_order, top_n_per_group
from hantally.operators.tokens import tokenize
from hantally.sources.storage import checkpoint

DAYS_PER_WEEK = 7


def compute_vocabulary_growth(daily_counts: DataFrame) -> DataFrame:
    """Count tokens, distinct words and new words per day, with cumulative token and vocabulary totals."""
    cumulative_window = Window.orderBy("pub_day")
    return (
        daily_counts.withColumn(
            "first_day", F.min("pub_day").over(Window.partitionBy("word"))
        )
        .groupBy("pub_day")
        .agg(
            F.sum("cnt").alias("token_total"),
            F.count("*").alias("day_vocabulary"),
            F.expr("count_if(pub_day = first_day) AS new_words"),
        )
        .withColumn("tokens_so_far", F.sum("token_total").over(cumulative_window))
        .withColumn("vocabulary_so_far", F.sum("new_words").over(cumulative_window))
    )


def find_trending_words(
    daily_counts: DataFrame, limit: int = 50, min_count: int = 5, min_lift: int = 3
) -> DataFrame:
    """Rank each day's words by `lift`, the ratio of their count to their daily mean over the prior seven days.

    Add-one smoothing is applied to the seven-day sum so that lift is also defined for new words.
    """
    prior_week_window = (
        Window.partitionBy("word")
        .orderBy(F.unix_date("pub_day"))
        .rangeBetween(-DAYS_PER_WEEK, -1)
    )
    scaled_count = DAYS_PER_WEEK * F.col("cnt")
    baseline = F.col("prior_cnt") + 1
    trending = (
        daily_counts.withColumn(
            "prior_cnt", F.coalesce(F.sum("cnt").over(prior_week_window), F.lit(0))
        )
        .where((F.col("cnt") >= min_count) & (scaled_count >= min_lift * baseline))
        .withColumns(
            {
                "lift": scaled_count / baseline,
                "exact_lift": fraction_sort_key(scaled_count, baseline),
            }
        )
    )
    ranked = top_n_per_group(
        trending, [F.desc("exact_lift"), "word"], limit, by=["pub_day"]
    )
    return ranked.select("pub_day", "rank_no", "word", "cnt", "prior_cnt", "lift")


def compute_top_n_turnover(daily_counts: DataFrame, limit: int = 50) -> DataFrame:
    """Return the words that enter or leave each day's top N, compared with the previous day that has data.

    `rank_before` is null for a word that enters, and `rank_after` is null for one that leaves.
    """
    daily_top_n = checkpoint(
        top_n_per_group(
            daily_counts, count_order(), limit, by=["pub_day"]
        ).withColumnRenamed("pub_day", "day")
    )
    return (
        daily_top_n.select("day")
        .distinct()
        .selectExpr("day AS pub_day", "lag(day) OVER (ORDER BY day) AS previous_day")
        .where("previous_day IS NOT NULL")
        .selectExpr("*", "explode(array(previous_day, pub_day)) AS day")
        .join(daily_top_n, "day")
        .groupBy("pub_day", "previous_day", "word")
        .agg(
            F.expr("max(if(day = previous_day, rank_no, NULL)) AS rank_before"),
            F.expr("max(if(day = pub_day, rank_no, NULL)) AS rank_after"),
        )
        .where("rank_before IS NULL OR rank_after IS NULL")
    )


def build_watchlist_timeline(
    lines: DataFrame, dictionary: Dictionary, watchlist: LookupTable
) -> DataFrame:
    """Return each watchlist word's count, rate and rolling seven-day sum for every day in the input's date range."""
    tokens = tokenize(
        with_publication_date(lines), dictionary, keep=["pub_day"]
    ).withColumnRenamed("word", "token")
    # Tokens outside the watchlist are counted under a null word, so daily totals still include them.
    daily_counts = checkpoint(
        count_words(
            watchlist.join(tokens, F.expr("token = word"), "left"), by=["pub_day"]
        )
    )
    daily_totals = daily_counts.groupBy("pub_day").agg(F.sum("cnt").alias("day_total"))
    date_spine = lines.selectExpr(
        "sequence(to_date(min(published_at)), to_date(max(published_at)))"
    ).scalar()
    rolling_week_window = (
        Window.partitionBy("word").orderBy("pub_day").rowsBetween(1 - DAYS_PER_WEEK, 0)
    )
    return (
        watchlist.table.withColumn("days", date_spine)
        .selectExpr("word", "explode(days) AS pub_day")
        .join(daily_counts, ["word", "pub_day"], "left")
        .fillna(0, "cnt")
        .join(daily_totals, "pub_day", "left")
        .select(
            "word",
            "pub_day",
            "cnt",
            F.expr("1e6 * cnt / day_total AS per_million"),
            F.sum("cnt").over(rolling_week_window).alias("week_cnt"),
        )
    )
