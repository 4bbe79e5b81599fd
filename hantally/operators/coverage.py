"""Dictionary coverage metrics: what the dictionaries match, miss and remove in a text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hantally.functions.text import is_han_word, normalize
from hantally.operators.counts import count_words
from hantally.operators.cursors import (
    decode,
    is_digit,
    is_han,
    is_numeral,
    explode_cursors,
    peek,
)
from hantally.operators.dictionary import LEXICON, STOP_WORDS, UNIT_WORDS, Dictionary
from hantally.operators.joins import grand_total, join_null_safe
from hantally.operators.lines import deduplicate_lines, repartition_by_size
from hantally.operators.matching import join_matches, drop_covered, match_entries
from hantally.operators.tokens import tokenize
from hantally.sources.storage import checkpoint

_ANY, _OUTSIDE_LEXICON, _OUTSIDE_SPANS = range(3)


def count_uncovered(lines: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count each Han character's occurrences outside any span (`cnt`) and overall (`total_cnt`).

    Characters that are always covered are omitted.
    """
    return (
        _classify_character_coverage(lines, dictionary)
        .groupBy(F.expr(f"{peek()} AS _character"))
        .agg(
            F.expr(f"count_if(_depth = {_OUTSIDE_SPANS}) AS cnt"),
            F.expr(f"count_if(_depth = {_ANY}) AS total_cnt"),
        )
        .where("cnt > 0")
        .selectExpr(f"{decode('_character')} AS word", "cnt", "total_cnt")
    )


def compute_coverage(
    lines: DataFrame, dictionary: Dictionary, by: Sequence[str]
) -> DataFrame:
    """Count the Han characters per group covered by a lexicon match, by only a numeral or unit, or by no span."""
    char_counts = (
        _classify_character_coverage(lines, dictionary, by)
        .groupBy(*by)
        .agg(
            F.expr(f"count_if(_depth = {_ANY}) AS han_chars"),
            F.expr(f"count_if(_depth = {_OUTSIDE_LEXICON}) AS other_chars"),
            F.expr(f"count_if(_depth = {_OUTSIDE_SPANS}) AS uncovered_chars"),
        )
    )
    all_groups = join_null_safe(lines.select(*by).distinct(), char_counts, by, "left")
    return all_groups.fillna(0, ["han_chars", "other_chars", "uncovered_chars"]).select(
        *by,
        "han_chars",
        F.expr("han_chars - other_chars AS lexicon_chars"),
        F.expr("other_chars - uncovered_chars AS quantity_chars"),
        "uncovered_chars",
        F.expr("try_divide(han_chars - uncovered_chars, han_chars) AS coverage"),
    )


def compute_entry_usage(lines: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Return the match count, line count and latest publication date for every lexicon entry."""
    keep_cols = ["line_id", "copies", "published_at"]
    distinct_lines = repartition_by_size(
        deduplicate_lines(lines, ["published_at"]), drawn_from=lines
    )
    usage = (
        match_entries(distinct_lines, dictionary.only(LEXICON), keep_cols)
        .groupBy("line_id", "word")
        .agg(
            F.sum("copies").alias("cnt"),
            F.max(F.to_date("published_at")).alias("last_day"),
        )
        .groupBy("word")
        .agg(
            F.sum("cnt").alias("cnt"),
            F.count("*").alias("n_lines"),
            F.max("last_day").alias("last_day"),
        )
    )
    return (
        dictionary.entries(LEXICON)
        .join(usage, "word", "left")
        .fillna(0, ["cnt", "n_lines"])
    )


def count_units(lines: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count how often each unit word directly follows a digit and how often it follows a Chinese numeral."""
    units = dictionary.only(UNIT_WORDS)
    after_digit = is_digit(peek(-1))
    after_numeral = is_numeral(peek(-1))
    cursors = explode_cursors(lines, normalize("text"), units.reach).where(
        f"{after_digit} OR {after_numeral}"
    )
    return (
        join_matches(cursors, units)
        .where("match IS NOT NULL")
        .groupBy(F.col("match").alias("word"))
        .agg(
            F.expr(f"count_if({after_digit}) AS after_digit"),
            F.expr(f"count_if({after_numeral}) AS after_numeral"),
            F.count("*").alias("cnt"),
        )
    )


def count_stop_words(lines: DataFrame, dictionary: Dictionary) -> DataFrame:
    """Count the tokens each stop word removes and their share of all tokens before removal."""
    tokens = tokenize(lines, dictionary.only(LEXICON, UNIT_WORDS))
    flagged_tokens = dictionary.part(STOP_WORDS).join(
        tokens, F.expr("word = entry"), "left"
    )
    # All other tokens are aggregated under a null key, so only the stop words are shuffled.
    counts = checkpoint(count_words(flagged_tokens.selectExpr("entry AS word")))
    removed_cnt = F.coalesce("cnt", F.lit(0))
    removed_share = F.coalesce(
        F.try_divide(removed_cnt, grand_total(counts)), F.lit(0.0)
    )
    return (
        dictionary.entries(STOP_WORDS)
        .join(counts, "word", "left")
        .select(
            "word",
            removed_cnt.alias("removed_cnt"),
            removed_share.alias("removed_share"),
        )
    )


def count_missed_words(
    lines: DataFrame, labels: DataFrame, dictionary: Dictionary
) -> DataFrame:
    """Return the manually annotated Han words that the tokenizer missed.

    `cnt` is the number of annotated occurrences, and `missed_cnt` is how many have no matching token.
    `labels` must have one row per `line_id`, with `word_ends` giving positions in the raw text.
    """
    # U+0130 is the only character that gets longer when lowercased, which would shift the positions.
    labeled_lines = checkpoint(
        deduplicate_lines(lines)
        .join(labels.where("word_ends IS NOT NULL"), "line_id")
        .selectExpr("line_id", "replace(text, 'İ', '_') AS text", "word_ends")
    )
    annotated_words = (
        labeled_lines.withColumn("characters", F.split("text", ""))
        .withColumn(
            "cuts",
            F.sort_array(
                F.array_distinct(F.filter("word_ends", lambda end_pos: end_pos > 0))
            ),
        )
        .selectExpr("*", "posexplode(cuts) AS (index, cut)")
        .selectExpr("*", "coalesce(get(cuts, index - 1), 0) + 1 AS start_pos")
        .selectExpr(
            "line_id",
            "start_pos",
            "array_join(slice(characters, start_pos, cut - start_pos + 1), '') AS word",
        )
        .where(is_han_word("word") & (F.length("word") > 1))
    )
    tokens = tokenize(
        labeled_lines, dictionary, keep=["line_id"], positions=True, shortest=2
    )
    return (
        annotated_words.join(
            tokens.withColumn("is_found", F.lit(True)),
            ["line_id", "start_pos", "word"],
            "left",
        )
        .groupBy("word")
        .agg(
            F.count("*").alias("cnt"),
            F.expr("count_if(is_found IS NULL) AS missed_cnt"),
        )
        .where("missed_cnt > 0")
    )


def _classify_character_coverage(
    lines: DataFrame, dictionary: Dictionary, keep: Sequence[str] = ()
) -> DataFrame:
    """Emit one cursor per Han character for each coverage level (`_depth`) that applies to it, in a single pass."""
    cursors = explode_cursors(lines, normalize("text"), dictionary.reach, keep).where(
        is_han(peek())
    )
    cursors = cursors.selectExpr(
        "*", f"explode(array({_ANY}, {_OUTSIDE_LEXICON})) AS _depth"
    )
    cursors = drop_covered(
        cursors, dictionary.only(LEXICON), only=f"_depth = {_OUTSIDE_LEXICON}"
    )
    depths_expr = f"""
        CASE WHEN _depth = {_ANY} THEN array({_ANY})
             WHEN {is_numeral(peek())} THEN array({_OUTSIDE_LEXICON})
             ELSE array({_OUTSIDE_LEXICON}, {_OUTSIDE_SPANS}) END
    """
    cursors = cursors.withColumn("_depth", F.explode(F.expr(depths_expr)))
    return drop_covered(
        cursors, dictionary.only(UNIT_WORDS), only=f"_depth = {_OUTSIDE_SPANS}"
    )
