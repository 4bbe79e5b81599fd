"""Audit the word lists and apply an edit log to them.

`word_lists` maps the names `lexicon`, `unit_words` and `stop_words` to DataFrames with a `word` column.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hantally.functions.text import is_valid_entry, normalize
from hantally.operators.dictionary import (
    DICTIONARY_NAMES,
    STOP_WORDS,
    Dictionary,
    union_word_lists,
)
from hantally.operators.tokens import tokenize

# The state of one word in one list. `edited_at` and `edit_id` are null for unedited words.
STATE_SCHEMA = "dict_name string, word string, edited_at timestamp_ntz, edit_id bigint, present boolean"


def audit_word_lists(word_lists: Mapping[str, DataFrame]) -> DataFrame:
    """Return `n_rows` and a `status` (empty, unusable, stopped or ok) for each list and normalized word."""
    is_stop_list = F.col("dict_name") == STOP_WORDS
    status = (
        F.when(F.col("word") == "", "empty")
        .when(is_stop_list, "ok")
        .when(~is_valid_entry("word"), "unusable")
        .when(F.bool_or(is_stop_list).over(Window.partitionBy("word")), "stopped")
        .otherwise("ok")
    )
    words = (
        union_word_lists(word_lists)
        .groupBy("dict_name", "word")
        .agg(F.count("*").alias("n_rows"))
    )
    return words.withColumn("status", status)


def validate_edits(edits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split an edit log into the word states set by valid edits and the rejected edits with a `reason`."""
    reason = (
        F.when(
            ~F.coalesce("dict_name", F.lit("")).isin(*DICTIONARY_NAMES),
            "unknown_dictionary",
        )
        .when(~F.coalesce("op", F.lit("")).isin("add", "remove"), "unknown_op")
        .when(F.coalesce("word", F.lit("")) == "", "no_word")
    )
    validated = edits.withColumn("reason", reason)
    states = validated.where("reason IS NULL").select(
        "dict_name",
        normalize("word").alias("word"),
        "edited_at",
        "edit_id",
        F.expr("op = 'add' AS present"),
    )
    return states, validated.where("reason IS NOT NULL")


def initial_states(word_lists: Mapping[str, DataFrame]) -> DataFrame:
    """Return the state of every word before any edits are applied."""
    words = union_word_lists(word_lists).where("word != ''")
    null_edit_columns = (
        "cast(NULL AS timestamp_ntz) AS edited_at",
        "bigint(NULL) AS edit_id",
    )
    return words.selectExpr("*", *null_edit_columns, "true AS present")


def latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state for each list and word, breaking ties by the highest `edit_id`."""
    latest = F.max(F.struct("edited_at", "edit_id", "present")).alias("latest")
    return (
        states.groupBy("dict_name", "word")
        .agg(latest)
        .select("dict_name", "word", "latest.*")
    )


def build_temporal_dictionary(states: DataFrame, clock: str) -> Dictionary:
    """Build a dictionary that tokenizes each line using the entries valid at the timestamp in its `clock` column.

    Each state is valid until the word's next edit, so one point-in-time join handles all timestamps.
    """
    flag_updates = (
        F.max(F.when(F.col("dict_name") == name, F.struct("edit_id", "present")))[
            "present"
        ].alias(name)
        for name in DICTIONARY_NAMES
    )
    word_window = Window.partitionBy("word").orderBy("valid_from")
    periods = (
        states.groupBy("word", F.col("edited_at").alias("valid_from"))
        .agg(*flag_updates)
        .select(
            "word",
            "valid_from",
            F.lead("valid_from").over(word_window).alias("valid_to"),
            *(
                F.coalesce(F.last(name, True).over(word_window), F.lit(False)).alias(
                    name
                )
                for name in DICTIONARY_NAMES
            ),
        )
    )
    return Dictionary.of_flags(periods, clock)


def compute_edit_impact(
    lines: DataFrame, word_lists: Mapping[str, DataFrame], edits: DataFrame
) -> DataFrame:
    """Return the words whose counts change when the edits are applied, scanning the text only once."""
    before_ts = F.expr("TIMESTAMP_NTZ '2000-01-01'")
    after_ts = F.expr("TIMESTAMP_NTZ '2000-01-02'")
    final_states = latest_states(validate_edits(edits)[0]).withColumn(
        "edited_at", after_ts
    )
    dictionary = build_temporal_dictionary(
        initial_states(word_lists).unionByName(final_states), clock="moment"
    )
    duplicated_lines = lines.select(
        "text", F.explode(F.array(before_ts, after_ts)).alias("moment")
    )
    return (
        tokenize(duplicated_lines, dictionary, keep=["moment"])
        .groupBy("word")
        .agg(
            F.count_if(F.col("moment") == before_ts).alias("cnt_before"),
            F.count_if(F.col("moment") == after_ts).alias("cnt_after"),
        )
        .where("cnt_before != cnt_after")
    )
