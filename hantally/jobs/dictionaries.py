"""Jobs that clean and update the stored word lists."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hantally.operators.dictionary import DICTIONARY_NAMES, Dictionary
from hantally.operators.edits import (
    STATE_SCHEMA,
    audit_word_lists,
    initial_states,
    latest_states,
    validate_edits,
)
from hantally.sources.storage import checkpoint, check_path_not_exists
from hantally.sources.store import TableSpec, TableStore
from hantally.sources.tables import SCHEMAS


def clean_word_lists(word_lists: Mapping[str, DataFrame], output: str) -> DataFrame:
    """Write each list's valid, deduplicated words to `<output>/<name>.parquet` and return the audit results."""
    audit_df = audit_word_lists(word_lists)
    check_path_not_exists(audit_df.sparkSession, output)
    audit_df = checkpoint(audit_df)
    valid_df = audit_df.where(F.col("status").isin("ok", "stopped"))
    for name in word_lists:
        valid_df.where(F.col("dict_name") == name).select("word").write.parquet(
            f"{output}/{name}.parquet"
        )
    return audit_df


class DictionaryStore:
    """Stores the three word lists in one table and applies edits as upserts.

    A deleted word is kept as a tombstone with its deletion time, so late, out-of-order or
    duplicate edits do not change the result.
    """

    TABLES = {
        "states": TableSpec(STATE_SCHEMA, latest_states),
        "quarantine": TableSpec(
            f"{SCHEMAS['dictionary_edits']}, reason string",
            lambda edits: edits.distinct(),
        ),
    }

    def __init__(self, spark: SparkSession, root: str):
        self.store = TableStore(spark, root, self.TABLES)

    def start_from(self, word_lists: Mapping[str, DataFrame]) -> None:
        """Initialize the store with the unedited word lists. No-op if already initialized."""
        self.store.commit({"states": initial_states(word_lists)}, source="start")

    def apply(self, edits: DataFrame) -> None:
        states_df, invalid_df = validate_edits(edits)
        self.store.commit(
            {"states": states_df, "quarantine": invalid_df},
            "edits",
            self.store.next_sequence("edits"),
        )

    def words(self) -> DataFrame:
        """Return `dict_name`, `word` and `last_edit_id` for every active word."""
        return (
            self.store.read("states")
            .where("present")
            .selectExpr("dict_name", "word", "edit_id AS last_edit_id")
        )

    def invalid_edits(self) -> DataFrame:
        return self.store.read("quarantine")

    def dictionary(self) -> Dictionary:
        words = self.words()
        return Dictionary.of(
            **{
                name: words.where(F.col("dict_name") == name)
                for name in DICTIONARY_NAMES
            }
        )
