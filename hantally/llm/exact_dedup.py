"""Exact deduplication that tolerates heavy skew, where one text makes up much of the corpus.

Texts are duplicates if they are identical after removing ASCII whitespace. Each group keeps its longest
text, measured in code points before whitespace removal, with ties broken by the smallest `doc_id`.

Duplicates are aggregated in three stages: within each task, in salted groups after a shuffle, and
globally across the best rows of the salted groups. Every stage groups by both digest and full
content, so a hash collision never merges different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hantally.llm.expressions import coalesce_empty
from hantally.llm.rows import id_sort_fields, select_rows_by_key
from hantally.sources.storage import new_temp_path
from hantally.sources.tables import save_table

# A salted group covers 1/N of the ids in N input partitions, so it holds at most about one partition's rows.
_NUM_SALTS = 8
# Size of the duplicate-digest bitmap filter in 64-bit words, which bounds the size of its broadcast.
_FILTER_WORDS = 1 << 21

# Equivalent DuckDB query, used as an independent reference implementation in tests.
DUPLICATE_GROUPS_SQL = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id, count(*) OVER (PARTITION BY content) AS group_size,
       row_number() OVER ranked = 1 AS kept, sha256(content) AS text_sha256
FROM texts
WINDOW ranked AS (PARTITION BY content ORDER BY n_chars DESC, doc_id NULLS LAST)
"""


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def find_duplicate_groups(
    docs: DataFrame, hash_fn: Callable[[Column], Column] = sha256
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and the `digest` of the normalized content for every row.

    Null, empty and whitespace-only texts form one group. Exactly one row per group is kept, even if rows tie fully.
    """
    salted_groups = _aggregate_salted_groups(docs, hash_fn)
    winners = _merge_salted_groups(salted_groups).select(
        F.explode("group_nos").alias("group_no"), "winner", "group_size"
    )
    winner_index = F.array_position("members", F.struct("winner.best.doc_id")) - 1
    kept_index = F.when(F.col("group_no") == F.col("winner.group_no"), winner_index)
    return (
        salted_groups.select("group_no", "digest", "members")
        .join(winners, "group_no")
        .withColumn("kept_place", kept_index)
        .selectExpr(
            "winner.best.doc_id AS keep_id",
            "group_size",
            "digest",
            "kept_place",
            "posexplode(members)",
        )
        .selectExpr(
            "col.doc_id",
            "keep_id",
            "group_size",
            "pos <=> kept_place AS kept",
            "digest",
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that `find_duplicate_groups` marks as kept, with all their columns."""
    return select_rows_by_key(
        docs,
        _merge_salted_groups(_aggregate_salted_groups(docs, sha256)).select(
            "winner.best.row_key"
        ),
    )


def _aggregate_salted_groups(
    docs: DataFrame, hash_fn: Callable[[Column], Column]
) -> DataFrame:
    """Aggregate to one row per content and salt, with the group's `best` row and all its `members`.

    Spark's partial aggregation is the map-side stage: however many duplicates a task reads, it shuffles
    the content only once per salt.
    """
    salt = F.struct(
        F.floor(F.spark_partition_id() / _NUM_SALTS),
        F.pmod(F.xxhash64("rank.doc_id"), F.lit(_NUM_SALTS)),
    )
    normalized = docs.select(
        F.regexp_replace(coalesce_empty(), r"[\x20\x09-\x0D]+", "").alias("content"),
        F.struct(
            (-F.length(coalesce_empty())).alias("shortness"), *id_sort_fields()
        ).alias("rank"),
    ).withColumn("digest", hash_fn(F.col("content")))
    groups = (
        _filter_duplicate_candidates(normalized)
        .withColumn("salt", salt)
        .groupBy("digest", "salt", "content")
        .agg(
            F.min("rank").alias("best"),
            F.collect_list(F.struct("rank.doc_id")).alias("members"),
        )
        .withColumns(
            {
                "n_members": F.size("members"),
                "group_no": F.monotonically_increasing_id(),
            }
        )
    )
    return save_table(groups, new_temp_path(docs.sparkSession, "salted-groups"))


def _filter_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Set `content` to null for rows whose digest is known to be unique, since they need no comparison.

    A first pass sets a bit in a fixed-size bitmap for each slot that two or more rows hash to. False positives
    only retain content unnecessarily, and most of the text usually stays out of all three aggregation stages.
    """
    slot = F.pmod(F.xxhash64("digest"), F.lit(64 * _FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (slot % 64).cast("int")
    )
    with_slots = df.withColumns({"word": F.shiftright(slot, 6), "bit": bit_mask})
    shared_slots = with_slots.groupBy("word", "bit").count().where("count > 1")
    bitmap = shared_slots.groupBy("word").agg(F.bit_or("bit").alias("bits"))
    is_candidate = F.col("bits").bitwiseAND(F.col("bit")) != 0
    return with_slots.join(F.broadcast(bitmap), "word", "left").withColumn(
        "content", F.when(is_candidate, F.col("content"))
    )


def _merge_salted_groups(salted_groups: DataFrame) -> DataFrame:
    """Merge to one row per content. Even the most skewed key has only about one salted group per input partition."""
    return salted_groups.groupBy("digest", "content").agg(
        F.min(F.struct("best", "group_no")).alias("winner"),
        F.sum("n_members").alias("group_size"),
        F.collect_list("group_no").alias("group_nos"),
    )
