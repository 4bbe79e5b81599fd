"""Queries that run each operator on a data directory's full `documents` table, returning hashes of large outputs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hantally.llm.exact_dedup import find_duplicate_groups
from hantally.llm.expressions import in_fold
from hantally.llm.language import fit_language_model, identify_languages
from hantally.llm.packing import explode_pieces, pack_sequences
from hantally.llm.pieces import encode_pieces
from hantally.llm.pii import detect_pii, fit_span_model
from hantally.llm.pii_spans import BASE_KINDS
from hantally.llm.rows import read_input
from hantally.llm.scoring import fit_subword_model, score_documents
from hantally.llm.simhash import find_near_duplicate_groups
from hantally.llm.token_shards import write_token_shards
from hantally.sources.storage import new_temp_path


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count, hashes of its ids and decoded text, and bytes covered."""
    encoded_df = encode_pieces(read_input(spark, data_dir), with_decoded=True)
    return encoded_df.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        F.coalesce(
            F.try_element_at("ends", F.lit(-2)) - F.col("begins")[0], F.lit(0)
        ).alias("covered_bytes"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding out one fifth from training."""
    docs = read_input(spark, data_dir)
    is_held_out = in_fold(0, 5)
    predictions_df = identify_languages(
        docs, fit_language_model(docs.where(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document under the subword and whole-word models, holding out one seventh from training."""
    docs = read_input(spark, data_dir)
    is_held_out = in_fold(2, 7)
    model = fit_subword_model(docs.where(~is_held_out))
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained by exact deduplication, ignoring whitespace differences."""
    return find_duplicate_groups(read_input(spark, data_dir)).withColumnRenamed(
        "digest", "text_sha256"
    )


def token_shard_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token shards, then read back each document's position and the checksum of its token ids."""
    shards = write_token_shards(
        read_input(spark, data_dir), new_temp_path(spark, "token-shards")
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token training sequences and return the position of each document piece."""
    return explode_pieces(pack_sequences(read_input(spark, data_dir))).drop("token_ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest `doc_id` in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_input(spark, data_dir))
    return groups_df.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of the spans of the base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_input(spark, data_dir)
    return detect_pii(docs, fit_span_model(docs)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )
