"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the full output of the previous stage, and the data directory, and
fits any model it needs on those documents. Every stage except the last preserves its input columns.
Empty input produces empty output, columns outside the `documents` schema do not affect the result,
and repeated rows are treated as duplicates.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hantally.llm.exact_dedup import drop_exact_duplicates
from hantally.llm.language import fit_language_model, filter_by_language_confidence
from hantally.llm.packing import explode_pieces, pack_sequences
from hantally.llm.pii import fit_span_model, mask_pii
from hantally.llm.rows import read_input
from hantally.llm.simhash import drop_near_duplicates
from hantally.session import get_session
from hantally.sources.storage import new_temp_path
from hantally.sources.tables import save_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the `lang` labels."""
    return filter_by_language_confidence(docs, fit_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, or the first on a tie."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (SimHash of 4-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute `n_chars`. No rows are dropped."""
    masked_df = mask_pii(docs, fit_span_model(docs))
    return masked_df.withColumn("n_chars", F.coalesce(F.length("text"), "n_chars"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs and its position in a 2048-token sequence."""
    return explode_pieces(pack_sequences(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("pii", mask_private_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the final stage's output.

    Each stage's output is written as Parquet to `<output_dir>/<stage>` and read back for the next stage.
    `output_dir` defaults to a new directory under `spark.checkpoint.dir`.
    """
    docs = read_input(spark, sf_dir)
    output_dir = output_dir or new_temp_path(spark, "corpus-pipeline")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for each stage's result")
    options = parser.parse_args()
    run(get_session(), options.data, options.output)
