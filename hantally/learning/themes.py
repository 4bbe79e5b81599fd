"""Unsupervised topic modelling of a collection of files using latent Dirichlet allocation (LDA)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hantally.learning.dirichlet import fit_lda, infer_topic_distributions
from hantally.operators.joins import LookupTable
from hantally.operators.ranking import with_row_number
from hantally.sources.storage import checkpoint
from hantally.sources.tables import ensure_parallelism


@dataclass(frozen=True)
class TopicModel:
    """A fitted LDA model and a `vocabulary` mapping each `word` to its `term` index and document-frequency `rank_no`."""

    lda: LocalLDAModel
    vocabulary: LookupTable
    # The training counts and their vectors, retained so that `mixtures` does not have to recompute the vectors.
    _fitted_counts: DataFrame | None = field(default=None, repr=False, compare=False)
    _fitted_vectors: DataFrame | None = field(default=None, repr=False, compare=False)

    @classmethod
    def fit(
        cls,
        counts: DataFrame,
        n_topics: int = 6,
        min_files: int = 2,
        max_file_fraction: float = 0.5,
        n_terms: int = 1 << 18,
        iterations: int = 20,
        seed: int = 0,
    ) -> TopicModel | None:
        """Fit the model to checkpointed word counts per `file_path`. Return None if the vocabulary is empty.

        The vocabulary contains all words of two or more characters that occur in at least `min_files` files
        and at most `max_file_fraction` of all files. Words are assigned round-robin to `n_terms` term indices
        by descending document frequency, so in a larger vocabulary rare words share an index and none are dropped.
        """
        (n_files,) = counts.agg(F.count_distinct("file_path")).first()
        doc_frequencies = (
            counts.where("length(word) > 1")
            .groupBy("word")
            .agg(F.count("*").alias("n_files"))
            .where(
                F.col("n_files").between(
                    min_files, max(min_files, max_file_fraction * n_files)
                )
            )
        )
        ranked_words = with_row_number(doc_frequencies, [F.desc("n_files"), "word"])
        vocabulary = LookupTable.measure(
            ranked_words.selectExpr(
                "word", "rank_no", f"int((rank_no - 1) % {n_terms}) AS term"
            )
        )
        size = min(n_terms, vocabulary.table.count())
        if size == 0:
            return None
        lda = LDA(
            k=n_topics,
            maxIter=iterations,
            subsamplingRate=1.0,
            learningOffset=1.0,
            seed=seed,
        )
        vectors = checkpoint(_count_vectors(counts, vocabulary, size))
        return cls(
            fit_lda(lda, ensure_parallelism(vectors), size), vocabulary, counts, vectors
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModel:
        return cls(
            LocalLDAModel.load(f"{path}/lda"),
            LookupTable.measure(spark.read.parquet(f"{path}/vocabulary")),
        )

    def save(self, path: str) -> None:
        self.lda.save(f"{path}/lda")
        self.vocabulary.table.write.parquet(f"{path}/vocabulary")

    def top_words(self, limit: int = 10) -> DataFrame:
        """Return each topic (`theme`) with its top terms in descending order of probability.

        A term shared by several words is represented by the word with the highest document frequency.
        """
        terms = self.lda.describeTopics(limit).selectExpr(
            "topic AS theme", "posexplode(termIndices) AS (place, term)"
        )
        words = F.sort_array(F.collect_list(F.struct("place", "word")))["word"]
        term_words = self.vocabulary.join(terms, ["term"]).where("rank_no = term + 1")
        return term_words.groupBy("theme").agg(words.alias("top_words"))

    def mixtures(self, counts: DataFrame) -> DataFrame:
        """Return the `weight` of each topic (`theme`) per file. Each file's weights sum to 1.

        Files with no in-vocabulary words fall back to the normalized prior.
        """
        prior = self.lda.estimatedDocConcentration().toArray()
        is_training_data = counts is self._fitted_counts
        vectors = (
            self._fitted_vectors
            if is_training_data
            else _count_vectors(counts, self.vocabulary, self.lda.vocabSize())
        )
        distributions = infer_topic_distributions(self.lda, vectors)
        weights = F.posexplode(F.coalesce("mixture", F.lit(prior / prior.sum()))).alias(
            "theme", "weight"
        )
        return (
            counts.select("file_path")
            .distinct()
            .join(distributions, "file_path", "left")
            .select("file_path", weights)
        )


def _count_vectors(counts: DataFrame, vocabulary: LookupTable, size: int) -> DataFrame:
    """Build each file's term-count `features` as a struct matching MLlib's sparse vector storage format."""
    vector_sql = f"struct(0Y AS type, {size} AS size, terms.term AS indices, cast(terms.cnt AS array<double>) AS values)"
    return (
        vocabulary.join(counts, ["word"])
        .repartition("file_path")
        .groupBy("file_path", "term")
        .agg(F.sum("cnt").alias("cnt"))
        .groupBy("file_path")
        .agg(F.sort_array(F.collect_list(F.struct("term", "cnt"))).alias("terms"))
        .selectExpr("file_path", f"{vector_sql} AS features")
    )
