"""Vectorized latent Dirichlet allocation using online variational Bayes (Hoffman, Blei and Bach, 2010).

MLlib runs inference one document at a time, which dominates training time. Here each task processes blocks
of documents as matrix products, and Spark aggregates the sufficient statistics. The update rules and random
numbers match MLlib's, so the same seed produces the same model in both implementations.

A `vectors` DataFrame has one row per document: `file_path` and `features`, a struct of term `indices` and `values`.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hantally.operators.blocks import choose_num_buckets
from hantally.sources.storage import new_temp_path

# Sized so that a block stays in the CPU cache while its documents converge.
_TERMS_PER_BLOCK = 1 << 14
_TOLERANCE = 1e-3
_INIT_GAMMA_SHAPE = 100.0
# MLlib infers topic distributions with its model class's default seed, regardless of the training seed.
_MIXTURE_SEED = 1421925485
_TERM_DTYPE = np.dtype([("index", "<i4"), ("value", "<f8")])

# Approximate digamma as ln(x + 19.5) - (1/x + ... + 1/(x + 19)). Correcting the sum with its odd central differences
# (Gauss's summation formula) is accurate to 13 decimal places and takes far fewer array operations than the usual series.
_CORRECTIONS = {
    1: -1 / 24,
    3: 17 / 5760,
    5: -367 / 967680,
    7: 27859 / 464486400,
    9: -1295803 / 122624409600,
}
_SHIFTS = np.arange(25.0)
_SHIFT_WEIGHTS = -1.0 * (_SHIFTS < 20) + sum(
    factor * np.diff(np.eye(len(_SHIFTS)), order, axis=0)[19 - order // 2]
    for order, factor in _CORRECTIONS.items()
)


def fit_lda(lda: LDA, vectors: DataFrame, vocab_size: int) -> LocalLDAModel:
    """Fit an online `lda` with default priors and a subsampling rate of 1 to vectors of length `vocab_size`.

    As in MLlib, each iteration samples with replacement about as many documents as the corpus contains.
    """
    spark = vectors.sparkSession
    # With zero iterations, MLlib needs only the vector size and returns its randomly initialized model.
    dummy_df = spark.range(1, numPartitions=1).select(
        array_to_vector(F.array_repeat(F.lit(0.0), vocab_size)).alias("features")
    )
    initial_model = lda.fit(dummy_df, {lda.maxIter: 0})
    topics = initial_model.topicsMatrix().toArray().T
    alpha = initial_model.estimatedDocConcentration().toArray()
    rng = spark._jvm.java.util.Random(lda.getSeed())
    n_updates = 0
    # Skip the first seed, which MLlib used to initialize the model.
    rng.nextLong()
    id_columns = {
        "part": F.spark_partition_id(),
        "file_no": F.monotonically_increasing_id(),
    }
    docs_df = (
        vectors.select("features")
        .mapInArrow(_serialize_vectors, "terms binary")
        .withColumns(id_columns)
        .persist()
    )
    try:
        n_partitions = docs_df.rdd.getNumPartitions()
        for _ in range(lda.getMaxIter()):
            sample_df = docs_df.sample(True, lda.getSubsamplingRate(), rng.nextLong())
            if sample_df.isEmpty():
                continue
            initial_gamma = _init_gamma(spark, rng.nextLong(), n_partitions, len(alpha))
            term_counts, mean_elog_theta = _run_e_step(
                sample_df, topics, alpha, initial_gamma
            )
            n_updates += 1
            learning_rate = (
                lda.getLearningOffset() + n_updates
            ) ** -lda.getLearningDecay()
            topics = (1 - learning_rate) * topics + learning_rate * (
                term_counts + 1 / len(alpha)
            )
            alpha = _update_prior(alpha, mean_elog_theta, learning_rate)
    finally:
        docs_df.unpersist()
    return _rebuild_model(
        spark,
        initial_model.copy({initial_model.maxIter: lda.getMaxIter()}),
        topics,
        alpha,
    )


def infer_topic_distributions(model: LocalLDAModel, vectors: DataFrame) -> DataFrame:
    """Return each `file_path` with its `mixture`, an array of topic weights."""
    spark = vectors.sparkSession
    alpha = model.estimatedDocConcentration().toArray()
    exp_elog_beta_bc = spark.sparkContext.broadcast(
        _compute_exp_elog_beta(model.topicsMatrix().toArray().T)
    )
    initial_gamma = _init_gamma(spark, _MIXTURE_SEED, 1, len(alpha))

    def infer_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, offsets = _flatten_vectors(batch["features"])
            gamma = _infer_gamma(
                terms,
                offsets[:-1],
                np.diff(offsets),
                exp_elog_beta_bc.value,
                alpha,
                initial_gamma.repeat(len(batch), 0),
            )
            mixtures = pa.array(
                (gamma / gamma.sum(axis=1, keepdims=True)).tolist(),
                pa.list_(pa.float64()),
            )
            yield pa.record_batch(
                {"file_path": batch["file_path"], "mixture": mixtures}
            )

    return vectors.mapInArrow(
        infer_partition, "file_path string, mixture array<double>"
    )


def _flatten_vectors(features: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated terms of all vectors and the offsets that delimit each vector."""
    indices = features.field("indices")
    values = features.field("values")
    offsets = indices.offsets.to_numpy().astype(np.int64)
    terms = np.empty(offsets[-1] - offsets[0], _TERM_DTYPE)
    terms["index"], terms["value"] = (
        indices.flatten().to_numpy(),
        values.flatten().to_numpy(),
    )
    return terms, offsets - offsets[0]


def _serialize_vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each vector to one binary value, so Spark does not convert its elements on every iteration."""
    for batch in batches:
        terms, offsets = _flatten_vectors(batch["features"])
        serialized = [
            doc_terms.tobytes() for doc_terms in np.split(terms, offsets)[1:-1]
        ]
        yield pa.record_batch({"terms": pa.array(serialized, pa.binary())})


def _run_e_step(
    sample_df: DataFrame,
    topics: np.ndarray,
    alpha: np.ndarray,
    initial_gamma: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Run one E-step and return, per topic, the expected term counts and the mean E[log theta] over documents."""
    n_topics, vocab_size = topics.shape
    exp_elog_beta_bc = sample_df.sparkSession.sparkContext.broadcast(
        _compute_exp_elog_beta(topics)
    )
    n_slices = choose_num_buckets(sample_df, topics.size * len(initial_gamma))

    def compute_partition_stats(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        term_sums = np.zeros((n_topics, vocab_size))
        elog_theta_sums = np.zeros(n_topics)
        n_docs = 0
        for batch in batches:
            # Deduplicate documents that were sampled more than once, so inference runs once for each.
            _, unique_indices, sample_counts = np.unique(
                batch["file_no"].to_numpy(), return_index=True, return_counts=True
            )
            serialized = batch["terms"].take(unique_indices).to_pylist()
            terms = np.frombuffer(b"".join(serialized), _TERM_DTYPE)
            sizes = np.fromiter(map(len, serialized), int) // _TERM_DTYPE.itemsize
            starts = np.cumsum(sizes) - sizes
            gamma = _infer_gamma(
                terms,
                starts,
                sizes,
                exp_elog_beta_bc.value,
                alpha,
                initial_gamma[batch["part"].to_numpy()[unique_indices]],
            )
            elog_theta = _dirichlet_expectation(gamma)
            for block_docs, indices, values, block in _iter_padded_blocks(
                terms, starts, sizes, exp_elog_beta_bc.value
            ):
                exp_elog_theta = np.exp(elog_theta[block_docs])
                normalized_counts = (
                    _normalize_term_counts(values, exp_elog_theta, block)
                    * sample_counts[block_docs, None]
                )
                for topic_sums, topic_weights in zip(term_sums, exp_elog_theta.T):
                    np.add.at(
                        topic_sums,
                        indices.ravel(),
                        (normalized_counts * topic_weights[:, None]).ravel(),
                    )
            elog_theta_sums += sample_counts @ elog_theta
            n_docs += len(batch)
        if n_docs:
            slices = np.array_split(
                np.concatenate([term_sums.ravel(), elog_theta_sums, [n_docs]]), n_slices
            )
            yield pa.record_batch(
                {
                    "slice": np.arange(n_slices),
                    "sums": [stats_slice.tobytes() for stats_slice in slices],
                }
            )

    def merge_stats(group: pa.Table) -> pa.Table:
        total = sum(map(np.frombuffer, group["sums"].to_pylist()))
        return pa.table({"slice": group["slice"][:1], "sums": [total.tobytes()]})

    schema = "slice bigint, sums binary"
    merged_slices = (
        sample_df.mapInArrow(compute_partition_stats, schema)
        .groupBy("slice")
        .applyInArrow(merge_stats, schema)
        .collect()
    )
    totals = np.frombuffer(b"".join(sums for _, sums in sorted(merged_slices)))
    term_counts = totals[: topics.size].reshape(topics.shape) * exp_elog_beta_bc.value.T
    exp_elog_beta_bc.destroy()
    return term_counts, totals[topics.size : -1] / totals[-1]


def _infer_gamma(
    terms: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    exp_elog_beta: np.ndarray,
    alpha: np.ndarray,
    gamma: np.ndarray,
) -> np.ndarray:
    """Update each document's variational parameters `gamma` in place until the mean change is within tolerance."""
    unconverged = np.ones(len(sizes), bool)
    mean_weights = np.full(len(alpha), 1 / len(alpha))
    while len(pending_docs := np.flatnonzero(unconverged)):
        for block_docs, _, values, block in _iter_padded_blocks(
            terms, starts[pending_docs], sizes[pending_docs], exp_elog_beta
        ):
            block_gamma = gamma[pending_docs[block_docs]]
            active = np.ones(len(block_docs), bool)
            # Once a third of a block has converged, rebatch the rest with the other unconverged documents.
            while 3 * np.count_nonzero(active) > 2 * len(block_docs):
                topic_weights = np.exp(_digamma(block_gamma))
                new_gamma = alpha + topic_weights * np.vecdot(
                    block, _normalize_term_counts(values, topic_weights, block)[:, None]
                )
                mean_change = np.abs(new_gamma - block_gamma) @ mean_weights
                np.copyto(block_gamma, new_gamma, where=active[:, None])
                active &= mean_change > _TOLERANCE
            gamma[pending_docs[block_docs]], unconverged[pending_docs[block_docs]] = (
                block_gamma,
                active,
            )
    return gamma


def _iter_padded_blocks(
    terms: np.ndarray, starts: np.ndarray, sizes: np.ndarray, exp_elog_beta: np.ndarray
) -> Iterator[tuple]:
    """Yield blocks of documents of similar length.

    Each item holds the document indices, the padded term indices and values, and `exp_elog_beta`
    indexed by document, topic and term.
    """
    order = np.argsort(-sizes, kind="stable")
    while len(order):
        width = sizes[order[0]]
        block_docs = order[: max(1, _TERMS_PER_BLOCK // width)]
        block_docs = block_docs[2 * sizes[block_docs] >= width]
        order = order[len(block_docs) :]
        positions = np.arange(width)
        padded = terms.take(starts[block_docs, None] + positions, mode="clip")
        indices = padded["index"].astype(np.intp)
        values = padded["value"] * (positions < sizes[block_docs, None])
        yield block_docs, indices, values, exp_elog_beta.take(
            indices, axis=0
        ).transpose(0, 2, 1).copy()


def _normalize_term_counts(
    values: np.ndarray, topic_weights: np.ndarray, block: np.ndarray
) -> np.ndarray:
    """Divide each term count by the term's unnormalized probability in the document (the phi normalizer)."""
    return values / ((topic_weights[:, None] @ block)[:, 0] + 1e-100)


def _compute_exp_elog_beta(topics: np.ndarray) -> np.ndarray:
    return np.exp(np.column_stack([_dirichlet_expectation(topic) for topic in topics]))


def _dirichlet_expectation(concentrations: np.ndarray) -> np.ndarray:
    """Return E[log theta] for theta ~ Dirichlet(row), for each row of `concentrations`."""
    return _digamma(concentrations) - _digamma(
        concentrations.sum(axis=-1, keepdims=True)
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    shifted = _SHIFTS[:, None] + x.ravel()
    exact = np.log(x + 19.5) + (
        _SHIFT_WEIGHTS @ np.divide(1.0, shifted, out=shifted)
    ).reshape(x.shape)
    # Match MLlib, whose digamma is lower by up to 3e-9. Across iterations, that affects the sixth digit of a weight.
    f = 1 / np.square(np.maximum(x, x - np.floor(x) + 49))
    return exact - f * f * (1 / 60 - f / 126)


def _trigamma(x: np.ndarray) -> np.ndarray:
    shifted = x + 50
    return (
        sum((x + n) ** -2 for n in range(50))
        + 1 / shifted
        + shifted**-2 / 2
        + shifted**-3 / 6
        - shifted**-5 / 30
    )


def _update_prior(
    alpha: np.ndarray, mean_elog_theta: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood `alpha`, unless any component would be non-positive."""
    gradient = mean_elog_theta - _dirichlet_expectation(alpha)
    curvature = _trigamma(alpha)
    shift = (gradient / curvature).sum() / (
        (1 / curvature).sum() - 1 / _trigamma(alpha.sum())
    )
    new_alpha = alpha + learning_rate * (gradient - shift) / curvature
    return new_alpha if (new_alpha > 0).all() else alpha


def _init_gamma(
    spark: SparkSession, seed: int, n_partitions: int, n_topics: int
) -> np.ndarray:
    """Draw the initial gamma for each partition's documents, using the same random number generator as MLlib."""
    jvm = spark._jvm
    distributions = jvm.breeze.stats.distributions
    rng = jvm.org.apache.commons.math3.random.MersenneTwister()
    gamma_dist = distributions.Gamma(
        _INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, distributions.RandBasis(rng)
    )
    # Pass the seed as two 32-bit halves. Py4J would send a small seed as an int, which produces a different sequence.
    seed_halves = spark.sparkContext._gateway.new_array(jvm.int, 2)
    initial_gamma = []
    for high, low in (
        (seed + np.arange(n_partitions))
        .astype(">i8")
        .view(">i4")
        .reshape(-1, 2)
        .tolist()
    ):
        seed_halves[0], seed_halves[1] = high, low
        rng.setSeed(seed_halves)
        initial_gamma.append([gamma_dist.draw() for _ in range(n_topics)])
    return np.array(initial_gamma)


def _rebuild_model(
    spark: SparkSession, model: LocalLDAModel, topics: np.ndarray, alpha: np.ndarray
) -> LocalLDAModel:
    """Return a copy of `model` with the given `topics` and `alpha`. MLlib can only load these from a saved model."""
    temp_path = new_temp_path(spark, "theme-estimates")
    model.save(f"{temp_path}/start")
    saved_df = spark.read.parquet(f"{temp_path}/start/data")
    estimates = {
        "topicsMatrix": DenseMatrix(*topics.T.shape, topics.ravel()),
        "docConcentration": DenseVector(alpha),
    }
    fitted_rdd = spark.sparkContext.parallelize(
        [saved_df.drop(*estimates).first().asDict() | estimates], 1
    )
    spark.createDataFrame(
        fitted_rdd, saved_df.schema, verifySchema=False
    ).write.parquet(f"{temp_path}/fitted/data")
    spark.read.text(f"{temp_path}/start/metadata").write.text(
        f"{temp_path}/fitted/metadata"
    )
    return LocalLDAModel.load(f"{temp_path}/fitted")
