"""Latent Dirichlet allocation over sets of words, using online variational Bayes (Hoffman, Blei and Bach, 2010).

MLlib runs inference one document at a time, which is slow for millions of short texts. Here each task vectorises
inference over a block of documents, and Spark aggregates the per-word sufficient statistics. Priors, updates and
random sampling match MLlib's ``LDA`` with a subsampling rate and learning offset of 1, so the same seed produces the
same model in both.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, unwrap_udt

from spokeslice.runtime.intermediates import cached

_LEARNING_DECAY = 0.51
_INIT_GAMMA_SHAPE = 100.0
# MLlib always uses this seed for inference with a fitted model, regardless of the training seed.
_MIXTURE_SEED = 1_421_925_485
# A document has converged once the mean absolute change in its topic weights is at most this value.
_CONVERGENCE_TOLERANCE = 1e-3
_EPSILON = 1e-100
# A sample from n documents is empty with probability e^-n. At this size or above, checking is not worth a Spark job.
_NONEMPTY_SAMPLE_THRESHOLD = 40
# The batch size bounds memory use per task; the block size is chosen to fit in the CPU cache.
_WORDS_PER_BATCH = 1 << 20
_WORDS_PER_BLOCK = 1 << 13
# Indices of the two rows after the per-word rows in the sufficient statistics matrix.
_LOG_SHARES, _DOCUMENTS = -2, -1
# Coefficients of digamma(y + 1/2) - log(y) as a polynomial in 1 / y^2, highest power first, with no constant term.
_DIGAMMA_SERIES = (
    -1414477 / 67092480,
    511 / 67584,
    -127 / 30720,
    31 / 8064,
    -7 / 960,
    1 / 24,
)


@dataclass(frozen=True)
class TopicModel:
    """LDA parameters: the word-by-topic ``weights`` matrix and the Dirichlet ``prior`` on topic mixtures."""

    weights: np.ndarray
    prior: np.ndarray


def _digamma(x: np.ndarray) -> np.ndarray:
    """Compute digamma for positive ``x`` as the series at x + 6 minus six recurrence terms, summed in pairs.

    MLlib's digamma underestimates by 1 / (60 z^4), where z is x incremented by 1 until it is at least 49. That bias is
    reproduced here because even a difference of 3e-9 would affect the last digits of a fitted model.
    """
    y = x + 5.5
    pair_product = x * (x + 5)
    z = np.maximum(x, x - np.floor(x) + 49)
    inv_y_squared = 1 / (y * y)
    series = np.zeros_like(y)
    for coefficient in _DIGAMMA_SERIES:
        series += coefficient
        series *= inv_y_squared
    series -= 1 / 60 / np.square(z * z)
    return (
        np.log(y)
        + series
        - (2 * x + 5)
        * (1 / pair_product + 1 / (pair_product + 4) + 1 / (pair_product + 6))
    )


def _trigamma(x: np.ndarray) -> np.ndarray:
    series = np.polyval(
        [-1 / 30, 0, 1 / 42, 0, -1 / 30, 0, 1 / 6, 1 / 2, 1, 0], 1 / (x + 20)
    )
    return series + sum(1 / (x + step) ** 2 for step in range(20))


def _dirichlet_expectation(weights: np.ndarray) -> np.ndarray:
    """Compute E[log(theta)] for theta ~ Dirichlet(w), for each column w of ``weights``."""
    return _digamma(weights) - _digamma(weights.sum(axis=0))


def _refine(
    affinities: np.ndarray, prior: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Iterate until at least half of a block's documents converge; return the weights and an unconverged mask.

    ``affinities`` has shape (topics, words, documents) and is zero-padded after each document's last word.
    """
    result = weights.copy()
    unconverged = np.ones(weights.shape[1], bool)
    while 2 * np.count_nonzero(unconverged) > len(unconverged):
        exp_log_theta = np.exp(_digamma(weights))
        word_scale = 1 / (np.einsum("twd,td->wd", affinities, exp_log_theta) + _EPSILON)
        previous = weights
        weights = (
            exp_log_theta * np.einsum("twd,wd->td", affinities, word_scale)
            + prior[:, None]
        )
        np.copyto(result, weights, where=unconverged)
        unconverged &= np.abs(weights - previous).sum(
            axis=0
        ) > _CONVERGENCE_TOLERANCE * len(prior)
    return result, unconverged


def _infer_topic_weights(
    words: np.ndarray,
    lengths: np.ndarray,
    affinities: np.ndarray,
    prior: np.ndarray,
    start: np.ndarray,
) -> np.ndarray:
    """Infer a column of topic weights per document, all zero for empty ones. ``affinities`` has one row per topic."""
    weights = np.outer(start, lengths > 0)
    offsets = np.cumsum(lengths) - lengths
    pending = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(pending):
        next_pending = []
        while len(pending):
            positions = np.arange(lengths[pending[0]])[:, None]
            block, pending = np.split(
                pending, [max(_WORDS_PER_BLOCK // max(len(positions), len(prior)), 1)]
            )
            padded = affinities.take(
                words.take(offsets[block] + positions, mode="clip"), axis=1
            )
            padded *= positions < lengths[block]
            weights[:, block], unconverged = _refine(
                padded, prior, weights.take(block, axis=1)
            )
            next_pending.append(block[unconverged])
        pending = np.concatenate(next_pending)
    return weights


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += len(batch) + len(batch["words"].flatten())
        if size >= _WORDS_PER_BATCH:
            yield pa.Table.from_batches(buffer)
            buffer, size = [], 0
    if size:
        yield pa.Table.from_batches(buffer)


def _words_and_lengths(documents: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    word_lists = documents["words"].combine_chunks()
    return word_lists.flatten().to_numpy().astype(
        np.intp
    ), word_lists.value_lengths().to_numpy().astype(np.intp)


def _word_indices() -> Column:
    return unwrap_udt("features")["indices"].alias("words")


def _affinities(model: TopicModel) -> np.ndarray:
    return np.ascontiguousarray(np.exp(_dirichlet_expectation(model.weights)).T)


def _initial_topic_weights(
    spark: SparkSession, k: int, seed: int, count: int
) -> np.ndarray:
    """Sample initial topic weights near 1, with one row for each of ``count`` consecutive seeds from ``seed``."""
    commons_random = spark._jvm.org.apache.commons.math3.random
    rng = commons_random.RandomDataGenerator(commons_random.MersenneTwister())
    initial_weights = []
    for offset in range(count):
        rng.reSeed(seed + offset)
        initial_weights.append(
            [rng.nextGamma(_INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE) for _ in range(k)]
        )
    return np.array(initial_weights)


def _compute_sufficient_stats(
    sample: DataFrame, model: TopicModel, initial_weights: np.ndarray
) -> np.ndarray:
    """Compute each topic's expected word counts, summed expected log proportions and non-empty document count."""
    (vocab_size, k), prior = model.weights.shape, model.prior
    affinities_bc = sample.sparkSession.sparkContext.broadcast(_affinities(model))
    topic_cols = [f"topic_{topic}" for topic in range(k)]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        affinities = affinities_bc.value
        start = initial_weights[TaskContext.get().partitionId()]
        sums = np.zeros((k, vocab_size + 2))
        for batch in _coalesce_batches(batches):
            _, first_idx, counts = np.unique(
                batch["document"].to_numpy(), return_index=True, return_counts=True
            )
            words, lengths = _words_and_lengths(batch.take(first_idx))
            counts, lengths = counts[lengths > 0], lengths[lengths > 0]
            log_theta = _dirichlet_expectation(
                _infer_topic_weights(words, lengths, affinities, prior, start)
            )
            exp_log_theta = np.exp(log_theta)
            norm = sum(
                np.repeat(exp_log_theta[topic], lengths) * affinities[topic].take(words)
                for topic in range(k)
            )
            word_scale = np.repeat(counts, lengths) / (norm + _EPSILON)
            for topic in range(k):
                word_stats = np.bincount(
                    words,
                    np.repeat(exp_log_theta[topic], lengths) * word_scale,
                    vocab_size,
                )
                sums[topic, :vocab_size] += word_stats * affinities[topic]
            sums[:, _LOG_SHARES] += (log_theta * counts).sum(axis=1)
            sums[:, _DOCUMENTS] += counts.sum()
        nonzero_idx = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [nonzero_idx, *sums.take(nonzero_idx, axis=1)], ["place", *topic_cols]
        )

    schema = ", ".join(["place bigint", *[f"{name} double" for name in topic_cols]])
    row_idx, *totals = (
        sample.mapInArrow(aggregate_partition, schema)
        .groupBy("place")
        .sum(*topic_cols)
        .toArrow()
        .columns
    )
    affinities_bc.destroy()
    sums = np.zeros((vocab_size + 2, k))
    sums[row_idx.to_numpy()] = np.column_stack([total.to_numpy() for total in totals])
    return sums


def _update_model(model: TopicModel, sums: np.ndarray, rate: float) -> TopicModel:
    """Update the word weights from the sufficient statistics, and the prior by a Newton step if it stays positive."""
    gradient = sums[_LOG_SHARES] / sums[_DOCUMENTS] - _dirichlet_expectation(
        model.prior
    )
    hessian_diag = -_trigamma(model.prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / _trigamma(model.prior.sum()) + (1 / hessian_diag).sum()
    )
    prior = model.prior - rate * (gradient - correction) / hessian_diag
    weights = (1 - rate) * model.weights + rate * (sums[:_LOG_SHARES] + 1 / len(prior))
    return TopicModel(weights, prior if (prior > 0).all() else model.prior)


def fit_topics(vectors: DataFrame, k: int, passes: int, seed: int) -> TopicModel:
    """Fit ``k`` topics to ``features``, a column of sparse binary bag-of-words vectors.

    Each of the ``passes`` samples the corpus with replacement, selecting each document once on average.
    """
    spark = vectors.sparkSession
    with cached(vectors.select("features")) as corpus:
        initial_model = LDA(k=k, seed=seed, maxIter=0).fit(corpus)
        model = TopicModel(initial_model.topicsMatrix().toArray(), np.full(k, 1 / k))
        rng = spark._jvm.java.util.Random(seed)
        # Skip the first seed, which MLlib already used to initialise the weights.
        rng.nextLong()
        documents = corpus.select(
            monotonically_increasing_id().alias("document"), _word_indices()
        )
        num_partitions, is_small, steps = (
            documents.rdd.getNumPartitions(),
            corpus.count() < _NONEMPTY_SAMPLE_THRESHOLD,
            0,
        )
        for _ in range(passes):
            sample = documents.sample(True, 1.0, rng.nextLong())
            if is_small and sample.isEmpty():
                continue
            sums = _compute_sufficient_stats(
                sample,
                model,
                _initial_topic_weights(spark, k, rng.nextLong(), num_partitions),
            )
            steps += 1
            if sums[_DOCUMENTS].any():
                model = _update_model(model, sums, (1 + steps) ** -_LEARNING_DECAY)
    return model


def infer_topic_mixtures(vectors: DataFrame, key: str, model: TopicModel) -> DataFrame:
    """Return each document's ``key`` and topic proportions (``mixture``), which are all 0 for empty documents."""
    spark, prior = vectors.sparkSession, model.prior
    affinities_bc = spark.sparkContext.broadcast(_affinities(model))
    start = _initial_topic_weights(spark, len(prior), _MIXTURE_SEED, 1)[0]

    def infer_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches):
            weights = _infer_topic_weights(
                *_words_and_lengths(batch), affinities_bc.value, prior, start
            )
            proportions = (weights / (weights.sum(axis=0) + _EPSILON)).T.ravel()
            mixtures = pa.ListArray.from_arrays(
                np.arange(0, len(proportions) + 1, len(prior)), proportions
            )
            yield from pa.table({key: batch[key], "mixture": mixtures}).to_batches()

    schema = f"{key} {dict(vectors.dtypes)[key]}, mixture array<double>"
    return vectors.select(key, _word_indices()).mapInArrow(infer_partition, schema)
