"""Tests that the topic model matches MLlib's LDA while processing documents in batches."""

import random

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors

from spokeslice.operators import topic_model


@pytest.mark.parametrize("documents, k, seed", [(2, 2, 0), (400, 5, 3)])
def test_topics_and_mixtures_match_mllib(spark, documents, k, seed):
    rng = random.Random(1)
    lengths = [60, 0, *[rng.randrange(9) for _ in range(documents - 2)]]
    features = [
        Vectors.sparse(80, dict.fromkeys(rng.sample(range(80), length), 1.0))
        for length in lengths
    ]
    features_df = spark.createDataFrame(list(enumerate(features)), ["id", "features"])
    mllib_model = LDA(
        k=k, seed=seed, maxIter=8, subsamplingRate=1.0, learningOffset=1.0
    ).fit(features_df)

    model = topic_model.fit_topics(features_df, k, 8, seed)
    mixtures = [
        row.mixture
        for row in topic_model.infer_topic_mixtures(features_df, "id", model)
        .orderBy("id")
        .collect()
    ]

    assert model.weights == pytest.approx(
        mllib_model.topicsMatrix().toArray(), rel=1e-9
    )
    assert model.prior == pytest.approx(
        mllib_model.estimatedDocConcentration().toArray(), rel=1e-9
    )
    expected_mixtures = [
        row.topicDistribution.toArray()
        for row in mllib_model.transform(features_df).orderBy("id").collect()
    ]
    assert np.array(mixtures) == pytest.approx(np.array(expected_mixtures), abs=1e-9)


def test_batched_inference_uses_few_blocks_and_matches_per_document_inference(
    monkeypatch,
):
    rng = np.random.default_rng(1)
    lengths = np.array([10_000, *rng.integers(0, 12, 5000)])
    documents = [rng.choice(10_000, length, replace=False) for length in lengths]
    model = rng.gamma(0.3, size=(4, 10_000)), np.full(4, 0.25), np.ones(4)
    per_document_weights = [
        topic_model._infer_topic_weights(words, np.array([len(words)]), *model)
        for words in documents[::100]
    ]

    original_refine = topic_model._refine
    refine_calls = []
    monkeypatch.setattr(
        topic_model,
        "_refine",
        lambda *args: refine_calls.append(1) or original_refine(*args),
    )
    batched_weights = topic_model._infer_topic_weights(
        np.concatenate(documents), lengths, *model
    )

    assert batched_weights[:, ::100] == pytest.approx(np.hstack(per_document_weights))
    assert len(refine_calls) < 50
