"""The network's scores against a word-by-word reading, and the merging of what tasks have learned."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlytics.llm import gated_network as net
from loanlytics.llm import language_model


def sigmoid(x):
    return 1 / (1 + np.exp(-x))


def log_softmax(x):
    return x - np.log(np.exp(x).sum())


def read_word_by_word(p: net.Params, text: list[int], end: int) -> float:
    """Log probability of one text, one word at a time and without classes sharing any work."""
    h, n_classes, before, total = net.HIDDEN, len(p["words"]), end, 0.0
    state = np.zeros(h)
    for word in text:
        x, moved = p["inputs"][before].astype(float), state @ p["state"]
        reset, keep = sigmoid(x[:h] + moved[:h]), sigmoid(x[h : 2 * h] + moved[h : 2 * h])
        state = (1 - keep) * np.tanh(x[2 * h :] + reset * moved[2 * h :]) + keep * state
        k = n_classes if word == len(p["inputs"]) - 1 else word // net.CLASS_WORDS
        total += log_softmax(state @ p["classes"] + p["class_bias"])[k]
        if k < n_classes:
            total += log_softmax(state @ p["words"][k] + p["word_bias"][k])[word % net.CLASS_WORDS]
        before = word
    return total


def test_scores_equal_a_word_by_word_reading():
    outputs, rng = 300, np.random.default_rng(4)
    texts = [rng.integers(0, outputs + 1, size=n).tolist() for n in (1, 3, 70, 45, 1, 20, 21)]
    words, bounds = np.concatenate(texts), np.cumsum([0, *map(len, texts)])
    p = net.initial(np.arange(outputs, 0, -1), rest=50)
    for lanes in (1, 3, 10):
        laid = net.Lanes.of(words, bounds, lanes, end=0)
        net.train(p, laid, 0.01)
        plain = [read_word_by_word(p, text, end=0) for text in texts]
        assert net.log_likelihoods(p, laid, len(texts)) == pytest.approx(plain, rel=1e-4)


def test_training_follows_the_slope():
    """A change of any parameter changes the loss as its gradient says."""
    outputs, rng = 200, np.random.default_rng(5)
    words = rng.integers(0, outputs + 1, size=net.WINDOW - 3)
    laid = net.Lanes.of(words, np.array([0, 9, len(words)]), 1, end=0)
    p = {k: v.astype(np.float64) for k, v in net.initial(np.full(outputs, 3), rest=9).items()}
    trained = {k: v.copy() for k, v in p.items()}
    moments = net.train(trained, laid, 0.001)
    for name, values in p.items():
        slope = moments[name][0] / 0.1  # the first moment after one window is a tenth of the gradient
        at = np.unravel_index(np.argmax(np.abs(slope)), slope.shape)
        ends = []
        for step in (-1e-2, 1e-2):
            moved = {k: v.copy() for k, v in p.items()}
            moved[name][at] += step
            ends.append(-net.log_likelihoods(moved, laid, 2).sum() / len(words))
        assert (ends[1] - ends[0]) / 2e-2 == pytest.approx(slope[at], rel=0.02), (name, values.shape)


@pytest.mark.parametrize("n", [0, 1, 16, 17, 300])
def test_vectors_are_merged_in_groups(spark, n):
    rng = np.random.default_rng(n)
    vectors, weights = rng.normal(size=(n, 5)).astype(np.float32), rng.uniform(1, 9, n)
    rows = [(i, v.tobytes(), float(w)) for i, (v, w) in enumerate(zip(vectors, weights))]
    found = language_model.average(spark.createDataFrame(rows, language_model.VECTORS).where(F.col("part") != 7))
    kept = np.arange(n) != 7
    assert found is None if n == 0 else np.allclose(found, np.average(vectors[kept], axis=0, weights=weights[kept]), atol=1e-5)
