"""Tests for the GRU's numerical correctness and the corpus language model built on it."""

import zlib
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from hailgrid.llm import queries
from hailgrid.llm.gru import END, Gru, GruSettings

TINY_GRU_SETTINGS = GruSettings(hidden=3, n_classes=2, class_size=3, lanes=2, window=2)


@pytest.fixture
def network():
    n_weights = len(
        Gru.from_counts(TINY_GRU_SETTINGS, np.ones(TINY_GRU_SETTINGS.n_tokens)).weights
    )
    return Gru(TINY_GRU_SETTINGS, np.random.default_rng(0).normal(size=n_weights))


def reference_log_likelihood(network, tokens):
    """Compute the log-likelihood token by token, using the full distribution over the vocabulary."""
    state, prev_token, log_likelihood = np.zeros(TINY_GRU_SETTINGS.hidden), END, 0
    for token in tokens:
        update, reset, candidate = np.split(
            network.from_input @ network.embedding[prev_token], 3
        )
        state_proj = np.split(network.from_state @ state, 3)
        update, reset = 1 / (1 + np.exp(-2 * np.add([update, reset], state_proj[:2])))
        state = update * state + (1 - update) * np.tanh(
            candidate + reset * state_proj[2]
        )
        class_scores, word_scores = (
            np.exp([*state, 1] @ w) for w in (network.to_class, network.to_word)
        )
        probs = (
            (class_scores / class_scores.sum())[:, None]
            * word_scores
            / word_scores.sum(axis=1, keepdims=True)
        )
        assert probs.sum() == pytest.approx(1)
        prev_token = token
        log_likelihood = log_likelihood + np.log(probs.flat[token])
    return log_likelihood


def test_windowed_log_likelihoods_match_full_document_reference(network):
    rng = np.random.default_rng(1)
    docs = [
        [*rng.integers(1, TINY_GRU_SETTINGS.n_tokens, size), END]
        for size in (5, 0, 41, 2, 17)
    ]
    offsets = np.cumsum([0, *map(len, docs)])
    expected = [reference_log_likelihood(network, tokens) for tokens in docs]
    assert network.log_likelihoods(np.concatenate(docs), offsets) == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(2)
    inputs, targets = rng.integers(TINY_GRU_SETTINGS.n_tokens, size=(2, 5, 4))
    targets[-1, -1] = -1
    state = rng.normal(size=(TINY_GRU_SETTINGS.hidden, 4))
    gradient = Gru(TINY_GRU_SETTINGS, np.zeros_like(network.weights))
    network.run_window(inputs, targets, state, gradient)

    def loss(delta):
        return (
            -Gru(TINY_GRU_SETTINGS, network.weights + delta)
            .run_window(inputs, targets, state)[0]
            .sum()
        )

    numerical_gradient = [
        (loss(delta) - loss(-delta)) / 2e-6
        for delta in np.eye(len(network.weights)) * 1e-6
    ]
    assert gradient.weights == pytest.approx(numerical_gradient, abs=1e-6)


def test_gru_outperforms_count_baseline_on_held_out_documents(spark, sample_dir):
    scores = queries.lm_scores(spark, sample_dir).where("held_out").toPandas()
    assert (scores.score > scores.base_score).mean() > 0.9
