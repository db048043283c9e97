"""Gated-attention pooling for multiple instance learning (Ilse, Tomczak and Welling, 2018).

Bags are passed as one matrix with a row per instance. `offsets` holds the start of each bag,
followed by the end of the last one. Bags must be non-empty.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from shiftlens.llm.words import counts_to_offsets, positions_in_runs

_HIDDEN_UNITS = 32
_ATTENTION_UNITS = 16
_STEPS = 800
_BAGS_PER_STEP = 48
_LEARNING_RATE = 0.005
_WEIGHT_DECAY = 0.002

# Added to each feature's standard deviation to avoid amplifying near-constant features.
_MIN_SCALE = 0.05


class Weights(NamedTuple):
    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


class Activations(NamedTuple):
    hidden: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray  # per instance; sums to 1 within each bag
    pooled: np.ndarray
    probability: np.ndarray  # per bag


class AttentionModel(NamedTuple):
    """Fitted weights, with the mean and scale used to standardize input features."""

    centre: np.ndarray
    scale: np.ndarray
    weights: Weights

    def apply(self, instances: np.ndarray, offsets: np.ndarray) -> Activations:
        return forward(self.weights, (instances - self.centre) / self.scale, offsets)


def forward(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray
) -> Activations:
    """Encode the instances, pool each bag with gated attention, and score the pooled vectors."""
    starts, sizes = offsets[:-1], np.diff(offsets)
    hidden = np.tanh(instances @ weights.encoder + weights.encoder_bias)
    content = np.tanh(hidden @ weights.content)
    gate = _sigmoid(hidden @ weights.gate)
    logits = (content * gate) @ weights.attention
    exp_logits = np.exp(logits - np.maximum.reduceat(logits, starts).repeat(sizes))
    attention = exp_logits / np.add.reduceat(exp_logits, starts).repeat(sizes)
    pooled = np.add.reduceat(attention[:, None] * hidden, starts)
    probability = _sigmoid(pooled @ weights.output + weights.output_bias)
    return Activations(hidden, content, gate, attention, pooled, probability)


def gradients(
    weights: Weights, instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradients of the mean cross-entropy loss over the bags."""
    hidden, content, gate, attention, pooled, probability = forward(
        weights, instances, offsets
    )
    sizes = np.diff(offsets)
    d_output = (probability - labels) / len(labels)
    d_pooled = np.outer(d_output.repeat(sizes), weights.output)
    d_logit = attention * (d_pooled * (hidden - pooled.repeat(sizes, axis=0))).sum(
        axis=1
    )
    d_gated = np.outer(d_logit, weights.attention)
    d_content = d_gated * gate * (1 - content**2)
    d_gate = d_gated * content * gate * (1 - gate)
    d_hidden = (1 - hidden**2) * (
        attention[:, None] * d_pooled
        + d_content @ weights.content.T
        + d_gate @ weights.gate.T
    )
    return Weights(
        encoder=instances.T @ d_hidden,
        encoder_bias=d_hidden.sum(axis=0),
        content=hidden.T @ d_content,
        gate=hidden.T @ d_gate,
        attention=(content * gate).T @ d_logit,
        output=pooled.T @ d_output,
        output_bias=d_output.sum(keepdims=True),
    )


def fit_attention(
    instances: np.ndarray, offsets: np.ndarray, labels: np.ndarray, seed: int = 0
) -> AttentionModel:
    """Train with Adam on one 0/1 label per bag. With no bags, the model always predicts 0.5."""
    rng = np.random.default_rng(seed)
    num_features = instances.shape[1]
    weights = _initialize_weights(num_features, rng)
    if not len(labels):
        return AttentionModel(np.zeros(num_features), np.ones(num_features), weights)

    mean = instances.mean(axis=0)
    scale = instances.std(axis=0) + _MIN_SCALE
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in range(2)
    )
    sizes = np.diff(offsets)
    for step in range(1, _STEPS + 1):
        bags = rng.choice(len(labels), min(len(labels), _BAGS_PER_STEP), replace=False)
        batch = instances[
            offsets[bags].repeat(sizes[bags]) + positions_in_runs(sizes[bags])
        ]
        grads = gradients(
            weights,
            (batch - mean) / scale,
            counts_to_offsets(sizes[bags]),
            labels[bags],
        )
        lr = _LEARNING_RATE * (1 - step / (_STEPS + 1))
        for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
            grad = grad + _WEIGHT_DECAY * param
            m += 0.1 * (grad - m)
            v += 0.001 * (grad**2 - v)
            param -= lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    # Score in double precision so that results don't depend on the other rows in the batch.
    return AttentionModel(mean.astype(np.float64), scale.astype(np.float64), weights)


def _initialize_weights(num_features: int, rng: np.random.Generator) -> Weights:
    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[0] ** -0.5, shape).astype(np.float32)

    return Weights(
        encoder=sample_normal(num_features, _HIDDEN_UNITS),
        encoder_bias=np.zeros(_HIDDEN_UNITS, np.float32),
        content=sample_normal(_HIDDEN_UNITS, _ATTENTION_UNITS),
        gate=sample_normal(_HIDDEN_UNITS, _ATTENTION_UNITS),
        attention=sample_normal(_ATTENTION_UNITS),
        output=np.zeros(_HIDDEN_UNITS, np.float32),
        output_bias=np.zeros(1, np.float32),
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
