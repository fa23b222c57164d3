"""A gated attention network for multiple instance learning (Ilse et al., 2018)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tillwatch.llm.words import group_sums, offsets


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Activations(NamedTuple):
    """Forward-pass activations. `pooled` and `scores` are per bag; the other fields are per instance."""

    encoded: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    pooled: np.ndarray
    scores: np.ndarray


class GatedAttention(NamedTuple):
    """Network parameters. Each input bag must consist of one or more consecutive instance rows."""

    encoder: np.ndarray
    encoder_bias: np.ndarray
    content: np.ndarray
    gate: np.ndarray
    attention: np.ndarray
    head: np.ndarray
    head_bias: np.ndarray

    @classmethod
    def initial(
        cls, input_dim: int, hidden_dim: int, rng: np.random.Generator
    ) -> GatedAttention:
        """Initialize random weights and a zero output head, so that every bag initially scores 0.5."""

        def init_weights(fan_in: int, *output_dims: int) -> np.ndarray:
            return rng.normal(0, fan_in**-0.5, (fan_in, *output_dims))

        layers = (
            init_weights(hidden_dim, hidden_dim),
            init_weights(hidden_dim, hidden_dim),
            init_weights(hidden_dim),
        )
        return cls(
            init_weights(input_dim, hidden_dim),
            np.zeros(hidden_dim),
            *layers,
            np.zeros(hidden_dim),
            np.zeros(1),
        )

    def forward(self, instances: np.ndarray, bag_sizes: np.ndarray) -> Activations:
        """Encode the instances, apply attention pooling within each bag, and score the bags."""
        encoded = np.tanh(instances @ self.encoder + self.encoder_bias)
        content = np.tanh(encoded @ self.content)
        gate = sigmoid(encoded @ self.gate)
        attn_logits = (content * gate) @ self.attention
        exp_logits = np.exp(
            attn_logits
            - np.repeat(
                np.maximum.reduceat(attn_logits, offsets(bag_sizes)[:-1]), bag_sizes
            )
        )
        attention = exp_logits / np.repeat(group_sums(exp_logits, bag_sizes), bag_sizes)
        pooled = group_sums(attention[:, None] * encoded, bag_sizes)
        return Activations(
            encoded,
            content,
            gate,
            attention,
            pooled,
            sigmoid(pooled @ self.head + self.head_bias),
        )

    def gradient(
        self, instances: np.ndarray, bag_sizes: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Compute the parameter gradients of the mean log loss over all bags."""
        activations = self.forward(instances, bag_sizes)
        d_logit = (activations.scores - labels) / len(labels)
        d_weighted = np.repeat(d_logit, bag_sizes) * activations.attention
        d_attn_logits = d_weighted * (
            activations.encoded @ self.head
            - np.repeat(activations.pooled @ self.head, bag_sizes)
        )
        d_gated = np.outer(d_attn_logits, self.attention)
        d_content = d_gated * activations.gate * (1 - activations.content**2)
        d_gate = (
            d_gated * activations.content * activations.gate * (1 - activations.gate)
        )
        d_encoded = (
            np.outer(d_weighted, self.head)
            + d_content @ self.content.T
            + d_gate @ self.gate.T
        )
        d_preactivation = d_encoded * (1 - activations.encoded**2)
        return GatedAttention(
            encoder=instances.T @ d_preactivation,
            encoder_bias=d_preactivation.sum(axis=0),
            content=activations.encoded.T @ d_content,
            gate=activations.encoded.T @ d_gate,
            attention=(activations.content * activations.gate).T @ d_attn_logits,
            head=activations.pooled.T @ d_logit,
            head_bias=d_logit.sum(keepdims=True),
        )
