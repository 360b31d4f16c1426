"""A skip-chain conditional random field (Sutton and McCallum, 2004).

Chain edges connect adjacent tokens, and skip edges connect distant mentions of the same word.
Together they form cycles, so marginals are approximated with loopy belief propagation. Label 0 is
the background class.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# A fixed number of sweeps makes a document's result independent of the others in its batch.
SWEEPS = 6


class TokenGraph(NamedTuple):
    """A row of hashed ``features`` per token, and two ``(2, edges)`` arrays of token indices.

    Within each edge type, a token appears at most once as the source and at most once as the target.
    """

    features: np.ndarray
    chain: np.ndarray
    skips: np.ndarray

    def restricted(self, keep_mask: np.ndarray) -> TokenGraph:
        """Return the subgraph induced by the tokens selected by ``keep_mask``."""
        new_indices = np.cumsum(keep_mask) - 1
        edges = (
            new_indices[e[:, keep_mask[e].all(axis=0)]]
            for e in (self.chain, self.skips)
        )
        return TokenGraph(self.features[keep_mask], *edges)


@dataclass(frozen=True)
class SkipChainModel:
    """Log potentials for each known feature and label, and for each label pair per edge type."""

    known_features: np.ndarray
    weights: np.ndarray
    chain: np.ndarray
    skip: np.ndarray

    def marginals(self, graph: TokenGraph) -> np.ndarray:
        """Return the marginal probability of each label for each token."""
        unary = _unary_potentials(
            self.weights, _lookup_weight_rows(graph, self.known_features)
        )
        return run_belief_propagation(
            unary, [(graph.chain, self.chain), (graph.skips, self.skip)]
        )[0]


def run_belief_propagation(
    unary: np.ndarray,
    factors: list[tuple[np.ndarray, np.ndarray]],
    sweeps: int = SWEEPS,
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Run sum-product message passing over ``(edges, log potentials)`` factors.

    Returns the token marginals and, for each factor, the expected count of each label pair.
    """
    beliefs = unary.copy()
    # ``messages[end]`` holds the latest log message that each edge sent to that endpoint.
    factor_messages = [
        np.zeros((2, edges.shape[1], unary.shape[1])) for edges, _ in factors
    ]
    for _ in range(sweeps):
        for (edges, potentials), messages in zip(factors, factor_messages):
            for sender, receiver, table in ((0, 1, potentials), (1, 0, potentials.T)):
                new_message = np.log(
                    _softmax(beliefs[edges[sender]] - messages[sender]) @ np.exp(table)
                )
                beliefs[edges[receiver]] += new_message - messages[receiver]
                messages[receiver] = new_message

    pair_counts = []
    for (edges, potentials), messages in zip(factors, factor_messages):
        source_probs, target_probs = (
            _softmax(beliefs[edges[end]] - messages[end]) for end in (0, 1)
        )
        normalizers = np.einsum(
            "ij,ij->i", source_probs @ np.exp(potentials), target_probs
        )
        pair_counts.append(
            (source_probs / normalizers[:, None]).T @ target_probs * np.exp(potentials)
        )
    return _softmax(beliefs), pair_counts


def fit(
    graph: TokenGraph,
    labels: np.ndarray,
    n_labels: int,
    epochs: int = 40,
    l2_penalty: float = 0.3,
) -> SkipChainModel:
    """Maximise the L2-regularised log-likelihood of ``labels`` with AdaGrad.

    The expected counts in the gradient are estimated by belief propagation.
    """
    unique_features, feature_counts = np.unique(graph.features, return_counts=True)
    known_features = unique_features[feature_counts > 1]
    weight_rows = _lookup_weight_rows(graph, known_features)
    one_hot = np.eye(n_labels)[labels]
    observed_chain, observed_skips = (
        one_hot[e[0]].T @ one_hot[e[1]] for e in (graph.chain, graph.skips)
    )
    # The last weight row is shared by all unknown features and stays zero.
    parameters = [
        np.zeros((n, n_labels)) for n in (len(known_features) + 1, n_labels, n_labels)
    ]
    weights, chain, skip = parameters
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    for _ in range(epochs):
        factors = [(graph.chain, chain), (graph.skips, skip)]
        marginals, (expected_chain, expected_skips) = run_belief_propagation(
            _unary_potentials(weights, weight_rows), factors
        )
        errors = np.repeat(one_hot - marginals, weight_rows.shape[1], axis=0)
        weight_grad = np.column_stack(
            [np.bincount(weight_rows.ravel(), e, len(weights)) for e in errors.T]
        )
        weight_grad[-1] = 0
        # Skip edges only score label disagreement, so repetition alone does not favour any label.
        skip_grad = (observed_skips - expected_skips) * (1 - np.eye(n_labels))
        gradients = (
            weight_grad,
            observed_chain - expected_chain,
            skip_grad + skip_grad.T,
        )
        for parameter, gradient, accumulator in zip(
            parameters, gradients, accumulators
        ):
            gradient = gradient - l2_penalty * parameter
            accumulator += gradient**2
            parameter += gradient / np.sqrt(accumulator)
    return SkipChainModel(known_features, weights, chain, skip)


def _lookup_weight_rows(graph: TokenGraph, known_features: np.ndarray) -> np.ndarray:
    weight_rows = pc.index_in(
        graph.features.ravel(), pa.array(known_features)
    ).fill_null(len(known_features))
    return weight_rows.to_numpy().reshape(graph.features.shape)


def _unary_potentials(weights: np.ndarray, weight_rows: np.ndarray) -> np.ndarray:
    return sum(weights.take(column, axis=0) for column in weight_rows.T)


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)
