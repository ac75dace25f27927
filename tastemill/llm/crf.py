"""A linear-chain conditional random field with two tags (Lafferty et al., 2001).

Token sequences are concatenated into one array; ``is_start`` marks the first token of each.
"""

from dataclasses import dataclass
from math import isqrt

import numpy as np

from tastemill.llm.fitting import minimise

_SCORE_LIMIT = 25.0


def _forward_pass(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Return each token's odds of being tagged, given the tokens up to and including it.

    Each step multiplies the forward vector by a 2 x 2 matrix. The array is split into chunks that
    are processed together in two vectorised passes. The first computes each chunk's matrix
    product, from which the chunks' initial vectors are derived. The second computes per-token odds.
    """
    n_tokens = len(odds)
    chunk_size = isqrt(n_tokens // 16) + 1
    odds, transitions = (
        np.pad(x, (0, -n_tokens % chunk_size), constant_values=1)
        .reshape(-1, chunk_size)
        .T.copy()
        for x in (odds, transitions)
    )
    untagged, tagged = np.zeros((2, 2, odds.shape[1]))
    untagged[0] = tagged[1] = 1
    for emission, transition in zip(odds, transitions):
        untagged, tagged = untagged + tagged, emission * (
            untagged + transition * tagged
        )
        scale = 1 / (untagged[0] + untagged[1])
        untagged *= scale
        tagged *= scale

    initial_odds = [0.0]
    for a, b, c, d in zip(*untagged.tolist(), *tagged.tolist()):
        initial_odds.append((c + d * initial_odds[-1]) / (a + b * initial_odds[-1]))
    prev_odds = np.array(initial_odds[:-1])
    forward = np.empty_like(odds)
    for step, (emission, transition) in enumerate(zip(odds, transitions)):
        prev_odds = forward[step] = (
            emission * (1 + transition * prev_odds) / (1 + prev_odds)
        )
    return forward.T.ravel()[:n_tokens]


def forward_backward(
    scores: np.ndarray, is_start: np.ndarray, cohesion: float
) -> tuple[np.ndarray, float, float]:
    """Return per-token marginals, the expected number of adjacent tagged pairs, and log Z.

    A tag sequence's score is the sum of its tagged tokens' ``scores``, plus the transition weight
    ``cohesion`` for each adjacent tagged pair. With two tags, any transition matrix reduces to
    this single weight.
    """
    odds = np.exp(np.clip(scores, -_SCORE_LIMIT, _SCORE_LIMIT))
    transitions = np.where(
        is_start, 1.0, np.exp(np.clip(cohesion, -_SCORE_LIMIT, _SCORE_LIMIT))
    )
    forward = _forward_pass(odds, transitions)
    backward = _forward_pass(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
    posterior_odds = forward * backward / odds
    marginals = posterior_odds / (1 + posterior_odds)
    pair_odds = np.where(is_start, 0.0, transitions * np.roll(forward, 1))
    return (
        marginals,
        float(marginals @ (pair_odds / (1 + pair_odds))),
        float(np.log1p(forward).sum()),
    )


@dataclass(frozen=True)
class Crf:
    """CRF parameters. A token's score is ``bias`` plus the ``weights`` of its features."""

    weights: np.ndarray
    bias: float
    cohesion: float

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return each token's probability of being tagged; ``features`` has a column per token."""
        scores = self.bias + self.weights[features].sum(axis=0, dtype=float)
        return forward_backward(scores, is_start, self.cohesion)[0]


def fit(
    features: np.ndarray,
    is_start: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    penalty: float,
) -> Crf:
    """Maximise the conditional likelihood of the boolean ``tags``, with an L2 ``penalty``."""
    counts = np.bincount(features.ravel(), minlength=n_features)
    active_features = np.flatnonzero(counts)
    dense_ids = (np.cumsum(counts > 0, dtype=np.int32) - 1)[features]
    observed_pairs = float((tags & np.roll(tags, 1) & ~is_start).sum())
    # Scale parameters down by feature frequency to improve conditioning.
    scales = 1 / np.sqrt(
        1 + np.append(counts[active_features], [len(tags), len(tags)]) / 1000
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params * scales
        scores = np.clip(
            weights[-2] + weights[dense_ids].sum(axis=0), -_SCORE_LIMIT, _SCORE_LIMIT
        )
        marginals, expected_pairs, log_z = forward_backward(
            scores, is_start, weights[-1]
        )
        errors = marginals - tags
        gradient = (
            sum(np.bincount(row, errors, len(weights)) for row in dense_ids)
            + penalty * weights
        )
        gradient[-2:] += errors.sum(), expected_pairs - observed_pairs
        loss = (
            log_z
            - scores @ tags
            - weights[-1] * observed_pairs
            + penalty * weights @ weights / 2
        )
        return loss, gradient * scales

    initial_params = np.zeros(len(scales))
    initial_params[-2] = np.log((tags.sum() + 1) / (len(tags) + 2)) / scales[-2]
    fitted = minimise(objective, initial_params, max_steps=50) * scales
    weights = np.zeros(n_features, np.float32)
    weights[active_features] = fitted[:-2]
    return Crf(weights, float(fitted[-2]), float(fitted[-1]))
