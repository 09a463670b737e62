"""A linear-chain conditional random field with two tags (Lafferty et al., 2001).

Texts are concatenated into one chain, each followed by a boundary position fixed to tag 0.
"""

import math
from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from blogsieve.llm.arrays import slice_by_weight, counts_to_offsets, ranges

# Scores are clipped to this magnitude to keep odds finite. Probabilities saturate well before it.
_MAX_SCORE = 50.0

# Maximum change to any weight in one iteration.
_MAX_STEP = 2.0

# Sized so that the arrays for one chain fit in the CPU cache.
_TOKENS_PER_CHAIN = 1 << 16


def minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise a convex ``objective``, which returns its value and gradient, using L-BFGS."""
    x, (value, gradient), history = x0, objective(x0), deque(maxlen=8)
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        # Cap the step: likelihoods are nearly flat far from the optimum, so full steps overshoot.
        direction /= max(np.abs(direction).max() / _MAX_STEP, 1)

        while (trial := objective(x + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if value - trial[0] <= 1e-5 * abs(value):
            break
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x


def _forward_odds(emissions: np.ndarray, exp_transitions: np.ndarray) -> np.ndarray:
    """Return the odds of tag 1 at each position, given the chain up to that position.

    Each step transforms the odds by a 2 x 2 matrix, so the chain is split into segments and
    vectorised across them in two passes. The first computes each segment's matrix product, which
    gives the next segment's initial odds. The second runs the recurrence from those initial odds.
    """
    segment_length = math.isqrt(len(emissions)) // 4 + 1
    grid = (
        np.pad(emissions, (0, -len(emissions) % segment_length))
        .reshape(-1, segment_length)
        .T.copy()
    )
    products = np.repeat(np.eye(2)[:, :, None], grid.shape[1], axis=2)
    for row in grid:
        products = np.tensordot(exp_transitions.T, products, 1)
        products[1] *= row
        products /= products.sum(axis=(0, 1))

    initial_odds = [0.0]
    for matrix in products.reshape(4, -1).T.tolist():
        zero_from_zero, zero_from_one, one_from_zero, one_from_one = matrix
        odds = initial_odds[-1]
        initial_odds.append(
            (one_from_zero + one_from_one * odds)
            / (zero_from_zero + zero_from_one * odds)
        )

    odds = np.array(initial_odds[:-1])
    for row in grid:
        row *= (exp_transitions[0, 1] + exp_transitions[1, 1] * odds) / (
            exp_transitions[0, 0] + exp_transitions[1, 0] * odds
        )
        odds = row
    return grid.T.ravel()[: len(emissions)]


class Posterior(NamedTuple):
    """Per-token marginals of tag 1, expected transition counts and the log partition function."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


def _token_positions(lengths: np.ndarray) -> np.ndarray:
    return ranges(counts_to_offsets(lengths + 1)[:-1], lengths)


def _forward_backward_chain(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> Posterior:
    clipped_scores, clipped_transitions = (
        arr.clip(-_MAX_SCORE, _MAX_SCORE) for arr in (scores, transitions)
    )
    positions = _token_positions(lengths)
    exp_transitions = np.exp(clipped_transitions)
    emissions = np.zeros(len(scores) + len(lengths))
    emissions[positions] = np.exp(clipped_scores)
    forward = _forward_odds(emissions, exp_transitions)
    prev_odds = np.roll(forward, 1)
    next_odds = np.append(_forward_odds(emissions[::-1], exp_transitions.T)[-2::-1], 0)

    odds = (
        forward
        * (exp_transitions[1, 0] + exp_transitions[1, 1] * next_odds)
        / (exp_transitions[0, 0] + exp_transitions[0, 1] * next_odds)
    )
    tag_probs = [1 / (1 + odds), odds / (1 + odds)]
    incoming = [
        exp_transitions[0, tag] + exp_transitions[1, tag] * prev_odds for tag in (0, 1)
    ]
    from_zero = np.array(
        [
            exp_transitions[0, tag] * (tag_probs[tag] / incoming[tag]).sum()
            for tag in (0, 1)
        ]
    )
    expected = np.array(
        [from_zero, [tag_probs[0].sum(), tag_probs[1].sum()] - from_zero]
    )
    marginals = tag_probs[1][positions]
    clip_correction = ((scores - clipped_scores) * marginals).sum()
    clip_correction += ((transitions - clipped_transitions) * expected).sum()
    return Posterior(
        marginals, expected, float(np.log(incoming[0]).sum() + clip_correction)
    )


def forward_backward(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> Posterior:
    """Run the forward-backward algorithm on one or more texts, given per-token scores for tag 1."""
    offsets = counts_to_offsets(lengths)
    posteriors = [
        _forward_backward_chain(
            scores[offsets[batch.start] : offsets[batch.stop]],
            lengths[batch],
            transitions,
        )
        for batch in slice_by_weight(lengths + 1, _TOKENS_PER_CHAIN)
    ]
    marginals, transition_counts, log_partitions = zip(*posteriors)
    return Posterior(
        np.concatenate(marginals), sum(transition_counts), sum(log_partitions)
    )


class LinearChainCrf(NamedTuple):
    """CRF parameters: feature weights and a bias for tag 1, and tag transition weights.

    ``features`` arguments are arrays of indices into ``weights``, with one column per token.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        lengths: np.ndarray,
        tags: np.ndarray,
        n_features: int,
        l2_penalty: float = 0.1,
        iterations: int = 40,
        min_positive_count: int = 3,
    ) -> "LinearChainCrf":
        """Fit the model by maximising the L2-regularised log-likelihood of the boolean ``tags``."""
        positive_counts = np.bincount(features[:, tags].ravel(), minlength=n_features)
        # Drop features rarely seen with tag 1, which would take weight from those that generalise.
        is_active = positive_counts >= min_positive_count
        active_features = np.flatnonzero(is_active)
        template_idx, token_idx = np.nonzero(is_active[features])
        feature_idx = np.searchsorted(
            active_features, features[template_idx, token_idx]
        )

        chain = np.zeros(len(tags) + len(lengths), np.int64)
        chain[_token_positions(lengths)] = tags
        transition_counts = np.bincount(2 * np.roll(chain, 1) + chain, minlength=4)
        observed = np.concatenate(
            [transition_counts, [tags.sum()], positive_counts[active_features]]
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            scores = params[4] + np.bincount(
                token_idx, params[5:][feature_idx], len(tags)
            )
            marginals, expected_transitions, log_partition = forward_backward(
                scores, lengths, params[:4].reshape(2, 2)
            )
            expected_features = np.bincount(
                feature_idx, marginals[token_idx], len(active_features)
            )
            expected = np.concatenate(
                [expected_transitions.ravel(), [marginals.sum()], expected_features]
            )
            loss = log_partition - params @ observed + l2_penalty / 2 * params @ params
            return loss, expected - observed + l2_penalty * params

        initial_params = np.zeros(len(observed))
        initial_params[4] = math.log((tags.sum() + 1) / (len(tags) + 1))
        params = minimise(objective, initial_params, iterations)
        weights = np.zeros(n_features, np.float32)
        weights[active_features] = params[5:]
        return cls(weights, float(params[4]), params[:4].reshape(2, 2))

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of tag 1, given its full text."""
        scores = np.full(features.shape[1], self.bias)
        for feature_row in features:
            scores += self.weights[feature_row]
        return forward_backward(scores, lengths, self.transitions).marginals
