"""A binary linear-chain conditional random field (CRF), vectorized across sequences.

The score of a tag sequence is the sum of ``scores[t]`` over its tagged tokens, plus ``coupling`` for each pair
of adjacent tagged tokens. With binary tags, all other transition weights can be absorbed into the scores.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Scores are clipped to this magnitude so that odds and their products cannot overflow.
_MAX_SCORE = 50


class Marginals(NamedTuple):
    """Per-token marginal probability, pairwise marginal with the previous token, and log normalizer term."""

    tagged: np.ndarray
    tagged_with_previous: np.ndarray
    log_normalizer: np.ndarray


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, coupling: float
) -> Marginals:
    """Compute exact marginals, treating all sequences as one chain with no coupling across sequence boundaries."""
    odds = np.exp(scores.clip(-_MAX_SCORE, _MAX_SCORE))
    transitions = np.full(
        len(scores) + 1, np.exp(np.clip(coupling, -_MAX_SCORE, _MAX_SCORE))
    )
    transitions[offsets] = 1
    forward = odds * _forward_messages(odds, transitions[1:])
    backward = odds * _forward_messages(odds[::-1], transitions[-2::-1])[::-1]
    prev_forward = np.roll(forward, 1)
    joint = prev_forward * transitions[:-1] * backward
    total = 1 + prev_forward + backward + joint
    return Marginals(
        (backward + joint) / total,
        np.where(has_previous_token(offsets), joint / total, 0),
        np.log1p(forward),
    )


def has_previous_token(offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens that are not the first in their sequence."""
    mask = np.ones(offsets[-1] + 1, bool)
    mask[offsets] = False
    return mask[:-1]


def _forward_messages(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute each token's forward message: the factor by which all preceding tokens scale its odds."""
    return _solve_recurrence(odds * transitions, np.ones_like(odds), odds)


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve the recurrence m[0] = 1, m[t + 1] = (a[t] m[t] + b[t]) / (c[t] m[t] + 1).

    Two consecutive steps compose into one of the same form, so recursive halving replaces a per-token loop.
    """
    values = np.ones(len(a))
    if len(a) > 1:
        (a1, a2), (b1, b2), (c1, c2) = (
            np.pad(x, (0, len(x) % 2)).reshape(-1, 2).T for x in (a, b, c)
        )
        scale = c2 * b1 + 1
        values[::2] = even = _solve_recurrence(
            (a2 * a1 + b2 * c1) / scale, (a2 * b1 + b2) / scale, (c2 * a1 + c1) / scale
        )
        values[1::2] = ((a1 * even + b1) / (c1 * even + 1))[: len(a) // 2]
    return values


def fit_crf(
    features: np.ndarray,
    tags: np.ndarray,
    offsets: np.ndarray,
    background_count: int,
    l2_penalty: float,
) -> tuple[np.ndarray, float, float]:
    """Fit the feature weights, bias and coupling by maximizing the L2-regularized likelihood of ``tags``.

    Row t of ``features`` holds token t's feature indices, with -1 for missing features. ``background_count``
    counts additional untagged tokens with no features and no tagged neighbour, which only affect the bias.
    """
    token_indices, slots = np.nonzero(features >= 0)
    feature_ids = features[token_indices, slots]
    tagged_pairs = np.sum(tags & np.roll(tags, 1) & has_previous_token(offsets))

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, (bias, coupling) = params[:-2], params[-2:]
        scores = bias + np.bincount(token_indices, weights[feature_ids], len(tags))
        marginals = forward_backward(scores, offsets, coupling)
        error = marginals.tagged - tags
        log_normalizer = (
            marginals.log_normalizer.sum() + background_count * np.logaddexp(0, bias)
        )
        loss = log_normalizer - scores[tags].sum() - coupling * tagged_pairs
        shared_grads = [
            error.sum() + background_count * logistic(bias),
            marginals.tagged_with_previous.sum() - tagged_pairs,
        ]
        gradient = np.append(
            np.bincount(feature_ids, error[token_indices]), shared_grads
        )
        return loss + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    log_prior = np.log((tags.sum() + 1) / (len(tags) + background_count + 2))
    params = minimize_lbfgs(
        loss_and_gradient, np.append(np.zeros(features.max() + 1), [log_prior, 0])
    )
    return params[:-2], float(params[-2]), float(params[-1])


def logistic(scores: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -scores))


def minimize_lbfgs(
    loss_and_gradient: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 40,
) -> np.ndarray:
    """Minimize a strictly convex loss using L-BFGS with a backtracking line search."""
    loss, gradient = loss_and_gradient(params)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(max_iter):
        direction, alphas = gradient.copy(), []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ direction / (param_delta @ grad_delta))
            direction -= alphas[-1] * grad_delta
        if history:
            direction *= (
                history[-1][0] @ history[-1][1] / (history[-1][1] @ history[-1][1])
            )
        else:
            direction /= max(1, np.abs(gradient).max())
        for param_delta, grad_delta in history:
            direction += (
                alphas.pop() - grad_delta @ direction / (param_delta @ grad_delta)
            ) * param_delta
        while gradient @ direction > 1e-7:
            new_loss, new_gradient = loss_and_gradient(params - direction)
            if new_loss <= loss - 1e-4 * gradient @ direction:
                break
            direction /= 4
        else:
            break
        history = [*history[-9:], (-direction, new_gradient - gradient)]
        params = params - direction
        loss = new_loss
        gradient = new_gradient
    return params
