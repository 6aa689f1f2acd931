"""UMAP layout kernels (McInnes, Healy and Melville, 2018) for one block of points.

2D positions are represented as complex numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import numpy as np

# Minimum bandwidth, as a fraction of a point's mean distance to its neighbours.
MIN_BANDWIDTH = 1e-3

# Negative samples per sampled edge, and the clipping threshold for each attractive or repulsive gradient.
NEGATIVE_SAMPLES = 5
GRADIENT_CLIP = 4.0

_BISECTION_STEPS = 40


def membership_strengths(distances: np.ndarray, n_neighbors: int) -> np.ndarray:
    """Compute each row's neighbour weights, with 1 for the nearest and a target sum of log2(n_neighbors)."""
    target = math.log2(n_neighbors)
    if distances.shape[1] <= target:
        return np.ones_like(distances)
    nearest_dist = np.where(distances > 0, distances, np.inf).min(axis=1, keepdims=True)
    excess_dist = np.maximum(distances - nearest_dist, 0)
    mean_dist = distances.sum(axis=1, keepdims=True) / n_neighbors
    low = np.where(mean_dist > 0, MIN_BANDWIDTH * mean_dist, 1)
    high = np.maximum(
        low,
        excess_dist.max(axis=1, keepdims=True) / math.log(distances.shape[1] / target),
    )
    for _ in range(_BISECTION_STEPS):
        mid = (low + high) / 2
        meets_target = np.exp(-excess_dist / mid).sum(axis=1, keepdims=True) >= target
        low = np.where(meets_target, low, mid)
        high = np.where(meets_target, mid, high)
    return np.exp(-excess_dist / high)


def fit_similarity_curve(min_dist: float) -> tuple[float, float]:
    """Fit `a` and `b` so that 1 / (1 + a * d^(2b)) approximates 1 up to `min_dist` and exponential decay beyond."""
    distances = np.linspace(0, 3, 300)[1:]
    target = np.exp(np.minimum(min_dist - distances, 0))
    a, b = 1.0, 1.0
    for _ in range(50):
        power = distances ** (2 * b)
        fitted = 1 / (1 + a * power)
        jacobian = -(fitted**2 * power)[:, None] * np.stack(
            [np.ones_like(power), 2 * a * np.log(distances)], axis=1
        )
        a, b = (a, b) + np.linalg.lstsq(jacobian, target - fitted)[0] / 2
    return float(a), float(b)


def _apply_gradients(
    positions: np.ndarray,
    n_movable: int,
    indices: np.ndarray,
    grads: np.ndarray,
    lr: float,
) -> None:
    clipped = np.clip(grads.view(np.float32), -GRADIENT_CLIP, GRADIENT_CLIP)
    positions.real[:n_movable] += lr * np.bincount(indices, clipped[0::2], n_movable)
    positions.imag[:n_movable] += lr * np.bincount(indices, clipped[1::2], n_movable)


def optimize_layout(
    positions: np.ndarray,
    n_movable: int,
    edges: tuple[np.ndarray, np.ndarray, np.ndarray],
    negative_pool: np.ndarray,
    rates: Iterable[float],
    curve: tuple[float, float],
    rng: np.random.Generator,
) -> None:
    """Optimize the first `n_movable` complex64 `positions` in place, running one epoch per learning rate.

    Each `(head, tail, weight)` edge is sampled according to its weight. A sampled edge attracts its head to
    its tail and repels the head from negative samples drawn from `negative_pool`. A weight above 1
    represents multiple edges and scales the attraction accordingly.
    """
    (heads, tails, weights), (a, b) = edges, curve
    strengths = np.maximum(weights, 1)
    for lr in rates:
        sampled = np.flatnonzero(rng.random(len(weights), np.float32) < weights)
        anchors = heads[sampled].repeat(NEGATIVE_SAMPLES)
        deltas = (
            positions[anchors]
            - positions[
                negative_pool[rng.integers(len(negative_pool), size=len(anchors))]
            ]
        )
        dist_sq = np.square(deltas.real) + np.square(deltas.imag)
        _apply_gradients(
            positions,
            n_movable,
            anchors,
            deltas * (2 * b / ((1e-3 + dist_sq) * (1 + a * dist_sq**b))),
            lr,
        )

        # Each edge contributes to a point twice, once per direction.
        for batch in (sampled[0::2], sampled[1::2]):
            deltas = positions[tails[batch]] - positions[heads[batch]]
            dist_sq = np.square(deltas.real) + np.square(deltas.imag) + 1e-12
            power = a * dist_sq**b
            attraction = deltas * (
                2 * b * strengths[batch] * power / (dist_sq * (1 + power))
            )
            _apply_gradients(positions, n_movable, heads[batch], attraction, 2 * lr)
