"""Rank-one update of a symmetric eigendecomposition, without recomputing it from scratch.

The new eigenvalues of diag(d) + z z' are the roots of the secular equation
1 + sum(z_i^2 / (d_i - x)) = 0 (Bunch, Nielsen and Sorensen 1978).
"""

from __future__ import annotations

import numpy as np

_EPSILON = np.finfo(float).eps
# Interpolation takes about six iterations. This limit lets bisection alone reach any root left after deflation.
_MAX_ITERATIONS = 200


def rank_one_update(
    eigenvalues: np.ndarray, eigenvectors: np.ndarray, row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ascending eigenvalues and the eigenvectors (as columns) after adding the outer product of `row`."""
    eigenvalues, eigenvectors, weights = (
        eigenvalues.copy(),
        eigenvectors.copy(),
        row @ eigenvectors,
    )
    if not (scale := max(eigenvalues[-1], weights @ weights)):
        return eigenvalues, eigenvectors
    poles = eigenvalues / scale
    weights = weights / np.sqrt(scale)
    if len(active := _deflate(poles, eigenvectors, weights)):
        poles, weights = poles[active], weights[active]
        distances = _distances_to_roots(poles, weights**2)
        eigenvalues[active] = scale * (poles - distances.diagonal())
        eigenvectors[:, active] = eigenvectors[:, active] @ _compute_eigenvectors(
            poles, weights, distances
        )
    order = np.argsort(eigenvalues, kind="stable")
    return eigenvalues[order], eigenvectors[:, order]


def _deflate(
    poles: np.ndarray, eigenvectors: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return the indices of the eigenpairs to update: those with non-negligible weight, one per repeated eigenvalue.

    Eigenvectors of a repeated eigenvalue are rotated in place, so that the last one carries all their weight.
    """
    active = np.flatnonzero(np.abs(weights) > 8 * _EPSILON)
    tied = np.flatnonzero(np.diff(poles[active]) <= 8 * _EPSILON)
    for pair in zip(active[tied], active[tied + 1]):
        pair = list(pair)
        norm = np.hypot(*weights[pair])
        sine, cosine = weights[pair] / norm
        eigenvectors[:, pair] = eigenvectors[:, pair] @ [
            [cosine, sine],
            [-sine, cosine],
        ]
        weights[pair] = 0, norm
    return np.delete(active, tied)


def _distances_to_roots(poles: np.ndarray, squared_weights: np.ndarray) -> np.ndarray:
    """Return the matrix of pole i minus root j, solving for all roots at once. Root j lies between poles j and j + 1.

    Each root is computed as an offset from its nearer pole to avoid cancellation in these differences.
    Each iteration approximates the poles on either side by a single pole (Li 1994), and falls back to
    bisection if the estimate is outside the bracket.
    """
    indices = np.arange(len(poles))
    gaps = np.append(np.diff(poles), 4 * squared_weights.sum())
    in_upper_half = 1 + squared_weights @ (1 / (poles[:, None] - poles - gaps / 2)) < 0
    shifted_poles = poles[:, None] - poles[indices + in_upper_half]
    is_left = indices[:, None] <= indices
    low = np.where(in_upper_half, -gaps / 2, 0)
    high = np.where(in_upper_half, 0, gaps / 2)
    offset = low + high
    for _ in range(_MAX_ITERATIONS):
        distances = shifted_poles - offset
        terms = squared_weights[:, None] / distances
        residual = 1 + terms.sum(axis=0)
        if (
            converged := np.abs(residual)
            <= 4 * _EPSILON * len(poles) * (1 + np.abs(terms).sum(axis=0))
        ).all():
            break
        low = np.where(residual < 0, offset, low)
        high = np.where(residual < 0, high, offset)
        left = distances.diagonal()
        right = np.where(in_upper_half, 0, gaps) - offset
        slopes = terms / distances
        left_slope = slopes.sum(axis=0, where=is_left)
        right_slope = slopes.sum(axis=0, where=~is_left)
        a = residual - left * left_slope - right * right_slope
        b = (left + right) * residual - left * right * (left_slope + right_slope)
        c = left * right * residual
        with np.errstate(divide="ignore", invalid="ignore"):
            sqrt_discriminant = np.sqrt(np.abs(b * b - 4 * a * c))
            estimate = offset + np.where(
                b > 0,
                2 * c / (b + sqrt_discriminant),
                (b - sqrt_discriminant) / (2 * a),
            )
        offset = np.where(
            converged,
            offset,
            np.where((low < estimate) & (estimate < high), estimate, (low + high) / 2),
        )
    return distances


def _compute_eigenvectors(
    poles: np.ndarray, weights: np.ndarray, distances: np.ndarray
) -> np.ndarray:
    """Compute eigenvectors from the weights that make the roots exact, to preserve orthogonality (Gu and Eisenstat 1994)."""
    pole_diffs = poles[:, None] - poles - np.eye(len(poles))
    eigenvectors = (
        np.copysign(np.sqrt(np.prod(distances / pole_diffs, axis=1)), weights)[:, None]
        / distances
    )
    return eigenvectors / np.linalg.norm(eigenvectors, axis=0)
