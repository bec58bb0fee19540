"""Eigenvectors of symmetric matrices by spectral divide and conquer.

The polar factor of a shifted matrix tells eigenvalues above the shift from those
below: it is +1 on the one invariant subspace and -1 on the other. Splitting both
subspaces again and again ends in single components. The polar factor comes from
dynamically weighted Halley steps (QDWH), which need at most six rounds of QR or
Cholesky factorisations.
"""

from __future__ import annotations

import math

import numpy as np

EPS = np.finfo(float).eps
#: Places of the shift between the lowest and highest eigenvalue bound, relative to the mean, tried in order.
SHIFTS = (0.0, 0.013, -0.017, 0.031, -0.037, 0.071, -0.079, 0.143, -0.151)


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix."""
    n = len(a)
    x = a / np.linalg.norm(a)
    low = EPS  # no eigenvalue of x that counts is nearer to zero
    for _ in range(12):
        square = low * low
        d = (4 * (1 - square) / square ** 2) ** (1 / 3) if low < 1 else 0.0
        w = math.sqrt(1 + d)
        weight = w + 0.5 * math.sqrt(max(0.0, 8 - 4 * d + 8 * (2 - square) / (square * w)))
        b = (weight - 1) ** 2 / 4
        c = weight + b - 1
        if c > 100:
            q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * x, np.eye(n)]))
            step = (b / c) * x + (weight - b / c) / math.sqrt(c) * (q[:n] @ q[n:].T)
        else:
            half = np.linalg.cholesky(np.eye(n) + c * x.T @ x)
            step = (b / c) * x + (weight - b / c) * np.linalg.solve(half.T, np.linalg.solve(half, x.T)).T
        step = (step + step.T) / 2
        low = min(1.0, low * (weight + b * square) / (1 + c * square))
        change, x = np.linalg.norm(step - x), step
        if change < (5 * EPS) ** (1 / 3) and 1 - low < 10 * EPS:
            break
    return x


def invariant_bases(a: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of two invariant subspaces, higher eigenvalues first; None if rounding hides any gap."""
    n = len(a)
    mean, spread = np.trace(a) / n, np.linalg.norm(a - np.trace(a) / n * np.eye(n))
    for place in SHIFTS:
        projector = (polar_factor(a - (mean + place * spread) * np.eye(n)) + np.eye(n)) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < n or np.abs(projector @ projector - projector).max() > 1e-10:
            continue  # an eigenvalue lies at the shift
        start = np.random.default_rng(n).standard_normal((n, rank))
        basis = np.linalg.qr(projector @ start)[0]
        basis = np.linalg.qr(projector @ basis, mode="complete")[0]
        return basis[:, :rank], basis[:, rank:]
    return None


def components(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    scale = np.linalg.norm(a)
    done: list[tuple[float, np.ndarray]] = []
    waiting = [np.eye(len(a))]
    while waiting:
        basis = waiting.pop()
        part = basis.T @ a @ basis
        part = (part + part.T) / 2
        apart = np.abs(part - np.trace(part) / max(1, len(part)) * np.eye(len(part))).max(initial=0)
        halves = invariant_bases(part) if apart > EPS * scale else None
        if halves:
            waiting += [basis @ half for half in halves]
        else:
            done += zip(np.diag(part), basis.T, strict=True)
    done.sort(key=lambda pair: -pair[0])
    return np.array([value for value, _ in done]), np.array([vector for _, vector in done]).reshape(-1, len(a)).T
