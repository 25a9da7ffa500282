"""Leading eigenvectors of a symmetric matrix that fits in memory.

The matrix is brought to tridiagonal form by Householder reflections.  Sturm
counts tell how many eigenvalues lie below a value, so bisection finds exactly
the wanted ones.  Inverse iteration gives their vectors; those of close
eigenvalues are made orthogonal to each other as they are found.
"""

from __future__ import annotations

import numpy as np

EPSILON = np.finfo(float).eps


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """(diagonal, off-diagonal, reflectors) of the similar tridiagonal matrix."""
    a = np.array(matrix, dtype=float)
    n = len(a)
    reflectors = []
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        size = np.linalg.norm(v)
        v[0] += np.copysign(size, v[0])
        length = np.linalg.norm(v)
        v = v / length if length else v
        reflectors.append(v)
        p = 2 * a[k + 1 :, k + 1 :] @ v
        w = p - (p @ v) * v
        a[k + 1 :, k + 1 :] -= np.outer(v, w) + np.outer(w, v)
        a[k + 1, k] = a[k, k + 1] = -np.copysign(size, a[k + 1, k]) if length else 0.0
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflectors


def count_below(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix lie below each value (Sturm's count)."""
    tiny = EPSILON * max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0))
    pivot = diagonal[0] - values
    count = (pivot < 0).astype(int)
    for d, e in zip(diagonal[1:], off, strict=True):
        pivot = d - values - e * e / np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def largest_eigenvalues(diagonal: np.ndarray, off: np.ndarray, k: int) -> np.ndarray:
    """The k largest eigenvalues of a tridiagonal matrix, falling."""
    n = len(diagonal)
    reach = np.zeros(n)
    reach[:-1] += np.abs(off)
    reach[1:] += np.abs(off)
    low, high = np.full(k, (diagonal - reach).min()), np.full(k, (diagonal + reach).max())
    wanted = n - 1 - np.arange(k)  # as many eigenvalues lie below it
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return high
        above = count_below(diagonal, off, middle) <= wanted
        low, high = np.where(above, middle, low), np.where(above, high, middle)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shift: float, right: np.ndarray) -> np.ndarray:
    """x in (T - shift) x = right, by elimination with row exchanges."""
    n = len(diagonal)
    tiny = EPSILON * max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0))
    rows = np.zeros((n, 3))  # each row's pivot and the two entries right of it
    b = right.copy()
    current = np.array([diagonal[0] - shift, off[0] if n > 1 else 0.0, 0.0])
    for i in range(n - 1):
        lower = np.array([off[i], diagonal[i + 1] - shift, off[i + 1] if i + 2 < n else 0.0])
        if abs(lower[0]) > abs(current[0]):
            current, lower = lower, current
            b[i], b[i + 1] = b[i + 1], b[i]
        current[0] = current[0] if abs(current[0]) > tiny else tiny
        factor = lower[0] / current[0]
        rows[i] = current
        b[i + 1] -= factor * b[i]
        current = np.array([lower[1] - factor * current[1], lower[2] - factor * current[2], 0.0])
    rows[-1] = [current[0] if abs(current[0]) > tiny else tiny, 0.0, 0.0]
    x = np.zeros(n + 2)
    for i in range(n - 1, -1, -1):
        x[i] = (b[i] - rows[i, 1] * x[i + 1] - rows[i, 2] * x[i + 2]) / rows[i, 0]
    return x[:n]


def leading_eigenvectors(matrix: np.ndarray, k: int, close: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues, falling, and their unit vectors as rows.

    Eigenvalues nearer to each other than ``close`` times the matrix's norm
    form a cluster, within which vectors are made orthogonal.
    """
    k = min(k, len(matrix))
    scale = np.abs(matrix).max(initial=0.0)
    if not k or not scale:
        return np.zeros(k), np.eye(k, len(matrix))
    diagonal, off, reflectors = tridiagonalise(matrix / scale)
    values = largest_eigenvalues(diagonal, off, k)
    norm = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0))
    random = np.random.default_rng(0)
    vectors = np.zeros((k, len(matrix)))
    start = 0
    for i, value in enumerate(values):
        if i and values[i - 1] - value > close * norm:
            start = i
        # Equal eigenvalues are told apart by a shift of a few units in the last place.
        shift = value - (i - start) * 4 * EPSILON * norm
        x = random.standard_normal(len(matrix))
        for _ in range(5):
            x = solve_shifted(diagonal, off, shift, x / np.linalg.norm(x))
            for _ in range(2):
                x -= vectors[start:i].T @ (vectors[start:i] @ x)
        vectors[i] = x / np.linalg.norm(x)
    for n, v in reversed(list(enumerate(reflectors))):
        vectors[:, n + 1 :] -= 2 * np.outer(vectors[:, n + 1 :] @ v, v)
    return values * scale, vectors
