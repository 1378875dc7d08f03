"""Leading eigenpairs of a symmetric matrix by spectrum slicing.

Counting the negative pivots of a shifted matrix tells how many eigenvalues lie beyond the shift (Sylvester's law of
inertia). Bisection over such counts puts each wanted eigenvalue into a slice of its own, Rayleigh quotient iteration
converges cubically inside the slice, and two more counts around the result certify its number.
"""

from __future__ import annotations

import numpy as np

#: Pivot rule that keeps the entries of the remaining matrix from growing (Bunch and Parlett, 1971).
GROWTH = (1 + 17**0.5) / 8


def negative_pivots(matrix: np.ndarray) -> int:
    """Number of negative eigenvalues, from the 1 x 1 and 2 x 2 pivots of an LDL^T factorisation."""
    a, count = np.array(matrix, float), 0
    while len(a):
        size = np.abs(a)
        diagonal = size.diagonal()
        r = int(diagonal.argmax())
        p, q = divmod(int(size.argmax()), len(a))
        if size[p, q] == 0:
            break
        if diagonal[r] >= GROWTH * size[p, q]:
            count += a[r, r] < 0
            rest = np.delete(a[:, r], r)
            a = np.delete(np.delete(a, r, 0), r, 1) - np.outer(rest, rest / a[r, r])
        else:  # such a block has one negative and one positive eigenvalue
            count += 1
            rest = np.delete(a[:, [p, q]], [p, q], 0)
            block = a[np.ix_([p, q], [p, q])]
            a = np.delete(np.delete(a, [p, q], 0), [p, q], 1) - rest @ np.linalg.solve(block, rest.T)
    return int(count)


def leading_eigenpairs(matrix: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest positive eigenvalues, falling, and their unit eigenvectors as columns; at most ``wanted``.

    Eigenvalues that are zero to working precision are left out. Equal eigenvalues get orthogonal eigenvectors.
    """
    d = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max()) if d else 0.0
    if scale == 0:
        return np.zeros(0), np.zeros((d, 0))
    a = matrix / scale
    noise = 8 * d * np.finfo(float).eps
    counts: dict[float, int] = {1 + noise: 0, noise: negative_pivots(noise * np.eye(d) - a)}

    def above(x: float) -> int:
        if x not in counts:
            counts[x] = negative_pivots(x * np.eye(d) - a)
        return counts[x]

    values, vectors = [], np.zeros((d, 0))
    start = np.random.default_rng(7)
    for i in range(1, min(wanted, counts[noise]) + 1):
        low = max(x for x, n in counts.items() if n >= i)
        high = min(x for x, n in counts.items() if n < i)
        while True:
            while (above(low) > i or above(high) < i - 1) and high - low > noise:
                middle = (low + high) / 2
                low, high = (middle, high) if above(middle) >= i else (low, middle)
            value, vector = _iterate(a, (low + high) / 2, start.standard_normal(d), vectors, noise)
            certified = above(value + 4 * noise) < i <= above(value - 4 * noise)
            if certified or high - low <= noise:
                break
            middle = (low + high) / 2  # the iteration left the slice: start again in a narrower one
            low, high = (middle, high) if above(middle) >= i else (low, middle)
        values.append(value)
        vectors = np.column_stack([vectors, vector])
    return np.array(values) * scale, vectors


def _iterate(a: np.ndarray, shift: float, vector: np.ndarray, found: np.ndarray, noise: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration beside the eigenvectors found so far."""
    eye, best = np.eye(len(a)), np.inf
    result = shift, vector
    for step in range(40):
        try:
            vector = np.linalg.solve(a - shift * eye, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(a - (shift + noise) * eye, vector)
        vector /= np.abs(vector).max()
        for _ in range(2):
            vector = vector - found @ (found.T @ vector)
        vector /= np.linalg.norm(vector)
        quotient = float(vector @ a @ vector)
        off = float(np.linalg.norm(a @ vector - quotient * vector))
        if off < best:
            best, result = off, (quotient, vector)
        elif best < noise:
            break
        shift = quotient if step else shift  # the first solve only turns the random start towards the slice
    return result
