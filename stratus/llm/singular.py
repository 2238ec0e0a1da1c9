"""Singular values and right singular vectors of a small matrix, each to high relative accuracy.

Householder reflections make the matrix upper bidiagonal. The differential quotient-difference
algorithm with shifts (dqds) finds the squares of its singular values. A factorisation twisted at the
row with the smallest pivot then gives the vector that belongs to each.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps
TINY = np.finfo(float).tiny


def bidiagonalise(a: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal, superdiagonal and right basis ``v`` of a square matrix: ``a @ v`` has the bidiagonal's singular structure."""
    a, n = a.astype(float).copy(), len(a)
    v = np.eye(n)

    def reflector(x: np.ndarray) -> np.ndarray:
        """The unit vector whose reflection maps ``x`` onto its first axis (zero if nothing is to be done)."""
        scale = np.abs(x).max(initial=0)
        if scale == 0:
            return np.zeros_like(x)
        u = x / scale
        u[0] += np.copysign(np.linalg.norm(u), u[0])
        return u / np.linalg.norm(u)

    for k in range(n):
        u = reflector(a[k:, k])
        a[k:, k:] -= 2 * np.outer(u, u @ a[k:, k:])
        if k < n - 1:
            u = reflector(a[k, k + 1 :])
            a[k:, k + 1 :] -= 2 * np.outer(a[k:, k + 1 :] @ u, u)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ u, u)
    return np.diag(a).copy(), np.diag(a, 1).copy(), v


def _shifted(q: np.ndarray, e: np.ndarray, shift: float) -> tuple[np.ndarray, np.ndarray] | None:
    """One dqds transform, or None if the shift is above the smallest eigenvalue."""
    new_q, new_e = np.empty_like(q), np.empty_like(e)
    d = q[0] - shift
    for i in range(len(e)):
        if d < 0:
            return None
        new_q[i] = d + e[i]
        ratio = q[i + 1] / new_q[i] if new_q[i] > 0 else 0.0
        new_e[i] = e[i] * ratio
        d = d * ratio - shift if new_q[i] > 0 else q[i + 1] - shift
    new_q[-1] = d
    return (new_q, new_e) if d >= 0 else None


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of the singular values of an upper bidiagonal matrix, largest first."""
    parts, found = [(diagonal**2, above**2, 0.0)], []
    while parts:
        q, e, offset = parts.pop()
        while len(q) > 1:
            small = np.flatnonzero(e <= EPS * EPS * (np.minimum(q[:-1], q[1:]) + offset))
            if len(small):  # the matrix falls apart here
                cut = int(small[-1]) + 1
                parts.append((q[:cut], e[: cut - 1], offset))
                q, e = q[cut:], e[cut:]
                continue
            # The smallest eigenvalue of the last two rows, which the shift must not pass.
            a, b, c = q[-2] + (e[-2] if len(e) > 1 else 0.0), q[-1] + e[-1], q[-2] * e[-1]
            half = (a + b) / 2
            root = np.hypot((a - b) / 2, np.sqrt(c))
            shift = max(0.0, (a * b - c) / (half + root)) if half + root > 0 else 0.0
            step = _shifted(q, e, shift)
            while step is None:
                shift = shift / 4 if shift > EPS * (offset + TINY) else 0.0
                step = _shifted(q, e, shift)
            (q, e), offset = step, offset + shift
        found.append(q[0] + offset)
    return np.sort(np.array(found))[::-1]


def _twisted(diagonal: np.ndarray, above: np.ndarray, value: float):
    """Solve with ``B'B - value`` by its factorisation twisted where the pivot is smallest.

    Returns the solver and the vector that the twist alone gives.
    """
    n = len(diagonal)
    pivot, low = diagonal**2, np.divide(above, diagonal[:-1], out=np.zeros_like(above), where=diagonal[:-1] != 0)
    floor = EPS * max(value, TINY)

    def safe(x: float) -> float:
        return x if abs(x) > floor * EPS else np.copysign(floor * EPS + TINY, x)

    s, down, up = np.empty(n), np.empty(n), np.empty(n)
    forth, back, p = np.empty(n - 1), np.empty(n - 1), np.empty(n)
    s[0] = -value
    for i in range(n - 1):
        down[i] = safe(s[i] + pivot[i])
        forth[i] = pivot[i] * low[i] / down[i]
        s[i + 1] = forth[i] * low[i] * s[i] - value
    down[-1] = safe(s[-1] + pivot[-1])
    p[-1] = pivot[-1] - value
    for i in range(n - 2, -1, -1):
        up[i + 1] = safe(pivot[i] * low[i] ** 2 + p[i + 1])
        ratio = pivot[i] / up[i + 1]
        back[i] = low[i] * ratio
        p[i] = p[i + 1] * ratio - value
    up[0] = safe(p[0])
    gamma = s + p + value
    k = int(np.abs(gamma).argmin())

    def outward(x: np.ndarray) -> np.ndarray:
        for i in range(k - 1, -1, -1):
            x[i] -= forth[i] * x[i + 1]
        for i in range(k + 1, n):
            x[i] -= back[i - 1] * x[i - 1]
        return x

    def solve(right: np.ndarray) -> np.ndarray:
        x = right.copy()
        for i in range(1, k):
            x[i] -= forth[i - 1] * x[i - 1]
        for i in range(n - 2, k, -1):
            x[i] -= back[i] * x[i + 1]
        if k > 0:
            x[k] -= forth[k - 1] * x[k - 1]
        if k < n - 1:
            x[k] -= back[k] * x[k + 1]
        x[:k] /= down[:k]
        x[k + 1 :] /= up[k + 1 :]
        x[k] /= safe(gamma[k])
        return outward(x)

    start = np.zeros(n)
    start[k] = 1
    return solve, outward(start)


def singular_directions(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values of a square matrix, squared, and their right singular vectors as columns.

    Vectors of nearly equal values are made orthogonal to each other by further solves.
    """
    diagonal, above, basis = bidiagonalise(a)
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if scale == 0:
        return np.zeros(min(count, len(a))), basis[:, :count]
    diagonal, above = diagonal / scale, above / scale
    values = squared_singular_values(diagonal, above)[:count]
    diagonal = np.where(np.abs(diagonal) < 1e-100, 1e-100, diagonal)
    vectors = np.zeros((len(diagonal), len(values)))
    rng = np.random.default_rng(0)

    def residual(x: np.ndarray, value: float) -> float:
        y = diagonal * x
        y[:-1] += above * x[1:]
        z = diagonal * y
        z[1:] += above * y[:-1]
        return np.linalg.norm(z - value * x)

    for j, value in enumerate(values):
        near = vectors[:, :j][:, np.abs(values[:j] - value) <= 1e-3 * values[0]]
        solve, x = _twisted(diagonal, above, value)
        for _ in range(12):
            x /= np.linalg.norm(x)
            for _ in range(2):
                x -= near @ (near.T @ x)
            length = np.linalg.norm(x)
            if length > 1e-8:
                x /= length
                x -= near @ (near.T @ x)
                x /= np.linalg.norm(x)
                if residual(x, value) <= 8 * len(x) * EPS * values[0]:
                    break
            else:  # one of the vectors before: look for another
                x = rng.normal(size=len(x))
                x -= near @ (near.T @ x)
            x = solve(x)
        vectors[:, j] = x / np.linalg.norm(x)
    directions = basis @ vectors
    directions *= np.sign(directions[np.abs(directions).argmax(axis=0), np.arange(len(values))])
    return values * scale**2, directions
