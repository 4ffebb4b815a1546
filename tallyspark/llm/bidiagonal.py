"""Singular values and right singular vectors of a small square matrix.

Householder reflections make the matrix upper bidiagonal. The differential
quotient-difference algorithm with shifts finds its singular values to high
relative accuracy, and twisted factorisations turn each into a vector.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps
_TINY = np.finfo(float).tiny


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, superdiagonal, v) of an upper bidiagonal b with r = u b v' for orthogonal u and v."""
    m = r.astype(float).copy()
    size = len(m)
    v = np.eye(size)

    def reflector(x: np.ndarray) -> tuple[np.ndarray, float]:
        """Unit vector h with (1 - 2 h h') x = (length, 0, ...), and that length; h is 0 if x needs no change."""
        length = np.linalg.norm(x)
        h = x.copy()
        if not np.any(x[1:]):
            return np.zeros_like(x), x[0]
        h[0] += np.copysign(length, x[0])
        return h / np.linalg.norm(h), -np.copysign(length, x[0])

    for k in range(size):
        h, length = reflector(m[k:, k])
        m[k:, k + 1 :] -= 2 * np.outer(h, h @ m[k:, k + 1 :])
        m[k:, k] = 0
        m[k, k] = length
        if k + 1 < size:
            h, length = reflector(m[k, k + 1 :])
            m[k + 1 :, k + 1 :] -= 2 * np.outer(m[k + 1 :, k + 1 :] @ h, h)
            v[:, k + 1 :] -= 2 * np.outer(v[:, k + 1 :] @ h, h)
            m[k, k + 1 :] = 0
            m[k, k + 1] = length
    return np.diag(m).copy(), np.diag(m, 1).copy(), v


def _step(q: list[float], e: list[float], shift: float) -> tuple[list[float], list[float], bool]:
    """One quotient-difference transform; the flag says whether all values stayed positive, so that the shift was low enough."""
    d, new_q, new_e = q[0] - shift, [], []
    for k, low in enumerate(e):
        if d < 0:
            return q, e, False
        top = d + low
        ratio = q[k + 1] / top if top > 0 else 0.0
        new_q.append(top)
        new_e.append(low * ratio)
        d = (d * ratio if top > 0 else q[k + 1]) - shift
    return new_q + [d], new_e, d >= 0


def _lower_bound(q: list[float], e: list[float]) -> float:
    """A number no greater than the least eigenvalue: one over the trace of the inverse."""
    # The inverse's diagonal follows from top to bottom: 1/q and what each row passes on.
    total = carried = 0.0
    for k, value in enumerate(q):
        if value <= _TINY:
            return 0.0
        carried = (1.0 + (e[k - 1] * carried if k else 0.0)) / value
        total += carried
    return 1.0 / total


def squared_singular_values(diagonal: np.ndarray, above: np.ndarray) -> np.ndarray:
    """Squares of a bidiagonal matrix's singular values, falling."""
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0))
    if scale == 0:
        return np.zeros(len(diagonal))
    close = (4 * _EPS) ** 2
    blocks = [(((diagonal / scale) ** 2).tolist(), ((above / scale) ** 2).tolist(), 0.0)]
    found = []
    while blocks:
        q, e, shifted = blocks.pop()
        while q:
            cut = next((k for k in range(len(e) - 1, -1, -1) if e[k] <= close * (shifted + min(q[k], q[k + 1])) or e[k] < _TINY), None)
            if len(q) == 1 or cut == len(e) - 1:
                found.append(shifted + q.pop())
                del e[-1:]
            elif cut is not None:
                blocks.append((q[: cut + 1], e[:cut], shifted))
                q, e = q[cut + 1 :], e[cut + 1 :]
            else:
                shift = _lower_bound(q, e) * (1 - 8 * len(q) * _EPS)
                new_q, new_e, fits = _step(q, e, shift)
                if not fits:
                    shift = 0.0
                    new_q, new_e, _ = _step(q, e, shift)
                q, e, shifted = new_q, new_e, shifted + shift
    return np.sort(found)[::-1] * scale**2


def twisted_vectors(diagonal: np.ndarray, above: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, as columns, of b'b for the bidiagonal b and its falling eigenvalues `values`.

    For each value the factorisations from the top and from the bottom meet
    where they leave the least remainder. Vectors of close values are made
    orthogonal; if little of one is left, the next best meeting place is taken.
    """
    size = len(diagonal)
    scale = max(np.abs(diagonal).max(initial=0), np.abs(above).max(initial=0)) or 1.0
    a, b, values = diagonal / scale, above / scale, values / scale**2
    own, side, cross = (a * a).tolist(), (b * b).tolist(), (a[:-1] * b).tolist()
    solid = lambda x: x if abs(x) > _TINY * 1e20 else _TINY * 1e20
    out = np.zeros((size, len(values)))
    for j, value in enumerate(values.tolist()):
        s, down, tops = -value, [], [-value]
        for k in range(size - 1):
            pivot = solid(s + own[k])
            down.append(cross[k] / pivot)
            s = s * (side[k] / pivot) - value
            tops.append(s)
        p, up, ends = own[-1] - value, [0.0] * (size - 1), [0.0] * size
        ends[-1] = p
        for k in range(size - 2, -1, -1):
            pivot = solid(side[k] + p)
            up[k] = cross[k] / pivot
            p = p * (own[k] / pivot) - value
            ends[k] = p
        rest = np.abs(np.array(tops) + np.array(ends) + value)
        near = out[:, :j][:, np.abs(values[:j] - value) <= 1e-3 * values[0]]
        best = None
        for at in np.argsort(rest, kind="stable")[: 4 + near.shape[1] * 4].tolist():
            z = np.zeros(size)
            z[at] = 1.0
            for k in range(at - 1, -1, -1):
                z[k] = -down[k] * z[k + 1]
            for k in range(at, size - 1):
                z[k + 1] = -up[k] * z[k]
            length = np.linalg.norm(z)
            if not np.isfinite(length):
                continue
            z /= length
            z -= near @ (near.T @ z)
            left = np.linalg.norm(z)
            if best is None or left > 10 * best[0]:
                best = (left, z)
            if left > 0.1:
                break
        z = best[1] / best[0]
        z -= near @ (near.T @ z)
        out[:, j] = z / np.linalg.norm(z)
    return out


def principal_directions(r: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of r'r, falling, and their unit eigenvectors as columns, each with its largest entry positive.

    Values that are 0 but for rounding are left out.
    """
    diagonal, above, v = bidiagonalise(r)
    values = squared_singular_values(diagonal, above)
    values = values[values > values.max(initial=0) * (8 * len(r) * _EPS) ** 2]
    vectors = v @ twisted_vectors(diagonal, above, values)
    largest = np.abs(vectors).argmax(axis=0)
    return values, vectors * np.where(vectors[largest, np.arange(len(values))] < 0, -1.0, 1.0)
