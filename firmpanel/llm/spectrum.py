"""The largest eigenvalues of a symmetric matrix and their vectors, by contour integration.

The axis is cut into intervals that hold a few eigenvalues each. How many lie above a cut follows from the signs of the
pivots of the shifted matrix (its inertia), taken from its tridiagonal form. For each interval, an integral of the
shifted inverses around a circle through its ends leaves only the vectors of the eigenvalues inside; it is summed over a
few complex points. A small eigenvalue problem in the space that these vectors span gives the pairs, and the steps repeat
until they are exact. Eigenvalues just outside the circle slow this down; the space is then widened. The number found must equal the number counted, so none is missed.
"""

from __future__ import annotations

import numpy as np

MOST_IN_INTERVAL = 8
POINTS = 12
LEAST = 1e-11
STEPS = 40
EXACT = 1e-13


def _tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a tridiagonal matrix with the same eigenvalues, by reflections."""
    a = matrix.copy()
    side = np.zeros(max(0, len(a) - 1))
    for k in range(len(a) - 1):
        column = a[k + 1:, k].copy()
        size = np.linalg.norm(column)
        side[k] = size
        column[0] += np.copysign(size, column[0])
        length = np.linalg.norm(column)
        if length:
            column /= length
            rest = a[k + 1:, k + 1:]
            image = rest @ column
            image -= (column @ image) * column
            rest -= 2 * (np.outer(column, image) + np.outer(image, column))
    return np.diag(a).copy(), side


def _above(diagonal: np.ndarray, side: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """How many eigenvalues lie above each cut: the positive pivots of the matrix less the cut."""
    tiny = np.finfo(float).eps * (np.abs(diagonal).max() + np.abs(side).max(initial=0)) + np.finfo(float).tiny
    pivot, count = np.ones(len(cuts)), np.zeros(len(cuts), int)
    for k, value in enumerate(diagonal):
        pivot = value - cuts - (side[k - 1] ** 2 / pivot if k else 0)
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot > 0
    return count


def _cut(diagonal: np.ndarray, side: np.ndarray, low: float, high: float, close: float) -> float | None:
    """A point in the widest gap found between the eigenvalues of an interval; None if they are as ``close`` as rounding makes equal ones."""
    while high - low > close:
        cuts = np.geomspace(low, high, 66)
        counts = _above(diagonal, side, cuts)
        between = np.flatnonzero((counts < counts[0]) & (counts > counts[-1]))
        if len(between):
            runs = np.split(between, np.flatnonzero(np.diff(counts[between])) + 1)
            widest = max(runs, key=len)
            return float(np.sqrt(cuts[widest[0]] * cuts[widest[-1]]))
        step = np.flatnonzero(np.diff(counts))[0]
        low, high = cuts[step], cuts[step + 1]
    return None


def _tightened(diagonal: np.ndarray, side: np.ndarray, low: float, high: float) -> tuple[float, float, bool]:
    """The ends of an interval moved halfway to its eigenvalues, and whether these differ in size by much."""
    cuts = np.geomspace(low, high, 66)
    steps = np.flatnonzero(np.diff(_above(diagonal, side, cuts)))
    first, last = cuts[steps[0]], cuts[steps[-1] + 1]
    near = (low + first) / 2
    return float(near), float(last + min((high - last) / 2, first - near)), last > 4 * first


def _pairs_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high`` with their vectors."""
    size, scale = len(matrix), np.abs(matrix).max()
    middle, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(-0.5j * np.pi * (nodes - 1))
    shifted = (middle + radius * turns)[:, None, None] * np.eye(size) - matrix
    width = min(size, count + max(4, count // 2))
    random = np.random.default_rng(7)
    space = random.standard_normal((size, width))
    while True:
        best = None
        for _ in range(STEPS):
            solved = np.linalg.solve(shifted, np.broadcast_to(space.astype(complex), (POINTS, *space.shape)))
            space = np.linalg.qr(np.einsum("p,pij->ij", 0.5 * radius * weights * turns, solved).real)[0]
            values, turn = np.linalg.eigh(space.T @ matrix @ space)
            space = space @ turn
            inside = (values > low) & (values <= high)
            if np.count_nonzero(inside) == count:
                error = np.abs(matrix @ space[:, inside] - space[:, inside] * values[inside]).max()
                if best is not None and error >= best[0] / 2:
                    break
                best = error, values[inside], space[:, inside]
        if best is not None and best[0] <= EXACT * scale * size:
            return best[1], best[2]
        if width == size:
            raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but their vectors were not found")
        # Eigenvalues just outside the circle fade slowly. A wider space holds their vectors too, at last those of all.
        more = min(size, 2 * width) - width
        space, width = np.concatenate([space, random.standard_normal((size, more))], axis=1), width + more


def largest_pairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` positive eigenvalues of a symmetric matrix in falling order, and their unit vectors as columns.

    Eigenvalues below ``LEAST`` times the matrix's norm are left out, as rounding hides their value.
    """
    scale = np.abs(matrix).sum(axis=1).max(initial=0.0)
    if not scale:
        return np.zeros(0), np.zeros((len(matrix), 0))
    diagonal, side = _tridiagonal(matrix)
    low, high = LEAST * scale, 1.01 * scale
    count = int(_above(diagonal, side, np.array([low]))[0])
    waiting, values, vectors = [(low, high, count)] if count else [], [], []
    while waiting and sum(map(len, values)) < most:
        low, high, count = waiting.pop()
        near, far, uneven = _tightened(diagonal, side, low, high)
        cut = _cut(diagonal, side, low, high, LEAST * scale) if count > MOST_IN_INTERVAL or uneven and count > 1 else None
        if cut is None:
            found = _pairs_between(matrix, near, far, count)
            values.append(found[0])
            vectors.append(found[1])
        else:
            upper = int(_above(diagonal, side, np.array([cut]))[0]) - int(_above(diagonal, side, np.array([high]))[0])
            waiting += [(low, cut, count - upper), (cut, high, upper)]
    if not values:
        return np.zeros(0), np.zeros((len(matrix), 0))
    space = np.linalg.qr(np.concatenate(vectors, axis=1))[0]
    found, turn = np.linalg.eigh(space.T @ matrix @ space)
    order = np.argsort(-found, kind="stable")[:most]
    return found[order], (space @ turn)[:, order]
