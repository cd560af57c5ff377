"""Eigendecomposition of a covariance that is kept up to date one vector at a time.

A ``Spectrum`` holds the eigenpairs of the scatter matrix (the sum of
``(x - mean)(x - mean)^T``) of the vectors seen so far.  Another vector, or
another spectrum, changes it by rank-one updates.  The new eigenvalues of each
update are the roots of its secular equation ``1 + sum(z_i^2 / (d_i - root)) = 0``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_EPS = np.finfo(float).eps
_STEPS = 60


@dataclass
class Spectrum:
    """Count, exact sums and eigenpairs (``values`` ascending, one column of ``vectors`` each)."""

    count: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, dimensions: int) -> Spectrum:
        return cls(0, np.zeros(dimensions, np.int64), np.zeros(0), np.zeros((dimensions, 0)))

    def add(self, x: np.ndarray, rank: int) -> None:
        """Take in one vector of integers."""
        if self.count:
            gap = x - self.sums / self.count
            self._update(gap * np.sqrt(self.count / (self.count + 1)), rank)
        self.count += 1
        self.sums = self.sums + x

    def merge(self, other: Spectrum, rank: int) -> None:
        """Take in all that another spectrum has seen."""
        if self.count and other.count:
            gap = other.sums / other.count - self.sums / self.count
            self._update(gap * np.sqrt(self.count * other.count / (self.count + other.count)), rank)
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            self._update(vector * np.sqrt(max(value, 0.0)), rank)
        self.count += other.count
        self.sums = self.sums + other.sums

    def _update(self, v: np.ndarray, rank: int) -> None:
        """Add ``v v^T``; beyond ``rank`` eigenpairs the smallest one goes."""
        size = np.linalg.norm(v)
        if not size:
            return
        z = self.vectors.T @ v
        if len(self.values) < len(v):
            rest = v - self.vectors @ z
            again = self.vectors.T @ rest
            z, rest = z + again, rest - self.vectors @ again
            beyond = np.linalg.norm(rest)
            if beyond > 1e-10 * size:
                self.vectors = np.column_stack([rest / beyond, self.vectors])
                self.values, z = np.append(0.0, self.values), np.append(beyond, z)
        self.values, self.vectors = rank_one_update(self.values, self.vectors, z)
        self.values, self.vectors = self.values[-rank:], self.vectors[:, -rank:]


def rank_one_update(d: np.ndarray, vectors: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenpairs of ``vectors (diag(d) + z z^T) vectors^T``, for ascending ``d``.

    Deflation: a direction that ``z`` hardly touches keeps its eigenpair, and of
    two (nearly) equal eigenvalues one does, once a rotation has moved all of
    ``z`` to the other.
    """
    least = 8 * _EPS * max(abs(d[-1]), z @ z)
    z = z.copy()
    close = np.flatnonzero(np.diff(d) <= least)
    if len(close):
        vectors = vectors.copy()
    for i in close:
        length = np.hypot(z[i], z[i + 1])
        if length:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, i], vectors[:, i + 1] = c * vectors[:, i] - s * vectors[:, i + 1], s * vectors[:, i] + c * vectors[:, i + 1]
            z[i], z[i + 1] = 0.0, length
    touched = np.abs(z) * np.linalg.norm(z) > least
    if not touched.any():
        return d, vectors
    roots, turned = _solve(d[touched], z[touched])
    values = np.concatenate([d[~touched], roots])
    order = np.argsort(values, kind="stable")
    return values[order], np.concatenate([vectors[:, ~touched], vectors[:, touched] @ turned], axis=1)[:, order]


def _solve(d: np.ndarray, z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues and eigenvectors of ``diag(d) + z z^T``, for strictly ascending ``d`` and no zero in ``z``.

    Root ``j`` lies between ``d[j]`` and the next pole.  It is kept as its
    distance from the nearer of the two, so that no digits are lost.  Each step
    keeps the two poles beside the root, lets a constant stand for all others,
    and solves the resulting quadratic; a step that leaves the bracket halves it
    instead.
    """
    k, squares = len(d), z * z
    upper = np.append(d[1:], d[-1] + squares.sum())
    width = upper - d
    values_at = lambda gaps: 1 + (squares[:, None] / gaps).sum(axis=0)
    right = values_at(d[:, None] - (d + width / 2)) < 0
    right[-1] = False
    origin = np.where(right, upper, d)
    low, high = np.where(right, -width / 2, 0.0), np.where(right, 0.0, width / 2)
    if values_at(d[:, None] - (d + width / 2))[-1] < 0:
        low[-1], high[-1] = width[-1] / 2, width[-1]
    offsets = d[:, None] - origin
    beside = np.append(squares[1:], 0.0)
    at = (low + high) / 2
    for _ in range(_STEPS):
        gaps = offsets - at
        terms = z[:, None] / gaps
        f = 1 + z @ terms
        slope = np.einsum("ij,ij->j", terms, terms)
        low, high = np.where(f < 0, at, low), np.where(f < 0, high, at)
        near, far = (d - origin) - at, (upper - origin) - at
        a = (near + far) * f - near * far * slope
        b = near * far * f
        with np.errstate(divide="ignore", invalid="ignore"):
            c = f - np.where(
                right, near * slope + width * beside / (far * far), far * slope - width * squares / (near * near)
            )
            root = np.sqrt(np.maximum(a * a - 4 * b * c, 0.0))
            step = np.where(a <= 0, (a - root) / (2 * c), 2 * b / (a + root))
        step[-1] = near[-1] * f[-1] / (f[-1] - near[-1] * slope[-1])  # no pole above the last root
        after = at + step
        after = np.where((after >= low) & (after <= high) & (after != 0), after, (low + high) / 2)
        # Steps converge quadratically: after one this small, nothing is left to gain.
        done = (np.abs(after - at) <= 1e-7 * np.abs(after)).all()
        at = after
        if done:
            break
    gaps = offsets - at
    # The z for which these roots are exact; with it the eigenvectors are orthogonal.
    poles = d[:, None] - d
    np.fill_diagonal(poles, 1.0)
    exact = np.sqrt(np.abs(np.prod(gaps / poles, axis=1))) * np.sign(z)
    vectors = exact[:, None] / gaps
    return origin + at, vectors / np.linalg.norm(vectors, axis=0)
