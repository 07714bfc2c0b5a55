"""Compute eigenvectors of a symmetric matrix by spectral divide and conquer.

The orthogonal polar factor of ``A - shift * I`` acts as 1 on eigenvectors with eigenvalues above
the shift and as -1 on those below it. This gives a projector that splits ``A`` into two smaller
matrices, which are split recursively. The factor is computed with the QR-based dynamically weighted
Halley iteration, QDWH (Nakatsukasa and Higham, "Stable and Efficient Spectral Divide and Conquer
Algorithms for the Symmetric Eigenvalue Decomposition and the SVD", 2013).
"""

from __future__ import annotations

import math

import numpy as np

_EPSILON = float(np.finfo(np.float64).eps)
# A shift fails only if it nearly equals an eigenvalue or all eigenvalues lie on one side of it.
_SHIFTS = 16


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` largest eigenvalues, descending, and their unit eigenvectors as columns.

    Subspaces containing none of the top ``k`` are not split further. Each vector's
    largest-magnitude entry is positive. Repeated eigenvalues get an arbitrary but deterministic
    orthogonal basis of their eigenspace.
    """
    size = len(matrix)
    tolerance = 8 * math.sqrt(size) * _EPSILON * np.linalg.norm(matrix)
    rng = np.random.default_rng(0)
    values, vectors = [], []
    # The subspace with the largest eigenvalues is always on top of the stack.
    subspaces = [(matrix, np.eye(size))] if size else []
    while subspaces and len(values) < k:
        block, basis = subspaces.pop()
        diagonal = np.diag(block)
        if np.linalg.norm(block - np.diag(diagonal)) <= tolerance:
            values.extend(diagonal)
            vectors.extend(
                vector * np.sign(vector[np.abs(vector).argmax()]) for vector in basis.T
            )
            continue
        for sub_basis in _split_invariant_subspaces(block, tolerance, rng):
            subspaces.append(
                (_symmetrize(sub_basis.T @ block @ sub_basis), basis @ sub_basis)
            )
    order = np.argsort(np.negative(values), kind="stable")[:k]
    return np.array(values)[order], np.reshape(vectors, (len(values), size))[order].T


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a matrix that is nonsingular to working precision.

    Each iteration maps the singular values in ``[low, 1]`` as close to 1 as a degree-three rational
    function can. Six iterations suffice for the smallest ``low`` resolvable in double precision.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    low = _EPSILON
    while 1 - low > 4 * _EPSILON:
        a, b, c = _halley_weights(low)
        q, _ = np.linalg.qr(np.vstack([math.sqrt(c) * factor, np.eye(size)]))
        factor = b / c * factor + (a - b / c) / math.sqrt(c) * (q[:size] @ q[size:].T)
        low *= (a + b * low**2) / (1 + c * low**2)
    return factor


def _halley_weights(low: float) -> tuple[float, float, float]:
    """Return weights that bring ``x (a + b x^2) / (1 + c x^2)`` closest to 1 on ``[low, 1]``."""
    gamma = math.cbrt(4 * (1 - low**2) / low**4)
    root = math.sqrt(1 + gamma)
    a = root + math.sqrt(2 - gamma + 2 * (2 - low**2) / (low**2 * root))
    b = (a - 1) ** 2 / 4
    return a, b, a + b - 1


def _split_invariant_subspaces(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases of the invariant subspaces below and above a chosen shift."""
    size, diagonal = len(block), np.diag(block)
    identity = np.eye(size)
    # The median tends to bisect the spectrum. Any shift within this radius of the mean has
    # eigenvalues on both sides.
    radius = np.linalg.norm(block - diagonal.mean() * identity) / size / 2
    for shift in (
        np.median(diagonal),
        *(diagonal.mean() + rng.uniform(-radius, radius, _SHIFTS)),
    ):
        projector = (_symmetrize(polar_factor(block - shift * identity)) + identity) / 2
        rank = round(np.trace(projector))
        if not 0 < rank < size:
            continue
        basis = rng.standard_normal((size, rank))
        for _ in range(2):
            basis, _ = np.linalg.qr(projector @ basis[:, :rank], "complete")
        above, below = basis[:, :rank], basis[:, rank:]
        if np.linalg.norm(below.T @ block @ above) <= tolerance:
            return below, above
    raise np.linalg.LinAlgError("no shift splits the spectrum")


def _symmetrize(matrix: np.ndarray) -> np.ndarray:
    return (matrix + matrix.T) / 2
