"""Singular values and right singular vectors of a small square matrix, computed to high relative accuracy.

Householder reflections reduce the matrix to bidiagonal form. The dqds algorithm (Fernando and Parlett, 1994) finds
the squared singular values, and a twisted factorisation (Dhillon and Parlett, 2004) gives the vector for each. Both
operate on ``q`` and ``e``, the squared diagonal and superdiagonal entries. Neither forms the Gram matrix, which
would lose the small singular values to rounding error.
"""

from dataclasses import dataclass

import numpy as np

_EPSILON = float(np.finfo(float).eps)
# Eigenvectors are explicitly reorthogonalised when the relative gap between their eigenvalues is below this threshold.
_CLUSTER_GAP = 1e-3
_INVERSE_ITERATIONS = 3


def compute_singular_vectors(
    matrix: np.ndarray, max_vectors: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return all singular values in descending order and the leading right singular vectors as unit columns.

    The number of vectors is capped by ``max_vectors`` and by the numerical rank. Signs are chosen so that each
    vector's largest-magnitude entry is positive.
    """
    scale = np.abs(matrix).max(initial=0.0) or 1.0
    diagonal, superdiagonal, right_transform = bidiagonalise(matrix / scale)
    eigenvalues = dqds(diagonal**2, superdiagonal**2)
    rank = np.count_nonzero(
        eigenvalues
        > (16 * len(eigenvalues) * _EPSILON) ** 2 * eigenvalues.max(initial=0.0)
    )
    vectors = right_transform @ _compute_eigenvectors(
        diagonal, superdiagonal, eigenvalues[:rank][:max_vectors]
    )
    signs = np.sign([vector[np.abs(vector).argmax()] for vector in vectors.T])
    return scale * np.sqrt(eigenvalues), vectors * signs


def bidiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Factor ``matrix = U B V'`` with orthogonal ``U`` and ``V``; return ``B``'s diagonal and superdiagonal, and ``V``."""
    work = np.array(matrix, float)
    right_transform = np.eye(len(matrix))
    for k in range(len(work)):
        left_reflector = _householder_vector(work[k:, k])
        work[k:, k:] -= np.outer(left_reflector, left_reflector @ work[k:, k:])
        right_reflector = _householder_vector(work[k, k + 1 :])
        for submatrix in (work[k:, k + 1 :], right_transform[:, k + 1 :]):
            submatrix -= np.outer(submatrix @ right_reflector, right_reflector)
    return np.diagonal(work), np.diagonal(work, 1), right_transform


def dqds(q: np.ndarray, e: np.ndarray) -> np.ndarray:
    """Return the squared singular values in descending order. Shifts drive the smallest towards zero until it deflates."""
    eigenvalues = []
    blocks = [(q.tolist(), e.tolist(), 0.0)] if len(q) else []
    while blocks:
        q, e, total_shift = blocks.pop()
        if not e:
            eigenvalues.append(total_shift + q[0])
            continue
        split, shift = _find_split_or_shift(q, e, total_shift)
        if split:
            blocks += [
                (q[:split], e[: split - 1], total_shift),
                (q[split:], e[split:], total_shift),
            ]
            continue
        while (updated_qe := _dqds_step(q, e, shift)) is None:
            shift /= 2
        blocks.append((*updated_qe, total_shift + shift))
    return np.sort(eigenvalues)[::-1]


def _householder_vector(vector: np.ndarray) -> np.ndarray:
    """Return ``u`` such that ``I - u u'`` reflects the vector onto the first coordinate axis."""
    if not vector[1:].any():
        return np.zeros(len(vector))
    normal = vector / np.abs(vector).max()
    normal[0] += np.copysign(np.linalg.norm(normal), normal[0])
    return normal * np.sqrt(2) / np.linalg.norm(normal)


def _find_split_or_shift(
    q: list[float], e: list[float], total_shift: float
) -> tuple[int, float]:
    """Return ``(index, 0.0)`` if a negligible ``e`` splits the block, otherwise ``(0, shift)``.

    The shift is a Newton step, which stays below the smallest eigenvalue.
    """
    pivots = [q[0]]
    for k, e_k in enumerate(e):
        if e_k <= _EPSILON**2 * max(total_shift, pivots[k]):
            return k + 1, 0.0
        pivots.append(q[k + 1] * (pivots[k] / (pivots[k] + e_k)))
    return 0, (
        (1 - 4 * len(q) * _EPSILON) / sum(1 / pivot for pivot in pivots)
        if min(pivots) > 0
        else 0.0
    )


def _dqds_step(
    q: list[float], e: list[float], shift: float
) -> tuple[list[float], list[float]] | None:
    """Apply one dqds transform, reducing all eigenvalues by ``shift``. Return ``None`` if any would become negative."""
    new_q, new_e, pivot = [], [], q[0] - shift
    for e_k, q_next in zip(e, q[1:], strict=True):
        if pivot < 0:
            return None
        new_q.append(pivot + e_k)
        new_e.append(q_next * (e_k / new_q[-1]))
        pivot = q_next * (pivot / new_q[-1]) - shift
    return None if pivot < 0 else ([*new_q, pivot], new_e)


@dataclass(frozen=True)
class _Twisted:
    """Twisted factorisation ``B'B - shift * I = N D N'``, eliminating top-down and bottom-up to row ``twist``."""

    twist: int
    multipliers: np.ndarray
    pivots: np.ndarray

    @classmethod
    def of(
        cls, diagonal: np.ndarray, superdiagonal: np.ndarray, shift: float
    ) -> "_Twisted":
        q = diagonal**2
        e = superdiagonal**2
        fallback_pivot = shift * _EPSILON**2
        top_aux = np.full(len(q), -shift)
        bottom_aux = q - shift
        top_pivots, bottom_pivots = np.ones((2, len(q)))
        for k in range(len(e)):
            top_pivots[k] = q[k] + top_aux[k] or fallback_pivot
            top_aux[k + 1] = e[k] * top_aux[k] / top_pivots[k] - shift
        for k in reversed(range(len(e))):
            bottom_pivots[k + 1] = e[k] + bottom_aux[k + 1] or fallback_pivot
            bottom_aux[k] = q[k] * bottom_aux[k + 1] / bottom_pivots[k + 1] - shift
        twist_pivots = top_aux + bottom_aux + shift
        twist = int(np.abs(twist_pivots).argmin())
        pivots = np.concatenate(
            [
                top_pivots[:twist],
                [twist_pivots[twist] or fallback_pivot],
                bottom_pivots[twist + 1 :],
            ]
        )
        return cls(
            twist, diagonal[:-1] * superdiagonal / np.delete(pivots, twist), pivots
        )

    def null_vector(self) -> np.ndarray:
        return self._outwards(1.0 * (np.arange(len(self.pivots)) == self.twist))

    def solve(self, rhs: np.ndarray) -> np.ndarray:
        vector = rhs.copy()
        for k in range(self.twist):
            vector[k + 1] -= self.multipliers[k] * vector[k]
        for k in reversed(range(self.twist, len(self.multipliers))):
            vector[k] -= self.multipliers[k] * vector[k + 1]
        return self._outwards(vector / self.pivots)

    def _outwards(self, vector: np.ndarray) -> np.ndarray:
        for k in reversed(range(self.twist)):
            vector[k] -= self.multipliers[k] * vector[k + 1]
        for k in range(self.twist, len(self.multipliers)):
            vector[k + 1] -= self.multipliers[k] * vector[k]
        return vector / np.linalg.norm(vector)


def _compute_eigenvectors(
    diagonal: np.ndarray, superdiagonal: np.ndarray, eigenvalues: np.ndarray
) -> np.ndarray:
    """Return the unit eigenvectors of ``B'B`` as columns.

    Repeated eigenvalues would all yield the same vector, so all but the first use inverse iteration from a random start.
    """
    vectors = np.zeros((len(diagonal), len(eigenvalues)))
    for k, eigenvalue in enumerate(eigenvalues):
        cluster_basis = vectors[:, :k][
            :, eigenvalues[:k] - eigenvalue < _CLUSTER_GAP * eigenvalue
        ]
        vector = _orthogonalise(
            cluster_basis,
            _Twisted.of(diagonal, superdiagonal, eigenvalue).null_vector(),
        )
        if np.linalg.norm(vector) < 0.5:
            perturbed_factorisation = _Twisted.of(
                diagonal, superdiagonal, eigenvalue * (1 + 256 * _EPSILON)
            )
            vector = np.random.default_rng(k).standard_normal(len(diagonal))
            for _ in range(_INVERSE_ITERATIONS):
                vector = _orthogonalise(
                    cluster_basis, perturbed_factorisation.solve(vector)
                )
        vectors[:, k] = vector / np.linalg.norm(vector)
    return vectors


def _orthogonalise(basis: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Return the component orthogonal to ``basis``. A second Gram-Schmidt pass removes the rounding error of the first."""
    for _ in range(2):
        vector = vector - basis @ (basis.T @ vector)
    return vector
