"""Bound inner products using the angles between vectors and a few reference directions.

Angles satisfy the triangle inequality. Two vectors at angles ``a`` and ``b`` from a direction are between ``|a - b|``
and ``a + b`` apart, and likewise for the opposite direction. The tightest of these bounds give an interval for their
cosine similarity, and scaling by their norms gives an interval for their inner product.
"""

import numpy as np
import pyarrow as pa

from deckmeta.llm.batches import concat_ranges

# Widen the angle and cosine bounds by far more than the rounding error from arccos and float32.
_ANGLE_TOLERANCE = 1e-4
_COSINE_TOLERANCE = 1e-5
_KMEANS_ITERATIONS = 8


def to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Convert integer vectors to matrix rows, truncated or zero-padded to ``width``."""
    lengths = vectors.value_lengths().to_numpy().astype(np.int64)
    matrix = np.zeros((len(vectors), width), np.int64)
    clipped_lengths = np.minimum(lengths, width)
    values = vectors.flatten().to_numpy()[
        concat_ranges(np.cumsum(lengths) - lengths, clipped_lengths)
    ]
    matrix[np.arange(width) < clipped_lengths[:, None]] = values
    return matrix


def choose_matrix_width(vectors: pa.ListArray) -> int:
    """Return the largest vector length up to twice the median, which caps the matrix at four times the input size."""
    lengths = vectors.value_lengths().to_numpy()
    return int(lengths[lengths <= 2 * np.median(lengths)].max()) if len(lengths) else 0


class InnerProductScorer:
    """Compute exact inner products between integer vectors.

    The tails of unusually long vectors are stored separately to avoid extra padding in the other rows.
    Gathering rows costs more than multiplying them, so components and sums use the narrowest dtypes that fit. No
    partial sum exceeds the largest squared norm.
    """

    def __init__(self, vectors: pa.ListArray):
        width = choose_matrix_width(vectors)
        heads = to_padded_matrix(vectors, width)
        self._heads = heads.astype(_narrowest_int_dtype(np.abs(heads)))
        self._sum_type = _narrowest_int_dtype(np.einsum("ij,ij->i", heads, heads))
        self._has_tail = vectors.value_lengths().to_numpy() > width
        self._tails = {
            row: vectors[row].values.to_numpy()[width:]
            for row in np.flatnonzero(self._has_tail)
        }

    def scores(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the inner products of the vector at ``row`` with the vectors at ``other_rows``."""
        other_heads = self._heads.take(other_rows, axis=0)
        scores = np.einsum(
            "ij,j->i", other_heads, self._heads[row].astype(self._sum_type)
        ).astype(np.int64)
        if self._has_tail[row]:
            for index in np.flatnonzero(self._has_tail[other_rows]):
                tail = self._tails[row]
                other_tail = self._tails[other_rows[index]]
                scores[index] += tail[: len(other_tail)] @ other_tail[: len(tail)]
        return scores


def fit_directions(sample: np.ndarray, max_directions: int) -> np.ndarray:
    """Fit spherical k-means on the sample and return between one and ``max_directions`` unit-length centroids."""
    unit_vectors = _normalize_rows(sample.astype(float))
    if not len(unit_vectors):
        return np.ones((1, 1))
    directions = unit_vectors[:1]
    while len(directions) < min(max_directions, len(unit_vectors)):
        directions = np.vstack(
            [
                directions,
                unit_vectors[(unit_vectors @ directions.T).max(axis=1).argmin()],
            ]
        )
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = np.zeros_like(directions)
        np.add.at(
            cluster_sums, (unit_vectors @ directions.T).argmax(axis=1), unit_vectors
        )
        directions = _normalize_rows(cluster_sums) if cluster_sums.any() else directions
    return directions


def compute_angles(
    directions: np.ndarray, vectors: pa.ListArray, norms: np.ndarray
) -> np.ndarray:
    """Compute the angle between each vector and each direction. Zero vectors, which always score 0, get pi/2."""
    cosines = (
        to_padded_matrix(vectors, directions.shape[1])
        @ directions.T
        / np.maximum(norms, 1)[:, None]
    )
    return np.arccos(np.clip(cosines, -1, 1)).astype(np.float32)


def compute_score_bounds(
    angles: np.ndarray, norm: float, other_angles: np.ndarray, other_norms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return guaranteed integer-valued lower and upper bounds on one vector's inner products with several others.

    ``other_angles`` has one row per direction and one column per vector.
    """
    min_angles = _max_angle_difference(other_angles, angles) - _ANGLE_TOLERANCE
    max_angles = (
        np.pi - _max_angle_difference(other_angles, np.pi - angles) + _ANGLE_TOLERANCE
    )
    min_cosines = np.cos(np.minimum(max_angles, np.pi))
    max_cosines = np.cos(np.maximum(min_angles, 0))
    norm_products = norm * other_norms
    return np.floor(norm_products * (min_cosines - _COSINE_TOLERANCE)), np.ceil(
        norm_products * (max_cosines + _COSINE_TOLERANCE)
    )


def _max_angle_difference(other_angles: np.ndarray, angles: np.ndarray) -> np.ndarray:
    differences = other_angles - angles[:, None]
    return np.abs(differences, out=differences).max(axis=0)


def _narrowest_int_dtype(magnitudes: np.ndarray) -> np.dtype:
    """Return the narrowest integer dtype that can represent these magnitudes with either sign."""
    return np.min_scalar_type(-1 - int(magnitudes.max(initial=0)))


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Drop all-zero rows and L2-normalize the rest."""
    norms = np.linalg.norm(vectors, axis=1)
    return vectors[norms > 0] / norms[norms > 0, None]
