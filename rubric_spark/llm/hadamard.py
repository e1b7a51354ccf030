"""Exact nearest-centroid search in the Walsh-Hadamard domain.

The transform uses only addition and subtraction, so it is exact on integers, and it scales every squared distance by
the number of dimensions. A partial sum over the coefficients is therefore a lower bound on the scaled distance, and a
centroid can be pruned once its bound exceeds the best full distance so far (Lu, Pan and Sun, "Efficient codeword
search algorithm based on Hadamard transform", 2000).
"""

from __future__ import annotations

import numpy as np


def transform(vectors: np.ndarray) -> np.ndarray:
    """Return the Walsh-Hadamard coefficients of each row in sequency order (fewest sign changes first)."""
    num_vectors, num_dims = vectors.shape
    # Axis 1 indexes blocks of the vector and axis 2 their coefficients. Each butterfly step merges adjacent blocks.
    blocks = vectors.reshape(num_vectors, num_dims, 1)
    while blocks.shape[1] > 1:
        left = blocks[:, 0::2]
        right = blocks[:, 1::2].copy()
        right[:, :, 1::2] *= -1
        blocks = np.stack([left + right, left - right], axis=3).reshape(
            num_vectors, left.shape[1], 2 * left.shape[2]
        )
    return blocks.reshape(num_vectors, num_dims)


def nearest(
    vectors: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's nearest centroid index and the squared distance to it. Ties go to the lowest index."""
    num_dims = vectors.shape[1]
    max_abs = int(max(np.abs(vectors).max(initial=0), np.abs(centroids).max()))
    # Fall back to arbitrary-precision Python integers if a sum could overflow int64.
    dtype = np.int64 if (2 * max_abs * num_dims) ** 2 < 2**63 else object
    bands, centroid_bands = (
        _split_into_bands(transform(matrix.astype(dtype)))
        for matrix in (vectors, centroids)
    )

    first_band_dists = np.stack(
        [_squared(bands[0] - centroid_coeffs) for centroid_coeffs in centroid_bands[0]]
    )
    best_ids = first_band_dists.argmin(axis=0)
    best_dists = sum(
        _squared(band - centroid_band[best_ids])
        for band, centroid_band in zip(bands, centroid_bands)
    )
    for centroid_id, lower_bounds in enumerate(first_band_dists):
        active_rows = np.flatnonzero(
            (lower_bounds <= best_dists) & (best_ids != centroid_id)
        )
        partial_dists = lower_bounds[active_rows]
        for band, centroid_band in zip(bands[1:], centroid_bands[1:]):
            partial_dists += _squared(
                band.take(active_rows, axis=0) - centroid_band[centroid_id]
            )
            is_candidate = partial_dists <= best_dists[active_rows]
            active_rows = active_rows[is_candidate]
            partial_dists = partial_dists[is_candidate]
        is_better = (partial_dists < best_dists[active_rows]) | (
            centroid_id < best_ids[active_rows]
        )
        best_ids[active_rows[is_better]], best_dists[active_rows[is_better]] = (
            centroid_id,
            partial_dists[is_better],
        )
    return best_ids, best_dists // num_dims


def _split_into_bands(coefficients: np.ndarray) -> list[np.ndarray]:
    """Split the coefficients into up to four bands. The search prunes candidates after each band."""
    return [
        np.ascontiguousarray(band)
        for band in np.array_split(coefficients, min(4, coefficients.shape[1]), axis=1)
    ]


def _squared(differences: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", differences, differences)
