"""Task-local geometry for the pigeonhole join: rotation, subspaces, grid cells and range search."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_ROTATION_ROUNDS = 2
_LEAF_SIZE = 256
_CANDIDATE_BATCH_SIZE = 4096
# Prevents rounding error from pushing a true match over the distance limit in every subspace.
_FLOAT_TOLERANCE = 1e-9


def to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, scaled by powers of two so squares cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def split_into_subspaces(
    matrix: np.ndarray, width: int, threshold: float, seed: int
) -> list[tuple[np.ndarray, float]]:
    """Normalize and rotate the vectors, then split them into subspaces of up to ``width`` dimensions.

    Each subspace is returned with its maximum squared distance. The rotation alternates random
    sign flips and the Hartley transform. It is orthogonal, spreads any direction evenly across
    the subspaces, and does not require a shared rotation matrix.
    """
    num_dims = matrix.shape[1]
    rotated = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    for signs in np.random.default_rng(seed).choice(
        [-1, 1], (_ROTATION_ROUNDS, num_dims)
    ):
        spectrum = np.fft.fft(rotated * signs, norm="ortho")
        rotated = spectrum.real - spectrum.imag
    blocks = np.array_split(rotated, math.ceil(num_dims / width), axis=1)
    sq_dist_per_dim = (2 - 2 * threshold) / num_dims
    return [
        (block.copy(), sq_dist_per_dim * block.shape[1] + _FLOAT_TOLERANCE)
        for block in blocks
    ]


def fit_grid_boundaries(points: np.ndarray, min_cells: int) -> list[np.ndarray]:
    """Compute per-dimension quantile boundaries for a balanced grid of at least ``min_cells`` cells."""
    bins_per_dim = np.ones(points.shape[1], int)
    while bins_per_dim.prod() < min_cells:
        bins_per_dim[bins_per_dim.argmin()] += 1
    return [
        np.quantile(values, np.arange(1, num_bins) / num_bins)
        for values, num_bins in zip(points.T, bins_per_dim, strict=True)
        if num_bins > 1
    ]


def find_candidate_cells(
    points: np.ndarray, max_sq_dist: float, boundaries: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Map each point to its home cell (the one containing it) and all higher-numbered cells in range.

    Returns row indices, cell ids and a home-cell mask. Two points within ``max_sq_dist`` therefore
    share exactly one cell that is home to at least one of them: the higher-numbered home cell.
    """
    rows = np.arange(len(points))
    cells = np.zeros_like(rows)
    home_cells = np.zeros_like(rows)
    sq_dists = np.zeros(len(points))
    for values, edges in zip(points.T, boundaries, strict=False):
        home_cells = home_cells * (len(edges) + 1) + np.searchsorted(edges, values)
        coords = values[rows, None]
        nearest = coords.clip(np.append(-np.inf, edges), np.append(edges, np.inf))
        bin_sq_dists = sq_dists[:, None] + (coords - nearest) ** 2
        entry_indices, bin_indices = np.nonzero(bin_sq_dists <= max_sq_dist)
        rows = rows[entry_indices]
        sq_dists = bin_sq_dists[entry_indices, bin_indices]
        cells = cells[entry_indices] * (len(edges) + 1) + bin_indices
    keep_mask = cells >= home_cells[rows]
    return rows[keep_mask], cells[keep_mask], (cells == home_cells[rows])[keep_mask]


def iter_candidate_batches(
    points: np.ndarray,
    max_sq_dist: float,
    query_rows: np.ndarray,
    candidate_rows: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield small batches of query rows, each with the candidates in range of its bounding box."""
    if not len(query_rows) or not len(candidate_rows):
        return
    lower = points[query_rows].min(axis=0)
    upper = points[query_rows].max(axis=0)
    deltas = points[candidate_rows]
    deltas -= deltas.clip(lower, upper)
    candidate_rows = candidate_rows[
        np.einsum("ij,ij->i", deltas, deltas) <= max_sq_dist
    ]
    if len(query_rows) <= _LEAF_SIZE:
        for start in range(0, len(candidate_rows), _CANDIDATE_BATCH_SIZE):
            yield query_rows, candidate_rows[start : start + _CANDIDATE_BATCH_SIZE]
    else:
        sorted_by_widest_dim = query_rows[
            np.argsort(points[query_rows, (upper - lower).argmax()])
        ]
        for half in np.array_split(sorted_by_widest_dim, 2):
            yield from iter_candidate_batches(points, max_sq_dist, half, candidate_rows)


def is_within_squared_distance(
    left: np.ndarray, right: np.ndarray, max_sq_dist: float
) -> np.ndarray:
    """Return a pairwise mask of ``left`` and ``right`` rows within squared distance ``max_sq_dist``."""
    products = left @ right.T
    products -= np.einsum("ij,ij->i", right, right) / 2
    return products >= (np.einsum("ij,ij->i", left, left)[:, None] - max_sq_dist) / 2
