"""Adaptive scan of one inverted list segment (ADSampling; Gao and Long, SIGMOD 2023).

After a random rotation, the squared distance over the first d of D dimensions estimates d/D of the
full squared distance, with a relative error on the order of 1/sqrt(d). Rotated vectors are stored in
column blocks. After each block, a hypothesis test prunes candidates that are unlikely to be among the
query's k nearest neighbours, so later blocks are evaluated only for the remaining candidates.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Above this fraction of active pairs, a dense matrix product is cheaper than gathering individual pairs.
DENSE_SHARE = 0.05
# Blocks are stored in single precision, so pruning must ignore differences below this fraction of the squared norms.
ROUNDING_TOLERANCE = 1e-6
VALUES_PER_STEP = 1 << 21


@dataclass(frozen=True)
class Segment:
    """Vectors sorted by `ids`: raw values in `originals`, rotated residuals from the list centroid in `blocks`."""

    ids: np.ndarray
    originals: np.ndarray
    blocks: list[np.ndarray]


@dataclass(frozen=True)
class QueryBatch:
    """Like `Segment`, but with unsplit `rotated` residuals and each query's current k-th best distance in `bounds`."""

    ids: np.ndarray
    originals: np.ndarray
    rotated: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class ScanResult:
    """Query-neighbour pairs with their exact distances, and the number of active pairs at the start of each block."""

    query_ids: np.ndarray
    ids: np.ndarray
    distances: np.ndarray
    pairs_per_block: list[int]


def scan(
    segment: Segment, queries: QueryBatch, k: int, confidence: float
) -> ScanResult:
    """Return up to `k` nearest neighbours per query that may improve on its bound, excluding self-matches.

    A candidate is pruned once its estimated distance exceeds the bound by a factor of
    1 + `confidence` / sqrt(d). The probability of pruning a true neighbour decays as exp(-confidence^2).
    """
    active = queries.ids[:, None] != segment.ids
    partial_sq_dists = np.zeros(active.shape)
    exempt = np.zeros(active.shape, bool)
    tolerance = ROUNDING_TOLERANCE * np.add.outer(
        _squared_norms(queries.rotated), sum(map(_squared_norms, segment.blocks))
    )
    bounds = queries.bounds
    n_dims = queries.rotated.shape[1]
    scanned_dims = 0
    pairs_per_block = []
    for block in segment.blocks:
        query_block = queries.rotated[:, scanned_dims : scanned_dims + block.shape[1]]
        pairs_per_block.append(np.count_nonzero(active))
        if pairs_per_block[-1] > DENSE_SHARE * active.size:
            partial_sq_dists += squared_distances(query_block, block)
        else:
            partial_sq_dists[active] += paired_squared_distances(
                query_block, block, *active.nonzero()
            )

        if not scanned_dims and len(segment.ids) > k:
            # Initialize or tighten each query's bound using the exact distances of its top k candidates.
            rows = np.repeat(np.arange(len(active)), k)
            columns = np.argpartition(np.where(active, partial_sq_dists, np.inf), k)[
                :, :k
            ].ravel()
            exact_sq_dists = paired_squared_distances(
                queries.originals, segment.originals, rows, columns
            )
            segment_bounds = np.sqrt(exact_sq_dists.reshape(-1, k).max(axis=1))
            exempt[rows, columns] = (segment_bounds <= bounds)[rows]
            bounds = np.minimum(bounds, segment_bounds)
        scanned_dims += block.shape[1]
        bound_scale = min(
            scanned_dims / n_dims * (1 + confidence / np.sqrt(scanned_dims)) ** 2, 1.0
        )
        active &= exempt | ~(
            partial_sq_dists - tolerance > bound_scale * bounds[:, None] ** 2
        )

    if len(segment.ids) > k:
        kth_sq_dists = np.partition(
            np.where(active, partial_sq_dists + tolerance, np.inf), k - 1
        )[:, k - 1]
        active &= ~(partial_sq_dists - tolerance > kth_sq_dists[:, None])
    rows, columns = active.nonzero()
    distances = np.sqrt(
        paired_squared_distances(queries.originals, segment.originals, rows, columns)
    )
    order = np.lexsort((columns, distances, rows))
    top_k = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return ScanResult(
        queries.ids[rows[top_k]],
        segment.ids[columns[top_k]],
        distances[top_k],
        pairs_per_block,
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute squared distances between all rows of `left` and all rows of `right`, subject to rounding error."""
    result = left @ (-2.0 * right.T)
    result += _squared_norms(left)[:, None]
    result += _squared_norms(right)
    return result


def paired_squared_distances(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute squared distances between `left[rows]` and `right[columns]` from element-wise differences."""
    result = np.empty(len(rows))
    chunk_size = VALUES_PER_STEP // left.shape[1] + 1
    for start in range(0, len(rows), chunk_size):
        chunk = slice(start, start + chunk_size)
        result[chunk] = _squared_norms(left[rows[chunk]] - right[columns[chunk]])
    return result


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.square(rows, dtype=np.float64).sum(axis=1)
