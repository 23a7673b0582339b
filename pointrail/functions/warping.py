"""Dynamic time warping (Sakoe and Chiba, 1978), vectorised over many pairs of paths.

The DTW distance between two paths is the minimum sum of Euclidean point distances over all monotone
alignments that cover both. The cells of one anti-diagonal of the cost matrix do not depend on
each other, so each NumPy call fills a whole diagonal for a whole batch of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from pointrail.defaults import SHAPE_SCALE

# Batch size: large enough to amortise NumPy call overhead, small enough to fit in the CPU cache.
_BATCH_PAIRS = 1_024
_BATCH_CELLS = 8_000_000

_EARLY_ABANDON_INTERVAL = 6
_CORNER_BANDS = 5
_GRID_TICKS = 101

# Squared distances between integer coordinates up to this magnitude are exact in single precision.
_LATTICE_RESOLUTION = 1_400
_LATTICE_BATCH_SIZE = 32


def template_distances(
    paths: np.ndarray, template: np.ndarray, cutoff: float | np.ndarray = np.inf
) -> np.ndarray:
    """Compute the DTW distance from each column of ``paths``, a normalised shape, to one template.

    Distances up to ``cutoff`` are exact; larger ones may be reported as infinity.
    """
    n_points, n_paths = paths.shape
    cutoff = np.broadcast_to(cutoff, n_paths)
    candidates = np.arange(n_paths)
    if np.isfinite(cutoff).any():
        candidates = np.flatnonzero(
            _lower_bounds(paths, template) * (1 - 1e-9) <= cutoff
        )
    result = np.full(n_paths, np.inf)
    for start in range(0, len(candidates), _BATCH_PAIRS):
        batch = candidates[start : start + _BATCH_PAIRS]
        left = paths.take(batch, axis=1)
        right = np.repeat(template[:, None], len(batch), axis=1)
        sizes = np.full(len(batch), n_points), np.full(len(batch), len(template))
        result[batch] = _dtw_distances(left, right, *sizes, cutoff[batch])
    return result


def pair_distances(
    left_paths: Sequence[np.ndarray],
    right_paths: Sequence[np.ndarray],
    cutoff: float | np.ndarray = np.inf,
) -> np.ndarray:
    """Compute the DTW distance for each pair of paths, which may have any lengths.

    Distances up to ``cutoff`` are exact; larger ones may be reported as infinity.
    """
    cutoff = np.broadcast_to(cutoff, len(left_paths))
    result = np.empty(len(left_paths))
    for pair_indices, *padded in _padded_batches(left_paths, right_paths):
        result[pair_indices] = _dtw_distances(*padded, cutoff[pair_indices])
    return result


def pairwise_lower_bounds(
    left_paths: Sequence[np.ndarray], right_paths: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute a tight lower bound on the DTW distance from every left path to every right path.

    Paths are quantised to a fine lattice and DTW runs in single precision, with one matrix product
    computing the costs of many pairs. The worst-case rounding error is then subtracted.
    """
    spacing = (
        max(np.abs(np.concatenate([*left_paths, *right_paths]).view(float)).max(), 1e-9)
        / _LATTICE_RESOLUTION
    )
    result = np.empty((len(left_paths), len(right_paths)))
    right_batches = [
        (
            indices,
            sizes,
            np.stack([-2 * x, -2 * y, np.ones_like(x), x * x + y * y], 1)[::-1].copy(),
        )
        for indices, sizes, x, y in _quantized_batches(right_paths, spacing)
    ]
    for rows, left_sizes, x, y in _quantized_batches(left_paths, spacing):
        left = np.stack([x, y, x * x + y * y, np.ones_like(x)], 2)
        for columns, right_sizes, right in right_batches:
            max_cells = left_sizes[:, None] + right_sizes
            approx_distances = _pairwise_dtw_distances(
                left, right, left_sizes, right_sizes
            )
            error_bound = max_cells * (
                np.sqrt(2) + approx_distances * np.finfo(np.float32).eps
            )
            result[np.ix_(rows, columns)] = approx_distances - error_bound
    return np.maximum(result, 0) * spacing


def compute_alignments(
    left_paths: Sequence[np.ndarray],
    right_paths: Sequence[np.ndarray],
    weights: Sequence[np.ndarray] | None = None,
) -> list[np.ndarray]:
    """Return an optimal alignment for each pair as two rows of matched indices, in path order.

    ``weights`` gives the multiplicity of each left point. All its copies align to its first matched
    right point, except that one copy advances to each subsequent match.
    """
    result = [None] * len(left_paths)
    for pair_indices, left, right, i, j in _padded_batches(left_paths, right_paths):
        batch_weights = None if weights is None else _pad(weights, pair_indices).real
        (same_left, same_right), positions = _traceback_moves(
            left, right, batch_weights
        ), np.arange(len(pair_indices))
        warping_path = [(i, j)]
        n_cells = np.ones(len(pair_indices), int)
        while (is_active := (i > 1) | (j > 1)).any():
            i, j = i - (is_active & ~same_left[i, j, positions]), j - (
                is_active & ~same_right[i, j, positions]
            )
            warping_path.append((i, j))
            n_cells += is_active
        cells = np.array(warping_path).T - 1
        for position, index in enumerate(pair_indices):
            result[index] = cells[position, :, n_cells[position] - 1 :: -1]
    return result


def _lower_bounds(paths: np.ndarray, template: np.ndarray) -> np.ndarray:
    """Compute a cheap DTW lower bound for each column, based on Tan, Petitjean and Webb (2019).

    An alignment crosses each L-shaped band around the two corners of the cost matrix, and every
    point in between costs at least its distance to the template, which is looked up on a grid.
    """
    n_bands = min(_CORNER_BANDS, len(template), len(paths) // 2)
    bound = 0.0
    for left, right in (paths, template[:, None]), (paths[::-1], template[::-1, None]):
        for k in range(n_bands):
            band = np.concatenate([left[:k] - right[k], left[k] - right[: k + 1]])
            bound += np.abs(band).min(axis=0)

    ticks, spacing = np.linspace(-SHAPE_SCALE, SHAPE_SCALE, _GRID_TICKS, retstep=True)
    dx_sq, dy_sq = (
        np.maximum(np.abs(ticks[:, None] - coords) - spacing / 2, 0) ** 2
        for coords in (template.real, template.imag)
    )
    distance_grid = np.sqrt((dx_sq[:, None] + dy_sq).min(axis=2))
    middle_coords = np.ascontiguousarray(paths[n_bands : len(paths) - n_bands]).view(
        float
    )
    grid_indices = (middle_coords * (1 / spacing) + _GRID_TICKS / 2).astype(np.int16)
    return bound + distance_grid.take(
        grid_indices[:, ::2] * _GRID_TICKS + grid_indices[:, 1::2]
    ).sum(axis=0)


def _dtw_distances(left, right, left_sizes, right_sizes, cutoff) -> np.ndarray:
    """Compute DTW distances of padded column pairs, abandoning those certain to exceed ``cutoff``."""
    n = len(left)
    m = len(right)
    n_pairs = left.shape[1]
    right = np.ascontiguousarray(right[::-1])
    result = np.full(n_pairs, np.inf)
    active = np.arange(n_pairs)
    last_diag = left_sizes + right_sizes - 2
    end_diags = set(last_diag.tolist())
    has_cutoff = np.isfinite(cutoff).any()
    # Buffers for the previous two diagonals. Row i + 1 is left point i; row 0 is the boundary.
    prev2, prev1 = np.full((2, n + 1, n_pairs), np.inf)
    for k in range(last_diag.max() + 1):
        low = max(0, k - m + 1)
        high = min(n, k + 1)
        shift = m - 1 - k
        best = np.minimum(prev1[low:high], prev1[low + 1 : high + 1])
        np.minimum(best, prev2[low:high] if k else 0.0, out=best)
        cost = np.abs(left[low:high] - right[shift + low : shift + high])
        np.add(cost, best, out=prev2[low + 1 : high + 1])
        prev2, prev1 = prev1, prev2
        if k in end_diags:
            done = np.flatnonzero(last_diag[active] == k)
            result[active[done]] = prev1[left_sizes[active[done]], done]
        if has_cutoff and k % _EARLY_ABANDON_INTERVAL == _EARLY_ABANDON_INTERVAL - 1:
            # Every alignment crosses one of any two adjacent diagonals.
            lower_bound = np.minimum(
                prev2[low : high + 1].min(0), prev1[low + 1 : high + 1].min(0)
            )
            keep = np.flatnonzero(
                (lower_bound <= cutoff[active]) & (last_diag[active] > k)
            )
            if not len(keep):
                break
            if len(keep) < 0.7 * len(active):
                state = active, left, right, prev2, prev1
                active, left, right, prev2, prev1 = (
                    array.take(keep, axis=-1) for array in state
                )
    return result


def _quantized_batches(paths: Sequence[np.ndarray], spacing: float) -> Iterator[tuple]:
    """Yield padded batches of similar-length paths as (indices, sizes, x, y) in lattice units."""
    sizes = np.array([len(path) for path in paths])
    order = np.argsort(sizes)
    bucket_ids = np.ceil(np.log2(np.maximum(sizes[order] / 128, 1)) / 2)
    for bucket in np.split(order, np.flatnonzero(np.diff(bucket_ids)) + 1):
        for indices in np.split(
            bucket, range(_LATTICE_BATCH_SIZE, len(bucket), _LATTICE_BATCH_SIZE)
        ):
            points = np.round(_pad(paths, indices) / spacing).astype(np.complex64)
            yield indices, sizes[indices], points.real, points.imag


def _pairwise_dtw_distances(left, right, left_sizes, right_sizes) -> np.ndarray:
    """Compute all-pairs DTW distances; ``left[i] @ right[-1 - j]`` gives a cell's squared costs."""
    n = len(left)
    m = len(right)
    last_diag = (left_sizes[:, None] + right_sizes - 2).ravel()
    result = np.empty(len(last_diag))
    end_diags = set(last_diag.tolist())
    prev2, prev1, costs = np.full((3, n + 1, len(last_diag)), np.inf, np.float32)
    squared_costs = costs.reshape(n + 1, len(left_sizes), len(right_sizes))
    for k in range(n + m - 1):
        low = max(0, k - m + 1)
        high = min(n, k + 1)
        shift = m - 1 - k
        buffer = costs[: high - low]
        cells = prev2[low + 1 : high + 1]
        np.minimum(prev1[low:high], prev2[low:high] if k else 0, out=buffer)
        np.minimum(buffer, prev1[low + 1 : high + 1], out=cells)
        np.matmul(
            left[low:high],
            right[shift + low : shift + high],
            out=squared_costs[: high - low],
        )
        cells += np.sqrt(buffer, out=buffer)
        prev2, prev1 = prev1, prev2
        if k in end_diags:
            done = np.flatnonzero(last_diag == k)
            result[done] = prev1[left_sizes[done // len(right_sizes)], done]
    return result.reshape(len(left_sizes), len(right_sizes))


def _traceback_moves(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray | None
) -> np.ndarray:
    """Return two masks: whether the best move into each cell keeps the left or the right index fixed."""
    n = len(left)
    m = len(right)
    n_pairs = left.shape[1]
    right = np.ascontiguousarray(right[::-1])
    moves = np.zeros((2, (n + 1) * (m + 1), n_pairs), bool)
    remaining_weight, first_match_cost = np.zeros((2, n, n_pairs))
    prev2, prev1 = np.full((2, n + 1, n_pairs), np.inf)
    for k in range(n + m - 1):
        low = max(0, k - m + 1)
        high = min(n, k + 1)
        shift = m - 1 - k
        cost = np.abs(left[low:high] - right[shift + low : shift + high])
        above = prev1[low:high]
        diagonal = prev2[low:high] if k else 0.0
        advance_cost = np.minimum(above, diagonal) + cost
        horizontal_cost = prev1[low + 1 : high + 1] + cost
        if weights is not None:
            rows = slice(low, high)
            advance_cost += cost * (weights[rows] - 1)
            horizontal_cost -= first_match_cost[rows] * (remaining_weight[rows] > 1)
            remaining_weight[rows] = np.where(
                horizontal_cost < advance_cost,
                remaining_weight[rows] - 1,
                weights[rows],
            )
            first_match_cost[rows] = np.where(
                horizontal_cost < advance_cost, first_match_cost[rows], cost
            )
        # In row-major order, including the boundary, an anti-diagonal has stride m.
        cells = slice((low + 1) * m + k + 2, high * m + k + 3, m)
        moves[0, cells] = is_horizontal = horizontal_cost < advance_cost
        moves[1, cells] = (above < diagonal) & ~is_horizontal
        np.minimum(advance_cost, horizontal_cost, out=prev2[low + 1 : high + 1])
        prev2, prev1 = prev1, prev2
    return moves.reshape(2, n + 1, m + 1, n_pairs)


def _padded_batches(left_paths, right_paths) -> Iterator[tuple]:
    """Yield batches of similar-length pairs as (indices, left, right, left sizes, right sizes)."""
    sizes = np.array(
        [[len(path) for path in paths] for paths in (left_paths, right_paths)],
        dtype=int,
    )
    log2_sizes = np.ceil(np.log2(np.maximum(sizes, 64))).astype(int)
    bucket_ids = log2_sizes[0] * 64 + log2_sizes[1]
    for bucket_id in np.unique(bucket_ids):
        bucket = np.flatnonzero(bucket_ids == bucket_id)
        bucket = bucket[np.lexsort(sizes[:, bucket] // 8)]
        cells_per_pair = int(sizes[:, bucket].max(axis=1).prod())
        batch_size = min(_BATCH_PAIRS, max(1, _BATCH_CELLS // cells_per_pair))
        for start in range(0, len(bucket), batch_size):
            pair_indices = bucket[start : start + batch_size]
            yield pair_indices, _pad(left_paths, pair_indices), _pad(
                right_paths, pair_indices
            ), *sizes[:, pair_indices]


def _pad(paths, indices) -> np.ndarray:
    selected_paths = [paths[index] for index in indices.tolist()]
    sizes = np.array([len(path) for path in selected_paths])
    padded = np.zeros((len(selected_paths), sizes.max()), complex)
    padded[np.arange(sizes.max()) < sizes[:, None]] = np.concatenate(selected_paths)
    return np.ascontiguousarray(padded.T)
