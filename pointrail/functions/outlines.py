"""Path simplification geometry for use inside tasks. Points are the columns of a 2-row array."""

from __future__ import annotations

import numpy as np

# The floating-point pass only selects candidates within this factor of the maximum squared distance.
_CANDIDATE_RATIO = 1 - 1e-5

_COMPASS_DIRECTIONS = np.array(
    [(1, 0), (1, 1), (0, 1), (-1, 1), (-1, 0), (-1, -1), (0, -1), (1, -1)]
)


def find_farthest_points(
    offset: np.ndarray, chord: np.ndarray, span_ids: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return the index of each span's first farthest point, if its distance exceeds ``tolerance``.

    ``offset`` and ``chord`` are the vectors from a span's start to the point and to the span's end.
    Ties and the tolerance check use Python's arbitrary-precision integers, so they are exact.
    """

    def find_candidates(numerator, denominator, span_ids, ratio):
        starts = np.flatnonzero(np.diff(span_ids, prepend=-1))
        span_max = np.repeat(
            np.maximum.reduceat(numerator, starts),
            np.diff(starts, append=len(span_ids)),
        )
        return np.flatnonzero(
            (numerator >= span_max * ratio)
            & (numerator > denominator * tolerance**2 * ratio)
        )

    candidates = find_candidates(
        *_squared_segment_distance(offset.astype(float), chord.astype(float)),
        span_ids,
        _CANDIDATE_RATIO,
    )
    exact_distances = _squared_segment_distance(
        offset[:, candidates].astype(object), chord[:, candidates].astype(object)
    )
    farthest = candidates[find_candidates(*exact_distances, span_ids[candidates], 1)]
    return farthest[np.diff(span_ids[farthest], prepend=-1) != 0]


def is_farthest_candidate(points: np.ndarray) -> np.ndarray:
    """Return a mask of points that may be the first farthest point of a span extending past the block.

    Such a span covers either a prefix or a suffix of the block. Its farthest point lies on the
    convex hull of the preceding points or of the following points, and is not a duplicate of the
    previous point. Both endpoints of the block are always candidates.
    """
    is_candidate = ~(
        _is_interior_point(points) & _is_interior_point(points[:, ::-1])[::-1]
    )
    is_candidate[1:-1] &= (points[:, 1:-1] != points[:, :-2]).any(axis=0)
    return is_candidate


def previous_occurrence_indices(points: np.ndarray) -> np.ndarray:
    """Return the index of the previous occurrence of each point's pixel, or -1 if there is none."""
    order = np.lexsort(points)
    is_duplicate = (points[:, order[1:]] == points[:, order[:-1]]).all(axis=0)
    previous = np.full(len(order), -1)
    previous[order[1:][is_duplicate]] = order[:-1][is_duplicate]
    return previous


def convex_hull_indices(points: np.ndarray) -> np.ndarray:
    """Return the first index of each pixel on the convex hull boundary (Andrew's monotone chain).

    The first farthest point from any segment is always one of these.
    """
    pixels, first_indices = np.unique(points, axis=1, return_index=True)
    sorted_points = list(zip(*pixels.tolist(), first_indices.tolist()))
    hull_indices = set()
    for sweep in sorted_points, sorted_points[::-1]:
        chain = []
        for x, y, index in sweep:
            while len(chain) > 1:
                (ax, ay, _), (bx, by, _) = chain[-2:]
                if (bx - ax) * (y - ay) >= (by - ay) * (x - ax):
                    break
                chain.pop()
            chain.append((x, y, index))
        hull_indices.update(index for _, _, index in chain)
    return np.array(sorted(hull_indices))


def _is_interior_point(points: np.ndarray) -> np.ndarray:
    """Return a mask of points inside the polygon of preceding extreme points, by a numerical margin."""
    projections = _COMPASS_DIRECTIONS @ points
    is_running_max = projections == np.maximum.accumulate(projections, axis=1)
    extreme_indices = np.maximum.accumulate(
        is_running_max * np.arange(points.shape[1]), axis=1
    )
    complex_points = points[0] + 1j * points[1]
    to_vertex = complex_points[extreme_indices] - complex_points
    to_next_vertex = np.roll(to_vertex, -1, axis=0)
    turn = to_vertex.conj() * to_next_vertex
    is_left_turn = turn.imag > 1e-9 * np.abs(turn)
    return (is_left_turn | (to_vertex == to_next_vertex)).all(
        axis=0
    ) & is_left_turn.any(axis=0)


def _squared_segment_distance(
    offset: np.ndarray, chord: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the squared distance to the segment ``0..chord`` as (numerator, denominator)."""
    chord_length_sq = (chord * chord).sum(axis=0)
    dot = (offset * chord).sum(axis=0)
    cross = offset[0] * chord[1] - offset[1] * chord[0]
    overshoot = np.maximum(np.maximum(-dot, dot - chord_length_sq), 0)
    offset_length_sq = (offset * offset).sum(axis=0)
    return np.where(
        chord_length_sq > 0, cross**2 + overshoot**2, offset_length_sq
    ), np.maximum(chord_length_sq, 1)
