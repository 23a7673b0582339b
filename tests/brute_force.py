"""Brute-force reference implementations of logic that cannot be expressed in SQL."""

from __future__ import annotations

import functools
import math
from collections import defaultdict
from fractions import Fraction

import numpy as np

from pointrail.functions.warping import pair_distances
from pointrail.queries import load_plain_sql
from tests.support import open_tables


def normalize(path) -> np.ndarray:
    centred = np.array(path, dtype=float)
    centred -= centred.mean(axis=0)
    extent = np.abs(centred).max()
    return centred / extent * 100 if extent else centred


def distance_matrix(paths, templates) -> np.ndarray:
    """Return dynamic time warping (DTW) distances: one row per path, one column per template."""
    templates = list(templates)
    batch_size = 6_000 // len(templates)
    blocks = [
        _compute_dtw_distances(paths[n : n + batch_size], templates)
        for n in range(0, len(paths), batch_size)
    ]
    return np.concatenate([np.zeros((0, len(templates))), *blocks])


def _compute_dtw_distances(paths, templates) -> np.ndarray:
    """Evaluate the standard DTW recurrence cell by cell, vectorised over path-template pairs."""
    path_lengths = np.array([len(path) for path in paths])
    points = np.concatenate(paths)
    offsets = path_lengths.cumsum() - path_lengths
    active = np.arange(len(paths))
    template_lengths = [len(template) for template in templates]
    tx, ty = np.transpose(
        [np.resize(template, (max(template_lengths), 2)) for template in templates]
    )
    distances = np.zeros((len(paths), len(templates)))
    prev_row = np.full((max(template_lengths) + 1, len(templates), len(paths)), np.inf)
    prev_row[0] = 0
    for i in range(path_lengths.max()):
        if (path_lengths[active] == i).any():
            prev_row = prev_row[..., path_lengths[active] > i]
            active = active[path_lengths[active] > i]
        x, y = points[offsets[active] + i].T.copy()
        costs = np.sqrt((x - tx[..., None]) ** 2 + (y - ty[..., None]) ** 2, order="C")
        row = np.full(prev_row.shape, np.inf)
        for j, cost in enumerate(costs):
            row[j + 1] = cost + np.minimum(
                np.minimum(prev_row[j + 1], prev_row[j]), row[j]
            )
        distances[active], prev_row = (
            row[template_lengths, range(len(templates))].T,
            row,
        )
    return distances


def _interpolate_polyline(vertices, fraction: float) -> tuple[float, float]:
    segment = min(int(fraction * (len(vertices) - 1)), len(vertices) - 2)
    t = fraction * (len(vertices) - 1) - segment
    return tuple(
        a + (b - a) * t for a, b in zip(vertices[segment], vertices[segment + 1])
    )


OUTLINES = {
    "circle": lambda t: (math.cos(2 * math.pi * t), math.sin(2 * math.pi * t)),
    "square": lambda t: _interpolate_polyline(
        [(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)], t
    ),
    "zigzag": lambda t: _interpolate_polyline([(k / 8, k % 2) for k in range(9)], t),
}
CALIBRATED_TEMPLATES = {
    name: normalize([outline(i / 49) for i in range(50)])
    for name, outline in OUTLINES.items()
}
_ZIGZAG_XS = (0, 12.5, 25, 25, 37.5, 50, 50, 62.5, 75, 75, 87.5, 100)
_SQUARE_MOVES = np.repeat([(4, 0), (0, 4), (-4, 0), (0, -4)], 25, axis=0)
LITERAL_TEMPLATES = {
    "circle": 100 * np.array([OUTLINES["circle"](i / 49) for i in range(50)]),
    "square": (_SQUARE_MOVES.cumsum(axis=0) - _SQUARE_MOVES).astype(float),
    "zigzag": np.transpose([_ZIGZAG_XS, (0, 100, 0) * 4]),
}


@functools.cache
def drawings(data_dir: str, table: str) -> dict[int, tuple[str | None, np.ndarray]]:
    """Return the name and normalised path of each valid stroke or template, by ascending id."""
    relation = open_tables(data_dir).sql(
        f"SELECT #1, gesture, xs, ys FROM {table} ORDER BY 1"
    )
    return {
        drawing_id: (name, normalize(list(zip(xs, ys))))
        for drawing_id, name, xs, ys in relation.fetchall()
        if xs and ys and len(xs) == len(ys) and None not in xs + ys
    }


def load_strokes(data_dir: str) -> tuple[list[int], list[str | None], list[np.ndarray]]:
    """Return the ids, normalised labels and paths of the valid strokes."""
    strokes = drawings(data_dir, "labeled_strokes")
    return (
        list(strokes),
        [normalize_label(name) for name, _ in strokes.values()],
        [p for _, p in strokes.values()],
    )


def load_template_library(
    data_dir: str,
) -> tuple[list[int], list[str], list[np.ndarray]]:
    """Return the ids, names and paths of the valid templates."""
    templates = drawings(data_dir, "template_library")
    return (
        list(templates),
        [name for name, _ in templates.values()],
        [p for _, p in templates.values()],
    )


def normalize_label(name: str | None) -> str | None:
    return None if name is None else name.strip(" ").lower()


@functools.cache
def strokes_by_library(data_dir: str) -> np.ndarray:
    return distance_matrix(
        load_strokes(data_dir)[2], load_template_library(data_dir)[2]
    )


@functools.cache
def all_stroke_distances(data_dir: str) -> np.ndarray:
    """Return pairwise stroke distances, using the DTW kernel verified in ``test_warping``."""
    paths = [path[:, 0] + 1j * path[:, 1] for path in load_strokes(data_dir)[2]]
    i, j = np.triu_indices(len(paths), 1)
    distances = np.zeros((len(paths), len(paths)))
    distances[i, j] = distances[j, i] = pair_distances(
        [paths[n] for n in i], [paths[n] for n in j]
    )
    return distances


def load_tracks(
    data_dir: str, cte_name: str, columns: str, order_by: str
) -> dict[int, list[tuple]]:
    """Return ordered (x, y, *columns) rows per source from the ``points`` or ``live`` CTE."""
    query = f"SELECT source_id, x, y, {columns} FROM {cte_name} ORDER BY {order_by}"
    relation = open_tables(data_dir).sql(
        f"WITH {load_plain_sql(f'parts/{cte_name}')} {query}"
    )
    tracks_by_source = defaultdict(list)
    for source, *values in relation.fetchall():
        tracks_by_source[source].append(tuple(values))
    return tracks_by_source


def score_windows(
    tracks_by_source: dict, templates, window_size: int = 50
) -> list[tuple]:
    """Return (source, last point number, rows, distance to each template) per sliding window."""
    windows = [
        (source, end, track[end - window_size : end])
        for source, track in tracks_by_source.items()
        for end in range(window_size, len(track) + 1)
    ]
    paths = [normalize([row[:2] for row in window]) for _, _, window in windows]
    return [
        (*window, distances)
        for window, distances in zip(windows, distance_matrix(paths, templates))
    ]


def find_matches(
    tracks_by_source: dict, templates: dict, window_size: int = 50
) -> list[tuple]:
    """Return the windows whose distance to the nearest template is below 1000.

    Each match is (source, last point number, window rows, gesture, distance).
    """
    return [
        (*window, list(templates)[distances.argmin()], float(distances.min()))
        for *window, distances in score_windows(
            tracks_by_source, templates.values(), window_size
        )
        if distances.min() < 1000
    ]


def douglas_peucker(path, tolerance: int = 2) -> list[int]:
    """Simplify a path using exact arithmetic and return the indices of the retained points."""

    def squared_distance(p, a, b) -> Fraction:
        ux = b[0] - a[0]
        uy = b[1] - a[1]
        px = p[0] - a[0]
        py = p[1] - a[1]
        t = min(max(Fraction(px * ux + py * uy, ux * ux + uy * uy or 1), 0), 1)
        return (px - t * ux) ** 2 + (py - t * uy) ** 2

    retained_indices = {0, len(path) - 1}
    stack = [(0, len(path) - 1)]
    while stack:
        first, last = stack.pop()
        sq_distances = [
            squared_distance(p, path[first], path[last]) for p in path[first + 1 : last]
        ]
        if sq_distances and max(sq_distances) > tolerance**2:
            farthest = first + 1 + sq_distances.index(max(sq_distances))
            retained_indices.add(farthest)
            stack += [(first, farthest), (farthest, last)]
    return sorted(retained_indices)


def find_connected_components(cells) -> dict[tuple, tuple]:
    """Map each cell to the smallest cell in its 8-connected component."""
    labels = {cell: cell for cell in cells}
    while True:
        next_labels = {
            (x, y): min(
                labels.get((x + i, y + j), label)
                for i in (-1, 0, 1)
                for j in (-1, 0, 1)
            )
            for (x, y), label in labels.items()
        }
        if next_labels == labels:
            return labels
        labels = next_labels
