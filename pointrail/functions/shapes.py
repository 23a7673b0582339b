"""Drawn shapes as NumPy arrays, for use inside tasks.

A path is a complex array, one ``x + yj`` per point. Paths of equal length are stacked as the
columns of a matrix.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import accumulate, pairwise

import numpy as np

from pointrail.defaults import SHAPE_SCALE


def build_paths(xs: Iterable, ys: Iterable) -> list[np.ndarray]:
    """Build one path per pair of coordinate arrays. Requires at least one pair."""
    xs, ys = list(xs), list(ys)
    points = np.concatenate(xs) + 1j * np.concatenate(ys)
    return [
        points[start:end]
        for start, end in pairwise(accumulate(map(len, xs), initial=0))
    ]


def normalize(paths: np.ndarray, scale: float = SHAPE_SCALE) -> np.ndarray:
    """Centre a path, or each column of a matrix, and scale its largest coordinate to ``scale``.

    Multiplying by the point count instead of dividing the sum keeps integer coordinates exact, so
    the result is bit-identical under translation.
    """
    centred = paths * len(paths) - paths.sum(axis=0)
    extent = np.maximum(
        np.abs(centred.real).max(axis=0), np.abs(centred.imag).max(axis=0)
    )
    return centred * (scale / np.where(extent > 0, extent, 1.0))


def resample(path: np.ndarray, size: int) -> np.ndarray:
    """Resample to ``size`` points evenly spaced by index, endpoints included; slow parts stay dense."""
    return np.interp(np.linspace(0, len(path) - 1, size), np.arange(len(path)), path)


def resample_by_length(path: np.ndarray, size: int) -> np.ndarray:
    """Resample to ``size`` points evenly spaced by arc length, endpoints included; discards speed."""
    arc_length = np.concatenate(([0.0], np.abs(np.diff(path)).cumsum()))
    return np.interp(np.linspace(0, arc_length[-1], size), arc_length, path)
