"""Cluster pointer positions into zones with k-means, initialised from a regular grid."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, struct

from pointrail.defaults import SCREEN_HEIGHT, SCREEN_WIDTH
from pointrail.functions.geometry import clamp
from pointrail.plans.literals import create_local_df
from pointrail.plans.workspace import materialize

_CENTRES_SCHEMA = (
    "zone_no int, center_x double, center_y double, n_points bigint, rms_radius double"
)


def fit_zone_centres(
    points: DataFrame,
    n_cols: int = 4,
    n_rows: int = 2,
    max_iterations: int = 20,
    width: int = SCREEN_WIDTH,
    height: int = SCREEN_HEIGHT,
) -> DataFrame:
    """Run Lloyd's algorithm and return each cluster's centre, point count and RMS radius.

    Centres start at the cell midpoints of an ``n_cols`` by ``n_rows`` grid, and off-screen points
    are clamped to the screen. The input is scanned once and aggregated into per-pixel counts, one
    row per scanline, so the cost of an iteration is independent of the number of points.
    """
    clamped_coords = clamp(col("x"), 0, width - 1), clamp(col("y"), 0, height - 1)
    pixels = points.groupBy(*clamped_coords).count().toDF("x", "y", "n")
    scanlines = materialize(
        pixels.groupBy("y").agg(collect_list(struct("*")).alias("pixels"))
    )
    row, column = np.divmod(np.arange(n_cols * n_rows), n_cols)
    centres = np.array([(column + 0.5) * width / n_cols, (row + 0.5) * height / n_rows])
    for _ in range(max_iterations):
        n, *sums, sum_squares = _cluster_moments(scanlines, centres)
        prev_centres, centres = centres, np.where(
            n > 0, sums / np.maximum(n, 1), centres
        )
        if np.array_equal(prev_centres, centres):
            break

    variance = np.maximum(sum_squares / np.maximum(n, 1) - (centres**2).sum(axis=0), 0)
    result = [
        (zone, x, y, int(n[zone]), math.sqrt(variance[zone]) if n[zone] else None)
        for zone, (x, y) in enumerate(centres.T)
    ]
    return create_local_df(points.sparkSession, result, _CENTRES_SCHEMA)


def _cluster_moments(scanlines: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Return the count and the sums of x, y and x^2 + y^2 for the points nearest each centre."""

    def compute_partial_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pixels = batch["pixels"].flatten()
            x, y, n = (pixels.field(name).to_numpy().astype(float) for name in "xyn")
            squared_distances = (x[:, None] - centres[0]) ** 2 + (
                y[:, None] - centres[1]
            ) ** 2
            nearest, terms = squared_distances.argmin(axis=1), (1, x, y, x * x + y * y)
            moments = [
                np.bincount(nearest, n * term, centres.shape[1]) for term in terms
            ]
            yield pa.record_batch({"moments": [np.ravel(moments)]})

    partials = scanlines.mapInArrow(
        compute_partial_moments, "moments array<double>"
    ).collect()
    return np.reshape(partials, (-1, 4, centres.shape[1])).sum(axis=0)
