"""Heatmaps as sparse tables of grid cells. Off-screen points are always included."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lit,
)

from pointrail.defaults import CELL_SIZE, SCREEN_HEIGHT, SCREEN_WIDTH
from pointrail.functions.geometry import cell_index, cell_columns, clamp, difference
from pointrail.functions.times import date_from_ms, floor_divide
from pointrail.operators.statistics import bounding_box
from pointrail.plans.joins import join_dimension
from pointrail.plans.ranking import top_k
from pointrail.plans.workspace import materialize

CELL_KEYS = ("bin_x", "bin_y")
PYRAMID_CELL_SIZES = (15, 30, 60, 120, 240, 480)
PYRAMID_SCHEMA = (
    "cell_size int, bin_x bigint, bin_y bigint, n_points bigint, n_sources bigint, "
    "heatmap_date date"
)


def cell_counts(
    points: DataFrame, keys: Sequence[str] = (), cell_size: int = CELL_SIZE
) -> DataFrame:
    """Count the points in each non-empty cell, grouped by ``keys``."""
    return points.groupBy(*keys, *cell_columns(cell_size)).agg(
        count("*").alias("n_points")
    )


def pooled_heatmap(points: DataFrame, cell_size: int = CELL_SIZE) -> DataFrame:
    """Compute each cell's point count, distinct sources and share of points across all sources."""
    return _aggregate_across_sources(cell_counts(points, ["source_id"], cell_size))


def top_k_cells(cells: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Return each group's top ``k`` cells by point count, ranked in ``zone_rank``."""
    return top_k(cells, keys, [desc("n_points"), *CELL_KEYS], k, "zone_rank")


def top_zones(points: DataFrame, k: int = 5, cell_size: int = CELL_SIZE) -> DataFrame:
    """Return each source's top ``k`` cells by point count, with their share of its points."""
    cells = cell_counts(points, ["source_id"], cell_size)
    totals = cells.groupBy("source_id").sum("n_points").toDF("owner", "total")
    # Use a null-safe join: plain equality adds a null filter to one side, preventing shuffle reuse.
    return (
        top_k_cells(cells, ["source_id"], k)
        .join(totals, col("source_id").eqNullSafe(col("owner")))
        .withColumn("share", col("n_points") / col("total"))
        .select("source_id", "zone_rank", *CELL_KEYS, "n_points", "share")
    )


def screen_relative_heatmap(
    points: DataFrame, devices: DataFrame, n_columns: int = 16, n_rows: int = 9
) -> DataFrame:
    """Build one heatmap normalised by screen size, with overflow bins for off-screen points.

    Sources without a valid screen size use the default size.
    """
    screens = devices.filter(
        (col("screen_width") > 0) & (col("screen_height") > 0)
    ).select("source_id", "screen_width", "screen_height")

    def to_relative_bin(
        axis: str, size_col: str, default_size: int, n_bins: int
    ) -> Column:
        index = floor_divide(
            col(axis).cast("long") * n_bins, coalesce(size_col, lit(default_size))
        )
        return clamp(index, -1, n_bins).alias(f"bin_{axis}")

    per_source = join_dimension(points, screens, ["source_id"]).groupBy(
        "source_id",
        to_relative_bin("x", "screen_width", SCREEN_WIDTH, n_columns),
        to_relative_bin("y", "screen_height", SCREEN_HEIGHT, n_rows),
    )
    return _aggregate_across_sources(per_source.agg(count("*").alias("n_points")))


def fitted_heatmaps(points: DataFrame, n_bins: int = 20) -> DataFrame:
    """Build an ``n_bins`` by ``n_bins`` heatmap over each source's bounding box."""
    bounding_boxes = points.groupBy("source_id").agg(*bounding_box())
    grids = bounding_boxes.select(
        "source_id",
        col("min_x").alias("origin_x"),
        col("min_y").alias("origin_y"),
        floor_divide(difference("max_x", "min_x") + n_bins, n_bins).alias("bin_width"),
        floor_divide(difference("max_y", "min_y") + n_bins, n_bins).alias("bin_height"),
    )
    return (
        join_dimension(points, materialize(grids), ["source_id"])
        .groupBy(
            "source_id",
            floor_divide(difference("x", "origin_x"), col("bin_width")).alias("bin_x"),
            floor_divide(difference("y", "origin_y"), col("bin_height")).alias("bin_y"),
            *grids.columns[1:],
        )
        .agg(count("*").alias("n_points"))
    )


def daily_pyramid(
    points: DataFrame, cell_sizes: Sequence[int] = PYRAMID_CELL_SIZES
) -> DataFrame:
    """Build heatmaps per UTC day at several zoom levels, rolled up from the finest grid."""
    base_cell_size = math.gcd(*cell_sizes)
    dated_points = points.withColumn("heatmap_date", date_from_ms(col("ts_ms")))
    scale = col("cell_size") / base_cell_size
    return (
        cell_counts(dated_points, ["heatmap_date", "source_id"], base_cell_size)
        .withColumn("cell_size", explode(lit(list(cell_sizes))))
        .groupBy(
            "heatmap_date",
            "cell_size",
            *(cell_index(name, scale).alias(name) for name in CELL_KEYS),
        )
        .agg(
            F.sum("n_points").alias("n_points"),
            count_distinct("source_id").alias("n_sources"),
        )
    )


def _aggregate_across_sources(source_counts: DataFrame) -> DataFrame:
    # The total reuses the cell counts' shuffle, so the points are scanned only once.
    total = source_counts.agg(F.sum("n_points")).scalar()
    return (
        source_counts.groupBy(*CELL_KEYS)
        .agg(F.sum("n_points").alias("n_points"), count("*").alias("n_sources"))
        .withColumn("share", col("n_points") / total)
    )
