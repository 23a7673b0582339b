"""Pointer activity queries over the archive: window statistics, heatmaps, zones and flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct

from pointrail.operators import flows, heatmaps, neighbours, regions, statistics, zones
from pointrail.plans.workspace import new_checkpoint_path
from pointrail.queries.loading import load_archived_points
from pointrail.sources.days import DayPartitionedTable
from pointrail.sources.inputs import read_table


def window_position_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean position, bounding box and counts per 5-second window across all sources."""
    positions = read_table(spark, data_dir, "pointer_positions").filter(
        col("ts").isNotNull()
    )
    n_sources = count_distinct("source_id").alias("n_sources")
    return statistics.window_stats(positions, extra=[n_sources])


def window_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each source's position statistics by minute, hour and day for long time ranges."""
    return statistics.rollup_stats(read_table(spark, data_dir, "pointer_positions"))


def pixel_coverage_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pixel and source counts per day and week."""
    return statistics.pixel_coverage(load_archived_points(spark, data_dir))


def hot_pixels_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 pixels by approximate point count."""
    ranked = statistics.hot_pixels(load_archived_points(spark, data_dir))
    return ranked.withColumnRenamed("n_points", "approx_count")


def activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the point count, source count and share of all points per 120-pixel cell."""
    return heatmaps.pooled_heatmap(load_archived_points(spark, data_dir))


def top_activity_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most active cells for each source."""
    return heatmaps.top_zones(load_archived_points(spark, data_dir))


def screen_relative_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one 16x9 heatmap across all devices, normalising positions by screen resolution."""
    devices = read_table(spark, data_dir, "devices")
    return heatmaps.screen_relative_heatmap(
        load_archived_points(spark, data_dir), devices
    )


def heatmap_auto_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 20x20 heatmap per source, with bins fitted to the extent of its points."""
    return heatmaps.fitted_heatmaps(load_archived_points(spark, data_dir))


def heatmap_pyramid(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily heatmaps at six zoom levels, overwriting matching date partitions."""
    path = output or new_checkpoint_path(spark, "heatmap-pyramid")
    table = DayPartitionedTable(
        spark, path, heatmaps.PYRAMID_SCHEMA, ["cell_size", *heatmaps.CELL_KEYS]
    )
    table.replace_days(heatmaps.daily_pyramid(load_archived_points(spark, data_dir)))
    return table.read().select(table.column, *table.schema.names[:-1])


def similar_heatmaps_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each source's three approximate nearest neighbours by heatmap similarity."""
    return neighbours.similar_sources(load_archived_points(spark, data_dir))


def activity_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of 20-pixel cells with twice the average activity."""
    return regions.activity_regions(load_archived_points(spark, data_dir))


def cell_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between cells."""
    return flows.cell_transitions(load_archived_points(spark, data_dir))


def cell_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells by centrality in the transition graph, regardless of dwell time."""
    return flows.flow_rank(cell_transitions(spark, data_dir))


def zone_dwell_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report visit counts and dwell time for each named screen zone."""
    screen_zones = read_table(spark, data_dir, "screen_zones")
    return zones.dwell_report(load_archived_points(spark, data_dir), screen_zones)
