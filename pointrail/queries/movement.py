"""Pointer movement queries: distances, sessions, idle periods, path cleaning and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import degrees

from pointrail.operators import (
    cleaning,
    dashboard,
    local_time,
    motion,
    points,
    runs,
    simplify,
    statistics,
    windows,
)
from pointrail.queries.loading import load_archived_points
from pointrail.sources.inputs import read_table


def step_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's distance from the previous point in arrival order."""
    steps = points.compute_steps(
        load_archived_points(spark, data_dir), points.ARRIVAL_ORDER
    )
    return steps.select("id", "source_id", "step")


def step_kinematics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each point's step length, step duration, speed and unsigned turning angle."""
    return motion.kinematics(load_archived_points(spark, data_dir)).select(
        "id",
        "source_id",
        "step",
        "dt_ms",
        "speed",
        degrees(F.abs("turn")).alias("turn_deg"),
    )


def path_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total distance travelled per source over its full history."""
    return motion.path_length(load_archived_points(spark, data_dir))


def speed_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th speed percentiles per source."""
    return statistics.speed_quantiles(load_archived_points(spark, data_dir))


def activity_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split activity into sessions at gaps over 30 seconds, with distance and time in motion."""
    return runs.sessions(load_archived_points(spark, data_dir))


def idle_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and duration of each idle period of at least two seconds."""
    return runs.idle_periods(load_archived_points(spark, data_dir))


def movement_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movement segments between pauses, with their length and straightness."""
    return runs.movement_segments(load_archived_points(spark, data_dir))


def repeated_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 50-point movements that repeat pixel for pixel, which suggests scripted input."""
    return windows.repeated_movements(load_archived_points(spark, data_dir))


def despike_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived points with single-sample spikes removed."""
    return cleaning.despike(load_archived_points(spark, data_dir))


def resample_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the archived paths to the nominal 100 ms sampling interval."""
    return cleaning.resample(load_archived_points(spark, data_dir))


def sampling_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sampling regularity and invalid row counts per source."""
    return cleaning.sampling_health(read_table(spark, data_dir, "pointer_positions"))


def polyline_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each session's path with a two-pixel tolerance."""
    return simplify.simplify_sessions(load_archived_points(spark, data_dir))


def daily_source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate points, distance and gestures per device and day, in the device's time zone."""
    events, devices = (
        read_table(spark, data_dir, name) for name in ("gesture_events", "devices")
    )
    return local_time.daily_report(
        load_archived_points(spark, data_dir), events, devices
    )


def refresh_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard's summary panel metrics per source and minute."""
    return dashboard.bucket_summaries(load_archived_points(spark, data_dir)).drop(
        "sum_x", "sum_y"
    )


def summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the four text lines of the dashboard's summary panel per source and minute."""
    summaries = dashboard.bucket_summaries(load_archived_points(spark, data_dir))
    return summaries.select("source_id", "bucket_start", *dashboard.summary_lines())


def trajectory_polyline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a polyline per source and minute for rendering or replay."""
    return dashboard.polylines(load_archived_points(spark, data_dir))


def latest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 1,000 points per source, matching the dashboard's buffer size."""
    latest = dashboard.latest_points(load_archived_points(spark, data_dir))
    return latest.select("id", "source_id", "recency", "ts", "x", "y")


def display_point_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an unbiased, deterministic sample of 1,000 points from each source's full history."""
    sample = dashboard.sample_points(load_archived_points(spark, data_dir))
    return sample.select("id", "source_id", "ts", "x", "y", "weight")
