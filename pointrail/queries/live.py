"""Streaming queries that each process the messages currently available in the position topic.

When rerun with the same ``output``, a query resumes and processes only new messages. If set,
``batch_files`` limits the number of topic files per micro-batch, and files are read oldest first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointrail.plans.workspace import new_checkpoint_path
from pointrail.queries.loading import (
    load_archived_points,
    gesture_topic,
    position_topic,
)
from pointrail.sources.inputs import read_table
from pointrail.streaming import dashboard, gestures, statistics, tracking


def stream_window_stats(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Compute 5-second window statistics per source, upserting windows as they change."""
    return _run_stream_job(
        statistics.WindowStatistics, spark, data_dir, output, batch_files
    ).result()


def stats_update_sink(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Upsert 5-second window statistics, treating all sources as a single pointer."""
    job = _run_stream_job(
        statistics.WindowStatistics,
        spark,
        data_dir,
        output,
        batch_files,
        per_source=False,
    )
    return job.result()


def stream_late_data(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Count accepted, accepted-late and dropped points per window, by per-source event time."""
    return _run_stream_job(
        statistics.PerSourceLateness, spark, data_dir, output, batch_files
    ).result()


def stream_stats_changelog(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Return a changelog with every revision of each statistics window."""
    return _run_stream_job(
        statistics.StatisticsChangelog, spark, data_dir, output, batch_files
    ).result()


def stream_delivery_lag(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Compute the delivery lag of positions per source and hour."""
    return _run_stream_job(
        statistics.DeliveryLag, spark, data_dir, output, batch_files
    ).result()


def stream_gesture_detect(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Recognise the built-in shapes after every point, and publish an event for each match."""
    events = _run_stream_job(
        gestures.GestureDetector, spark, data_dir, output, batch_files
    ).result()
    return events.select("source_id", "point_no", "type", "gesture", "ts_ms")


def stream_gesture_once(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Recognise the calibrated shapes, and publish one event per stroke."""
    events = _run_stream_job(
        gestures.SingleShotDetector, spark, data_dir, output, batch_files
    ).result()
    return events.select("source_id", "point_no", "ts_ms", "gesture", "distance")


def stream_gesture_position_join(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Enrich each gesture message with the screen area in which the gesture was drawn."""
    job = gestures.GestureAreas(
        spark, output or new_checkpoint_path(spark, "GestureAreas")
    )
    topics = (
        open_topic(spark, data_dir, batch_files)
        for open_topic in (gesture_topic, position_topic)
    )
    return job.drain(job.both_topics(*(topic.stream() for topic in topics))).result()


def stream_dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Write the dashboard's panels for every 100 ms refresh, and return the summaries."""
    return _run_stream_job(
        dashboard.DashboardFeed, spark, data_dir, output, batch_files
    ).result()


def stream_refresh_snapshot(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Return the latest dashboard panels for each source after consuming the topic."""
    return _run_stream_job(
        dashboard.DashboardFeed, spark, data_dir, output, batch_files
    ).current_panels()


def stream_heatmap_panel(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Return the heatmap panel cells from each source's latest refresh."""
    return _run_stream_job(
        dashboard.DashboardFeed, spark, data_dir, output, batch_files
    ).current_heatmaps()


def stream_heatmap(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Build the all-time heatmap from archived and streaming positions."""
    job = dashboard.LiveHeatmap(
        spark, output or new_checkpoint_path(spark, "LiveHeatmap")
    )
    job.load_archive(load_archived_points(spark, data_dir))
    return job.drain(position_topic(spark, data_dir, batch_files).stream()).result()


def stream_hot_zones(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Find the three most active cells in a one-minute window that slides every ten seconds."""
    return _run_stream_job(
        dashboard.HotZones, spark, data_dir, output, batch_files
    ).result()


def stream_dedup_positions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Deduplicate samples from the at-least-once position topic."""
    return _run_stream_job(
        tracking.Deduplicator, spark, data_dir, output, batch_files
    ).result()


def stream_distance_travelled(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Track each source's current position and cumulative distance."""
    return _run_stream_job(
        tracking.Odometer, spark, data_dir, output, batch_files
    ).result()


def stream_sessions(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Track activity sessions, merging them when late points close a gap."""
    return _run_stream_job(
        tracking.SessionTracker, spark, data_dir, output, batch_files
    ).result()


def stream_zone_events(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Emit an event each time a pointer enters or exits a named screen zone."""
    zones = read_table(spark, data_dir, "screen_zones")
    return _run_stream_job(
        tracking.ZoneWatcher, spark, data_dir, output, batch_files, zones=zones
    ).result()


def _run_stream_job(
    job_type: type,
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    batch_files: int | None,
    **options,
):
    job = job_type(
        spark, output or new_checkpoint_path(spark, job_type.__name__), **options
    )
    return job.drain(position_topic(spark, data_dir, batch_files).stream())
