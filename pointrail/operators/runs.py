"""Sessionization of points and events: sessions, idle periods, movements and gesture episodes.

Each operator uses the gaps-and-islands pattern: flag the rows that start a run, number the runs
with a running sum of the flags, and aggregate. A run may span its source's entire history, so
it is reduced by partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnan,
    least,
    lit,
    max_by,
    min_by,
    timestamp_millis,
    unix_micros,
    when,
)

from pointrail.defaults import SESSION_GAP_MS, STEP_GAP_MS
from pointrail.functions.geometry import length
from pointrail.functions.times import floor_divide
from pointrail.operators.points import (
    SOURCE_KEYS,
    TIME_ORDER,
    deduplicate_by_timestamp,
    sum_where,
    with_steps,
    is_within_gap,
)
from pointrail.operators.statistics import bounding_box, merged_box
from pointrail.plans.slicing import Slicing


def with_sessions(
    points: DataFrame, gap_ms: int = SESSION_GAP_MS, slicing: Slicing | None = None
) -> DataFrame:
    """Add time-ordered step columns, a ``starts_session`` flag and a 1-based ``session_no``."""
    slicing = slicing or Slicing.plan(points, SOURCE_KEYS, TIME_ORDER, before=1)
    flagged = with_steps(points, slicing).withColumn(
        "starts_session", ~is_within_gap(gap_ms)
    )
    return _number_runs(flagged, slicing, col("starts_session"), "session_no")


def sessions(points: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Return one row per session with its time range, distance and time in motion."""
    continues_session = ~col("starts_session")
    return (
        with_sessions(points, gap_ms)
        .groupBy("source_id", "session_no")
        .agg(
            timestamp_millis(F.min("ts_ms")).alias("start_ts"),
            timestamp_millis(F.max("ts_ms")).alias("end_ts"),
            count("*").alias("n_points"),
            sum_where(continues_session, "step").alias("distance"),
            sum_where(continues_session & (col("step") > 0), "dt_ms").alias(
                "moving_ms"
            ),
        )
    )


def time_spans(points: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Pre-aggregate points, without sorting, into time spans that each fall within one session."""
    buckets = points.groupBy(
        "source_id", floor_divide(col("ts_ms"), gap_ms).alias("period")
    )
    return buckets.agg(
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        count("*").alias("n_points"),
        *bounding_box(),
    ).drop("period")


def merge_spans(spans: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Merge :func:`time_spans` that overlap or are at most ``gap_ms`` apart into sessions."""

    def aggregate_spans(df: DataFrame, start_col: str) -> DataFrame:
        return df.groupBy("source_id", col(start_col).alias("start_ms")).agg(
            F.max("end_ms").alias("end_ms"),
            F.sum("n_points").alias("n_points"),
            *merged_box(),
        )

    slicing = Slicing.plan(spans, SOURCE_KEYS, ["start_ms"], before=1)
    with_max_end = slicing.running_max(
        aggregate_spans(spans, "start_ms"), "reached_ms", col("end_ms")
    )
    with_gaps = slicing.with_neighbours(
        with_max_end, dt_ms=col("start_ms") - slicing.lag("reached_ms")
    )
    session_start = when(~is_within_gap(gap_ms), col("start_ms"))
    return aggregate_spans(
        slicing.running_max(with_gaps, "session_ms", session_start), "session_ms"
    )


def idle_periods(
    points: DataFrame, min_duration_ms: int = 2_000, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return periods in which a pointer stayed on one pixel for at least ``min_duration_ms``."""
    slicing = Slicing.plan(points, SOURCE_KEYS, TIME_ORDER, before=1)
    is_run_start = ~(is_within_gap(gap_ms) & (col("step") == 0))
    return (
        _number_runs(with_steps(points, slicing), slicing, is_run_start, "rest_no")
        .groupBy("source_id", "rest_no", "x", "y")
        .agg(
            F.min(when(is_run_start, col("id"))).alias("first_id"),
            timestamp_millis(F.min("ts_ms")).alias("start_ts"),
            (F.max("ts_ms") - F.min("ts_ms")).alias("duration_ms"),
            count("*").alias("n_points"),
        )
        .filter(col("duration_ms") >= min_duration_ms)
        .select(
            "first_id", "source_id", "start_ts", "duration_ms", "x", "y", "n_points"
        )
    )


def movement_segments(points: DataFrame, max_step_ms: int = STEP_GAP_MS) -> DataFrame:
    """Return one row per run of consecutive moving steps, with its length and straightness."""
    slicing = Slicing.plan(points, SOURCE_KEYS, ["ts_ms"], before=1)
    steps = with_steps(
        deduplicate_by_timestamp(points), slicing, prev_id=slicing.lag("id")
    )
    is_moving = is_within_gap(max_step_ms) & (col("step") > 0)
    return (
        _number_runs(steps, slicing, ~is_moving, "segment_no")
        .filter(is_moving)
        .groupBy("source_id", "segment_no")
        .agg(
            min_by("prev_id", "ts_ms").alias("first_id"),
            max_by("id", "ts_ms").alias("last_id"),
            count("*").alias("n_steps"),
            F.sum("dt_ms").alias("duration_ms"),
            F.sum("step").alias("distance"),
            length(F.sum("dx"), F.sum("dy")).alias("displacement"),
        )
        .select(
            "first_id",
            "source_id",
            "last_id",
            "n_steps",
            "duration_ms",
            "distance",
            "displacement",
        )
        .withColumn(
            "straightness", least(col("displacement") / col("distance"), lit(1.0))
        )
    )


def gesture_episodes(events: DataFrame, gap_ms: int = 1_000) -> DataFrame:
    """Return one row per burst of same-gesture events, since one stroke emits a whole burst."""
    keys = ["source_id", "gesture_type"]
    valid_events = events.dropna(subset=["ts", "gesture_type"]).withColumn(
        "ts_us", unix_micros("ts")
    )
    slicing = Slicing.plan(valid_events, keys, ["ts_us", "id"], before=1)
    with_gaps = slicing.with_neighbours(
        valid_events, dt_ms=(col("ts_us") - slicing.lag("ts_us")) / 1_000
    )
    return (
        _number_runs(with_gaps, slicing, ~is_within_gap(gap_ms), "episode_no")
        .groupBy(*keys, "episode_no")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count("*").alias("n_events"),
            F.max(when(~isnan("confidence"), col("confidence"))).alias(
                "max_confidence"
            ),
        )
        .drop("episode_no")
    )


def _number_runs(
    df: DataFrame, slicing: Slicing, is_run_start: Column, name: str
) -> DataFrame:
    return slicing.running_sum(df, name, is_run_start.cast("long"))
