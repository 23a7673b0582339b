"""Positions and gestures in each device's local time zone."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    lit,
    unix_millis,
)

from pointrail.defaults import SESSION_GAP_MS
from pointrail.functions import times
from pointrail.operators.points import (
    SOURCE_KEYS,
    TIME_ORDER,
    sum_where,
    with_steps,
    is_within_gap,
)
from pointrail.plans.joins import join_dimension, union_all
from pointrail.plans.slicing import Slicing


def with_time_zone(df: DataFrame, devices: DataFrame) -> DataFrame:
    """Add each source's ``time_zone``, defaulting to UTC if ``devices`` has no valid IANA zone."""
    valid_zones = devices.filter(times.is_iana_zone(col("time_zone"))).select(
        "source_id", "time_zone"
    )
    return join_dimension(df, valid_zones, ["source_id"]).fillna({"time_zone": "UTC"})


def with_event_time(
    positions: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Add ``ts_ms`` and ``was_defaulted``, using ``run_time`` (default: now) if ``ts`` is null."""
    default_ts = current_timestamp() if run_time is None else lit(run_time)
    return positions.withColumns(
        {
            "ts_ms": unix_millis(coalesce("ts", default_ts)),
            "was_defaulted": col("ts").isNull(),
        }
    )


def local_times(
    positions: DataFrame, devices: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Return each archived row's timestamp as epoch milliseconds and as device-local time."""
    wall_clock = times.wall_clock_ms(col("ts_ms"), col("time_zone"))
    return (
        with_time_zone(with_event_time(positions, run_time), devices)
        .withColumn("wall_clock_ms", wall_clock)
        .withColumn("local_time", times.format_timestamp_ms(col("wall_clock_ms")))
        .select("id", "source_id", "ts_ms", "time_zone", "local_time", "was_defaulted")
    )


def daily_report(
    points: DataFrame,
    events: DataFrame,
    devices: DataFrame,
    gap_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Aggregate points, distance, recorded time and gestures by source and local date."""

    def with_local_date(df: DataFrame) -> DataFrame:
        wall_clock = times.wall_clock_ms(unix_millis("ts"), col("time_zone"))
        return with_time_zone(df, devices).withColumn(
            "local_date", times.date_from_ms(wall_clock)
        )

    slicing = Slicing.plan(points, SOURCE_KEYS, TIME_ORDER, before=1)
    steps = with_steps(
        with_local_date(points), slicing, prev_date=slicing.lag("local_date")
    )
    gestures = with_local_date(events.filter(col("ts").isNotNull())).select(
        "source_id", "local_date", lit(True).alias("is_gesture")
    )
    is_recorded = is_within_gap(gap_ms) & (col("prev_date") == col("local_date"))
    return (
        union_all([steps, gestures])
        .groupBy("source_id", "local_date")
        .agg(
            count("ts_ms").alias("n_points"),
            sum_where(is_recorded, "step").alias("distance"),
            sum_where(is_recorded, "dt_ms").alias("recorded_ms"),
            count("is_gesture").alias("n_gestures"),
        )
    )
