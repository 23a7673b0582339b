"""Temporal joins that locate gestures without generating every gesture-position pair."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from pointrail.defaults import WINDOW_MS
from pointrail.functions.times import floor_to
from pointrail.operators.points import SOURCE_KEYS
from pointrail.operators.statistics import bounding_box, merged_box
from pointrail.plans.joins import union_all
from pointrail.plans.slicing import Slicing

_AGGREGATIONS = {
    "n_points": F.sum,
    "min_x": F.min,
    "min_y": F.min,
    "max_x": F.max,
    "max_y": F.max,
}


def join_latest_positions(
    events: DataFrame, points: DataFrame, max_age_ms: int = WINDOW_MS
) -> DataFrame:
    """As-of join each gesture event to its source's latest point within ``max_age_ms``, if any.

    Events and points are unioned into one timeline per source, and the latest point is
    forward-filled. Among points with the same timestamp, the last to arrive is used.
    """
    ts_us = unix_micros("ts").alias("ts_us")
    point = struct("ts_us", "id", "x", "y")
    timeline = union_all(
        [
            points.select("source_id", ts_us, lit(0).alias("is_event"), "id", "x", "y"),
            events.select(
                "source_id", ts_us, lit(1).alias("is_event"), "id", "gesture_type"
            ),
        ]
    )
    slicing = Slicing.plan(timeline, SOURCE_KEYS, ["ts_us", "is_event", "id"])
    is_recent = col("ts_us") - col("latest.ts_us") <= max_age_ms * 1_000
    return (
        slicing.running_max(timeline, "latest", when(col("is_event") == 0, point))
        .filter(col("is_event") == 1)
        .withColumn("latest", when(is_recent, col("latest")))
        .select(
            col("id").alias("event_id"),
            "source_id",
            timestamp_micros("ts_us").alias("ts"),
            "gesture_type",
            col("latest.id").alias("position_id"),
            "latest.x",
            "latest.y",
        )
    )


def instants(points: DataFrame) -> DataFrame:
    """Compute the point count and bounding box per source and millisecond."""
    return points.groupBy("source_id", "ts_ms").agg(
        count("*").alias("n_points"), *bounding_box()
    )


def merge_instants(instant_stats: DataFrame) -> DataFrame:
    """Merge partial aggregates from :func:`instants` into one row per source and millisecond."""
    n_points = F.sum("n_points").alias("n_points")
    return instant_stats.groupBy("source_id", "ts_ms").agg(n_points, *merged_box())


def with_drawing_areas(
    gestures: DataFrame, instant_stats: DataFrame, span_ms: int = WINDOW_MS
) -> DataFrame:
    """Add the count and bounding box of the source's points in the ``span_ms`` up to ``ts_ms``.

    ``instant_stats`` is the output of :func:`instants`. Time is partitioned into blocks of
    ``span_ms``, so each span is a suffix of one block plus a prefix of the next (van Herk, 1992).
    Prefix and suffix aggregates then cover all spans in linear time. In addition to its
    ``instant_stats`` rows, a block has at most two span boundary rows per millisecond.
    """
    ts_ms, end_ms = col("ts_ms"), col("end_ms")
    spans = gestures.select("source_id", ts_ms.alias("end_ms")).distinct()
    boundaries = spans.withColumn("ts_ms", explode(array(end_ms - span_ms, end_ms)))

    # instant_stats rows have a null end_ms, so they precede boundaries in the same millisecond.
    block_window = Window.partitionBy("source_id", "block_ms")
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix = running_window.orderBy(ts_ms, end_ms)
    suffix = running_window.orderBy(ts_ms.desc(), end_ms.desc())
    partial_aggs = {
        name: when(ts_ms == end_ms, agg_fn(name).over(prefix)).otherwise(
            agg_fn(name).over(suffix)
        )
        for name, agg_fn in _AGGREGATIONS.items()
    }
    areas = (
        union_all([instant_stats, boundaries])
        .withColumn("block_ms", floor_to(ts_ms, span_ms))
        .withColumns(partial_aggs)
        .filter(end_ms.isNotNull())
        .groupBy("source_id", end_ms.alias("ts_ms"))
        .agg(zeroifnull(F.sum("n_points")).alias("n_points"), *merged_box())
    )
    return gestures.join(areas, ["source_id", "ts_ms"], "left")
