"""Correct capture errors (spikes, jitter) and compute sampling quality metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_millis,
    unix_millis,
    when,
    zeroifnull,
)

from pointrail.defaults import SAMPLE_PERIOD_MS, SESSION_GAP_MS, STEP_GAP_MS
from pointrail.functions.times import floor_to
from pointrail.operators.points import (
    ARRIVAL_ORDER,
    SOURCE_KEYS,
    TIME_ORDER,
    filter_complete_points,
    is_complete,
    deduplicate_by_timestamp,
    compute_steps,
    with_steps,
    is_within_gap,
)
from pointrail.plans.slicing import Slicing


def despike(points: DataFrame, max_step_ms: int = STEP_GAP_MS) -> DataFrame:
    """Apply a three-point median filter to each coordinate, in time order.

    This removes single-sample spikes and preserves steady movement. A point is left unchanged
    unless it has a neighbour within ``max_step_ms`` on both sides.
    """
    slicing = Slicing.plan(points, SOURCE_KEYS, TIME_ORDER, before=1, after=1)
    ts_ms = col("ts_ms")
    has_close_neighbours = (ts_ms - slicing.lag("ts_ms") <= max_step_ms) & (
        slicing.lag("ts_ms", -1) - ts_ms <= max_step_ms
    )

    def apply_median_filter(axis: str) -> Column:
        neighbours = slicing.lag(axis), slicing.lag(axis, -1)
        median = greatest(least(*neighbours), least(greatest(*neighbours), col(axis)))
        return when(has_close_neighbours, median).otherwise(col(axis))

    return slicing.with_neighbours(
        points, new_x=apply_median_filter("x"), new_y=apply_median_filter("y")
    ).select(
        "id",
        "source_id",
        timestamp_millis("ts_ms").alias("ts"),
        col("new_x").alias("x"),
        col("new_y").alias("y"),
        ((col("new_x") != col("x")) | (col("new_y") != col("y"))).alias("is_changed"),
    )


def resample(
    points: DataFrame, period_ms: int = SAMPLE_PERIOD_MS, max_step_ms: int = STEP_GAP_MS
) -> DataFrame:
    """Resample positions at exact multiples of ``period_ms`` using linear interpolation.

    Gaps longer than ``max_step_ms`` are not filled, and nothing is extrapolated.
    """
    slicing = Slicing.plan(points, SOURCE_KEYS, ["ts_ms"], before=1)
    ts_ms, tick = col("ts_ms"), col("tick_ms")
    # Each point generates the ticks after the previous point, up to and including its timestamp.
    start_ms = ts_ms - when(is_within_gap(max_step_ms), col("dt_ms")).otherwise(1)
    first_tick = floor_to(start_ms, period_ms) + period_ms
    ticks = when(
        first_tick <= ts_ms, sequence(first_tick, ts_ms, lit(period_ms).cast("long"))
    )

    def interpolate(axis: str) -> Column:
        interpolated = col(f"prev_{axis}") + col(f"d{axis}") * (tick - start_ms) / col(
            "dt_ms"
        )
        return when(tick == ts_ms, col(axis)).otherwise(interpolated).alias(axis)

    return (
        with_steps(deduplicate_by_timestamp(points), slicing)
        .withColumn("tick_ms", explode(ticks))
        .select(
            "source_id",
            timestamp_millis(tick).alias("tick"),
            interpolate("x"),
            interpolate("y"),
            (tick != ts_ms).alias("is_interpolated"),
        )
    )


def sampling_health(
    positions: DataFrame,
    stall_ms: int = 2 * SAMPLE_PERIOD_MS,
    gap_ms: int = SESSION_GAP_MS,
) -> DataFrame:
    """Report incomplete, resent and out-of-order rows, median gap and stalls for each source."""
    timestamps = positions.select(
        "id", "source_id", when(is_complete(), unix_millis("ts")).alias("ts_ms")
    )
    arrival_stats = (
        Slicing.plan(timestamps, SOURCE_KEYS, ARRIVAL_ORDER)
        .running_max(timestamps, "latest_ms", col("ts_ms"))
        .groupBy("source_id")
        .agg(
            count("*").alias("n_rows"),
            count_if(col("ts_ms").isNull()).alias("n_incomplete"),
            count_if(col("ts_ms") < col("latest_ms")).alias("n_out_of_order"),
        )
    )
    # The exact median uses bounded memory: one counter per distinct gap, and gaps are capped.
    gap = when(col("dt_ms").between(1, gap_ms), col("dt_ms"))
    gap_stats = (
        compute_steps(filter_complete_points(positions), ["ts_ms", "x", "y", "id"])
        .groupBy("source_id")
        .agg(
            count_if((col("dt_ms") == 0) & (col("step") == 0)).alias("n_resent"),
            F.median(gap).alias("median_gap_ms"),
            count_if(gap > stall_ms).alias("n_stalls"),
        )
    )
    return arrival_stats.join(gap_stats, "source_id", "left").select(
        "source_id",
        "n_rows",
        "n_incomplete",
        zeroifnull("n_resent").alias("n_resent"),
        "n_out_of_order",
        "median_gap_ms",
        zeroifnull("n_stalls").alias("n_stalls"),
    )
