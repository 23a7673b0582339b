"""Windowed position statistics, and sketch-based estimates of pointer coverage and speed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    create_map,
    date_sub,
    desc,
    explode,
    inline,
    lit,
    percentile_approx,
    pmod,
    row_number,
    shiftleft,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    timestamp_millis,
    try_divide,
    unix_millis,
    weekday,
    window,
)

from pointrail.defaults import STEP_GAP_MS, WINDOW_MS
from pointrail.functions import times
from pointrail.operators.points import TIME_ORDER, compute_steps

GRAINS = {"minute": times.MINUTE_MS, "hour": times.HOUR_MS, "day": times.DAY_MS}


def bounding_box() -> list[Column]:
    """Return aggregate expressions for ``min_x``, ``min_y``, ``max_x`` and ``max_y``."""
    return [F.min(a).alias(f"min_{a}") for a in "xy"] + [
        F.max(a).alias(f"max_{a}") for a in "xy"
    ]


def merged_box() -> list[Column]:
    """Return aggregate expressions that merge several bounding boxes into one."""
    min_aggs = [F.min(name).alias(name) for name in ("min_x", "min_y")]
    return min_aggs + [F.max(name).alias(name) for name in ("max_x", "max_y")]


def window_stats(
    positions: DataFrame,
    keys: Sequence[str] = (),
    window_ms: int = WINDOW_MS,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Compute mean position, bounding box and count per tumbling window of ``ts``.

    Supports batch and streaming input. ``n_points`` includes rows with a null coordinate; the
    other aggregates ignore nulls.
    """
    windows = positions.groupBy(
        *keys, window("ts", times.format_duration(window_ms))
    ).agg(
        avg("x").alias("avg_x"),
        avg("y").alias("avg_y"),
        *bounding_box(),
        count("*").alias("n_points"),
        *extra,
    )
    return windows.select(
        *keys,
        col("window.start").alias("window_start"),
        col("window.end").alias("window_end"),
        *windows.columns[len(keys) + 1 :],
    )


def rollup_stats(positions: DataFrame) -> DataFrame:
    """Roll up each source's statistics by minute, hour and day in a single pass.

    Rows are pre-aggregated by minute. A minute's non-empty statistics windows fit in a bitmask,
    so counting them needs no distinct aggregation.
    """
    ts_ms = unix_millis("ts")
    window_no = times.floor_divide(pmod(ts_ms, lit(times.MINUTE_MS)), WINDOW_MS).cast(
        "int"
    )
    minute_stats = (
        positions.filter(col("ts").isNotNull())
        .groupBy("source_id", times.floor_to(ts_ms, times.MINUTE_MS).alias("minute_ms"))
        .agg(
            count("*").alias("n_points"),
            bit_or(call_function("shiftleft", lit(1), window_no)).alias("windows"),
            *(F.sum(axis).alias(f"sum_{axis}") for axis in "xy"),
            *(count(axis).alias(f"n_{axis}") for axis in "xy"),
            *bounding_box(),
        )
    )
    periods = [
        struct(
            lit(grain).alias("grain"),
            timestamp_millis(times.floor_to(col("minute_ms"), grain_ms)).alias(
                "period_start"
            ),
        )
        for grain, grain_ms in GRAINS.items()
    ]
    return (
        minute_stats.select("*", inline(array(*periods)))
        .groupBy("grain", "source_id", "period_start")
        .agg(
            F.sum("n_points").alias("n_points"),
            F.sum(bit_count("windows")).alias("n_windows"),
            *(
                try_divide(F.sum(f"sum_{a}"), F.sum(f"n_{a}")).alias(f"avg_{a}")
                for a in "xy"
            ),
            *merged_box(),
        )
    )


def speed_quantiles(
    points: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate each source's speed quantiles in pixels per second using a mergeable sketch.

    Only steps that change position and last between 1 ms and ``STEP_GAP_MS`` are included.
    """
    speed = col("step") * times.SECOND_MS / col("dt_ms")
    quantiles = percentile_approx(
        speed, [p / 100 for p in percentiles], int(1 / rank_error)
    )
    return (
        compute_steps(points, TIME_ORDER)
        .filter((col("step") > 0) & col("dt_ms").between(1, STEP_GAP_MS))
        .groupBy("source_id")
        .agg(count("*").alias("n_steps"), quantiles.alias("quantiles"))
        .withColumns({f"p{p}": col("quantiles")[i] for i, p in enumerate(percentiles)})
        .drop("quantiles")
    )


def pixel_coverage(points: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimate distinct pixels and sources per UTC day and per week using theta sketches.

    Weekly estimates merge the daily sketches. A merged sketch is the set of smallest hashes, so
    row order and duplicates do not affect it. The default size gives a standard error below 1%.
    """
    pixel_key = shiftleft(col("x").cast("long"), 32).bitwiseOR(
        col("y").bitwiseAND(0xFFFFFFFF)
    )
    daily_sketches = points.groupBy(times.date_from_ms(col("ts_ms")).alias("day")).agg(
        count("*").alias("n_points"),
        theta_sketch_agg(pixel_key, log2_entries).alias("pixels"),
        theta_sketch_agg("source_id", log2_entries).alias("sources"),
    )
    week_start = date_sub("day", weekday("day"))
    periods = explode(create_map(lit("day"), "day", lit("week"), week_start))

    def estimate_distinct(sketch_col: str) -> Column:
        merged = theta_union_agg(sketch_col, log2_entries)
        return theta_sketch_estimate(merged).alias(f"approx_{sketch_col}")

    return (
        daily_sketches.select("*", periods.alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_points").alias("n_points"),
            estimate_distinct("pixels"),
            estimate_distinct("sources"),
        )
    )


def hot_pixels(points: DataFrame, k: int = 100) -> DataFrame:
    """Return the top ``k`` pixels, ranked by point count.

    Counts are exact: screens have few pixels, so map-side aggregation is as compact as a sketch.
    """
    order = [desc("n_points"), "x", "y"]
    top_pixels = (
        points.groupBy("x", "y")
        .agg(count("*").alias("n_points"))
        .orderBy(*order)
        .limit(k)
    )
    return top_pixels.select(
        row_number().over(Window.orderBy(*order)).alias("pixel_rank"), "*"
    )
