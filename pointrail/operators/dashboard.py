"""Build the data for the dashboard panels: trajectories, summaries and points to display."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    avg,
    col,
    collect_list,
    concat_ws,
    desc,
    format_string,
    greatest,
    lit,
    sort_array,
    struct,
    timestamp_millis,
    xxhash64,
    zeroifnull,
)

from pointrail.defaults import DASHBOARD_POINTS
from pointrail.functions.formatting import format_ratio, format_two_decimals
from pointrail.functions.times import MINUTE_MS, floor_to
from pointrail.operators.points import ARRIVAL_ORDER, SOURCE_KEYS, compute_steps
from pointrail.plans.ranking import top_k
from pointrail.plans.slicing import SLICE_COL, Slicing

# Format strings for the four lines of the dashboard's summary panel.
SUMMARY_LINES = {
    "count_line": "Nombre de points: %s",
    "x_line": "Position X moyenne: %s",
    "y_line": "Position Y moyenne: %s",
    "distance_line": "Distance parcourue: %s pixels",
}

_BUCKET_KEYS = ("source_id", "bucket_ms")


def bucket_summaries(
    points: DataFrame,
    bucket_ms: int = MINUTE_MS,
    order_cols: Sequence[str] = ARRIVAL_ORDER,
) -> DataFrame:
    """Aggregate point count, coordinate sums and means, and distance per source and time bucket.

    Steps are computed within each bucket, so a step that crosses a bucket boundary is not counted.
    """
    return (
        compute_steps(_with_bucket(points, bucket_ms), order_cols, _BUCKET_KEYS)
        .groupBy(*_BUCKET_KEYS)
        .agg(
            _bucket_start(),
            F.count("*").alias("n_points"),
            *(F.sum(axis).alias(f"sum_{axis}") for axis in "xy"),
            *(avg(axis).alias(f"avg_{axis}") for axis in "xy"),
            zeroifnull(F.sum("step")).alias("distance"),
        )
        .drop("bucket_ms")
    )


def summary_lines() -> list[Column]:
    """Format the summary panel text from ``n_points``, ``sum_x``, ``sum_y`` and ``distance``."""
    count = col("n_points")
    values = (
        count.cast("string"),
        format_ratio(col("sum_x"), count),
        format_ratio(col("sum_y"), count),
        format_two_decimals(col("distance")),
    )
    return [
        format_string(template, value).alias(name)
        for (name, template), value in zip(SUMMARY_LINES.items(), values)
    ]


def polylines(points: DataFrame, bucket_ms: int = MINUTE_MS) -> DataFrame:
    """Build an SVG polyline (``x,y x,y ...``) per source and time bucket, in arrival order.

    An oversized bucket is sorted and formatted slice by slice; only the formatted strings are
    shuffled to a single task and concatenated into the result row.
    """

    def concat_ordered(order_col: str, text: Column) -> Column:
        parts = sort_array(collect_list(struct(order_col, text.alias("text"))))
        return array_join(parts.getField("text"), " ").alias("polyline")

    bucketed = _with_bucket(points, bucket_ms)
    slicing = Slicing.plan(bucketed, _BUCKET_KEYS, ARRIVAL_ORDER)
    lines = (
        slicing.assign(bucketed)
        .repartition(*slicing.partition)
        .groupBy(*slicing.partition)
        .agg(
            F.count("*").alias("n_points"),
            concat_ordered("id", concat_ws(",", "x", "y")),
        )
    )
    if slicing.cuts:
        lines = lines.groupBy(*_BUCKET_KEYS).agg(
            F.sum("n_points").alias("n_points"),
            concat_ordered(SLICE_COL, col("polyline")),
        )
    return lines.select("source_id", _bucket_start(), "n_points", "polyline")


def latest_points(points: DataFrame, n: int = DASHBOARD_POINTS) -> DataFrame:
    """Return the latest ``n`` points per source by arrival; ``recency`` is 1 for the newest."""
    return top_k(points, SOURCE_KEYS, [desc("id")], n, "recency")


def sample_points(
    points: DataFrame, n: int = DASHBOARD_POINTS, seed: int = 0
) -> DataFrame:
    """Sample ``n`` points uniformly per source; each represents ``weight`` input points.

    Selecting the smallest hashes makes the sample deterministic and independent of row order.
    """
    weights = points.groupBy("source_id").agg(
        greatest(F.count("*") / n, lit(1.0)).alias("weight")
    )
    sampled = top_k(
        points, SOURCE_KEYS, [xxhash64(lit(seed), "id"), "id"], n, "draw_no"
    )
    return sampled.join(weights, "source_id", "left").drop("draw_no")


def _with_bucket(points: DataFrame, bucket_ms: int) -> DataFrame:
    return points.withColumn("bucket_ms", floor_to(col("ts_ms"), bucket_ms))


def _bucket_start() -> Column:
    return timestamp_millis("bucket_ms").alias("bucket_start")
