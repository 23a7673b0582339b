"""Points (positions with a timestamp and both coordinates) and the steps between them.

DataFrames are unordered, so each operator specifies its ordering: arrival order, or device
timestamp with arrival order as the tiebreaker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, unix_millis, when, zeroifnull

from pointrail.functions.geometry import difference, length
from pointrail.plans.slicing import Slicing

SOURCE_KEYS = ("source_id",)
ARRIVAL_ORDER = ("id",)
TIME_ORDER = ("ts_ms", "id")


def is_complete(timestamp_col: str = "ts") -> Column:
    """Return whether the timestamp and both coordinates are non-null."""
    return col(timestamp_col).isNotNull() & col("x").isNotNull() & col("y").isNotNull()


def filter_complete_points(positions: DataFrame) -> DataFrame:
    """Keep complete positions and add their timestamp in epoch milliseconds as ``ts_ms``."""
    return positions.filter(is_complete()).withColumn("ts_ms", unix_millis("ts"))


def deduplicate_by_timestamp(points: DataFrame, arrival_col: str = "id") -> DataFrame:
    """Keep the last point to arrive for each source and millisecond."""
    return points.groupBy("source_id", "ts_ms").agg(
        F.max(arrival_col).alias(arrival_col),
        max_by("x", arrival_col).alias("x"),
        max_by("y", arrival_col).alias("y"),
    )


def step_stages(slicing: Slicing) -> tuple[dict[str, Column], ...]:
    """Build the columns for the step from the previous point, for ``Slicing.with_neighbours``.

    The columns are ``prev_x``, ``prev_y``, ``dt_ms``, ``dx``, ``dy`` and ``step`` (the length).
    All are null for the first point in a group.
    """
    dx = difference("x", "prev_x")
    dy = difference("y", "prev_y")
    lag_cols = {
        "prev_x": slicing.lag("x"),
        "prev_y": slicing.lag("y"),
        "dt_ms": col("ts_ms") - slicing.lag("ts_ms"),
    }
    return lag_cols, {"dx": dx, "dy": dy, "step": length(dx, dy)}


def with_steps(
    points: DataFrame, slicing: Slicing, **neighbour_cols: Column
) -> DataFrame:
    """Add the step from the previous point, plus any ``neighbour_cols`` expressions."""
    lag_cols, step_cols = step_stages(slicing)
    return slicing.with_neighbours(points, lag_cols | neighbour_cols, **step_cols)


def compute_steps(
    points: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str] = SOURCE_KEYS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Plan a slicing and apply :func:`with_steps`, for callers that need only the step columns.

    ``sizes`` is passed to :meth:`Slicing.plan`.
    """
    return with_steps(
        points, Slicing.plan(points, keys, order_by, before=1, sizes=sizes)
    )


def is_within_gap(gap_ms: int) -> Column:
    """Return whether the previous point exists and is at most ``gap_ms`` earlier; never null."""
    return (col("dt_ms") <= gap_ms).eqNullSafe(True)


def sum_where(condition: Column, value: Column | str) -> Column:
    """Sum ``value`` over the rows matching ``condition``, returning 0 if there are none."""
    return zeroifnull(
        F.sum(when(condition, col(value) if isinstance(value, str) else value))
    )
