"""Distance travelled, speed and turn angle along each source's path."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, zeroifnull

from pointrail.functions.geometry import difference, signed_turn_angle
from pointrail.functions.times import SECOND_MS
from pointrail.operators.points import (
    ARRIVAL_ORDER,
    SOURCE_KEYS,
    compute_steps,
    with_steps,
)
from pointrail.plans.slicing import Slicing


def path_length(
    points: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Compute each source's point count, total distance and longest step."""
    return (
        compute_steps(points, order_by)
        .groupBy("source_id")
        .agg(
            count("*").alias("n_points"),
            zeroifnull(F.sum("step")).alias("distance"),
            F.max("step").alias("max_step"),
        )
    )


def kinematics(points: DataFrame, order_by: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Add each point's step, ``speed`` in pixels per second and signed ``turn`` in radians.

    ``prev_dx`` and ``prev_dy`` describe the previous step. ``speed`` is null unless ``dt_ms``
    is positive.
    """
    slicing = Slicing.plan(points, SOURCE_KEYS, order_by, before=2)
    speed = when(col("dt_ms") > 0, col("step") * SECOND_MS / col("dt_ms"))
    turn_angle = signed_turn_angle(
        *(col(name) for name in ("prev_dx", "prev_dy", "dx", "dy"))
    )
    return (
        with_steps(
            points, slicing, older_x=slicing.lag("x", 2), older_y=slicing.lag("y", 2)
        )
        .withColumns(
            {
                f"prev_d{axis}": difference(f"prev_{axis}", f"older_{axis}")
                for axis in "xy"
            }
        )
        .withColumns({"speed": speed, "turn": turn_angle})
        .drop("older_x", "older_y")
    )
