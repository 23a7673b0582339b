"""Named screen zones: point-in-zone joins, dwell time, and enter/exit events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
    zeroifnull,
)

from pointrail.defaults import SESSION_GAP_MS
from pointrail.functions.geometry import cell_index, clamp
from pointrail.operators.points import (
    SOURCE_KEYS,
    TIME_ORDER,
    sum_where,
    with_steps,
    is_within_gap,
)
from pointrail.plans.joins import join_dimension
from pointrail.plans.slicing import Slicing

# Points are joined to zones on a coarse grid. The outermost tiles are unbounded, which caps the
# number of tiles that even a very large zone covers.
_TILE_SIZE = 256
_FIRST_TILE, _LAST_TILE = -8, 23


def join_zones(
    df: DataFrame, zones: DataFrame, x_col: str = "x", y_col: str = "y"
) -> DataFrame:
    """Join each row to every zone that contains its position, using an equi-join on grid tiles."""
    zone_tiles = zones.select("zone_id", "x_min", "y_min", "x_max", "y_max")
    for axis in "xy":
        tile_range = sequence(_tile_index(f"{axis}_min"), _tile_index(f"{axis}_max"))
        zone_tiles = zone_tiles.withColumn(f"tile_{axis}", explode(tile_range))
    with_tiles = df.withColumns(
        {"tile_x": _tile_index(x_col), "tile_y": _tile_index(y_col)}
    )
    return join_dimension(with_tiles, zone_tiles, ["tile_x", "tile_y"], "inner").filter(
        _zone_contains(x_col, y_col)
    )


def dwell_report(
    points: DataFrame, zones: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return point, source and visit counts and dwell time per zone, with zeros if unvisited."""
    slicing = Slicing.plan(points, SOURCE_KEYS, TIME_ORDER, before=1, after=1)
    steps = with_steps(points, slicing, stay_ms=slicing.lag("ts_ms", -1) - col("ts_ms"))
    measures = {
        "n_points": count("*"),
        "n_sources": count_distinct("source_id"),
        "n_visits": count_if(
            ~(is_within_gap(gap_ms) & _zone_contains("prev_x", "prev_y"))
        ),
        "dwell_ms": sum_where(col("stay_ms") <= gap_ms, "stay_ms"),
    }
    zone_stats = (
        join_zones(steps, zones)
        .groupBy("zone_id")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return zones.join(zone_stats, "zone_id", "left").select(
        "zone_id", "zone_name", *(zeroifnull(name).alias(name) for name in measures)
    )


def detect_zone_crossings(steps: DataFrame, zones: DataFrame) -> DataFrame:
    """Return one row per step and zone it enters or exits, with the direction in ``event``.

    A point with no predecessor enters every zone that contains it.
    """

    def build_event(event: str, inside_prefix: str, outside_prefix: str) -> Column:
        return struct(
            lit(event).alias("event"),
            *(col(inside_prefix + axis).alias(f"inside_{axis}") for axis in "xy"),
            *(col(outside_prefix + axis).alias(f"outside_{axis}") for axis in "xy"),
        )

    endpoints = steps.filter(~col("step").eqNullSafe(0)).select(
        "*",
        inline(
            array(build_event("enter", "", "prev_"), build_event("exit", "prev_", ""))
        ),
    )
    candidates = join_zones(endpoints, zones, "inside_x", "inside_y")
    return candidates.filter(~_zone_contains("outside_x", "outside_y"))


def _zone_contains(x_col: str, y_col: str) -> Column:
    in_x_range = (col("x_min") <= col(x_col)) & (col(x_col) < col("x_max"))
    in_y_range = (col("y_min") <= col(y_col)) & (col(y_col) < col("y_max"))
    return (in_x_range & in_y_range).eqNullSafe(True)


def _tile_index(coord_col: str) -> Column:
    return clamp(cell_index(coord_col, _TILE_SIZE), _FIRST_TILE, _LAST_TILE).cast("int")
