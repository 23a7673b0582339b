"""Gesture templates: built-in shapes, the user library, and shape normalisation.

A template table has the columns ``template_id``, ``gesture``, ``xs`` and ``ys``, and optionally a
``threshold`` per template. Ties in match distance are broken by the lowest template id.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    col,
    concat,
    exists,
    get,
    greatest,
    lit,
    posexplode_outer,
    transform,
    when,
)

from pointrail.defaults import GESTURE_POINTS, MATCH_THRESHOLD, SHAPE_SCALE
from pointrail.functions import shapes
from pointrail.plans.joins import get_small_table_threshold, union_all
from pointrail.plans.literals import create_local_df
from pointrail.plans.workspace import materialize

TEMPLATES_SCHEMA = "template_id bigint, gesture string, xs array<double>, ys array<double>, threshold double"

# Maximum number of templates sent to the tasks at a time.
PAGE_SIZE = 2_000

# Corners of the built-in outlines in drawing order, as x + yj in a unit box.
_SQUARE_CORNERS = (0, 1, 1 + 1j, 1j, 0)
_ZIGZAG_CORNERS = tuple(complex(k / 8, k % 2) for k in range(9))


class Template(NamedTuple):
    """A template as sent to tasks. A shape matches if its distance is below ``threshold``."""

    template_id: int
    gesture: str
    path: np.ndarray
    threshold: float = MATCH_THRESHOLD


def literal_templates() -> list[Template]:
    """Return the detector's default set: a 50-point circle, 100-point square and 12-point zigzag.

    Unlike the input windows, the square and the zigzag are not centred, so drawings rarely match
    them, and a stationary pointer is close enough to the zigzag to be reported as one.
    """
    zigzag_segments = [_ZIGZAG_CORNERS[start : start + 3] for start in range(0, 8, 2)]
    outlines = {
        "circle": _outline("circle", np.arange(50) / 49),
        "square": _outline("square", np.arange(100) / 100),
        "zigzag": np.ravel(zigzag_segments),
    }
    return _build_numbered_templates(
        (name, path * SHAPE_SCALE) for name, path in outlines.items()
    )


def calibrated_templates(size: int = GESTURE_POINTS) -> list[Template]:
    """Return the three built-in shapes, evenly sampled and normalised like the input windows.

    A stationary pointer matches none of them.
    """
    progress = np.linspace(0, 1, size)
    return _build_numbered_templates(
        (name, shapes.normalize(_outline(name, progress)))
        for name in ("circle", "square", "zigzag")
    )


def any_start_templates(starts: int = 8, size: int = GESTURE_POINTS) -> list[Template]:
    """Return calibrated shapes in both directions, with ``starts`` start points if closed."""
    progress = np.linspace(0, 1, size)
    forward_paths = [
        (name, _outline(name, (progress + start / starts) % 1))
        for name in ("circle", "square")
        for start in range(starts)
    ] + [("zigzag", _outline("zigzag", progress))]
    return _build_numbered_templates(
        (name, shapes.normalize(path[::direction]))
        for name, path in forward_paths
        for direction in (1, -1)
    )


BUILT_IN_SETS = {
    "literal": literal_templates,
    "calibrated": calibrated_templates,
    "any-start": any_start_templates,
}


def filter_valid_shapes(drawings: DataFrame) -> DataFrame:
    """Keep rows whose ``xs`` and ``ys`` are non-empty, equal in length and contain no nulls."""
    has_null = exists(concat("xs", "ys"), lambda value: value.isNull())
    return drawings.filter(
        (F.size("xs") > 0) & (F.size("xs") == F.size("ys")) & ~has_null
    )


def normalize_shapes(drawings: DataFrame, scale: float = SHAPE_SCALE) -> DataFrame:
    """Centre valid ``xs`` and ``ys`` and scale them uniformly to a maximum magnitude of ``scale``.

    ``extent`` is the unscaled magnitude in pixels. A drawing with zero extent yields all zeros.
    """
    size, max_offset = F.size("xs"), col("reach")

    def sum_axis(axis: str) -> Column:
        return aggregate(axis, lit(0.0), lambda acc, value: acc + value)

    # Offsets are multiplied by the point count so that they remain exact integers.
    def offset_from_mean(value: Column, axis: str) -> Column:
        return value.cast("double") * size - col(f"sum_{axis}")

    def normalize_axis(axis: str) -> Column:
        factor = scale / when(max_offset > 0, max_offset).otherwise(1.0)
        return transform(axis, lambda value: offset_from_mean(value, axis) * factor)

    axes = ("xs", "ys")
    extremes = (
        F.abs(offset_from_mean(bound_fn(a), a))
        for a in axes
        for bound_fn in (array_min, array_max)
    )
    return (
        drawings.withColumns({f"sum_{axis}": sum_axis(axis) for axis in axes})
        .withColumn("reach", greatest(*extremes))
        .withColumns(
            {
                "extent": max_offset / size,
                "xs": normalize_axis("xs"),
                "ys": normalize_axis("ys"),
            }
        )
        .drop("sum_xs", "sum_ys", "reach")
    )


def explode_shape_points(drawings: DataFrame) -> DataFrame:
    """Explode ``xs`` and ``ys`` into one row per point, with a 1-based ``point_no``."""
    # posexplode_outer stops the optimiser from recomputing the arrays just to check their size.
    return (
        drawings.select("*", posexplode_outer("xs").alias("index", "x"))
        .withColumns({"point_no": col("index") + 1, "y": get("ys", "index")})
        .drop("index", "xs", "ys")
    )


def library_templates(library: DataFrame) -> DataFrame:
    """Convert the valid user recordings to a normalised template table."""
    return normalize_shapes(filter_valid_shapes(library)).drop("extent")


def template_table(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Convert templates to a DataFrame, for storage or for listing alongside the library."""
    rows = [
        (t.template_id, t.gesture, t.path.real, t.path.imag, t.threshold)
        for t in templates
    ]
    return create_local_df(spark, rows, TEMPLATES_SCHEMA)


def load_templates(table: DataFrame) -> list[Template]:
    """Collect a template table for the detectors, which hold all templates in every task."""
    templates = _collect_templates(table, PAGE_SIZE + 1)
    if len(templates) > PAGE_SIZE:
        raise ValueError(f"A detector can hold at most {PAGE_SIZE} templates")
    return templates


def score_template_pages(
    table: DataFrame,
    score_fn: Callable[[list[Template]], DataFrame],
    merge_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply ``score_fn`` to a template table of any size.

    A table smaller than one page is sent to the tasks directly. A larger one is scored page by
    page, and ``merge_fn`` is applied to the union of the results.
    """
    page_size = min(PAGE_SIZE, get_small_table_threshold(table.sparkSession))
    page = _collect_templates(table, page_size)
    if len(page) < page_size:
        return score_fn(page)
    results = []
    while page:
        results.append(materialize(score_fn(page)))
        page = _collect_templates(
            table.filter(col("template_id") > page[-1].template_id), page_size
        )
    return merge_fn(union_all(results))


def _collect_templates(table: DataFrame, limit: int) -> list[Template]:
    return [
        Template(
            row.template_id,
            row.gesture,
            shapes.build_paths([row.xs], [row.ys])[0],
            MATCH_THRESHOLD if row.asDict().get("threshold") is None else row.threshold,
        )
        for row in table.orderBy("template_id").limit(limit).collect()
    ]


def _outline(name: str, progress: np.ndarray) -> np.ndarray:
    """Sample points on a built-in unit shape; ``progress`` runs from 0 to 1 along its length."""
    if name == "circle":
        return np.exp(2j * np.pi * progress)
    corners = _SQUARE_CORNERS if name == "square" else _ZIGZAG_CORNERS
    return np.interp(progress, np.linspace(0, 1, len(corners)), corners)


def _build_numbered_templates(named_paths) -> list[Template]:
    return [
        Template(template_id, name, path)
        for template_id, (name, path) in enumerate(named_paths)
    ]
