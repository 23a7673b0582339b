"""Gesture detection in continuous paths using sliding-window template matching."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode_outer,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from pointrail.defaults import GESTURE_POINTS
from pointrail.functions.shapes import normalize, resample
from pointrail.functions.times import floor_to
from pointrail.functions.warping import template_distances
from pointrail.operators.points import SOURCE_KEYS
from pointrail.operators.templates import Template, score_template_pages
from pointrail.operators.windows import Windows, number_points, scan_windows
from pointrail.plans.ranking import top_k
from pointrail.plans.slicing import IS_OWN_COL, Blocks

_POINT_KEYS = ("source_id", "point_no")

# Round distances to this many decimals when ranking, so floating-point noise does not break ties.
_RANK_DECIMALS = 6
_RANK_SLACK = 10.0**-_RANK_DECIMALS

# Points per block for operators that process a source's matches in order.
_BLOCK_POINTS = 65_536


def score_windows(
    points: DataFrame, templates: Sequence[Template], window_size: int = GESTURE_POINTS
) -> DataFrame:
    """Compute the warping distance from each normalised arrival-order window to each template."""

    def score_batches(batches: Iterator[Windows]) -> Iterator[dict]:
        for windows in batches:
            paths = normalize(windows.paths())
            for template in templates:
                yield {
                    "last_id": windows.last("id"),
                    "gesture": [template.gesture] * len(windows.ends),
                    "source_id": windows.last("source_id"),
                    "distance": _compute_distances(paths, template),
                }

    points = number_points(points).select(*_POINT_KEYS, "id", "x", "y")
    schema = "last_id bigint, gesture string, source_id bigint, distance double"
    return scan_windows(points, [window_size], score_batches, schema)


def detect_gestures(
    points: DataFrame,
    templates: Sequence[Template],
    passthrough_cols: Sequence[str] = ("id",),
    sizes: Sequence[int] = (GESTURE_POINTS,),
) -> DataFrame:
    """Return one row per window whose nearest template is closer than that template's threshold.

    Each row contains ``source_id``, ``point_no`` and ``passthrough_cols`` from the window's last
    point, and ``passthrough_cols`` from its first point prefixed with ``first_``. It also has the
    window's ``n_points``, ``gesture``, ``distance`` and ``confidence``, which decreases from 1
    for an exact match to 0 at the threshold.
    """
    gesture_names = np.array([template.gesture for template in templates], dtype=object)
    thresholds = np.array([template.threshold for template in templates], dtype=float)
    last_point_cols = [*_POINT_KEYS, *passthrough_cols]

    def detect_in_batches(batches: Iterator[Windows]) -> Iterator[dict]:
        for windows in batches if templates else ():
            nearest, distance = _find_nearest_templates(
                normalize(windows.paths()), templates, thresholds.max()
            )
            is_match = distance < thresholds[nearest]
            matched, nearest, distance = (
                windows.only(is_match),
                nearest[is_match],
                distance[is_match],
            )
            yield {
                **{name: matched.last(name) for name in last_point_cols},
                **{f"first_{name}": matched.first(name) for name in passthrough_cols},
                "n_points": np.full(len(nearest), windows.size),
                "gesture": gesture_names[nearest],
                "distance": distance,
                "confidence": 1 - distance / thresholds[nearest],
            }

    points = number_points(points).select(*last_point_cols, "x", "y")
    dtypes = dict(points.dtypes)
    schema = ", ".join(
        [f"{name} {dtypes[name]}" for name in last_point_cols]
        + [f"first_{name} {dtypes[name]}" for name in passthrough_cols]
        + ["n_points int, gesture string, distance double, confidence double"]
    )
    return scan_windows(points, sizes, detect_in_batches, schema)


def spot_gestures(
    points: DataFrame,
    templates: Sequence[Template],
    sizes: Sequence[int] = (35, 50, 70),
    block_points: int = _BLOCK_POINTS,
) -> DataFrame:
    """Detect gestures at several window sizes and deduplicate them by non-maximum suppression.

    A match is kept only if it outranks every match that it overlaps.
    """
    end = col("point_no")
    max_offset = max(sizes) - 1
    blocks = Blocks(
        SOURCE_KEYS, "point_no", block_points, before=max_offset, after=max_offset
    )
    neighbour_window = (
        Window.partitionBy(*blocks.partition)
        .orderBy(end)
        .rangeBetween(-max_offset, max_offset)
    )

    def suppresses_current_match(other: Column) -> Column:
        overlaps = (other.point_no - other.n_points < end) & (
            end - col("n_points") < other.point_no
        )
        return overlaps & (other < col("merit"))

    return (
        blocks.overlapping(detect_gestures(points, templates, sizes=sizes))
        .withColumn(
            "merit", struct(F.round("distance", _RANK_DECIMALS), "point_no", "n_points")
        )
        .withColumn("rivals", collect_list("merit").over(neighbour_window))
        .filter(col(IS_OWN_COL) & ~exists("rivals", suppresses_current_match))
        .withColumnRenamed("id", "last_id")
        .select("last_id", "source_id", "first_id", "n_points", "gesture", "distance")
    )


def select_non_overlapping_matches(
    matches: DataFrame,
    window_size: int = GESTURE_POINTS,
    block_points: int = _BLOCK_POINTS,
) -> DataFrame:
    """Greedily select matches that are at least ``window_size`` points apart.

    This is equivalent to clearing the point buffer after each match. Each selection depends on
    all earlier ones, but no task scans all of a source's matches. A block's only incoming state
    is its resume point, the first point at which the buffer is full again, which has
    ``window_size`` possible values. Each block precomputes its outgoing state for every value.
    These small lookup tables are chained per source, then each block is processed independently.
    """

    def advance_resume_point(resume_point: Column, point_no: Column) -> Column:
        return when(point_no >= resume_point, point_no + window_size).otherwise(
            resume_point
        )

    def append_if_non_overlapping(acc: Column, point_no: Column) -> Column:
        resume_point = coalesce(try_element_at(acc, lit(-1)) + window_size, col("free"))
        return when(point_no >= resume_point, concat(acc, array(point_no))).otherwise(
            acc
        )

    next_resume_points = transform(
        sequence("start", col("start") + window_size - 1),
        lambda resume_point: aggregate("point_nos", resume_point, advance_resume_point),
    )
    block_start = floor_to(col("point_no"), block_points).alias("start")
    blocks = matches.groupBy("source_id", block_start).agg(
        sort_array(collect_list("point_no")).alias("point_nos")
    )
    resume_points = (
        blocks.select("source_id", "start", next_resume_points.alias("free_after"))
        .repartition("source_id")
        .sortWithinPartitions("source_id", "start")
        .mapInArrow(
            _find_block_resume_points, "source_id bigint, start bigint, free bigint"
        )
    )
    selected_keys = (
        blocks.join(resume_points, ["source_id", "start"])
        .withColumn(
            "kept",
            aggregate(
                "point_nos", array().cast("array<long>"), append_if_non_overlapping
            ),
        )
        .select("source_id", explode_outer("kept").alias("point_no"))
    )
    return matches.join(selected_keys, list(_POINT_KEYS), "left_semi")


def search_templates(
    points: DataFrame,
    templates: DataFrame,
    k: int = 10,
    window_size: int = GESTURE_POINTS,
) -> DataFrame:
    """Return the ``k`` nearest windows for each template, with at most one per source.

    Each task keeps only its local top ``k`` per template. The k-th distance is an upper bound
    that lets most windows be abandoned after a few warping matrix cells. The result is exact.
    """
    points = number_points(points).select(*_POINT_KEYS, "id", "x", "y")
    schema = "template_id bigint, source_id bigint, merit double, last_id bigint, distance double"

    def search_page(page: list[Template]) -> DataFrame:
        def search_batches(batches: Iterator[Windows]) -> Iterator[dict]:
            top_k_by_template = {}
            for windows in batches:
                paths = normalize(windows.paths())
                for template in page:
                    current_top_k = top_k_by_template.get(template.template_id)
                    top_k_by_template[template.template_id] = _update_top_k(
                        current_top_k, windows, paths, template, k
                    )
            for template_id, top_matches in top_k_by_template.items():
                yield {
                    "template_id": np.full(len(top_matches["merit"]), template_id),
                    **top_matches,
                }

        return scan_windows(points, [window_size], search_batches, schema)

    best_per_source = (
        score_template_pages(templates, search_page)
        .groupBy("template_id", "source_id")
        .agg(F.min(struct("merit", "last_id", "distance")).alias("best"))
        .select("template_id", "source_id", "best.*")
    )
    return top_k(
        best_per_source, ["template_id"], ["merit", "last_id"], k, "match_rank"
    ).select("template_id", "match_rank", "source_id", "last_id", "distance")


def _find_block_resume_points(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Find the first point in each block at which the buffer is full again.

    Blocks must be sorted by source and start.
    """
    prev_source_id, resume_point = None, 0
    for batch in batches:
        resume_points = []
        for source_id, start, next_resume_points in zip(*batch.to_pydict().values()):
            resume_point = (
                max(resume_point, start) if source_id == prev_source_id else start
            )
            resume_points.append(resume_point)
            prev_source_id = source_id
            resume_point = next_resume_points[resume_point - start]
        yield batch.drop_columns("free_after").append_column(
            "free", pa.array(resume_points, "int64")
        )


def _compute_distances(
    paths: np.ndarray, template: Template, upper_bound=np.inf
) -> np.ndarray:
    """Compute the distance from each normalised window to ``template``.

    Stationary windows are identical after normalisation, so only one of them is scored.
    """
    is_stationary = ~paths.any(axis=0)
    if not is_stationary.any():
        return template_distances(paths, template.path, upper_bound)
    upper_bound = np.where(is_stationary, -1.0, upper_bound)
    upper_bound[is_stationary.argmax()] = np.inf
    distances = template_distances(paths, template.path, upper_bound)
    return np.where(is_stationary, distances[is_stationary.argmax()], distances)


def _find_nearest_templates(
    paths: np.ndarray, templates: Sequence[Template], upper_bound: float
):
    """Return each window's nearest template index and its distance, capped at ``upper_bound``."""
    nearest = np.zeros(paths.shape[1], int)
    min_distance = np.full(paths.shape[1], upper_bound)
    for index, template in enumerate(templates):
        distance = _compute_distances(paths, template, min_distance)
        nearest[distance < min_distance] = index
        min_distance = np.minimum(min_distance, distance)
    return nearest, min_distance


def _update_top_k(
    top_matches: dict | None,
    windows: Windows,
    paths: np.ndarray,
    template: Template,
    k: int,
):
    """Merge a batch of windows into a template's top ``k`` matches, at most one per source."""
    source_ids = windows.last("source_id")
    last_ids = windows.last("id")

    def merge_candidates(indices: np.ndarray, distance: np.ndarray) -> dict:
        rows = {
            "source_id": source_ids[indices],
            "merit": distance.round(_RANK_DECIMALS),
            "last_id": last_ids[indices],
            "distance": distance,
        }
        if top_matches is not None:
            rows = {
                name: np.concatenate([top_matches[name], rows[name]]) for name in rows
            }
        best_indices = _first_per_source(
            rows["source_id"], np.lexsort([rows["last_id"], rows["merit"]])
        )
        return {name: column[best_indices[:k]] for name, column in rows.items()}

    # Score each source's nearest window by unwarped distance first to get tight upper bounds.
    unwarped_distances = np.abs(
        paths - resample(template.path, len(paths))[:, None]
    ).sum(axis=0)
    seed_indices = _first_per_source(source_ids, np.argsort(unwarped_distances))
    seed_indices = seed_indices[np.argsort(source_ids[seed_indices])]
    seed_distances = template_distances(paths[:, seed_indices], template.path)
    top_matches = merge_candidates(seed_indices, seed_distances)
    upper_bound = seed_distances[np.searchsorted(source_ids[seed_indices], source_ids)]
    if len(top_matches["distance"]) == k:
        upper_bound = np.minimum(upper_bound, top_matches["distance"][-1])
    distance = _compute_distances(paths, template, upper_bound + _RANK_SLACK)
    candidate_indices = np.flatnonzero(distance <= upper_bound + _RANK_SLACK)
    return merge_candidates(candidate_indices, distance[candidate_indices])


def _first_per_source(source_ids: np.ndarray, ranked_indices: np.ndarray) -> np.ndarray:
    """Return the first entry of ``ranked_indices`` for each source, preserving rank order."""
    return ranked_indices[
        np.sort(np.unique(source_ids[ranked_indices], return_index=True)[1])
    ]
