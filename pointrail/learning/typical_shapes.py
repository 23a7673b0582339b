"""Learn one template per label with DTW barycenter averaging (Petitjean et al., 2011).

Each iteration aligns all strokes with their label's template and moves every template point towards
the geometric median of the stroke points aligned to it. Unlike the mean, the median minimises the
sum of unsquared distances used for matching, and is robust to mislabelled strokes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct

from pointrail.defaults import GESTURE_POINTS, SHAPE_SCALE
from pointrail.functions.shapes import resample, build_paths
from pointrail.functions.warping import compute_alignments
from pointrail.operators.strokes import NO_GESTURE
from pointrail.operators.templates import (
    TEMPLATES_SCHEMA,
    Template,
    score_template_pages,
)
from pointrail.plans.literals import create_local_df
from pointrail.plans.slicing import numbered
from pointrail.plans.workspace import cached, materialize

LEARNED_TEMPLATES_SCHEMA = f"{TEMPLATES_SCHEMA}, n_strokes bigint, mean_distance double"

# Lower bound on the stroke-to-template point distance, which caps the inverse-distance weights.
_MIN_GAP = 0.5


def learn_templates(
    strokes: DataFrame, size: int = GESTURE_POINTS, iterations: int = 5
) -> DataFrame:
    """Learn templates from prepared strokes, including each label's mean distance to its template.

    Starts from the pointwise mean of the resampled strokes and keeps the best template evaluated,
    so the result is never worse than the initial one.
    """
    examples = strokes.where(col("label") != NO_GESTURE).select("label", "xs", "ys")

    def refine_templates(page: list[Template]) -> DataFrame:
        best = {}
        paths = {template.gesture: template.path for template in page}
        for _ in range(iterations if page else 0):
            for label, stats in _alignment_stats(examples, paths).groupby("label"):
                n_strokes = int(stats["n_strokes"].iloc[0])
                mean_distance = stats["cost"].sum() / n_strokes
                if label not in best or mean_distance < best[label][0]:
                    best[label] = mean_distance, n_strokes, paths[label]
                paths[label] = (
                    (stats["x"] + 1j * stats["y"]) / stats["weight"]
                ).to_numpy()
        rows = []
        for template_id, label, _, threshold in page:
            mean_distance, n_strokes, path = best[label]
            xs, ys = np.clip([path.real, path.imag], -SHAPE_SCALE, SHAPE_SCALE)
            rows.append(
                (template_id, label, xs, ys, threshold, n_strokes, mean_distance)
            )
        return create_local_df(strokes.sparkSession, rows, LEARNED_TEMPLATES_SCHEMA)

    with cached(examples):
        return score_template_pages(_pointwise_means(examples, size), refine_templates)


def _pointwise_means(examples: DataFrame, size: int) -> DataFrame:
    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for label, paths in _iter_paths_by_label(batches):
            total = np.sum([resample(path, size) for path in paths], axis=0)
            yield _point_rows(label, total, weight=float(len(paths)))

    mean_exprs = (F.sum(axis) / F.sum("weight") for axis in "xy")
    means = (
        examples.mapInPandas(compute_partial_sums, _point_schema("weight"))
        .groupBy("label", "point_no")
        .agg(*(expr.alias(axis) for expr, axis in zip(mean_exprs, "xy")))
        .groupBy(col("label").alias("gesture"))
        .agg(sort_array(collect_list(struct("point_no", "x", "y"))).alias("path"))
        .select("gesture", col("path.x").alias("xs"), col("path.y").alias("ys"))
    )
    return numbered(materialize(means), [], ["gesture"], "template_id")


def _alignment_stats(
    examples: DataFrame, templates: dict[str, np.ndarray]
) -> pd.DataFrame:
    """Sum the alignment cost and inverse-distance weighted stroke points per template point."""

    def compute_partial_stats(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for label, paths in _iter_paths_by_label(batches):
            if (template := templates.get(label)) is None:
                continue
            alignments = compute_alignments(paths, [template] * len(paths))
            stroke_points = np.concatenate(
                [path[i] for path, (i, _) in zip(paths, alignments)]
            )
            template_indices = np.concatenate([j for _, j in alignments])
            distances = np.abs(stroke_points - template[template_indices])
            weights = 1 / np.maximum(distances, _MIN_GAP)
            terms = (
                weights * stroke_points.real,
                weights * stroke_points.imag,
                weights,
                distances,
            )
            x, y, weight, cost = (np.bincount(template_indices, term) for term in terms)
            yield _point_rows(
                label, x + 1j * y, weight=weight, cost=cost, n_strokes=len(paths)
            )

    measures = ("weight", "cost", "n_strokes")
    totals = (
        examples.mapInPandas(compute_partial_stats, _point_schema(*measures))
        .groupBy("label", "point_no")
        .agg(*(F.sum(name).alias(name) for name in ("x", "y", *measures)))
    )
    return totals.toArrow().to_pandas().sort_values("point_no")


def _iter_paths_by_label(
    batches: Iterator[pd.DataFrame],
) -> Iterator[tuple[str, list[np.ndarray]]]:
    for batch in batches:
        for label, group in batch.groupby("label"):
            yield label, build_paths(group["xs"], group["ys"])


def _point_rows(label: str, path: np.ndarray, **measures) -> pd.DataFrame:
    columns = {"point_no": np.arange(len(path)), "x": path.real, "y": path.imag}
    return pd.DataFrame({"label": label, **columns, **measures})


def _point_schema(*measures: str) -> str:
    numeric_fields = ", ".join(f"{name} double" for name in ("x", "y", *measures))
    return f"label string, point_no bigint, {numeric_fields}"
