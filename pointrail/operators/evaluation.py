"""Evaluation of template matching against ground-truth labels, and threshold calibration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pointrail.defaults import MATCH_THRESHOLD
from pointrail.operators.strokes import NO_GESTURE, clean_label, nearest_templates
from pointrail.operators.templates import Template
from pointrail.plans.joins import union_all

THRESHOLDS = tuple(range(100, 5_001, 100))


def confusion_matrix(
    strokes: DataFrame, template_sets: Mapping[str, DataFrame | Sequence[Template]]
) -> DataFrame:
    """Count strokes by true and predicted label for each named template set."""
    predictions = union_all(
        _labelled_matches(strokes, templates).select(
            lit(name).alias("template_set"),
            "label",
            coalesce("gesture", lit(NO_GESTURE)).alias("predicted"),
        )
        for name, templates in template_sets.items()
    )
    label_total = F.sum("n_strokes").over(Window.partitionBy("template_set", "label"))
    return (
        predictions.groupBy("template_set", "label", "predicted")
        .agg(count("*").alias("n_strokes"))
        .withColumn("share", col("n_strokes") / label_total)
    )


def threshold_sweep(
    strokes: DataFrame, templates: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Compute the precision and recall of nearest-template matching at each threshold."""
    match_counts = _count_matches(_labelled_matches(strokes, templates), thresholds)
    # A global aggregate has a row even without strokes or templates, so every threshold appears.
    gesture_total = strokes.agg(
        count_if(col("label") != NO_GESTURE).alias("n_gestures")
    )
    return (
        _expand_by_threshold(union_all([match_counts, gesture_total]), thresholds)
        .groupBy("threshold")
        .agg(
            _count_strokes_where(col("is_accepted")).alias("n_detected"),
            _count_strokes_where(col("is_accepted") & col("is_correct")).alias(
                "n_correct"
            ),
            F.sum("n_gestures").alias("n_gestures"),
        )
        .withColumn("precision", try_divide("n_correct", "n_detected"))
        .withColumn("recall", try_divide("n_correct", "n_gestures"))
        .drop("n_gestures")
    )


def calibrate_thresholds(
    strokes: DataFrame, templates: DataFrame, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Return the templates, each with the ``threshold`` that maximises its accuracy.

    Each template is evaluated on the strokes for which it is the nearest, and should accept only
    those labelled with its name. Ties go to the threshold closest to the default.
    """
    match_counts = _count_matches(_labelled_matches(strokes, templates), thresholds)
    distance_from_default = F.abs(col("threshold") - MATCH_THRESHOLD)
    sort_key = struct(-col("n_right"), distance_from_default, "threshold")
    best_thresholds = (
        _expand_by_threshold(
            union_all([match_counts, templates.select("template_id")]), thresholds
        )
        .groupBy("template_id", "threshold")
        .agg(
            _count_strokes_where(lit(True)).alias("n_strokes"),
            _count_strokes_where(col("is_accepted") == col("is_correct")).alias(
                "n_right"
            ),
        )
        .groupBy("template_id")
        .agg(
            min_by(struct("threshold", "n_strokes", "n_right"), sort_key).alias("best")
        )
        .select("template_id", "best.*")
    )
    return templates.drop("threshold").join(best_thresholds, "template_id")


def _labelled_matches(strokes: DataFrame, templates) -> DataFrame:
    return nearest_templates(
        strokes.filter(col("label").isNotNull()), templates, ["label"]
    )


def _count_matches(matches: DataFrame, thresholds: Sequence[int]) -> DataFrame:
    """Count strokes by template, correctness and the lowest threshold that accepts them."""
    accepting_thresholds = F.filter(
        _literal(thresholds), lambda threshold: col("distance") < threshold
    )
    return matches.groupBy(
        "template_id",
        (col("label") == clean_label(col("name"))).alias("is_correct"),
        array_min(accepting_thresholds).alias("least_threshold"),
    ).count()


def _expand_by_threshold(
    match_counts: DataFrame, thresholds: Sequence[int]
) -> DataFrame:
    is_accepted = (col("least_threshold") <= col("threshold")).eqNullSafe(True)
    exploded = match_counts.withColumn("threshold", explode(_literal(thresholds)))
    return exploded.withColumn("is_accepted", is_accepted)


def _count_strokes_where(condition: Column) -> Column:
    return zeroifnull(F.sum(when(condition, col("count"))))


def _literal(thresholds: Sequence[int]) -> Column:
    return lit(list(thresholds))
