"""Gesture recognition and evaluation queries over the archive and recorded strokes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_millis

from pointrail.functions.payloads import GESTURE_MESSAGE_TYPE
from pointrail.operators import (
    detection,
    evaluation,
    gesture_places,
    neighbours,
    runs,
    strokes,
    templates,
    windows,
)
from pointrail.plans.joins import union_all
from pointrail.plans.workspace import new_checkpoint_path
from pointrail.queries.loading import (
    load_archived_points,
    load_recorded_strokes,
    load_user_templates,
)
from pointrail.sources.inputs import read_table
from pointrail.sources.tables import Table


def gesture_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per point of every built-in, calibrated and user library template."""
    template_sets = {
        "literal": templates.template_table(spark, templates.literal_templates()),
        "calibrated": templates.template_table(spark, templates.calibrated_templates()),
        "library": load_user_templates(spark, data_dir),
    }
    all_templates = union_all(
        df.withColumn("template_set", lit(name)) for name, df in template_sets.items()
    )
    return templates.explode_shape_points(all_templates).select(
        "template_set",
        "template_id",
        "point_no",
        "gesture",
        *(F.round(axis, 6).alias(axis) for axis in "xy"),
    )


def trajectory_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trailing 50-point window at each archived point, as used in gesture matching."""
    return windows.trajectory_windows(
        load_archived_points(spark, data_dir), separator=","
    )


def normalize_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stroke's points, normalised for translation and scale."""
    normalised = templates.explode_shape_points(load_recorded_strokes(spark, data_dir))
    return normalised.select("stroke_id", "point_no", "x", "y", "extent")


def dtw_template_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the DTW distance from every 50-point archive window to each built-in template."""
    return detection.score_windows(
        load_archived_points(spark, data_dir), templates.literal_templates()
    )


def gesture_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archive windows that match a built-in template within the distance threshold."""
    return _detect_in_archive(spark, data_dir, templates.literal_templates())


def gesture_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events the live detector would have published for the archived positions."""
    return gesture_threshold(spark, data_dir).select(
        "last_id",
        "source_id",
        lit(GESTURE_MESSAGE_TYPE).alias("type"),
        "gesture",
        unix_millis("ts").alias("ts_ms"),
    )


def gesture_detect_calibrated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gestures in the archive with calibrated templates, which ignore idle pointers."""
    return _detect_in_archive(spark, data_dir, templates.calibrated_templates())


def gesture_spotting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per gesture in the archive, with its start and end, at any of three speeds."""
    points = load_archived_points(spark, data_dir)
    return detection.spot_gestures(points, templates.calibrated_templates())


def template_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 archive matches for each user template, from distinct sources."""
    points = load_archived_points(spark, data_dir)
    return detection.search_templates(points, load_user_templates(spark, data_dir))


def nearest_template(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each stroke's nearest user template, with its gesture label if within the threshold."""
    matches = strokes.nearest_templates(*_load_strokes_and_templates(spark, data_dir))
    return matches.select("stroke_id", "template_id", "distance", "gesture")


def start_invariant_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stroke to a built-in template, regardless of direction or starting point."""
    variants = templates.any_start_templates()
    matches = strokes.nearest_templates(
        load_recorded_strokes(spark, data_dir), variants
    )
    return matches.select("stroke_id", "gesture", "distance")


def dtw_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each stroke point by point with its nearest user template."""
    return strokes.align_to_nearest(*_load_strokes_and_templates(spark, data_dir))


def dtw_scores_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stroke against every user template, approximating DTW for long strokes."""
    return strokes.approximate_scores(*_load_strokes_and_templates(spark, data_dir))


def similar_strokes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five similar strokes for each stroke, for reviewing labels and collecting examples."""
    return neighbours.similar_strokes(load_recorded_strokes(spark, data_dir))


def gesture_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion matrices on the hand-labelled strokes to compare template sets."""
    template_sets = {
        "literal": templates.literal_templates(),
        "calibrated": templates.calibrated_templates(),
        "library": load_user_templates(spark, data_dir),
    }
    return evaluation.confusion_matrix(
        load_recorded_strokes(spark, data_dir), template_sets
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the user templates at thresholds from 100 to 5,000."""
    return evaluation.threshold_sweep(*_load_strokes_and_templates(spark, data_dir))


def threshold_calibration(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a threshold per user template and write both to a table that detectors can load."""
    path = output or new_checkpoint_path(spark, "calibrated-thresholds")
    table = Table(
        spark, path, f"{templates.TEMPLATES_SCHEMA}, n_strokes bigint, n_right bigint"
    )
    table.replace(
        evaluation.calibrate_thresholds(*_load_strokes_and_templates(spark, data_dir))
    )
    threshold = col("threshold").cast("int")
    return table.read().select("template_id", threshold, "n_strokes", "n_right")


def gesture_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise archived gesture events into one row per stroke."""
    return runs.gesture_episodes(read_table(spark, data_dir, "gesture_events"))


def gesture_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the screen position at which each archived gesture ended."""
    events = read_table(spark, data_dir, "gesture_events")
    return gesture_places.join_latest_positions(
        events, load_archived_points(spark, data_dir)
    )


def _detect_in_archive(spark: SparkSession, data_dir: str, shapes: list) -> DataFrame:
    matches = detection.detect_gestures(
        load_archived_points(spark, data_dir), shapes, ["id", "ts"]
    )
    return matches.select(
        col("id").alias("last_id"),
        "source_id",
        "ts",
        "gesture",
        "distance",
        "confidence",
    )


def _load_strokes_and_templates(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_recorded_strokes(spark, data_dir), load_user_templates(spark, data_dir)
