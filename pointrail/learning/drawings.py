"""Two-stage gesture recognition: detect drawings, then classify their shapes.

The phase classifier is trained on manually annotated intervals and uses neighbouring steps to
predict whether a point is part of a drawing. The shape classifier is trained on labelled strokes
and assigns a gesture to each run of drawing points. Runs classified as no gesture are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_distinct,
    element_at,
    explode,
    greatest,
    least,
    lit,
    log1p,
    max_by,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    timestamp_millis,
    try_divide,
    unix_millis,
    when,
)

from pointrail.defaults import SAMPLE_PERIOD_MS, SESSION_GAP_MS
from pointrail.functions.geometry import signed_turn_angle
from pointrail.functions.times import HOUR_MS, SECOND_MS, floor_divide
from pointrail.learning.classifiers import Classifier, stroke_features
from pointrail.learning.holdout import is_held_out, publish_report
from pointrail.operators.points import (
    SOURCE_KEYS,
    TIME_ORDER,
    deduplicate_by_timestamp,
    step_stages,
    is_within_gap,
)
from pointrail.operators.strokes import NO_GESTURE, clean_label, prepare_strokes
from pointrail.plans.slicing import IS_OWN_COL, Slicing
from pointrail.plans.tasks import run_concurrently, repartition_for_cpu
from pointrail.plans.workspace import stored
from pointrail.sources.inputs import GESTURE_EVENTS_SCHEMA
from pointrail.sources.tables import Table

DRAWING = "drawing"
PHASES = ("resting", "aiming", "drifting", DRAWING)

# Window radii, in rows, for feature extraction and for the majority vote on a point's phase.
_REACH, _VOTERS = 6, 2
# Longer annotations are assumed to have an invalid end time and are ignored.
_MAX_MARK_DURATION_MS = HOUR_MS
# Time bucket size for range joins between timestamps and intervals.
_BLOCK_MS = 10 * SECOND_MS
_BOUNDARIES = ("start", "end")
_POINT_COLUMNS = (*SOURCE_KEYS, *TIME_ORDER, "dt_ms", "x", "y")
_MEASURES = ("pace", "surge", "bend", "wobble")


class DrawingRecognizer:
    """Phase and shape classifiers, saved in a folder with the detected gestures and a report.

    Runs with fewer than ``min_points`` points are dropped, and runs longer than
    ``max_duration_ms`` are split into chunks of that duration and classified separately.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        min_points: int = 10,
        max_duration_ms: int = 200_000,
    ):
        self.spark = spark
        self.min_points = min_points
        self.max_duration_ms = max_duration_ms
        self.phases = Classifier(spark, f"{folder}/phases", trees=16, depth=9)
        self.shapes = Classifier(spark, f"{folder}/shapes")
        self.gestures = Table(spark, f"{folder}/gesture_events", GESTURE_EVENTS_SCHEMA)
        self.report = Table(
            spark,
            f"{folder}/report",
            "n_marks bigint, marks_found double, drawings_right double",
        )

    def train_and_recognize(
        self, points: DataFrame, labels: DataFrame, strokes: DataFrame
    ) -> DataFrame:
        """Train on the sources that are not held out, and detect drawings in all sources.

        The models and the drawings are saved. The report gives, for the held-out sources, recall
        over gesture annotations and precision over drawings within annotated intervals.
        """
        features = stored(_extract_point_features(points), "described-points")
        labelled = features.join(_label_points(features, labels), "id", "left")
        features_if_labelled = when(col("label").isNotNull(), col("features"))
        examples = repartition_for_cpu(
            labelled.withColumn("features", features_if_labelled), "id"
        )
        phase_predictions, shape_predictions = run_concurrently(
            self.spark,
            lambda: self.phases.train_and_label(examples, "source_id", features),
            lambda: self.shapes.train_and_label(
                stroke_features(strokes, *SOURCE_KEYS), "source_id"
            ),
        )
        runs = self._runs(phase_predictions)
        if shape_predictions.filter(col("split") == "train").isEmpty():
            default_prediction = {"predicted": lit(NO_GESTURE), "confidence": lit(0.0)}
            drawings = _select_recognized_drawings(runs.withColumns(default_prediction))
        else:
            drawings = self._name(runs)
        column_mapping = {"first_id": "id", "end_ts": "ts", "gesture": "gesture_type"}
        run_concurrently(
            self.spark,
            lambda: self.gestures.replace(drawings.withColumnsRenamed(column_mapping)),
            lambda: publish_report(self.report, evaluate_agreement(drawings, labels)),
        )
        return drawings

    def recognize(self, points: DataFrame) -> DataFrame:
        """Detect and classify drawings in new points using the saved models."""
        return self._name(
            self._runs(self.phases.predict(_extract_point_features(points)))
        )

    def _runs(self, predictions: DataFrame) -> DataFrame:
        """Group consecutive drawing points into strokes, keyed by their first point's id."""
        vote = (col("predicted") == DRAWING).cast("int").alias("vote")
        votes = stored(
            predictions.select(*SOURCE_KEYS, *TIME_ORDER, "dt_ms", "x", "y", vote),
            "phases",
        )
        slicing = Slicing.plan(
            votes, SOURCE_KEYS, TIME_ORDER, before=_VOTERS + 1, after=_VOTERS
        )
        continues_run = is_within_gap(SESSION_GAP_MS) & slicing.lag("draws")
        smoothed = slicing.with_neighbours(
            votes,
            {
                "draws": avg("vote").over(slicing.window.rowsBetween(-_VOTERS, _VOTERS))
                > 0.5
            },
            begins_ms=when(~continues_run.eqNullSafe(True), col("ts_ms")),
        )
        chunk_index = floor_divide(col("ts_ms") - col("run_ms"), self.max_duration_ms)
        first, last = (element_at("path", index) for index in (1, -1))
        return (
            slicing.running_max(smoothed, "run_ms", col("begins_ms"))
            .filter("draws")
            .groupBy(*SOURCE_KEYS, "run_ms", chunk_index)
            .agg(sort_array(collect_list(struct(*TIME_ORDER, "x", "y"))).alias("path"))
            .filter(size("path") >= self.min_points)
            .select(
                first["id"].alias("stroke_id"),
                "source_id",
                last["id"].alias("last_id"),
                timestamp_millis(first["ts_ms"]).alias("start_ts"),
                timestamp_millis(last["ts_ms"]).alias("end_ts"),
                *(col(f"path.{axis}").alias(f"{axis}s") for axis in "xy"),
                lit(None).cast("string").alias("gesture"),
            )
        )

    def _name(self, runs: DataFrame) -> DataFrame:
        strokes = prepare_strokes(stored(runs, "drawing-runs"))
        features = stroke_features(
            strokes, *SOURCE_KEYS, "last_id", "start_ts", "end_ts"
        )
        return _select_recognized_drawings(
            stored(self.shapes.predict(features), "drawings")
        )


def evaluate_agreement(drawings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the gesture annotation count, recall and precision on held-out sources.

    A drawing matches an annotation with the same source and gesture if their temporal intersection
    over union (IoU) exceeds 0.5.
    """
    detected = _in_blocks(drawings.filter(is_held_out("source_id")), "first_id").alias(
        "found"
    )
    annotated = _in_blocks(labels.filter(is_held_out("source_id")), "label_id").alias(
        "marked"
    )
    starts, ends = (
        [col(f"{side}.{bound}_ms") for side in ("found", "marked")]
        for bound in _BOUNDARIES
    )
    overlap = least(*ends) - greatest(*starts)
    union = greatest(*ends) - least(*starts)
    is_match = (col("found.gesture") == col("marked.gesture")) & (2 * overlap > union)
    is_gesture = (col("marked.gesture") != NO_GESTURE) & (starts[1] < ends[1])
    is_covered = ((starts[0] + ends[0]) / 2).between(starts[1], ends[1])

    def count_ids(column: str, condition: Column) -> Column:
        return count_distinct(when(condition, col(column)))

    n_labels = count_ids("label_id", is_gesture)
    n_covered = count_ids("first_id", is_covered)
    return detected.join(annotated, ["source_id", "block"], "full").agg(
        n_labels.alias("n_marks"),
        try_divide(count_ids("label_id", is_match), n_labels).alias("marks_found"),
        try_divide(count_ids("first_id", is_match), n_covered).alias("drawings_right"),
    )


def _select_recognized_drawings(runs: DataFrame) -> DataFrame:
    return runs.filter(col("predicted") != NO_GESTURE).select(
        col("stroke_id").alias("first_id"),
        "source_id",
        "last_id",
        "start_ts",
        "end_ts",
        col("predicted").alias("gesture"),
        "confidence",
    )


def _extract_point_features(points: DataFrame) -> DataFrame:
    """Deduplicate points by timestamp and add rolling-window speed and turn ``features``."""
    slicing = Slicing.plan(
        points, SOURCE_KEYS, ["ts_ms"], before=_REACH + 3, after=_REACH
    )
    motion = {
        "pace": log1p(col("step") * SAMPLE_PERIOD_MS / col("dt_ms")),
        "turn": signed_turn_angle(
            slicing.lag("dx"), slicing.lag("dy"), col("dx"), col("dy")
        ),
    }
    deltas = {
        "surge": sqrt(F.abs(col("pace") - slicing.lag("pace"))),
        "bend": sqrt(F.abs("turn")),
        "wobble": sqrt(F.abs(col("turn") - slicing.lag("turn"))),
    }
    sliced = slicing.overlapping(deduplicate_by_timestamp(points))
    for stage in (*step_stages(slicing), motion, deltas):
        sliced = sliced.withColumns(stage)
    schema = ", ".join(
        f"{name} {dtype}" for name, dtype in sliced.select(*_POINT_COLUMNS).dtypes
    )
    return (
        sliced.sortWithinPartitions(*slicing.partition, *slicing.order)
        .select(*_POINT_COLUMNS, *_MEASURES, IS_OWN_COL)
        .mapInArrow(_add_features_to_batches, f"{schema}, features array<double>")
    )


def _add_features_to_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add features to the rows of sorted slices, dropping the overlap rows.

    The trailing rows of each batch are buffered until their lookahead rows arrive.
    """

    def with_features(rows: pa.RecordBatch, start: int, end: int) -> pa.RecordBatch:
        indices = start + np.flatnonzero(
            rows[IS_OWN_COL][start:end].to_numpy(zero_copy_only=False)
        )
        features = _compute_features(rows, indices)
        offsets = np.arange(len(indices) + 1, dtype=np.int32) * features.shape[1]
        feature_lists = pa.ListArray.from_arrays(offsets, features.ravel())
        return (
            rows.select(_POINT_COLUMNS)
            .take(indices)
            .append_column("features", feature_lists)
        )

    buffer, n_processed = None, 0
    for batch in filter(len, batches):
        rows = batch if buffer is None else pa.concat_batches([buffer, batch])
        n_ready = max(n_processed, len(rows) - _REACH)
        yield with_features(rows, n_processed, n_ready)
        buffer = rows[max(0, n_ready - _REACH) :]
        n_processed = min(n_ready, _REACH)
    if buffer is not None:
        yield with_features(buffer, n_processed, len(buffer))


def _compute_features(rows: pa.RecordBatch, indices: np.ndarray) -> np.ndarray:
    """Compute neighbouring log speeds and rolling statistics for the rows at ``indices``.

    Statistics cover trailing, leading and centred windows. Missing features are filled with -1.
    Spark window aggregates give the same results, but evaluate every frame row by row.
    """
    # Pad between slices with NaN so that no window crosses a slice boundary.
    is_slice_start = rows["dt_ms"].is_null().to_numpy(zero_copy_only=False)
    offsets = np.arange(len(rows)) + _REACH * is_slice_start.cumsum()
    width = offsets[-1] + 1
    values = np.full((len(_MEASURES), width + 2 * _REACH), np.nan)
    values[:, offsets + _REACH] = [
        rows[name].to_numpy(zero_copy_only=False) for name in _MEASURES
    ]
    is_valid = ~np.isnan(values)
    zero_filled = np.nan_to_num(values)

    def shift_by(offset: int) -> slice:
        return slice(_REACH + offset, _REACH + offset + width)

    features = [values[0, shift_by(offset)] for offset in (-1, 0, 1, 2)]
    for start, end in (-_REACH, 0), (1, _REACH), (-_REACH // 2, _REACH // 2):
        sums, counts = np.zeros((2, len(_MEASURES), width))
        (mean, sum_sq_dev), minimum = np.zeros((2, width)), np.nan
        for shifted in map(shift_by, range(start, end + 1)):
            sums += zero_filled[:, shifted]
            counts += is_valid[:, shifted]
            minimum = np.fmin(minimum, values[0, shifted])
            delta = (zero_filled[0, shifted] - mean) * is_valid[0, shifted]
            mean_update = delta / np.maximum(counts[0], 1)
            mean += mean_update
            sum_sq_dev += delta * (delta - mean_update)
        counts[counts == 0] = np.nan
        features += [*(sums / counts), minimum, np.sqrt(sum_sq_dev / counts[0])]
    return np.nan_to_num(np.array(features).T[offsets[indices]], copy=False, nan=-1.0)


def _label_points(points: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each annotated point's ``label``, using the latest annotation if several overlap."""
    phase = clean_label(col("phase"))
    valid_labels = labels.filter(phase.isin(*PHASES)).withColumn("phase", phase)
    return (
        points.withColumn("block", floor_divide(col("ts_ms"), _BLOCK_MS))
        .join(_in_blocks(valid_labels, "label_id", "phase"), ["source_id", "block"])
        .filter(col("ts_ms").between(col("start_ms"), col("end_ms")))
        .groupBy("id")
        .agg(max_by("phase", "label_id").alias("label"))
    )


def _in_blocks(intervals: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode each interval with a valid duration into one row per time bucket it overlaps."""
    start, end = (unix_millis(f"{bound}_ts") for bound in _BOUNDARIES)
    buckets = sequence(floor_divide(start, _BLOCK_MS), floor_divide(end, _BLOCK_MS))
    return intervals.select(
        *SOURCE_KEYS,
        *extra_cols,
        clean_label(col("gesture")).alias("gesture"),
        start.alias("start_ms"),
        end.alias("end_ms"),
        explode(when((end - start).between(0, _MAX_MARK_DURATION_MS), buckets)).alias(
            "block"
        ),
    )
