"""Random forest classifiers for a stroke's gesture and a source's device type."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count_if,
    least,
    lit,
    log1p,
    pandas_udf,
    stddev_pop,
    when,
)

from pointrail.defaults import SAMPLE_PERIOD_MS
from pointrail.functions.geometry import length
from pointrail.functions.shapes import normalize, resample_by_length, build_paths
from pointrail.learning.holdout import is_held_out, publish_report
from pointrail.operators.motion import kinematics
from pointrail.operators.points import TIME_ORDER
from pointrail.plans.tasks import run_concurrently
from pointrail.plans.workspace import materialize
from pointrail.sources.folders import AppendOnlyFolder
from pointrail.sources.tables import Table

_OUTLINE_POINTS = 33
_HARMONICS = 6


class Classifier:
    """A random forest over a ``features`` array column, saved in a folder with its test report."""

    def __init__(
        self, spark: SparkSession, folder: str, trees: int = 40, depth: int = 8
    ):
        self.spark = spark
        self.trees = trees
        self.depth = depth
        self.versions = AppendOnlyFolder(spark, f"{folder}/model")
        self.report = Table(
            spark, f"{folder}/report", "n_train bigint, n_test bigint, accuracy double"
        )

    def train_and_label(
        self, examples: DataFrame, id_column: str, inference_df: DataFrame | None = None
    ) -> DataFrame:
        """Fit ``label`` on the training split, save the model, and predict for all rows.

        ``split`` marks each row as ``train``, ``test`` or ``unlabeled``. Without training rows, no
        model is fitted and the predictions are null. If ``inference_df`` is given, its rows are
        scored and returned instead, and unlabeled examples need no features.
        """
        split = (
            when(col("label").isNull(), "unlabeled")
            .when(is_held_out(id_column), "test")
            .otherwise("train")
        )
        examples = materialize(examples.withColumn("split", split))
        model = self._fit(examples.where(col("split") == "train"))
        is_test = col("split") == "test"
        metrics = _predict(model, examples.where(col("label").isNotNull())).agg(
            count_if(col("split") == "train").alias("n_train"),
            count_if(is_test).alias("n_test"),
            _conditional_rate(col("predicted") == col("label"), is_test).alias(
                "accuracy"
            ),
        )
        run_concurrently(
            self.spark,
            lambda: self._save(model),
            lambda: publish_report(self.report, metrics),
        )
        return _predict(model, examples if inference_df is None else inference_df)

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add ``predicted`` and ``confidence`` using the latest saved model."""
        versions = self._saved_versions()
        if not versions:
            raise FileNotFoundError(f"No model has been saved in {self.versions.path}")
        return _predict(
            PipelineModel.load(f"{self.versions.path}/{versions[-1]}"), examples
        )

    def _fit(self, train_df: DataFrame) -> PipelineModel | None:
        # Keeping a class for unseen labels lets the forest train even on a single label.
        indexer = StringIndexer(
            inputCol="label", outputCol="class_no", handleInvalid="keep"
        )
        encoder = indexer.fit(train_df)
        if not encoder.labels:
            return None
        forest = RandomForestClassifier(
            featuresCol="vector",
            labelCol="class_no",
            numTrees=self.trees,
            maxDepth=self.depth,
            seed=0,
        ).fit(encoder.transform(_with_feature_vector(train_df)))
        decoder = IndexToString(
            inputCol="prediction", outputCol="predicted", labels=encoder.labels
        )
        return PipelineModel([forest, decoder])

    def _save(self, model: PipelineModel | None) -> None:
        if model is not None:
            versions = self._saved_versions()
            next_version = (
                int(versions[-1].removeprefix("version-")) + 1 if versions else 0
            )
            with self.versions.adding(f"version-{next_version:06d}") as staging_path:
                model.save(staging_path)

    def _saved_versions(self) -> list[str]:
        return self.versions.find("version-*", r"(version-\d+)")


def stroke_features(strokes: DataFrame, *extra_cols: str) -> DataFrame:
    """Extract ``features`` from prepared strokes, invariant to speed, direction and start point."""

    @pandas_udf("array<double>")
    def extract(xs: pd.Series, ys: pd.Series) -> pd.Series:
        outlines = [
            resample_by_length(path, _OUTLINE_POINTS) for path in build_paths(xs, ys)
        ]
        return pd.Series(list(_outline_features(normalize(np.transpose(outlines))).T))

    return strokes.select(
        "stroke_id", *extra_cols, "label", extract("xs", "ys").alias("features")
    )


def movement_features(points: DataFrame) -> DataFrame:
    """Aggregate movement ``features`` per source for device classification.

    A pen jitters at rest while a mouse does not, a touchpad takes longer than a mouse to complete
    a movement, and a script moves at constant velocity.
    """
    step, abs_turn = col("step"), F.abs("turn")
    prev_step = length(col("prev_dx"), col("prev_dy"))
    velocity_change = length(col("dx") - col("prev_dx"), col("dy") - col("prev_dy"))
    has_valid_dt = col("dt_ms").between(1, 2 * SAMPLE_PERIOD_MS)
    is_moving = has_valid_dt & (step >= 3) & (prev_step >= 3)
    is_fast_straight = is_moving & (step + prev_step >= 80) & (abs_turn < 0.5)
    speed_change = F.abs(log1p(step) - log1p(prev_step))
    features = [
        _conditional_rate(step == 0, has_valid_dt),
        _conditional_rate((step > 0) & (step < 3), has_valid_dt),
        _conditional_rate(step > 0, has_valid_dt & (step < 3)),
        _conditional_rate(velocity_change < 1.5, is_fast_straight),
        *(
            _conditional_rate(speed_change > cutoff, is_fast_straight)
            for cutoff in (0.1, 0.4, 0.8, 1.3)
        ),
        *(_conditional_rate(speed_change > cutoff, is_moving) for cutoff in (0.4, 1.3)),
        avg(when(is_fast_straight, speed_change)),
        avg(when(is_fast_straight, abs_turn)),
        avg(when(is_moving, abs_turn)),
        avg(when(is_moving, log1p(step))),
        stddev_pop(when(is_moving, log1p(step))),
    ]
    return (
        kinematics(points, TIME_ORDER)
        .groupBy("source_id")
        .agg(
            array(*(coalesce(value, lit(-1.0)) for value in features)).alias("features")
        )
    )


def _outline_features(outlines: np.ndarray) -> np.ndarray:
    """Compute one column of shape features for each column of evenly spaced points."""
    steps = np.diff(outlines, axis=0)
    radius = np.abs(outlines)
    turns = np.angle(steps[1:] * steps[:-1].conj())
    two_step_turns = np.abs(turns[1:] + turns[:-1])
    # Reversing a closed outline swaps each harmonic with its negative frequency; shifting the
    # start point changes only their phases.
    spectrum = np.abs(np.fft.fft(outlines[:-1], axis=0))
    harmonics = np.sort(
        [spectrum[1 : _HARMONICS + 1], spectrum[: -_HARMONICS - 1 : -1]], axis=0
    )
    headings = [
        np.exp(1j * order * np.angle(steps)).mean(axis=0) for order in (1, 2, 3, 4)
    ]
    features = np.vstack(
        [
            *harmonics,
            np.abs(headings),
            [headings[1].real, headings[1].imag, headings[3].real],
            np.quantile(radius, (0, 0.25, 0.5, 0.75, 1), axis=0),
            np.quantile(two_step_turns, (0.1, 0.3, 0.5, 0.7, 0.9, 1), axis=0),
            np.sort(radius[[0, -1]], axis=0),
            [np.abs(steps).sum(axis=0), np.abs(outlines[-1] - outlines[0])],
            [np.abs(turns.sum(axis=0)), np.abs(turns).sum(axis=0)],
        ]
    )
    # Round off floating-point noise between batches so duplicate strokes get identical features.
    return features.round(6)


def _predict(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    cols = examples.drop("features").columns
    if model is None:
        return examples.selectExpr(
            *cols, "string(NULL) AS predicted", "double(NULL) AS confidence"
        )
    confidence = least(array_max(vector_to_array(col("probability"))), lit(1.0))
    scored = model.transform(_with_feature_vector(examples))
    return scored.select(*cols, "predicted", confidence.alias("confidence"))


def _with_feature_vector(examples: DataFrame) -> DataFrame:
    return examples.withColumn("vector", array_to_vector(col("features")))


def _conditional_rate(condition: Column, row_filter: Column) -> Column:
    return avg(when(row_filter, condition.cast("double")))
