"""Next-position forecasting, so that a live view can compensate for pointer sampling latency.

The next step is a weighted sum of the last three steps and of the last step rotated by its own
turn angle. Each regime, a speed and acceleration bucket, has its own weights. They minimise the
mean error in pixels by iteratively reweighted least squares (IRLS). Spark aggregates the normal
equations, whose size per regime is independent of the data volume.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    least,
    lit,
    pandas_udf,
    struct,
)

from pointrail.functions.geometry import length
from pointrail.learning.holdout import is_held_out, publish_report
from pointrail.operators.points import SOURCE_KEYS, TIME_ORDER
from pointrail.plans.literals import create_local_df
from pointrail.plans.slicing import Slicing
from pointrail.plans.workspace import cached
from pointrail.sources.tables import Table

# Longer steps are jumps or glitches and are ignored as predictors. Errors are capped at this value.
MAX_ERROR = 500.0

_SPEED_BANDS = (0.5, 3.0, 10.0, 30.0, 100.0, MAX_ERROR)
_ACCELERATION_BANDS = (0.5, 0.85, 1.2, 2.0)
_N_REGIMES = (len(_SPEED_BANDS) + 1) * (len(_ACCELERATION_BANDS) + 1)
_MODEL_SCHEMA = "regime int, weights array<double>"

# Current and lagged coordinates, newest first.
_N_LAGS = 4
_COORDINATE_COLUMNS = [
    "x",
    "y",
    *(f"back{n}_{a}" for n in range(1, _N_LAGS + 1) for a in "xy"),
]

# Regularise regimes with little data toward repeating the last step.
_PRIOR_WEIGHTS = np.array([1.0, 0.0, 0.0, 0.0])
_PRIOR_STRENGTH = 20.0
_N_TERMS = len(_PRIOR_WEIGHTS)


class Forecaster:
    """A linear model per regime, saved in a folder with its test report."""

    def __init__(self, spark: SparkSession, folder: str, passes: int = 2):
        self.spark, self.passes = spark, passes
        self.model = Table(spark, f"{folder}/model", _MODEL_SCHEMA)
        self.report = Table(
            spark,
            f"{folder}/report",
            "n_test bigint, model_error double, baseline_error double",
        )

    def train_and_test(self, points: DataFrame) -> DataFrame:
        """Fit on the training sources, save the model, and forecast the held-out sources' points.

        The report compares the mean error with a baseline that predicts the previous position.
        """
        history = _with_lagged_positions(points)
        weights = self._fit(history.where(~is_held_out("source_id")))
        self.model.replace(
            create_local_df(
                self.spark, list(enumerate(weights)), _MODEL_SCHEMA
            ).coalesce(1)
        )

        def mean_error(prefix: str) -> Column:
            error = length(
                *(col(axis).cast("double") - col(prefix + axis) for axis in "xy")
            )
            return avg(least(error, lit(MAX_ERROR)))

        forecasts = _forecast(history.where(is_held_out("source_id")), weights)
        metrics = forecasts.agg(
            count("*").alias("n_test"),
            mean_error("predicted_").alias("model_error"),
            mean_error("back1_").alias("baseline_error"),
        )
        publish_report(self.report, metrics)
        return _select_output_columns(forecasts)

    def predict(self, points: DataFrame) -> DataFrame:
        """Forecast every point that has at least two preceding points, using the saved model."""
        rows = self.model.read().orderBy("regime").limit(_N_REGIMES).collect()
        if not rows:
            raise FileNotFoundError(
                f"No model has been saved in {self.model.folder.path}"
            )
        return _select_output_columns(
            _forecast(
                _with_lagged_positions(points), np.array([row.weights for row in rows])
            )
        )

    def _fit(self, history: DataFrame) -> np.ndarray:
        weights = np.tile(_PRIOR_WEIGHTS, (_N_REGIMES, 1))
        with cached(history.select(*_COORDINATE_COLUMNS)) as train_df:
            for _ in range(self.passes):
                equations = _normal_equations(train_df, weights)
                weights = np.linalg.solve(
                    equations[..., :-1] + _PRIOR_STRENGTH * np.eye(_N_TERMS),
                    equations[..., -1:] + _PRIOR_STRENGTH * _PRIOR_WEIGHTS[:, None],
                )[..., 0]
        return weights


def _with_lagged_positions(points: DataFrame) -> DataFrame:
    """Add four lagged positions, dropping points with fewer than two preceding points.

    Missing lags are filled with the oldest available position.
    """
    slicing = Slicing.plan(points, SOURCE_KEYS, TIME_ORDER, before=_N_LAGS)
    lags = {
        f"back{n}_{a}": slicing.lag(a, n) for n in range(1, _N_LAGS + 1) for a in "xy"
    }
    fill_stages = (
        {f"back{n}_{a}": coalesce(f"back{n}_{a}", f"back{n - 1}_{a}") for a in "xy"}
        for n in range(3, _N_LAGS + 1)
    )
    return slicing.with_neighbours(points, lags, *fill_stages).where(
        col("back2_x").isNotNull()
    )


def _to_complex_positions(coordinates: pd.DataFrame) -> np.ndarray:
    """Convert alternating x and y columns to a complex array with one row per column pair."""
    values = coordinates.to_numpy(float).T
    return values[::2] + 1j * values[1::2]


def _regimes_and_terms(lagged_positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute each point's regime and regression terms from its lagged positions, newest first."""
    steps = lagged_positions[:-1] - lagged_positions[1:]
    speed, prev_speed = np.abs(steps[:2])
    accel_bucket = np.searchsorted(
        _ACCELERATION_BANDS, speed / np.maximum(prev_speed, 0.5)
    )
    regime = (
        np.searchsorted(_SPEED_BANDS, speed) * (len(_ACCELERATION_BANDS) + 1)
        + accel_bucket
    )
    lag1, lag2, lag3 = np.where(np.abs(steps) <= MAX_ERROR, steps, 0)
    turn = lag1 * lag2.conj()
    return regime, np.transpose(
        [lag1, lag2, lag3, lag1 * turn / np.maximum(np.abs(turn), 1)]
    )


def _normal_equations(train_df: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Aggregate the normal equations per regime, weighting each point by 1 / its current error."""

    def partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = np.zeros((_N_REGIMES, _N_TERMS, _N_TERMS + 1))
        for positions in map(_to_complex_positions, batches):
            (regime, terms), step = (
                _regimes_and_terms(positions[1:]),
                positions[0] - positions[1],
            )
            error = np.abs(step - (terms * weights[regime]).sum(axis=1))
            weighted = (
                terms.conj() * ((error < MAX_ERROR) / np.maximum(error, 1))[:, None]
            )
            augmented = np.column_stack([terms, step])
            for index in np.unique(regime):
                totals[index] += (
                    weighted[regime == index].T @ augmented[regime == index]
                ).real
        yield pd.DataFrame({"entry": np.arange(totals.size), "total": totals.ravel()})

    grouped = train_df.mapInPandas(partial_sums, "entry bigint, total double").groupBy(
        "entry"
    )
    entry, total = (column.to_numpy() for column in grouped.sum("total").toArrow())
    size = _N_REGIMES * _N_TERMS * (_N_TERMS + 1)
    return np.bincount(entry, total, size).reshape(_N_REGIMES, _N_TERMS, -1)


def _forecast(history: DataFrame, weights: np.ndarray) -> DataFrame:
    @pandas_udf("predicted_x double, predicted_y double")
    def predict(coordinates: pd.DataFrame) -> pd.DataFrame:
        lagged_positions = _to_complex_positions(coordinates)
        regime, terms = _regimes_and_terms(lagged_positions)
        position = lagged_positions[0] + (terms * weights[regime]).sum(axis=1)
        return pd.DataFrame(
            {"predicted_x": position.real, "predicted_y": position.imag}
        )

    predictions = history.withColumn(
        "forecast", predict(struct(*_COORDINATE_COLUMNS[2:]))
    )
    return predictions.select(*history.columns, "forecast.*")


def _select_output_columns(forecasts: DataFrame) -> DataFrame:
    return forecasts.select("id", "source_id", "x", "y", "predicted_x", "predicted_y")
