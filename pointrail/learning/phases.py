"""Unsupervised segmentation of paths into resting, aiming, drifting and drawing.

Each point has three rolling-window features: log speed (``pace``), change in speed (``surge``) and
change in turn angle (``wobble``). Spark aggregates them into a fixed-size histogram, to which a
four-component Gaussian mixture is fitted. The fit starts from a rough prior for each phase, which
identifies the components and has less influence as the data grows.

Point-level accuracy against human labels is about 75%, and a third of the drawing points are
missed. Where manual annotations exist, :mod:`pointrail.learning.drawings` trains on them.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    log1p,
    max_by,
    min_by,
    rint,
    sqrt,
    struct,
    timestamp_millis,
    when,
    zeroifnull,
)

from pointrail.defaults import SAMPLE_PERIOD_MS, STEP_GAP_MS
from pointrail.functions.geometry import signed_turn_angle
from pointrail.operators.points import (
    SOURCE_KEYS,
    TIME_ORDER,
    step_stages,
    sum_where,
    is_within_gap,
)
from pointrail.plans.literals import create_local_df
from pointrail.plans.slicing import Slicing
from pointrail.plans.workspace import materialize
from pointrail.sources.tables import Table

# Upper bound per feature; the histogram divides each range into _BINS bins.
_FEATURES = {"pace": 6.0, "surge": 1.0, "wobble": 1.0}
_BINS = 25

# Prior means and standard deviations of the features. A resting pointer barely moves; aiming speeds
# up and slows down along a smooth line; drifting is slow and erratic; drawing has a steady speed.
_PRIOR_PARAMS = {
    "resting": ((0.2, 0.2, 0.2), (0.5, 0.35, 0.45)),
    "aiming": ((3.6, 0.75, 0.3), (0.8, 0.12, 0.15)),
    "drifting": ((2.0, 0.5, 0.8), (0.8, 0.1, 0.12)),
    "drawing": ((2.9, 0.3, 0.5), (0.6, 0.1, 0.22)),
}
# Weight of each phase's prior, in pseudo-observations.
_PRIOR_POINTS = 1_000
# Smooth each component by this many bins, or resting would collapse onto the stationary points.
_SMOOTHING_BINS = 2
_EM_ITERATIONS = 30

# Favour drawing: a false negative loses a gesture, while a false positive only adds matching work.
_DRAWING_BIAS = 4.0

# Window radius, in rows, for both feature extraction and the vote on a point's phase.
_WINDOW_RADIUS = 3

_MODEL_SCHEMA = "phase string, share double, means array<double>, spreads array<double>"


class PhaseModel:
    """A Gaussian mixture model of movement phases, saved as a table in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.model = Table(spark, f"{folder}/model", _MODEL_SCHEMA)

    def train_and_divide(self, points: DataFrame) -> DataFrame:
        """Fit and save the model, then segment the same points as :meth:`divide` would."""
        slicing = _plan_slicing(points)
        features_df = materialize(_extract_point_features(points, slicing))
        bins = (
            rint(col(name) / cap * _BINS) * cap / _BINS
            for name, cap in _FEATURES.items()
        )
        *features, counts = (
            c.to_numpy() for c in features_df.groupBy(*bins).count().toArrow()
        )
        components = _fit_mixture(np.transpose(features), counts)
        self.model.replace(
            create_local_df(self.spark, components, _MODEL_SCHEMA).coalesce(1)
        )
        return _stretches(features_df, slicing, components)

    def divide(self, points: DataFrame) -> DataFrame:
        """Return one row per segment of consecutive same-phase points, using the saved model.

        Every point belongs to exactly one segment. A gap in the recording always ends a segment.
        """
        components = self.model.read().limit(len(_PRIOR_PARAMS)).collect()
        if not components:
            raise FileNotFoundError(
                f"No model has been saved in {self.model.folder.path}"
            )
        slicing = _plan_slicing(points)
        return _stretches(_extract_point_features(points, slicing), slicing, components)


def _plan_slicing(points: DataFrame) -> Slicing:
    return Slicing.plan(
        points,
        SOURCE_KEYS,
        TIME_ORDER,
        before=2 * _WINDOW_RADIUS + 1,
        after=2 * _WINDOW_RADIUS,
    )


def _extract_point_features(points: DataFrame, slicing: Slicing) -> DataFrame:
    """Compute each point's step length and rolling-window features."""

    def moving_avg(value: Column | str, start: int, end: int) -> Column:
        return avg(value).over(slicing.window.rowsBetween(start, end))

    # Clip deltas and take square roots before averaging to limit the effect of a corner or glitch.
    def clipped_sqrt(delta: Column) -> Column:
        return sqrt(when(F.abs(delta) > 1, 1.0).otherwise(F.abs(delta)))

    has_valid_dt = col("dt_ms").between(1, STEP_GAP_MS)
    motion = {
        "speed": when(has_valid_dt, col("step") * SAMPLE_PERIOD_MS / col("dt_ms")),
        "turn": signed_turn_angle(
            slicing.lag("dx"), slicing.lag("dy"), col("dx"), col("dy")
        ),
    }
    deltas = {
        "surge": log1p(moving_avg("speed", 0, _WINDOW_RADIUS - 1))
        - log1p(moving_avg("speed", -_WINDOW_RADIUS, -1)),
        "wobble": col("turn") - slicing.lag("turn"),
    }
    per_step = {
        "pace": log1p("speed"),
        **{name: clipped_sqrt(col(name)) for name in deltas},
    }
    features = {
        name: least(
            zeroifnull(moving_avg(name, -_WINDOW_RADIUS, _WINDOW_RADIUS)), lit(cap)
        )
        for name, cap in _FEATURES.items()
    }
    stages = *step_stages(slicing), motion, deltas, per_step
    return slicing.with_neighbours(points, *stages, **features).select(
        "source_id", "id", "ts_ms", "dt_ms", "step", *features
    )


def _fit_mixture(features: np.ndarray, counts: np.ndarray) -> list[tuple]:
    """Run expectation-maximisation on histogram bins, with the prior as pseudo-observations."""
    means, stds = (np.array(params) for params in zip(*_PRIOR_PARAMS.values()))
    prior_sums = _PRIOR_POINTS * means
    prior_sum_sq = _PRIOR_POINTS * (means**2 + stds**2)
    smoothing = _SMOOTHING_BINS / _BINS * np.array(list(_FEATURES.values()))
    sizes = np.ones(len(_PRIOR_PARAMS))
    for _ in range(_EM_ITERATIONS):
        sq_distance = (((features[:, None] - means) / stds) ** 2).sum(axis=2)
        density = sizes / stds.prod(axis=1) * np.exp(-sq_distance / 2)
        soft_counts = (density * (counts / density.sum(axis=1))[:, None]).T
        sizes = soft_counts.sum(axis=1) + _PRIOR_POINTS
        means = (soft_counts @ features + prior_sums) / sizes[:, None]
        variances = (soft_counts @ features**2 + prior_sum_sq) / sizes[
            :, None
        ] - means**2
        stds = np.sqrt(variances + smoothing**2)
    return list(zip(_PRIOR_PARAMS, sizes / sizes.sum(), means, stds))


def _stretches(features_df: DataFrame, slicing: Slicing, components: list) -> DataFrame:
    densities = {}
    for phase, mixture_weight, means, stds in components:
        terms = (
            f"pow(({name} - {m}D) / {s}D, 2)"
            for name, m, s in zip(_FEATURES, means, stds)
        )
        weight = (
            mixture_weight
            / np.prod(stds)
            * (_DRAWING_BIAS if phase == "drawing" else 1)
        )
        densities[phase] = expr(f"{weight}D * exp(-({' + '.join(terms)}) / 2)")
    total = expr(" + ".join(densities))
    probs = features_df.withColumns(densities).withColumns(
        {p: col(p) / total for p in densities}
    )

    vote_window = slicing.window.rowsBetween(-_WINDOW_RADIUS, _WINDOW_RADIUS)
    votes = (
        struct(F.sum(phase).over(vote_window).alias("votes"), lit(phase).alias("name"))
        for phase in densities
    )
    labelled = slicing.with_neighbours(
        probs,
        {"phase": greatest(*votes).getField("name")},
        starts=~(is_within_gap(STEP_GAP_MS) & (col("phase") == slicing.lag("phase"))),
    )
    return (
        slicing.running_sum(labelled, "stretch_no", col("starts").cast("long"))
        .groupBy("source_id", "stretch_no", "phase")
        .agg(
            min_by("id", struct(*TIME_ORDER)).alias("first_id"),
            max_by("id", struct(*TIME_ORDER)).alias("last_id"),
            timestamp_millis(F.min("ts_ms")).alias("start_ts"),
            timestamp_millis(F.max("ts_ms")).alias("end_ts"),
            count("*").alias("n_points"),
            sum_where(is_within_gap(STEP_GAP_MS), "step").alias("distance"),
        )
    )
