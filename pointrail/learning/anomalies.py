"""Session anomaly scoring against per-source baselines.

Each session has three features: pointer speed, idle ratio, and how much its distribution over
screen cells differs from the baseline. The baseline is leave-one-out, built from the source's
*other* sessions, so an outlier cannot mask itself. Sources with few sessions are shrunk toward a
global prior, and short sessions are allowed a higher variance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    greatest,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from pointrail.defaults import SESSION_GAP_MS, STEP_GAP_MS
from pointrail.functions.geometry import cell_columns
from pointrail.functions.times import SECOND_MS
from pointrail.operators.heatmaps import CELL_KEYS
from pointrail.operators.points import sum_where
from pointrail.operators.runs import with_sessions
from pointrail.plans.joins import join_dimension
from pointrail.plans.slicing import numbered
from pointrail.plans.workspace import materialize

# Minimum standard deviation per feature, applied however uniform the sessions are.
SESSION_FEATURES = {"speed": 0.1, "rest": 0.03, "zones": 0.03}

_ZONE_SIZE = 480
_MOVING_PIXELS = 3

# Weight of the global prior, as an equivalent number of a source's own sessions.
_PRIOR_SESSIONS = 2

# A session of this many points has twice the variance of a very long one.
_SHORT_SESSION_POINTS = 50

_SESSION_KEYS = ["source_id", "session_no"]


def score_session_anomalies(
    points: DataFrame, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Return each session with its features, their baselines and z-scores, and an anomaly rank.

    ``speed`` is the geometric mean in pixels per second while moving, ``rest`` the fraction of
    stationary steps, and ``zones`` the total variation distance between the cell distributions of
    the session and the source's other sessions. ``score`` is the L2 norm of the z-scores, and
    ``main_cause`` the feature that contributes most to it.
    """
    sessions = materialize(_session_features(points, gap_ms))
    scored = sessions.withColumn("weight", _session_weight())
    moments = materialize(scored.groupBy("source_id").agg(*_weighted_moments()))
    global_moments = moments.agg(
        *(F.sum(name).alias(name) for name in moments.columns[1:])
    ).first()
    scored = join_dimension(scored, moments, ["source_id"])
    for feature in SESSION_FEATURES:
        scored = scored.withColumns(_z_score_columns(feature, global_moments))

    z_scores = {feature: zeroifnull(f"{feature}_z") for feature in SESSION_FEATURES}
    contributions = (
        struct(F.abs(z).alias("size"), lit(feature).alias("trait"))
        for feature, z in z_scores.items()
    )
    scored = scored.select(
        *_SESSION_KEYS,
        "start_ts",
        "end_ts",
        "n_points",
        *(
            c
            for feature in SESSION_FEATURES
            for c in (feature, f"usual_{feature}", f"{feature}_z")
        ),
        F.round(sqrt(sum(z * z for z in z_scores.values())), 6).alias("score"),
        greatest(*contributions).getField("trait").alias("main_cause"),
    ).withColumns({"speed": exp("speed"), "usual_speed": exp("usual_speed")})
    to_rank = materialize(scored).withColumn("minus_score", -col("score"))
    return numbered(to_rank, [], ["minus_score", *_SESSION_KEYS], "unusual_rank").drop(
        "minus_score"
    )


def _session_features(points: DataFrame, gap_ms: int) -> DataFrame:
    has_valid_dt = col("dt_ms").between(1, STEP_GAP_MS)
    is_moving = has_valid_dt & (col("step") >= _MOVING_PIXELS)
    cells = materialize(
        with_sessions(points, gap_ms)
        .groupBy(*_SESSION_KEYS, *cell_columns(_ZONE_SIZE))
        .agg(
            count("*").alias("n"),
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            count_if(has_valid_dt).alias("n_timed"),
            count_if(is_moving).alias("n_moving"),
            sum_where(is_moving, log(col("step") * SECOND_MS / col("dt_ms"))).alias(
                "logs"
            ),
        )
    )
    sessions = cells.groupBy(*_SESSION_KEYS).agg(
        F.sum("n").alias("n_points"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
        try_divide(F.sum("logs"), F.sum("n_moving")).alias("speed"),
        (1 - try_divide(F.sum("n_moving"), F.sum("n_timed"))).alias("rest"),
    )
    cell_totals = cells.groupBy("source_id", *CELL_KEYS).agg(
        F.sum("n").alias("n_in_cell")
    )
    source_totals = cells.groupBy("source_id").agg(F.sum("n").alias("n_in_source"))
    visits = cells.select(*_SESSION_KEYS, *CELL_KEYS, "n").join(sessions, _SESSION_KEYS)
    visits = join_dimension(
        join_dimension(visits, cell_totals, ["source_id", *CELL_KEYS]),
        source_totals,
        ["source_id"],
    )

    fraction = col("n") / col("n_points")
    baseline = try_divide(
        col("n_in_cell") - col("n"), col("n_in_source") - col("n_points")
    )
    excess = when(baseline.isNotNull(), greatest(fraction - baseline, lit(0.0)))
    return visits.groupBy(*sessions.columns).agg(F.sum(excess).alias("zones"))


def _session_weight() -> Column:
    return col("n_points") / (col("n_points") + _SHORT_SESSION_POINTS)


def _weighted_moments() -> list[Column]:
    """Build the weighted sums of powers 0, 1 and 2 of each feature, ignoring nulls."""
    return [
        zeroifnull(F.sum(col("weight") * F.pow(feature, power))).alias(
            f"{feature}_{power}"
        )
        for feature in SESSION_FEATURES
        for power in range(3)
    ]


def _z_score_columns(feature: str, global_moments: Row) -> dict[str, Column]:
    """Build a feature's leave-one-out baseline and z-score columns."""
    weight, total, sum_sq = (
        global_moments[f"{feature}_{power}"] or 0.0 for power in range(3)
    )
    prior_mean = total / weight if weight else 0.0
    prior_var = max(sum_sq / weight - prior_mean**2, 0.0) if weight else 0.0

    other_weight, other_total, other_sum_sq = (
        col(f"{feature}_{power}") - zeroifnull(col("weight") * F.pow(feature, power))
        for power in range(3)
    )
    effective_n = other_weight + _PRIOR_SESSIONS
    baseline = (other_total + _PRIOR_SESSIONS * prior_mean) / effective_n
    sum_sq_dev = (
        other_sum_sq - 2 * baseline * other_total + baseline * baseline * other_weight
    )
    variance = (
        sum_sq_dev + _PRIOR_SESSIONS * prior_var
    ) / effective_n + SESSION_FEATURES[feature] ** 2
    z_score = (col(feature) - baseline) / sqrt(variance / col("weight"))
    return {f"usual_{feature}": baseline, f"{feature}_z": z_score}
