"""Pointer transitions between heatmap cells, and PageRank over the transition graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pointrail.defaults import CELL_SIZE, SESSION_GAP_MS
from pointrail.functions.geometry import cell_index
from pointrail.operators.heatmaps import CELL_KEYS
from pointrail.operators.points import TIME_ORDER, compute_steps, is_within_gap
from pointrail.plans.workspace import scratch, stored

_FROM = ["from_x", "from_y"]
_TO = ["to_x", "to_y"]
_STEPS_PER_ROUND = 6


def cell_transitions(
    points: DataFrame, cell_size: int = CELL_SIZE, gap_ms: int = SESSION_GAP_MS
) -> DataFrame:
    """Compute the move count and transition probability for each pair of distinct cells."""
    coordinate_aliases = zip(("prev_x", "prev_y", "x", "y"), _FROM + _TO)
    transitions = (
        compute_steps(points, TIME_ORDER)
        .filter(is_within_gap(gap_ms))
        .select(
            *(
                cell_index(coordinate, cell_size).alias(name)
                for coordinate, name in coordinate_aliases
            )
        )
        .filter((col("from_x") != col("to_x")) | (col("from_y") != col("to_y")))
        .groupBy(*_FROM, *_TO)
        .agg(count("*").alias("n_moves"))
    )
    outgoing_totals = transitions.groupBy(*_FROM).agg(
        F.sum("n_moves").alias("n_leaving")
    )
    return transitions.join(outgoing_totals, _FROM, "left").select(
        *transitions.columns, (col("n_moves") / col("n_leaving")).alias("probability")
    )


def flow_rank(
    transitions: DataFrame, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute the PageRank of each cell in ``transitions``. The scores sum to 1.

    Scores are proportional to the visit counts of random walks that start once from every cell
    and terminate instead of teleporting. This needs no normalisation between steps, so each round
    of several steps runs as one query that also collects its convergence metrics. The L1 error
    is at most roughly ``tolerance``.
    """
    decay = damping**_STEPS_PER_ROUND
    metrics = (
        F.sum("visits").alias("total"),
        F.sum(F.abs(col("visits") - col("before"))).alias("change"),
    )
    with scratch(transitions.sparkSession, "flow-rank") as store:
        edges = store(transitions.select(*_FROM, *_TO, "probability"))
        cells = edges.select(*_FROM).union(edges.select(*_TO)).distinct()
        base_visits = store(cells.withColumn("visits", lit(1 - damping)))
        visits, total = base_visits.withColumn("visits", lit(1.0)), 1.0
        max_rounds = (
            0
            if base_visits.isEmpty()
            else math.ceil(math.log(tolerance / 4, decay)) + 1
        )
        for _ in range(max_rounds):
            prev_visits, observation = (
                visits.withColumnRenamed("visits", "before"),
                Observation(),
            )
            for _ in range(_STEPS_PER_ROUND):
                visits = _pagerank_step(visits, edges, base_visits, damping)
            visits = store(
                visits.join(prev_visits, _FROM)
                .observe(observation, *metrics)
                .drop("before")
            )
            total, delta = observation.get["total"], observation.get["change"]
            if delta * decay <= tolerance * total * (1 - decay):
                break
        scores = visits.select(*_FROM, col("visits") / total).toDF(*CELL_KEYS, "score")
        return stored(scores, "flow-scores")


def _pagerank_step(
    visits: DataFrame, edges: DataFrame, base_visits: DataFrame, damping: float
) -> DataFrame:
    edge_contribution = damping * col("visits") * col("probability")
    contributions = base_visits.union(
        edges.join(visits, _FROM).select(*_TO, edge_contribution)
    )
    return contributions.groupBy(*_FROM).agg(F.sum("visits").alias("visits"))
