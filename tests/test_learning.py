"""Tests for model quality on held-out data, model invariants and reuse of saved models."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from pointrail.functions.shapes import build_paths
from pointrail.functions.warping import pairwise_lower_bounds, pair_distances
from pointrail.learning import anomalies, phases
from pointrail.operators.detection import detect_gestures
from pointrail.operators.templates import TEMPLATES_SCHEMA, load_templates
from pointrail.plans.joins import union_all
from pointrail.plans.literals import create_local_df
from pointrail.queries import gestures
from pointrail.sources.tables import Table
from tests.awkward import circle
from tests.support import create_points_df, rows


def assign_split(key, label):
    return "unlabeled" if label is None else "train" if key % 5 else "test"


def compute_test_accuracy(predictions):
    return np.mean([row[2] == row[3] for row in predictions if row[1] == "test"])


def make_stroke_row(stroke_id, label, path):
    return stroke_id, 1, None, label, [x for x, _ in path], [y for _, y in path]


def generate_circle_strokes(spark, n_strokes):
    """Generate synthetic circles with different start angles, so all pairs are far apart."""
    turns = np.arange(n_strokes)[:, None] / n_strokes + np.linspace(0, 1, 20)
    paths = 100 * np.exp(2j * np.pi * turns)
    strokes = [
        (n, path.real.tolist(), path.imag.tolist()) for n, path in enumerate(paths)
    ]
    return create_local_df(
        spark, strokes, "stroke_id long, xs array<double>, ys array<double>"
    )


@pytest.mark.parametrize("scale", [0, 1, 100, 1e6])
def test_pairwise_lower_bounds_are_valid_and_tight(scale):
    rng = np.random.default_rng(0)
    sizes = [1, 2, 129, 600, *rng.integers(3, 70, 70)]
    paths = [scale * rng.uniform(-1, 1, 2 * size).view(complex) for size in sizes]
    distances = pair_distances([left for left in paths[:40] for _ in paths], paths * 40)
    lower_bounds = pairwise_lower_bounds(paths[:40], paths).ravel()
    assert (lower_bounds <= distances).all() and (
        lower_bounds >= 0.99 * distances
    ).all()


def test_phase_prior_influence_decreases_with_sample_size():
    centres = 0.9 * np.array([means for means, _ in phases._PRIOR_PARAMS.values()])
    small_sample_error, large_sample_error = (
        np.abs(
            [means for _, _, means, _ in phases._fit_mixture(centres, np.full(4, n))]
            - centres
        )
        for n in (10, 10**9)
    )
    assert small_sample_error.max() > 0.3 and large_sample_error.max() < 0.01


def test_injected_anomalies_rank_highest_with_correct_cause(spark):
    normal_path = circle(100)
    anomalous_paths = {
        "speed": circle(6)[:5] * 20,
        "rest": [point for point in normal_path for _ in range(8)],
        "zones": [(x + 3_000, y) for x, y in normal_path],
    }
    source_dfs = []
    for source_id, anomalous_path in enumerate(anomalous_paths.values()):
        sessions = [normal_path] * 6 + [anomalous_path] + [normal_path] * 3
        path = [
            (n * 10**6 + i * 100, *p)
            for n, s in enumerate(sessions)
            for i, p in enumerate(s)
        ]
        source_dfs.append(create_points_df(spark, path, source_id))
    top_df = anomalies.score_session_anomalies(union_all(source_dfs)).filter(
        col("unusual_rank") <= 3
    )
    expected = [
        (source_id, 7, cause) for source_id, cause in enumerate(anomalous_paths)
    ]
    assert rows(top_df, "source_id", "session_no", "main_cause") == expected
