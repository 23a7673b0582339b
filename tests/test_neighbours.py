"""Tests for distances, ranking and recall in approximate nearest-neighbour queries."""

from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from pointrail.functions.shapes import build_paths
from pointrail.functions.warping import pair_distances
from pointrail.plans.literals import create_local_df
from pointrail.queries import activity, gestures
from pointrail.queries.loading import load_recorded_strokes
from tests import brute_force as brute
from tests.support import rows


def check_ranking(result_rows, ids, exact_scores, k, sign):
    """Validate scores and ranks, then return each row's score and its item's exact k-th best.

    ``sign`` is 1 if lower scores are better and -1 if higher scores are better.
    """
    index_by_id = {item: index for index, item in enumerate(ids)}
    by_item = defaultdict(list)
    for item, rank, neighbour, score in result_rows:
        assert neighbour != item and rank == len(by_item[item]) + 1
        assert score == pytest.approx(
            exact_scores[index_by_id[item], index_by_id[neighbour]], abs=1e-7
        )
        by_item[item].append((sign * score, neighbour))
    k = min(k, len(ids) - 1)
    assert list(by_item) == ids
    assert all(
        ranked == sorted(set(ranked)) and len(ranked) == k
        for ranked in by_item.values()
    )
    kth_best = (
        sign
        * np.sort(sign * exact_scores + np.diag([np.inf] * len(ids)), axis=1)[:, k - 1]
    )
    return np.array(
        [(score, kth_best[index_by_id[item]]) for item, _, _, score in result_rows]
    ).T


def check_stroke_neighbours(result_df, tables):
    ids = brute.load_strokes(tables)[0]
    exact_distances = brute.all_stroke_distances(tables)
    distance, fifth_best = check_ranking(rows(result_df), ids, exact_distances, 5, 1)
    assert (distance <= 1.5 * fifth_best + 1e-6).mean() >= 0.97


def check_source_neighbours(result_df, tables):
    by_source = brute.load_tracks(tables, "points", "id", "source_id")
    heatmaps = [
        Counter((x // 120, y // 120) for x, y, _ in track)
        for track in by_source.values()
    ]
    cells = list(set().union(*heatmaps))
    vectors = np.array(
        [[heatmap[cell] for cell in cells] for heatmap in heatmaps], dtype=float
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity, third_best = check_ranking(
        rows(result_df), list(by_source), vectors @ vectors.T, 3, -1
    )
    assert (similarity >= third_best - 0.1).mean() >= 0.95


def test_similar_strokes(spark, tables):
    check_stroke_neighbours(gestures.similar_strokes_approx(spark, tables), tables)


def test_similar_strokes_recall_is_at_least_90_percent_on_large_dataset(
    spark, large_data_dir
):
    strokes_pdf = load_recorded_strokes(spark, large_data_dir).toPandas()
    paths = dict(
        zip(strokes_pdf["stroke_id"], build_paths(strokes_pdf["xs"], strokes_pdf["ys"]))
    )
    neighbours_df = gestures.similar_strokes_approx(spark, large_data_dir).where(
        "stroke_id % 50 = 0"
    )
    hits = []
    for stroke_id, distances in neighbours_df.toPandas().groupby("stroke_id")[
        "distance"
    ]:
        other_paths = [
            path for other_id, path in paths.items() if other_id != stroke_id
        ]
        exact_distances = pair_distances(
            [paths[stroke_id]] * len(other_paths), other_paths, distances.max() + 1
        )
        hits.extend(distances <= np.sort(exact_distances)[4] + 1e-6)
    assert np.mean(hits) >= 0.9


def generate_random_strokes(spark, n_strokes):
    """Return synthetic random walks as a list of paths and a strokes DataFrame."""
    paths = list(
        np.random.default_rng(0)
        .normal(0, 9, (n_strokes, 80))
        .view(complex)
        .cumsum(axis=1)
    )
    records = [
        (n, path.real.tolist(), path.imag.tolist()) for n, path in enumerate(paths)
    ]
    return paths, create_local_df(
        spark, records, "stroke_id long, xs array<double>, ys array<double>"
    )


def test_similar_sources(spark, tables):
    check_source_neighbours(activity.similar_heatmaps_approx(spark, tables), tables)


def test_similar_sources_with_default_block_size(spark, large_data_dir):
    check_source_neighbours(
        activity.similar_heatmaps_approx(spark, large_data_dir), large_data_dir
    )
