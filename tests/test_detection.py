"""Tests for gesture matching over sliding windows of continuous paths."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import unix_micros

from pointrail.operators import detection
from pointrail.operators.templates import (
    Template,
    calibrated_templates,
    literal_templates,
)
from pointrail.operators.windows import trajectory_windows
from pointrail.plans.literals import create_local_df
from pointrail.queries import gestures
from pointrail.queries.loading import load_archived_points, load_user_templates
from tests import brute_force as brute
from tests.awkward import circle, square, zigzag
from tests.support import assert_rows, create_points_df, rows

STATIONARY_PATH = [(640, 360)] * 50


def load_archive_tracks(data_dir):
    return brute.load_tracks(data_dir, "points", "id, epoch_us(ts)", "id")


def test_every_window_is_scored_against_every_template(spark, tables):
    scored_windows = brute.score_windows(
        load_archive_tracks(tables), brute.LITERAL_TEMPLATES.values()
    )
    expected = [
        (window[-1][2], name, source_id, float(distance))
        for source_id, _, window, distances in scored_windows
        for name, distance in zip(brute.LITERAL_TEMPLATES, distances)
    ]
    assert_rows(gestures.dtw_template_scores(spark, tables), expected)


@pytest.mark.parametrize(
    "query, templates",
    [
        (gestures.gesture_threshold, brute.LITERAL_TEMPLATES),
        (gestures.gesture_detect_calibrated, brute.CALIBRATED_TEMPLATES),
    ],
)
def test_detection_returns_windows_below_threshold(spark, tables, query, templates):
    expected = [
        (window[-1][2], source_id, window[-1][3], name, distance, 1 - distance / 1000)
        for source_id, _, window, name, distance in brute.find_matches(
            load_archive_tracks(tables), templates
        )
    ]
    assert expected
    assert_rows(query(spark, tables).withColumn("ts", unix_micros("ts")), expected)


def test_events_use_timestamp_of_last_point(spark, awkward_dir):
    expected = [
        (window[-1][2], source_id, "gesture", name, window[-1][3] // 1000)
        for source_id, _, window, name, _ in brute.find_matches(
            load_archive_tracks(awkward_dir), brute.LITERAL_TEMPLATES
        )
    ]
    assert_rows(gestures.gesture_events(spark, awkward_dir), expected)


def expected_spotted_gestures(data_dir):
    candidates = [
        (source_id, (round(distance, 6), end, size), window, name, distance)
        for size in (35, 50, 70)
        for source_id, end, window, name, distance in brute.find_matches(
            load_archive_tracks(data_dir), brute.CALIBRATED_TEMPLATES, size
        )
    ]
    best_key_by_point = {}
    for _, sort_key, window, _, _ in candidates:
        for point in window:
            best_key_by_point[point[2]] = min(
                sort_key, best_key_by_point.get(point[2], sort_key)
            )
    return [
        (window[-1][2], source_id, window[0][2], len(window), name, distance)
        for source_id, sort_key, window, name, distance in candidates
        if all(best_key_by_point[point[2]] == sort_key for point in window)
    ]


def test_spotting_keeps_best_of_overlapping_matches(spark, tables):
    assert_rows(
        gestures.gesture_spotting(spark, tables), expected_spotted_gestures(tables)
    )


def test_spotting_resolves_overlaps_across_block_boundaries(spark, awkward_dir):
    points_df = load_archived_points(spark, awkward_dir)
    matches_df = detection.spot_gestures(
        points_df, calibrated_templates(), block_points=16
    )
    assert_rows(matches_df, expected_spotted_gestures(awkward_dir))


def expected_top_k_occurrences(data_dir, k):
    template_ids, _, paths = brute.load_template_library(data_dir)
    scored_windows = brute.score_windows(load_archive_tracks(data_dir), paths)
    expected = []
    for idx, template_id in enumerate(template_ids):
        ranked = sorted(
            (round(d[idx], 6), w[-1][2], s, d[idx]) for s, _, w, d in scored_windows
        )
        best_by_source = {}
        for _, last_id, source_id, distance in ranked:
            best_by_source.setdefault(source_id, (source_id, last_id, float(distance)))
        expected += [
            (template_id, n + 1, *match)
            for n, match in enumerate(list(best_by_source.values())[:k])
        ]
    return expected


def test_search_returns_best_window_of_top_k_sources(spark, tables):
    assert_rows(
        gestures.template_search(spark, tables), expected_top_k_occurrences(tables, 10)
    )


def test_search_is_exact_under_aggressive_pruning(spark, small_data_dir):
    inputs = load_archived_points(spark, small_data_dir), load_user_templates(
        spark, small_data_dir
    )
    assert_rows(
        detection.search_templates(*inputs, k=1),
        expected_top_k_occurrences(small_data_dir, 1),
    )


def test_stationary_pointer_matches_zigzag_only_with_literal_templates(spark):
    points_df = create_points_df(spark, STATIONARY_PATH)
    scores = dict(
        rows(
            detection.score_windows(points_df, literal_templates()),
            "gesture",
            "distance",
        )
    )
    assert scores["circle"] == pytest.approx(5000)
    assert scores["zigzag"] == pytest.approx(858.38, abs=0.01)
    assert rows(
        detection.detect_gestures(points_df, literal_templates()), "gesture"
    ) == [("zigzag",)]
    assert detection.detect_gestures(points_df, calibrated_templates()).isEmpty()


def test_calibrated_templates_recognise_all_three_shapes(spark):
    points_df = create_points_df(spark, circle() + square() + zigzag())
    gesture_by_id = dict(
        rows(
            detection.detect_gestures(points_df, calibrated_templates()),
            "id",
            "gesture",
        )
    )
    assert [gesture_by_id[50], gesture_by_id[100], gesture_by_id[150]] == [
        "circle",
        "square",
        "zigzag",
    ]


def test_trajectory_windows_returns_coordinate_arrays(spark):
    windows_df = trajectory_windows(
        create_points_df(spark, [(1, -1), (2, -2), (3, -3)]), size=2
    )
    assert rows(windows_df, "first_id", "xs", "ys") == [
        (1, [1, 2], [-1, -2]),
        (2, [2, 3], [-2, -3]),
    ]


def test_incomplete_window_is_not_scored(spark):
    assert detection.score_windows(
        create_points_df(spark, STATIONARY_PATH[:49]), literal_templates()
    ).isEmpty()


def test_threshold_is_exclusive_and_ties_break_by_template_order(spark):
    points_df = create_points_df(spark, STATIONARY_PATH)
    offset_path = np.array([20 + 0j])
    assert detection.detect_gestures(
        points_df, [Template(0, "a", offset_path)]
    ).isEmpty()
    tied_templates = [
        Template(n, name, offset_path, threshold=4000) for n, name in enumerate("ab")
    ]
    matches_df = detection.detect_gestures(points_df, tied_templates)
    assert rows(matches_df, "gesture", "distance", "confidence") == [
        ("a", 1000.0, 0.75)
    ]


@pytest.mark.parametrize("block_points", [7, 64, 10_000])
def test_non_overlapping_matches_equal_greedy_scan_per_source(spark, block_points):
    rng = random.Random(3)
    densities = {1: 1.0, 2: 0.3, 3: 0.02}
    matches = [
        (s, n) for s, p in densities.items() for n in range(1, 900) if rng.random() < p
    ]
    expected = []
    next_eligible = dict.fromkeys(densities, 0)
    for source_id, point_no in matches:
        if point_no >= next_eligible[source_id]:
            expected.append((source_id, point_no))
            next_eligible[source_id] = point_no + 50
    matches_df = create_local_df(spark, matches, "source_id bigint, point_no bigint")
    assert_rows(
        detection.select_non_overlapping_matches(matches_df, block_points=block_points),
        expected,
    )
