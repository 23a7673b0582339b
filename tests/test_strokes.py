"""Tests for gesture templates and whole-stroke template matching."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from pointrail.operators import templates
from pointrail.queries import gestures
from pointrail.sources.tables import Table
from tests import brute_force as brute
from tests.support import assert_rows, rows

THRESHOLDS = range(100, 5001, 100)


def match_labelled_strokes(tables):
    """Return (nearest template index, distance, is_correct) for each labelled stroke.

    A match is correct if the stroke's label equals the normalized template name.
    """
    names = brute.load_template_library(tables)[1]
    return [
        (
            scores.argmin(),
            scores.min(),
            label == brute.normalize_label(names[scores.argmin()]),
        )
        for label, scores in zip(
            brute.load_strokes(tables)[1], brute.strokes_by_library(tables)
        )
        if label is not None
    ]


def test_template_table_lists_all_three_sets(spark, tables):
    template_sets = {
        "literal": zip(
            range(3), brute.LITERAL_TEMPLATES, brute.LITERAL_TEMPLATES.values()
        ),
        "calibrated": zip(
            range(3), brute.CALIBRATED_TEMPLATES, brute.CALIBRATED_TEMPLATES.values()
        ),
        "library": zip(*brute.load_template_library(tables)),
    }
    expected = [
        (set_name, template_id, point_no, name, round(x, 6), round(y, 6))
        for set_name, members in template_sets.items()
        for template_id, name, path in members
        for point_no, (x, y) in enumerate(path.tolist(), start=1)
    ]
    assert_rows(gestures.gesture_templates(spark, tables), expected)


def test_nearest_template(spark, tables):
    template_ids, names, _ = brute.load_template_library(tables)
    expected = [
        (
            stroke,
            template_ids[d.argmin()],
            d.min(),
            names[d.argmin()] if d.min() < 1000 else None,
        )
        for stroke, d in zip(
            brute.load_strokes(tables)[0], brute.strokes_by_library(tables)
        )
    ]
    assert_rows(gestures.nearest_template(spark, tables), expected)


def test_matching_is_invariant_to_start_point_and_direction(spark, tables):
    variants = []
    for name, outline in brute.OUTLINES.items():
        for start in range(1 if name == "zigzag" else 8):
            fractions = [i / 49 + start / 8 for i in range(50)]
            path = brute.normalize(
                [outline(fraction - (fraction > 1)) for fraction in fractions]
            )
            variants += [(name, path), (name, path[::-1])]
    assert len(variants) == 34
    stroke_ids, _, paths = brute.load_strokes(tables)
    expected = [
        (stroke, variants[d.argmin()][0] if d.min() < 1000 else None, d.min())
        for stroke, d in zip(
            stroke_ids, brute.distance_matrix(paths, [p for _, p in variants])
        )
    ]
    assert_rows(gestures.start_invariant_match(spark, tables), expected)


def test_dtw_alignments_are_monotonic_complete_and_optimal(spark, tables):
    alignments = defaultdict(list)
    for stroke_id, *row in rows(gestures.dtw_alignment(spark, tables)):
        alignments[stroke_id].append(row)
    stroke_ids, _, paths = brute.load_strokes(tables)
    template_ids, _, template_paths = brute.load_template_library(tables)
    assert list(alignments) == stroke_ids
    for alignment, path, scores in zip(
        alignments.values(), paths, brute.strokes_by_library(tables)
    ):
        point_nos, matched_ids, starts, ends, costs = map(np.array, zip(*alignment))
        template = template_paths[scores.argmin()]
        assert point_nos.tolist() == list(range(1, len(path) + 1))
        assert set(matched_ids) == {template_ids[scores.argmin()]}
        assert (starts[0], ends[-1]) == (1, len(template)) and (starts <= ends).all()
        assert set(starts[1:] - ends[:-1]) <= {0, 1}
        deltas = (
            template[a - 1 : b] - point for point, a, b in zip(path, starts, ends)
        )
        assert costs == pytest.approx(
            [np.linalg.norm(d, axis=1).sum() for d in deltas], abs=1e-8
        )
        assert costs.sum() == pytest.approx(scores.min(), abs=1e-6)


def test_approximate_scores_are_close_upper_bounds(spark, tables):
    stroke_ids, _, paths = brute.load_strokes(tables)
    result_rows = rows(gestures.dtw_scores_approx(spark, tables))
    pairs = [
        (stroke, template)
        for stroke in stroke_ids
        for template in brute.load_template_library(tables)[0]
    ]
    assert [row[:2] for row in result_rows] == pairs
    exact_scores = brute.strokes_by_library(tables)
    ratio = (np.reshape([row[2] for row in result_rows], exact_scores.shape) + 1e-3) / (
        exact_scores + 1e-3
    )
    is_long = np.array([len(path) > 128 for path in paths])
    assert is_long.any()
    assert ratio[~is_long] == pytest.approx(1)
    assert 1 - 1e-9 <= ratio[is_long].min() and ratio[is_long].max() <= 1.1


def test_confusion_matrix(spark, tables):
    _, labels, paths = brute.load_strokes(tables)
    template_sets = {
        "literal": (list(brute.LITERAL_TEMPLATES), brute.LITERAL_TEMPLATES.values()),
        "calibrated": (
            list(brute.CALIBRATED_TEMPLATES),
            brute.CALIBRATED_TEMPLATES.values(),
        ),
        "library": brute.load_template_library(tables)[1:],
    }
    counts = Counter(
        (set_name, label, names[scores.argmin()] if scores.min() < 1000 else "none")
        for set_name, (names, template_paths) in template_sets.items()
        for label, scores in zip(labels, brute.distance_matrix(paths, template_paths))
        if label is not None
    )
    expected = [(*key, n, n / labels.count(key[1])) for key, n in counts.items()]
    assert_rows(gestures.gesture_confusion_matrix(spark, tables), expected)


def test_threshold_sweep(spark, tables):
    n_gestures = sum(
        label not in (None, "none") for label in brute.load_strokes(tables)[1]
    )
    expected = []
    for threshold in THRESHOLDS:
        hits = [
            is_correct
            for _, distance, is_correct in match_labelled_strokes(tables)
            if distance < threshold
        ]
        precision = sum(hits) / len(hits) if hits else None
        expected.append(
            (threshold, len(hits), sum(hits), precision, sum(hits) / n_gestures)
        )
    assert_rows(gestures.threshold_sweep(spark, tables), expected)


def test_calibrated_thresholds_are_optimal_and_persisted(spark, tables, tmp_path):
    expected = []
    for index, template_id in enumerate(brute.load_template_library(tables)[0]):
        matches = [
            match[1:] for match in match_labelled_strokes(tables) if match[0] == index
        ]
        n_correct = {
            t: sum((distance < t) == is_correct for distance, is_correct in matches)
            for t in THRESHOLDS
        }
        best_threshold = min(
            THRESHOLDS, key=lambda t: (-n_correct[t], abs(t - 1000), t)
        )
        expected.append(
            (template_id, best_threshold, len(matches), n_correct[best_threshold])
        )
    assert_rows(gestures.threshold_calibration(spark, tables, str(tmp_path)), expected)

    loaded_templates = templates.load_templates(
        Table(spark, tmp_path, templates.TEMPLATES_SCHEMA).read()
    )
    assert [(t.template_id, t.threshold) for t in loaded_templates] == [
        row[:2] for row in expected
    ]
