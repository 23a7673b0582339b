"""Tests comparing path simplification with a Douglas-Peucker reference in exact arithmetic."""

import cmath
import random
from functools import cache
from unittest import mock

import numpy as np
import pytest

from pointrail.functions.outlines import find_farthest_points, is_farthest_candidate
from pointrail.operators import simplify
from pointrail.operators.simplify import simplify_sessions
from pointrail.queries import movement
from tests import brute_force as brute
from tests.awkward import HIGH, LOW
from tests.support import assert_rows, at, create_points_df, rows, write_tables


def get_retained_indices(spark, path, **options):
    return [
        n - 1
        for (n,) in rows(
            simplify_sessions(create_points_df(spark, path), **options), "id"
        )
    ]


def spy(name):
    return mock.patch.object(simplify, name, wraps=getattr(simplify, name))


def test_every_session_is_simplified(spark, tables):
    expected = []
    for source, track in brute.load_tracks(
        tables, "points", "id, ts_ms", "ts_ms, id"
    ).items():
        starts = [
            n
            for n in range(len(track))
            if not n or track[n][3] - track[n - 1][3] > 30_000
        ]
        for session_no, (start, end) in enumerate(
            zip(starts, [*starts[1:], None]), start=1
        ):
            session = track[start:end]
            retained = (session[index] for index in brute.douglas_peucker(session))
            expected += [
                (point_id, source, session_no, x, y) for x, y, point_id, _ in retained
            ]
    assert_rows(movement.polyline_simplify(spark, tables), expected)


@pytest.mark.parametrize(
    "path, kept",
    [
        ([(0, 0), (5, 2), (10, 0)], [0, 2]),
        ([(0, 0), (4, 3), (6, 3), (10, 0)], [0, 1, 3]),
        ([(0, 0), (13, 0), (10, 0)], [0, 1, 2]),
        ([(0, 0), (0, 3), (0, 0)], [0, 1, 2]),
        ([(LOW, 0), (0, 2), (HIGH, 0)], [0, 2]),
        ([(LOW, 0), (LOW + 1, 2), (HIGH, -1)], [0, 1, 2]),
    ],
    ids=[
        "on tolerance",
        "tie",
        "overshoot",
        "loop",
        "huge on tolerance",
        "huge just beyond",
    ],
)
def test_distance_edge_cases(spark, path, kept):
    assert get_retained_indices(spark, path) == kept == brute.douglas_peucker(path)


def roaming(rng):
    """Generate a bounded random walk with pauses, a straight segment and exactly tied outliers."""
    path = [(0, 0)]
    for _ in range(4_000):
        next_point = (
            min(max(value + rng.randint(-40, 40), -100), 100) for value in path[-1]
        )
        path += [
            tuple(value + rng.randint(-9, 9) for value in next_point)
        ] * rng.choice((1, 1, 1, 5))
        if rng.random() < 0.01:
            path += [rng.choice([(LOW, LOW), (HIGH, HIGH), (LOW, HIGH)]), path[-1]]
    return path + [(5, 5)] * 2_000


def spiralling(rng):
    """Generate an outward spiral on which every point is a farthest-point candidate."""
    spiral = (cmath.rect(5 * n + rng.random(), n / 150) for n in range(1_500))
    return [(round(z.real), round(z.imag)) for z in spiral] + [
        (n, n % 2) for n in range(700)
    ]


@pytest.mark.parametrize(
    "make_path, needs_passes", [(roaming, False), (spiralling, True)]
)
def test_session_exceeding_task_limit_matches_reference(
    spark, as_if_huge, make_path, needs_passes
):
    path = make_path(random.Random(1))
    with spy("_split_until_short") as split_spy, spy("_thin_any_length") as thin_spy:
        assert get_retained_indices(
            spark, path, max_task_points=600
        ) == brute.douglas_peucker(path)
    assert split_spy.called == needs_passes and thin_spy.call_count >= (
        2 if needs_passes else 3
    )


def test_candidates_include_farthest_point_of_cross_block_span():
    rng = np.random.default_rng(2)
    for max_coord in (4, 30, HIGH):
        points = rng.integers(-max_coord, max_coord, (2, 300), endpoint=True).repeat(
            2, axis=1
        )
        is_candidate = is_farthest_candidate(points)
        assert is_candidate.mean() < 0.4
        for _ in range(300):
            external_start, end = rng.integers(-max_coord, max_coord, (2, 2, 1))
            prefix, suffix = np.split(np.arange(600), [rng.integers(1, 600)])
            for indices, start in (prefix, external_start), (
                suffix,
                points[:, suffix[:1]],
            ):
                chord = (end - start).repeat(len(indices), axis=1)
                span = np.zeros(len(indices), int)
                assert is_candidate[
                    indices[
                        find_farthest_points(points[:, indices] - start, chord, span, 0)
                    ]
                ].all()


def generate_looping_path(n_points):
    loop = [cmath.rect(200, cmath.tau * n / 100) for n in range(100)]
    return ([(round(z.real), round(z.imag)) for z in loop] * (n_points // 100 + 1))[
        :n_points
    ]


def test_pass_count_depends_on_loop_length_not_repetitions(spark, as_if_huge):
    path = generate_looping_path(1_237)
    with spy("_stored") as write_spy, spy("_split_until_short") as split_spy:
        assert get_retained_indices(
            spark, path, max_task_points=400
        ) == brute.douglas_peucker(path)
    assert split_spy.called and write_spy.call_count < 30


@cache
def farthest_step(start, reach, end):
    loop = np.array(generate_looping_path(300)).T
    loop -= loop[:, [start]]
    offset = loop[:, start + 1 : start + reach]
    chord = loop[:, end]
    length_sq = max(int(chord @ chord), 1)
    nearest = np.outer(chord, np.clip(chord @ offset, 0, length_sq))
    scaled_dist_sq = ((offset * length_sq - nearest) ** 2).sum(axis=0)
    return (
        1 + int(scaled_dist_sq.argmax())
        if scaled_dist_sq.max(initial=0) > 4 * length_sq**2
        else 0
    )


def test_simplifies_300_000_point_loop_with_default_settings(spark, tmp_path):
    path = generate_looping_path(300_000)
    retained = {0, len(path) - 1}
    spans = [(0, len(path) - 1)]
    while spans:
        first, last = spans.pop()
        # The path repeats every 100 points, so the first farthest point is among the next 100.
        step = farthest_step(first % 100, min(last - first, 101), last % 100)
        if step:
            retained.add(first + step)
            spans += [(first, first + step), (first + step, last)]
    positions = [(n, 1, at(100 * n), x, y) for n, (x, y) in enumerate(path)]
    result_df = movement.polyline_simplify(
        spark, write_tables(tmp_path, pointer_positions=positions)
    )
    assert rows(result_df, "id") == [(n,) for n in sorted(retained)]
