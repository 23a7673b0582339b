"""Tests for the iterative and approximate pointer activity queries."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import desc

from pointrail.operators import dashboard, flows, regions, statistics
from pointrail.plans.literals import create_local_df
from pointrail.queries import activity, movement, load_plain_sql
from pointrail.queries.loading import load_archived_points
from tests import brute_force as brute
from tests.support import assert_rows, open_tables, rows


def load_pixel_coordinates(data_dir):
    return [
        p[:2]
        for track in brute.load_tracks(data_dir, "points", "id", "id").values()
        for p in track
    ]


def compute_stationary_distribution(transitions, damping):
    cells = sorted({row[:2] for row in transitions} | {row[2:4] for row in transitions})
    transition_matrix = np.zeros((len(cells), len(cells)))
    for row in transitions:
        transition_matrix[cells.index(row[2:4]), cells.index(row[:2])] = row[-1]
    transition_matrix[:, transition_matrix.sum(axis=0) == 0] = 1 / len(cells)
    teleport_vector = np.full(len(cells), (1 - damping) / len(cells))
    scores = np.linalg.solve(
        np.eye(len(cells)) - damping * transition_matrix, teleport_vector
    )
    return [(*cell, float(score)) for cell, score in zip(cells, scores)]


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_flow_rank_matches_stationary_distribution(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    transitions = rows(open_tables(input_dir).sql(load_plain_sql("cell_transitions")))
    assert_rows(
        activity.cell_flow_rank(spark, input_dir),
        compute_stationary_distribution(transitions, 0.85),
    )


def test_flow_rank_handles_dangling_node(spark, any_plan):
    edges = [
        (0, 0, 1, 0, 0.25),
        (0, 0, 2, 0, 0.75),
        (1, 0, 0, 0, 1.0),
        (-5, 3, 1, 0, 1.0),
    ]
    schema = "from_x long, from_y long, to_x long, to_y long, probability double"
    scores = flows.flow_rank(
        create_local_df(spark, edges, schema), damping=0.3, tolerance=1e-9
    )
    assert_rows(scores, compute_stationary_distribution(edges, 0.3))


def test_regions_are_connected_components_of_dense_cells(spark, tables):
    counts = Counter((x // 20, y // 20) for x, y in load_pixel_coordinates(tables))
    dense_cells = {
        cell: n for cell, n in counts.items() if n * len(counts) >= 2 * counts.total()
    }
    region_by_cell = brute.find_connected_components(dense_cells)
    counts_by_region = defaultdict(list)
    for cell, region in region_by_cell.items():
        counts_by_region[region].append(dense_cells[cell])
    expected = [
        (
            *cell,
            dense_cells[cell],
            *region,
            len(counts_by_region[region]),
            sum(counts_by_region[region]),
        )
        for cell, region in region_by_cell.items()
    ]
    assert_rows(activity.activity_regions(spark, tables), expected)


def test_regions_merge_across_tile_boundaries(spark):
    rng = random.Random(5)
    cells = [
        (x, y) for x in range(-15, 15) for y in range(-15, 15) if rng.random() < 0.42
    ]
    cells += [(n, 100 - n) for n in range(40)]
    actual = regions.label_connected_cells(
        create_local_df(spark, cells, "bin_x long, bin_y long"), tile_cells=4
    )
    assert_rows(
        actual,
        [
            (*cell, *region)
            for cell, region in brute.find_connected_components(cells).items()
        ],
    )


def test_speed_quantiles_are_observed_values_within_rank_tolerance(spark, tables):
    query = f"""WITH {load_plain_sql("parts/timed_steps")}
        SELECT source_id, list_sort(list(step / dt_ms * 1000)) FROM steps
        WHERE step > 0 AND dt_ms BETWEEN 1 AND 1000 GROUP BY ALL"""
    speeds_by_source = dict(open_tables(tables).sql(query).fetchall())
    actual = rows(movement.speed_quantiles_approx(spark, tables))
    assert [row[:2] for row in actual] == sorted(
        (s, len(v)) for s, v in speeds_by_source.items()
    )
    for source, n, *estimates in actual:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = (
                np.flatnonzero(
                    np.isclose(speeds_by_source[source], estimate, rtol=1e-12)
                )
                + 1
            )
            assert np.abs(ranks - q * n).min() <= 0.005 * n + 1


@pytest.mark.parametrize("folder", ["large_data_dir", "awkward_dir"])
def test_pixel_coverage_is_within_tolerance_and_ignores_duplicates(
    spark, request, folder
):
    input_dir = request.getfixturevalue(folder)
    query = f"""WITH {load_plain_sql("parts/points")}
        SELECT grain, date_trunc(grain, ts)::DATE, count(*), count(DISTINCT (x, y)),
               count(DISTINCT source_id)
        FROM (SELECT *, unnest(['day', 'week']) AS grain FROM points) GROUP BY ALL"""
    expected = rows(open_tables(input_dir).sql(query))
    actual = rows(activity.pixel_coverage_approx(spark, input_dir))
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    for approx_row, exact_row in zip(actual, expected):
        assert approx_row[3:] == pytest.approx(exact_row[3:], rel=0.03)

    points = load_archived_points(spark, input_dir)
    coverage_with_duplicates = rows(
        statistics.pixel_coverage(points.union(points).repartition(5))
    )
    assert [row[3:] for row in coverage_with_duplicates] == [row[3:] for row in actual]


def test_display_sample_is_unbiased_complete_and_deterministic(spark, data_dir):
    sample = movement.display_point_sample(spark, data_dir)
    actual = rows(sample, "source_id", "x", "y", "id", "weight")
    for source, track in brute.load_tracks(data_dir, "points", "id", "id").items():
        rank_by_point = {point: index + 0.5 for index, point in enumerate(track)}
        weight_by_point = {row[1:4]: row[4] for row in actual if row[0] == source}
        assert len(weight_by_point) == min(len(track), 1000)
        assert sum(weight_by_point.values()) == pytest.approx(len(track))
        assert np.mean([rank_by_point[point] for point in weight_by_point]) / len(
            track
        ) == pytest.approx(0.5, abs=0.04)

    reordered = (
        load_archived_points(spark, data_dir)
        .repartition(7)
        .sortWithinPartitions(desc("x"))
    )
    assert rows(dashboard.sample_points(reordered), "id") == sorted(
        (row[3],) for row in actual
    )
