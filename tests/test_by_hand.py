"""Check queries against hand-computed results on a small synthetic dataset."""

from datetime import date

import pytest

from pointrail.queries.catalog import QUERIES
from tests.awkward import position_payload
from tests.support import assert_rows, at, write_tables

# Source 1 moves 5 pixels twice, idles for 2 seconds, then moves 8 pixels a minute later.
POSITIONS = [
    (1, 1, at(0), 0, 0),
    (2, 1, at(100), 3, 4),
    (3, 1, at(300), 6, 0),
    (4, 1, at(2_300), 6, 0),
    (5, 1, at(62_300), 6, 8),
    (6, 1, None, 1, 1),
]
MESSAGES = [
    (10, 1, at(0), position_payload(0, 1, 1), None),
    (20, 2, at(0), position_payload(10, 5, 7), None),
    (25, 2, at(0), b"not JSON", None),
    (30, 1, at(100), position_payload(5_000, 117, 0), None),
    (40, 1, at(199), position_payload(5_100, 120, 4), None),
]
EVENTS = [
    (1, 1, at(150), "circle", 0.2),
    (2, 1, at(1_150), "circle", 0.6),
    (3, 1, at(7_301), "circle", None),
]


def format_summary(count, avg_x, avg_y, distance):
    return (
        f"Nombre de points: {count}",
        f"Position X moyenne: {avg_x}",
        f"Position Y moyenne: {avg_y}",
        f"Distance parcourue: {distance} pixels",
    )


EXPECTED = {
    "step_distance": [(1, 1, None), (2, 1, 5.0), (3, 1, 5.0), (4, 1, 0.0), (5, 1, 8.0)],
    "latest_points": [(n, 1, 6 - n, *point) for n, _, *point in POSITIONS[:5]],
    "trajectory_polyline": [
        (1, at(0), 4, "0,0 3,4 6,0 6,0"),
        (1, at(60_000), 1, "6,8"),
    ],
    "idle_periods": [(3, 1, at(300), 2_000, 6, 0, 2)],
    "movement_segments": [(1, 1, 3, 2, 300, 10.0, 6.0, 0.6)],
    "despike_positions": [
        (2, 1, at(100), 3, 0, True),
        *((*POSITIONS[n], False) for n in (0, 2, 3, 4)),
    ],
    "resample_positions": [
        (1, at(200), 4.5, 2.0, True),
        *((1, ts, float(x), float(y), False) for _, _, ts, x, y in POSITIONS[:5]),
    ],
    "sampling_health": [(1, 6, 1, 0, 0, 200.0, 1)],
    "daily_source_report": [(1, date(2023, 12, 31), 5, 10.0, 2_300, 3)],
    "zone_dwell_report": [(1, "right", 3, 1, 2, 2_000), (2, "far", 0, 0, 0, 0)],
    "gesture_episodes": [
        (1, "circle", at(150), at(1_150), 2, 0.6),
        (1, "circle", at(7_301), at(7_301), 1, None),
    ],
    "gesture_locations": [
        (1, 1, at(150), "circle", 2, 3, 4),
        (2, 1, at(1_150), "circle", 3, 6, 0),
        (3, 1, at(7_301), "circle", None, None, None),
    ],
    "archive_row_ids": [
        (1, 10, 1, 1_704_067_200_000, 1, 1),
        (2, 20, 2, 1_704_067_200_010, 5, 7),
        (3, 30, 1, 1_704_067_205_000, 117, 0),
        (4, 40, 1, 1_704_067_205_100, 120, 4),
    ],
    "stats_update_sink": [
        (at(0), at(5_000), 3.0, 4.0, 1, 1, 5, 7, 2),
        (at(5_000), at(10_000), 118.5, 2.0, 117, 0, 120, 4, 2),
    ],
    "stream_refresh_snapshot": [
        (
            1,
            at(100),
            "117,0 120,4",
            "0,0:1 1,0:1",
            *format_summary(2, "118.50", "2.00", "5.00"),
        ),
        (2, at(0), "5,7", "0,0:1", *format_summary(1, "5.00", "7.00", "0.00")),
    ],
}


@pytest.fixture(scope="module")
def few_rows(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("few"),
        pointer_positions=POSITIONS,
        position_messages=MESSAGES,
        gesture_events=EVENTS,
        devices=[(1, "mouse", 1_920, 1_080, "America/New_York")],
        screen_zones=[(1, "right", 5, 0, 9, 9), (2, "far", 90, 90, 99, 99)],
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_matches_hand_computed_result(spark, few_rows, name):
    assert_rows(QUERIES[name](spark, few_rows), EXPECTED[name])


def test_repeated_movements_matches_translated_path_across_sources(spark, tmp_path):
    step_by_source = {1: (3, 4), 2: (3, 4), 3: (4, 3)}
    positions = [
        (100 * source_id + n, source_id, at(100 * n), source_id + n * dx, n * dy)
        for source_id, (dx, dy) in step_by_source.items()
        for n in range(50)
    ]
    data_dir = write_tables(tmp_path, pointer_positions=positions)
    assert_rows(QUERIES["repeated_movements"](spark, data_dir), [(149, 2, 2, 49 * 5.0)])
