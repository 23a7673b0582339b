"""Tests for the gesture-to-point range join: interval boundaries, replays and per-batch reads."""

import pytest

from pointrail.operators import decoding
from pointrail.operators.gesture_places import with_drawing_areas, instants
from pointrail.plans.literals import create_local_df
from pointrail.sources.days import DayPartitionedTable
from pointrail.streaming.gestures import GestureAreas
from tests.feeding import FakeGestureTopic, FakePositionTopic
from tests.support import assert_rows, rows


@pytest.fixture
def topics(spark, tmp_path):
    return FakeGestureTopic(spark, tmp_path / "gestures"), FakePositionTopic(
        spark, tmp_path / "positions"
    )


def test_batch_does_not_reread_its_own_points(spark, tmp_path, topics, monkeypatch):
    (gestures, positions), opened_files, original_scan = (
        topics,
        [],
        DayPartitionedTable._scan,
    )

    def spy_scan(table, parts):
        df = original_scan(table, parts)
        opened_files.extend(df.inputFiles())
        return df

    def run_job():
        job.drain(job.both_topics(gestures.topic.stream(), positions.topic.stream()))
        return rows(
            job.result(), "gesture_seq", "source_id", "n_points", "min_x", "max_x"
        )

    monkeypatch.setattr(DayPartitionedTable, "_scan", spy_scan)
    job = GestureAreas(spark, tmp_path / "output")
    gestures.send([(1, 100), (1, 100), (None, 100)], seqs=[0, 0, 1])
    positions.send([(1, 100), (1, 100), (1, 101)], seqs=[0, 0, 1])
    assert run_job() == [(0, 1, 2, 0, 0), (1, 0, 0, None, None)] and not opened_files
    positions.send([(1, 100), (None, 50)])
    assert run_job() == [(0, 1, 3, 0, 3), (1, 0, 1, 4, 4)] and len(opened_files) == 1


def test_replaying_partially_written_batch_does_not_double_count_points(
    spark, tmp_path, topics
):
    for producer in topics:
        producer.send([(1, 100)])
    job = GestureAreas(spark, tmp_path / "output")
    batch_df = job.both_topics(*(producer.topic.read() for producer in topics))
    job.instants.append(
        instants(
            decoding.filter_valid_messages(batch_df).filter("topic = 'positions'")
        ),
        "batch",
    )
    job.commit(batch_df, "batch")
    assert (
        rows(job.result(), "n_points")
        == rows(job.instants.read(), "n_points")
        == [(1,)]
    )


def test_drawing_areas_for_every_interval_with_duplicates_and_null_keys(spark):
    points = [
        (source_id, ms, ms, -ms)
        for source_id in (1, None)
        for ms in (0, 3, 4, 4, 5, 8, 15)
    ]
    instants_df = instants(
        create_local_df(spark, points, "source_id long, ts_ms long, x int, y int")
    )
    expected = [(None, 4, *[None] * 5), (1, None, *[None] * 5)]
    for end_ms in range(21):
        xs = [
            x
            for source_id, ms, x, _ in points
            if source_id == 1 and end_ms - 4 < ms <= end_ms
        ]
        bbox = (min(xs), -max(xs), max(xs), -min(xs)) if xs else [None] * 4
        expected += [(1, end_ms, 2 * len(xs), *bbox)] * 2
    gestures_df = create_local_df(
        spark, [row[:2] for row in expected], "source_id long, ts_ms long"
    )
    assert_rows(
        with_drawing_areas(gestures_df, instants_df.union(instants_df), span_ms=4),
        expected,
    )
