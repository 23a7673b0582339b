"""Tests that streaming results are unaffected by micro-batch boundaries, restarts and crashes."""

from functools import partial

import pytest

from pointrail.queries import has_plain_sql, load_plain_sql
from pointrail.queries.catalog import QUERIES
from tests.feeding import TableFeeder, fail_after_batch, fail_at_every_write
from tests.support import assert_same_table, open_tables

POSITION_READERS = """
    stream_late_data stream_stats_changelog stream_delivery_lag stream_gesture_detect
    stream_gesture_once stream_dashboard_refresh stream_heatmap stream_hot_zones
    stream_dedup_positions stream_distance_travelled stream_sessions stream_zone_events
    position_archive gesture_archive position_stream_source stream_window_stats
    stream_heatmap_panel
""".split()
STREAMED_TABLES = {
    **{name: ["position_messages"] for name in POSITION_READERS},
    "stream_gesture_position_join": ["position_messages", "gesture_messages"],
    "gesture_message_ingest": ["gesture_messages"],
    "position_publish": ["position_samples"],
}


def run_in_single_batch(spark, data_dir, name):
    if has_plain_sql(name):
        return open_tables(data_dir).sql(load_plain_sql(name))
    return QUERIES[name](spark, data_dir)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_results_are_unaffected_by_batching_restarts_and_crashes(
    spark, awkward_dir, tmp_path, request, name
):
    feeder = TableFeeder(awkward_dir, tmp_path / "data", *STREAMED_TABLES[name])
    run_query = partial(QUERIES[name], spark, feeder.data_dir, str(tmp_path / "output"))
    expected = run_in_single_batch(spark, awkward_dir, name)

    feeder.advance(0.13)
    run_query()
    # This batch boundary falls inside a burst of more than 1,000 duplicates of one message.
    feeder.advance(0.5)
    fail_after_batch(run_query)
    run_query()
    feeder.advance(0.85)
    fail_at_every_write(run_query)
    feeder.advance(1.0)
    request.getfixturevalue("as_if_huge")
    run_query()
    assert_same_table(run_query(), expected)


@pytest.mark.parametrize("first", ["position_messages", "gesture_messages"])
def test_stream_join_is_independent_of_arrival_order(
    spark, awkward_dir, tmp_path, first
):
    name = "stream_gesture_position_join"
    feeder = TableFeeder(awkward_dir, tmp_path / "data", *STREAMED_TABLES[name])
    run_query = partial(QUERIES[name], spark, feeder.data_dir, str(tmp_path / "output"))
    feeder.advance(1.0, first)
    run_query()
    feeder.advance(1.0)
    assert_same_table(run_query(), run_in_single_batch(spark, awkward_dir, name))


def test_application_resumes_after_failure(spark, awkward_dir, tmp_path):
    name = "publish_and_read_all"
    feeder = TableFeeder(awkward_dir, tmp_path / "data", "position_samples")
    run_query = partial(QUERIES[name], spark, feeder.data_dir, str(tmp_path / "output"))
    feeder.advance(0.4)
    run_query()
    feeder.advance(1.0)
    fail_after_batch(run_query)
    assert_same_table(run_query(), run_in_single_batch(spark, awkward_dir, name))
