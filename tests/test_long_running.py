"""Tests for long-running streaming jobs: starting offsets, late data and per-batch cost."""

import logging
from collections import Counter
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from pointrail.plans.literals import create_local_df
from pointrail.queries import ingest, load_plain_sql
from pointrail.sources.topics import LATEST, FolderTopic, subscribe
from pointrail.streaming.application import Application
from pointrail.streaming.dashboard import DashboardFeed
from pointrail.streaming.gestures import GestureDetector
from pointrail.streaming.job import await_all, compute_time_ranges
from pointrail.streaming.readers import ResumingReader, TopicCopy
from pointrail.streaming.statistics import WindowStatistics
from pointrail.streaming.tracking import Deduplicator, Odometer
from tests import brute_force as brute
from tests.feeding import FakePositionTopic
from tests.support import START_MS, assert_rows, open_tables, rows

DAY_MS = 86_400_000


def test_reader_starting_at_latest_offset_resumes_from_checkpoint(spark, tmp_path):
    producer = FakePositionTopic(spark, tmp_path / "topic")
    job = TopicCopy(spark, tmp_path / "copy")
    for _ in range(3):
        producer.send([(1, 0), (2, 0)])
        job.drain(
            subscribe(producer.topic, tmp_path / "progress", LATEST),
            tmp_path / "progress",
        )
    assert rows(job.result(), "seq") == [(2,), (3,), (4,), (5,)]


def test_readers_subscribing_mid_stream_process_only_later_messages(spark, data_dir):
    db = open_tables(data_dir)
    subscribed_us = int(ingest.JOIN_TIME.timestamp() * 1e6)
    after_subscribe = f"""seq >= (
        SELECT min(seq) FROM position_messages WHERE epoch_us(received_at) >= {subscribed_us}
    )"""
    counts = db.sql(
        f"""SELECT coalesce(source_id, 0), count(*) FILTER (NOT {after_subscribe}), count(*) FILTER ({after_subscribe})
        FROM position_messages GROUP BY 1"""
    ).fetchall()
    paths = dict(db.sql(f"""WITH {load_plain_sql("parts/live")}
            SELECT source_id, list((x, y, received_ms // 100) ORDER BY arrival_no)
            FROM live WHERE {after_subscribe} GROUP BY 1""").fetchall())
    window_counts = dict(
        db.sql(
            f"""WITH {load_plain_sql("parts/decoded")} SELECT source_id, count(DISTINCT ts_ms // 5000)
            FROM decoded WHERE {after_subscribe} AND (reason IS NULL OR reason = 'bad_position') GROUP BY 1"""
        ).fetchall()
    )
    gesture_counts = Counter(
        match[0] for match in brute.find_matches(paths, brute.LITERAL_TEMPLATES)
    )
    expected = [
        (
            s,
            *n,
            window_counts.get(s, 0),
            gesture_counts[s],
            len({point[2] for point in path}),
            len(path),
        )
        for s, *n in counts
        for path in [paths.get(s, [])]
    ]
    assert all(map(sum, list(zip(*expected))[1:]))
    assert_rows(ingest.readers_join_live(spark, data_dir), expected)


def test_readers_subscribing_after_last_message_read_nothing(spark, small_data_dir):
    future_time = datetime(2100, 1, 1, tzinfo=UTC)
    result = rows(
        ingest.readers_join_live(spark, small_data_dir, join_time=future_time)
    )
    assert result and all(row[1] > 0 and not any(row[2:]) for row in result)


def test_readers_share_end_offset_lookup_and_outputs_are_scanned_once(spark, tmp_path):
    end_offsets = []

    class SpyTopic(FolderTopic):
        def end(self):
            end_offsets.append(super().end())
            return end_offsets[-1]

    producer = FakePositionTopic(spark, tmp_path / "topic", SpyTopic)
    application = Application(
        spark, tmp_path / "output", positions=producer.topic, new_readers=LATEST
    )
    producer.send([(1, 0), (2, 0)])
    await_all(
        application.start_readers(["statistics", "gestures", "archiver"]).values()
    )
    assert end_offsets == [{0: 1}]

    # The dashboard subscribes later, so it must look up the end offsets again.
    producer.send([(1, 100), (1, 100), (None, 100)], seqs=[2, 2, 3])
    application.catch_up()
    producer.send([(1, 200)])
    counts_df = application.catch_up().count_outputs()
    assert end_offsets == [{0: 1}, {0: 3}]
    assert rows(counts_df) == [(0, 1, 1, 0, 0, 1), (1, 1, 3, 0, 1, 3)]
    scans = counts_df._jdf.queryExecution().optimizedPlan().collectLeaves().toString()
    assert scans.count("window_ms") == 1


def test_clock_skew_closes_only_same_source_windows_and_never_drops_backlog(
    spark, tmp_path
):
    producer = FakePositionTopic(spark, tmp_path / "topic")
    job = WindowStatistics(spark, tmp_path / "output")
    producer.send([(1, 600_000), (2, 9_999)])
    producer.send([(1, 0)])
    producer.run_live(job, [[(1, 594_999), (1, 595_000), (2, 0)]])
    assert rows(job.dropped.read(), "source_id", "ts_ms") == [(1, START_MS + 594_999)]
    assert rows(job.result().groupBy("source_id").sum("n_points")) == [(1, 3), (2, 2)]


@pytest.mark.parametrize("job_type", [GestureDetector, Odometer, DashboardFeed])
def test_rejects_batch_with_seq_below_stored_seq(spark, tmp_path, job_type):
    producer = FakePositionTopic(spark, tmp_path / "topic")
    producer.send([(1, 0), (1, 100)], seqs=[10, 11])
    producer.send([(2, 0), (1, 200)], seqs=[3, 4])
    with pytest.raises(StreamingQueryException, match="Source 1 has message 4 after"):
        job_type(spark, tmp_path / "output").drain(producer.topic.stream())


def test_lagging_partition_loses_no_messages(spark, tmp_path):
    class TwoPartitionTopic(FolderTopic):
        def partition(self):
            return col("seq") % 2

    producer = FakePositionTopic(spark, tmp_path / "topic", TwoPartitionTopic)
    reader = ResumingReader(spark, tmp_path / "output", producer.topic)
    for seqs in ([2, 100, 1], [100, 3, 102]):
        producer.send([(1, 0)] * 3, seqs)
        reader.resume(0)
    assert rows(reader.result(), "seq") == [(1,), (2,), (3,), (100,), (102,)]


def test_published_file_modification_times_follow_message_order(
    spark, as_if_huge, tmp_path
):
    messages_df = spark.range(300).selectExpr(
        "id", "id % 3 AS source_id", "binary('x') AS payload"
    )
    FolderTopic(spark, str(tmp_path)).publish(messages_df, ["id"])
    published_df = FolderTopic(spark, str(tmp_path)).read()
    mtime_seq_pairs = rows(
        published_df.select("_metadata.file_modification_time", "seq")
    )
    assert len({mtime for mtime, _ in mtime_seq_pairs}) > 3
    assert [seq for _, seq in mtime_seq_pairs] == list(range(1, 301))


def test_files_opened_per_batch_stay_bounded(spark, tmp_path):
    producer = FakePositionTopic(spark, tmp_path / "topic")
    job = Deduplicator(spark, tmp_path / "output")
    job.samples.merge_at, original_read, file_counts = 3, job.samples.read, []

    def spy_read(days=None):
        file_counts.append(len(original_read(days).inputFiles()))
        return original_read(days)

    job.samples.read = spy_read
    for batch_id in range(14):
        producer.send(
            [(source_id, batch_id // 7 * DAY_MS + batch_id) for source_id in range(20)]
        )
    job.drain(producer.topic.stream())
    assert file_counts == [0, 1, 2, 1, 2, 1, 2] * 2 and job.result().count() == 14 * 20


def test_excess_time_ranges_are_merged_at_smallest_gaps(spark):
    days = [*range(100), 5_000, 9_000]
    ranges = compute_time_ranges(
        create_local_df(spark, [(d * DAY_MS,) for d in days], "ms long"), col("ms")
    )
    assert len(ranges) == 64 and sum(high - low for low, high in ranges) < 39 * DAY_MS
    assert all(any(low <= day * DAY_MS <= high for low, high in ranges) for day in days)


def test_dashboard_serves_panels_without_scanning_history_and_logs_update_timing(
    spark, tmp_path, caplog
):
    producer = FakePositionTopic(spark, tmp_path / "topic")
    job = DashboardFeed(spark, tmp_path / "output")
    producer.send([(1, 0), (2, 0)], seqs=[1, 2])
    producer.send([(1, 0)] * 3, seqs=[239, 240, 241])
    with caplog.at_level(logging.INFO, "pointrail"):
        query = job.follow(producer.topic.stream())
        query.processAllAvailable()
        query.stop()
    cells = rows(job.current_heatmaps(), "source_id", "bin_x", "n_points")
    assert cells == [(1, 1, 1), (1, 2, 2), (2, 0, 1)]
    assert rows(job.current_panels(), "heatmap") == [("0,0:1",), ("1,1:1 2,2:2",)]
    assert all("/panels/" in path for path in job.current_panels().inputFiles())
    assert caplog.text.count("DashboardFeed: update of") == 2
