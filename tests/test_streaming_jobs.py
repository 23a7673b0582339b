"""Tests for streaming job outputs not covered by the reference SQL comparisons."""

import json
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from pointrail.defaults import GESTURE_TOPIC
from pointrail.queries import ingest, live, load_plain_sql
from pointrail.queries.loading import gesture_topic, position_topic
from pointrail.sources.archive import Archive
from pointrail.sources.inputs import (
    SAMPLES_SCHEMA,
    read_table,
    stream_files,
    table_path,
)
from pointrail.sources.topics import FolderTopic
from pointrail.streaming.application import Application
from pointrail.streaming.archiving import GestureIngest, PositionArchiver
from pointrail.streaming.dashboard import DashboardFeed
from pointrail.streaming.gestures import GestureAreas
from pointrail.streaming.publishing import PositionPublisher
from pointrail.streaming.readers import ResumingReader, reader_folder
from pointrail.streaming.statistics import WindowStatistics
from pointrail.streaming.tracking import Odometer, SessionTracker
from tests import brute_force as brute
from tests.awkward import gesture_payload, position_payload
from tests.feeding import TableFeeder, FakePositionTopic, fail_at_every_write
from tests.support import assert_rows, at, open_tables, rows, write_tables


def expected_live_matches(tables, templates):
    return brute.find_matches(
        brute.load_tracks(tables, "live", "ts_ms, seq", "arrival_no"), templates
    )


def create_micro_batch_stream(spark, base_dir, batches):
    """Create a single-source position stream from one list of timestamps per micro-batch."""
    timestamps = [ms for batch in batches for ms in batch]
    messages = [
        (n, 1, at(n), position_payload(ms, n, n), None)
        for n, ms in enumerate(timestamps)
    ]
    source_dir = write_tables(base_dir / "whole", position_messages=messages)
    feeder = TableFeeder(source_dir, base_dir / "data", "position_messages")
    n_sent = 0
    for batch in batches:
        n_sent += len(batch)
        feeder.advance(n_sent / len(timestamps))
    return FolderTopic(
        spark, table_path(feeder.data_dir, "position_messages"), 1
    ).stream()


def test_every_matching_window_is_stored_and_published(spark, tables, tmp_path):
    expected = [
        (source, point_no, "gesture", name, window[-1][2])
        for source, point_no, window, name, _ in expected_live_matches(
            tables, brute.LITERAL_TEMPLATES
        )
    ]
    assert expected
    assert_rows(live.stream_gesture_detect(spark, tables, str(tmp_path)), expected)

    topic = FolderTopic(spark, f"{tmp_path}/{GESTURE_TOPIC}")
    published = rows(topic.read(), "source_id", "seq", "payload")
    assert [
        (source, *json.loads(payload).items()) for source, _, payload in published
    ] == [
        (source, ("type", kind), ("gesture", name), ("timestamp", ts_ms))
        for source, _, kind, name, ts_ms in sorted(expected)
    ]


def test_single_shot_detection_clears_buffer_after_match(spark, tables):
    expected, cleared_at = [], Counter()
    for source, point_no, window, name, distance in expected_live_matches(
        tables, brute.CALIBRATED_TEMPLATES
    ):
        if point_no - cleared_at[source] >= 50:
            expected.append((source, point_no, window[-1][2], name, distance))
            cleared_at[source] = point_no
    assert_rows(live.stream_gesture_once(spark, tables), expected)


def test_detected_gestures_are_appended_to_archive(spark, tables):
    query = "SELECT id, source_id, epoch_us(ts), gesture_type, confidence FROM gesture_events"
    expected = open_tables(tables).sql(query).fetchall()
    matches = sorted(
        expected_live_matches(tables, brute.LITERAL_TEMPLATES),
        key=lambda m: (m[2][-1][3], m[1]),
    )
    for new_id, (source, _, window, name, distance) in enumerate(
        matches, max(expected)[0] + 1
    ):
        expected.append(
            (new_id, source, window[-1][2] * 1000, name, 1 - distance / 1000)
        )
    archive_df = ingest.gesture_archive(spark, tables)
    assert_rows(archive_df.withColumn("ts", unix_micros("ts")), expected)


def expected_reconciliation(tables):
    query = """SELECT source_id, list((x, y, epoch_us(captured_at) // 5000000) ORDER BY sample_id)
        FROM position_samples WHERE captured_at IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
        GROUP BY ALL"""
    paths_by_source = dict(open_tables(tables).sql(query).fetchall())
    n_gestures = Counter(
        match[0]
        for match in brute.find_matches(paths_by_source, brute.LITERAL_TEMPLATES)
    )
    return [
        (source, n, len({p[2] for p in path}), n, n_gestures[source], n, *path[-1][:2])
        for source, path in paths_by_source.items()
        for n in [len(path)]
    ]


def test_all_four_readers_account_for_every_published_sample(spark, tables):
    assert_rows(
        ingest.publish_and_read_all(spark, tables), expected_reconciliation(tables)
    )


def test_reader_can_stop_and_resume_independently(spark, awkward_dir, tmp_path):
    feeder = TableFeeder(awkward_dir, tmp_path / "data", "position_samples")
    samples_df = stream_files(
        spark, table_path(feeder.data_dir, "position_samples"), SAMPLES_SCHEMA
    )
    # Disable the lateness limit: logged samples can be arbitrarily old and must all be counted.
    application = Application(spark, str(tmp_path / "output"), lateness_ms=None)
    queries = application.start(samples_df, every="200 milliseconds")

    def feed_and_process(fraction):
        feeder.advance(fraction)
        time.sleep(0.5)
        for query in queries.values():
            query.processAllAvailable()

    try:
        feed_and_process(0.5)
        queries.pop("archiver").stop()
        feed_and_process(1.0)
        assert not application.result().filter("n_archived < n_published").isEmpty()
        application.start_readers(["archiver"])["archiver"].awaitTermination()
    finally:
        for query in queries.values():
            query.stop()
    assert_rows(application.result(), expected_reconciliation(awkward_dir))


def test_watermark_accepts_late_points_until_window_closes(spark, tmp_path, capsys):
    batches = [[0, 4_999, 5_000], [3_000, 20_000], [21_000], [1_000, 16_000]]
    job = WindowStatistics(spark, tmp_path / "output", preview=True)
    topic = FakePositionTopic(spark, tmp_path / "topic")
    topic.run_live(job, [[(1, ms) for ms in batch] for batch in batches])
    expected_counts = [(at(0), 3), (at(5_000), 1), (at(15_000), 1), (at(20_000), 2)]
    assert rows(job.result(), "window_start", "n_points") == expected_counts
    assert rows(job.dropped.read(), "seq") == [(6,)]

    commits = sorted((tmp_path / "output/windows").glob("commit=*"))
    assert [spark.read.parquet(str(commit)).count() for commit in commits] == [
        2,
        2,
        1,
        1,
    ]
    assert capsys.readouterr().out.count("|window_start") == len(batches)


def test_preview_shows_at_most_five_untruncated_rows(
    spark, awkward_dir, tmp_path, capsys
):
    job = WindowStatistics(spark, tmp_path, preview=True)
    job.drain(position_topic(spark, awkward_dir).stream())
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    assert len(lines) == 1 + 5 and not any("..." in line for line in lines)


def test_late_point_merges_two_sessions(spark, tmp_path):
    batches = [[10_000, 70_000, 100_001], [40_000], [-20_000]]
    job = SessionTracker(spark, tmp_path / "output").drain(
        create_micro_batch_stream(spark, tmp_path, batches)
    )
    expected = [(at(-20_000), at(70_000), 4), (at(100_001), at(100_001), 1)]
    assert rows(job.result(), "start_ts", "end_ts", "n_points") == expected


def test_totals_are_correct_after_table_compaction(spark, tmp_path):
    stream = create_micro_batch_stream(spark, tmp_path, [[100 * n] for n in range(18)])
    job = Odometer(spark, tmp_path / "output").drain(stream)
    assert_rows(
        job.result().select("n_points", "distance", "last_x"), [(18, 17 * 2**0.5, 17)]
    )
    assert len(job.totals.superseded_folders()) == 16


def test_gesture_area_uses_configured_lookback_window(spark, tmp_path):
    points = [(n, 1, at(0), position_payload(n, n, n), None) for n in range(9)]
    gesture_message = (0, 1, at(0), gesture_payload(6, "circle"), None)
    tables = write_tables(
        tmp_path, position_messages=points, gesture_messages=[gesture_message]
    )
    job = GestureAreas(spark, tmp_path / "output", span_ms=4)
    topics = gesture_topic(spark, tables), position_topic(spark, tables)
    job.drain(job.both_topics(*(topic.stream() for topic in topics)))
    assert rows(job.result(), "n_points", "min_x", "max_x") == [(4, 3, 6)]


def test_invalid_messages_are_quarantined_with_payloads(spark, awkward_dir, tmp_path):
    job = Odometer(spark, tmp_path).drain(position_topic(spark, awkward_dir).stream())
    rejected_df = job.rejected.read().withColumn("payload", F.hex("payload"))
    assert_rows(
        rejected_df, open_tables(awkward_dir).sql(load_plain_sql("message_quarantine"))
    )


def test_dashboard_heatmaps_count_only_displayed_points(spark, tmp_path):
    job = DashboardFeed(spark, tmp_path / "output", max_points=3, cell_size=2)
    job.drain(create_micro_batch_stream(spark, tmp_path, [[0, 0, 0], [0, 0]]))
    assert rows(job.trajectories(), "n_received", "xs") == [(5, [2, 3, 4])]
    assert rows(job.heatmaps(), "bin_x", "n_points") == [(1, 2), (2, 1)]


def test_publishing_samples_is_idempotent(spark, awkward_dir, tmp_path):
    samples_df = read_table(spark, awkward_dir, "position_samples")
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    publisher = PositionPublisher(spark, tmp_path, topic)
    publisher.publish(samples_df)
    publisher.publish(samples_df.repartition(3))
    complete_df = samples_df.dropna()
    assert rows(topic.read(), "seq") == [(n + 1,) for n in range(complete_df.count())]
    assert_rows(publisher.incomplete.read(), samples_df.exceptAll(complete_df))


def test_archive_ids_start_at_one_and_existing_rows_are_preserved(spark, tmp_path):
    stream = create_micro_batch_stream(spark, tmp_path, [[5, 6], [7]])
    for reader in ("first", "second"):
        job = PositionArchiver(
            spark, tmp_path / reader, Archive(spark, f"{tmp_path}/archive")
        )
        job.drain(stream)
    assert rows(job.result(), "id", "ts") == [(n + 1, at(5 + n % 3)) for n in range(6)]
    assert job.archive.gestures.read().isEmpty()
    with pytest.raises(ValueError, match="has rows already"):
        job.archive.positions.load(job.result())


def test_gesture_ingest_is_idempotent(spark, awkward_dir, tmp_path):
    merged_rows = rows(ingest.gesture_message_ingest(spark, awkward_dir, str(tmp_path)))
    replay_job = GestureIngest(
        spark, tmp_path / "again", Archive(spark, f"{tmp_path}/archive")
    )
    replay_job.drain(
        FolderTopic(spark, table_path(awkward_dir, "gesture_messages")).stream()
    )
    assert_rows(replay_job.result(), merged_rows)
    reasons = {reason for (reason,) in rows(replay_job.rejected.read(), "reason")}
    assert reasons == {"transport_error", "other_type", "bad_name"}


def test_readers_resume_from_their_stored_offsets(spark, awkward_dir, tmp_path):
    feeder = TableFeeder(awkward_dir, tmp_path / "data", "position_messages")
    output_dir = f"{tmp_path}/output"

    def run_readers():
        return {
            row[0]: row[1:]
            for row in rows(ingest.reader_resume(spark, feeder.data_dir, output_dir))
        }

    feeder.advance(0.5)
    halfway_offset = run_readers()[""][-1]
    feeder.advance(1.0)
    fail_at_every_write(run_readers)

    all_seqs = rows(
        open_tables(awkward_dir).sql("SELECT DISTINCT seq FROM position_messages")
    )
    committed_offsets = open_tables(awkward_dir).sql(load_plain_sql("reader_resume"))
    start_offsets = dict(rows(committed_offsets, "reader", "resumed_after"))
    for name, progress in run_readers().items():
        start = halfway_offset if start_offsets[name] is None else start_offsets[name]
        end = max(start, *all_seqs[-1])
        assert progress == (end, None, 0, 0, end)
        topic = position_topic(spark, feeder.data_dir)
        delivered_df = ResumingReader(
            spark, reader_folder(output_dir, name), topic
        ).result()
        assert rows(delivered_df, "seq") == [seq for seq in all_seqs if seq > (start,)]
