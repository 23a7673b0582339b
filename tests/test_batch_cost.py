"""File reads and directory listings per micro-batch must not grow over a job's lifetime."""

from collections import defaultdict
from functools import partialmethod

import pytest

from pointrail.sources.archive import Archive
from pointrail.sources.days import DayPartitionedTable
from pointrail.sources.folders import AppendOnlyFolder
from pointrail.sources.inputs import SAMPLES_SCHEMA, stream_files, table_path
from pointrail.sources.tables import Table
from pointrail.sources.topics import FolderTopic
from pointrail.streaming.archiving import GestureIngest
from pointrail.streaming.dashboard import HotZones
from pointrail.streaming.gestures import GestureAreas
from pointrail.streaming.publishing import PositionPublisher
from pointrail.streaming.tracking import Deduplicator, Odometer, SessionTracker
from tests.feeding import TableFeeder, FakeGestureTopic, FakePositionTopic
from tests.support import rows

# With compaction after every two writes, these batches follow one and two levels of compaction.
EARLY, LATE = 3, 5


@pytest.fixture
def costs(spark, monkeypatch):
    """Lower the compaction thresholds and record the files read and tables listed per batch."""
    opened_files = defaultdict(set)
    listed_tables = defaultdict(set)

    def get_batch_id():
        return int(spark.sparkContext.getLocalProperty("streaming.sql.batchId") or -1)

    def spy_scan(table, parts, original):
        df = original(table, parts)
        opened_files[get_batch_id()].update(df.inputFiles())
        return df

    def spy_find(folder, glob, pattern, original):
        if glob == "commit=*":
            listed_tables[get_batch_id()].add(folder.path)
        return original(folder, glob, pattern)

    for table_cls, options in (
        (Table, {"fan_in": 2}),
        (DayPartitionedTable, {"merge_at": 2}),
    ):
        monkeypatch.setattr(
            table_cls, "__init__", partialmethod(table_cls.__init__, **options)
        )
        monkeypatch.setattr(
            table_cls, "_scan", partialmethod(spy_scan, original=table_cls._scan)
        )
    monkeypatch.setattr(
        AppendOnlyFolder,
        "find",
        partialmethod(spy_find, original=AppendOnlyFolder.find),
    )
    return opened_files, listed_tables


@pytest.mark.parametrize(
    "job_type", [Deduplicator, HotZones, SessionTracker, GestureAreas, GestureIngest]
)
def test_batch_io_does_not_grow_over_time(spark, tmp_path, costs, job_type):
    positions = FakePositionTopic(spark, tmp_path / "positions")
    gestures = FakeGestureTopic(spark, tmp_path / "gestures")
    for batch_id in range(LATE + 1):
        for producer in (positions, gestures):
            producer.send([(1, 100 * batch_id)])
    if job_type is GestureIngest:
        job = GestureIngest(
            spark, tmp_path / "output", Archive(spark, tmp_path / "archive")
        )
        stream_df = gestures.topic.stream()
    else:
        job = job_type(spark, tmp_path / "output")
        stream_df = positions.topic.stream()
    if job_type is GestureAreas:
        stream_df = job.both_topics(gestures.topic.stream(), stream_df)
    job.drain(stream_df)

    opened_files, listed_tables = costs
    assert 0 < len(opened_files[LATE]) <= len(opened_files[EARLY])
    assert listed_tables[0] and not listed_tables[LATE]


def test_publisher_lists_topic_only_in_first_batch(spark, awkward_dir, tmp_path, costs):
    feeder = TableFeeder(awkward_dir, tmp_path / "data", "position_samples")
    for fraction in (0.3, 0.6, 1.0):
        feeder.advance(fraction)
    topic = FolderTopic(spark, str(tmp_path / "topic"))
    samples_df = stream_files(
        spark, table_path(feeder.data_dir, "position_samples"), SAMPLES_SCHEMA, 1
    )
    PositionPublisher(spark, tmp_path / "output", topic).publish(samples_df)

    _, listed_tables = costs
    assert [topic.path in listed_tables[batch_id] for batch_id in range(3)] == [
        True,
        False,
        False,
    ]
    assert len(list((tmp_path / "topic").glob("commit=*"))) == 3
    seqs = [seq for (seq,) in rows(topic.read(), "seq")]
    assert seqs == list(range(1, len(seqs) + 1))


def test_restarted_job_picks_up_writes_from_another_instance(spark, tmp_path):
    producer = FakePositionTopic(spark, tmp_path / "topic")
    first_job, second_job = (Odometer(spark, tmp_path / "output") for _ in range(2))
    for n_sent, job in enumerate([first_job, second_job, first_job], 1):
        producer.send([(1, n_sent)])
        job.drain(producer.topic.stream())
        assert rows(first_job.result(), "n_points") == [(n_sent,)]
