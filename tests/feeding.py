"""Helpers for feeding tables to streaming jobs incrementally and injecting failures."""

from __future__ import annotations

import os
import time
from functools import partialmethod
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pointrail.sources.days import DayPartitionedTable
from pointrail.sources.inputs import MESSAGES_SCHEMA, SCHEMAS, table_path
from pointrail.sources.tables import Table
from pointrail.sources.topics import FolderTopic
from pointrail.streaming.job import StreamJob
from tests.awkward import gesture_payload, position_payload
from tests.support import at, write_parquet

_ORDER_COLUMNS = {
    "position_messages": "seq",
    "gesture_messages": "seq",
    "position_samples": "sample_id",
}


class TableFeeder:
    """A copy of a data directory whose ``streamed_tables`` start empty and are filled in order."""

    def __init__(self, data_dir: str, target_dir: Path, *streamed_tables: str):
        self.data_dir, self._files = str(target_dir), 0
        self._tables = {}
        self._sent = dict.fromkeys(streamed_tables, 0)
        target_dir.mkdir(parents=True)
        for name in SCHEMAS:
            target_path = Path(table_path(self.data_dir, name))
            if name in streamed_tables:
                self._tables[name] = pq.read_table(table_path(data_dir, name)).sort_by(
                    _ORDER_COLUMNS[name]
                )
                target_path.mkdir()
            else:
                target_path.symlink_to(table_path(data_dir, name))

    def advance(self, fraction: float, *table_names: str) -> None:
        """Append one file per table, bringing the total delivered to ``fraction`` of its rows."""
        for name in table_names or self._tables:
            end = round(len(self._tables[name]) * fraction)
            path = f"{table_path(self.data_dir, name)}/{self._files}.parquet"
            pq.write_table(self._tables[name][self._sent[name] : end], path)
            self._sent[name], self._files = end, self._files + 1
            os.utime(path, (time.time() + self._files,) * 2)


class FakePositionTopic:
    """A file-backed topic that receives synthetic positions, one file at a time."""

    @staticmethod
    def payload(ms: int, seq: int) -> bytes:
        return position_payload(ms, seq, seq)

    def __init__(self, spark, topic_dir: Path, kind: type[FolderTopic] = FolderTopic):
        self.topic = kind(spark, str(topic_dir), 1).create()
        self._folder = topic_dir
        self._sent = 0

    def send(self, points, seqs=None) -> None:
        """Publish (source, ms) pairs with ``seqs``, defaulting to the next sequence numbers."""
        seqs = seqs or range(self._sent, self._sent + len(points))
        messages = [
            (seq, source, at(seq), self.payload(ms, seq), None)
            for seq, (source, ms) in zip(seqs, points)
        ]
        write_parquet(self._folder / "_draft", messages, MESSAGES_SCHEMA)
        os.utime(self._folder / "_draft", (time.time() + self._sent,) * 2)
        self._sent += len(points)
        (self._folder / "_draft").rename(self._folder / f"{self._sent}.parquet")

    def run_live(self, job: StreamJob, batches) -> None:
        """Start ``job``, send each batch after the previous one is processed, then stop the job."""
        query = job.start(self.topic.stream(), every="50 milliseconds")
        try:
            for batch in batches:
                self.send(batch)
                # The first call may return on a directory listing started before the file arrived.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()


class FakeGestureTopic(FakePositionTopic):
    """A file-backed topic that receives synthetic gesture reports."""

    @staticmethod
    def payload(ms: int, seq: int) -> bytes:
        return gesture_payload(ms, "circle")


def fail_after_batch(run_job) -> None:
    """Call ``run_job``, injecting a failure between the batch write and the checkpoint commit."""
    original_on_batch = StreamJob._on_batch

    def write_then_fail(job, batch_df, batch_id):
        original_on_batch(job, batch_df, batch_id)
        raise RuntimeError("planned failure")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StreamJob, "_on_batch", write_then_fail)
        with pytest.raises(StreamingQueryException, match="planned failure"):
            run_job()


def fail_at_every_write(run_job) -> None:
    """Retry ``run_job`` until it succeeds, allowing only one table commit per attempt."""
    write_permits = []

    def save_or_fail(table, df, path, original):
        try:
            write_permits.pop()
        except IndexError:
            raise RuntimeError("planned failure") from None
        original(table, df, path)

    with pytest.MonkeyPatch.context() as patch:
        for table_cls in (Table, DayPartitionedTable):
            patch.setattr(
                table_cls,
                "_save",
                partialmethod(save_or_fail, original=table_cls._save),
            )
        for _ in range(30):
            write_permits[:] = [True]
            try:
                return run_job()
            except StreamingQueryException as error:
                assert "planned failure" in str(error)
    raise AssertionError("the job makes no progress between failures")
