"""Independent topic readers that each resume from their own committed offsets."""

from __future__ import annotations

import hashlib
import re
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, max_by

from pointrail.plans.joins import union_all
from pointrail.plans.literals import create_local_df
from pointrail.plans.tasks import run_concurrently
from pointrail.sources.inputs import MESSAGES_SCHEMA
from pointrail.sources.topics import (
    Offsets,
    Topic,
    get_consumed_offsets,
    filter_unread_messages,
)
from pointrail.streaming.job import StreamJob

_OFFSETS_SCHEMA = "partition int, last_seq bigint"
_PROGRESS_SCHEMA = (
    "reader string, resumed_after bigint, first_seq bigint, n_messages bigint, n_errors bigint, "
    "committed_seq bigint"
)

# Each reader runs a separate streaming query, which limits how many one application can host.
_MAX_READERS = 1_000


class TopicCopy(StreamJob):
    """Copies a topic's raw messages, including redeliveries, into a table."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.messages = self.table("messages", MESSAGES_SCHEMA)

    def commit(self, batch: DataFrame, tag: str) -> None:
        self.messages.write(batch, tag)

    def result(self) -> DataFrame:
        """Return all messages delivered so far."""
        return self.messages.read()


class ResumingReader(TopicCopy):
    """Delivers each message past the committed offsets once, then commits the new offsets."""

    def __init__(self, spark: SparkSession, output: str, topic: Topic):
        super().__init__(spark, output)
        self.topic = topic
        self.offsets = self.table("offsets", _OFFSETS_SCHEMA)

    def resume(self, last_seq: int | None) -> DataFrame:
        """Consume all available messages and return a one-row summary of this run.

        ``last_seq`` sets the initial offset for its own partition and applies only if no offsets
        are stored yet. ``None`` starts from the end of the topic.
        """
        is_first_run = not self.offsets.has_commits()
        if is_first_run:
            initial_seq = create_local_df(self.spark, [(last_seq,)], "seq bigint")
            consumed = self.topic.read() if last_seq is None else initial_seq
            self._store(get_consumed_offsets(consumed, self.topic))
        start_offsets = self._stored()
        self.drain(self.topic.stream(start_offsets))

        def get_max_offset(offsets: Offsets) -> Column:
            return lit(max(offsets.values(), default=None)).cast("long")

        return filter_unread_messages(self.result(), self.topic, start_offsets).agg(
            get_max_offset(
                {} if is_first_run and last_seq is None else start_offsets
            ).alias("resumed_after"),
            F.min("seq").alias("first_seq"),
            count("*").alias("n_messages"),
            count("error_code").alias("n_errors"),
            get_max_offset(self._stored()).alias("committed_seq"),
        )

    def commit(self, batch: DataFrame, tag: str) -> None:
        offsets = self._stored(before=tag)
        unread_messages = filter_unread_messages(batch, self.topic, offsets)
        self.messages.write(unread_messages.distinct(), tag)
        self._store(offsets | get_consumed_offsets(unread_messages, self.topic), tag)

    def _stored(self, before: str | None = None) -> dict[int, int]:
        return dict(self.offsets.read(before).collect())

    def _store(self, offsets: Offsets, tag: str | None = None) -> None:
        offsets_df = create_local_df(self.spark, list(offsets.items()), _OFFSETS_SCHEMA)
        self.offsets.replace(offsets_df.coalesce(1), tag)


def reader_folder(output: str, reader: str) -> str:
    """Return a reader's output directory. The hash suffix prevents file system name collisions."""
    slug = re.sub(r"[^A-Za-z0-9]+", "-", reader)[:40]
    return f"{output}/reader-{slug}-{hashlib.sha256(reader.encode()).hexdigest()[:16]}"


def resume_readers(commits: DataFrame, topic: Topic, output: str) -> DataFrame:
    """Resume each reader in a commit log from its latest commit and return its progress.

    The latest commit is used even if an earlier one has a higher offset, which indicates a rewind.
    """
    spark = commits.sparkSession
    latest_commits = commits.groupBy("reader").agg(max_by("last_seq", "commit_id"))
    readers = latest_commits.limit(_MAX_READERS + 1).collect()
    if len(readers) > _MAX_READERS:
        raise ValueError(f"The commit log names more than {_MAX_READERS} readers")
    if not readers:
        return create_local_df(spark, [], _PROGRESS_SCHEMA)

    def resume(name: str, last_seq: int | None) -> DataFrame:
        progress = ResumingReader(spark, reader_folder(output, name), topic).resume(
            last_seq
        )
        return progress.select(lit(name).alias("reader"), "*")

    return union_all(
        run_concurrently(spark, *(partial(resume, *reader) for reader in readers))
    )
