"""Message topics backed by Kafka or by a directory of Parquet files with the same schema.

Both backends expose ``seq`` (arrival order), ``source_id`` (the key), ``received_at``, ``payload``
and ``error_code``, so every job runs unchanged on either.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from pointrail.plans.slicing import SLICE_COL, Slicing
from pointrail.plans.tasks import get_parallelism
from pointrail.sources.folders import AppendOnlyFolder
from pointrail.sources.inputs import MESSAGES_SCHEMA, stream_files
from pointrail.sources.tables import Table

# Kafka offsets are per partition, so seq = offset * slots + partition is unique within a topic.
_KAFKA_PARTITION_SLOTS = 65_536
_KAFKA_EARLIEST = -2
_KAFKA_MESSAGES_PER_BATCH = 50_000_000

EARLIEST, LATEST = "earliest", "latest"

# Consumer progress: maps each partition to the seq of its last processed message.
Offsets = Mapping[int, int]


class Topic(Protocol):
    """An ordered log of keyed messages."""

    spark: SparkSession

    def create(self) -> Topic:
        """Ensure the topic exists so consumers can start before anything is published."""

    def stream(self, offsets: Offsets | None = None) -> DataFrame:
        """Return the messages as a stream. Each consumer tracks progress in its own checkpoint.

        If ``offsets`` is given, only later messages are returned. Partitions without an offset
        are read in full.
        """

    def end(self) -> Offsets | None:
        """Return the offsets to pass to :meth:`stream` to skip all existing messages."""

    def partition(self) -> Column:
        """Derive a message's partition from ``seq``, which is monotonic only within a partition."""

    def read(self) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    def publish(
        self, messages: DataFrame, order_by: Sequence[str], tag: str | None = None
    ) -> None:
        """Publish ``source_id`` and ``payload`` rows, ordered by ``order_by`` within each source.

        ``tag`` identifies the micro-batch, for backends that can detect a replay.
        """


@dataclass(frozen=True)
class FolderTopic:
    """A single-partition topic stored as Parquet files. Publishing is exactly-once.

    File modification times follow message order, so any ``files_per_batch`` preserves ordering.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def create(self) -> FolderTopic:
        self._table.folder.create()
        return self

    def stream(self, offsets: Offsets | None = None) -> DataFrame:
        messages = stream_files(
            self.spark, self.path, MESSAGES_SCHEMA, self.files_per_batch
        )
        return filter_unread_messages(messages, self, offsets)

    def end(self) -> Offsets:
        return get_consumed_offsets(self.read(), self)

    def partition(self) -> Column:
        return lit(0).cast("long")

    def read(self) -> DataFrame:
        return self.spark.read.schema(MESSAGES_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def publish(
        self, messages: DataFrame, order_by: Sequence[str], tag: str | None = None
    ) -> None:
        table = self._table
        slicing = Slicing.plan(messages, [], order_by)
        numbered_df = slicing.numbered(messages, "_place")
        if slicing.cuts:
            numbered_df = numbered_df.repartitionById(len(slicing.cuts) + 1, SLICE_COL)
        output_df = numbered_df.select(
            (col("_place") + (table.highest("seq", tag) or 0)).alias("seq"),
            "source_id",
            current_timestamp().alias("received_at"),
            "payload",
            lit(None).alias("error_code"),
        )
        table.write(output_df, tag)

    def replay(self, messages: DataFrame, tag: str) -> None:
        """Append messages recorded from another topic unchanged. Idempotent per ``tag``."""
        self._table.write(messages.repartitionByRange("seq"), tag)

    @cached_property
    def _table(self) -> Table:
        return _MessageFiles(self.spark, self.path, MESSAGES_SCHEMA)


class _MessageFiles(Table):
    """A table that sets modification times so that streams read its files in filename order."""

    def _save(self, df: DataFrame, path: str) -> None:
        super()._save(df, path)
        AppendOnlyFolder(self.spark, path).date_in_order()


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the Spark Kafka connector. Publishing is at-least-once.

    A consumer without a checkpoint starts at the latest offset unless ``options`` override it.
    Seeking to specific offsets requires the number of ``partitions``. Without it, the consumer
    starts at the earliest offset and filters out messages it has already processed.
    """

    spark: SparkSession
    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    partitions: int = 0

    def create(self) -> KafkaTopic:
        """No-op: Kafka topics are created on the broker."""
        return self

    def stream(self, offsets: Offsets | None = None) -> DataFrame:
        options = {
            "startingOffsets": LATEST,
            "maxOffsetsPerTrigger": str(_KAFKA_MESSAGES_PER_BATCH),
            **self._subscription(),
        }
        if offsets is not None:
            options["startingOffsets"] = self._starting_offsets(offsets)
        records = self.spark.readStream.format("kafka").options(**options).load()
        return filter_unread_messages(from_kafka_records(records), self, offsets)

    def end(self) -> None:
        """Return ``None``, since Kafka resolves the latest offsets itself."""

    def partition(self) -> Column:
        return col("seq") % _KAFKA_PARTITION_SLOTS

    def read(self) -> DataFrame:
        options = {**self._subscription(), "startingOffsets": EARLIEST}
        return from_kafka_records(
            self.spark.read.format("kafka").options(**options).load()
        )

    def publish(
        self, messages: DataFrame, order_by: Sequence[str], tag: str | None = None
    ) -> None:
        writer = to_kafka_records(messages, order_by).write.format("kafka")
        writer.options(topic=self.name, **self._connection()).save()

    def _starting_offsets(self, offsets: Offsets) -> str:
        if not offsets or not self.partitions:
            return EARLIEST
        next_offsets = {
            partition: seq // _KAFKA_PARTITION_SLOTS + 1
            for partition, seq in offsets.items()
        }
        earliest_offsets = dict.fromkeys(range(self.partitions), _KAFKA_EARLIEST)
        return json.dumps({self.name: earliest_offsets | next_offsets})

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def _subscription(self) -> dict[str, str]:
        # minPartitions splits a skewed Kafka partition across multiple tasks.
        min_partitions = str(get_parallelism(self.spark))
        return {
            "subscribe": self.name,
            "minPartitions": min_partitions,
            **self._connection(),
        }


def open_topic(
    spark: SparkSession,
    location: str,
    default_name: str,
    files_per_batch: int | None = None,
) -> Topic:
    """Open a topic from a directory path or ``kafka://host:port[/name][?option=value]`` URL."""
    url = urlsplit(location)
    if url.scheme != "kafka":
        return FolderTopic(spark, location, files_per_batch)
    options = dict(parse_qsl(url.query))
    partitions = int(options.pop("partitions", 0))
    return KafkaTopic(
        spark, url.netloc, url.path.strip("/") or default_name, options, partitions
    )


def subscribe(
    topic: Topic,
    checkpoint: str,
    start_from: str | None,
    get_end_offsets: Callable[[], Offsets | None] | None = None,
) -> DataFrame:
    """Return a consumer's stream, starting a new consumer at ``earliest`` or ``latest``.

    The starting offsets are persisted under ``checkpoint``, so a restart does not skip to the new
    end of the topic. Without ``start_from``, a folder topic is read from the beginning and Kafka
    follows its options. Consumers that start together can share a ``get_end_offsets`` callable
    that caches the result of :meth:`Topic.end`.
    """
    checkpoint_dir = AppendOnlyFolder(topic.spark, checkpoint)
    get_end_offsets = get_end_offsets or topic.end
    if not checkpoint_dir.has("start.json"):
        offsets = (
            get_end_offsets()
            if start_from == LATEST
            else {} if start_from == EARLIEST else None
        )
        checkpoint_dir.write_text("start.json", json.dumps(offsets))
    offsets = json.loads(checkpoint_dir.read_text("start.json"))
    return topic.stream(
        offsets and {int(partition): seq for partition, seq in offsets.items()}
    )


def filter_unread_messages(
    messages: DataFrame, topic: Topic, offsets: Offsets | None
) -> DataFrame:
    """Keep messages after their partition's offset. Partitions without one are not filtered."""
    for partition, seq in (offsets or {}).items():
        messages = messages.filter(
            (topic.partition() != partition) | (col("seq") > seq)
        )
    return messages


def get_consumed_offsets(messages: DataFrame, topic: Topic) -> dict[int, int]:
    """Return the maximum ``seq`` per partition in ``messages``."""
    return dict(
        messages.groupBy(topic.partition().alias("partition")).max("seq").collect()
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    Each key maps to a single partition, so ``seq`` orders the messages of each source.
    """
    return records.select(
        (col("offset") * _KAFKA_PARTITION_SLOTS + col("partition")).alias("seq"),
        col("key").cast("string").try_cast("long").alias("source_id"),
        col("timestamp").alias("received_at"),
        col("value").alias("payload"),
        lit(None).cast("string").alias("error_code"),
    )


def to_kafka_records(messages: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Convert messages to Kafka records.

    Kafka preserves order per producer, so each source is written by a single task.
    """
    return (
        messages.repartition("source_id")
        .sortWithinPartitions(*order_by)
        .select(
            col("source_id").cast("string").alias("key"), col("payload").alias("value")
        )
    )
