"""Ingestion queries: decoding, publishing, archiving and archive maintenance."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_millis, zeroifnull

from pointrail.defaults import GESTURE_TOPIC, POSITION_TOPIC
from pointrail.operators import decoding, local_time, maintenance
from pointrail.operators.points import SOURCE_KEYS
from pointrail.plans.joins import union_all
from pointrail.plans.slicing import numbered
from pointrail.plans.tasks import run_concurrently
from pointrail.plans.workspace import cached, materialize, new_checkpoint_path
from pointrail.queries.loading import gesture_topic, position_topic
from pointrail.sources.archive import Archive, ArchiveTable, with_sequential_ids
from pointrail.sources.inputs import (
    SAMPLES_SCHEMA,
    read_table,
    stream_files,
    table_path,
)
from pointrail.sources.tables import Table
from pointrail.sources.topics import LATEST, FolderTopic, Topic
from pointrail.streaming.application import Application
from pointrail.streaming.archiving import (
    GestureArchiver,
    GestureIngest,
    PositionArchiver,
)
from pointrail.streaming.job import TOPIC_ORDER, with_copy_no
from pointrail.streaming.publishing import PositionPublisher, publish_gesture_history
from pointrail.streaming.readers import TopicCopy, resume_readers

# Default for archived rows with no timestamp. Fixed so that reruns are deterministic.
RUN_TIME = datetime(2024, 6, 1, tzinfo=UTC)

# The time in a recorded topic at which new readers subscribe.
JOIN_TIME = datetime(2024, 4, 17, tzinfo=UTC)


def position_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every position message into typed columns, with nulls for unparseable fields."""
    decoded = decoding.decode_positions(position_topic(spark, data_dir).read())
    is_valid = col("reason").isNull().alias("is_valid")
    return decoded.select("seq", "source_id", "ts_ms", "x", "y", is_valid)


def valid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid position messages as typed rows, including redeliveries."""
    decoded = decoding.decode_positions(position_topic(spark, data_dir).read())
    return decoding.filter_valid_messages(decoded).select(
        "seq", "source_id", "received_at", "ts_ms", "x", "y"
    )


def message_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid and rejected position messages to separate tables; return the rejected rows."""
    output = output or new_checkpoint_path(spark, "quarantine")
    valid_table = Table(spark, f"{output}/positions", decoding.TYPED_POSITIONS_SCHEMA)
    rejected_table = Table(spark, f"{output}/rejected", decoding.REJECTED_SCHEMA)
    messages = position_topic(spark, data_dir).read()
    with cached(
        decoding.drop_decoded_payloads(decoding.decode_positions(messages))
    ) as decoded:
        run_concurrently(
            spark,
            lambda: valid_table.replace(decoding.filter_valid_messages(decoded)),
            lambda: rejected_table.replace(decoding.rejected(decoded)),
        )
    payload = F.hex("payload").alias("payload_hex")
    return rejected_table.read().select(
        "seq", "source_id", "reason", payload, "n_copies"
    )


def event_time_convert(
    spark: SparkSession, data_dir: str, run_time: datetime | None = RUN_TIME
) -> DataFrame:
    """Round-trip each archived timestamp through epoch milliseconds, the topic's wire format."""
    positions = read_table(spark, data_dir, "pointer_positions")
    return local_time.with_event_time(positions, run_time).select(
        "id", "ts_ms", timestamp_millis("ts_ms").alias("ts"), "was_defaulted"
    )


def local_event_times(
    spark: SparkSession, data_dir: str, run_time: datetime | None = RUN_TIME
) -> DataFrame:
    """Convert each archived timestamp to its device's local time."""
    positions = read_table(spark, data_dir, "pointer_positions")
    return local_time.local_times(
        positions, read_table(spark, data_dir, "devices"), run_time
    )


def position_publish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Publish device samples to a position topic and read the messages back."""
    output = output or new_checkpoint_path(spark, "position-publish")
    topic = FolderTopic(spark, f"{output}/{POSITION_TOPIC}").create()
    PositionPublisher(spark, output, topic).publish(
        _stream_samples(spark, data_dir, batch_files)
    )
    return decoding.decode_positions(_read_numbered_messages(topic)).select(
        "source_id", "message_no", "ts_ms", "x", "y", col("payload").cast("string")
    )


def gesture_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish archived gestures to a gesture topic and read the messages back."""
    topic = FolderTopic(
        spark,
        f"{output or new_checkpoint_path(spark, 'gesture-publish')}/{GESTURE_TOPIC}",
    )
    publish_gesture_history(read_table(spark, data_dir, "gesture_events"), topic)
    return decoding.decode_gestures(_read_numbered_messages(topic)).select(
        "source_id",
        "message_no",
        "type",
        "gesture",
        "ts_ms",
        col("payload").cast("string"),
    )


def position_stream_source(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Subscribe to the position topic and return the raw messages as they were delivered."""
    job = TopicCopy(spark, output or new_checkpoint_path(spark, "topic-copy"))
    messages = job.drain(position_topic(spark, data_dir, batch_files).stream()).result()
    payload = F.hex("payload").alias("payload_hex")
    return messages.select("seq", "source_id", "received_at", payload, "error_code")


def reader_resume(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Resume each position topic reader from its committed offset and report what it consumed."""
    committed_offsets = read_table(spark, data_dir, "reader_offsets")
    output = output or new_checkpoint_path(spark, "readers")
    return resume_readers(
        committed_offsets, position_topic(spark, data_dir, batch_files), output
    )


def archive_tables_create(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create an archive from the input tables, reopen it, and report row counts and next ids."""
    output = output or new_checkpoint_path(spark, "archive")
    archive = Archive(spark, output)
    run_concurrently(
        spark,
        lambda: archive.positions.load(
            read_table(spark, data_dir, "pointer_positions")
        ),
        lambda: archive.gestures.load(read_table(spark, data_dir, "gesture_events")),
    )
    reopened = Archive(spark, output)
    tables = {
        "pointer_positions": reopened.positions,
        "gesture_events": reopened.gestures,
    }
    return union_all(
        table.rows().agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            (zeroifnull(F.max("id")) + 1).alias("next_id"),
        )
        for name, table in tables.items()
    )


def archive_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequential ids from 1 to valid positions by arrival, as an empty archive would."""
    points = materialize(with_copy_no(valid_positions(spark, data_dir)))
    return with_sequential_ids(points, TOPIC_ORDER, last_id=None).select(
        "id", "seq", "source_id", "ts_ms", "x", "y"
    )


def position_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Append the position topic to a copy of the position archive, and return that archive."""
    output = output or new_checkpoint_path(spark, "position-archive")
    archive = Archive(spark, f"{output}/archive")
    archive.positions.load(read_table(spark, data_dir, "pointer_positions"))
    job = PositionArchiver(spark, output, archive)
    return job.drain(position_topic(spark, data_dir, batch_files).stream()).result()


def gesture_archive(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Append the gestures detected in the position topic to a copy of the gesture archive."""
    output = output or new_checkpoint_path(spark, "gesture-archive")
    job = GestureArchiver(
        spark, output, _create_archive_with_gestures(spark, data_dir, output)
    )
    return job.drain(position_topic(spark, data_dir, batch_files).stream()).result()


def gesture_message_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Merge the gesture topic into a copy of the gesture archive, deduplicating events."""
    output = output or new_checkpoint_path(spark, "gesture-ingest")
    job = GestureIngest(
        spark, output, _create_archive_with_gestures(spark, data_dir, output)
    )
    return job.drain(gesture_topic(spark, data_dir, batch_files).stream()).result()


def archive_backfill_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the position archive and upsert missing or corrected rows from device logs."""
    output = output or new_checkpoint_path(spark, "backfill")
    archive = ArchiveTable(spark, table_path(output, "pointer_positions"))
    archive.load(read_table(spark, data_dir, "pointer_positions"))
    changes = maintenance.backfill(
        archive, read_table(spark, data_dir, "position_samples"), output
    )
    merged = archive.rows().join(changes.select("id", "change"), "id", "left")
    return merged.fillna({"change": "kept"})


def archive_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the deduplicated position archive partitioned by day, and return a daily summary."""
    positions = read_table(spark, data_dir, "pointer_positions")
    return maintenance.compact(
        positions, output or new_checkpoint_path(spark, "compaction")
    )


def archive_lifecycle(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Create an archive, append the topic, backfill and compact it, and return a daily summary."""
    output = output or new_checkpoint_path(spark, "archive")
    archive = Archive(spark, output)
    archive.positions.load(read_table(spark, data_dir, "pointer_positions"))
    messages = position_topic(spark, data_dir, batch_files).stream()
    PositionArchiver(spark, f"{output}/archiver", archive).drain(messages, checkpoint)
    maintenance.backfill(
        archive.positions, read_table(spark, data_dir, "position_samples"), output
    )
    maintenance.deduplicate_archive(archive.positions)
    return maintenance.summarize_archive_by_day(archive.positions)


def publish_and_read_all(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
) -> DataFrame:
    """Run the publisher and all four readers on the samples, and reconcile their outputs."""
    output = output or new_checkpoint_path(spark, "application")
    application = Application(spark, output, files_per_batch=batch_files)
    return application.drain(_stream_samples(spark, data_dir, batch_files)).result()


def readers_join_live(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_files: int | None = None,
    checkpoint: str | None = None,
    join_time: datetime = JOIN_TIME,
) -> DataFrame:
    """Replay the topic, subscribe four new readers at ``join_time``, and count rows per source."""
    output = output or new_checkpoint_path(spark, "late-readers")
    application = Application(
        spark, output, checkpoint, new_readers=LATEST, files_per_batch=batch_files
    )
    recorded = position_topic(spark, data_dir).read()
    first_seq = (
        recorded.filter(col("received_at") >= join_time).agg(F.min("seq")).first()[0]
    )
    is_consumed = lit(False) if first_seq is None else col("seq") >= first_seq
    batches = {
        "n_skipped": recorded.filter(~is_consumed),
        "n_read": recorded.filter(is_consumed),
    }
    for name, messages in batches.items():
        application.positions.replay(messages, name)
        application.catch_up()
    return application.count_outputs(**batches).drop("n_window_points")


def _stream_samples(
    spark: SparkSession, data_dir: str, batch_files: int | None
) -> DataFrame:
    return stream_files(
        spark, table_path(data_dir, "position_samples"), SAMPLES_SCHEMA, batch_files
    )


def _read_numbered_messages(topic: Topic) -> DataFrame:
    return numbered(topic.read(), SOURCE_KEYS, ["seq"], "message_no")


def _create_archive_with_gestures(
    spark: SparkSession, data_dir: str, output: str
) -> Archive:
    archive = Archive(spark, f"{output}/archive")
    archive.gestures.load(read_table(spark, data_dir, "gesture_events"))
    return archive
