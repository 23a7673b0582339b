"""Streaming jobs that load the position and gesture topics into the archive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_millis

from pointrail.operators import decoding
from pointrail.operators.templates import Template
from pointrail.plans.tasks import run_concurrently
from pointrail.plans.workspace import cached
from pointrail.sources.archive import Archive
from pointrail.streaming.gestures import EVENT_ORDER, GestureDetector
from pointrail.streaming.job import (
    TOPIC_ORDER,
    PointJob,
    StreamJob,
    filter_by_time_ranges,
)


class PositionArchiver(PointJob):
    """Appends every valid position, including redeliveries, to the archive in arrival order."""

    def __init__(self, spark: SparkSession, output: str, archive: Archive):
        super().__init__(spark, output)
        self.archive = archive

    def process(self, points: DataFrame, tag: str) -> None:
        positions = points.withColumn("ts", timestamp_millis("ts_ms"))
        self.archive.positions.append_new(positions, TOPIC_ORDER, tag)

    def result(self) -> DataFrame:
        """Return all archived positions."""
        return self.archive.positions.rows()


class GestureArchiver(GestureDetector):
    """Detects gestures in the position topic and archives them with a confidence score."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        archive: Archive,
        templates: Sequence[Template] | None = None,
    ):
        super().__init__(spark, output, templates=templates)
        self.archive = archive

    def deliver(self, events: DataFrame, tag: str) -> None:
        self.archive.gestures.append_new(
            events.withColumns(_archive_columns()), EVENT_ORDER, tag
        )

    def result(self) -> DataFrame:
        """Return all archived gestures."""
        return self.archive.gestures.rows()


class GestureIngest(StreamJob):
    """Deduplicates events reported by other detectors and merges them into the archive."""

    def __init__(self, spark: SparkSession, output: str, archive: Archive):
        super().__init__(spark, output)
        self.archive = archive
        self.rejected = self.table("rejected", decoding.REJECTED_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decoding.drop_decoded_payloads(decoding.decode_gestures(stream))

    def commit(self, batch: DataFrame, tag: str) -> None:
        run_concurrently(
            self.spark,
            lambda: self._merge(
                decoding.filter_valid_messages(batch).withColumns(_archive_columns()),
                tag,
            ),
            lambda: self.rejected.write(decoding.rejected(batch), tag),
        )

    def result(self) -> DataFrame:
        """Return all archived gestures."""
        return self.archive.gestures.rows()

    def _merge(self, events: DataFrame, tag: str) -> None:
        event_keys = ["source_id", "ts", "gesture_type"]
        self.archive.gestures.recover()
        archived_events = filter_by_time_ranges(self.archive.gestures, "ts", events)
        new_events = (
            events.groupBy(*event_keys)
            .agg(
                F.min("seq").alias("seq"), lit(None).cast("double").alias("confidence")
            )
            .join(
                archived_events.select(*event_keys).distinct(), event_keys, "left_anti"
            )
        )
        with cached(new_events):
            self.archive.gestures.append_new(new_events, ["seq"], tag)


def _archive_columns() -> dict:
    return {"ts": timestamp_millis("ts_ms"), "gesture_type": col("gesture")}
