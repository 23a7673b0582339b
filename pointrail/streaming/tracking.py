"""Per-source streaming jobs for deduplication, distance, sessionization and zone crossings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, timestamp_millis, zeroifnull

from pointrail.defaults import SESSION_GAP_MS
from pointrail.operators.decoding import TYPED_POSITIONS_SCHEMA
from pointrail.operators.points import compute_steps
from pointrail.operators.runs import merge_spans, time_spans
from pointrail.operators.zones import detect_zone_crossings
from pointrail.plans.joins import union_all
from pointrail.plans.tasks import run_concurrently
from pointrail.plans.workspace import cached
from pointrail.streaming.job import (
    TOPIC_ORDER,
    PointJob,
    filter_by_time_ranges,
    require_order,
    read_previous_state,
)


class Deduplicator(PointJob):
    """Deduplicates samples, keeping the first delivery no matter how late duplicates arrive.

    ``dropDuplicates`` would keep an arbitrary duplicate within a batch and, without a watermark,
    would hold every sample in executor state. The output table serves as the state instead.
    """

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.samples = self.history("samples", TYPED_POSITIONS_SCHEMA, "ts_ms")

    def process(self, points: DataFrame, tag: str) -> None:
        dedup_keys = ["source_id", "ts_ms", "x", "y"]
        first_deliveries = points.groupBy(*dedup_keys).agg(
            F.min("seq").alias("seq"), min_by("received_at", "seq").alias("received_at")
        )
        if not self.samples.has_written(tag):
            existing_samples = filter_by_time_ranges(self.samples, "ts_ms", points)
            self.samples.append(
                first_deliveries.join(existing_samples, dedup_keys, "left_anti"), tag
            )

    def result(self) -> DataFrame:
        """Return distinct samples with the ``seq`` and arrival time of their first delivery."""
        return self.samples.read().drop(self.samples.column)


class Odometer(PointJob):
    """Tracks each source's latest position and cumulative distance across batches."""

    _LAST = ("seq", "ts_ms", "x", "y")

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.totals = self.table(
            "totals",
            "source_id bigint, n_points bigint, distance double, last_seq bigint, "
            "last_ts_ms bigint, last_x int, last_y int",
            "source_id",
        )

    def process(self, points: DataFrame, tag: str) -> None:
        require_order(points, self.totals, tag)
        # Each source's state row becomes the first point of its path and carries the prior totals.
        previous_state = read_previous_state(
            self.totals, points, tag, ["source_id"]
        ).withColumnsRenamed({f"last_{name}": name for name in self._LAST})
        totals = (
            compute_steps(
                union_all([points.withColumn("n_points", lit(1)), previous_state]),
                TOPIC_ORDER,
            )
            .groupBy("source_id")
            .agg(
                F.sum("n_points").alias("n_points"),
                F.sum(zeroifnull("step") + zeroifnull("distance")).alias("distance"),
                *(max_by(name, "seq").alias(f"last_{name}") for name in self._LAST),
            )
        )
        self.totals.write(totals, tag)

    def result(self) -> DataFrame:
        """Return one row of totals for each source that has sent a point."""
        return self.totals.read()


class ZoneWatcher(PointJob):
    """Logs an event whenever a pointer enters or exits one of the ``zones``."""

    def __init__(self, spark: SparkSession, output: str, zones: DataFrame):
        super().__init__(spark, output)
        self.zones = zones
        self.positions = self.table(
            "last_positions",
            "source_id bigint, last_seq bigint, x int, y int",
            "source_id",
        )
        self.events = self.table(
            "events",
            "seq bigint, zone_id bigint, source_id bigint, event string, ts_ms bigint",
        )

    def process(self, points: DataFrame, tag: str) -> None:
        def write_events() -> None:
            # The stored position has a null seq, so it sorts before its source's new points.
            points_with_state = union_all(
                [
                    points,
                    read_previous_state(self.positions, points, tag, ["source_id"]),
                ]
            )
            steps = compute_steps(points_with_state, TOPIC_ORDER).filter(
                col("seq").isNotNull()
            )
            self.events.write(detect_zone_crossings(steps, self.zones), tag)

        require_order(points, self.positions, tag)
        latest_positions = points.groupBy("source_id").agg(
            F.max("seq").alias("last_seq"),
            *(max_by(axis, "seq").alias(axis) for axis in "xy"),
        )
        run_concurrently(
            self.spark,
            write_events,
            lambda: self.positions.write(latest_positions, tag),
        )

    def result(self) -> DataFrame:
        """Return all events. Types alternate per source and zone, starting with ``enter``."""
        return self.events.read()


class SessionTracker(PointJob):
    """Sessionizes points by event time. A late point may extend a session or merge two."""

    def __init__(self, spark: SparkSession, output: str, gap_ms: int = SESSION_GAP_MS):
        super().__init__(spark, output)
        self.gap_ms = gap_ms
        # A row with null ``n_points`` is a tombstone for a session merged into another. It retains
        # ``end_ms`` so that a time filter matching an old version also matches the newer ones.
        self.sessions = self.table(
            "sessions",
            "source_id bigint, start_ms bigint, end_ms bigint, n_points bigint, "
            "min_x int, min_y int, max_x int, max_y int",
            "source_id",
            "start_ms",
        )

    def process(self, points: DataFrame, tag: str) -> None:
        new_spans = time_spans(points, self.gap_ms)
        time_bounds = new_spans.groupBy("source_id").agg(
            (F.min("start_ms") - self.gap_ms).alias("from_ms"),
            (F.max("end_ms") + self.gap_ms).alias("to_ms"),
        )

        def filter_merge_candidates(sessions: DataFrame) -> DataFrame:
            in_range = filter_by_time_ranges(
                sessions, "ts_ms", points, self.gap_ms, ("start_ms", "end_ms")
            )
            return in_range.join(time_bounds, "source_id").filter(
                "end_ms >= from_ms AND start_ms <= to_ms"
            )

        existing_sessions = self.sessions.read(tag, filter_merge_candidates).filter(
            col("n_points").isNotNull()
        )
        existing_spans = existing_sessions.select(*new_spans.columns)
        with cached(new_spans.union(existing_spans)) as spans:
            merged = merge_spans(spans, self.gap_ms)
            superseded = existing_spans.join(merged, self.sessions.key, "left_anti")
            tombstones = superseded.select(*self.sessions.key, "end_ms")
            self.sessions.write(union_all([merged, tombstones]), tag)

    def result(self) -> DataFrame:
        """Return the current version of all sessions, including those that may still be open."""
        return (
            self.sessions.read()
            .filter(col("n_points").isNotNull())
            .withColumns(
                {name: timestamp_millis(name) for name in ("start_ms", "end_ms")}
            )
            .withColumnsRenamed({"start_ms": "start_ts", "end_ms": "end_ts"})
        )
