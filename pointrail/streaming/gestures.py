"""Streaming jobs that detect gestures and join reported gestures to their positions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, desc, explode, lit

from pointrail.defaults import GESTURE_POINTS, GESTURE_TOPIC, WINDOW_MS
from pointrail.functions.payloads import GESTURE_MESSAGE_TYPE
from pointrail.functions.times import floor_divide
from pointrail.operators import decoding
from pointrail.operators.detection import (
    detect_gestures,
    select_non_overlapping_matches,
)
from pointrail.operators.gesture_places import (
    with_drawing_areas,
    instants,
    merge_instants,
)
from pointrail.operators.points import SOURCE_KEYS
from pointrail.operators.templates import (
    Template,
    calibrated_templates,
    literal_templates,
)
from pointrail.plans.joins import union_all
from pointrail.plans.ranking import top_k
from pointrail.plans.slicing import Slicing
from pointrail.plans.tasks import run_concurrently
from pointrail.plans.workspace import cached
from pointrail.sources.days import DayPartitionedTable
from pointrail.sources.tables import Table
from pointrail.sources.topics import FolderTopic, Topic
from pointrail.streaming.job import (
    TOPIC_ORDER,
    PointJob,
    StreamJob,
    filter_by_time_ranges,
    require_order,
    read_previous_state,
)

# Events are ordered by the message that completed their window.
EVENT_ORDER = ("seq", "point_no")


class GestureDetector(PointJob):
    """Matches templates against a sliding window of each source's last ``size`` points.

    Every match emits an event. The window is not reset by a match or by inactivity, so one stroke
    produces a burst of events. Events are written to a table and published to the gesture
    ``topic``, which defaults to a directory under ``output``.
    """

    default_templates = staticmethod(literal_templates)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        topic: Topic | None = None,
        templates: Sequence[Template] | None = None,
        size: int = GESTURE_POINTS,
    ):
        super().__init__(spark, output)
        self.topic = topic or FolderTopic(spark, f"{self.output}/{GESTURE_TOPIC}")
        self.size = size
        self.templates = self.default_templates() if templates is None else templates
        self.buffers = self.table(
            "buffers",
            "source_id bigint, point_no bigint, seq bigint, ts_ms bigint, x int, y int",
            "source_id",
        )
        self.events = self.table(
            "events",
            "source_id bigint, point_no bigint, seq bigint, ts_ms bigint, gesture string, "
            "distance double, confidence double",
        )

    def process(self, points: DataFrame, tag: str) -> None:
        require_order(points, self.buffers, tag, "seq")
        with cached(self._continue_paths(points, tag)) as paths:
            # Fewer than ``size`` points are buffered between batches, so every full window is new.
            matches = detect_gestures(
                paths, self.templates, ["seq", "ts_ms"], [self.size]
            )
            latest_points = top_k(
                paths, SOURCE_KEYS, [desc("point_no")], self.size - 1, "age"
            )
            run_concurrently(
                self.spark,
                lambda: self.report(matches, tag),
                lambda: self.buffers.write(latest_points, tag),
            )

    def report(self, matches: DataFrame, tag: str) -> None:
        """Write a batch's matches to the events table and deliver them."""
        self.events.write(matches, tag)
        self.deliver(self.events.written_by(tag), tag)

    def deliver(self, events: DataFrame, tag: str) -> None:
        """Publish a batch's events."""
        self.topic.publish(decoding.encode_gestures(events), EVENT_ORDER, tag)

    def result(self) -> DataFrame:
        """Return all events. ``point_no`` is the per-source row number of an event's last point."""
        return self.events.read().withColumn("type", lit(GESTURE_MESSAGE_TYPE))

    def _continue_paths(self, points: DataFrame, tag: str) -> DataFrame:
        """Union new points with their sources' buffered points, continuing the row numbering."""
        buffered_points = read_previous_state(self.buffers, points, tag, ["source_id"])
        # The row with a source's previous count has a null seq, so it sorts before the new points.
        previous_counts = buffered_points.groupBy("source_id").agg(
            F.max("point_no").alias("n_before")
        )
        combined_df = union_all([points, previous_counts])
        new_points = (
            Slicing.plan(combined_df, SOURCE_KEYS, TOPIC_ORDER)
            .running_sum(combined_df, "point_no", coalesce("n_before", lit(1)))
            .filter(col("seq").isNotNull())
        )
        return new_points.select(*buffered_points.columns).union(buffered_points)


class SingleShotDetector(GestureDetector):
    """Emits one event per stroke by requiring ``size`` new points between a source's matches."""

    default_templates = staticmethod(calibrated_templates)

    @cached_property
    def last_events(self) -> Table:
        """State table holding the ``point_no`` of each source's latest event."""
        return self.table(
            "last_events", "source_id bigint, point_no bigint", "source_id"
        )

    def report(self, matches: DataFrame, tag: str) -> None:
        with cached(matches):
            previous_events = read_previous_state(
                self.last_events, matches, tag, ["source_id"]
            )
            selected_matches = select_non_overlapping_matches(
                union_all([matches, previous_events]), self.size
            )
            super().report(selected_matches.filter(col("gesture").isNotNull()), tag)
        events_by_source = self.events.written_by(tag).groupBy("source_id")
        self.last_events.write(
            events_by_source.agg(F.max("point_no").alias("point_no")), tag
        )


class GestureAreas(StreamJob):
    """Enriches each reported gesture with the bounding box of its source's preceding points.

    Gestures and positions can arrive in either order with any delay. Both are persisted, and a
    gesture's area is recomputed whenever points arrive near its timestamp. Use :meth:`both_topics`
    to build the input stream.
    """

    def __init__(self, spark: SparkSession, output: str, span_ms: int = WINDOW_MS):
        super().__init__(spark, output)
        self.span_ms = span_ms
        bbox_schema = "n_points bigint, min_x int, min_y int, max_x int, max_y int"
        self.rejected = self.table(
            "rejected", f"{decoding.REJECTED_SCHEMA}, topic string"
        )
        self.instants = self.history(
            "instants", f"source_id bigint, ts_ms bigint, {bbox_schema}", "ts_ms"
        )
        self.areas = self.table(
            "areas",
            f"gesture_seq bigint, source_id bigint, gesture string, ts_ms bigint, {bbox_schema}",
            "gesture_seq",
        )

    @staticmethod
    def both_topics(
        gesture_messages: DataFrame, position_messages: DataFrame
    ) -> DataFrame:
        """Decode and union the two message streams, labeling each row with its ``topic``."""
        decoded_streams = {
            "gestures": decoding.decode_gestures(gesture_messages),
            "positions": decoding.decode_positions(position_messages),
        }
        labeled_streams = (
            stream.withColumn("topic", lit(name))
            for name, stream in decoded_streams.items()
        )
        return decoding.drop_decoded_payloads(union_all(labeled_streams))

    def commit(self, batch: DataFrame, tag: str) -> None:
        run_concurrently(
            self.spark,
            lambda: self._join(decoding.filter_valid_messages(batch), tag),
            lambda: self.rejected.write(decoding.rejected(batch, "topic"), tag),
        )

    def result(self) -> DataFrame:
        """Return one row per gesture message, with the count and bounding box of its points."""
        return self.areas.read()

    def _join(self, messages: DataFrame, tag: str) -> None:
        points = messages.filter(col("topic") == "positions")
        gestures = messages.filter(col("topic") == "gestures").select(
            col("seq").alias("gesture_seq"), "source_id", "gesture", "ts_ms"
        )
        if self.areas.has_commits(before=tag):
            affected_areas = self.areas.read(
                tag, lambda areas: self._within_span(areas, points, side=1)
            )
            gestures = gestures.union(affected_areas.select(*gestures.columns))
        # On replay, the history table may already contain this batch's points.
        is_stored = self.instants.has_written(tag)
        with cached(gestures), cached(instants(points)) as new_instants:
            nearby_instants = merge_instants(
                self._within_span(self.instants, gestures, side=-1)
            )
            if not is_stored:
                nearby_instants = nearby_instants.unionByName(
                    self._in_blocks(new_instants, gestures, side=-1)
                )
            self.areas.write(
                with_drawing_areas(gestures.distinct(), nearby_instants, self.span_ms),
                tag,
            )
            # Append last, because appending may compact the history files read above.
            self.instants.append(new_instants, tag)

    def _within_span(
        self, table: DataFrame | DayPartitionedTable, batch: DataFrame, side: int
    ) -> DataFrame:
        """Apply :meth:`_in_blocks` to a stored table, reading only time ranges near ``batch``."""
        return self._in_blocks(
            filter_by_time_ranges(table, "ts_ms", batch, self.span_ms), batch, side
        )

    def _in_blocks(self, df: DataFrame, batch: DataFrame, side: int) -> DataFrame:
        """Semi-join ``df`` to ``batch`` on source and time bucket.

        Each ``batch`` row also matches the previous (``side=-1``) or next (``side=1``) bucket.
        """
        time_bucket = floor_divide(col("ts_ms"), self.span_ms)
        target_buckets = explode(array(time_bucket, time_bucket + side)).alias("block")
        return (
            df.withColumn("block", time_bucket)
            .join(
                batch.select("source_id", target_buckets).distinct(),
                ["source_id", "block"],
                "left_semi",
            )
            .drop("block")
        )
