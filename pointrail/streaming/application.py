"""The end-to-end streaming application: one publisher and four independent consumers."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, element_at, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from pointrail.defaults import (
    GESTURE_TOPIC,
    LATENESS_MS,
    POSITION_TOPIC,
    TOPIC_FILES_PER_BATCH,
)
from pointrail.operators.decoding import UNKEYED_SOURCE
from pointrail.plans.joins import union_all
from pointrail.sources.archive import Archive
from pointrail.sources.topics import EARLIEST, FolderTopic, Topic, subscribe
from pointrail.streaming.archiving import PositionArchiver
from pointrail.streaming.dashboard import DashboardFeed
from pointrail.streaming.gestures import GestureDetector
from pointrail.streaming.job import await_all
from pointrail.streaming.publishing import PositionPublisher
from pointrail.streaming.statistics import WindowStatistics


class Application:
    """Publishes samples and runs the statistics, gestures, dashboard and archiver consumers.

    Each job has its own directory under ``output`` and its own checkpoint under ``checkpoints``,
    so it can be stopped and resumed independently. Topics default to directories under ``output``.
    ``new_readers`` sets whether a consumer without a checkpoint starts at the ``earliest`` or
    ``latest`` offset. ``lateness_ms`` is passed to :class:`WindowStatistics`.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoints: str | None = None,
        positions: Topic | None = None,
        gestures: Topic | None = None,
        lateness_ms: int | None = LATENESS_MS,
        new_readers: str = EARLIEST,
        files_per_batch: int | None = None,
    ):
        def build_default_topic(name: str) -> FolderTopic:
            return FolderTopic(
                spark, f"{output}/{name}", files_per_batch or TOPIC_FILES_PER_BATCH
            )

        self.new_readers = new_readers
        self.checkpoints = checkpoints or f"{output}/_checkpoints"
        self.positions = (positions or build_default_topic(POSITION_TOPIC)).create()
        self.gestures = (gestures or build_default_topic(GESTURE_TOPIC)).create()
        self.archive = Archive(spark, f"{output}/archive")
        self.publisher = PositionPublisher(spark, f"{output}/publisher", self.positions)
        self.readers = {
            "statistics": WindowStatistics(
                spark, f"{output}/statistics", lateness_ms=lateness_ms
            ),
            "gestures": GestureDetector(spark, f"{output}/gestures", self.gestures),
            "dashboard": DashboardFeed(spark, f"{output}/dashboard"),
            "archiver": PositionArchiver(spark, f"{output}/archiver", self.archive),
        }

    def start_readers(
        self, names: Iterable[str] | None = None, every: str | None = None
    ) -> dict[str, StreamingQuery]:
        """Start the named consumers (all four by default), each resuming from its checkpoint."""
        # Getting a folder topic's end offsets requires a scan, so the consumers share the result.
        get_end_offsets = cache(self.positions.end)

        def start_consumer(name: str) -> StreamingQuery:
            checkpoint = f"{self.checkpoints}/{name}"
            messages = subscribe(
                self.positions, checkpoint, self.new_readers, get_end_offsets
            )
            return self.readers[name].start(messages, checkpoint, every)

        return {
            name: start_consumer(name)
            for name in (self.readers if names is None else names)
        }

    def catch_up(self) -> Application:
        """Run all four consumers concurrently until the backlog is processed."""
        await_all(self.start_readers().values())
        return self

    def start(self, samples: DataFrame, every: str) -> dict[str, StreamingQuery]:
        """Run all five jobs with trigger interval ``every`` until their queries are stopped."""
        if self.new_readers == EARLIEST:
            # Publish pending samples first so consumers treat them as backlog, not as late data.
            self.publisher.publish(samples, f"{self.checkpoints}/publisher")
        consumer_queries = self.start_readers(every=every)
        publisher_query = self.publisher.start(
            samples, f"{self.checkpoints}/publisher", every
        )
        return {"publisher": publisher_query, **consumer_queries}

    def drain(self, samples: DataFrame) -> Application:
        """Publish pending samples, then run all four consumers concurrently until they catch up."""
        self.publisher.publish(samples, f"{self.checkpoints}/publisher")
        return self.catch_up()

    def result(self) -> DataFrame:
        """Return the published count, consumer output counts and last position for each source.

        Once all consumers have caught up, ``n_published``, ``n_window_points`` and ``n_archived``
        are equal.
        """
        last_cols = {f"last_{axis}": element_at(f"{axis}s", -1) for axis in "xy"}
        last_positions = (
            self.readers["dashboard"]
            .panels.read()
            .withColumns(last_cols)
            .select("source_id", *last_cols)
        )
        counts = self.count_outputs(n_published=self.positions.read()).drop(
            "n_refreshes"
        )
        return counts.join(last_positions, "source_id", "left")

    def count_outputs(self, **others: DataFrame) -> DataFrame:
        """Count rows per source in each consumer's output and in each DataFrame in ``others``."""
        windows = self.readers["statistics"].result()
        windows = windows.withColumnRenamed("n_points", "n_window_points")

        def select_counters(name: str, df: DataFrame, *sum_cols: str) -> DataFrame:
            source_id = coalesce("source_id", lit(UNKEYED_SOURCE)).alias("source_id")
            return df.select(source_id, lit(1).alias(name), *sum_cols)

        counters = union_all(
            [
                *(select_counters(name, df) for name, df in others.items()),
                select_counters("n_windows", windows, "n_window_points"),
                select_counters("n_gestures", self.gestures.read()),
                select_counters(
                    "n_refreshes", self.readers["dashboard"].refreshes.read()
                ),
                select_counters("n_archived", self.archive.positions.rows()),
            ]
        )
        totals = (zeroifnull(F.sum(name)).alias(name) for name in counters.columns[1:])
        return counters.groupBy("source_id").agg(*totals)
