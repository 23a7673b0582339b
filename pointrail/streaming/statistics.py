"""Streaming window statistics, their changelog, and late-data metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    row_number,
    timestamp_millis,
    try_divide,
    unix_millis,
)
from pyspark.sql.streaming import StreamingQuery

from pointrail.defaults import LATENESS_MS, WINDOW_MS
from pointrail.functions.times import HOUR_MS, floor_to
from pointrail.operators.decoding import decode_positions, has_valid_time
from pointrail.operators.points import SOURCE_KEYS, sum_where
from pointrail.plans.joins import join_dimension, union_all
from pointrail.plans.slicing import Slicing
from pointrail.plans.tasks import run_concurrently
from pointrail.streaming.job import (
    TOPIC_ORDER,
    PointJob,
    StreamJob,
    upsert_aggregates,
    require_order,
    read_previous_state,
)

PREVIEW_ROWS = 5


class WindowStatistics(StreamJob):
    """Upserts the mean position, bounding box and point count per source and window.

    Each source has its own watermark, which trails its maximum event time by ``lateness_ms`` and
    advances between micro-batches. In live mode, messages whose window the watermark has passed
    go to the ``dropped`` table. The backlog at startup or restart is never dropped, and
    ``lateness_ms=None`` disables dropping entirely. Executors hold no state between batches.
    ``preview`` prints a few updated rows per batch. With ``per_source=False``, messages from all
    sources are aggregated as a single pointer.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_ms: int = WINDOW_MS,
        lateness_ms: int | None = LATENESS_MS,
        preview: bool = False,
        per_source: bool = True,
    ):
        super().__init__(spark, output)
        self.window_ms = window_ms
        self.lateness_ms = lateness_ms
        self.preview = preview
        self.keys = SOURCE_KEYS if per_source else ()
        schema = "".join(f"{key} bigint, " for key in self.keys) + (
            "window_ms bigint, sum_x bigint, sum_y bigint, count_x bigint, count_y bigint, "
            "min_x int, min_y int, max_x int, max_y int, n_points bigint"
        )
        self.windows = self.table("windows", schema, *self.keys, "window_ms")
        self.marks = self.table(
            "high_marks", "source_id bigint, mark_ms bigint", "source_id"
        )
        self.dropped = self.table(
            "dropped",
            "seq bigint, source_id bigint, ts_ms bigint, x int, y int, mark_ms bigint",
        )
        self._is_live = False

    def start(
        self, stream: DataFrame, checkpoint: str | None = None, every: str | None = None
    ) -> StreamingQuery:
        """Start the query. If ``every`` is set, drain the backlog before entering live mode."""
        if every:
            self.drain(stream, checkpoint)
        self._is_live = bool(every)
        return super().start(stream, checkpoint, every)

    def prepare(self, stream: DataFrame) -> DataFrame:
        window_start = floor_to(col("ts_ms"), self.window_ms).alias("window_ms")
        decoded = decode_positions(stream.filter(col("error_code").isNull()))
        return decoded.filter(has_valid_time()).select(
            "seq", "source_id", "ts_ms", "x", "y", window_start
        )

    def commit(self, batch: DataFrame, tag: str) -> None:
        agg_funcs = {"sum": F.sum, "count": count, "min": F.min, "max": F.max}
        measures = [
            func(axis).alias(f"{name}_{axis}")
            for name, func in agg_funcs.items()
            for axis in "xy"
        ]
        merge_funcs = {
            f"{name}_{axis}": agg_funcs[name]
            for name in ("min", "max")
            for axis in "xy"
        }
        windows = self._in_time(batch, tag).groupBy(*self.windows.key)
        batch_aggs = windows.agg(*measures, count("*").alias("n_points"))
        max_event_times = batch.groupBy("source_id").agg(
            F.max("ts_ms").alias("mark_ms")
        )
        run_concurrently(
            self.spark,
            lambda: upsert_aggregates(
                self.windows, batch_aggs, tag, "window_ms", merge_funcs
            ),
            lambda: upsert_aggregates(
                self.marks, max_event_times, tag, merge={"mark_ms": F.max}
            ),
        )
        if self.preview:
            self._statistics(self.windows.written_by(tag)).show(
                PREVIEW_ROWS, truncate=False
            )

    def result(self) -> DataFrame:
        """Return the latest statistics for each window."""
        return self._statistics(self.windows.read())

    def _in_time(self, batch: DataFrame, tag: str) -> DataFrame:
        """Filter out late messages, persisting them first so that a replay drops the same rows."""
        if self._is_live and self.lateness_ms is not None:
            batch_with_state = join_dimension(
                batch,
                read_previous_state(self.marks, batch, tag, ["source_id"]),
                SOURCE_KEYS,
            )
            window_expiry_ms = col("window_ms") + self.window_ms + self.lateness_ms
            self.dropped.write(
                batch_with_state.filter(window_expiry_ms <= col("mark_ms")), tag
            )
        if not self.dropped.has_commits():
            return batch
        late_seqs = self.dropped.written_by(tag).select("seq").distinct()
        return join_dimension(batch, late_seqs, ["seq"], "left_anti")

    def _statistics(self, windows: DataFrame) -> DataFrame:
        return windows.select(
            *self.keys,
            timestamp_millis("window_ms").alias("window_start"),
            timestamp_millis(col("window_ms") + self.window_ms).alias("window_end"),
            *(
                try_divide(f"sum_{axis}", f"count_{axis}").alias(f"avg_{axis}")
                for axis in "xy"
            ),
            *(f"{name}_{axis}" for name in ("min", "max") for axis in "xy"),
            "n_points",
        )


class PerSourceLateness(PointJob):
    """Closes windows by per-source event time, so clock skew in one source cannot affect others.

    A point is dropped if its window ended at least ``lateness_ms`` before the maximum event time
    seen from its source. Unlike a Spark watermark, this threshold is updated with every point.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_ms: int = WINDOW_MS,
        lateness_ms: int = LATENESS_MS,
    ):
        super().__init__(spark, output)
        self.window_ms = window_ms
        self.lateness_ms = lateness_ms
        self.marks = self.table(
            "high_marks", "source_id bigint, ts_ms bigint, last_seq bigint", "source_id"
        )
        self.windows = self.table(
            "windows",
            "source_id bigint, window_ms bigint, n_accepted bigint, n_late_accepted bigint, "
            "n_dropped bigint, sum_x bigint, sum_y bigint",
            "source_id",
            "window_ms",
        )

    def process(self, points: DataFrame, tag: str) -> None:
        require_order(points, self.marks, tag)
        # The state row has a null seq, so it sorts before its source's new points.
        points_with_state = union_all(
            [points, read_previous_state(self.marks, points, tag, ["source_id"])]
        )
        window_start = floor_to(col("ts_ms"), self.window_ms)
        is_accepted = window_start + self.window_ms > col("mark_ms") - self.lateness_ms
        batch_aggs = (
            Slicing.plan(points_with_state, SOURCE_KEYS, TOPIC_ORDER)
            .running_max(points_with_state, "mark_ms", col("ts_ms"))
            .filter(col("seq").isNotNull())
            .groupBy("source_id", window_start.alias("window_ms"))
            .agg(
                count_if(is_accepted).alias("n_accepted"),
                count_if(is_accepted & (col("ts_ms") < col("mark_ms"))).alias(
                    "n_late_accepted"
                ),
                count_if(~is_accepted).alias("n_dropped"),
                *(sum_where(is_accepted, axis).alias(f"sum_{axis}") for axis in "xy"),
            )
        )
        high_water_marks = points.groupBy("source_id").agg(
            F.max("ts_ms").alias("ts_ms"), F.max("seq").alias("last_seq")
        )
        run_concurrently(
            self.spark,
            lambda: upsert_aggregates(self.windows, batch_aggs, tag, time="window_ms"),
            lambda: upsert_aggregates(
                self.marks,
                high_water_marks,
                tag,
                merge={"ts_ms": F.max, "last_seq": F.max},
            ),
        )

    def result(self) -> DataFrame:
        """Return accepted, late and dropped counts and the mean accepted position per window."""
        return self.windows.read().select(
            "source_id",
            timestamp_millis("window_ms").alias("window_start"),
            "n_accepted",
            "n_late_accepted",
            "n_dropped",
            *_means("n_accepted"),
        )


class StatisticsChangelog(PointJob):
    """Logs one revision of a window for each delivery period in which it received points.

    Revisions are based on broker time rather than micro-batches, so the log is reproducible.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window_ms: int = WINDOW_MS,
        delivery_ms: int = WINDOW_MS,
    ):
        super().__init__(spark, output)
        self.window_ms = window_ms
        self.delivery_ms = delivery_ms
        self.log = self.table(
            "revisions",
            "source_id bigint, window_ms bigint, delivery_ms bigint, n_new bigint, new_x bigint, "
            "new_y bigint, revision int, n_points bigint, sum_x bigint, sum_y bigint",
            "source_id",
            "window_ms",
            "delivery_ms",
        )

    def process(self, points: DataFrame, tag: str) -> None:
        window_keys = ["source_id", "window_ms"]
        delta_to_total = {"n_new": "n_points", "new_x": "sum_x", "new_y": "sum_y"}
        deliveries = points.groupBy(
            "source_id",
            floor_to(col("ts_ms"), self.window_ms).alias("window_ms"),
            floor_to(unix_millis("received_at"), self.delivery_ms).alias("delivery_ms"),
        ).agg(
            count("*").alias("n_new"),
            *(F.sum(axis).alias(f"new_{axis}") for axis in "xy"),
            lit(True).alias("changed"),
        )
        cumulative_window = Window.partitionBy(*window_keys).orderBy("delivery_ms")
        revisions = (
            union_all(
                [
                    deliveries,
                    read_previous_state(
                        self.log, deliveries, tag, window_keys, "window_ms"
                    ),
                ]
            )
            .groupBy(*self.log.key)
            .agg(
                *(F.sum(delta).alias(delta) for delta in delta_to_total),
                F.max("changed").alias("changed"),
            )
            .withColumns(
                {
                    total: F.sum(delta).over(cumulative_window)
                    for delta, total in delta_to_total.items()
                }
            )
            .withColumn("revision", row_number().over(cumulative_window))
            .withColumn("changed", F.max("changed").over(cumulative_window))
        )
        self.log.write(revisions.filter("changed"), tag)

    def result(self) -> DataFrame:
        """Return the changelog with each revision's new point count and running window totals."""
        return self.log.read().select(
            "source_id",
            timestamp_millis("window_ms").alias("window_start"),
            timestamp_millis("delivery_ms").alias("delivery_start"),
            "revision",
            "n_new",
            "n_points",
            *_means("n_points"),
        )


class DeliveryLag(PointJob):
    """Measures event-to-broker latency per source and hour to detect clock skew."""

    def __init__(
        self, spark: SparkSession, output: str, lateness_ms: int = LATENESS_MS
    ):
        super().__init__(spark, output)
        self.lateness_ms = lateness_ms
        # Use a decimal sum: 1970 timestamps lag by decades, so the total can overflow 64 bits.
        self.hours = self.table(
            "hours",
            "source_id bigint, hour_ms bigint, n_points bigint, min_lag_ms bigint, "
            "sum_lag_ms decimal(38,0), max_lag_ms bigint, n_late bigint, n_ahead bigint",
            "source_id",
            "hour_ms",
        )

    def process(self, points: DataFrame, tag: str) -> None:
        received_ms = unix_millis("received_at")
        lag_ms = received_ms - col("ts_ms")
        hourly_aggs = points.groupBy(
            "source_id", floor_to(received_ms, HOUR_MS).alias("hour_ms")
        ).agg(
            count("*").alias("n_points"),
            F.min(lag_ms).alias("min_lag_ms"),
            F.sum(lag_ms.cast("decimal(28,0)")).alias("sum_lag_ms"),
            F.max(lag_ms).alias("max_lag_ms"),
            count_if(lag_ms > self.lateness_ms).alias("n_late"),
            count_if(lag_ms < 0).alias("n_ahead"),
        )
        upsert_aggregates(
            self.hours,
            hourly_aggs,
            tag,
            "hour_ms",
            {"min_lag_ms": F.min, "max_lag_ms": F.max},
        )

    def result(self) -> DataFrame:
        """Return min, mean and max lag, and counts of points late or ahead of broker time."""
        return self.hours.read().select(
            "source_id",
            timestamp_millis("hour_ms").alias("hour_start"),
            "n_points",
            "min_lag_ms",
            (col("sum_lag_ms").cast("double") / col("n_points")).alias("avg_lag_ms"),
            "max_lag_ms",
            "n_late",
            "n_ahead",
        )


def _means(count_column: str) -> list[Column]:
    return [
        try_divide(f"sum_{axis}", count_column).alias(f"avg_{axis}") for axis in "xy"
    ]
