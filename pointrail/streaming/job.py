"""Base classes and helpers for streaming jobs: query startup, batch tags and state tables.

Most jobs here depend on per-source ordering or must accept arbitrarily late points. They store
state in their output tables rather than in ``applyInPandasWithState``, which would send all of a
skewed source's rows in a batch through one task and hold the full history on executors.
Each batch reads the table snapshots that precede it and commits under its own tag, so results
do not depend on batch boundaries or restarts.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Mapping
from time import perf_counter
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, unix_millis
from pyspark.sql.streaming import StreamingQuery

from pointrail.functions.times import DAY_MS, floor_divide
from pointrail.operators import decoding
from pointrail.plans.tasks import run_concurrently
from pointrail.plans.workspace import cached
from pointrail.sources.days import DayPartitionedTable, to_day_partition
from pointrail.sources.tables import Table

# Arrival order within a micro-batch. Redeliveries share a seq, so copy_no breaks ties.
TOPIC_ORDER = ("seq", "copy_no")

_MAX_TIME_RANGES = 64

_log = logging.getLogger(__name__)


class OutOfOrderError(RuntimeError):
    """Raised when a micro-batch contains messages that precede those already processed."""


class StreamJob(ABC):
    """A streaming query that writes its results to tables under the ``output`` directory."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = str(output).rstrip("/")

    def table(self, name: str, schema: str, *key_columns: str) -> Table:
        """Return an output table of this job. Writes are upserts if ``key_columns`` are given."""
        return Table(self.spark, f"{self.output}/{name}", schema, key_columns)

    def history(self, name: str, schema: str, time_column: str) -> DayPartitionedTable:
        """Return a table for appends and lookups, partitioned by the day of ``time_column``."""
        path = f"{self.output}/{name}"
        day = to_day_partition(col(time_column))
        return DayPartitionedTable(
            self.spark, path, f"{schema}, day string", [time_column], day
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before :meth:`commit`."""
        return stream

    @abstractmethod
    def commit(self, batch: DataFrame, tag: str) -> None:
        """Write one cached, non-empty micro-batch. A replay has the same rows and ``tag``."""

    def start(
        self, stream: DataFrame, checkpoint: str | None = None, every: str | None = None
    ) -> StreamingQuery:
        """Start the query with the trigger interval ``every``, or ``availableNow`` if omitted.

        A job started from an existing ``checkpoint`` resumes where it stopped.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option(
                "checkpointLocation", str(checkpoint or f"{self.output}/_checkpoint")
            )
            .trigger(**trigger)
            .start()
        )

    def drain(self, stream: DataFrame, checkpoint: str | None = None) -> Self:
        """Process all available data, blocking until the query terminates."""
        await_all([self.start(stream, checkpoint)])
        return self

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Spark stores the query ID in the checkpoint. A new checkpoint restarts batch IDs at 0
        # but has a different query ID, so its batches are not mistaken for replays.
        query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query_id is None:
            raise RuntimeError(
                "The query's id is not visible; PYSPARK_PIN_THREAD must stay on"
            )
        start_time = perf_counter()
        with cached(batch):
            if n_rows := batch.count():
                self.commit(batch, f"{query_id}-{batch_id}")
                elapsed_ms = 1_000 * (perf_counter() - start_time)
                _log.info(
                    "%s: update of %d rows took %d ms",
                    type(self).__name__,
                    n_rows,
                    elapsed_ms,
                )


class PointJob(StreamJob):
    """A position topic consumer that processes valid points and quarantines invalid messages."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.rejected = self.table("rejected", decoding.REJECTED_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decoding.drop_decoded_payloads(decoding.decode_positions(stream))

    def commit(self, batch: DataFrame, tag: str) -> None:
        run_concurrently(
            self.spark,
            lambda: self.process(
                with_copy_no(decoding.filter_valid_messages(batch)), tag
            ),
            lambda: self.rejected.write(decoding.rejected(batch), tag),
        )

    @abstractmethod
    def process(self, points: DataFrame, tag: str) -> None:
        """Update the job's tables with the points from one micro-batch."""


def await_all(queries: Collection[StreamingQuery]) -> None:
    """Wait for all queries to terminate. Stop the rest if one fails or the wait is interrupted."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def with_copy_no(batch: DataFrame) -> DataFrame:
    """Add a unique ``copy_no`` so that even heavily duplicated rows can be split across tasks.

    The batch must come directly from its source so that a recomputed task assigns the same IDs.
    """
    return batch.withColumn("copy_no", monotonically_increasing_id())


def require_order(
    points: DataFrame, state_table: Table, tag: str, seq_column: str = "last_seq"
) -> None:
    """Raise ``OutOfOrderError`` if a point precedes its source's stored ``seq_column`` value.

    Without this check, jobs that depend on per-source ordering would produce incorrect results.
    """
    if not state_table.has_commits(before=tag):
        return
    first_seqs = points.groupBy("source_id").agg(F.min("seq").alias("first_seq"))
    state = read_previous_state(state_table, first_seqs, tag, ["source_id"]).join(
        first_seqs, "source_id"
    )
    if violation := state.where(col("first_seq") < col(seq_column)).first():
        raise OutOfOrderError(
            f"Source {violation.source_id} has message {violation.first_seq} after {violation[seq_column]}. "
            "Files must reach a topic in the order of their messages."
        )


def compute_time_ranges(
    df: DataFrame, time_ms: Column, margin_ms: int = 0
) -> list[tuple[int, int]]:
    """Return inclusive ranges covering the ``time_ms`` values in ``df``, padded by ``margin_ms``.

    Each day gets its own range so that an outlier, such as a 1970 timestamp, does not produce one
    range spanning all data. Above ``_MAX_TIME_RANGES``, ranges with the smallest gaps are merged.
    """
    bounds = (F.min(time_ms) - margin_ms).alias("low"), (
        F.max(time_ms) + margin_ms + 1
    ).alias("high")
    daily_ranges = (
        df.groupBy(floor_divide(time_ms, DAY_MS)).agg(*bounds).toArrow().sort_by("low")
    )
    if not len(daily_ranges):
        return []
    low = daily_ranges["low"].to_numpy()
    high = daily_ranges["high"].to_numpy()
    gap_indices = np.sort(
        np.argsort(high[:-1] - low[1:], kind="stable")[: _MAX_TIME_RANGES - 1]
    )
    return list(
        zip(
            low[np.append(0, gap_indices + 1)].tolist(),
            high[np.append(gap_indices, -1)].tolist(),
        )
    )


def filter_by_time_ranges(
    stored: DataFrame | DayPartitionedTable,
    time_column: str,
    batch: DataFrame,
    margin_ms: int = 0,
    interval_columns: tuple[str, str] | None = None,
) -> DataFrame:
    """Filter ``stored`` to the time ranges covered by ``batch``, padded by ``margin_ms``.

    ``time_column`` holds timestamps or epoch milliseconds in both inputs, unless the stored rows
    use the start and end columns in ``interval_columns`` instead. The filter is pushed down to the
    Parquet scan. For a day-partitioned table, other days are pruned before files are listed.
    """
    is_timestamp = dict(batch.dtypes)[time_column] == "timestamp"
    ranges = compute_time_ranges(
        batch, unix_millis(time_column) if is_timestamp else col(time_column), margin_ms
    )
    if isinstance(stored, DayPartitionedTable):
        stored = stored.read(stored.days_within(ranges)).drop(stored.column)
    bound_sql, (start, end) = (
        "timestamp_millis({})" if is_timestamp else "{}"
    ), interval_columns or [time_column] * 2
    predicates = (
        f"({end} >= {bound_sql} AND {start} <= {bound_sql})".format(*bounds)
        for bounds in ranges
    )
    return stored.where(" OR ".join(predicates) or "false")


def read_previous_state(
    table: Table, batch: DataFrame, tag: str, keys: list[str], time: str | None = None
) -> DataFrame:
    """Read ``table`` as it was before this batch, limited to the ``keys`` present in ``batch``.

    ``time`` optionally names the key column that holds epoch milliseconds.
    """

    def filter_to_batch_keys(stored: DataFrame) -> DataFrame:
        if time is not None:
            stored = filter_by_time_ranges(stored, time, batch)
        return stored.join(batch.select(*keys).distinct(), keys, "left_semi")

    return table.read(tag, filter_to_batch_keys)


def upsert_aggregates(
    table: Table,
    batch_aggs: DataFrame,
    tag: str,
    time: str | None = None,
    merge: Mapping[str, Callable[[str], Column]] | None = None,
) -> None:
    """Merge batch aggregates into a keyed table, summing columns not overridden in ``merge``."""
    if not table.has_commits(before=tag):
        table.write(batch_aggs, tag)
        return
    measures = [name for name in table.schema.names if name not in table.key]
    with cached(batch_aggs):
        totals = (
            batch_aggs.unionByName(
                read_previous_state(table, batch_aggs, tag, table.key, time)
            )
            .groupBy(*table.key)
            .agg(
                *((merge or {}).get(name, F.sum)(name).alias(name) for name in measures)
            )
        )
        table.write(totals, tag)
