"""Sliding windows over each source's consecutive points, used as input to gesture matching.

Windows overlap, so a table of them is fifty times the size of the points. :func:`scan_windows`
therefore shuffles only the points and builds the windows inside the task that consumes them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pointrail.defaults import GESTURE_POINTS
from pointrail.operators.points import (
    ARRIVAL_ORDER,
    SOURCE_KEYS,
    deduplicate_by_timestamp,
)
from pointrail.plans.slicing import IS_OWN_COL, Blocks, Slicing, numbered
from pointrail.plans.tasks import repartition_for_cpu

# Block size, in window lengths. Matching a window costs far more than shuffling a point, so each
# source is distributed across tasks in small blocks.
_BLOCK_WINDOWS = 10


class Windows(NamedTuple):
    """A batch of ``size``-point windows that end at the indices ``ends`` of the sorted ``rows``."""

    rows: dict[str, np.ndarray]
    ends: np.ndarray
    size: int

    def paths(self) -> np.ndarray:
        """Return a complex matrix with one column per window, oldest point first."""
        return (self.rows["x"] + 1j * self.rows["y"])[self.positions()]

    def positions(self) -> np.ndarray:
        """Return the index into ``rows`` of each point in :meth:`paths`."""
        return np.arange(1 - self.size, 1)[:, None] + self.ends

    def first(self, column: str) -> np.ndarray:
        """Return the value of ``column`` at each window's first point."""
        return self.rows[column][self.ends - (self.size - 1)]

    def last(self, column: str) -> np.ndarray:
        """Return the value of ``column`` at each window's last point."""
        return self.rows[column][self.ends]

    def only(self, selector: np.ndarray) -> Windows:
        """Select windows by boolean mask or index array."""
        return self._replace(ends=self.ends[selector])


def trajectory_windows(
    points: DataFrame, size: int = GESTURE_POINTS, separator: str | None = None
) -> DataFrame:
    """Return one row per full window in arrival order, with coordinates in ``xs`` and ``ys``.

    Coordinates are arrays, or delimited strings if ``separator`` is set. Each point is formatted
    once and reused across the windows that contain it.
    """

    def build_coordinates(windows: Windows, axis: str) -> pa.Array:
        values = pa.array(windows.rows[axis])
        indices = windows.positions().T.ravel()
        offsets = np.arange(0, len(indices) + 1, size)
        if separator is None:
            return pa.ListArray.from_arrays(offsets, values.take(indices))
        strings = pa.ListArray.from_arrays(offsets, values.cast("string").take(indices))
        return pc.binary_join(strings, separator)

    def to_columns(batches: Iterator[Windows]) -> Iterator[dict]:
        for windows in batches:
            yield {
                "last_id": windows.last("id"),
                "source_id": windows.last("source_id"),
                "first_id": windows.first("id"),
                "ts": windows.last("ts"),
                "xs": build_coordinates(windows, "x"),
                "ys": build_coordinates(windows, "y"),
            }

    coord_type = "array<int>" if separator is None else "string"
    schema = f"last_id long, source_id long, first_id long, ts timestamp, xs {coord_type}, ys {coord_type}"
    points = number_points(points).select("source_id", "point_no", "id", "ts", "x", "y")
    return scan_windows(points, [size], to_columns, schema)


def number_points(points: DataFrame) -> DataFrame:
    """Add ``point_no``, the per-source row number in arrival order, if it is missing."""
    if "point_no" in points.columns:
        return points
    return numbered(points, SOURCE_KEYS, ARRIVAL_ORDER, "point_no")


def scan_windows(
    points: DataFrame,
    sizes: Sequence[int],
    evaluate_fn: Callable[[Iterator[Windows]], Iterator[dict]],
    schema: str,
    slicing: Slicing | None = None,
) -> DataFrame:
    """Pass every full window of each size in ``sizes`` to ``evaluate_fn`` exactly once.

    ``evaluate_fn`` runs once per task. It receives the task's windows in batches and yields dicts
    of result columns. The columns of ``points`` must be non-null numbers or timestamps. Points
    are ordered by ``point_no``, or by the order of ``slicing`` if given.
    """
    slicing = slicing or Blocks(
        SOURCE_KEYS, "point_no", _BLOCK_WINDOWS * max(sizes), max(sizes) - 1
    )
    partition_cols = slicing.partition
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in evaluate_fn(_iter_full_windows(batches, partition_cols, sizes)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return (
        repartition_for_cpu(slicing.overlapping(points), *partition_cols)
        .sortWithinPartitions(*partition_cols, *slicing.order)
        .mapInArrow(process_partition, result_schema)
    )


def repeated_movements(points: DataFrame, size: int = GESTURE_POINTS) -> DataFrame:
    """Find step sequences that repeat exactly anywhere in the archive, a sign of scripted input.

    Windows that contain a stationary step are skipped. Patterns are compared by value rather
    than by hash, and are packed into one byte per coordinate when the steps are small enough.
    """

    def encode_patterns(batches: Iterator[Windows]) -> Iterator[dict]:
        for windows in batches:
            steps = np.diff(windows.paths(), axis=0).T
            is_moving = (steps != 0).all(axis=1)
            windows = windows.only(is_moving)
            steps = np.ascontiguousarray(steps[is_moving])
            deltas = steps.view(float)
            # Encodings are unique: the pattern determines the dtype, and each dtype gives a
            # different byte length.
            dtype_indices = np.searchsorted(
                [2**7, 2**15], np.abs(deltas).max(axis=1), side="right"
            )
            for index, dtype in enumerate((np.int8, np.int16, np.int64)):
                mask = dtype_indices == index
                yield {
                    "pattern": [row.tobytes() for row in deltas[mask].astype(dtype)],
                    "source_id": windows.last("source_id")[mask],
                    "id": windows.last("id")[mask],
                    "distance": np.abs(steps[mask]).sum(axis=1),
                }

    slicing = Slicing.plan(points, SOURCE_KEYS, ["ts_ms"], before=size - 1)
    schema = "pattern binary, source_id bigint, id bigint, distance double"
    return (
        scan_windows(
            deduplicate_by_timestamp(points), [size], encode_patterns, schema, slicing
        )
        .groupBy("pattern")
        .agg(
            F.min("id").alias("example_id"),
            count("*").alias("n_windows"),
            count_distinct("source_id").alias("n_sources"),
            F.min("distance").alias("distance"),
        )
        .where(col("n_windows") > 1)
        .drop("pattern")
    )


def _iter_full_windows(
    batches: Iterator[pa.RecordBatch],
    partition_cols: Sequence[str],
    sizes: Sequence[int],
) -> Iterator[Windows]:
    """Yield full windows from sorted batches, carrying each batch's tail over to the next."""
    tail = None
    for batch in batches:
        combined = batch if tail is None else pa.concat_batches([tail, batch])
        rows = {
            name: combined[name].to_numpy(zero_copy_only=False)
            for name in combined.schema.names
        }
        for size in sizes:
            ends = np.arange(max(len(combined) - len(batch), size - 1), len(combined))
            windows = Windows(rows, ends, size)
            same_partition = [
                windows.first(name) == windows.last(name) for name in partition_cols
            ]
            windows = windows.only(
                np.all([windows.last(IS_OWN_COL), *same_partition], axis=0)
            )
            if len(windows.ends):
                yield windows
        tail = combined.slice(max(0, len(combined) - max(sizes) + 1))
