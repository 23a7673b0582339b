"""Skew-aware window operations: lags, running totals and row numbers.

``Window.partitionBy("source_id")`` processes each source in a single task, and one source may
hold a third of the archive. A :class:`Slicing` range-partitions each skewed group by its sort
columns into slices, which are processed independently:

* Slice boundaries are sampled rows, so slices are balanced for any distribution of ids and times.
* For lags and leads, rows near a boundary are replicated to the adjacent slice. The overlap spans
  ``before`` *sampled* rows, so it is guaranteed to contain at least that many input rows.
* For running totals, slice totals are propagated through a table with one row per boundary.

Only skewed groups are split. If there are none, or the table is only a few megabytes, the plan is
a plain window. Results do not depend on the choice of boundaries.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    from_json,
    get,
    greatest,
    inline,
    lead,
    lit,
    row_number,
    sequence,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from pointrail.functions.times import floor_divide
from pointrail.plans.tasks import estimate_size_bytes, get_parallelism

SLICE_COL = "_slice"
IS_OWN_COL = "_is_own"

# Session config that overrides the minimum target number of rows per slice.
SLICE_ROWS_SETTING = "spark.pointrail.sliceRows"
_MIN_SLICE_ROWS = 20_000

# Skip skew detection for tables of a few megabytes (these values times the minimum slice rows):
# sorting is faster than counting groups. Without keys all rows share a task, so the limit is lower.
_UNMEASURED_BYTES_KEYED = 250
_UNMEASURED_BYTES_UNKEYED = 25

# These limit the number of boundaries, and so the size of sampled, collected and broadcast data.
_SLICES_PER_TASK = 8
_MAX_SLICES = 32_768
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Slicing:
    """A plan for range-partitioning the groups (``keys``) of a table by their ``order`` columns.

    ``cuts`` holds the slice boundaries as JSON in ascending order: the first row of every slice
    except a group's first. ``lead_ins`` and ``lead_outs`` bound the overlap around each boundary.
    ``largest_group`` is 0 if the table was small enough to skip skew detection.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    place_type: StructType
    largest_group: int = 0
    cuts: tuple[str, ...] = ()
    lead_ins: tuple[str, ...] = ()
    lead_outs: tuple[str, ...] = ()

    @classmethod
    def plan(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_cols: Sequence[str],
        *,
        before: int = 0,
        after: int = 0,
        sizes: DataFrame | None = None,
    ) -> Slicing:
        """Detect skewed groups in ``df`` and choose their slice boundaries.

        ``keys`` and ``order_cols`` name numeric or string columns; empty keys mean a global sort.
        ``before`` and ``after`` are the maximum lag and lead offsets. The plan is valid for any
        table that contains all the key and order values of ``df``. If the groups have already
        been counted, pass the counts as the single-column DataFrame ``sizes`` to avoid a scan.
        """
        spark = df.sparkSession
        sort_keys_df = df.select(*keys, *order_cols)
        base_plan = cls(tuple(keys), tuple(order_cols), sort_keys_df.schema)
        min_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(_MIN_SLICE_ROWS)))
        bytes_per_row = _UNMEASURED_BYTES_KEYED if keys else _UNMEASURED_BYTES_UNKEYED
        if estimate_size_bytes(sort_keys_df) <= min_rows * bytes_per_row:
            return base_plan

        sizes = (
            sort_keys_df.groupBy(*keys).count()
            if sizes is None
            else sizes.toDF("count")
        )
        total_rows, max_group_rows = sizes.agg(F.sum("count"), F.max("count")).first()
        base_plan = replace(base_plan, largest_group=max_group_rows or 0)
        max_slices = min(_MAX_SLICES, _SLICES_PER_TASK * get_parallelism(spark))
        rows_per_slice = max(min_rows, (total_rows or 0) // max_slices)
        if base_plan.largest_group <= 2 * rows_per_slice:
            return base_plan

        samples_per_slice = max(
            min(_SAMPLES_PER_SLICE, rows_per_slice), 4 * (before + after)
        )
        sample_df = sort_keys_df.sample(
            min(1.0, samples_per_slice / rows_per_slice), seed=0
        )
        group_window = Window.partitionBy(*keys).orderBy(*order_cols)
        sort_key = base_plan._place
        boundaries = (
            (sample_df.repartition(*keys) if keys else sample_df.repartition(1))
            .distinct()
            .select(
                row_number().over(group_window).alias("sample_no"),
                sort_key.alias("cut"),
                F.lag(sort_key, before).over(group_window).alias("lead_in"),
                lead(sort_key, after).over(group_window).alias("lead_out"),
            )
            .filter(
                (col("sample_no") % samples_per_slice == 0)
                & col("lead_out").isNotNull()
            )
            .orderBy("cut")
            .limit(2 * _MAX_SLICES)
            .select(to_json("cut"), to_json("lead_in"), to_json("lead_out"))
            .collect()
        )
        if not boundaries:
            return base_plan
        cuts, lead_ins, lead_outs = zip(*boundaries)
        return replace(base_plan, cuts=cuts, lead_ins=lead_ins, lead_outs=lead_outs)

    @property
    def partition(self) -> tuple[str, ...]:
        """The partition columns that identify a slice."""
        return (*self.keys, SLICE_COL) if self.cuts else self.keys

    @property
    def window(self) -> WindowSpec:
        """The ordered window spec over a single slice."""
        return Window.partitionBy(*self.partition).orderBy(*self.order)

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the slice id column, unless this plan has no boundaries or has already added it.

        The id is the number of boundaries at or before the row, found by binary search with one
        projection per level to stay within codegen. Rows whose first key matches no split group
        skip the comparisons and share a negative id.
        """
        if not self.cuts:
            return df
        plan_metadata = {"slicing": str(hash((self.keys, self.order, self.cuts)))}
        if SLICE_COL in df.columns and df.schema[SLICE_COL].metadata == plan_metadata:
            return df
        df = df.withColumn(SLICE_COL, when(self._may_be_cut, 0).otherwise(-1))
        slice_id = col(SLICE_COL)
        left, right = 2 * slice_id, 2 * slice_id + 1
        for level in reversed(range(len(self.cuts).bit_length())):
            pivot = get(
                self._literal(self.cuts[2**level - 1 :: 2 ** (level + 1)]), slice_id
            )
            df = df.withColumn(
                SLICE_COL, when(pivot <= self._place, right).otherwise(left)
            )
        return df.withMetadata(SLICE_COL, plan_metadata)

    def overlapping(self, df: DataFrame) -> DataFrame:
        """Assign slices and replicate overlap rows, with ``IS_OWN_COL`` false on the copies."""
        df = self.assign(df)
        if not self.cuts:
            return df.withColumn(IS_OWN_COL, lit(True))
        own_slice = col("_home")
        overlaps_previous = self._place < get(
            self._literal(self.lead_outs), own_slice - 1
        )
        overlaps_next = self._place >= get(self._literal(self.lead_ins), own_slice)
        slice_ids = sequence(
            when(overlaps_previous, own_slice - 1).otherwise(own_slice),
            when(overlaps_next, own_slice + 1).otherwise(own_slice),
        )
        return (
            df.withColumnRenamed(SLICE_COL, "_home")
            .withColumn(SLICE_COL, explode(slice_ids))
            .withMetadata(SLICE_COL, df.schema[SLICE_COL].metadata)
            .withColumn(IS_OWN_COL, col(SLICE_COL) == own_slice)
            .drop("_home")
        )

    def with_neighbours(
        self, df: DataFrame, *projections: dict[str, Column], **columns: Column
    ) -> DataFrame:
        """Add ``columns``, expressions over :attr:`window`, after any intermediate ``projections``.

        Their combined lag and lead offsets must not exceed the plan's ``before`` and ``after``.
        """
        df = self.overlapping(df)
        for projection in (*projections, columns):
            df = df.withColumns(projection)
        return df.filter(IS_OWN_COL).drop(IS_OWN_COL)

    def lag(self, column: str, offset: int = 1) -> Column:
        """Return a lag expression for :meth:`with_neighbours`; a negative ``offset`` is a lead."""
        return F.lag(column, offset).over(self.window)

    def ordinal(self) -> Column:
        """Return an increasing, non-consecutive id per group; cheaper than :meth:`numbered`."""
        slice_row_number = row_number().over(self.window).cast("long")
        return (
            slice_row_number + col(SLICE_COL) * 2**32 if self.cuts else slice_row_number
        )

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_sum(df, name, lit(1))

    def running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the inclusive running sum of ``value`` per group. ``value`` must not be null."""
        return self._running(
            df, name, F.sum, value, lambda x, carry: x + zeroifnull(carry)
        )

    def running_max(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the inclusive running maximum of ``value`` per group, ignoring nulls."""
        return self._running(df, name, F.max, value, greatest)

    def _running(
        self,
        df: DataFrame,
        name: str,
        aggregate: Callable[[Column], Column],
        value: Column,
        combine: Callable[[Column, Column], Column],
    ) -> DataFrame:
        df = self.assign(df)
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial_df = df.withColumn(name, aggregate(value).over(running_window))
        if not self.cuts:
            return partial_df

        df = df.filter(self._may_be_cut)
        if len(self.keys) > 1:
            bounds_df = df.sparkSession.range(0, 1, 1, 1).select(
                inline(self._literal(self.cuts))
            )
            df = _broadcast_join_boundaries(df, bounds_df, self.keys, "left_semi")
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(SLICE_COL)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        carry_df = (
            df.groupBy(*self.partition)
            .agg(aggregate(value).alias("_carried"))
            .withColumn("_carried", aggregate(col("_carried")).over(preceding_window))
        )
        return (
            _broadcast_join_boundaries(partial_df, carry_df, self.partition, "left")
            .withColumn(name, combine(col(name), col("_carried")))
            .select(partial_df.columns)
        )

    @cached_property
    def _place(self) -> Column:
        return struct(*self.keys, *self.order)

    @cached_property
    def _may_be_cut(self) -> Column:
        """Whether a row's first key matches a split group. Supports predicate pushdown."""
        if not self.keys:
            return lit(True)
        key = col(self.keys[0])
        values = {json.loads(cut).get(self.keys[0]) for cut in self.cuts}
        is_split_key = key.isin(sorted(values - {None}))
        return is_split_key | key.isNull() if None in values else is_split_key

    def _literal(self, sort_keys: Sequence[str]) -> Column:
        return from_json(lit(f"[{','.join(sort_keys)}]"), ArrayType(self.place_type))


@dataclass(frozen=True)
class Blocks:
    """Fixed-size slices of ``size`` rows, for data that already has per-group row numbers.

    No skew detection is needed, and the overlap is exactly ``before`` and ``after`` row numbers.
    """

    keys: tuple[str, ...]
    number: str
    size: int
    before: int = 0
    after: int = 0

    @property
    def partition(self) -> tuple[str, ...]:
        """The partition columns that identify a block."""
        return *self.keys, SLICE_COL

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns within a block."""
        return (self.number,)

    def overlapping(self, df: DataFrame) -> DataFrame:
        """Assign blocks and replicate overlap rows, as in :meth:`Slicing.overlapping`."""
        shifts = -self.after, 0, self.before
        first, own_slice, last = (
            floor_divide(col(self.number) + shift, self.size) for shift in shifts
        )
        replicated_df = df.withColumn(SLICE_COL, explode(sequence(first, last)))
        return replicated_df.withColumn(IS_OWN_COL, col(SLICE_COL) == own_slice)


def numbered(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], name: str
) -> DataFrame:
    """Add a 1-based row number ordered by ``order_cols``, per group or globally without keys."""
    return Slicing.plan(df, keys, order_cols).numbered(df, name).drop(SLICE_COL)


def _broadcast_join_boundaries(
    df: DataFrame, bounds_df: DataFrame, join_keys: Sequence[str], how: str
) -> DataFrame:
    """Broadcast join a table of at most two rows per boundary. Null keys match, as in a window."""
    renamed_df = bounds_df.withColumnsRenamed(
        {name: f"_cut_{name}" for name in join_keys}
    )
    join_conditions = [col(name).eqNullSafe(col(f"_cut_{name}")) for name in join_keys]
    return df.join(broadcast(renamed_df), join_conditions, how)
