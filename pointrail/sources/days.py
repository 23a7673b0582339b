"""Plain Parquet tables partitioned by day, designed to hold years of data.

Any Parquet reader sees each row once. Writes are fully staged under ``_pending`` and then moved
into place, so an interrupted writer completes the move on restart. Superseded files are retained
under ``_replaced``, which readers ignore. Each table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from pointrail.functions.times import DAY_MS, date_from_ms
from pointrail.sources.folders import AppendOnlyFolder
from pointrail.sources.tables import conform_to_schema, create_empty_df

UNKNOWN_DAY = "unknown"

_SMALL_FILE_BYTES = 32 << 20
_SUPERSEDED_MANIFEST = "_superseded.json"


def to_day_partition(epoch_ms: Column) -> Column:
    """Convert epoch milliseconds to a UTC date string, or ``unknown`` if null."""
    return coalesce(date_from_ms(epoch_ms).cast("string"), lit(UNKNOWN_DAY))


class DayPartitionedTable:
    """A table partitioned by the last column of ``schema``, which is a date or date string.

    If given, the ``day`` expression derives the partition column on write. Each file is sorted by
    ``order``. Once appends leave ``merge_at`` small files in a partition, they are compacted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        order: Sequence[str],
        day: Column | None = None,
        merge_at: int = 16,
    ):
        self.spark = spark
        self.folder = AppendOnlyFolder(spark, path)
        self.schema = StructType.fromDDL(schema)
        self.column = self.schema.names[-1]
        self.order = order
        self.day = day
        self.merge_at = merge_at

    def days(self) -> list[str]:
        """List the days that have a partition."""
        return self._days_in(self.folder)

    def days_within(self, ranges: Sequence[tuple[int, int]]) -> list[str]:
        """List the partition days that overlap any of the inclusive epoch-millisecond ranges."""
        known_days = [day for day in self.days() if day != UNKNOWN_DAY]
        day_starts = np.array(known_days, "datetime64[ms]").astype(np.int64)
        return [
            day
            for day, day_start in zip(known_days, day_starts)
            if any(
                low < day_start + DAY_MS and day_start <= high for low, high in ranges
            )
        ]

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the whole table, or only the partitions for ``days``."""
        selected_days = [day for day in self.days() if days is None or day in days]
        return self._scan([f"{self.column}={day}" for day in selected_days])

    def recover(self) -> None:
        """Complete any interrupted writes. Only the table's writer may call this."""
        for write_id in self.folder.find("_pending/*", r"_pending/([\w-]+)"):
            self._move_into_place(write_id)

    def has_written(self, tag: str | None) -> bool:
        """Run :meth:`recover`, then return whether a write with ``tag`` has been committed."""
        self.recover()
        return tag is not None and self.folder.has(f"_replaced/{tag}")

    def append(self, df: DataFrame, tag: str | None = None) -> None:
        """Append ``df``, unless a write with this ``tag`` has already been committed."""
        if self.has_written(tag):
            return
        existing_days = set(self.days())
        files_to_compact = []
        for day in existing_days.intersection(self._write(df, tag)):
            small_files = [
                name for name, size in self._files(day) if size < _SMALL_FILE_BYTES
            ]
            files_to_compact += small_files if len(small_files) >= self.merge_at else []
        if files_to_compact:
            self._write(self._scan(files_to_compact), superseded=files_to_compact)

    def replace_days(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, which may be derived from this table."""
        self.recover()
        self._write(df, replaces_days=True)

    def _write(
        self,
        df: DataFrame,
        tag: str | None = None,
        superseded: Sequence[str] = (),
        replaces_days: bool = False,
    ) -> list[str]:
        write_id = tag or uuid.uuid4().hex
        observation = Observation()
        with self.folder.adding(f"_pending/{write_id}") as staging_path:
            self._save(self._observe(df, observation), staging_path)
            staging_dir = AppendOnlyFolder(self.spark, staging_path)
            days = self._days_in(staging_dir)
            if replaces_days:
                overwritten_days = set(self.days()).intersection(days)
                superseded = [
                    file for day in overwritten_days for file, _ in self._files(day)
                ]
            stale_metadata = self._annotate(staging_dir, observation)
            staging_dir.write_text(
                _SUPERSEDED_MANIFEST, json.dumps([*superseded, *stale_metadata])
            )
        self._move_into_place(write_id)
        return days

    def _save(self, df: DataFrame, path: str) -> None:
        dated_df = df if self.day is None else df.withColumn(self.column, self.day)
        # Rebalance so small partitions get a single file and large ones are split across tasks.
        rebalanced_df = conform_to_schema(dated_df, self.schema).hint(
            "rebalance", self.column
        )
        rebalanced_df.sortWithinPartitions(self.column, *self.order).write.parquet(
            path, partitionBy=self.column
        )

    def _observe(self, df: DataFrame, observation: Observation) -> DataFrame:
        """Subclass hook: collect metrics on ``df`` during the write, for :meth:`_annotate`."""
        return df

    def _annotate(
        self, staging_dir: AppendOnlyFolder, observation: Observation
    ) -> list[str]:
        """Subclass hook: stage metadata files under ``_notes`` and return the paths they replace."""
        return []

    def _move_into_place(self, name: str) -> None:
        """Commit a staged write. Safe to retry, as renames that already completed are skipped."""
        folder, pending = self.folder, f"_pending/{name}"
        for file in json.loads(folder.read_text(f"{pending}/{_SUPERSEDED_MANIFEST}")):
            if folder.has(file):
                folder.move(file, f"{pending}/_old/{file}")
        glob = f"{{{self.column}=*,_notes}}"
        pattern = rf"({self.column}=[^/,}}]+|_notes)"
        existing_subdirs = set(folder.find(glob, pattern))
        for subdir in folder.find(f"{pending}/{glob}", pattern):
            if subdir not in existing_subdirs:
                folder.move(f"{pending}/{subdir}", subdir)
                continue
            for file, _ in folder.files(f"{pending}/{subdir}"):
                folder.move(f"{pending}/{subdir}/{file}", f"{subdir}/{file}")
        folder.move(pending, f"_replaced/{name}")

    def _days_in(self, folder: AppendOnlyFolder) -> list[str]:
        return folder.find(f"{self.column}=*", rf"{self.column}=([^/,}}]+)")

    def _files(self, day: str) -> list[tuple[str, int]]:
        partition = f"{self.column}={day}"
        return [
            (f"{partition}/{name}", size) for name, size in self.folder.files(partition)
        ]

    def _scan(self, relative_paths: Sequence[str]) -> DataFrame:
        if not relative_paths:
            return create_empty_df(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(
            *(f"{self.folder.path}/{path}" for path in relative_paths)
        )
