"""Archive tables that store all positions and gesture events with sequential ids.

An archive directory has the standard data directory layout, so the built-in queries can read it.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_millis

from pointrail.plans.slicing import numbered
from pointrail.plans.tasks import run_concurrently
from pointrail.sources.days import UNKNOWN_DAY, DayPartitionedTable, to_day_partition
from pointrail.sources.folders import AppendOnlyFolder
from pointrail.sources.inputs import GESTURE_EVENTS_SCHEMA, POSITIONS_SCHEMA, table_path

ARCHIVE_DAY_COL = "archive_day"


def archive_day() -> Column:
    """Return the partition column: the UTC date of ``ts`` as a string, or ``unknown`` if null."""
    return to_day_partition(unix_millis("ts")).alias(ARCHIVE_DAY_COL)


def with_sequential_ids(
    df: DataFrame, order_by: Sequence[str], last_id: int | None
) -> DataFrame:
    """Add a sequential ``id`` ordered by ``order_by``, starting after ``last_id`` (0 if None)."""
    return numbered(df, [], order_by, "id").withColumn("id", col("id") + (last_id or 0))


class ArchiveTable(DayPartitionedTable):
    """A table partitioned by the date of ``ts`` that assigns sequential ids to new rows."""

    def __init__(self, spark: SparkSession, path: str, schema: str = POSITIONS_SCHEMA):
        order_by = ["source_id", "ts", "id"]
        super().__init__(
            spark, path, f"{schema}, {ARCHIVE_DAY_COL} string", order_by, archive_day()
        )

    def create(self) -> None:
        """Create the table if it does not exist, writing an empty file to store its schema."""
        if not self.days():
            with self.folder.adding(f"{ARCHIVE_DAY_COL}={UNKNOWN_DAY}") as staging_path:
                self.rows().write.parquet(staging_path)

    def rows(self, days: Collection[str] | None = None) -> DataFrame:
        """Read the table without its partition column, optionally limited to ``days``."""
        return self.read(days).drop(ARCHIVE_DAY_COL)

    def last_id(self) -> int | None:
        """Return the highest id ever written, from marker files rather than a table scan."""
        return max(
            map(int, self.folder.find("_notes/*", r"last-id_(-?\d+)")), default=None
        )

    def load(self, df: DataFrame) -> None:
        """Bootstrap from an existing archive, preserving its ids. Repeated calls are no-ops."""
        if not self.has_written("loaded") and self.last_id() is not None:
            raise ValueError(
                f"{self.folder.path} has rows already; their ids could clash"
            )
        self.append(df, "loaded")

    def append_new(
        self, df: DataFrame, order_by: Sequence[str], tag: str | None = None
    ) -> None:
        """Assign the next sequential ids to ``df``, ordered by ``order_by``, and append it."""
        if not self.has_written(tag):
            self.append(with_sequential_ids(df, order_by, self.last_id()), tag)

    def _observe(self, df: DataFrame, observation: Observation) -> DataFrame:
        # Unlike a count, a maximum is unaffected by task retries.
        return df.observe(observation, F.max(col("id").cast("long")).alias("last_id"))

    def _annotate(
        self, staging_dir: AppendOnlyFolder, observation: Observation
    ) -> list[str]:
        if not self._days_in(staging_dir):
            return []
        prev_max_id = self.last_id()
        batch_max_id = observation.get["last_id"]
        if prev_max_id is not None and batch_max_id <= prev_max_id:
            return []
        staging_dir.write_text(f"_notes/last-id_{batch_max_id}", "")
        return [] if prev_max_id is None else [f"_notes/last-id_{prev_max_id}"]


class Archive:
    """The position and gesture archive tables in one directory, created if they do not exist."""

    def __init__(self, spark: SparkSession, path: str):
        self.positions = ArchiveTable(spark, table_path(path, "pointer_positions"))
        self.gestures = ArchiveTable(
            spark, table_path(path, "gesture_events"), GESTURE_EVENTS_SCHEMA
        )
        run_concurrently(spark, self.positions.create, self.gestures.create)
