"""Position archive maintenance: backfill from device logs and deduplication of resent rows.

Both overwrite only the affected day partitions and are safe to rerun after an interruption.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    lit,
    struct,
    timestamp_millis,
    unix_millis,
    when,
)

from pointrail.operators.points import (
    TIME_ORDER,
    filter_complete_points,
    is_complete,
    deduplicate_by_timestamp,
    compute_steps,
)
from pointrail.plans.joins import join_dimension
from pointrail.plans.workspace import scratch, stored
from pointrail.sources.archive import (
    ARCHIVE_DAY_COL,
    ArchiveTable,
    archive_day,
    with_sequential_ids,
)
from pointrail.sources.days import to_day_partition
from pointrail.sources.inputs import SAMPLES_SCHEMA
from pointrail.sources.tables import Table

_MERGE_KEYS = ["source_id", "ts_ms"]


def backfill(archive: ArchiveTable, samples: DataFrame, output_path: str) -> DataFrame:
    """Upsert device samples into the archive and return the changed rows.

    The merge key is source and millisecond, and only the last sample uploaded for each key is
    used. Matched rows take the sample's position (``change`` is ``updated``), and unmatched
    samples get new ids (``change`` is ``inserted``). Incomplete samples are quarantined under
    ``output_path``. The merge is idempotent.
    """
    spark = archive.spark
    is_valid = is_complete("captured_at")
    Table(spark, f"{output_path}/incomplete_samples", SAMPLES_SCHEMA).replace(
        samples.filter(~is_valid)
    )
    archive.recover()
    valid_samples = samples.filter(is_valid).withColumn(
        "ts_ms", unix_millis("captured_at")
    )
    sample_metrics = Observation()
    change_metrics = Observation()
    with scratch(spark, "backfill") as store:
        latest_samples = deduplicate_by_timestamp(valid_samples, "sample_id")
        latest_samples = latest_samples.observe(
            sample_metrics, collect_set(to_day_partition(col("ts_ms"))).alias("days")
        )
        latest_samples = store(latest_samples).withColumn(
            "ts", timestamp_millis("ts_ms")
        )
        archived = archive.rows(sample_metrics.get["days"]).withColumn(
            "ts_ms", unix_millis("ts")
        )
        corrections = latest_samples.select(
            *_MERGE_KEYS, struct("x", "y").alias("sample")
        )
        matched = store(join_dimension(archived, corrections, _MERGE_KEYS, "inner"))
        updated = matched.filter(col("sample") != struct("x", "y")).select(
            "id", "source_id", "ts", "sample.*", lit("updated").alias("change")
        )
        unmatched = store(
            latest_samples.join(
                matched.select(*_MERGE_KEYS).distinct(), _MERGE_KEYS, "left_anti"
            )
        )
        inserted = with_sequential_ids(unmatched, ["sample_id"], archive.last_id())
        inserted = inserted.withColumn("change", lit("inserted")).select(
            updated.columns
        )
        changes = updated.union(inserted)
        changes = changes.observe(
            change_metrics, collect_set(archive_day()).alias("days")
        )
        changes = stored(changes, "backfill-changes")
    if days := change_metrics.get["days"]:
        unchanged = archive.rows(days).join(changes, "id", "left_anti")
        archive.replace_days(unchanged.unionByName(changes.drop("change")))
    return changes


def deduplicate_positions(positions: DataFrame) -> DataFrame:
    """Deduplicate rows by source, timestamp and position, keeping the lowest id.

    ``n_copies`` holds each group's original row count. Rows with a null timestamp are all kept.
    """
    undated_id = when(col("ts").isNull(), col("id")).alias("undated_id")
    deduplicated = positions.groupBy("source_id", "ts", "x", "y", undated_id).agg(
        F.min("id").alias("id"), count("*").alias("n_copies")
    )
    return deduplicated.select("id", "source_id", "ts", "x", "y", "n_copies")


def deduplicate_archive(archive: ArchiveTable) -> list[str]:
    """Deduplicate the day partitions that contain duplicates, and return the rewritten days."""
    archive.recover()
    days = _collect_days(
        deduplicate_positions(archive.rows()).filter(col("n_copies") > 1)
    )
    if days:
        archive.replace_days(deduplicate_positions(archive.rows(days)))
    return days


def compact(positions: DataFrame, output_path: str) -> DataFrame:
    """Write deduplicated ``positions`` by day and return statistics for each written partition.

    ``output_path`` may point to the table that ``positions`` is read from.
    """
    table = ArchiveTable(positions.sparkSession, output_path)
    input_counts = stored(
        positions.groupBy(archive_day()).agg(count("*").alias("n_before")), "days"
    )
    table.replace_days(deduplicate_positions(positions))
    output_by_day = table.read().groupBy(ARCHIVE_DAY_COL)
    output_stats = output_by_day.agg(
        count("*").alias("n_after"),
        count_distinct("source_id").alias("n_sources"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )
    return input_counts.join(output_stats, ARCHIVE_DAY_COL)


def summarize_archive_by_day(archive: ArchiveTable) -> DataFrame:
    """Return row counts, id range and distance over complete points for each source and day."""
    positions = archive.read()
    keys = ["source_id", ARCHIVE_DAY_COL]
    counts = positions.groupBy(*keys).agg(
        count("*").alias("n_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
        count_if(is_complete()).alias("n_points"),
    )
    counts = stored(counts, "daily-counts")
    steps = compute_steps(
        filter_complete_points(positions),
        TIME_ORDER,
        keys,
        sizes=counts.select("n_points"),
    )
    distances = steps.groupBy(*keys).agg(F.sum("step").alias("distance"))
    return counts.join(distances, keys, "left").fillna({"distance": 0.0})


def _collect_days(df: DataFrame) -> list[str]:
    return sorted(day for (day,) in df.select(archive_day()).distinct().collect())
