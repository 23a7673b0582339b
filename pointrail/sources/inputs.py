"""Input table schemas and readers. Each table is a Parquet file or directory under ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

POSITIONS_SCHEMA = "id bigint, source_id bigint, ts timestamp, x int, y int"
GESTURE_EVENTS_SCHEMA = (
    "id bigint, source_id bigint, ts timestamp, gesture_type string, confidence double"
)
MESSAGES_SCHEMA = "seq bigint, source_id bigint, received_at timestamp, payload binary, error_code string"
SAMPLES_SCHEMA = (
    "sample_id bigint, source_id bigint, captured_at timestamp, x int, y int"
)

SCHEMAS = {
    "pointer_positions": POSITIONS_SCHEMA,
    "gesture_events": GESTURE_EVENTS_SCHEMA,
    "position_messages": MESSAGES_SCHEMA,
    "gesture_messages": MESSAGES_SCHEMA,
    "position_samples": SAMPLES_SCHEMA,
    "labeled_strokes": (
        "stroke_id bigint, source_id bigint, drawn_at timestamp, gesture string, "
        "xs array<int>, ys array<int>"
    ),
    "devices": (
        "source_id bigint, device_kind string, screen_width int, screen_height int, "
        "time_zone string"
    ),
    "template_library": "template_id bigint, gesture string, xs array<int>, ys array<int>",
    "screen_zones": "zone_id bigint, zone_name string, x_min int, y_min int, x_max int, y_max int",
    "reader_offsets": "commit_id bigint, reader string, committed_at timestamp, last_seq bigint",
    "phase_labels": (
        "label_id bigint, source_id bigint, start_ts timestamp, end_ts timestamp, phase string, "
        "gesture string"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the input table ``name``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding inference from Parquet footers.

    If the table is partitioned, as the archive tables are, the partition column is dropped.
    """
    declared_cols = [column.split()[0] for column in SCHEMAS[name].split(",")]
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
    return df if df.columns == declared_cols else df.select(declared_cols)


def stream_files(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet file, or all existing and new files under a directory, recursively.

    By default, a micro-batch reads all available files, so rows may be in any order across them.
    With ``files_per_batch``, files are read by modification time, which must match row order.
    """
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
