"""Loaders for the input tables and topics shared by several queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pointrail.operators.points import filter_complete_points
from pointrail.operators.strokes import prepare_strokes
from pointrail.operators.templates import library_templates
from pointrail.sources.inputs import read_table, table_path
from pointrail.sources.topics import FolderTopic


def load_archived_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the position archive, dropping incomplete rows."""
    return filter_complete_points(read_table(spark, data_dir, "pointer_positions"))


def load_recorded_strokes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and normalise the valid hand-drawn strokes."""
    return prepare_strokes(read_table(spark, data_dir, "labeled_strokes"))


def load_user_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and normalise the valid user-recorded templates."""
    return library_templates(read_table(spark, data_dir, "template_library"))


def position_topic(
    spark: SparkSession, data_dir: str, batch_files: int | None = None
) -> FolderTopic:
    """Return the file-backed topic of position messages."""
    return FolderTopic(spark, table_path(data_dir, "position_messages"), batch_files)


def gesture_topic(
    spark: SparkSession, data_dir: str, batch_files: int | None = None
) -> FolderTopic:
    """Return the file-backed topic of gesture messages."""
    return FolderTopic(spark, table_path(data_dir, "gesture_messages"), batch_files)
