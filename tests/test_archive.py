"""Tests for the day-partitioned Parquet archive: readability, partition rewrites and I/O cost."""

from contextlib import suppress
from functools import partial

import pytest
from pyspark.sql import DataFrameReader

from pointrail.operators import maintenance
from pointrail.plans.literals import create_local_df
from pointrail.plans.slicing import SLICE_ROWS_SETTING
from pointrail.queries import ingest, movement, load_plain_sql
from pointrail.sources.archive import Archive
from pointrail.sources.folders import AppendOnlyFolder
from pointrail.sources.inputs import POSITIONS_SCHEMA, SAMPLES_SCHEMA, table_path
from tests.feeding import TableFeeder, fail_after_batch
from tests.support import (
    assert_rows,
    assert_same_table,
    at,
    open_tables,
    rows,
    settings,
)

DAY_MS = 86_400_000


def files_by_day(archive_dir) -> dict:
    partitions = (archive_dir / "pointer_positions.parquet").glob("archive_day=2*")
    return {
        partition.name[-2:]: sorted(partition.glob("*.parquet"))
        for partition in partitions
    }


def test_empty_archive_has_expected_schema(spark, tmp_path):
    Archive(spark, str(tmp_path))
    archive_df = spark.read.parquet(table_path(tmp_path, "pointer_positions"))
    assert archive_df.isEmpty()
    assert (
        ", ".join(map(" ".join, archive_df.dtypes))
        == f"{POSITIONS_SCHEMA}, archive_day string"
    )


def test_maintenance_rewrites_only_changed_partitions_and_keeps_archive_queryable(
    spark, tmp_path
):
    table = Archive(spark, str(tmp_path)).positions
    positions = [
        (1, 7, at(0), 0, 0),
        (2, 7, at(DAY_MS), 9, 9),
        (3, 7, at(2 * DAY_MS), 3, 0),
    ]
    table.load(
        create_local_df(spark, [*positions, (4, *positions[2][1:])], POSITIONS_SCHEMA)
    )
    files_before = files_by_day(tmp_path)

    samples = [
        (1, 7, at(0), 0, 0),
        (2, 7, at(DAY_MS), 3, 4),
        (3, 7, at(DAY_MS + 1), 3, 0),
    ]
    changes_df = maintenance.backfill(
        table, create_local_df(spark, samples, SAMPLES_SCHEMA), str(tmp_path)
    )
    assert rows(changes_df, "id", "change") == [(2, "updated"), (5, "inserted")]
    assert [
        day
        for day, files in files_by_day(tmp_path).items()
        if files != files_before[day]
    ] == ["02"]
    assert maintenance.deduplicate_archive(table) == ["2024-01-03"]
    assert files_by_day(tmp_path)["01"] == files_before["01"]

    assert rows(spark.read.parquet(table.folder.path), "id") == [(1,), (2,), (3,), (5,)]
    assert 5.0 + 4.0 in tuple(movement.path_length(spark, str(tmp_path)).first())
    report_df = ingest.archive_compaction(spark, str(tmp_path), table.folder.path)
    assert rows(report_df, "n_before", "n_after") == [(1, 1), (1, 1), (2, 2)]


def test_last_id_is_tracked_without_reading_written_files(spark, tmp_path, monkeypatch):
    table = Archive(spark, str(tmp_path)).positions
    positions = [
        (3, 7, at(0), 0, 0),
        (9, None, None, None, None),
        (None, 7, at(DAY_MS), 1, 1),
    ]
    points_df = create_local_df(spark, positions * 2, POSITIONS_SCHEMA)
    monkeypatch.setattr(
        DataFrameReader, "parquet", lambda *_: pytest.fail("a file was opened")
    )
    table.load(points_df)
    assert table.last_id() == 9
    table.append_new(points_df.drop("id").filter("x > 5"), ["x"])
    assert table.last_id() == 9
    table.append_new(points_df.drop("id"), ["x"])
    assert table.last_id() == 15
    table.replace_days(points_df)
    assert table.last_id() == 15


def test_backfill_handles_null_keys_duplicate_ids_and_empty_input(
    spark, tmp_path, any_plan
):
    def upsert(samples):
        changes_df = maintenance.backfill(
            table, create_local_df(spark, samples, SAMPLES_SCHEMA), str(tmp_path)
        )
        return rows(changes_df, "id", "change")

    table = Archive(spark, str(tmp_path)).positions
    assert upsert([]) == []
    unchanged_rows = [(2, None, at(DAY_MS), 1, 1), (3, 7, None, 2, 2)]
    table.load(
        create_local_df(
            spark, [(1, 7, at(0), None, 0)] * 2 + unchanged_rows, POSITIONS_SCHEMA
        )
    )
    samples = [(1, 7, at(0.5), 4, 4), (2, None, at(DAY_MS), 5, 5), (3, 7, None, 6, 6)]
    assert upsert(samples * 2) == [(1, "updated"), (1, "updated"), (4, "inserted")]
    assert upsert(samples[:1]) == []
    assert_rows(
        table.rows(),
        [(1, 7, at(0), 4, 4)] * 2 + unchanged_rows + [(4, None, at(DAY_MS), 5, 5)],
    )


def test_daily_report_scans_archive_twice(spark, tmp_path, monkeypatch):
    table = Archive(spark, str(tmp_path)).positions
    positions = [(n, n % 100, at(n), n, 0) for n in range(2_000)]
    table.load(create_local_df(spark, positions, POSITIONS_SCHEMA))
    archive_df = table.read()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(
        table, "read", lambda: archive_df.mapInArrow(count_rows, archive_df.schema)
    )
    # The input is large enough to trigger the group size check, but no group needs slicing.
    with settings(spark, {SLICE_ROWS_SETTING: 10}):
        report = rows(
            maintenance.summarize_archive_by_day(table), "n_points", "distance"
        )
    assert report == [(20, 1_900.0)] * 100 and rows_read.value == 2 * len(positions)


def test_daily_report_preserves_null_keys_and_duplicate_rows(spark, tmp_path, any_plan):
    table = Archive(spark, str(tmp_path)).positions
    assert maintenance.summarize_archive_by_day(table).isEmpty()
    hot_key_rows = [(n, 7, at(n), None if n == 20 else 3 * n, 4 * n) for n in range(41)]
    null_key_rows = [
        (50, 7, None, 1, 1),
        (51, None, at(0), 0, 0),
        (52, None, at(1), 3, 4),
    ]
    table.load(
        create_local_df(spark, (hot_key_rows + null_key_rows) * 2, POSITIONS_SCHEMA)
    )
    assert rows(maintenance.summarize_archive_by_day(table)) == [
        (7, "2024-01-01", 82, 0, 40, 80, 200.0),
        (7, "unknown", 2, 50, 50, 0, 0.0),
        (None, "2024-01-01", 4, 51, 52, 4, 0.0),
    ]


def test_write_recovers_from_failure_between_any_two_renames(
    spark, tmp_path, monkeypatch
):
    table = Archive(spark, str(tmp_path)).positions
    points_df = create_local_df(
        spark, [(n, 7, at(n * DAY_MS), n, n) for n in (1, 2)], POSITIONS_SCHEMA
    )
    table.load(points_df)
    original_move = AppendOnlyFolder.move
    remaining_moves = []

    def move_or_fail(folder, name, new_name):
        if not name.startswith("_draft"):
            remaining_moves.pop()
        original_move(folder, name, new_name)

    def count_attempts(action):
        for attempt in range(1, 30):
            remaining_moves[:] = [True]
            with suppress(IndexError):
                action()
                return attempt
        raise AssertionError("the write makes no progress between failures")

    monkeypatch.setattr(AppendOnlyFolder, "move", move_or_fail)
    assert (
        count_attempts(lambda: table.append_new(points_df.drop("id"), ["x"], "batch"))
        == 5
    )
    with pytest.raises(IndexError):
        table.replace_days(table.rows().filter("id > 1"))
    assert count_attempts(table.recover) == 7 and table.last_id() == 4
    assert rows(spark.read.parquet(table.folder.path), "id", "x") == [
        (2, 2),
        (3, 1),
        (4, 2),
    ]


def test_lifecycle_handles_incremental_input_crash_and_rerun(
    spark, awkward_dir, tmp_path
):
    feeder = TableFeeder(awkward_dir, tmp_path / "data", "position_messages")
    for fraction in (0.3, 0.5, 1.0):
        feeder.advance(fraction)
    run = partial(
        ingest.archive_lifecycle, spark, feeder.data_dir, str(tmp_path / "archive"), 1
    )
    fail_after_batch(run)
    first_run_rows = rows(run())
    assert_same_table(
        rerun_df := run(),
        open_tables(awkward_dir).sql(load_plain_sql("archive_lifecycle")),
    )
    assert_rows(rerun_df, first_run_rows)
    assert (tmp_path / "archive/archiver/_checkpoint/commits/2").exists()
