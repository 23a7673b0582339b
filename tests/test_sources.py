"""Tests for output tables, topics and archive maintenance."""

import json
from datetime import date

import pytest
from pyspark.sql.functions import lit, upper
from pyspark.sql.streaming import DataStreamReader

from pointrail.operators import maintenance
from pointrail.plans.literals import create_local_df
from pointrail.queries import activity, ingest
from pointrail.sources.archive import ArchiveTable
from pointrail.sources.days import DayPartitionedTable
from pointrail.sources.inputs import MESSAGES_SCHEMA, SAMPLES_SCHEMA, read_table
from pointrail.sources.tables import Table
from pointrail.sources.topics import (
    KafkaTopic,
    from_kafka_records,
    open_topic,
    to_kafka_records,
)
from tests.support import assert_rows, at, rows

KEY_VALUE_SCHEMA = "key bigint, value string"
KAFKA_RECORDS_SCHEMA = (
    "key binary, value binary, partition int, offset bigint, timestamp timestamp"
)


def test_batch_replay_is_idempotent_and_reads_same_snapshot(spark, tmp_path):
    table = Table(spark, tmp_path / "with space, comma=sign", KEY_VALUE_SCHEMA)
    assert table.read().isEmpty() and table.highest("key") is None
    for tag, batch in [
        ("a", [(1, "a")]),
        ("b", [(2, "b")]),
        ("b", [(9, "again")]),
        ("c", []),
    ]:
        table.write(create_local_df(spark, batch, KEY_VALUE_SCHEMA), tag)
    assert rows(table.read()) == [(1, "a"), (2, "b")]
    assert rows(table.read(before="b")) == [(1, "a")]
    assert (table.highest("key"), table.highest("key", before="b")) == (2, 1)


def test_upsert_replaces_all_rows_for_key_across_compactions(spark, tmp_path):
    table, values_by_key, expected = (
        Table(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], fan_in=3),
        {},
        [],
    )
    for n in range(11):
        batch = {n % 3: [f"{n}-{copy}" for copy in range(3 - n % 2)], 10 + n: ["once"]}
        batch_rows = [(key, value) for key in batch for value in batch[key]]
        table.write(create_local_df(spark, batch_rows, KEY_VALUE_SCHEMA), str(n))
        assert_rows(table.read(before=str(n)), expected)
        assert_rows(table.written_by(str(n)), batch_rows)
        values_by_key |= batch
        expected = [
            (key, value) for key in values_by_key for value in values_by_key[key]
        ]
    assert_rows(table.read(), expected)

    active_dirs = {path.split("/")[-2] for path in table.read().inputFiles()}
    superseded_dirs = {path.split("/")[-1] for path in table.superseded_folders()}
    assert len(active_dirs) == 3
    assert superseded_dirs == {path.name for path in tmp_path.iterdir()} - active_dirs


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = Table(spark, tmp_path, KEY_VALUE_SCHEMA)
    table.write(create_local_df(spark, [(1, "a")], KEY_VALUE_SCHEMA))
    value_expr = "if(id < 7, 'b', raise_error('planned')) AS value"
    failing_df = spark.range(8).selectExpr("id AS key", value_expr)
    with pytest.raises(Exception, match="planned"):
        table.replace(failing_df)
    assert rows(table.read()) == [(1, "a")]
    table.replace(table.read().withColumn("value", upper("value")))
    assert rows(table.read()) == [(1, "A")]


def test_replace_days_overwrites_only_partitions_in_input(spark, tmp_path):
    schema, (day1, day2) = "day date, value string", (
        date(2024, 1, 1),
        date(2024, 1, 2),
    )
    table = DayPartitionedTable(spark, tmp_path, "value string, day date", ["value"])
    table.replace_days(
        create_local_df(spark, [(day1, "a"), (day2, "b"), (day2, "c")], schema)
    )
    table.replace_days(create_local_df(spark, [(day2, "d")], schema))
    for stored_df in (table.read(), spark.read.parquet(str(tmp_path))):
        assert rows(stored_df, "day", "value") == [(day1, "a"), (day2, "d")]


def test_heatmap_pyramid_write_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = rows(activity.heatmap_pyramid(spark, awkward_dir, str(tmp_path)))
    assert (
        rows(activity.heatmap_pyramid(spark, awkward_dir, str(tmp_path))) == first_run
    )
    assert spark.read.parquet(str(tmp_path)).count() == len(first_run)


def test_compaction_is_idempotent(spark, awkward_dir, tmp_path):
    positions_df = read_table(spark, awkward_dir, "pointer_positions")
    first_run = rows(
        maintenance.compact(positions_df, str(tmp_path)),
        "archive_day",
        "n_after",
        "n_after",
    )
    stored_df = ArchiveTable(spark, str(tmp_path)).rows()
    assert (
        stored_df.exceptAll(positions_df).isEmpty()
        and stored_df.count() < positions_df.count()
    )
    rerun_df = maintenance.compact(stored_df, str(tmp_path))
    assert rows(rerun_df, "archive_day", "n_before", "n_after") == first_run
    assert spark.read.parquet(str(tmp_path)).count() == sum(row[1] for row in first_run)


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    samples_df = read_table(spark, awkward_dir, "position_samples")
    merged_df = ingest.archive_backfill_merge(spark, awkward_dir, str(tmp_path))
    rerun_df = ingest.archive_backfill_merge(spark, awkward_dir, str(tmp_path))
    assert_rows(rerun_df, merged_df.withColumn("change", lit("kept")))
    quarantined_df = Table(
        spark, tmp_path / "incomplete_samples", SAMPLES_SCHEMA
    ).read()
    assert_rows(quarantined_df, samples_df.exceptAll(samples_df.dropna()))


def test_parses_servers_topic_and_options_from_kafka_uri(spark):
    topic = open_topic(
        spark, "kafka://a:9092,b:9092?startingOffsets=earliest", "default"
    )
    assert topic == KafkaTopic(
        spark, "a:9092,b:9092", "default", {"startingOffsets": "earliest"}
    )
    assert open_topic(spark, "kafka://a:9092/named", "default").name == "named"


def test_new_kafka_reader_defaults_to_latest_offsets(spark, monkeypatch):
    captured_options = []
    monkeypatch.setattr(
        DataStreamReader, "options", lambda r, **kw: captured_options.append(kw) or r
    )
    monkeypatch.setattr(
        DataStreamReader,
        "load",
        lambda r: create_local_df(spark, [], KAFKA_RECORDS_SCHEMA),
    )
    for uri in ("kafka://a:9092", "kafka://a:9092?startingOffsets=earliest"):
        stream = open_topic(spark, uri, "positions").stream()
        assert stream.dtypes == create_local_df(spark, [], MESSAGES_SCHEMA).dtypes
    assert [options["startingOffsets"] for options in captured_options] == [
        "latest",
        "earliest",
    ]
    assert {"kafka.bootstrap.servers": "a:9092", "subscribe": "positions"}.items() <= (
        captured_options[0].items()
    )


def test_kafka_reader_resumes_from_per_partition_offsets(spark, monkeypatch):
    captured_options = []
    records = [
        (None, b"", partition, offset, at(0))
        for partition in range(3)
        for offset in (1, 8)
    ]
    monkeypatch.setattr(
        DataStreamReader, "options", lambda r, **kw: captured_options.append(kw) or r
    )
    records_df = create_local_df(spark, records, KAFKA_RECORDS_SCHEMA)
    monkeypatch.setattr(DataStreamReader, "load", lambda r: records_df)
    for uri in ("kafka://a:9092?partitions=3", "kafka://a:9092"):
        stream = open_topic(spark, uri, "positions").stream(
            {0: 8 * 65_536, 1: 65_536 + 1}
        )
        assert [divmod(seq, 65_536) for (seq,) in rows(stream, "seq")] == [
            (1, 2),
            (8, 1),
            (8, 2),
        ]
    assert json.loads(captured_options[0]["startingOffsets"]) == {
        "positions": {"0": 9, "1": 2, "2": -2}
    }
    assert (
        captured_options[1]["startingOffsets"] == "earliest"
        and captured_options[1]["maxOffsetsPerTrigger"]
    )


def test_messages_round_trip_through_kafka_records(spark):
    sent = [(3, 7, b"c"), (1, 7, b"a"), (2, 7, b"b"), (4, None, b"d")]
    messages_df = create_local_df(
        spark, sent, "id bigint, source_id bigint, payload binary"
    )
    records = [
        (key and key.encode(), value, n // 3, n, at(n))
        for n, (key, value) in enumerate(
            to_kafka_records(messages_df, ["id"]).collect()
        )
    ]
    received_df = from_kafka_records(
        create_local_df(spark, records, KAFKA_RECORDS_SCHEMA)
    )
    ordered_messages = [
        (row[0], row[2]) for row in rows(received_df, "source_id", "seq", "payload")
    ]
    assert ordered_messages == [row[1:] for row in sorted(sent)]
