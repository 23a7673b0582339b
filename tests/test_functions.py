"""Hand-computed test cases for formatting, time zone conversion and geometry."""

from datetime import UTC, datetime
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F
from pyspark.sql.functions import col, degrees

from pointrail.functions.formatting import format_ratio
from pointrail.operators import dashboard, heatmaps, local_time, motion, statistics
from pointrail.plans.literals import create_local_df
from pointrail.sources.inputs import POSITIONS_SCHEMA
from tests.support import START_MS, assert_rows, at, create_points_df, rows


def test_format_ratio_rounds_half_to_ceiling_without_negative_zero(spark):
    cases = [
        (201, 200, "1.01"),
        (1, 8, "0.13"),
        (-1, 8, "-0.12"),
        (-1, 200, "0.00"),
        (-1, 199, "-0.01"),
        (2**62, 2**31, "2147483648.00"),
    ]
    df = create_local_df(spark, cases, "total bigint, n bigint, text string")
    assert_rows(df.withColumn("text", format_ratio(col("total"), col("n"))), cases)


def test_bucket_distance_excludes_steps_across_bucket_boundaries(spark):
    points_df = create_points_df(
        spark, [(59_999, 0, 0), (60_000, 3, 4), (60_001, 3, 4), (60_002, 6, 8)]
    )
    assert rows(motion.path_length(points_df)) == [(1, 4, 10.0, 5.0)]
    summary_df = dashboard.bucket_summaries(points_df).select(
        *dashboard.summary_lines()
    )
    assert rows(summary_df, "distance_line")[0] == ("Distance parcourue: 0.00 pixels",)
    assert rows(summary_df)[1] == (
        "Nombre de points: 3",
        "Position X moyenne: 4.00",
        "Position Y moyenne: 5.33",
        "Distance parcourue: 5.00 pixels",
    )


def test_turn_angle_is_exactly_zero_for_straight_motion(spark):
    points_df = create_points_df(
        spark, [(0, 0), (1, 7), (4, 28), (4, 28), (5, 28), (5, 20), (5, 99)]
    )
    turns_df = motion.kinematics(points_df).select("id", degrees(F.abs("turn")))
    assert [turn for _, turn in rows(turns_df)] == [None, None, 0, None, None, 90, 180]


def test_cells_and_windows_are_half_open_including_negative_values(spark):
    pre_epoch_offset_ms = -START_MS - 0.5
    path = [
        (0, 0, 0),
        (4_999.999, 119, 119),
        (5_000, 120, 0),
        (pre_epoch_offset_ms, -1, 0),
    ]
    points_df = create_points_df(spark, path)
    assert rows(heatmaps.cell_counts(points_df)) == [(-1, 0, 1), (0, 0, 2), (1, 0, 1)]
    windows = rows(statistics.window_stats(points_df), "window_start", "n_points")
    assert windows == [(at(-START_MS - 5_000), 1), (at(0), 2), (at(5_000), 1)]
    assert rows(points_df, "ts_ms")[0] == (-1,)


def test_local_times_falls_back_to_utc_without_exact_iana_name(spark):
    valid_zones = [
        "Europe/Paris",
        "America/St_Johns",
        "Australia/Lord_Howe",
        "Etc/GMT+5",
        "EST",
        "ROC",
    ]
    invalid_zones = [
        "europe/paris",
        "Europe/Paris ",
        "+02:00",
        "UTC+2",
        "PST",
        "Z",
        "localtime",
        "",
        None,
    ]
    timestamps = [
        datetime(2024, 3, 31, 0, 59, 59, 999_999, UTC),
        datetime(2024, 3, 31, 1, tzinfo=UTC),
        datetime(2024, 3, 10, 2, 30, tzinfo=UTC),
        None,
    ]
    zones = list(enumerate(valid_zones + invalid_zones))
    run_time = datetime(2024, 6, 1, tzinfo=UTC)
    positions = [
        (n, source_id, ts, 0, 0)
        for source_id, _ in zones
        for n, ts in enumerate(timestamps)
    ]
    result_df = local_time.local_times(
        create_local_df(spark, positions, POSITIONS_SCHEMA),
        create_local_df(spark, zones, "source_id bigint, time_zone string"),
        run_time,
    )
    expected = []
    for n, source_id, ts, *_ in positions:
        zone = valid_zones[source_id] if source_id < len(valid_zones) else "UTC"
        local_ts = (ts or run_time).astimezone(ZoneInfo(zone))
        expected.append((source_id, n, zone, f"{local_ts:%Y-%m-%d %H:%M:%S.%f}"[:-3]))
    assert rows(result_df, "source_id", "id", "time_zone", "local_time") == expected
