"""Tests for the command-line interface."""

import pytest

from pointrail.cli import JOBS, main
from pointrail.queries import load_plain_sql
from pointrail.queries.catalog import QUERIES
from pointrail.sources.inputs import table_path
from pointrail.streaming.gestures import GestureDetector
from tests.support import assert_same_table, open_tables, rows


def run(*words, **options):
    flags = [f"--{name.replace('_', '-')}={value}" for name, value in options.items()]
    main([*words, *flags])


def test_list_prints_every_query_with_description(capsys):
    run("list")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_query_saves_result_as_parquet(spark, awkward_dir, tmp_path):
    run("query", "path_length", data=awkward_dir, save=tmp_path / "result")
    expected = open_tables(awkward_dir).sql(load_plain_sql("path_length"))
    assert_same_table(spark.read.parquet(f"{tmp_path}/result"), expected)


@pytest.mark.parametrize("job", JOBS)
def test_stream_runs_job_with_configured_paths(spark, small_data_dir, tmp_path, job):
    source_tables = {
        "publish": "position_samples",
        "ingest-gestures": "gesture_messages",
    }
    job_options = {
        "archive": tmp_path / "output/archive",
        "zones": table_path(small_data_dir, "screen_zones"),
        "gesture_topic": table_path(small_data_dir, "gesture_messages"),
    }
    run(
        "stream",
        job,
        source=table_path(small_data_dir, source_tables.get(job, "position_messages")),
        output=tmp_path / "output",
        checkpoint=tmp_path / "progress",
        **{name: value for name, value in job_options.items() if name in JOBS[job][1]},
    )
    assert (tmp_path / "progress/commits/0").exists()
    assert list((tmp_path / "output").glob("**/commit=*/*.parquet"))


def test_detector_accepts_saved_template_table(spark, awkward_dir, tmp_path):
    paths = {
        "source": table_path(awkward_dir, "position_messages"),
        "output": tmp_path / "out",
    }
    with pytest.raises(SystemExit, match="neither a built-in"):
        run("stream", "gestures", templates=tmp_path / "templates", **paths)
    run(
        "query",
        "threshold_calibration",
        data=awkward_dir,
        output=tmp_path / "templates",
    )
    run("stream", "gestures", templates=tmp_path / "templates", **paths)
    assert ("square",) in rows(
        GestureDetector(spark, tmp_path / "out").result(), "gesture"
    )


def test_app_prints_reconciliation_report(spark, small_data_dir, tmp_path, capsys):
    run("app", source=table_path(small_data_dir, "position_samples"), output=tmp_path)
    assert "n_window_points" in capsys.readouterr().out
