"""Tests that skew-safe plans match standard Spark operations and split hot keys."""

from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lead, row_number

from pointrail.operators.runs import sessions
from pointrail.plans import workspace
from pointrail.plans.joins import join_dimension
from pointrail.plans.slicing import Slicing, numbered
from pointrail.queries.loading import load_archived_points
from tests.support import assert_rows, rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame with half its rows under one hot key and null as a second hot key.

    Values in the ordering column are also unevenly distributed.
    """
    key_expr = "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 5 > 1 THEN string(id % 97) END AS key"
    return spark.range(6_000).selectExpr(
        key_expr, "id * id * id AS place", "hash(id) % 1000 AS value"
    )


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_standard_windows(skewed, as_if_huge, keys):
    slicing = Slicing.plan(skewed, keys, ["place"], before=3, after=2)
    assert len(slicing.cuts) > 10
    result_df = slicing.with_neighbours(
        skewed, a=slicing.lag("value", 3), b=slicing.lag("value", -2)
    )
    result_df = slicing.running_sum(result_df, "total", col("value"))
    result_df = slicing.numbered(
        slicing.running_max(result_df, "peak", col("a")), "number"
    )

    window = Window.partitionBy(*keys).orderBy("place")
    expected_df = skewed.select(
        "*",
        lag("value", 3).over(window).alias("a"),
        lead("value", 2).over(window).alias("b"),
        F.sum("value").over(window).alias("total"),
        row_number().over(window).alias("number"),
    ).withColumn("peak", F.max("a").over(window))
    assert_rows(result_df.select(expected_df.columns), expected_df)


def test_hot_key_is_split_evenly_with_little_overlap(spark):
    key_expr = "if(id % 3 = 0, -1, id % 1000) AS key"
    df = spark.range(3_000_000).selectExpr(key_expr, "id * id AS place")
    slicing = Slicing.plan(df, ["key"], ["place"], before=1)
    sizes_df = slicing.overlapping(df).groupBy(*slicing.partition).count()
    assert sizes_df.filter("key >= 0").count() == 1_000
    max_slice_rows, total_rows = sizes_df.agg(F.max("count"), F.sum("count")).first()
    assert max_slice_rows < 100_000 and total_rows < 3_100_000


def test_unskewed_keys_are_not_split(spark):
    df = spark.range(3_000_000).selectExpr("id % 1000 AS key", "id AS place")
    slicing = Slicing.plan(df, ["key"], ["place"])
    assert (slicing.largest_group, slicing.partition) == (3_000, ("key",))


def test_hot_keys_are_split_with_precomputed_sizes(skewed, as_if_huge):
    sizes_df = skewed.groupBy("key").agg(count("*").alias("n_rows")).select("n_rows")
    slicing = Slicing.plan(skewed, ["key"], ["place"], before=1, sizes=sizes_df)
    assert slicing.largest_group == 3_000
    assert (
        slicing.assign(skewed)
        .groupBy(*slicing.partition)
        .count()
        .filter("count > 300")
        .isEmpty()
    )


def test_row_numbering_handles_empty_input(skewed, any_plan):
    assert numbered(skewed.filter("value > 5000"), [], ["place"], "number").isEmpty()


@pytest.mark.parametrize("how", ["left", "inner"])
def test_dimension_join_matches_standard_join(skewed, any_plan, how):
    dim_df = (
        skewed.groupBy("key")
        .agg(F.max("value").alias("top"))
        .filter("key not like '1%'")
    )
    assert_rows(
        join_dimension(skewed, dim_df, ["key"], how), skewed.join(dim_df, "key", how)
    )


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(workspace.CHECKPOINT_DIR_SETTING)
    assert workspace.new_checkpoint_path(spark, "a").startswith(checkpoint_dir)
    assert rows(workspace.materialize(spark.range(2))) == [(0,), (1,)]
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_SETTING):
        workspace.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_running_totals_rescan_only_split_sources(
    spark, awkward_dir, as_if_huge, capsys
):
    sessions(load_archived_points(spark, awkward_dir)).explain("formatted")
    scans = [
        line for line in capsys.readouterr().out.splitlines() if "PushedFilters" in line
    ]
    assert sorted("In(source_id" in scan for scan in scans) == [False, True]
