"""Tests for drawing recognition, evaluated against annotations from held-out sources."""

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    lag,
    lit,
    log1p,
    sqrt,
    stddev_pop,
)

from pointrail.learning import drawings
from pointrail.operators.motion import kinematics
from pointrail.operators.points import TIME_ORDER, deduplicate_by_timestamp
from pointrail.queries.loading import load_archived_points
from pointrail.sources.inputs import read_table
from tests.support import at, rows, settings, write_tables


def drawing_matches_mark(drawing, mark):
    (start, end, name), (mark_start, mark_end, mark_name) = drawing, mark
    union = max(end, mark_end) - min(start, mark_start)
    return (
        name == mark_name and 2 * (min(end, mark_end) - max(start, mark_start)) > union
    )


def generate_random_walks(*n_points):
    """Generate a synthetic random walk per source, with idle periods and duplicate timestamps."""
    rng, positions = np.random.default_rng(0), []
    for source_id, size in enumerate(n_points, 1):
        steps = rng.integers(-9, 10, (size, 2)) * (rng.random((size, 1)) < 0.7)
        offsets_ms = rng.choice([0, 90, 100, 110], size).cumsum().tolist()
        for ms, (x, y) in zip(offsets_ms, steps.cumsum(axis=0).tolist()):
            positions.append((len(positions), source_id, at(ms), x, y))
    return positions


def test_features_equal_sliding_window_aggregates(spark, tmp_path, any_plan):
    points_df = load_archived_points(
        spark,
        write_tables(tmp_path, pointer_positions=generate_random_walks(1, 4, 400)),
    )
    window = Window.partitionBy("source_id").orderBy("ts_ms")
    log_speed = log1p(col("step") * 100 / col("dt_ms"))
    delta_cols = {
        "surge": sqrt(F.abs(col("pace") - lag("pace").over(window))),
        "bend": sqrt(F.abs("turn")),
        "wobble": sqrt(F.abs(col("turn") - lag("turn").over(window))),
    }
    aggregates = [*map(avg, ("pace", *delta_cols)), F.min("pace"), stddev_pop("pace")]
    frames = [window.rowsBetween(*bounds) for bounds in ((-6, 0), (1, 6), (-3, 3))]
    features = [lag("pace", offset).over(window) for offset in (1, 0, -1, -2)]
    features += [agg.over(frame) for frame in frames for agg in aggregates]
    expected_df = (
        kinematics(deduplicate_by_timestamp(points_df), TIME_ORDER)
        .withColumn("pace", log_speed)
        .withColumns(delta_cols)
        .select("id", array(*(coalesce(feature, lit(-1.0)) for feature in features)))
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}):
        assert rows(
            drawings._extract_point_features(points_df), "id", "features"
        ) == rows(expected_df)
