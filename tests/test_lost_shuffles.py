"""Sliced plans must return the same rows when Spark recomputes lost shuffle output."""

from pointrail.queries import load_plain_sql
from pointrail.queries.catalog import QUERIES
from tests.losses import losing_shuffles
from tests.support import assert_same_table, open_tables


def test_lags_running_totals_and_ids_are_stable_after_shuffle_loss(
    spark, awkward_dir, as_if_huge
):
    db = open_tables(awkward_dir)
    with losing_shuffles(spark, every=1):
        for name in (
            "step_kinematics",
            "activity_sessions",
            "archive_row_ids",
            "position_archive",
        ):
            assert_same_table(
                QUERIES[name](spark, awkward_dir), db.sql(load_plain_sql(name))
            )
