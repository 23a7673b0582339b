"""Joins between skewed fact tables and dimension tables of any size."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, desc, lit, pmod, xxhash64

from pointrail.plans.tasks import get_parallelism
from pointrail.plans.workspace import materialize

# Session config: maximum number of (narrow) rows to broadcast or process in a single task.
SMALL_ROWS_SETTING = "spark.pointrail.smallTableRows"
_DEFAULT_SMALL_TABLE_ROWS = 500_000

# Maximum number of hot keys, and the fraction of fact rows sampled to detect them.
_MAX_HOT_KEYS = 10_000
_KEY_SAMPLE_FRACTION = 0.01


def get_small_table_threshold(spark: SparkSession) -> int:
    """Return the maximum row count for a table to be considered small."""
    return int(spark.conf.get(SMALL_ROWS_SETTING, str(_DEFAULT_SMALL_TABLE_ROWS)))


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Triggers a count job."""
    return df.count() <= get_small_table_threshold(df.sparkSession)


def join_dimension(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``facts``, whose join keys may be skewed, to a ``dimension`` without skew.

    A small dimension is broadcast. For a large one, only the rows for hot keys are broadcast;
    the remaining keys are not skewed and use a regular shuffle join.
    """
    keys = list(keys)
    if is_broadcastable(dimension):
        return facts.join(broadcast(dimension), keys, how)

    key_counts = facts.sample(_KEY_SAMPLE_FRACTION, seed=0).groupBy(*keys).count()
    top_keys = key_counts.orderBy(desc("count")).limit(
        min(_MAX_HOT_KEYS, get_small_table_threshold(facts.sparkSession))
    )
    hot_keys = broadcast(materialize(top_keys.select(*keys)))
    hot_dimension = dimension.join(hot_keys, keys, "left_semi")
    if is_broadcastable(hot_dimension):
        hot_dimension = broadcast(hot_dimension)
    return (
        facts.join(hot_keys, keys, "left_semi")
        .join(hot_dimension, keys, how)
        .unionByName(facts.join(hot_keys, keys, "left_anti").join(dimension, keys, how))
    )


def salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join that distributes a hot key's fact rows across all tasks.

    The salt is a hash of the ``salt_by`` column, and each dimension row is replicated only for
    the salts that occur with its key. No broadcast hint is used. ``facts`` is scanned twice.
    """
    salt = pmod(xxhash64(salt_by), lit(get_parallelism(facts.sparkSession)))
    salted_facts = facts.withColumn("_salt", salt)
    salted_dimension = (
        salted_facts.select(*keys, "_salt").distinct().join(dimension, list(keys))
    )
    return salted_facts.join(salted_dimension, [*keys, "_salt"], how).drop("_salt")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
