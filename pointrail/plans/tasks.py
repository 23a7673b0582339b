"""Parallelism helpers for choosing partition counts and running Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_MAX_CONCURRENT_JOBS = 8
_CPU_BOUND_BYTES_PER_TASK = 1_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate the optimiser uses for broadcast joins, without running a job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the default parallelism and the shuffle partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for CPU-bound work: one per core, or more for large inputs."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    max_tasks = get_parallelism(df.sparkSession)
    if max_tasks == cores:
        return cores
    return min(
        max_tasks, max(cores, estimate_size_bytes(df) // _CPU_BOUND_BYTES_PER_TASK)
    )


def repartition_for_cpu(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition ``df`` across all cores before CPU-bound work.

    The partition count is explicit because adaptive query execution sizes partitions by bytes
    and would coalesce those that are small but expensive to process.
    """
    return df.repartition(estimate_task_count(df), *columns)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently in the caller's job group."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
