"""Helpers for creating a SparkSession and running independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import PySparkRuntimeError
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Results do not depend on these settings. Adaptive query execution sizes output files and splits
# skewed join partitions. Recording a Python call site for every column expression would take
# longer than planning the query.
SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}


def start_session(name: str, log_level: str = "WARN") -> SparkSession:
    """Return the active session or create one with `SETTINGS`. spark-submit sets its resources."""
    try:
        return SparkSession.active()
    except PySparkRuntimeError:
        settings = {**SETTINGS, "spark.log.level": log_level}
        return SparkSession.builder.appName(name).config(map=settings).getOrCreate()


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_bytes(spark: SparkSession) -> int:
    """Return the advisory size of a shuffle partition, in bytes."""
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(size)


def map_concurrently(
    spark: SparkSession,
    job: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = 8,
) -> list[Result]:
    """Run `job` for each item on up to `at_once` threads, so that small jobs share the cluster.

    If a job fails, running jobs are allowed to finish and pending jobs are cancelled.
    """
    items = list(items)
    if len(items) < 2:
        return [job(item) for item in items]
    pool = ThreadPoolExecutor(at_once)
    try:
        # Each thread needs its own copy of the caller's Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
    finally:
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent jobs concurrently using `map_concurrently`."""
    return map_concurrently(spark, lambda job: job(), jobs)
