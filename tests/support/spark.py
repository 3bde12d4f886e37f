"""Test SparkSession setup and helpers for inspecting query plans and event logs."""

import json
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tarn.session import SETTINGS


def local_session() -> SparkSession:
    """Create a local session with one task retry and a time zone with DST and a half-hour offset."""
    spark = (
        SparkSession.builder.master("local[*,2]")
        .config(map=SETTINGS)
        .config("spark.driver.memory", "4g")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    return spark


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    """Temporarily override session config values and restore them on exit."""
    original_conf = {key: spark.conf.get(key) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of `DataFrame.explain` as a string."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def capture_spark_events(
    spark: SparkSession, log_dir: str, job: Callable[[], object], event_type: str
) -> list[dict]:
    """Run a job, writing Spark's event log to `log_dir`, and return the events of the given type."""
    jvm, sc = spark._jvm, spark.sparkContext._jsc.sc()
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(Path(log_dir).as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        job()
        sc.listenerBus().waitUntilEmpty()
    finally:
        sc.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, Path(log_dir, "events").read_text().splitlines())
    return [event for event in events if event["Event"] == f"SparkListener{event_type}"]
