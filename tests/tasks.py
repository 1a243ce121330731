"""Capture per-task input and shuffle metrics from the Spark event log."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    """Input, shuffle read and shuffle write record counts for one task."""

    rows_scanned: int
    rows_fetched: int
    rows_shuffled: int


@contextmanager
def task_log(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Yield a list that is populated on exit with metrics for every task that ran in the block."""
    folder.mkdir()
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    tasks = []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            shuffle_read = metrics["Shuffle Read Metrics"]
            shuffle_write = metrics["Shuffle Write Metrics"]
            rows_scanned = metrics["Input Metrics"]["Records Read"]
            tasks.append(
                Task(
                    rows_scanned,
                    shuffle_read["Total Records Read"],
                    shuffle_write["Shuffle Records Written"],
                )
            )
