"""Collect Spark task metrics from an event log that is enabled only while the jobs under test run."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import SparkSession

_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@contextmanager
def shuffled_rows(spark: SparkSession, folder: Path) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the number of shuffle records written by each task.

    Automatic broadcast joins are disabled so that joins are planned as they would be for large tables.
    """
    jvm, sc, counts = spark._jvm, spark._jsc.sc(), []
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "tasks",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.addSparkListener(listener)
    original_threshold = spark.conf.get(_BROADCAST_THRESHOLD_KEY)
    spark.conf.set(_BROADCAST_THRESHOLD_KEY, "-1")
    try:
        yield counts
    finally:
        spark.conf.set(_BROADCAST_THRESHOLD_KEY, original_threshold)
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "tasks").read_text().splitlines()):
        if "Task Metrics" in event:
            counts.append(
                event["Task Metrics"]["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
            )
