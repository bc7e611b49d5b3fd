"""Eager shuffle file cleanup, which limits a multi-step operator's disk usage to that of its largest step."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_CONF_LOCK = threading.Lock()
_PREVIOUS_CONF_VALUES: dict[SparkSession, list[str]] = defaultdict(list)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Configure Spark to delete the shuffle files of each write as soon as it completes.

    The files are not needed once the result is in shared storage, but by default they remain until
    garbage collection runs. The previous session setting is restored when the last context exits.
    """
    with _CONF_LOCK:
        _PREVIOUS_CONF_VALUES[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _CONF_LOCK:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _PREVIOUS_CONF_VALUES[spark].pop())
