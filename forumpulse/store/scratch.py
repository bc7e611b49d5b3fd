"""Stores intermediate results in the shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

_SCRATCH_DIR_LOCK = threading.Lock()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path below ``spark.checkpoint.dir``, grouped by application for easy expiry."""
    app_id = spark.sparkContext.applicationId
    return f"{_resolve_scratch_root(spark).rstrip('/')}/forumpulse-{app_id}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the scratch directory and read them back.

    Use this to avoid recomputing a reused DataFrame, to truncate lineage in a loop, or to let Spark choose a
    join strategy from the actual data size.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize_and_measure(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregates over them in the same pass."""
    observation = Observation()
    metrics = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return materialize(rows.observe(observation, *metrics)), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a deterministic DataFrame within the context. This leaves no files behind, so it suits micro-batches."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _resolve_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    with _SCRATCH_DIR_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="forumpulse-"))
        return sc.getCheckpointDir()
