"""Starts streaming queries that write their micro-batches to the store.

None of these streams uses a watermark, because rows can arrive days late and must not be dropped. Spark
replays a batch if the query stopped before the batch was committed, so every job's writes are
idempotent.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forumpulse.store.catalog import Store

# RocksDB keeps state on disk instead of on the heap, and changelog checkpointing saves only the changes.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_STREAM_START_LOCK = threading.Lock()


def start_stream(
    store: Store,
    name: str,
    df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None,
) -> StreamingQuery:
    """Start the stream called ``name``, or resume it from its checkpoint in the store.

    Args:
        write_batch: The ``foreachBatch`` callback. Receives each batch's new or updated rows and the batch id.
        every: The trigger interval, such as ``"1 minute"``. Without it, the stream processes all available
            data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update").foreachBatch(write_batch).trigger(**trigger)
    )
    with _STREAM_START_LOCK, _state_store_defaults(store.spark):
        return writer.option(
            "checkpointLocation", (store.root / "streams" / name).path
        ).start()


def batch_run_id(stream_name: str, batch_id: int) -> str:
    """Return the run id that a micro-batch uses when appending to the store."""
    return f"{stream_name}-{batch_id:010d}"


def batch_run_id_glob(stream_name: str) -> str:
    """Return a glob pattern matching all of a stream's batch run ids."""
    return f"{stream_name}-{'[0-9]' * 10}"


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs. A query copies them when it starts."""
    missing_keys = [
        key for key in _STATE_STORE_CONF if spark.conf.get(key, None) is None
    ]
    for key in missing_keys:
        spark.conf.set(key, _STATE_STORE_CONF[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
