"""Sharded tables that pack thousands of small records into each row, for data too large for one row per token.

Each row has a ``shard`` id, a ``kind`` that identifies the contents of ``data``, the ``origin`` that
produced it, and optional ``sums``. Grouping by shard co-locates all inputs of one task.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.arrays import is_run_start
from forumpulse.store.scratch import new_scratch_path

SHARD_SCHEMA = "shard int, origin int, data binary, sums array<double>, kind string"

# Returns the rows of a given kind from a materialized table.
KindReader = Callable[[str], DataFrame]


class Shard:
    """Task-local view of the rows of one shard."""

    def __init__(self, rows: pa.Table) -> None:
        self.number = rows["shard"][0].as_py()
        self._rows = rows

    def records(self, kind: str, dtype: np.dtype) -> np.ndarray:
        """Return the records of the given kind, ordered by origin."""
        return np.frombuffer(b"".join(data for _, data in self._cells(kind)), dtype)

    def origins(self, kind: str, dtype: np.dtype) -> np.ndarray:
        """Return the origin of each record, aligned with the result of ``records``."""
        origin_counts = np.array(
            [
                (origin, len(data) // dtype.itemsize)
                for origin, data in self._cells(kind)
            ],
            np.int64,
        )
        return np.repeat(*origin_counts.reshape(-1, 2).T)

    def arrays(self, kind: str) -> list[dict[str, np.ndarray]]:
        """Return the deserialized arrays of each row of the given kind, ordered by origin."""
        return [unpack_arrays(data) for _, data in self._cells(kind)]

    def _cells(self, kind: str) -> list[tuple[int, pa.Buffer]]:
        row_indices = pc.indices_nonzero(pc.equal(self._rows["kind"], kind)).to_pylist()
        origins = self._rows["origin"].to_numpy()
        data = self._rows["data"]
        return [
            (origins[i], data[i].as_buffer())
            for i in sorted(row_indices, key=origins.__getitem__)
        ]


def assign_shards(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so lookups of sorted hashes return results in request order."""
    return ((hashes >> 32) * n_shards >> 32).view(np.int64)


def argsort_by_shard(shard_ids: np.ndarray) -> np.ndarray:
    """Return a stable argsort by shard id. Downcasting to a narrow integer type lets NumPy use radix sort."""
    return np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )


def records(dtype: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array with the given columns as its fields."""
    return np.rec.fromarrays(columns, dtype=dtype).view(dtype, np.ndarray)


def build_record_rows(
    kind: str, values: np.ndarray, shard_ids: np.ndarray, origin: int | np.ndarray = 0
) -> pa.RecordBatch:
    """Pack records into one row per target shard, preserving order and starting a new row when the origin changes."""
    order = argsort_by_shard(shard_ids)
    origins = np.broadcast_to(origin, len(order))[order]
    run_starts = np.flatnonzero(is_run_start(shard_ids[order]) | is_run_start(origins))
    offsets = (np.append(run_starts, len(order)) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(values.view(f"V{values.itemsize}").take(order)),
    ]
    return _rows(
        kind,
        shard_ids[order[run_starts]],
        origins[run_starts],
        pa.Array.from_buffers(pa.binary(), len(run_starts), buffers),
    )


def build_array_row(
    kind: str, shard: int, origin: int = 0, **arrays: np.ndarray
) -> pa.RecordBatch:
    """Serialize and compress named arrays into a single row."""
    buffer = io.BytesIO()
    np.savez(buffer, **arrays)
    return _rows(
        kind, [shard], origin, pa.array([zstandard.compress(buffer.getbuffer(), 1)])
    )


def build_sums_row(kind: str, shard: int, sums: Iterable[float]) -> pa.RecordBatch:
    """Build a single row of partial sums for Spark to aggregate."""
    return _rows(
        kind, [shard], 0, pa.nulls(1, pa.binary()), pa.array([np.fromiter(sums, float)])
    )


def unpack_arrays(data: bytes | pa.Buffer) -> dict[str, np.ndarray]:
    """Deserialize the arrays packed by ``build_array_row``."""
    return dict(np.load(io.BytesIO(zstandard.decompress(data))))


def map_shards(
    func: Callable[[Shard], Iterator[pa.RecordBatch]],
    *dfs: DataFrame,
    parted_by: Iterable[str] = (),
) -> DataFrame:
    """Union the DataFrames, group by shard and any ``parted_by`` columns, and apply ``func`` to each group."""

    def process_group(rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(func(Shard(rows))))

    return (
        reduce(DataFrame.union, dfs)
        .groupBy("shard", *parted_by)
        .applyInArrow(process_group, SHARD_SCHEMA)
    )


def map_array_rows(
    func: Callable[[int, dict[str, np.ndarray]], pa.RecordBatch], df: DataFrame
) -> DataFrame:
    """Apply ``func`` to the shard id and arrays of each row, without a shuffle."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, data in zip(batch["shard"].to_pylist(), batch["data"]):
                yield func(shard, unpack_arrays(data.as_buffer()))

    return df.mapInArrow(process_batches, SHARD_SCHEMA)


def materialize_by_kind(df: DataFrame) -> KindReader:
    """Write ``df`` to scratch storage partitioned by kind, so reading one kind does not scan the others."""
    path = new_scratch_path(df.sparkSession, "shards")
    df.write.partitionBy("kind").option("parquet.enable.dictionary", "false").parquet(
        path, compression="none"
    )
    materialized_df = df.sparkSession.read.schema(SHARD_SCHEMA).parquet(path)
    return lambda kind: materialized_df.filter(F.col("kind") == kind)


def total(df: DataFrame, size: int) -> list[float]:
    """Return the element-wise sum of the ``sums`` column, or zeros if ``df`` is empty."""
    zeros_df = df.sparkSession.range(0, 1, 1, 1).select(
        F.array_repeat(F.lit(0.0), size)
    )
    return (
        df.select("sums")
        .union(zeros_df)
        .select(Summarizer.sum(array_to_vector(F.col("sums"))))
        .first()[0]
        .tolist()
    )


def _rows(
    kind: str,
    shard_ids: Iterable[int],
    origin: int | np.ndarray,
    data: pa.Array,
    sums: pa.Array | None = None,
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array(shard_ids, pa.int32()),
            "origin": np.full(len(data), origin, np.int32),
            "data": data,
            "sums": (
                pa.nulls(len(data), pa.list_(pa.float64())) if sums is None else sums
            ),
            "kind": pa.repeat(kind, len(data)),
        }
    )
