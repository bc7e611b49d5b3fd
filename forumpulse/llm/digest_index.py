"""A string index stored as sorted arrays of 64-bit xxHash keys, which executors memory-map and search.

Processes on the same machine share one copy in the page cache, only the pages accessed by a search are read,
and the rows being looked up are not shuffled.

Segment file layout, in order: the segment number, entry count, sorted keys and string offsets (all
little-endian 64-bit integers), a one-byte code per entry, and the UTF-8 strings.
"""

from __future__ import annotations

import math
import os
import posixpath
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.arrays import lengths_to_offsets
from forumpulse.llm.words import encode_texts
from forumpulse.store.scratch import (
    materialize,
    materialize_and_measure,
    new_scratch_path,
)

_ENTRY_OVERHEAD_BYTES = 17


class Segment(NamedTuple):
    """One index segment: sorted hash keys, with the code and full string for each key."""

    number: int
    keys: np.ndarray
    codes: np.ndarray
    entries: pa.Array

    def look_up(self, keys: np.ndarray, strings: pa.Array) -> np.ndarray:
        """Return each string's code, or -1 if not found. Hash collisions are resolved by comparing the strings."""
        codes = np.full(len(keys), -1, np.int8)
        pending = np.arange(len(keys))
        positions = np.searchsorted(self.keys, keys)
        while len(pending):
            key_matches = (positions < len(self.keys)) & (
                self.keys.take(positions, mode="clip") == keys[pending]
            )
            pending = pending[key_matches]
            positions = positions[key_matches]
            string_matches = pc.equal(
                self.entries.take(positions), strings.take(pending)
            ).to_numpy(zero_copy_only=False)
            codes[pending[string_matches]] = self.codes[positions[string_matches]]
            pending = pending[~string_matches]
            positions = positions[~string_matches] + 1
        return codes


class DigestIndex:
    """Lookup index over ``entries``, which holds distinct ``entry`` strings, each with a ``code`` from 0 to 127.

    Tasks build segments of about ``segment_bytes``, which are copied to every executor's local disk. An index
    larger than ``max_bytes`` is not copied, and lookups fall back to an equivalent join.
    """

    def __init__(
        self,
        entries: DataFrame,
        *,
        segment_bytes: int = 32 << 20,
        max_bytes: int = 8 << 30,
        key_bits: int = 64,
    ) -> None:
        total_bytes = F.coalesce(
            F.sum(F.octet_length("entry") + _ENTRY_OVERHEAD_BYTES), F.lit(0)
        )
        self.entries, metrics = materialize_and_measure(
            entries.select("entry", F.col("code").cast("byte")), size=total_bytes
        )
        self._key_bits = key_bits
        self._n_segments = max(1, math.ceil(metrics["size"] / segment_bytes))
        self._files = (
            self._hand_out_segments() if metrics["size"] <= max_bytes else None
        )

    def with_hits(self, df: DataFrame, candidates_col: str) -> DataFrame:
        """Add a ``hits`` column with the ``entry`` and ``code`` of each indexed string in the ``candidates_col`` array."""
        if self._files is None:
            return self._join_hits(df, candidates_col)
        files, n_segments = self._files, self._n_segments

        @F.arrow_udf("array<struct<entry: string, code: byte>>")
        def probe(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            segments = [
                mmap_segment(path)
                for path in map(SparkFiles.get, files)
                if os.path.getsize(path)
            ]
            for strings, keys in batches:
                yield _lookup_candidates(
                    segments, n_segments, strings, keys.flatten().to_numpy()
                )

        return df.withColumn(
            "hits", probe(candidates_col, F.transform(candidates_col, self._key))
        )

    def _key(self, string: Column) -> Column:
        return F.shiftright(F.xxhash64(string), 64 - self._key_bits)

    def _hand_out_segments(self) -> list[str]:
        spark = self.entries.sparkSession
        keyed_entries = self.entries.withColumn("key", self._key(F.col("entry")))
        segments = (
            keyed_entries.withColumn("segment", F.pmod("key", self._n_segments))
            .groupBy("segment")
            .applyInArrow(_serialize_segment, "content binary")
        )
        # The text writer preserves each value's raw bytes.
        output_dir = new_scratch_path(spark, "digests")
        segments.select(F.col("content").cast("string")).write.option(
            "maxRecordsPerFile", 1
        ).text(output_dir, "none")
        paths = spark.read.text(output_dir).inputFiles()
        for path in paths:
            spark.sparkContext.addFile(path)
        return [posixpath.basename(path) for path in paths]

    def _join_hits(self, df: DataFrame, candidates_col: str) -> DataFrame:
        hits = materialize(
            df.select(candidates_col)
            .distinct()
            .withColumn("entry", F.explode(candidates_col))
            .join(self.entries, "entry")
            .groupBy(candidates_col)
            .agg(F.collect_list(F.struct("entry", "code")).alias("hits"))
        )
        return df.join(hits, candidates_col, "left").withColumn(
            "hits", F.coalesce("hits", F.array())
        )


def mmap_segment(path: str) -> Segment:
    """Memory-map a segment file without loading it into memory."""
    content = np.asarray(np.memmap(path, np.uint8, "r"))
    segment_id, n_entries = content[:16].view("<i8").tolist()
    keys, offsets, codes, strings = np.split(
        content[16:], np.cumsum([8 * n_entries, 8 * n_entries + 8, n_entries])
    )
    entries = pa.LargeStringArray.from_buffers(
        n_entries, pa.py_buffer(offsets), pa.py_buffer(strings)
    )
    return Segment(segment_id, keys.view("<i8"), codes.view(np.int8), entries)


def _serialize_segment(entries: pa.Table) -> pa.Table:
    entries = entries.sort_by("key")
    strings, _, end_offsets = encode_texts(entries["entry"].combine_chunks(), gap=0)
    int_fields = np.concatenate(
        [
            [entries["segment"][0].as_py(), len(entries)],
            entries["key"].to_numpy(),
            [0],
            end_offsets,
        ]
    )
    return pa.table(
        {
            "content": [
                int_fields.astype("<i8").tobytes()
                + entries["code"].to_numpy().tobytes()
                + strings
            ]
        }
    )


def _lookup_candidates(
    segments: list[Segment], n_segments: int, candidates: pa.ListArray, keys: np.ndarray
) -> pa.ListArray:
    strings = candidates.flatten()
    codes = np.full(len(keys), -1, np.int8)
    segment_ids = keys % n_segments
    for segment in segments:
        indices = np.flatnonzero(segment_ids == segment.number)
        codes[indices] = segment.look_up(keys[indices], strings.take(indices))
    hit_indices = np.flatnonzero(codes >= 0)
    offsets = np.searchsorted(
        hit_indices,
        lengths_to_offsets(candidates.value_lengths().fill_null(0).to_numpy()),
    )
    hits = pa.StructArray.from_arrays(
        [strings.take(hit_indices), pa.array(codes[hit_indices])], ["entry", "code"]
    )
    return pa.ListArray.from_arrays(offsets.astype(np.int32), hits)
