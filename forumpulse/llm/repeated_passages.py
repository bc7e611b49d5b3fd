"""Passage-level deduplication using content-defined chunking.

A rolling gear hash is computed over each text's bytes, with a chunk boundary at every local minimum within a
16-byte radius. Boundaries depend only on nearby text, so a passage yields the same chunks at any position. Using
local minima instead of a bit mask keeps chunks near 33 bytes, so short passages are detected as well.

Duplicates rarely align with chunk boundaries, so matching is done on windows: the shortest passages starting and
ending at each word. A chunk whose occurrences all have the same surrounding context resolves the windows around
it. Unresolved (open) windows, mostly at the edges of duplicates, are matched by their own digests.

Documents are hash-partitioned into blocks. Each block sends its distinct digests, in packed messages, to the tasks
that own them, and gets replies for the duplicates. This pre-aggregation avoids skew from very common passages.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.arrays import is_run_start, mix64, sorted_unique, expand_run_lengths
from forumpulse.llm.shuffles import short_lived_shuffles
from forumpulse.llm.words import split_batches, encode_texts
from forumpulse.operators.blocks import cogroup
from forumpulse.store.scratch import materialize

# The 16-bit hash shifts by one bit per byte, so it depends only on the last 16 bytes.
_LOCAL_MIN_RADIUS = 16
_DOUBLING_SHIFTS = (1, 2, 4, 8)
_GEAR_TABLE = mix64(np.arange(1, 257, dtype=np.uint64)).astype(np.uint16)

# Text that repeats with a period within the radius has no local minima, so it is split at this length.
_MAX_CHUNK_BYTES = 120

# A boundary at a local minimum depends on this many bytes before and after it.
_LEAD = 2 * _LOCAL_MIN_RADIUS
_TRAIL = _LOCAL_MIN_RADIUS

# In a run of this many bytes without whitespace, a passage may start and end at any character.
_UNSPACED_BYTES = 2 * _LOCAL_MIN_RADIUS

# Verdict for a chunk or window: unique, first occurrence, later occurrence, or unresolved.
_UNIQUE, _FIRST, _LATER, _OPEN = range(4)

# Row indices of the entry matrix (one column per entry). An entry's verdict applies to occurrences after the first.
_DIGEST, _FIRST_ID, _SURROUNDINGS, _VERDICT = _FIELDS = range(4)
_MESSAGE_SCHEMA = "block long, sender long, entries binary"

# Sized so that a batch's working arrays fit in the CPU cache.
_BATCH_BYTES = 256 << 10

_WHOLE_WORDS = re.compile(rb"(?<!\S)\S(?:.*\S)?(?=\s)", re.DOTALL)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeated_passages(
    documents: DataFrame, *, min_bytes: int = 128, block_bytes: int = 4 << 20
) -> DataFrame:
    """Remove passages from ``text`` that occur earlier in the same document or in a document with a lower id.

    A passage is a run of whole words of at least ``min_bytes``, spanning its first word to its last; shorter
    common phrases are kept. In scripts written without spaces, characters are treated as words.
    ``removed_spans`` holds UTF-8 byte offsets into the original text. ``shared_bytes`` also counts the
    first occurrences of duplicated passages, which are kept.

    Returns one row per input row. Null and empty texts, and rows with a null id, pass through unchanged. Rows with
    the same id are not deduplicated against each other. A task holds about ``block_bytes`` of text at a time.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    has_id = F.col("doc_id").isNotNull()
    n_bytes = (
        texts.select(
            F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + _LEAD)
        ).first()[0]
        or 0
    )
    n_blocks = max(
        math.ceil(n_bytes / block_bytes),
        4 * documents.sparkSession.sparkContext.defaultParallelism,
    )
    n_tasks = math.ceil(n_blocks / 2)
    blocks = texts.where(has_id).withColumn(
        "block", F.pmod(F.xxhash64("doc_id", "text"), n_blocks)
    )

    def emit_chunks(key: tuple, block: pa.Table) -> pa.Table:
        batches = split_batches(block.to_batches(), _BATCH_BYTES)
        return _partition_by_digest(
            (_build_chunk_entries(batch, min_bytes) for batch in batches),
            key[0].as_py(),
            n_blocks,
        )

    def iter_windows(
        block: pa.Table, replies: pa.Table
    ) -> Iterator[tuple[pa.RecordBatch, _Windows]]:
        shared_chunks = _SharedDigests(replies, "chunks")
        for batch in split_batches(block.to_batches(), _BATCH_BYTES):
            yield batch, _Windows(batch, shared_chunks, min_bytes)

    def emit_windows(key: tuple, block: pa.Table, replies: pa.Table) -> pa.Table:
        return _partition_by_digest(
            (windows.open_entries() for _, windows in iter_windows(block, replies)),
            key[0].as_py(),
            n_blocks,
        )

    def deduplicate_block(block: pa.Table, replies: pa.Table) -> pa.Table:
        shared_windows = _SharedDigests(replies, "windows")
        tables = []
        for batch, windows in iter_windows(block, replies):
            windows.settle(shared_windows)
            results = map(
                _remove_spans,
                windows.texts(),
                windows.spans(_FIRST, _LATER),
                windows.spans(_LATER),
            )
            deduplicated_texts, shared_bytes, removed_bytes, spans = zip(*results)
            null_mask = batch["text"].is_null().to_numpy(zero_copy_only=False)
            columns = {
                "doc_id": batch["doc_id"],
                "text": pa.array(deduplicated_texts, pa.string(), mask=null_mask),
                "shared_bytes": pa.array(shared_bytes),
                "removed_bytes": pa.array(removed_bytes),
                "removed_spans": pa.array(spans, _SPANS_TYPE),
            }
            tables.append(pa.table(columns))
        return pa.concat_tables(tables)

    def find_duplicates(parcels: DataFrame, digest_type: str) -> DataFrame:
        replies = (
            parcels.repartition(n_tasks, "block")
            .groupBy("block")
            .applyInArrow(_build_duplicate_replies, _MESSAGE_SCHEMA)
        )
        return materialize(replies).withColumn("about", F.lit(digest_type))

    with short_lived_shuffles(documents.sparkSession):
        chunks = (
            blocks.repartition(n_tasks, "block")
            .groupBy("block")
            .applyInArrow(emit_chunks, _MESSAGE_SCHEMA)
        )
        duplicates = find_duplicates(chunks, "chunks")
        unresolved_windows = cogroup(
            blocks, duplicates, ["block"], n_tasks
        ).applyInArrow(emit_windows, _MESSAGE_SCHEMA)
        duplicates = duplicates.union(find_duplicates(unresolved_windows, "windows"))

    deduplicated = cogroup(blocks, duplicates, ["block"], n_tasks).applyInArrow(
        deduplicate_block,
        "doc_id long, text string, shared_bytes long, removed_bytes long,"
        " removed_spans array<struct<start: long, end: long>>",
    )
    return deduplicated.union(
        texts.where(~has_id).select("*", F.lit(0), F.lit(0), F.array())
    )


def chunk_texts(texts: pa.Array) -> Iterator[tuple[bytes, list[int]]]:
    """Yield each text as UTF-8 bytes with its chunk boundary offsets, including the end of the last chunk."""
    return _split_into_chunks(texts).per_text()


def compute_gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = 2 * hash + gear[byte]`` at every byte, in four vectorized passes instead of a per-byte loop."""
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for width in _DOUBLING_SHIFTS:
        hashes[width:] += hashes[:-width] << width
    return hashes


class _Chunks(NamedTuple):
    """Concatenated texts, their start and end offsets, all chunk boundaries, and the boundaries at local minima."""

    joined: bytes
    starts: np.ndarray
    ends: np.ndarray
    cuts: np.ndarray
    minima: np.ndarray

    def per_text(self) -> Iterator[tuple[bytes, list[int]]]:
        joined, starts, ends, cuts, _ = self
        for start, end, first, last in zip(
            starts, ends, np.searchsorted(cuts, starts), np.searchsorted(cuts, ends)
        ):
            yield joined[start:end], (cuts[first : last + 1] - start).tolist()

    def within_texts(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the index, row and digest of each chunk, excluding the padding between texts."""
        rows = np.searchsorted(self.ends, self.cuts, side="right")
        chunk_idx = np.flatnonzero(
            self.cuts >= np.append(self.starts, len(self.joined))[rows]
        )
        return (
            chunk_idx,
            rows[chunk_idx],
            _digests(self.joined, self.cuts[chunk_idx], self.cuts[chunk_idx + 1]),
        )


class _SharedDigests:
    """Lookup of a block's duplicated digests, built from the replies for one ``digest_type`` (chunks or windows)."""

    def __init__(self, replies: pa.Table, digest_type: str) -> None:
        self._entries, _ = _unpack_messages(
            replies.filter(replies["about"].to_numpy() == digest_type)
        )
        self._digests = pd.Index(self._entries[_DIGEST])

    def verdicts(
        self, digests: np.ndarray, rows: np.ndarray, doc_ids: np.ndarray
    ) -> np.ndarray:
        """Look up each digest's verdict. ``digests`` must be in text order, with their source rows in ``rows``."""
        entry_idx = self._digests.get_indexer(digests)
        verdicts = np.full(len(digests), _UNIQUE)
        matched_idx = np.flatnonzero(entry_idx >= 0)
        entry_idx = entry_idx[matched_idx]
        rows = rows[matched_idx]
        verdicts[matched_idx] = self._entries[_VERDICT, entry_idx]
        in_first_doc = (verdicts[matched_idx] == _LATER) & (
            self._entries[_FIRST_ID, entry_idx] == doc_ids[rows]
        )
        _, first_idx = np.unique(
            (rows * len(self._digests) + entry_idx)[in_first_doc], return_index=True
        )
        verdicts[matched_idx[in_first_doc][first_idx]] = _FIRST
        return verdicts


class _Windows:
    """The windows of a batch's ``text``, resolved from chunk-level matches where possible."""

    def __init__(
        self, batch: pa.RecordBatch, shared_chunks: _SharedDigests, min_bytes: int
    ) -> None:
        self._doc_ids = batch["doc_id"].to_numpy()
        self._chunks = chunks = _split_into_chunks(batch["text"])
        self._starts, self._ends = starts, ends = _compute_window_spans(
            chunks, min_bytes
        )

        chunk_idx, rows, digests = chunks.within_texts()
        chunk_verdicts = np.full(len(chunks.cuts) - 1, _UNIQUE)
        chunk_verdicts[chunk_idx] = shared_chunks.verdicts(digests, rows, self._doc_ids)

        # A chunk resolves a window if its boundaries recur in every copy of the window and its context covers it.
        at_minimum = np.isin(chunks.cuts, chunks.minima, kind="table")
        anchor_idx = np.flatnonzero(
            at_minimum[:-1] & at_minimum[1:] & (chunk_verdicts != _OPEN)
        )
        next_anchor = np.searchsorted(chunks.cuts[anchor_idx], starts + _LEAD)
        is_resolved = (
            np.append(chunks.cuts[anchor_idx + 1], len(chunks.joined))[next_anchor]
            + _TRAIL
            <= ends
        )
        is_resolved &= ends - starts <= min_bytes + _LEAD
        self._verdicts = np.where(
            is_resolved,
            np.append(chunk_verdicts[anchor_idx], _OPEN)[next_anchor],
            _OPEN,
        )

        self._open = np.flatnonzero(~is_resolved)
        self._open_rows = np.searchsorted(chunks.ends, starts[self._open])
        self._open_digests = _digests(
            chunks.joined, starts[self._open], ends[self._open]
        )

    def open_entries(self) -> np.ndarray:
        return _entries(
            self._open_digests, self._doc_ids[self._open_rows], surroundings=0
        )

    def settle(self, shared_windows: _SharedDigests) -> None:
        """Resolve the remaining windows by looking up their digests in ``shared_windows``."""
        self._verdicts[self._open] = shared_windows.verdicts(
            self._open_digests, self._open_rows, self._doc_ids
        )

    def texts(self) -> Iterator[bytes]:
        return (
            self._chunks.joined[start:end]
            for start, end in zip(self._chunks.starts, self._chunks.ends)
        )

    def spans(self, *verdicts: int) -> list[list[tuple[int, int]]]:
        """Return, for each text, the merged spans of the windows with the given verdicts."""
        is_selected = np.isin(self._verdicts, verdicts, kind="sort")
        starts = self._starts[is_selected]
        ends = np.maximum.accumulate(self._ends[is_selected])
        gaps = np.flatnonzero(starts[1:] > ends[:-1])
        starts = np.append(starts[:1], starts[gaps + 1])
        ends = np.append(ends[gaps], ends[-1:])
        offsets = self._chunks.starts.tolist()
        spans = [[] for _ in self._chunks.starts]
        for row, start, end in zip(
            np.searchsorted(self._chunks.ends, starts), starts.tolist(), ends.tolist()
        ):
            spans[row].append((start - offsets[row], end - offsets[row]))
        return spans


def _split_into_chunks(texts: pa.Array) -> _Chunks:
    joined, starts, ends = encode_texts(texts, gap=2 * _LOCAL_MIN_RADIUS)
    hashes = compute_gear_hashes(joined)
    rolling_min = hashes
    for width in _DOUBLING_SHIFTS:
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
    middle = hashes[_LOCAL_MIN_RADIUS:-_LOCAL_MIN_RADIUS]
    left_min = rolling_min[: -_LOCAL_MIN_RADIUS - 1]
    right_min = rolling_min[_LOCAL_MIN_RADIUS + 1 :]
    minima = (
        np.flatnonzero((middle < left_min) & (middle <= right_min))
        + _LOCAL_MIN_RADIUS
        + 1
    )
    cuts = sorted_unique(np.concatenate([minima, starts, ends, [len(joined)]]))
    chunk_idx, split_idx = expand_run_lengths(-(-np.diff(cuts) // _MAX_CHUNK_BYTES))
    return _Chunks(
        joined, starts, ends, cuts[chunk_idx] + split_idx * _MAX_CHUNK_BYTES, minima
    )


def _compute_window_spans(
    chunks: _Chunks, min_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the shortest passages starting and ending at each word, sorted by start."""
    data = np.frombuffer(chunks.joined, np.uint8)
    unspaced = in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    for width in (*_DOUBLING_SHIFTS, _LOCAL_MIN_RADIUS):
        unspaced = unspaced[:-width] & unspaced[width:]
    is_start = in_word & ~np.roll(in_word, 1)
    is_end = ~in_word & np.roll(in_word, 1)
    is_char_start = data & 0xC0 != 0x80
    is_start[: len(unspaced)] |= unspaced & is_char_start[: len(unspaced)]
    is_end[_UNSPACED_BYTES:] |= unspaced[:-1] & is_char_start[_UNSPACED_BYTES:]
    word_starts = np.flatnonzero(is_start)
    word_ends = np.flatnonzero(is_end)

    forward_ends = np.append(word_ends, len(data))[
        np.searchsorted(word_ends, word_starts + min_bytes)
    ]
    backward_idx = np.searchsorted(word_starts, word_ends - min_bytes, side="right") - 1
    is_new = (backward_idx >= 0) & (forward_ends[backward_idx] != word_ends)
    starts = np.append(word_starts, word_starts[backward_idx[is_new]])
    ends = np.append(forward_ends, word_ends[is_new])
    in_bounds_idx = np.flatnonzero(
        ends <= chunks.ends[np.searchsorted(chunks.ends, starts)]
    )
    order = in_bounds_idx[np.argsort(starts[in_bounds_idx], kind="stable")]
    return starts[order], ends[order]


def _digests(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    hash_fn = xxhash.xxh3_64_intdigest
    digests = [
        hash_fn(data[start:end]) for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return np.array(digests, np.uint64).view(np.int64)


def _entries(
    digests: np.ndarray, doc_ids: np.ndarray, surroundings: np.ndarray | int
) -> np.ndarray:
    return np.stack(np.broadcast_arrays(digests, doc_ids, surroundings, _UNIQUE))


def _build_chunk_entries(batch: pa.RecordBatch, min_bytes: int) -> np.ndarray:
    """Build entries with the digest of each chunk and of its context (the chunk plus ``min_bytes`` on each side).

    Chunks with colliding digests have different contexts, so a collision only leaves their windows unresolved.
    """
    chunks = _split_into_chunks(batch["text"])
    chunk_idx, rows, digests = chunks.within_texts()
    padded, padded_starts, _ = encode_texts(batch["text"], gap=min_bytes)
    starts, ends = (
        chunks.cuts[[chunk_idx, chunk_idx + 1]] + (padded_starts - chunks.starts)[rows]
    )
    return _entries(
        digests,
        batch["doc_id"].to_numpy()[rows],
        _digests(padded, starts - min_bytes, ends + min_bytes),
    )


def _merge(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Aggregate entries by digest, returning the merged entries and the group index of each input entry."""
    groups, _ = pd.factorize(entries[_DIGEST])
    is_first = is_run_start(np.maximum.accumulate(groups))
    merged = entries.compress(is_first, axis=1)
    dups = entries.compress(~is_first, axis=1)
    dup_groups = groups[~is_first]
    is_unresolved = (dups[_VERDICT] == _OPEN) | (
        dups[_SURROUNDINGS] != merged[_SURROUNDINGS, dup_groups]
    )
    np.maximum.at(merged[_VERDICT], dup_groups, np.where(is_unresolved, _OPEN, _LATER))
    np.minimum.at(merged[_FIRST_ID], dup_groups, dups[_FIRST_ID])
    return merged, groups


def _partition_by_digest(
    entries: Iterable[np.ndarray], sender: int, n_blocks: int
) -> pa.Table:
    """Pre-aggregate a block's entries and pack them into messages partitioned by digest."""
    merged, _ = _merge(np.hstack(list(entries)))
    return _pack_messages(merged, merged[_DIGEST] % n_blocks, sender)


def _build_duplicate_replies(parcels: pa.Table) -> pa.Table:
    """Merge entries across blocks and return each duplicated digest's merged entry to the blocks that sent it."""
    entries, senders = _unpack_messages(parcels)
    merged, groups = _merge(entries)
    merged[_SURROUNDINGS] = 0
    is_duplicate = merged[_VERDICT, groups] != _UNIQUE
    return _pack_messages(
        merged.take(groups[is_duplicate], axis=1),
        senders[is_duplicate],
        parcels["block"][0].as_py(),
    )


def _pack_messages(entries: np.ndarray, blocks: np.ndarray, sender: int) -> pa.Table:
    order = np.argsort(blocks)
    entries, starts = entries.take(order, axis=1), np.flatnonzero(
        is_run_start(blocks[order])
    )
    packed = pa.array(
        [
            entries[:, start:end].tobytes()
            for start, end in pairwise([*starts, len(order)])
        ],
        pa.binary(),
    )
    return pa.table(
        {
            "block": blocks[order[starts]],
            "sender": np.full(len(starts), sender),
            "entries": packed,
        }
    )


def _unpack_messages(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize messages into an entry matrix and the sender of each entry."""
    packed = [b"", *parcels["entries"].to_pylist()]
    matrices = [
        np.frombuffer(data, np.int64).reshape(len(_FIELDS), -1) for data in packed
    ]
    return np.hstack(matrices), parcels["sender"].to_numpy().repeat(
        [matrix.shape[1] for matrix in matrices[1:]]
    )


def _remove_spans(
    data: bytes, shared: list[tuple[int, int]], later: list[tuple[int, int]]
) -> tuple[bytes, int, int, list[tuple[int, int]]]:
    """Remove the ``later`` spans and return (remaining text, shared byte count, removed byte count, removed spans)."""
    shared_spans, removed_spans = (
        [_trim_span(data, *span) for span in spans] for spans in (shared, later)
    )
    offsets = [0, *(offset for span in removed_spans for offset in span), len(data)]
    remaining = b"".join(
        data[start:end] for start, end in zip(offsets[::2], offsets[1::2])
    )
    return (
        remaining,
        sum(end - start for start, end in shared_spans),
        len(data) - len(remaining),
        removed_spans,
    )


def _trim_span(data: bytes, start: int, end: int) -> tuple[int, int]:
    """Trim a span to word boundaries, or to character boundaries in scripts written without spaces."""
    padded_span = (
        (data[start - 1 : start] or b" ")
        + data[start:end]
        + (data[end : end + 1] or b" ")
    )
    word_match = _WHOLE_WORDS.search(padded_span, 1)
    if word_match and 2 * len(word_match[0]) >= end - start:
        return start + word_match.start() - 1, start + word_match.end() - 1
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end
