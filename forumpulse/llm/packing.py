"""Packs documents into training sequences using best-fit bin packing on a histogram of their lengths.

The packing plan (based on Krell et al., 2021) needs only one count per length, so its size is independent of the
corpus size. It maps the n-th piece of each length to a slot, and a join assigns the pieces to their slots.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from itertools import groupby, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.tokens import BYTES_PER_TOKEN_ID, Vocabulary, pack_ids
from forumpulse.llm.words import split_batches
from forumpulse.operators.joins import broadcast_if_small
from forumpulse.operators.ranking import number_rows
from forumpulse.store.scratch import materialize


class SequenceLayout(NamedTuple):
    """An ordered tuple of piece ``lengths`` shared by ``n_sequences`` sequences."""

    lengths: tuple[int, ...]
    n_sequences: int


class _SlotRange(NamedTuple):
    """Maps equal-length pieces ranked in ``[first_rank, end_rank)`` to consecutive sequences, ``per_sequence`` in each."""

    length: int
    first_rank: int
    end_rank: int
    per_sequence: int
    first_sequence: int
    first_offset: int


def tokenize_and_split(
    documents: DataFrame, tokenizer_path: str, *, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it into pieces only if it exceeds ``capacity``.

    Each row has the ``piece`` index, its ``start`` token offset in the document, its ``length``, and its ``ids``
    as little-endian 32-bit integers. All pieces except a document's first are full. A null or empty text yields
    one piece containing only ``end_id``. Duplicate rows and rows with a null id are processed like any other.
    """
    vocabulary = Vocabulary(tokenizer_path)
    eos_bytes = pack_ids([end_id])

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in split_batches(batches):
            encode = encode or vocabulary.encoder()
            pieces = []
            for row_index, text in enumerate(batch["text"].to_pylist()):
                ids = encode(text or "") + eos_bytes
                boundaries = [
                    0,
                    *reversed(range(len(ids) // BYTES_PER_TOKEN_ID, 0, -capacity)),
                ]
                for piece_index, (start, end) in enumerate(pairwise(boundaries)):
                    pieces.append(
                        (
                            row_index,
                            piece_index,
                            start,
                            end - start,
                            ids[start * BYTES_PER_TOKEN_ID : end * BYTES_PER_TOKEN_ID],
                        )
                    )
            row_indices, piece_indices, starts, lengths, ids = map(
                pa.array, zip(*pieces)
            )
            yield pa.record_batch(
                [
                    batch["doc_id"].take(row_indices),
                    piece_indices.cast(pa.int32()),
                    starts,
                    lengths,
                    ids,
                ],
                ["doc_id", "piece", "start", "length", "ids"],
            )

    texts = documents.select(F.col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, *, capacity: int, pieces_per_task: int = 1_000_000
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a start ``offset`` within that sequence, based on its ``length``.

    Sequences are numbered from 0 and filled without gaps. Existing columns with these two names are replaced;
    all others are preserved. Rows of equal length are ranked by hash and then by value, so reruns are
    deterministic. Duplicate rows each get a slot. Raises ValueError if a length is null or outside ``[1, capacity]``.
    """
    spark = pieces.sparkSession
    pieces = pieces.drop("sequence_id", "offset")
    rows = materialize(
        pieces.select(F.col("length").cast("long"), F.struct("*").alias("row"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(rows.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )
    slot_ranges = list(_iter_slot_ranges(plan_best_fit(length_counts, capacity)))
    plan = pa.table(
        {
            name: pa.array(
                [getattr(slot_range, name) for slot_range in slot_ranges], pa.int64()
            )
            for name in _SlotRange._fields
        }
    )

    # Lengths are skewed because most pieces are full, so rank each length in many chunks.
    n_chunks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        sum(length_counts.values()) // pieces_per_task,
    )
    ranked = number_rows(
        rows,
        per="length",
        order=F.col("row"),
        chunk=F.pmod(F.xxhash64("row"), n_chunks),
        into="rank",
    )
    slot_index = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(
            broadcast_if_small(spark.createDataFrame(plan), len(slot_ranges)), "length"
        )
        .filter((slot_index >= 0) & (F.col("rank") < F.col("end_rank")))
        .select(
            "row.*",
            (
                F.col("first_sequence") + F.floor(slot_index / F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset")
                + slot_index % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Build one training row per sequence, with its concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_best_fit(
    length_counts: Mapping[int, int], capacity: int
) -> list[SequenceLayout]:
    """Compute sequence layouts from a histogram of piece lengths using best-fit decreasing.

    Best fit keeps adding to the fullest sequence that has space until the length no longer fits. All sequences
    with the same layout therefore take the same number of pieces and can be filled in one step.
    """
    layouts_by_free_space: dict[int, list[SequenceLayout]] = defaultdict(list)
    for length in sorted(length_counts, reverse=True):
        n_remaining = length_counts[length]
        while n_remaining:
            free_space = next(
                (
                    free_space
                    for free_space in range(length, capacity)
                    if layouts_by_free_space.get(free_space)
                ),
                capacity,
            )
            lengths, n_open = (
                layouts_by_free_space[free_space].pop()
                if free_space < capacity
                else SequenceLayout((), n_remaining)
            )
            per_sequence = min(free_space // length, n_remaining)
            n_filled = min(n_open, n_remaining // per_sequence)
            layouts_by_free_space[free_space - per_sequence * length].append(
                SequenceLayout(lengths + (length,) * per_sequence, n_filled)
            )
            if lengths and n_filled < n_open:
                layouts_by_free_space[free_space].append(
                    SequenceLayout(lengths, n_open - n_filled)
                )
            n_remaining -= n_filled * per_sequence
    return [
        layout
        for free_space in sorted(layouts_by_free_space)
        for layout in layouts_by_free_space[free_space]
    ]


def _iter_slot_ranges(layouts: list[SequenceLayout]) -> Iterator[_SlotRange]:
    n_assigned, first_sequence = Counter(), 0
    for lengths, n_sequences in layouts:
        offset = 0
        for length, run in groupby(lengths):
            per_sequence = len(list(run))
            first_rank = n_assigned[length] + 1
            n_assigned[length] += per_sequence * n_sequences
            yield _SlotRange(
                length,
                first_rank,
                n_assigned[length] + 1,
                per_sequence,
                first_sequence,
                offset,
            )
            offset += per_sequence * length
        first_sequence += n_sequences
