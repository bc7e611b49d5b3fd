"""Computes sharded word and bigram counts for a corpus, keyed by 64-bit hashes.

Bigrams are sharded by bigram hash and words by word hash, so frequent words do not cause skew. The ``customers``
fields hold token counts from training rows, following the language model's Chinese restaurant process terminology.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from forumpulse.llm import shards
from forumpulse.llm.arrays import mix64
from forumpulse.llm.shards import (
    Shard,
    KindReader,
    build_array_row,
    build_record_rows,
    records,
    assign_shards,
    build_sums_row,
)
from forumpulse.llm.words import split_batches, tokenize_on_whitespace, slice_by_bytes

# Hash of the end-of-text token, which also serves as the context of a text's first word.
_END_TOKEN_HASH = np.uint64(0)

_BIGRAM_DTYPE = np.dtype(
    [("context", "<u8"), ("word", "<u8"), ("customers", "<i4"), ("uses", "<i4")]
)
_WORD_DTYPE = np.dtype(
    [("word", "<u8"), ("customers", "<i8"), ("as_context", "<i4"), ("as_dish", "<i4")]
)


class ShardGroup(NamedTuple):
    """The shards whose id modulo ``divisor`` falls in ``[first, first + width)``."""

    n_shards: int
    divisor: int
    first: int
    width: int = 1

    def carries(self, shard_ids: np.ndarray) -> np.ndarray:
        remainders = shard_ids - shard_ids // self.divisor * self.divisor
        return (self.first <= remainders) & (remainders < self.first + self.width)


class TokenBatch(NamedTuple):
    """Parallel arrays for selected tokens of a batch: row index, previous token hash, token hash and bigram shard id."""

    owners: np.ndarray
    contexts: np.ndarray
    words: np.ndarray
    shards: np.ndarray


def count_bigrams(texts: DataFrame, shard_group: ShardGroup) -> KindReader:
    """Count the bigrams in ``text`` that belong to ``shard_group``. Training counts exclude ``held_out`` rows.

    Rows of kind ``pairs`` hold a shard's sorted ``words`` and, for each bigram, its training count (``customers``)
    and the indices of its ``context`` and ``word`` in ``words``. ``repeats`` holds the same for bigrams with a
    training count above one, and ``uses`` holds the shard's total token count.
    """
    return shards.materialize_by_kind(
        shards.map_shards(
            _merge_bigram_counts, scan_tokens(texts, _build_bigram_rows, shard_group)
        )
    )


def count_words(pairs: DataFrame, n_shards: int) -> KindReader:
    """Aggregate the bigram counts in ``pairs`` into per-word counts.

    Rows of kind ``words`` hold a shard's sorted ``words``, their training counts (``customers``), and the number of
    singleton bigrams in which each appears first (``as_context``) and second (``as_dish``). ``sizes`` holds the
    training token count and training vocabulary size.
    """
    word_rows = shards.map_array_rows(partial(_build_word_rows, n_shards), pairs)
    return shards.materialize_by_kind(shards.map_shards(_merge_word_counts, word_rows))


def scan_tokens(
    texts: DataFrame,
    make_rows: Callable[[pa.RecordBatch, TokenBatch], pa.RecordBatch],
    shard_group: ShardGroup,
) -> DataFrame:
    """Call ``make_rows`` on batches of a few megabytes, passing each batch and its tokens that belong to ``shard_group``."""

    def select_tokens(column: pa.Array, row_slice: slice) -> TokenBatch:
        tokenized = tokenize_on_whitespace(column[row_slice])
        words = np.insert(tokenized.hashes, tokenized.bounds[1:], _END_TOKEN_HASH)
        contexts = np.roll(words, 1)
        row_indices = np.repeat(
            np.arange(row_slice.start, row_slice.stop), tokenized.per_text + 1
        )
        shard_ids = assign_shards(hash_bigrams(contexts, words), shard_group.n_shards)
        selected = np.flatnonzero(shard_group.carries(shard_ids))
        return TokenBatch(
            row_indices[selected],
            contexts[selected],
            words[selected],
            shard_ids[selected],
        )

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, 8 << 20):
            # Tokenization is fastest on chunks that fit in the CPU cache.
            chunks = [
                select_tokens(batch["text"], row_slice)
                for row_slice in slice_by_bytes(batch["text"], 1 << 19)
            ]
            yield make_rows(batch, TokenBatch(*map(np.concatenate, zip(*chunks))))

    return texts.mapInArrow(scan_batches, shards.SHARD_SCHEMA)


def hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each bigram, with the lowest bit always zero."""
    return mix64(contexts * np.uint64(0x9E3779B97F4A7C15) + words) << 1


def _build_bigram_rows(batch: pa.RecordBatch, tokens: TokenBatch) -> pa.RecordBatch:
    is_training = ~batch["held_out"].to_numpy(zero_copy_only=False)[tokens.owners]
    unique_indices, *totals = _aggregate_bigrams(
        tokens.contexts, tokens.words, is_training, None
    )
    bigrams = records(
        _BIGRAM_DTYPE,
        tokens.contexts[unique_indices],
        tokens.words[unique_indices],
        *totals,
    )
    return build_record_rows("counts", bigrams, tokens.shards[unique_indices])


def _merge_bigram_counts(shard: Shard) -> Iterator[pa.RecordBatch]:
    counts = shard.records("counts", _BIGRAM_DTYPE)
    unique_indices, train_counts, total_counts = _aggregate_bigrams(
        *(counts[name] for name in _BIGRAM_DTYPE.names)
    )
    words, word_indices = np.unique(
        np.stack([counts["context"][unique_indices], counts["word"][unique_indices]]),
        return_inverse=True,
    )
    # Sort bigrams by context for better compression.
    order = np.argsort(word_indices[0])
    for kind, selected in (
        ("pairs", order),
        ("repeats", order[train_counts[order] > 1]),
    ):
        is_used = (
            np.bincount(word_indices[:, selected].ravel(), minlength=len(words)) > 0
        )
        context, word = (np.cumsum(is_used, dtype=np.int32) - 1)[
            word_indices[:, selected]
        ]
        arrays = {
            "words": words[is_used],
            "context": context,
            "word": word,
            "customers": train_counts[selected],
        }
        yield build_array_row(kind, shard.number, **arrays)
    yield build_sums_row("uses", shard.number, [total_counts.sum()])


def _aggregate_bigrams(
    contexts: np.ndarray,
    words: np.ndarray,
    train_counts: np.ndarray,
    total_counts: np.ndarray | None,
) -> tuple[np.ndarray, ...]:
    """Return the index of one occurrence, the training count and the total count for each distinct bigram."""
    keys, inverse = np.unique(hash_bigrams(contexts, words), return_inverse=True)
    unique_indices = np.empty(len(keys), np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return unique_indices, *(
        np.bincount(inverse, counts).astype(np.int64)
        for counts in (train_counts, total_counts)
    )


def _build_word_rows(
    n_shards: int, shard: int, pairs: dict[str, np.ndarray]
) -> pa.RecordBatch:
    words = pairs["words"]
    is_singleton = pairs["customers"] == 1
    train_counts = np.bincount(pairs["word"], pairs["customers"], len(words))
    singleton_counts = [
        np.bincount(pairs[side][is_singleton], minlength=len(words))
        for side in ("context", "word")
    ]
    return build_record_rows(
        "counts",
        records(_WORD_DTYPE, words, train_counts, *singleton_counts),
        assign_shards(words, n_shards),
        shard,
    )


def _merge_word_counts(shard: Shard) -> Iterator[pa.RecordBatch]:
    counts = shard.records("counts", _WORD_DTYPE)
    word_indices, words = pd.factorize(counts["word"], sort=True)
    totals = {
        name: np.bincount(word_indices, counts[name]).astype(np.int64)
        for name in _WORD_DTYPE.names[1:]
    }
    yield build_array_row("words", shard.number, words=words, **totals)
    yield build_sums_row(
        "sizes",
        shard.number,
        [totals["customers"].sum(), np.count_nonzero(totals["customers"])],
    )
