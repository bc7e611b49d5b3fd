"""Tokenizes Arrow text arrays into hashed words within a task, without allocating a Python string per word."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from forumpulse.llm.arrays import (
    lengths_to_offsets,
    is_run_start,
    mix64,
    expand_run_lengths,
)

_SPACE = ord(" ")
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Flattened tokens for a batch of texts. The tokens of text ``i`` span ``bounds[i]:bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.bounds)


def tokenize_on_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Lowercase A-Z and split on ASCII whitespace. Null texts produce no tokens."""
    return _tokenize(texts, string.whitespace)


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Apply Unicode lowercasing and split on ASCII whitespace and punctuation. Null texts produce no tokens."""
    return _tokenize(pc.utf8_lower(texts), string.whitespace + string.punctuation)


def encode_texts(texts: pa.Array, gap: int) -> tuple[bytes, np.ndarray, np.ndarray]:
    """Return a UTF-8 buffer with ``gap`` spaces around each text, plus each text's start and end offsets."""
    encoded = texts.fill_null("").cast(pa.large_binary())
    lengths = pc.binary_length(encoded).to_numpy()
    ends = np.cumsum(lengths + gap)
    return (b" " * gap).join([b"", *encoded.to_pylist(), b""]), ends - lengths, ends


def read_packed_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack each range of up to eight bytes into a uint64. ``data`` must extend eight bytes past every start."""
    return (
        np.ndarray(len(data) - 7, "<u8", data, strides=(1,))[starts]
        & _LOW_BYTE_MASKS[lengths]
    )


def slice_by_bytes(texts: pa.Array, n_bytes: int = 1 << 20) -> Iterator[slice]:
    """Return row slices of about ``n_bytes`` each to bound memory usage. Individual texts are never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(is_run_start(byte_offsets // n_bytes)).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def split_batches(
    batches: Iterable[pa.RecordBatch], n_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about ``n_bytes`` in its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch["text"], n_bytes)
    )


def _tokenize(texts: pa.Array, separators: str) -> TokenizedTexts:
    translation_table = bytes.maketrans(
        (string.ascii_uppercase + separators).encode(),
        (string.ascii_lowercase + " " * len(separators)).encode(),
    )
    buffer, _, text_ends = encode_texts(texts, gap=8)
    data = np.frombuffer(buffer.translate(translation_table), np.uint8)
    is_token_byte = data != _SPACE
    token_boundaries = np.flatnonzero(is_token_byte[1:] != is_token_byte[:-1]) + 1
    starts = token_boundaries[::2].copy()
    lengths = token_boundaries[1::2] - token_boundaries[::2]
    bounds = np.concatenate([[0], np.searchsorted(starts, text_ends)])
    return TokenizedTexts(
        _hash_words(data, starts, lengths), bounds, data, starts, lengths
    )


def _hash_words(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each word by summing the hashes of its 8-byte blocks, each mixed with the remaining byte count."""

    def hash_blocks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            read_packed_bytes(data, pos, np.minimum(remaining, 8))
            + remaining.astype(np.uint64) * _GOLDEN_RATIO
        )

    hashes = hash_blocks(starts, lengths)
    long_word_indices = np.flatnonzero(lengths > 8)
    word_indices, block_indices = expand_run_lengths(
        (lengths[long_word_indices] - 1) // 8
    )
    word_indices = long_word_indices[word_indices]
    offsets = 8 * (block_indices + 1)
    np.add.at(
        hashes,
        word_indices,
        hash_blocks(starts[word_indices] + offsets, lengths[word_indices] - offsets),
    )
    return hashes
