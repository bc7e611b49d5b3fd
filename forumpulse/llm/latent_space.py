"""Latent semantic analysis of short overlapping passages: TF-IDF vectors and their randomised SVD."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from forumpulse.llm.arrays import lengths_to_offsets, expand_run_lengths
from forumpulse.llm.words import TokenizedTexts, tokenize_words, slice_by_bytes
from forumpulse.operators.matrices import sum_matrices

# Texts are split into segments of this many words. Each pair of adjacent segments forms a passage.
WORDS_PER_SEGMENT = 16

_IDF_BUCKETS = 1 << 18
_SVD_OVERSAMPLES = 16
_ROWS_PER_SUM = 8


class PassageMatrix:
    """Sparse TF-IDF matrix for a batch of texts, with one row per passage and one column per entry in ``terms``.

    A word counts once per segment. Rows are L2-normalised over all words, including those not in ``terms``,
    so the dot product with a unit term vector is a cosine similarity. Every text has at least one passage.
    """

    def __init__(self, words: TokenizedTexts, terms: pd.Index, idf: np.ndarray) -> None:
        segments, n_segments = _build_segments(words)
        self.owners, self.numbers = expand_run_lengths(n_segments - 1)
        self._first = lengths_to_offsets(n_segments)[self.owners] + self.numbers
        self._columns = (
            terms.get_indexer(segments.T.ravel()).reshape(WORDS_PER_SEGMENT, -1) + 1
        )
        self._weights = lookup_idf_weights(terms.to_numpy(), idf)[:, None]
        squared_norms = np.square(lookup_idf_weights(segments, idf)).sum(
            axis=1, where=segments != 0
        )
        self._lengths = np.sqrt(
            squared_norms[self._first]
            + squared_norms[self._first + 1]
            + np.float32(1e-12)
        )[:, None]

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Return ``A @ matrix``, where A is this matrix and ``matrix`` has one row per term."""
        segment_sums = _sum_rows(
            np.pad(matrix * self._weights, ((1, 0), (0, 0))), self._columns
        )
        return (
            segment_sums[self._first] + segment_sums[self._first + 1]
        ) / self._lengths

    def transposed_times(self, matrix: np.ndarray) -> np.ndarray:
        """Return ``A.T @ matrix``, where A is this matrix and ``matrix`` has one row per passage."""
        scaled = matrix / self._lengths
        per_segment = np.zeros(
            (self._columns.shape[1] + 1, matrix.shape[1]), scaled.dtype
        )
        per_segment[self._first] = scaled
        per_segment[self._first + 1] += scaled

        columns = self._columns.T.ravel()
        nonzero_indices = np.flatnonzero(columns)
        term_indices, segment_indices = np.divmod(
            np.sort(
                (columns[nonzero_indices] - 1) * len(per_segment)
                + nonzero_indices // WORDS_PER_SEGMENT
            ),
            len(per_segment),
        )
        return (
            _sum_runs(
                per_segment,
                segment_indices,
                np.bincount(term_indices, minlength=len(self._weights)),
            )
            * self._weights
        )


def lookup_idf_weights(hashes: np.ndarray, idf: np.ndarray) -> np.ndarray:
    """Return the IDF weight for each word hash."""
    return idf[(hashes % _IDF_BUCKETS).view(np.int64)]


def compute_idf(texts: DataFrame) -> tuple[np.ndarray, int]:
    """Return the smoothed IDF of each word hash bucket, treating segments as documents, and the segment count."""

    def count_buckets(column: pa.Array) -> np.ndarray:
        counts = np.zeros(_IDF_BUCKETS + 1)
        for row_slice in slice_by_bytes(column, 4 << 20):
            segments, _ = _build_segments(tokenize_words(column[row_slice]))
            counts[:-1] += np.bincount(
                (segments[segments != 0] % _IDF_BUCKETS).view(np.int64),
                minlength=_IDF_BUCKETS,
            )
            counts[-1] += len(segments)
        return counts

    (totals,) = sum_matrices(texts.select("text"), count_buckets, (1, _IDF_BUCKETS + 1))
    return np.log1p((totals[-1] + 1) / (totals[:-1] + 1)).astype(np.float32), int(
        totals[-1]
    )


def gram_product(
    texts: DataFrame, terms: pd.Index, idf: np.ndarray, matrix: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ matrix`` for the passage matrix A of ``texts``. Each task processes its own rows of A."""
    matrix = matrix.astype(np.float32)

    def compute_partial_product(column: pa.Array) -> np.ndarray:
        blocks = (
            PassageMatrix(tokenize_words(column[row_slice]), terms, idf)
            for row_slice in slice_by_bytes(column)
        )
        return sum(block.transposed_times(block.times(matrix)) for block in blocks)

    return sum_matrices(texts.select("text"), compute_partial_product, matrix.shape)


def compute_randomised_svd_components(
    gram: Callable[[np.ndarray], np.ndarray],
    n_terms: int,
    rank: int,
    *,
    power_steps: int = 1,
    seed: int = 0,
) -> np.ndarray:
    """Return the leading right singular vectors of a matrix A, given a function that multiplies by ``A.T @ A``.

    Uses the randomised subspace iteration of Halko, Martinsson and Tropp (2011). Components within the subspace
    come from their Nyström method, which needs no extra product, so A is scanned once per power iteration.
    """
    sketch = np.random.default_rng(seed).standard_normal(
        (n_terms, min(rank + _SVD_OVERSAMPLES, n_terms))
    )
    for _ in range(max(power_steps, 1)):
        basis = np.linalg.qr(sketch).Q
        sketch = gram(basis)
    # Shift the eigenvalues slightly to keep them above rounding error when A is low-rank.
    sketch = sketch + (1e-6 * np.linalg.norm(sketch) or 1.0) * basis
    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ sketch)
    return (
        np.linalg.svd(sketch @ eigenvectors / np.sqrt(eigenvalues), full_matrices=False)
        .U[:, :rank]
        .astype(np.float32)
    )


def _sum_rows(matrix: np.ndarray, row_indices: np.ndarray) -> np.ndarray:
    """Sum the rows of ``matrix`` selected by each column of ``row_indices``."""
    sums = np.zeros((row_indices.shape[1], matrix.shape[1]), matrix.dtype)
    for start in range(0, len(sums), 512):
        for chunk_indices in row_indices[:, start : start + 512]:
            sums[start : start + 512] += matrix.take(chunk_indices, axis=0)
    return sums


def _sum_runs(
    matrix: np.ndarray, row_indices: np.ndarray, run_lengths: np.ndarray
) -> np.ndarray:
    """Sum the rows in each run of ``row_indices`` by tree reduction. The last row of ``matrix`` must be zero."""
    totals = np.zeros((len(run_lengths), matrix.shape[1]), matrix.dtype)
    active_runs = np.flatnonzero(run_lengths)
    run_lengths = run_lengths[run_lengths > 0]
    while len(active_runs):
        n_sums = -(-run_lengths // _ROWS_PER_SUM)
        offsets, (run_indices, positions) = lengths_to_offsets(
            n_sums
        ), expand_run_lengths(run_lengths)
        gather_indices = np.full((offsets[-1] + 1, _ROWS_PER_SUM), len(matrix) - 1)
        gather_indices.ravel()[
            _ROWS_PER_SUM * offsets[run_indices] + positions
        ] = row_indices
        matrix = _sum_rows(matrix, gather_indices.T)
        is_done = n_sums == 1
        totals[active_runs[is_done]] = matrix[offsets[:-1][is_done]]
        active_runs = active_runs[~is_done]
        row_indices = np.flatnonzero(np.repeat(~is_done, n_sums))
        run_lengths = n_sums[~is_done]
    return totals


def _build_segments(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return one zero-padded row of distinct word hashes per segment, and the number of segments per text."""
    n_segments = np.maximum(-(-words.per_text // WORDS_PER_SEGMENT), 2)
    shifts = np.repeat(
        WORDS_PER_SEGMENT * lengths_to_offsets(n_segments)[:-1] - words.bounds[:-1],
        words.per_text,
    )
    segments = np.zeros((n_segments.sum(), WORDS_PER_SEGMENT), np.uint64)
    segments.ravel()[np.arange(len(shifts)) + shifts] = words.hashes
    segments.sort(axis=1)
    segments[:, 1:] *= segments[:, 1:] != segments[:, :-1]
    return segments, n_segments
