"""Task-local word shingling, MinHash signatures, and exact Jaccard comparison of a few hundred shingle sets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from forumpulse.llm.arrays import is_run_start, mix64, sorted_unique, expand_run_lengths
from forumpulse.llm.words import tokenize_on_whitespace

N_PERMUTATIONS = 128

_MULTIPLIERS = (
    mix64(np.arange(1, N_PERMUTATIONS + 1, dtype=np.uint64)).astype(np.uint32)[:, None]
    | 1
)
_BATCH_SIZE = 4096


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A text with at least one but fewer than ``shingle_size`` words yields a single shingle.
    """
    words = tokenize_on_whitespace(texts)
    n_shingles = np.where(
        words.per_text > 0, np.maximum(words.per_text - shingle_size + 1, 1), 0
    )
    text_indices, positions = expand_run_lengths(n_shingles)
    starts = words.bounds[text_indices] + positions
    n_words = words.per_text[text_indices]
    shingles = np.zeros(len(starts), np.uint64)
    for offset in range(shingle_size):
        shingles = mix64(
            shingles
            + words.hashes.take(starts + offset, mode="clip") * (offset < n_words)
        )
    return [
        sorted_unique(shingles[start:end])
        for start, end in pairwise([0, *np.cumsum(n_shingles).tolist()])
    ]


def compute_minhash_signature(shingles: np.ndarray) -> np.ndarray:
    """Return the set's minimum hash under each of the ``N_PERMUTATIONS`` permutations."""
    signature = np.full(N_PERMUTATIONS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(shingles), _BATCH_SIZE):
        batch = shingles[start : start + _BATCH_SIZE].astype(np.uint32)
        signature = np.minimum(signature, (_MULTIPLIERS * batch).min(axis=1))
    return signature


def find_similarity_components(
    shingle_sets: Sequence[np.ndarray], min_jaccard_percent: int
) -> np.ndarray:
    """Label each set with the lowest index in its connected component.

    Two sets are adjacent if their Jaccard similarity is at least ``min_jaccard_percent`` percent.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = _compute_intersection_sizes(shingle_sets, sizes)
    adjacency = (
        100 * intersections
        >= min_jaccard_percent * (sizes[:, None] + sizes - intersections)
    ) & (intersections > 0)
    labels = np.arange(len(shingle_sets))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _compute_intersection_sizes(
    shingle_sets: Sequence[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Shingles that occur in only one set are skipped, since they affect only the diagonal.
    """
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_first = is_run_start(shingles[order])
    is_shared = ~(is_first & np.append(is_first[1:], True))
    set_indices = np.repeat(np.arange(len(shingle_sets)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1

    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(columns // _BATCH_SIZE)), len(columns)]
    ):
        incidence = np.zeros(
            (len(shingle_sets), columns[end - 1] % _BATCH_SIZE + 1), np.float32
        )
        incidence[set_indices[start:end], columns[start:end] % _BATCH_SIZE] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
