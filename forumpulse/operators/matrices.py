"""Distributed linear algebra on tall-and-skinny matrices, stored as one sparse vector per row.

Functions that run on executors are nested, so that executors do not need this package installed.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Per-partition matrices are split into this many chunks, so that separate tasks can sum them.
_MATRIX_CHUNKS = 256


def sum_matrices(
    df: DataFrame, matrix_fn: Callable[..., np.ndarray], shape: tuple[int, int]
) -> np.ndarray:
    """Apply ``matrix_fn`` to the columns of each Arrow batch of ``df`` and sum the resulting matrices."""
    n_chunks = min(_MATRIX_CHUNKS, math.prod(shape))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sum = sum(
            (matrix_fn(*batch.columns) for batch in batches), np.zeros(shape)
        )
        yield pa.record_batch(
            {
                "piece": np.arange(n_chunks),
                "cells": np.array_split(partial_sum.ravel(), n_chunks),
            }
        )

    partial_sums = df.mapInArrow(sum_partition, "piece long, cells array<double>")
    chunks = sorted(
        partial_sums.groupBy("piece")
        .agg(Summarizer.sum(array_to_vector(F.col("cells"))))
        .collect()
    )
    return (
        np.concatenate([chunk.toArray() for _, chunk in chunks]).reshape(shape)
        if chunks
        else np.zeros(shape)
    )


def project_rows(df: DataFrame, *, width: int, dimensions: int) -> DataFrame:
    """Replace ``indices`` and ``values`` with ``vector``, the row's normalized projection onto the top components.

    This is a truncated SVD of the L2-normalized rows, so all rows have equal weight. The components are the
    leading eigenvectors of the Gram matrix. ``df`` is read twice.
    """

    def normalize_rows(matrix: np.ndarray) -> np.ndarray:
        return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)

    def to_normalized_dense(indices: pa.Array, values: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(indices), width))
        row_indices = np.arange(len(indices)).repeat(indices.value_lengths())
        matrix[row_indices, indices.flatten().to_numpy()] = values.flatten().to_numpy()
        return normalize_rows(matrix)

    def compute_gram_matrix(indices: pa.Array, values: pa.Array) -> np.ndarray:
        matrix = to_normalized_dense(indices, values)
        return matrix.T @ matrix

    gram_matrix = sum_matrices(
        df.select("indices", "values"), compute_gram_matrix, (width, width)
    )
    components = np.linalg.eigh(gram_matrix).eigenvectors[:, -dimensions:].copy()

    @F.arrow_udf("array<float>")
    def project_batch(indices: pa.Array, values: pa.Array) -> pa.Array:
        return pa.array(
            list(
                normalize_rows(
                    to_normalized_dense(indices, values) @ components
                ).astype(np.float32)
            )
        )

    return df.withColumn("vector", project_batch("indices", "values")).drop(
        "indices", "values"
    )
