"""Cosine nearest-neighbour search over unit vectors, using an inverted file index (Jégou et al., TPAMI 2011).

Functions that run on executors are nested, so that executors do not need this package installed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.operators.blocks import cogroup
from forumpulse.operators.joins import broadcast_if_small
from forumpulse.operators.matrices import sum_matrices
from forumpulse.operators.ranking import top_n_per_group
from forumpulse.store.scratch import materialize, materialize_and_measure

_QUERY_BATCH_SIZE = 512
_KMEANS_ITERATIONS = 2
_PROBES_PER_TASK = 100_000


def nearest_neighbours(
    vectors: DataFrame, k: int, *, cell_size: int = 4_000, probes: int | None = None
) -> DataFrame:
    """Find each ``word``'s ``k`` nearest other words by ``vector``, as ``neighbour``, ``similarity`` and ``place``.

    At any input size, k-means clusters the n words into about sqrt(n) cells, and each word exhaustively searches
    its ``probes`` nearest cells, by default 3 * sqrt(number of cells). The search is approximate, and more probes
    improve recall. A task compares about ``cell_size`` words at a time.
    """
    vectors, metrics = materialize_and_measure(vectors, n_words=F.count("*"))
    n_cells = math.ceil(math.sqrt(metrics["n_words"]))
    probes = probes or math.ceil(3 * math.sqrt(n_cells))
    centroids = np.array(
        [
            row.vector
            for row in vectors.orderBy(F.xxhash64("word"), "word").take(n_cells)
        ],
        np.float32,
    )
    for _ in range(_KMEANS_ITERATIONS if n_cells else 0):
        centroids = _update_centroids(vectors, centroids)
    assignments = materialize(
        vectors.withColumn("cells", _nearest_centroids(centroids, probes))
    )
    cell_probes = assignments.select(
        "word", "vector", F.posexplode("cells").alias("choice", "cell")
    )

    # Salt the candidates ("part") and queries ("queue") of skewed cells, so that every search fits in a task.
    is_nearest_cell = F.col("choice") == 0
    salt_counts = cell_probes.groupBy("cell").agg(
        F.ceil(F.count_if(is_nearest_cell) / cell_size).alias("n_parts"),
        F.ceil(F.count("*") / cell_size).alias("n_queues"),
    )
    cell_probes = cell_probes.join(
        broadcast_if_small(salt_counts.filter(F.col("n_parts") > 0), n_cells), "cell"
    )
    queries = cell_probes.withColumn(
        "queue", F.pmod(F.hash("word"), "n_queues")
    ).withColumn("part", _explode_range("n_parts"))
    candidates = cell_probes.filter(is_nearest_cell).withColumn(
        "part", F.pmod(F.xxhash64("word"), "n_parts")
    )
    n_partitions = metrics["n_words"] * min(probes, n_cells) // _PROBES_PER_TASK + 1
    matches = _search_blocks(
        queries,
        candidates.withColumn("queue", _explode_range("n_queues")),
        ["cell", "part", "queue"],
        k,
        n_partitions,
    )
    return top_n_per_group(
        matches.repartition(n_partitions, "word"),
        k,
        [F.desc("similarity"), "neighbour"],
        per=["word"],
    )


def _update_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run one spherical k-means iteration, setting each centroid to the normalized mean of its assigned vectors."""

    def sum_by_cluster(batch: pa.Array) -> np.ndarray:
        points = batch.flatten().to_numpy().reshape(len(batch), -1)
        totals = np.zeros(centroids.shape)
        for chunk in np.array_split(points, math.ceil(len(points) / _QUERY_BATCH_SIZE)):
            np.add.at(totals, (chunk @ centroids.T).argmax(axis=1), chunk)
        return totals

    totals = sum_matrices(vectors.select("vector"), sum_by_cluster, centroids.shape)
    return (
        totals / np.maximum(np.linalg.norm(totals, axis=1, keepdims=True), 1e-12)
    ).astype(np.float32)


def _nearest_centroids(centroids: np.ndarray, n: int) -> Column:
    """Return the indices of the ``n`` centroids nearest to ``vector``, nearest first."""

    @F.arrow_udf("array<int>")
    def find_nearest(batch: pa.Array) -> pa.Array:
        vectors = batch.flatten().to_numpy().reshape(len(batch), -1)
        indices = []
        for chunk in np.array_split(
            vectors, math.ceil(len(vectors) / _QUERY_BATCH_SIZE)
        ):
            indices.extend(
                np.argsort(-chunk @ centroids.T, axis=1, kind="stable")[:, :n].astype(
                    np.int32
                )
            )
        return pa.array(indices)

    return find_nearest("vector")


def _explode_range(count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_column) - 1))


def _search_blocks(
    query_df: DataFrame,
    candidate_df: DataFrame,
    block_keys: list[str],
    k: int,
    n_partitions: int,
) -> DataFrame:
    """Return each query's most similar candidates within its block, at least ``k`` if available, excluding itself."""

    def take_top_n(similarity: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and values of each row's ``n`` largest entries. Ties go to the lowest index."""
        rows = np.arange(len(similarity))
        columns = []
        values = []
        for _ in range(n):
            columns.append(similarity.argmax(axis=1))
            values.append(similarity[rows, columns[-1]])
            similarity[rows, columns[-1]] = -np.inf
        return np.column_stack(columns).ravel(), np.column_stack(values).ravel()

    def search_block(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        results = [
            pa.table(
                {
                    "word": queries["word"][:0],
                    "neighbour": candidates["word"][:0],
                    "similarity": np.empty(0),
                }
            )
        ]
        if len(queries) and len(candidates):
            queries, candidates, top_n = (
                queries.sort_by("word"),
                candidates.sort_by("word"),
                min(k + 1, len(candidates)),
            )
            query_vectors, candidate_vectors = (
                np.stack(table["vector"].to_numpy()) for table in (queries, candidates)
            )
            for rows in np.array_split(
                np.arange(len(queries)), math.ceil(len(queries) / _QUERY_BATCH_SIZE)
            ):
                top_indices, similarity = take_top_n(
                    query_vectors[rows] @ candidate_vectors.T, top_n
                )
                hits = [
                    queries["word"].take(rows.repeat(top_n)),
                    candidates["word"].take(top_indices),
                    similarity.clip(-1, 1),
                ]
                results.append(pa.table(hits, schema=results[0].schema))
        return pa.concat_tables(results)

    groups = cogroup(
        *(df.select(*block_keys, "word", "vector") for df in (query_df, candidate_df)),
        block_keys,
        n_partitions,
    )
    matches = groups.applyInArrow(
        search_block, "word string, neighbour string, similarity double"
    )
    return matches.filter(F.col("word") != F.col("neighbour"))
