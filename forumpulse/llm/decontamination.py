"""Detects verbatim or paraphrased benchmark items in a corpus using latent semantic retrieval.

Every document passage is compared with the benchmark passages by cosine similarity in a latent space fitted
with randomised SVD. Each candidate is verified by computing the longest common subsequence of the item and the
surrounding text, and by searching for the item's answer. Documents are scanned in place and never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.llm.arrays import sorted_unique
from forumpulse.llm.latent_space import (
    WORDS_PER_SEGMENT,
    PassageMatrix,
    gram_product,
    compute_idf,
    compute_randomised_svd_components,
    lookup_idf_weights,
)
from forumpulse.llm.words import TokenizedTexts, tokenize_words, split_batches
from forumpulse.operators.joins import broadcast_if_small
from forumpulse.store.scratch import materialize, materialize_and_measure

# Shorter items require an exact match, since a partial match could occur by chance.
_MIN_WORDS_FOR_PARTIAL_MATCH = 8

_LEAKS_SCHEMA = (
    "doc_id long, text_hash long, item_id long, overlap double, has_answer boolean"
)


@dataclass(frozen=True)
class SearchSettings:
    """Configuration for the contamination search.

    A passage is a candidate if its cosine similarity is at least ``min_cosine``. For items shorter than a
    passage, this threshold is scaled by the square root of the length ratio. An item counts as leaked if its
    overlap reaches ``min_overlap``, or ``min_overlap_with_answer`` when its answer appears nearby.

    The latent space has ``rank`` dimensions and is fitted on the benchmark and all corpus passages, with the
    two sources weighted equally. For a quick trial, ``sample_words`` limits fitting to a corpus sample of about
    that many words. The benchmark is processed in blocks of about ``block_bytes``, each with its own space.
    """

    rank: int = 128
    min_cosine: float = 0.3
    min_overlap: float = 0.55
    min_overlap_with_answer: float = 0.35
    sample_words: int | None = None
    block_bytes: int = 128 << 10
    seed: int = 0


def build_leak_report(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each document's ``contaminated`` flag, matching ``item_ids`` and maximum ``overlap``.

    Returns one row per input row, including duplicates and rows with a null id. Null and empty texts are clean.
    """
    leaks, join_condition = _aggregate_leaks_by_row(documents, benchmark, settings)
    return documents.join(leaks, join_condition, "left").select(
        documents["doc_id"],
        leaks["overlap"].isNotNull().alias("contaminated"),
        F.coalesce(leaks["item_ids"], F.array()).alias("item_ids"),
        F.coalesce(leaks["overlap"], F.lit(0.0)).alias("overlap"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Drop the rows of ``documents`` that ``build_leak_report`` flags as contaminated, keeping all columns."""
    return documents.join(
        *_aggregate_leaks_by_row(documents, benchmark, settings), "left_anti"
    )


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return one row per matching document row and ``benchmark`` item (``item_id``, ``text``, optional ``answer``).

    ``overlap`` is the fraction of the item that appears in order in the document, within a window of about
    twice the item's length. Words are IDF-weighted, so common words alone never produce a match. Matching
    ignores case and ASCII punctuation. Items with no words are skipped, and items with no answer are matched
    on overlap alone.
    """
    texts = documents.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit(None)
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answer.cast("string").alias("answer")
    )
    n_blocks = math.ceil(
        (items.select(F.sum(F.octet_length("text"))).first()[0] or 0)
        / settings.block_bytes
    )

    idf, n_segments = compute_idf(texts)
    training_texts, n_passages = texts, n_segments
    if settings.sample_words is not None:
        fraction = min(
            1.0, settings.sample_words / max(n_segments * WORDS_PER_SEGMENT, 1)
        )
        uniform_hash = (
            F.shiftrightunsigned(
                F.xxhash64(F.lit(settings.seed), "doc_id", "text_hash"), 11
            )
            / 2.0**53
        )
        training_texts = materialize(
            texts.where(uniform_hash < fraction).select("text").distinct()
        )
        n_passages = fraction * n_segments

    leaks = [documents.sparkSession.createDataFrame([], _LEAKS_SCHEMA).limit(0)]
    for block_id in range(n_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), n_blocks) == block_id
        ).toArrow()
        search = _BenchmarkSearch(block.sort_by("text"), idf, settings)
        if len(search.terms):
            _fit_latent_space(search, training_texts, n_passages=max(n_passages, 1))
            leaks.append(materialize(texts.mapInArrow(search.leaks_in, _LEAKS_SCHEMA)))
    return reduce(DataFrame.union, leaks)


def common_subsequence_weight(
    item: np.ndarray, weights: np.ndarray, region: np.ndarray
) -> float:
    """Return the maximum total weight of a common subsequence of ``item`` and ``region`` (weighted LCS)."""
    max_weights = np.zeros(len(region) + 1)
    for word, weight in zip(item, weights):
        max_weights[1:] = np.maximum.accumulate(
            np.maximum(max_weights[1:], (max_weights[:-1] + weight) * (region == word))
        )
    return max_weights[-1]


def _aggregate_leaks_by_row(
    documents: DataFrame, benchmark: DataFrame, settings: SearchSettings
) -> tuple[DataFrame, Column]:
    """Return the leaks aggregated per document row, and the condition for joining them to ``documents``."""
    leaks, metrics = materialize_and_measure(
        find_leaks(documents, benchmark, settings)
        .groupBy("doc_id", "text_hash")
        .agg(
            F.sort_array(F.collect_set("item_id")).alias("item_ids"),
            F.max("overlap").alias("overlap"),
        ),
        n_rows=F.count("*"),
    )
    leaks = broadcast_if_small(leaks, metrics["n_rows"])
    text_hash_matches = F.xxhash64(documents["text"]) == leaks["text_hash"]
    return leaks, documents["doc_id"].eqNullSafe(leaks["doc_id"]) & text_hash_matches


def _fit_latent_space(
    search: _BenchmarkSearch, texts: DataFrame, n_passages: float
) -> None:
    """Fit the latent space, project the benchmark passages into it, and store both on ``search``."""
    passages = PassageMatrix(search.items, search.terms, search.idf)
    settings = search.settings
    is_query = passages.numbers % 2 == 0

    def apply_gram(matrix: np.ndarray) -> np.ndarray:
        benchmark_product = (
            passages.transposed_times(passages.times(matrix) * is_query[:, None])
            / is_query.sum()
        )
        return (
            benchmark_product
            + gram_product(texts, search.terms, search.idf, matrix) / n_passages
        )

    search.axes = compute_randomised_svd_components(
        apply_gram, len(search.terms), settings.rank, seed=settings.seed
    )
    search.query_items, search.query_starts = (
        passages.owners[is_query],
        WORDS_PER_SEGMENT * passages.numbers[is_query],
    )

    # Projection shrinks a query's norm. Rescale so that each query has cosine similarity 1 with itself.
    queries = passages.times(search.axes)[is_query]
    squared_norms = np.maximum(np.square(queries).sum(axis=1), 1e-6)
    query_lengths = np.clip(
        search.items.per_text[search.query_items] - search.query_starts,
        1,
        2 * WORDS_PER_SEGMENT,
    )
    search.queries = (
        queries.T / squared_norms / np.sqrt(query_lengths / (2 * WORDS_PER_SEGMENT))
    ).astype(np.float32)


class _BenchmarkSearch:
    """Search state for one block of benchmark items, serialized to every task."""

    axes: np.ndarray
    queries: np.ndarray
    query_items: np.ndarray
    query_starts: np.ndarray

    def __init__(
        self, block: pa.Table, idf: np.ndarray, settings: SearchSettings
    ) -> None:
        self.item_ids = block["item_id"].combine_chunks()
        self.items = tokenize_words(block["text"].combine_chunks())
        self.answers = tokenize_words(block["answer"].combine_chunks())
        self.terms = pd.Index(sorted_unique(self.items.hashes))
        self.idf = idf
        self.settings = settings

    def leaks_in(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            words = tokenize_words(batch["text"])
            best_matches = {}
            for row, item, start in self._candidates(words):
                if match := self._confirm(_get_word_hashes(words, row), item, start):
                    best_matches[row, item] = max(
                        match, best_matches.get((row, item), match)
                    )
            if best_matches:
                (rows, items), (overlaps, has_answers) = map(
                    list, zip(*best_matches)
                ), map(list, zip(*best_matches.values()))
                doc_keys = {
                    name: batch[name].take(rows) for name in ("doc_id", "text_hash")
                }
                yield pa.record_batch(
                    {
                        **doc_keys,
                        "item_id": self.item_ids.take(items),
                        "overlap": overlaps,
                        "has_answer": has_answers,
                    }
                )

    def _candidates(self, words: TokenizedTexts) -> set[tuple[int, int, int]]:
        """Return candidate matches as (row index, item index, approximate start offset in the row)."""
        passages = PassageMatrix(words, self.terms, self.idf)
        candidates = set()
        embeddings = passages.times(self.axes)
        for offset in range(0, len(embeddings), 1024):
            is_similar = (
                embeddings[offset : offset + 1024] @ self.queries
                >= self.settings.min_cosine
            )
            passage_indices, query_indices = np.divmod(
                np.flatnonzero(is_similar), is_similar.shape[1]
            )
            starts = (
                WORDS_PER_SEGMENT * passages.numbers[offset + passage_indices]
                - self.query_starts[query_indices]
            )
            columns = (
                passages.owners[offset + passage_indices],
                self.query_items[query_indices],
                starts,
            )
            candidates.update(zip(*(column.tolist() for column in columns)))
        return candidates

    def _confirm(
        self, text: np.ndarray, item: int, start: int
    ) -> tuple[float, bool] | None:
        """Verify a candidate near ``start``. Returns ``(overlap, has_answer)`` if it is a leak, otherwise None."""
        question = _get_word_hashes(self.items, item)
        answer = _get_word_hashes(self.answers, item)
        margin = 2 * WORDS_PER_SEGMENT + len(question) // 2
        region = text[
            max(start - margin, 0) : max(
                start + len(question) + len(answer) + margin, 0
            )
        ]
        has_answer = len(answer) > 0 and answer.tobytes() in region.tobytes()
        if question.tobytes() in region.tobytes():
            return 1.0, has_answer

        threshold = (
            self.settings.min_overlap_with_answer
            if has_answer
            else self.settings.min_overlap
        )
        weights = lookup_idf_weights(question, self.idf).astype(float)
        weights /= weights.sum()
        region_words = set(region.tolist())
        is_present = [word in region_words for word in question.tolist()]
        if (
            len(question) < _MIN_WORDS_FOR_PARTIAL_MATCH
            or weights[is_present].sum() < threshold
        ):
            return None
        overlap = common_subsequence_weight(
            question[is_present], weights[is_present], region
        )
        return (min(overlap, 1.0), has_answer) if overlap >= threshold else None


def _get_word_hashes(words: TokenizedTexts, row: int) -> np.ndarray:
    return words.hashes[words.bounds[row] : words.bounds[row + 1]]
