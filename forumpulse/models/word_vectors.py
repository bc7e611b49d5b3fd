"""Finds words that occur in similar contexts, as candidates for the lexicon and the stop word list.

Each word is represented by its co-occurrences, weighted by positive pointwise mutual information (PPMI) and
reduced with a truncated SVD (Levy, Goldberg and Dagan, TACL 2015). Before the SVD, signed feature hashing maps
contexts to a fixed number of features, approximately preserving angles (Weinberger et al., 2009). Only counts
are taken from the texts, so the result does not depend on how they are partitioned.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from forumpulse import schemas
from forumpulse.operators.blocks import TextBlocks
from forumpulse.operators.matrices import project_rows
from forumpulse.operators.neighbours import nearest_neighbours
from forumpulse.operators.words import StopWords, with_word_lists
from forumpulse.store.scratch import materialize, materialize_and_measure

# Smoothing exponent for the context distribution, which reduces PMI's bias towards rare contexts.
_CONTEXT_SMOOTHING = 0.75

# Contexts that co-occur no more often than chance get a small weight, in case a word has no other contexts.
_MIN_PMI = 1e-3

# Each task aggregates about as many co-occurrences as this many shards of a frequent word contain.
_PARTS_PER_TASK = 4

_COOCCURRENCE_SCHEMA = schemas.struct(
    word=schemas.STRING,
    n_meetings=schemas.BIGINT,
    part=schemas.INT,
    context=ArrayType(schemas.BIGINT),
    context_count=ArrayType(schemas.BIGINT),
    count=ArrayType(schemas.INT),
)


def find_similar_words(
    cleaned_df: DataFrame, stop_words: StopWords, *, k: int = 5, min_count: int = 5
) -> DataFrame:
    """Return the ``k`` most similar words for each word in ``clean_text`` with at least ``min_count`` occurrences."""
    vectors = build_word_vectors(cleaned_df, stop_words, min_count=min_count)
    return nearest_neighbours(vectors, k).select(
        "word", "place", "neighbour", "similarity"
    )


def build_word_vectors(
    cleaned_df: DataFrame,
    stop_words: StopWords,
    *,
    min_count: int = 5,
    window: int = 3,
    width: int = 1_024,
    dimensions: int = 64,
    block_words: int = 1_000_000,
) -> DataFrame:
    """Build a unit ``vector`` for each ``word`` that occurs at least ``min_count`` times and has a context.

    A word's contexts are all words, however rare, within ``window`` positions of it. Co-occurrences are counted
    in blocks of about ``block_words`` tokens, so a larger corpus uses more tasks rather than larger ones.
    """
    tokenized = with_word_lists(cleaned_df.select("clean_text"), stop_words)
    texts = materialize(
        tokenized.select("words", F.monotonically_increasing_id().alias("text_no"))
    )
    position = F.col("position")
    tokens = texts.select("words", F.posexplode("words").alias("position", "word"))
    n_contexts = F.least(position, F.lit(window)) + F.least(
        F.size("words") - 1 - position, F.lit(window)
    )
    vocabulary, totals = materialize_and_measure(
        tokens.groupBy("word").agg(
            F.count("*").alias("count"), F.sum(n_contexts).alias("n_meetings")
        ),
        n_uses=F.sum("count"),
        n_meetings=F.sum("n_meetings"),
        mass=F.sum(F.pow("count", _CONTEXT_SMOOTHING)),
    )
    blocks = TextBlocks(
        texts, by=["text_no"], n_uses=totals["n_uses"] or 0, block_words=block_words
    )
    n_parts = F.floor(F.col("n_meetings") / block_words) + 1
    hashed_vocabulary = vocabulary.withColumns(
        {"hash": F.xxhash64("word"), "n_parts": n_parts}
    )

    n_partitions = (totals["n_meetings"] or 0) // (_PARTS_PER_TASK * block_words) + 1
    pair_counts = (
        _count_block_cooccurrences(blocks, hashed_vocabulary, min_count, window, width)
        .repartition(n_partitions, "word", "part")
        .select(
            "word",
            "part",
            "n_meetings",
            F.inline(F.arrays_zip("context", "context_count", "count")),
        )
        .groupBy("word", "part", "n_meetings", "context", "context_count")
        .agg(F.sum("count").alias("count"))
        .withColumn(
            "share", F.pow("context_count", _CONTEXT_SMOOTHING) / F.lit(totals["mass"])
        )
    )
    return project_rows(
        materialize(_build_hashed_pmi_vectors(pair_counts, width, n_partitions)),
        width=width,
        dimensions=dimensions,
    )


def _count_block_cooccurrences(
    blocks: TextBlocks, vocabulary: DataFrame, min_count: int, window: int, width: int
) -> DataFrame:
    """Return arrays of ``context`` hashes, their corpus counts and co-occurrence counts per block and word.

    A frequent word's arrays are split into ``n_parts`` shards. Contexts that hash to one feature share a ``part``.
    """

    def count_pairs(
        _: pa.Table, words: pa.Table, text_indices: np.ndarray, word_indices: np.ndarray
    ) -> pa.Table:
        counts, hashes, n_parts = (
            words[name].to_numpy() for name in ("count", "hash", "n_parts")
        )
        encoded_pairs = [word_indices[:0]]
        for offset in range(1, window + 1):
            same_text = text_indices[:-offset] == text_indices[offset:]
            left = word_indices[:-offset][same_text]
            right = word_indices[offset:][same_text]
            encoded_pairs += [left * len(words) + right, right * len(words) + left]
        pairs, pair_counts = np.unique(
            np.concatenate(encoded_pairs), return_counts=True
        )
        targets, contexts = np.divmod(pairs, len(words))

        shard_keys = targets * width + hashes[contexts] % width % n_parts[targets]
        eligible = np.flatnonzero(counts[targets] >= min_count)
        order = eligible[np.argsort(shard_keys[eligible], kind="stable")]
        shard_keys, starts = np.unique(shard_keys[order], return_index=True)
        result = (
            words.select(["word", "n_meetings"])
            .take(shard_keys // width)
            .append_column("part", pa.array(shard_keys % width))
        )
        for name, values in (
            ("context", hashes[contexts]),
            ("context_count", counts[contexts]),
            ("count", pair_counts),
        ):
            result = result.append_column(
                name,
                pa.ListArray.from_arrays(np.append(starts, len(order)), values[order]),
            )
        return result

    return blocks.apply(vocabulary, count_pairs, _COOCCURRENCE_SCHEMA)


def _build_hashed_pmi_vectors(
    pair_counts: DataFrame, width: int, n_partitions: int
) -> DataFrame:
    """Build a sparse vector of hashed context features for each word, as ``indices`` and ``values``.

    Each context contributes its PMI, discounted for low co-occurrence counts. Aggregating by feature index
    first limits even the most frequent word to ``width`` rows.
    """
    count = F.col("count")
    pmi = F.greatest(
        F.log(count / F.col("n_meetings") / F.col("share")), F.lit(_MIN_PMI)
    )
    sign = F.when(F.col("context") < 0, -1).otherwise(1)
    return (
        pair_counts.groupBy("word", "part", F.pmod("context", width).alias("index"))
        .agg(F.sum(sign * pmi * count / (count + 1)).alias("value"))
        .repartition(n_partitions, "word")
        .groupBy("word")
        .agg(F.collect_list(F.struct("index", "value")).alias("met"))
        .select(
            "word",
            F.col("met.index").alias("indices"),
            F.col("met.value").alias("values"),
        )
    )
