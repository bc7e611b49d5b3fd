"""Scores documents with a hierarchical Pitman-Yor bigram language model (Teh, 2006).

In the Chinese restaurant process representation, each context word has a restaurant whose customers are the
words that follow it. Each table is in turn a customer of a shared parent restaurant, whose base distribution
is uniform over the vocabulary plus one unknown word. Gibbs sweeps sample the seating arrangements of all
restaurants, and word probabilities are averaged over the last few samples.

The model contains every bigram in the corpus, so it grows with the corpus and is never collected on one
machine. During scoring, each bigram shard requests statistics for its words from the vocabulary shards, and
document tokens are shuffled to the shards that hold their bigrams.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.llm import shards
from forumpulse.llm.arrays import is_run_start
from forumpulse.llm.pair_counts import (
    TokenBatch,
    ShardGroup,
    count_bigrams,
    count_words,
    hash_bigrams,
    scan_tokens,
)
from forumpulse.llm.shards import (
    Shard,
    build_record_rows,
    records,
    assign_shards,
    argsort_by_shard,
)
from forumpulse.llm.shuffles import short_lived_shuffles
from forumpulse.llm.sweeps import (
    PARENT_DISCOUNT,
    PARENT_STRENGTH,
    SweepState,
    run_sweeps,
)
from forumpulse.operators.joins import broadcast_if_small
from forumpulse.store.scratch import materialize, materialize_and_measure

_HASH_DTYPE = np.dtype("<u8")
_ROW_DTYPE = np.dtype(
    [
        ("row", "<u8"),
        ("n_tokens", "<i4"),
        ("n_known", "<i4"),
        ("base_score", "<f8"),
        ("score", "<f8"),
    ]
)
_METRIC_FIELDS = _ROW_DTYPE.names[1:]

# Prose averages about twice this many bytes per token, so only shards skewed by a very frequent bigram are split.
_BYTES_PER_TOKEN = 3


def compute_language_model_scores(
    documents: DataFrame,
    held_out: Column,
    *,
    burn_in: int = 3,
    n_samples: int = 3,
    shard_bytes: int = 12 << 20,
    waves: int = 4,
    seed: int = 0,
) -> DataFrame:
    """Train a model on the documents where ``held_out`` is false or null, then score all documents.

    Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. ``score`` is the
    text's log10 probability, and ``base_score`` is a unigram baseline with add-one smoothing. ``n_known``
    counts the in-vocabulary tokens, and ``train_tokens`` is the total number of training tokens. The model
    has already seen the bigrams of training texts, so ``perplexity`` is only unbiased for held-out documents.

    Each shard covers about ``shard_bytes`` of text. Tokens are shuffled to their shards in up to ``waves``
    passes. Each pass rescans the texts, so shuffle files hold only one wave's tokens at a time.

    Returns one row per input row. Duplicates and rows with a null id are kept and count toward training. Null
    text is treated as empty and has only the end token. With no training rows, every token maps to the
    unknown word and scores 0.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    keyed_docs = documents.select(
        "doc_id",
        held_out.eqNullSafe(True),
        F.xxhash64("doc_id", text).bitwiseOR(1),
        text,
    )
    keyed_docs = keyed_docs.toDF("doc_id", "held_out", "row", "text")
    with short_lived_shuffles(spark):
        doc_index, metrics = materialize_and_measure(
            keyed_docs.withColumn("n_bytes", F.octet_length("text") + 1).drop("text"),
            n_bytes=F.sum("n_bytes"),
        )
        parallelism = spark.sparkContext.defaultParallelism
        n_shards = max(math.ceil((metrics["n_bytes"] or 0) / shard_bytes), parallelism)
        waves = min(waves, n_shards // parallelism)

        # Bigram counting can process two waves at a time because nothing else is on disk yet.
        texts = keyed_docs.select("held_out", "text")
        bigram_outputs = [
            count_bigrams(texts, ShardGroup(n_shards, waves, first_wave, width=2))
            for first_wave in range(0, waves, 2)
        ]
        vocabulary = count_words(
            _union_all([get_output("pairs") for get_output in bigram_outputs]), n_shards
        )
        words, (n_tokens, n_words) = vocabulary("words"), shards.total(
            vocabulary("sizes"), 2
        )

        repeated_bigrams = _union_all(
            [get_output("repeats") for get_output in bigram_outputs]
        )
        n_sweeps = burn_in + n_samples
        sweeps = run_sweeps(
            repeated_bigrams,
            words,
            n_words=n_words,
            n_shards=n_shards,
            n_sweeps=n_sweeps,
            seed=seed,
        )
        samples, seatings = zip(*sweeps[burn_in:])
        scorer = _Scorer(samples, n_tokens, n_words, n_shards)
        partial_sums = []
        for wave_index in range(waves):
            get_output, in_wave = (
                bigram_outputs[wave_index // 2],
                F.col("shard") % waves == wave_index,
            )
            requests = shards.map_array_rows(
                scorer.ask, get_output("pairs").where(in_wave)
            )
            responses = shards.map_shards(
                scorer.answer,
                requests,
                words,
                *(seating("totals") for seating in seatings),
            )
            model = (
                _union_all(
                    [get_output("pairs"), *(seating("seating") for seating in seatings)]
                )
                .where(in_wave)
                .union(responses)
            )
            n_parts = (
                F.ceil(_BYTES_PER_TOKEN * F.col("sums")[0] / shard_bytes)
                .cast("int")
                .alias("n_parts")
            )
            part_counts = broadcast_if_small(
                get_output("uses").where(in_wave).select("shard", n_parts), n_shards
            )
            partial_sums.append(
                materialize(
                    _score_wave(
                        keyed_docs,
                        ShardGroup(n_shards, waves, wave_index),
                        model,
                        part_counts,
                        scorer,
                    )
                )
            )
        return _aggregate_per_document(
            doc_index, _union_all(partial_sums), int(n_tokens)
        )


class _Scorer:
    """Computes probabilities from the retained Gibbs samples. Runs on executors."""

    def __init__(
        self,
        samples: Sequence[SweepState],
        n_tokens: float,
        n_words: float,
        n_shards: int,
    ) -> None:
        self._samples = samples
        self._n_tokens = n_tokens
        self._n_words = n_words
        self._n_shards = n_shards
        per_sample = ("<f4", (len(samples),))
        self._answer = np.dtype(
            [("customers", "<i8"), ("tables", *per_sample), ("in_parent", *per_sample)]
        )

    def ask(self, shard_id: int, bigrams: dict[str, np.ndarray]) -> pa.RecordBatch:
        return build_record_rows(
            "questions",
            bigrams["words"],
            assign_shards(bigrams["words"], self._n_shards),
            shard_id,
        )

    def answer(self, shard: Shard) -> Iterator[pa.RecordBatch]:
        """Yield the restaurant's table count and the parent probability for each requested word and sample."""
        (vocabulary,) = shard.arrays("words")
        word_stats = np.zeros(len(vocabulary["words"]), self._answer)
        word_stats["customers"] = vocabulary["customers"]
        for i, (sample, totals) in enumerate(
            zip(self._samples, shard.arrays("totals"), strict=True)
        ):
            base_mass = (PARENT_STRENGTH + PARENT_DISCOUNT * sample.parent_tables) / (
                self._n_words + 1
            )
            discounted_counts = (
                totals["as_dish"] - PARENT_DISCOUNT * totals["in_parent"]
            )
            word_stats["in_parent"][:, i] = (discounted_counts + base_mass) / (
                PARENT_STRENGTH + sample.parent_customers
            )
            word_stats["tables"][:, i] = totals["as_context"]
        responses = word_stats.take(
            np.searchsorted(
                vocabulary["words"], shard.records("questions", _HASH_DTYPE)
            )
        )
        yield build_record_rows(
            "answers", responses, shard.origins("questions", _HASH_DTYPE), shard.number
        )

    def score(self, shard: Shard) -> Iterator[pa.RecordBatch]:
        """Score the tokens in a shard and yield partial metric sums per document row."""
        (bigrams,), word_stats = shard.arrays("pairs"), shard.records(
            "answers", self._answer
        )
        context = bigrams["context"]
        word = bigrams["word"]
        customers = bigrams["customers"]
        tables = np.minimum(customers, 1)
        prob_sums = 0.0
        context_counts = word_stats["customers"][context]
        for i, (sample, seating) in enumerate(
            zip(self._samples, shard.arrays("seating"), strict=True)
        ):
            tables[customers > 1] = seating["tables"]
            backoff_weights = sample.strength + sample.discount * word_stats["tables"][
                :, i
            ].astype(float)
            backoff_mass = (
                backoff_weights[context] * word_stats["in_parent"][:, i][word]
            )
            prob_sums += (customers - sample.discount * tables + backoff_mass) / (
                sample.strength + context_counts
            )

        keys = shard.records("tokens", _HASH_DTYPE)
        is_row_key = keys & 1 == 1
        bigram_indices = pd.Index(
            hash_bigrams(bigrams["words"][context], bigrams["words"][word])
        ).get_indexer(keys[~is_row_key])
        row_indices = np.cumsum(is_row_key)[~is_row_key] - 1
        counts = word_stats["customers"][word[bigram_indices]]
        base_scores = np.log10((counts + 1) / (self._n_tokens + self._n_words + 1))
        scores = np.log10(prob_sums / len(self._samples))[bigram_indices]
        row_keys = keys[is_row_key]
        sums = (
            np.bincount(row_indices, values)
            for values in (None, counts > 0, base_scores, scores)
        )
        yield build_record_rows(
            "figures",
            records(_ROW_DTYPE, row_keys, *sums),
            assign_shards(row_keys, self._n_shards),
            shard.number,
        )


def _build_token_rows(
    parted_shards: list[int], batch: pa.RecordBatch, tokens: TokenBatch
) -> pa.RecordBatch:
    """Encode each shard's tokens as a row key (odd) followed by that row's bigram keys (even).

    For split shards, the origin is derived from the row key, so a retried task sends each row to the same part.
    """
    order = argsort_by_shard(tokens.shards)
    row_keys = batch["row"].to_numpy().view(_HASH_DTYPE)[tokens.owners[order]]
    shard_ids = tokens.shards[order]
    origins = (row_keys >> 33) * np.isin(shard_ids, parted_shards)
    starts = np.flatnonzero(is_run_start(row_keys) | is_run_start(shard_ids))
    keys = np.insert(
        hash_bigrams(tokens.contexts, tokens.words)[order], starts, row_keys[starts]
    )
    return build_record_rows(
        "tokens",
        keys,
        *(np.insert(values, starts, values[starts]) for values in (shard_ids, origins)),
    )


def _score_wave(
    documents: DataFrame,
    wave: ShardGroup,
    model: DataFrame,
    part_counts: DataFrame,
    scorer: _Scorer,
) -> DataFrame:
    """Sum a wave's token metrics per row, salting each shard into ``n_parts`` and replicating its model to each."""
    parted_shards = [
        shard for shard, _ in part_counts.where(F.col("n_parts") > 1).collect()
    ]
    tokens = scan_tokens(
        documents.select("row", "text"), partial(_build_token_rows, parted_shards), wave
    )
    salted_tokens = tokens.join(part_counts, "shard").withColumn(
        "part", F.col("origin") % F.col("n_parts")
    )
    replicated_model = model.join(part_counts, "shard").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1))
    )

    def sum_metrics(table: pa.Table) -> pa.Table:
        metrics = Shard(table).records("figures", _ROW_DTYPE)
        row_indices, row_keys = pd.factorize(metrics["row"].view(np.int64))
        return pa.table(
            {
                "row": row_keys,
                **{
                    name: np.bincount(row_indices, metrics[name])
                    for name in _METRIC_FIELDS
                },
            }
        )

    return (
        shards.map_shards(
            scorer.score, salted_tokens, replicated_model, parted_by=["part"]
        )
        .groupBy("shard")
        .applyInArrow(
            sum_metrics,
            "row long, " + ", ".join(f"{name} double" for name in _METRIC_FIELDS),
        )
    )


def _aggregate_per_document(
    doc_index: DataFrame, partial_sums: DataFrame, train_tokens: int
) -> DataFrame:
    """Aggregate metrics per document. Duplicate rows share a key, so their sums are divided by the row count."""
    totals = (
        partial_sums.unionByName(
            doc_index.select("row", F.lit(1).alias("n_rows")), allowMissingColumns=True
        )
        .groupBy("row")
        .agg(*((F.sum(name) / F.sum("n_rows")).alias(name) for name in _METRIC_FIELDS))
    )
    return doc_index.join(materialize(totals), "row").select(
        "doc_id",
        "held_out",
        F.col("n_tokens").cast("long"),
        F.col("n_known").cast("long"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def _union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, dfs)
