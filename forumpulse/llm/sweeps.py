"""Gibbs sampling over the sharded restaurants of the Pitman-Yor language model, one Spark job per sweep.

Two auxiliary variables per word make the seating arrangements of all bigrams conditionally independent: the
word's ``mass`` in the parent restaurant, and the new-table weight (``openness``) of its own restaurant. A sweep
therefore samples bigram table counts per shard, aggregates them by word, samples the parent's table counts, and
sends both variables back to the bigram shards. The parent's unallocated mass is distributed uniformly over the
vocabulary instead of being sampled.

Sampling is seeded by sweep and shard, so task retries are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumpulse.llm import seating, shards
from forumpulse.llm.shards import (
    Shard,
    KindReader,
    build_array_row,
    build_record_rows,
    records,
    assign_shards,
    build_sums_row,
)

PARENT_DISCOUNT, PARENT_STRENGTH = 0.5, 1.0

_TABLE_COUNTS_DTYPE = np.dtype(
    [("word", "<u8"), ("as_context", "<i8"), ("as_dish", "<i8")]
)
_DRAWS_DTYPE = np.dtype([("openness", "<f4"), ("mass", "<f4")])


class SweepState(NamedTuple):
    """Sampler state shared by all shards. ``strength`` and ``discount`` apply to the context restaurants."""

    number: int
    strength: float
    discount: float
    parent_customers: float = 0.0
    parent_tables: float = 0.0
    parent_weight: float = 1.0
    spare_mass: float = 0.0
    total_mass: float = 1.0


def run_sweeps(
    repeated_bigrams_df: DataFrame,
    words_df: DataFrame,
    *,
    n_words: float,
    n_shards: int,
    n_sweeps: int,
    seed: int,
) -> list[tuple[SweepState, KindReader]]:
    """Run the Gibbs sweeps and return the shared state and output reader of each.

    Only repeated bigrams are resampled, since a bigram with one customer always has one table.
    Rows of kind ``seating`` hold their table counts in ``tables``. Rows of kind ``totals`` hold the
    per-word table counts ``as_context``, ``as_dish`` and ``in_parent``.
    """
    rng = np.random.default_rng(seed)
    grid_size = len(seating.STRENGTHS) * len(seating.DISCOUNTS)
    state = SweepState(0, strength=1.0, discount=0.75)
    draw_dfs = []
    sweeps = []
    for sweep_number in range(1, n_sweeps + 1):
        bigram_tables_df = shards.map_shards(
            partial(_sample_bigram_tables, state, n_shards, seed),
            repeated_bigrams_df,
            *draw_dfs,
        )
        sweep_df = shards.map_shards(
            partial(_sample_parent_tables, state, seed), bigram_tables_df, words_df
        )
        read_kind = shards.materialize_by_kind(
            sweep_df
            if sweep_number < n_sweeps
            else sweep_df.filter(F.col("kind") != "draws")
        )

        n_customers, n_tables, mass, *log_likelihoods = shards.total(
            read_kind("sums"), 3 + grid_size
        )
        unallocated_mass = rng.gamma(PARENT_STRENGTH + PARENT_DISCOUNT * n_tables)
        state = SweepState(
            sweep_number,
            *seating.sample_strength_and_discount(np.array(log_likelihoods), rng),
            parent_customers=n_customers,
            parent_tables=n_tables,
            parent_weight=_sample_new_table_weight(
                n_tables, PARENT_STRENGTH, PARENT_DISCOUNT, rng
            )
            / (n_words + 1),
            spare_mass=unallocated_mass / (n_words + 1),
            total_mass=mass + unallocated_mass,
        )
        draw_dfs = [read_kind("draws")]
        sweeps.append((state, read_kind))
    return sweeps


def _sample_bigram_tables(
    last: SweepState, n_shards: int, seed: int, shard: Shard
) -> Iterator[pa.RecordBatch]:
    """Sample table counts for a shard's repeated bigrams. The first sweep initializes weights from bigram counts."""
    (bigrams,), rng = shard.arrays("repeats"), np.random.default_rng(
        [seed, last.number, shard.number, 1]
    )
    words = bigrams["words"]
    weights = bigrams["customers"] / 2
    if last.number:
        draws = shard.records("draws", _DRAWS_DTYPE)
        parent_probs = (draws["mass"].astype(float) + last.spare_mass) / last.total_mass
        weights = draws["openness"][bigrams["context"]] * parent_probs[bigrams["word"]]
    table_counts, seating_stats = seating.sample_table_counts(
        bigrams["customers"], weights, last.discount, rng
    )
    totals = [
        np.bincount(bigrams[role], table_counts, len(words))
        for role in ("context", "word")
    ]
    yield build_record_rows(
        "tables",
        records(_TABLE_COUNTS_DTYPE, words, *totals),
        assign_shards(words, n_shards),
        shard.number,
    )
    yield build_array_row(
        "seating",
        shard.number,
        tables=table_counts,
        likelihoods=seating.dish_log_likelihoods(seating_stats),
    )


def _sample_parent_tables(
    last: SweepState, seed: int, shard: Shard
) -> Iterator[pa.RecordBatch]:
    """Aggregate a shard's table counts by word, then sample parent tables and the next auxiliary variables.

    Bigram ``seating`` rows with the same shard id are passed through, so one job writes both outputs.
    """
    sums = np.zeros(3)
    log_likelihoods = np.zeros((len(seating.STRENGTHS), len(seating.DISCOUNTS)))
    for bigram_seating in shard.arrays("seating"):
        log_likelihoods += bigram_seating["likelihoods"]
        yield build_array_row(
            "seating", shard.number, last.number, tables=bigram_seating["tables"]
        )
    for word_stats in shard.arrays("words"):
        partial_counts, rng = shard.records(
            "tables", _TABLE_COUNTS_DTYPE
        ), np.random.default_rng([seed, last.number, shard.number, 2])
        word_indices = np.searchsorted(word_stats["words"], partial_counts["word"])
        totals = {
            role: word_stats[role]
            + np.bincount(
                word_indices, partial_counts[role], len(word_stats[role])
            ).astype(np.int64)
            for role in ("as_context", "as_dish")
        }
        context_tables, dish_tables = totals.values()
        parent_tables, _ = seating.sample_table_counts(
            dish_tables,
            np.full(len(dish_tables), last.parent_weight),
            PARENT_DISCOUNT,
            rng,
        )
        mass = rng.gamma(dish_tables - PARENT_DISCOUNT * parent_tables)
        draws = records(
            _DRAWS_DTYPE,
            _sample_new_table_weight(context_tables, last.strength, last.discount, rng),
            mass,
        )
        sums += dish_tables.sum(), parent_tables.sum(), mass.sum()
        log_likelihoods += seating.restaurant_log_likelihoods(
            word_stats["customers"], context_tables
        )
        yield build_record_rows(
            "draws",
            draws[word_indices],
            shard.origins("tables", _TABLE_COUNTS_DTYPE),
            shard.number,
        )
        yield build_array_row(
            "totals", shard.number, last.number, **totals, in_parent=parent_tables
        )
    yield build_sums_row("sums", shard.number, [*sums, *log_likelihoods.ravel()])


def _sample_new_table_weight(
    n_tables: np.ndarray | float,
    strength: float,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample a gamma weight whose moments are products of the new-table factors ``strength + discount * n_tables``."""
    return discount * rng.gamma(strength / discount + n_tables)
