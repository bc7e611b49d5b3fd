"""Gibbs sampling steps for the Pitman-Yor Chinese restaurant process, vectorized over dishes.

A seating arrangement affects the probabilities only through each dish's table count. The conditional probability
that ``c`` customers of a dish occupy ``t`` tables is proportional to ``S(c, t) * weight ** t``, where the
generalised Stirling number S sums over all such arrangements (Teh, 2006; Buntine and Hutter, 2012).
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np

from forumpulse.llm.arrays import is_run_start

# Larger customer counts are split into groups of this size, which divide the dish's weight and share no tables.
# This approximation adds at most about one table per group, and bounds the cost per dish regardless of its count.
MAX_SEATING_GROUP_SIZE = 128

# Grids from which each level's discount and strength are sampled, under a uniform prior.
DISCOUNTS = np.arange(1, 20) / 20
STRENGTHS = 10 ** (np.arange(-2, 11) / 2)


def log_stirling_numbers(discounts: np.ndarray) -> np.ndarray:
    """Compute the log generalised Stirling numbers, indexed by customer count, table count and discount."""
    tables = np.arange(1, MAX_SEATING_GROUP_SIZE + 1)[:, None]
    log_stirling = np.full(
        (MAX_SEATING_GROUP_SIZE + 1, MAX_SEATING_GROUP_SIZE + 1, len(discounts)),
        -np.inf,
    )
    log_stirling[1, 1] = 0
    for n in range(1, MAX_SEATING_GROUP_SIZE):
        existing_table_term = log_stirling[n, 1 : n + 1] + np.log(
            n - discounts * tables[:n]
        )
        log_stirling[n + 1, 1 : n + 1] = np.logaddexp(
            existing_table_term, log_stirling[n, :n]
        )
        log_stirling[n + 1, n + 1] = 0
    return log_stirling


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Resample each dish's table count. Also returns a histogram of seating groups by customer and table count."""
    log_stirling = log_stirling_numbers(np.array([discount]))[..., 0]
    tables = np.zeros(len(customers), np.int64)
    group_histogram = np.zeros_like(log_stirling)

    def sample_groups(
        dishes: np.ndarray, group_size: int, n_groups: np.ndarray | int
    ) -> None:
        candidate_counts = np.arange(1, group_size + 1)
        log_weights = np.log(
            np.maximum(weights[dishes] * group_size / customers[dishes], 1e-300)
        )
        log_probs = (
            log_stirling[group_size, candidate_counts]
            + log_weights[:, None] * candidate_counts
        )
        probs = np.exp(
            np.maximum(log_probs - log_probs.max(axis=1, keepdims=True), -100)
        )
        samples = rng.multinomial(n_groups, probs / probs.sum(axis=1, keepdims=True))
        tables[dishes] += samples @ candidate_counts
        group_histogram[group_size, candidate_counts] += samples.sum(axis=0)

    n_full_groups, remainders = np.divmod(customers, MAX_SEATING_GROUP_SIZE)
    sample_groups(
        np.flatnonzero(n_full_groups),
        MAX_SEATING_GROUP_SIZE,
        n_full_groups[n_full_groups > 0],
    )
    order = np.argsort(remainders.astype(np.uint8), kind="stable")
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(remainders[order])), len(order)]
    ):
        if group_size := remainders[order[start]]:
            sample_groups(order[start:end], group_size, 1)
    return tables, group_histogram


def dish_log_likelihoods(group_histogram: np.ndarray) -> np.ndarray:
    """Compute the dish-level contribution to the log-likelihood of each discount."""
    return (
        group_histogram[group_histogram > 0]
        @ log_stirling_numbers(DISCOUNTS)[group_histogram > 0]
    )


def restaurant_log_likelihoods(customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Compute the contribution of per-restaurant totals to the log-likelihood of each (strength, discount) pair."""

    def sum_log_rising_factorials(
        starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        (unique_lengths, counts), log_gamma = np.unique(
            lengths, return_counts=True
        ), np.vectorize(math.lgamma, "d")
        return log_gamma(starts[..., None] + unique_lengths) @ counts - len(
            lengths
        ) * log_gamma(starts)

    table_term = tables.sum() * np.log(DISCOUNTS) + sum_log_rising_factorials(
        STRENGTHS[:, None] / DISCOUNTS, tables
    )
    return table_term - sum_log_rising_factorials(STRENGTHS, customers)[:, None]


def sample_strength_and_discount(
    log_likelihoods: np.ndarray, rng: np.random.Generator
) -> tuple[float, float]:
    """Sample a (strength, discount) pair from the grid in proportion to its likelihood, using the Gumbel-max trick."""
    row, column = divmod(
        int(np.argmax(log_likelihoods + rng.gumbel(size=log_likelihoods.shape))),
        len(DISCOUNTS),
    )
    return float(STRENGTHS[row]), float(DISCOUNTS[column])
