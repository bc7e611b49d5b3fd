from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumpulse.llm import seating
from forumpulse.llm.language_model import compute_language_model_scores
from tests.llm.support import make_documents_df, generate_text
from tests.support import assert_same_rows, collect_dicts

pytestmark = pytest.mark.side_by_side


def run_reference_gibbs_sampler(
    bigrams: list[tuple], vocab_size: int, rng: random.Random, n_sweeps: int
) -> dict[tuple, float]:
    """Return mean predictive probabilities from a Pitman-Yor Gibbs sampler that reseats one customer at a time."""
    parent, strength, discount = "the parent", 1.0, 0.75
    tables = {
        context: {word: [] for _, word in bigrams}
        for context in [parent, *(context for context, _ in bigrams)]
    }

    def compute_weights(context: str, word: str) -> tuple[list[float], float]:
        context_strength, context_discount = (
            (1.0, 0.5) if context == parent else (strength, discount)
        )
        sizes = [
            size for word_tables in tables[context].values() for size in word_tables
        ]
        backoff_prob = (
            1 / (vocab_size + 1)
            if context == parent
            else compute_probability(parent, word)
        )
        new_table_weight = (
            context_strength + context_discount * len(sizes)
        ) * backoff_prob
        return [
            *(size - context_discount for size in tables[context][word]),
            new_table_weight,
        ], context_strength + sum(sizes)

    def compute_probability(context: str, word: str) -> float:
        weights, normalizer = compute_weights(context, word)
        return sum(weights) / normalizer

    def update_seating(context: str, word: str, delta: int) -> None:
        sizes = tables[context][word]
        weights = compute_weights(context, word)[0] if delta > 0 else sizes
        (table_index,) = rng.choices(range(len(weights)), weights)
        updated_sizes = [
            size + delta * (i == table_index) for i, size in enumerate([*sizes, 0])
        ]
        tables[context][word] = [size for size in updated_sizes if size]
        if context != parent and len(tables[context][word]) != len(sizes):
            update_seating(parent, word, delta)

    for bigram in bigrams:
        update_seating(*bigram, 1)
    mean_probs = dict.fromkeys(
        [(context, word) for context in tables for word in tables[context]], 0.0
    )
    for sweep in range(n_sweeps):
        for bigram in bigrams:
            update_seating(*bigram, -1)
            update_seating(*bigram, 1)
        restaurants = [
            list(tables_by_word.values())
            for context, tables_by_word in tables.items()
            if context != parent
        ]
        totals = (
            np.array([sum(map(agg, restaurant)) for restaurant in restaurants])
            for agg in (sum, len)
        )
        occupancies = np.array(
            [
                n_seated
                for restaurant in restaurants
                for sizes in restaurant
                for size in sizes
                for n_seated in range(1, size)
            ]
        )
        log_likelihoods = seating.restaurant_log_likelihoods(*totals) + np.log(
            occupancies[:, None] - seating.DISCOUNTS
        ).sum(axis=0)
        strength, discount = seating.sample_strength_and_discount(
            log_likelihoods, np.random.default_rng(sweep)
        )
        mean_probs = {
            bigram: mean + compute_probability(*bigram) / n_sweeps
            for bigram, mean in mean_probs.items()
        }
    return mean_probs


def generate_markov_text(seed: int, n_words: int, vocab_size: int) -> str:
    """Generate text from a Markov chain that usually advances to the next word of a cyclic vocabulary."""
    rng = random.Random(seed)
    positions = np.cumsum(rng.choices([1, 2, 5], [8, 2, 1], k=n_words))
    return " ".join(f"w{position % vocab_size}" for position in positions)


def test_sampled_table_counts_follow_chinese_restaurant_process():
    """In sequential seating, a new table has weight 0.8 and an existing one has its size minus the discount."""
    exact_weights = np.array([0.0, 0.8, 0, 0, 0, 0, 0])
    for n_seated in range(1, 6):
        exact_weights = exact_weights * (n_seated - 0.6 * np.arange(7)) + 0.8 * np.roll(
            exact_weights, 1
        )
    table_counts, histogram = seating.sample_table_counts(
        np.full(100_000, 6), np.full(100_000, 0.8), 0.6, np.random.default_rng(0)
    )
    assert np.bincount(table_counts) / len(table_counts) == pytest.approx(
        exact_weights / exact_weights.sum(), abs=0.005
    )
    assert histogram[6, :7].tolist() == np.bincount(table_counts).tolist()


def test_table_count_sampling_handles_any_customer_count():
    customer_counts = np.array([0, 1, 128, 129, 10**12])
    table_counts, _ = seating.sample_table_counts(
        customer_counts, customer_counts / 3, 0.5, np.random.default_rng(0)
    )
    assert (
        table_counts[:2].tolist() == [0, 1]
        and np.all(table_counts[2:] > 1)
        and np.all(table_counts <= customer_counts)
    )


def test_text_probabilities_sum_to_one(spark):
    """Training texts are so short that texts over twelve words, known or unknown, have negligible probability."""
    train_texts = ["", "a", "a", "", "a a"] * 100
    eval_texts = [
        " ".join(words)
        for size in range(13)
        for words in product(["a", "unknown"], repeat=size)
    ]
    df = make_documents_df(spark, enumerate([*train_texts, *eval_texts]))
    scored_df = compute_language_model_scores(
        df, F.col("doc_id") >= len(train_texts), burn_in=1, n_samples=2
    )
    assert scored_df.filter("held_out").select(F.sum(F.pow(10.0, "score"))).first()[
        0
    ] == pytest.approx(1, abs=1e-5)


def test_scores_match_reference_gibbs_sampler(spark):
    texts = [generate_markov_text(seed, 20, 12) for seed in range(18)]
    bigrams = [list(zip(["", *text.split()], [*text.split(), ""])) for text in texts]
    probs = run_reference_gibbs_sampler(
        [bigram for doc_bigrams in bigrams[:12] for bigram in doc_bigrams],
        13,
        random.Random(0),
        n_sweeps=150,
    )
    scored_df = compute_language_model_scores(
        make_documents_df(spark, enumerate(texts)),
        F.col("doc_id") >= 12,
        burn_in=6,
        n_samples=6,
    )
    for row in collect_dicts(scored_df):
        assert row["score"] == pytest.approx(
            np.log10([probs[bigram] for bigram in bigrams[row["doc_id"]]]).sum(),
            rel=0.06,
        )


def test_held_out_text_scores_better_than_unigram_baseline_and_shuffled_text(spark):
    texts = [generate_markov_text(seed, 200, 300) for seed in range(60)]
    shuffled = " ".join(random.Random(0).sample(texts[0].split(), 200))
    scored_df = compute_language_model_scores(
        make_documents_df(spark, [(-1, shuffled), *enumerate(texts)]),
        F.col("doc_id") < 5,
    )
    rows = {row["doc_id"]: row for row in collect_dicts(scored_df.filter("held_out"))}
    assert all(
        rows[doc_id]["score"] > rows[doc_id]["base_score"] / 4 for doc_id in range(5)
    )
    assert rows[-1]["perplexity"] > 100 * rows[0]["perplexity"]


def test_scores_are_independent_of_wave_count_and_shard_splitting(spark):
    """One bigram accounts for a third of the tokens, so its skewed shard is split for scoring."""
    documents_df = make_documents_df(
        spark, ((seed, generate_text(seed, 100) + " ho" * 50) for seed in range(100))
    )
    single_wave_df, multi_wave_df = (
        compute_language_model_scores(
            df,
            F.col("doc_id") < 10,
            burn_in=1,
            n_samples=1,
            shard_bytes=2_500,
            waves=waves,
        )
        for df, waves in ((documents_df.coalesce(1), 1), (documents_df, 3))
    )
    assert_same_rows(multi_wave_df, single_wave_df)


def test_all_tokens_are_out_of_vocabulary_without_training_rows(spark):
    scored_df = compute_language_model_scores(
        make_documents_df(spark, [(1, "a b")]), F.lit(True), burn_in=0, n_samples=1
    )
    assert [tuple(row.values()) for row in collect_dicts(scored_df)] == [
        (1, True, 3, 0, 0, 0.0, 0.0, 1.0)
    ]
