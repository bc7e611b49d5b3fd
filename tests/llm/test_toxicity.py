"""The insults here are nonsense words, made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from forumpulse.llm import queries
from forumpulse.llm.recurrent import init_weights, forward_pass
from forumpulse.llm.toxicity import score_toxicity, train_toxicity_model
from forumpulse.llm.window_classifier import WINDOW_STRIDE, WINDOW_WORDS, Windows
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_words,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support import collect_dicts, create_df, collect_sorted_tuples

INSULTS = [f"zwox{suffix}" for suffix in ("", "y", "hop", "uch", "ful", "off")]


def generate_labelled_texts(seed: str, n_texts: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs in which every fifth text contains insults and is labelled toxic."""
    rng, texts = random.Random(seed), []
    for i in range(n_texts):
        words = generate_text((seed, i), rng.randint(30, 200)).split()
        toxic = int(i % 5 == 0)
        for _ in range(toxic * (2 + len(words) // 50)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        texts.append((" ".join(words), toxic))
    return texts


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(*generate_labelled_texts("training", 500))
    labels = create_df(
        spark,
        "doc_id long, toxic int",
        [*enumerate(labels), (None, 1), (1, None), (0, 0), (9_999, 1)],
    )
    return train_toxicity_model(
        make_documents_df(spark, enumerate(texts)), with_clashing_columns(labels)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: values.astype(float) + 0.1
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    mask = np.arange(5)[:, None] < [5, 3, 1, 4]
    grad_logits = rng.normal(size=4)
    grad_weights, grad_inputs = forward_pass(weights, inputs, mask)[1](grad_logits)
    for values, gradient in [
        *((weights[name], grad_weights[name]) for name in weights),
        (inputs, grad_inputs),
    ]:
        for index in np.ndindex(values.shape):
            losses = []
            for step in (1e-6, -2e-6, 1e-6):
                values[index] += step
                losses.append(grad_logits @ forward_pass(weights, inputs, mask)[0])
            assert gradient[index] == pytest.approx(
                (losses[0] - losses[1]) / 2e-6, abs=1e-6
            )


@pytest.mark.parametrize("n_words", [0, 1, WINDOW_WORDS, WINDOW_WORDS + 1, 1000])
def test_overlapping_windows_cover_every_word(n_words):
    words = [f"w{i}" for i in range(n_words)]
    windows = Windows(pa.array([" ".join(words)]))
    window_words = [
        windows.text_of(window).decode().split()
        for window in range(len(windows.owners))
    ]
    assert window_words == [
        words[start : start + WINDOW_WORDS]
        for start in range(0, WINDOW_STRIDE * len(window_words), WINDOW_STRIDE)
    ]
    assert {word for window in window_words for word in window} == set(words)


def test_classifies_unseen_texts(spark, model):
    texts, labels = zip(*generate_labelled_texts("unseen", 400))
    predictions = collect_sorted_tuples(
        score_toxicity(make_documents_df(spark, enumerate(texts)), model).drop("score")
    )
    assert (
        np.mean([prediction == labels[doc_id] for doc_id, prediction in predictions])
        >= 0.98
    )


@pytest.mark.parametrize(
    "block_size", [{"block_documents": 130}, {"block_bytes": 150_000}]
)
def test_block_averaged_model_classifies_unseen_texts_regardless_of_partitioning(
    spark, block_size
):
    texts, labels = zip(*generate_labelled_texts("training", 500))
    docs_df = make_documents_df(spark, [*EDGE_CASE_TEXTS, *enumerate(texts, 100)])
    labels_df = create_df(
        spark,
        "doc_id long, toxic int",
        [*((doc_id, 0) for doc_id, _ in EDGE_CASE_TEXTS), *enumerate(labels, 100)],
    )
    model, retrained_model = (
        train_toxicity_model(df, labels_df, **block_size)
        for df in (docs_df, docs_df.union(docs_df).repartition(5))
    )
    assert np.allclose(model.parameters, retrained_model.parameters)
    texts, labels = zip(*generate_labelled_texts("unseen", 400))
    assert np.mean((model.scores(pa.array(texts)) >= 0.3) == labels) >= 0.98


def test_detects_unseen_insult_variants_at_end_of_long_text(model):
    clean = generate_text("harmless", 30_000)
    assert (
        model.scores(pa.array([clean, f"{clean} ZWOXHOPS, ba zwoxfully!"])) >= 0.3
    ).tolist() == [False, True]


@pytest.mark.parametrize("n_words", [20_000, 200_000])
def test_passage_score_is_independent_of_text_length(model, n_words):
    clean = generate_text("harmless", n_words).split()
    middle = n_words // 2 // WINDOW_STRIDE * WINDOW_STRIDE
    with_insults = [*clean[: middle + 20], *INSULTS[:2], *clean[middle + 20 :]]
    texts = [
        " ".join(words)
        for words in (clean, with_insults, with_insults[middle : middle + WINDOW_WORDS])
    ]
    clean_score, toxic_score, passage_score = model.scores(pa.array(texts))
    assert clean_score < 0.3 <= toxic_score and toxic_score == pytest.approx(
        passage_score, abs=1e-4
    )


def test_longer_clean_text_yields_more_hard_negatives(model):
    texts = pa.array([generate_text("short", 50), generate_text("long", 5_000), None])
    windows = Windows(texts[1:2])
    scores = model.scores(
        pa.array(map(windows.text_of, range(len(windows.owners))), pa.string())
    )
    examples, targets = model._examples(texts, np.zeros(3, int), at_random=False)
    assert len(examples) > 20 and not targets.any()
    assert model.scores(examples[1:]) == pytest.approx(
        np.sort(scores)[::-1][: len(examples) - 1], abs=1e-5
    )


def test_edge_case_rows_are_scored_and_texts_without_words_score_zero(spark, model):
    scores = collect_dicts(
        score_toxicity(make_documents_df(spark, EDGE_CASE_TEXTS), model)
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= row["score"] < 0.3 for row in scores
    )
    assert sum(row["score"] == 0 for row in scores) == sum(
        not ascii_words(text) for _, text in EDGE_CASE_TEXTS
    )


def test_held_out_labels_do_not_leak_into_training(spark, new_folder):
    texts, labels = zip(*generate_labelled_texts("folds", 60))
    doc_rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]

    def score_with_flipped_labels(flipped_ids: set[int]) -> list[tuple]:
        label_rows = [
            {"doc_id": doc_id, "toxic": toxic ^ (doc_id in flipped_ids)}
            for doc_id, toxic in enumerate(labels)
        ]
        return collect_sorted_tuples(
            queries.document_toxicity(
                spark, write_corpus(new_folder(), documents=doc_rows, labels=label_rows)
            )
        )

    baseline = score_with_flipped_labels(set())
    held_out_ids = {doc_id for doc_id, is_held_out, _, _ in baseline if is_held_out}
    assert held_out_ids and score_with_flipped_labels(held_out_ids) == baseline
