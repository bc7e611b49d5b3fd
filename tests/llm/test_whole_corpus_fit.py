from __future__ import annotations

import random
import zlib

import pytest

import corpus_pipeline
from forumpulse.llm import decontamination
from forumpulse.llm.latent_space import gram_product
from forumpulse.llm.queries import HELD_OUT_FOLD, TOXICITY_FOLDS
from tests.llm.support import make_documents_df, generate_text, write_corpus
from tests.llm.test_toxicity import generate_labelled_texts
from tests.support import create_df, collect_sorted_tuples

BENCHMARK_ITEM = generate_text("item", 40)
N_DOCUMENTS = 150


@pytest.fixture
def corpus(spark):
    """Build a corpus of about 1.5 million words in which only the first document contains the benchmark item."""
    texts = [
        BENCHMARK_ITEM,
        *(
            " ".join([generate_text(doc_id, 100)] * 100)
            for doc_id in range(1, N_DOCUMENTS)
        ),
    ]
    return make_documents_df(spark, enumerate(texts))


@pytest.fixture
def fitted_counts(monkeypatch) -> set[int]:
    """Record the number of texts used to fit each latent space."""
    counts = set()

    def gram_product_spy(texts_df, *args):
        counts.add(texts_df.count())
        return gram_product(texts_df, *args)

    monkeypatch.setattr(decontamination, "gram_product", gram_product_spy)
    return counts


def test_latent_space_is_fitted_on_all_documents(spark, corpus, fitted_counts):
    leaks_df = decontamination.find_leaks(
        corpus, create_df(spark, "item_id long, text string", [(7, BENCHMARK_ITEM)])
    )
    assert collect_sorted_tuples(leaks_df.select("doc_id", "item_id")) == [(0, 7)]
    assert fitted_counts == {N_DOCUMENTS}


def test_decontamination_stage_is_fitted_on_all_documents(
    spark, corpus, fitted_counts, tmp_path
):
    create_df(spark, "item_id long, text string", [(7, BENCHMARK_ITEM)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    filtered_df = corpus_pipeline.remove_benchmark_leaks(spark, corpus, str(tmp_path))
    assert collect_sorted_tuples(filtered_df.select("doc_id")) == [
        (doc_id,) for doc_id in range(1, N_DOCUMENTS)
    ]
    assert fitted_counts == {N_DOCUMENTS}


def test_toxicity_stage_trains_on_all_labelled_documents(spark, new_folder):
    """The training set spans multiple tasks, and each of the 30 synthetic insults appears in only one text."""
    rng = random.Random(0)
    insults = ["".join(rng.choices("cfjpqvy", k=9)) for _ in range(30)]
    labelled = [
        *generate_labelled_texts("many", 12_000),
        *((f"{insult} " * 900, 1) for insult in insults),
    ]
    training_ids = (
        n
        for n in range(2 * len(labelled))
        if zlib.crc32(str(n).encode()) % TOXICITY_FOLDS != HELD_OUT_FOLD
    )
    rows = [
        (doc_id, text, toxic) for doc_id, (text, toxic) in zip(training_ids, labelled)
    ]
    corpus_dir = write_corpus(
        new_folder(),
        labels=[{"doc_id": doc_id, "toxic": toxic} for doc_id, _, toxic in rows],
    )
    filtered_df = corpus_pipeline.remove_toxic(
        spark, make_documents_df(spark, [row[:2] for row in rows]), corpus_dir
    )
    assert set(collect_sorted_tuples(filtered_df.select("doc_id"))) == {
        (doc_id,) for doc_id, _, toxic in rows if not toxic
    }
