from __future__ import annotations

import random
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forumpulse.llm import queries
from forumpulse.llm.arrays import sorted_unique
from forumpulse.llm.decontamination import (
    SearchSettings,
    common_subsequence_weight,
    find_leaks,
    build_leak_report,
)
from forumpulse.llm.latent_space import (
    PassageMatrix,
    gram_product,
    compute_idf,
    compute_randomised_svd_components,
)
from forumpulse.llm.words import tokenize_words
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    replace_random_words,
    with_clashing_columns,
)
from tests.support import create_df, collect_sorted_tuples

pytestmark = pytest.mark.side_by_side

ITEM_SCHEMA = "item_id long, text string, answer string"


def embed_in_prose(passage: str, seed: int) -> str:
    return f"{generate_text(('before', seed), seed % 90)} {passage} {generate_text(('after', seed), 60)}"


def test_subsequence_weight_matches_recursive_reference():
    rng = np.random.default_rng(0)
    for _ in range(50):
        item, region, weights = (
            rng.integers(4, size=8),
            rng.integers(4, size=12),
            rng.random(8),
        )

        @cache
        def lcs_weight(i: int, j: int) -> float:
            if i == len(item) or j == len(region):
                return 0
            return max(
                lcs_weight(i + 1, j),
                lcs_weight(i, j + 1),
                (item[i] == region[j]) * (weights[i] + lcs_weight(i + 1, j + 1)),
            )

        assert common_subsequence_weight(item, weights, region) == pytest.approx(
            lcs_weight(0, 0)
        )


def test_distributed_svd_captures_nearly_as_much_energy_as_exact_svd(spark):
    texts = [
        replace_random_words(generate_text(seed % 5, 30), 6, seed)
        for seed in range(150)
    ]
    df = make_documents_df(spark, enumerate(texts))
    words = tokenize_words(pa.array(texts))
    terms, (idf, _) = pd.Index(sorted_unique(words.hashes)), compute_idf(df)
    components = compute_randomised_svd_components(
        lambda matrix: gram_product(df, terms, idf, matrix), len(terms), rank=5
    )
    dense = PassageMatrix(words, terms, idf).times(np.eye(len(terms)))
    assert (
        np.square(dense @ components).sum()
        >= 0.97 * np.square(np.linalg.svd(dense).S[:5]).sum()
    )


def test_retrieval_has_high_recall_against_exhaustive_search(spark):
    """Items outnumber dimensions. Without a cosine threshold, every passage is a candidate for every item."""
    rng = random.Random(0)
    items = [generate_text(("item", i), rng.randint(12, 70)) for i in range(250)]
    texts = [
        embed_in_prose(replace_random_words(item, len(item.split()) // 4, seed), seed)
        for seed, item in enumerate(items[:100])
    ]
    corpus = make_documents_df(
        spark,
        enumerate([*texts, *(generate_text(("clean", i), 300) for i in range(20))]),
    )
    benchmark = create_df(spark, "item_id long, text string", enumerate(items))

    retrieved, exhaustive = (
        set(
            collect_sorted_tuples(
                find_leaks(corpus, benchmark, settings).select("doc_id", "item_id")
            )
        )
        for settings in (SearchSettings(), SearchSettings(min_cosine=-np.inf))
    )
    assert retrieved <= exhaustive <= {(i, i) for i in range(100)}
    assert len(exhaustive) >= 95 and len(retrieved) >= 0.97 * len(exhaustive)


def test_retrieval_has_high_recall_with_latent_space_fitted_on_small_sample(spark):
    rng = random.Random(1)
    items = [generate_text(("sampled", i), rng.randint(12, 70)) for i in range(250)]
    texts = [
        embed_in_prose(replace_random_words(item, len(item.split()) // 4, seed), seed)
        for seed, item in enumerate(items[:100])
    ]
    corpus = make_documents_df(spark, enumerate(texts))
    benchmark = create_df(spark, "item_id long, text string", enumerate(items))

    retrieved, exhaustive = (
        set(
            collect_sorted_tuples(
                find_leaks(corpus, benchmark, settings).select("doc_id", "item_id")
            )
        )
        for settings in (
            SearchSettings(sample_words=700),
            SearchSettings(min_cosine=-np.inf),
        )
    )
    assert (
        retrieved <= exhaustive
        and len(exhaustive) >= 95
        and len(retrieved) >= 0.97 * len(exhaustive)
    )


def test_answer_confirms_partial_match_and_short_items_require_full_match(spark):
    question = " ".join(f"term{i}" for i in range(30))
    partial_match = " ".join(
        word if i < 15 else "other" for i, word in enumerate(question.split())
    )
    items = [
        (1, question, "Forty-two apples"),
        (2, "What is zyx?", None),
        (3, None, "x"),
        (None, " ", None),
    ] * 2
    passages = [
        f"{partial_match} forty two apples",
        partial_match,
        "forty two apples",
        "WHAT is (zyx)",
        "what zyx",
        question.upper(),
    ]
    corpus = make_documents_df(
        spark,
        [
            *((100 + n, embed_in_prose(text, n)) for n, text in enumerate(passages)),
            *EDGE_CASE_TEXTS,
        ],
    )
    leaks = find_leaks(
        corpus,
        with_clashing_columns(create_df(spark, ITEM_SCHEMA, items)),
        SearchSettings(block_bytes=200),
    )
    assert set(
        collect_sorted_tuples(leaks.select("doc_id", "item_id", "has_answer"))
    ) == {
        (100, 1, True),
        (103, 2, False),
        (105, 1, False),
    }


def test_rows_with_duplicate_or_null_ids_are_evaluated_independently(spark):
    item = generate_text("leaked", 300)
    rows = [
        (1, f"{generate_text('long', 50_000)} {item}"),
        (1, generate_text("clean", 99)),
        (None, item),
        (None, item),
        (None, None),
    ]
    report = build_leak_report(
        make_documents_df(spark, rows), create_df(spark, ITEM_SCHEMA, [(5, item, None)])
    )
    clean, leaked = (False, [], 0.0), (True, [5], 1.0)
    assert collect_sorted_tuples(report) == [
        (None, *clean),
        (None, *leaked),
        (None, *leaked),
        (1, *clean),
        (1, *leaked),
    ]


def test_finds_all_verbatim_leaks_in_sample(spark, sample_dir):
    items, docs = (
        pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
        for name in ("benchmark", "documents")
    )
    verbatim = {
        (doc["doc_id"], item["item_id"])
        for doc in docs
        for item in items
        if item["text"] in doc["text"]
    }
    assert verbatim <= set(
        collect_sorted_tuples(
            queries.benchmark_leaks(spark, sample_dir).selectExpr(
                "doc_id", "explode(item_ids)"
            )
        )
    )
