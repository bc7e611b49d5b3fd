from __future__ import annotations

import math
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from forumpulse.llm.quality import (
    RULES,
    binomial_cdf,
    calibrate_thresholds,
    evaluate_quality,
    compute_text_metrics,
)
from tests.llm.support import make_documents_df, generate_text, with_clashing_columns
from tests.support import collect_dicts, create_df, collect_sorted_tuples

pytestmark = pytest.mark.side_by_side


def exact_binomial_cdf(k: int, n: int, p: Fraction) -> float:
    return float(sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1)))


def test_computes_metrics_for_short_texts(spark):
    texts = [
        "a b c x a b c",
        "a a a a",
        "a b c A b c",
        "x #\n\n \nx #\n \nx #\r\n<é>",
        "ab c d a bc d",
        None,
    ]
    metrics_df = compute_text_metrics(
        make_documents_df(spark, enumerate(texts)), "lang"
    )
    assert collect_sorted_tuples(
        metrics_df.select(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    ) == [
        (0, 7, 7, 0, 0, 6),
        (1, 4, 4, 0, 0, 4),
        (2, 6, 6, 0, 0, 0),
        (3, 7, 9, 5, 1, 6),
        (4, 6, 8, 0, 0, 0),
        (5, 0, 0, 0, 0, 0),
    ]


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 1), (0, 300), (3, 500), (40, 5_000), (10, 10)]
    result_df = create_df(spark, "k long, n long", cases).select(
        "k", "n", binomial_cdf(F.col("k"), F.col("n"), 0.01)
    )
    for k, n, cdf in collect_sorted_tuples(result_df):
        assert cdf == pytest.approx(
            exact_binomial_cdf(k, n, Fraction(1, 100)), rel=1e-9
        )


def test_selects_strictest_cutoff_allowed_by_bonferroni_correction(spark):
    """Some bad documents have very low symbol counts, so only the false rejection bound prevents a lower cutoff."""
    symbol_counts = {"large": [*range(1, 41), *[0] * 2960], "small": [0] * 200}
    rows = [
        (stratum, n, 1) for stratum, counts in symbol_counts.items() for n in counts
    ]
    rows += [(stratum, n, 0) for stratum in symbol_counts for n in range(1, 61)] * 3
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    labeled_df = create_df(
        spark, "doc_id long, stratum string, n_symbols long, quality int", rows_with_ids
    )
    defaults = {
        "n_words": 100,
        "word_chars": 500,
        "n_lines": 1,
        "n_dup_lines": 0,
        "n_repeat_words": 0,
        "n_capitals": 0,
    }
    metrics_df = labeled_df.withColumns(
        {
            name: F.lit(value)
            for name, value in {**defaults, "base_failed": False}.items()
        }
    )

    (threshold,) = collect_dicts(
        calibrate_thresholds(
            metrics_df, labeled_df, max_false_rejection=0.05, confidence=0.95
        )
    )

    corrected_alpha = 0.05 / (len(symbol_counts) * len(RULES))
    max_rejected = max(
        k
        for k in range(30)
        if exact_binomial_cdf(k, 3000, Fraction(1, 100)) <= corrected_alpha
    )
    assert (threshold["stratum"], threshold["rule"], threshold["cutoff"]) == (
        "large",
        "symbols",
        41 - max_rejected,
    )
    assert (threshold["n_good"], threshold["good_rejected"]) == (3000, max_rejected)


def test_rejects_low_quality_documents_only_in_strata_with_enough_labels(spark):
    def make_text(doc_id: int) -> str:
        return generate_text(doc_id, 60).replace(
            " ", "## " if doc_id % 10 == 0 else " "
        )

    rows = [
        (doc_id, make_text(doc_id), None if doc_id < 1500 else "rare")
        for doc_id in range(1600)
    ]
    labels = [
        (doc_id, int(doc_id % 10 > 0))
        for doc_id in [*range(1000), *[*range(1500, 1550)] * 30]
    ]
    labels += [(None, 0), (1001, None)]
    result_df = evaluate_quality(
        with_clashing_columns(
            create_df(spark, "doc_id long, text string, lang string", rows)
        ),
        with_clashing_columns(create_df(spark, "doc_id long, quality int", labels)),
    )
    assert collect_sorted_tuples(result_df.filter("NOT kept").select("doc_id")) == [
        (doc_id,) for doc_id in range(0, 1500, 10)
    ]


def test_text_metrics_plan_has_no_python_udf_shuffle_or_explode(spark, sample_dir):
    query_execution = compute_text_metrics(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "lang"
    )._jdf.queryExecution()
    assert not any(
        node in query_execution.executedPlan().toString()
        for node in ("Python", "Exchange", "Generate")
    )
