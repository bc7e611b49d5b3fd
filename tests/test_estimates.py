"""Test that approximate queries stay within their stated error bounds of the exact results."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from forumpulse.plans import estimates, estimates_sql
from tests.support import DATA_SETS, run_sql, collect_sorted_tuples

pytestmark = [pytest.mark.side_by_side, pytest.mark.parametrize("data", DATA_SETS)]


def test_active_authors(spark, data_dirs, data):
    exact_rows = collect_sorted_tuples(
        run_sql(estimates_sql.ACTIVE_AUTHORS, data_dirs[data])
    )
    expected = [
        (*row, pytest.approx(n_authors, rel=0.03)) for *row, n_authors in exact_rows
    ]
    assert (
        collect_sorted_tuples(estimates.approx_active_authors(spark, data_dirs[data]))
        == expected
    )


def test_post_quartiles(spark, data_dirs, data):
    exact_rows = collect_sorted_tuples(
        run_sql(estimates_sql.MEASURE_VALUES, data_dirs[data])
    )

    result = collect_sorted_tuples(
        estimates.approx_post_quartiles(spark, data_dirs[data])
    )

    for (*key, n, estimate), (*exact_key, values) in zip(
        result, exact_rows, strict=True
    ):
        quantile = key[-1] / 100
        assert (key, n) == (exact_key, len(values))
        assert estimate in values
        assert sum(value < estimate for value in values) <= (quantile + 0.001) * n + 1
        assert sum(value <= estimate for value in values) >= (quantile - 0.001) * n - 1


def test_frequent_bigrams(spark, data_dirs, data):
    exact_counts = Counter(
        dict(
            collect_sorted_tuples(
                run_sql(estimates_sql.COMMENT_BIGRAM_COUNTS, data_dirs[data])
            )
        )
    )
    total = exact_counts.total()

    result = collect_sorted_tuples(
        estimates.approx_frequent_bigrams(spark, data_dirs[data])
    )

    assert {bigram for bigram, *_ in result} >= {
        bigram for bigram, n in exact_counts.items() if n >= 0.0005 * total
    }
    for bigram, n_estimate, n_total in result:
        assert n_total == total
        assert exact_counts[bigram] >= 0.00045 * total
        assert 0 <= n_estimate - exact_counts[bigram] <= 0.00005 * total


def test_sentiment_density(spark, data_dirs, data):
    grid, expected = (np.arange(201) - 100) / 100, []
    for forum, scores in collect_sorted_tuples(
        run_sql(estimates_sql.SCORES_PER_FORUM, data_dirs[data])
    ):
        exact_kde = np.exp(-(((grid[:, None] - scores) / 0.05) ** 2) / 2).mean(
            axis=1
        ) / (0.05 * np.sqrt(2 * np.pi))
        densities = (
            pytest.approx(density, abs=0.005 * exact_kde.max()) for density in exact_kde
        )
        expected += [
            (forum, i, grid[i], len(scores), density)
            for i, density in enumerate(densities)
        ]
    assert (
        collect_sorted_tuples(
            estimates.approx_sentiment_density(spark, data_dirs[data])
        )
        == expected
    )


def test_scatter_sample(spark, data_dirs, data):
    population = set(
        collect_sorted_tuples(run_sql(estimates_sql.DRAWABLE_POSTS, data_dirs[data]))
    )
    forum_sizes = Counter(forum for _, forum, *_ in population)

    sample = collect_sorted_tuples(estimates.scatter_sample(spark, data_dirs[data]))

    assert len(population.intersection(row[:-1] for row in sample)) == len(sample)
    expected = {
        (forum, size / min(size, 200)): min(size, 200)
        for forum, size in forum_sizes.items()
    }
    assert Counter((forum, weight) for _, forum, *_, weight in sample) == expected
