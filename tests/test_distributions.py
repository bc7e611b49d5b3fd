"""Test histograms, densities, profiles, rankings and samples against brute-force results."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumpulse.operators.distributions import (
    Grid,
    histogram,
    kernel_density,
    numeric_profile,
)
from forumpulse.operators.heavy_hitters import frequent_values
from forumpulse.operators.ranking import number_rows, sample_per_group, top_n_per_group
from tests.support import create_df, collect_sorted_tuples

pytestmark = pytest.mark.side_by_side


def test_histogram_keeps_empty_bins_and_puts_max_in_last_bin(spark):
    rows = (
        [("spread", value) for value in (10, 12, 13, 22, 22, None)]
        + [("constant", 5)] * 2
        + [("void", None)]
    )

    histogram_df = histogram(
        create_df(spark, "field string, length int", rows),
        per="field",
        value="length",
        bins=4,
    )

    assert collect_sorted_tuples(histogram_df) == [
        ("constant", 0, 5.0, 5.0, 2),
        *(("constant", bin_index, 5.0, 5.0, 0) for bin_index in (1, 2, 3)),
        ("spread", 0, 10.0, 13.0, 2),
        ("spread", 1, 13.0, 16.0, 1),
        ("spread", 2, 16.0, 19.0, 0),
        ("spread", 3, 19.0, 22.0, 2),
    ]


def test_kernel_density_matches_exact_gaussian_kde(spark):
    values = np.array([-3.0, 0.0, 0.0, 0.25, 9.9, 1e12])
    df = create_df(
        spark, "name string, value double", [("a", value) for value in [*values, None]]
    )

    density_df = kernel_density(
        df, per="name", value="value", grid=Grid(-2, 4, 44), bandwidth=0.4
    ).orderBy("point_no")

    distances = (np.arange(-2, 9, 0.25)[:, None] - values) / 0.4
    expected = np.exp(-(distances**2) / 2).mean(axis=1) / (0.4 * np.sqrt(2 * np.pi))
    assert [row.density for row in density_df.collect()] == pytest.approx(
        expected, abs=1e-15
    )


@pytest.mark.parametrize("size", [2, 5, 2_000])
def test_profile_has_exact_interpolated_quantiles_across_partitions(spark, size):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(size)
    values = [
        rng.choice([1.0, rng.uniform(-50, 50), float(rng.randrange(20))])
        for _ in range(size)
    ]
    df = create_df(session, "value double", [(value,) for value in [*values, None]])

    profile = numeric_profile(
        df, "value", {"p10": 0.1, "p50": 0.5, "p99": 0.99}
    ).first()

    expected = [
        size,
        np.mean(values),
        np.std(values, ddof=1),
        *np.quantile(values, [0, 0.1, 0.5, 0.99, 1]),
    ]
    assert list(profile) == pytest.approx(expected)


@pytest.mark.parametrize("limit", [None, 17])
def test_row_numbers_are_consecutive_across_chunks(spark, limit):
    groups = {"hot": range(0, 300, 3), "cold": [7]}
    df = create_df(
        spark,
        "name string, value int",
        [(name, value) for name in groups for value in groups[name]],
    )

    value_col = F.col("value")
    numbered_df = number_rows(
        df,
        per="name",
        order=value_col,
        chunk=F.floor(value_col / 20),
        into="place",
        limit=limit,
    )

    expected = [
        (name, value, row_number)
        for name in groups
        for row_number, value in enumerate(groups[name][:limit], 1)
    ]
    assert collect_sorted_tuples(numbered_df) == sorted(expected)


def test_top_n_overall_and_per_group(spark):
    df = create_df(
        spark, "name string, value int", [("a", 1), ("a", 3), ("a", 2), ("b", 3)]
    )
    order_by = [F.desc("value"), "name"]
    assert collect_sorted_tuples(top_n_per_group(df, 2, order_by)) == [
        ("a", 3, 1),
        ("b", 3, 2),
    ]
    assert collect_sorted_tuples(top_n_per_group(df, 2, order_by, per=["name"])) == [
        ("a", 2, 2),
        ("a", 3, 1),
        ("b", 3, 1),
    ]


def test_sample_is_uniform_and_independent_of_row_order(spark):
    df = spark.range(30_000).withColumn(
        "name", F.when(F.col("id") < 3, "small").otherwise("large")
    )

    sample = collect_sorted_tuples(sample_per_group(df, 200, per="name", identity="id"))

    assert sample == collect_sorted_tuples(
        sample_per_group(df.orderBy(F.desc("id")), 200, per="name", identity="id")
    )
    assert sample[:3] == [(row_id, "small", 1.0) for row_id in range(3)]
    assert [weight for *_, weight in sample[3:]] == [29_997 / 200] * 200
    assert [row_id / 30_000 for row_id, *_ in sample[3:]] == pytest.approx(
        np.linspace(0, 1, 200), abs=0.12
    )


def test_frequent_values_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(
    spark,
):
    values = (
        [f"rare {i}" for i in range(60_000)]
        + ["hot"] * 30_000
        + ["", "edge"] * 2_000
        + ["low"] * 800
    )
    random.Random(1).shuffle(values)
    df = create_df(
        spark, "value string", [(value,) for value in [*values, None]]
    ).repartition(3)

    heavy_hitters = collect_sorted_tuples(
        frequent_values(df, "value", min_share=0.02, max_error=0.005)
    )

    exact_counts = Counter(values)
    assert [value for value, *_ in heavy_hitters] == ["", "edge", "hot"]
    for value, estimate, total in heavy_hitters:
        assert total == len(values)
        assert 0 <= estimate - exact_counts[value] <= 0.005 * total
