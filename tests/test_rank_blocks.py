from __future__ import annotations

import random

import pytest

from forumpulse.operators.graphs import page_rank
from tests.support import create_df
from tests.task_log import shuffled_rows
from tests.test_graphs import solve_exact_pagerank


def test_pagerank_iterations_avoid_shuffling_per_node_or_per_edge_rows(spark, tmp_path):
    rng = random.Random(0)
    weights = {
        (f"n{rng.randrange(1_000)}", f"n{rng.randrange(1_000)}"): rng.randint(1, 5)
        for _ in range(5_000)
    }
    edges_df = create_df(
        spark,
        "source string, target string, weight long",
        [(*edge, weight) for edge, weight in weights.items()],
    )

    with shuffled_rows(spark, tmp_path) as shuffle_counts:
        ranks = dict(page_rank(edges_df).collect())

    assert ranks == pytest.approx(solve_exact_pagerank(weights), rel=1e-7)
    assert 0 < sum(shuffle_counts) < 8 * len(weights)
