"""Test PageRank against a linear solver, and connected components and audience overlap against known results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from forumpulse.analytics.community import compute_audience_overlap
from forumpulse.operators.graphs import connected_components, page_rank
from forumpulse.plans.community import author_influence
from tests.odd_tables import generate_edge_case_tables
from tests.support import create_df, collect_sorted_tuples

pytestmark = pytest.mark.side_by_side


def solve_exact_pagerank(weights: dict[tuple[str, str], int]) -> dict[str, float]:
    nodes = sorted({node for edge in weights for node in edge})
    adjacency = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        adjacency[nodes.index(target), nodes.index(source)] = weight
    adjacency[:, adjacency.sum(axis=0) == 0] = 1
    coefficients = np.eye(len(nodes)) - 0.85 * adjacency / adjacency.sum(axis=0)
    return dict(
        zip(
            nodes, np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
        )
    )


def test_page_rank_handles_split_hub_closed_cycles_and_dangling_nodes(spark):
    rng = random.Random(1)
    weights = {("hub", f"n{i}"): rng.randint(1, 5) for i in range(40)}
    weights |= {
        (f"n{rng.randrange(25)}", f"n{rng.randrange(25, 50)}"): 1 for _ in range(40)
    }
    weights |= dict.fromkeys(
        [("n1", "hub"), ("n2", "a"), ("a", "b"), ("b", "a"), ("n3", "x"), ("x", "y")], 2
    )
    edges_df = create_df(
        spark,
        "source string, target string, weight long",
        [(*edge, weight) for edge, weight in weights.items()],
    )

    ranks = dict(page_rank(edges_df, links_per_part=8).collect())

    assert ranks == pytest.approx(solve_exact_pagerank(weights), rel=1e-7)


def test_page_rank_rejects_non_convergent_damping_factor(spark):
    with pytest.raises(ValueError, match="damping"):
        page_rank(
            create_df(spark, "source string, target string, weight long", []),
            damping=1.0,
        )


@pytest.mark.parametrize("data", ["odd", "empty"])
def test_author_influence_links_commenters_to_author_of_earliest_thread_post(
    spark, data_dirs, data
):
    tables = (
        generate_edge_case_tables()
        if data == "odd"
        else {"forum_posts": [], "forum_comments": []}
    )
    posts_newest_first = sorted(
        tables["forum_posts"], key=lambda post: post["api_timestamp"], reverse=True
    )
    thread_authors = {
        (post["subreddit"], post["id"]): post["author"]
        for post in posts_newest_first
        if post["id"] is not None
    }
    edges = [
        (row["author"], thread_authors.get((row["subreddit"], row["submission_id"])))
        for row in tables["forum_comments"]
    ]
    weights = Counter(edge for edge in edges if None not in edge and edge[0] != edge[1])

    result = collect_sorted_tuples(author_influence(spark, data_dirs[data]))

    expected = solve_exact_pagerank(weights) if weights else {}
    replies_received = Counter(target for _, target in weights.elements())
    assert result == [
        (author, replies_received[author], pytest.approx(rank, rel=1e-7))
        for author, rank in expected.items()
    ]


def test_audience_overlap_spans_multiple_forum_bitmasks(spark):
    rng = random.Random(2)
    audiences = {
        f"forum {i:03}": {"bot", *rng.sample("abcdefghij", 3)} for i in range(140)
    }
    audiences["lonely"] = {"hermit"}
    members = [
        (forum, author)
        for forum, audience in audiences.items()
        for author in [*audience, None]
    ]
    members_df = create_df(spark, "subreddit string, author string", members)

    overlap_df = compute_audience_overlap(members_df, members_df).select(
        "forum_a", "forum_b", "n_shared"
    )

    pair_overlaps = (
        (a, b, len(audiences[a] & audiences[b])) for a, b in combinations(audiences, 2)
    )
    assert collect_sorted_tuples(overlap_df) == [
        pair for pair in pair_overlaps if pair[-1]
    ]


def test_connected_components_of_long_chain_star_and_pairs(spark):
    components = [list(range(150)), list(range(200, 260)), [300, 301], [400, 401, 402]]
    edges = [
        *zip(components[0], components[0][1:]),
        *((230, leaf) for leaf in components[1]),
    ]
    edges += [(300, 301), (301, 300), (300, 301), (402, 401), (400, 402), (500, 500)]

    labels_df = connected_components(create_df(spark, "a int, b int", edges))

    nodes_by_component = {}
    for node, component in collect_sorted_tuples(labels_df):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == components
