from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from forumpulse.llm import queries
from forumpulse.llm.near_duplicates import JoinSettings, find_near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_words,
    make_documents_df,
    sort_rows,
    generate_text,
    replace_random_words,
)
from tests.support import collect_sorted_tuples

pytestmark = pytest.mark.side_by_side


def compute_brute_force_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    """Compute the expected near-duplicate groups from the exact Jaccard similarity of every pair of shingle sets."""
    shingle_sets = []
    for _, text in rows:
        words = ascii_words(text)
        shingle_sets.append(
            {
                tuple(words[start : start + shingle_size])
                for start in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    groups = {doc_id: {doc_id} for doc_id, _ in rows}
    inverted_index = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is None:
            continue
        for j, n_shared in Counter(
            j for shingle in shingle_sets[i] for j in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= 80 * (
                len(shingle_sets[i]) + len(shingle_sets[j]) - n_shared
            ):
                merged = groups[doc_id] | groups[rows[j][0]]
                groups.update(dict.fromkeys(merged, merged))
        for shingle in shingle_sets[i]:
            inverted_index[shingle].append(i)
    component_ids = {doc_id: min(members) for doc_id, members in groups.items()}
    sizes = [
        (doc_id, len(shingles)) for (doc_id, _), shingles in zip(rows, shingle_sets)
    ]
    return sort_rows(
        (doc_id, size, component_ids[doc_id], component_ids[doc_id] == doc_id)
        for doc_id, size in sizes
    )


def assert_matches_brute_force(
    spark, rows: list[tuple], **settings: int
) -> list[tuple]:
    actual = collect_sorted_tuples(
        find_near_duplicate_groups(
            make_documents_df(spark, rows), JoinSettings(**settings)
        )
    )
    assert actual == compute_brute_force_groups(
        rows, JoinSettings(**settings).shingle_words
    )
    return actual


def test_sample_matches_brute_force(spark, sample_dir):
    rows = collect_sorted_tuples(
        pq.read_table(f"{sample_dir}/documents.parquet", columns=["doc_id", "text"])
    )
    assert collect_sorted_tuples(
        queries.near_duplicates(spark, sample_dir)
    ) == compute_brute_force_groups(rows, 4)


def test_edge_case_rows_match_brute_force(spark):
    duplicates = [
        (20, generate_text("no id", 90)),
        (21, generate_text("two texts", 60)),
        (22, replace_random_words(generate_text("long", 60_000), 100)),
    ]
    actual = assert_matches_brute_force(spark, EDGE_CASE_TEXTS + duplicates)
    assert [doc_id for doc_id, _, _, is_kept in actual if not is_kept] == [5, 21, 22]


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    rows = []
    for pair_id in range(300):
        words = [f"{pair_id}-{i}" for i in range(104)]
        rows += [
            (2 * pair_id, " ".join(words)),
            (2 * pair_id + 1, " ".join(words[: 84 - pair_id % 2])),
        ]
    assert (
        sum(not is_kept for *_, is_kept in assert_matches_brute_force(spark, rows))
        == 150
    )


def test_transitive_near_duplicates_form_one_group(spark):
    words = [f"w{i}" for i in range(1100)]
    rows = [
        (37 * step % 101, " ".join(words[10 * step : 10 * step + 100]))
        for step in range(101)
    ]
    assert {
        component
        for _, _, component, _ in assert_matches_brute_force(
            spark, rows, block_documents=4
        )
    } == {0}


def test_groups_much_larger_than_block_size_match_brute_force(spark):
    """Some texts are near-duplicates of the original, some only of each other, and many just share a passage."""
    original = generate_text("original", 200)
    variants = [replace_random_words(original, seed % 8, seed) for seed in range(200)]
    indirect_variants = [
        replace_random_words(text, 2, "again") for text in variants[::3]
    ]
    partial_overlaps = [
        f"{original[:500]} {generate_text(seed, 110)}" for seed in range(150)
    ]
    texts = [
        *variants,
        *indirect_variants,
        *partial_overlaps,
        *(replace_random_words(text, 3) for text in partial_overlaps[:40]),
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), block_documents=16)


def test_higher_recall_requires_more_trees_and_unreachable_recall_raises():
    assert (
        JoinSettings(recall=0.9).n_trees
        < JoinSettings().n_trees
        < JoinSettings(recall=1 - 1e-6).n_trees
    )
    with pytest.raises(ValueError, match="cannot give a recall"):
        assert JoinSettings(recall=1 - 1e-12).n_trees
