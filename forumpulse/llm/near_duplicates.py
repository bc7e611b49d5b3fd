"""Groups near duplicates with a chosen-path set similarity join (based on Christiani, Pagh and Sivertsen, 2018).

Every document starts at the roots of several independent trees. Each branch of a node samples a few MinHash
values, and documents that match on them go to the same child node. Small nodes are compared pairwise on their
full shingle sets, as are dense nodes whose members are too similar to be separated by further branching. Each
task emits one edge per document instead of all pairs, and the edges are then merged into connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumpulse.llm.shingles import (
    N_PERMUTATIONS,
    find_similarity_components,
    compute_minhash_signature,
    build_shingle_sets,
)
from forumpulse.llm.shuffles import short_lived_shuffles
from forumpulse.llm.words import split_batches
from forumpulse.operators.graphs import connected_components
from forumpulse.operators.joins import broadcast_if_small, lookup_join
from forumpulse.store.scratch import materialize, materialize_and_measure

# Each branch samples several MinHash values at once, since every tree level costs several Spark jobs.
_TOKENS_PER_BRANCH = 3

# Expected branches per node shared by a pair at the threshold. Above 1, the pair can survive to any depth.
_SHARED_BRANCHES = 2


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking documents whose ``shingle_words``-word shingles reach ``min_percent`` Jaccard similarity.

    A pair at the threshold is found with probability at least ``recall``; more similar pairs have higher recall.
    A task compares one or two blocks, each limited to about ``block_documents`` or ``block_shingles``, whichever comes first.
    """

    shingle_words: int = 5
    min_percent: int = 80
    recall: float = 0.9999
    block_documents: int = 512
    block_shingles: int = 500_000
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 50 <= self.min_percent <= 100
            or not 0 < self.recall < 1
        ):
            raise ValueError(
                "shingle_words must be positive, min_percent from 50 to 100, and recall below 1"
            )

    @property
    def n_branches(self) -> int:
        """Branching factor, increased by one if no number of trees would otherwise reach ``recall``."""
        base_branches = math.ceil(
            _SHARED_BRANCHES / (self.min_percent / 100) ** _TOKENS_PER_BRANCH
        )
        return base_branches if self._fewest_trees(base_branches) else base_branches + 1

    @property
    def n_trees(self) -> int:
        """Minimum number of trees needed to reach ``recall``."""
        if n_trees := self._fewest_trees(self.n_branches):
            return n_trees
        raise ValueError(
            f"{N_PERMUTATIONS} tokens cannot give a recall of {self.recall} at {self.min_percent}%"
        )

    def _fewest_trees(self, n_branches: int) -> int | None:
        """Return the minimum tree count that reaches ``recall`` with this branching factor, or None if unreachable.

        The nodes shared by a pair form a branching process, and a tree misses the pair only if that process goes
        extinct. The extinction probability depends on the number of matching MinHash values, which is binomial.
        """
        similarity = self.min_percent / 100
        match_counts = np.arange(N_PERMUTATIONS + 1)
        binomial_coeffs = np.array(
            [float(math.comb(N_PERMUTATIONS, count)) for count in match_counts]
        )
        match_pmf = (
            binomial_coeffs
            * similarity**match_counts
            * (1 - similarity) ** (N_PERMUTATIONS - match_counts)
        )
        collision_prob = (match_counts / N_PERMUTATIONS) ** _TOKENS_PER_BRANCH
        extinction_prob = np.zeros(N_PERMUTATIONS + 1)
        for _ in range(200):
            extinction_prob = (1 - collision_prob * (1 - extinction_prob)) ** n_branches
        for n_trees in range(1, 100):
            if match_pmf @ extinction_prob**n_trees <= 1 - self.recall:
                return n_trees
        return None


def find_near_duplicate_groups(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Return each document's ``n_shingles``, the lowest id in its component, and ``kept`` (whether it has that id).

    Text is split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size becomes a
    single shingle. Null, empty and blank texts have no shingles and never match.

    Returns one row per input row. Rows that share an id are treated as one document, which matches if any of
    its texts does. Rows with a null id never match, have a null ``component_id`` and are marked ``kept``.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    with short_lived_shuffles(documents.sparkSession):
        sketches = materialize(_compute_minhash_sketches(texts, settings.shingle_words))
        distinct_sketches, duplicate_edges = _deduplicate_sketches(sketches)
        edges = duplicate_edges.union(
            _verify_candidate_links(
                _build_candidate_groups(_build_leaf_nodes(distinct_sketches, settings)),
                texts,
                settings,
            )
        )
        components = materialize(connected_components(edges))
        component_ids = components.groupBy("component").agg(
            F.min("node").alias("component_id")
        )
        members = lookup_join(components, component_ids, ["component"]).select(
            F.col("node").alias("doc_id"), "component_id"
        )
        labelled = lookup_join(
            sketches.select("doc_id", "n_shingles"), members, ["doc_id"], "left"
        )
    component_id = F.coalesce("component_id", "doc_id")
    return labelled.withColumns(
        {"component_id": component_id, "kept": component_id.eqNullSafe(F.col("doc_id"))}
    )


def drop_near_duplicates(
    documents: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the rows with the lowest id in each near-duplicate group, deduplicated on id and text."""
    flagged_ids, metrics = materialize_and_measure(
        find_near_duplicate_groups(documents, settings)
        .groupBy("doc_id", "kept")
        .count()
        .filter("NOT kept OR count > 1"),
        n_ids=F.count("*"),
        n_repeated=F.count_if("kept"),
    )
    join_condition = documents["doc_id"].eqNullSafe(flagged_ids["doc_id"])
    unique_id_rows = documents.join(
        broadcast_if_small(flagged_ids, metrics["n_ids"]), join_condition, "left_anti"
    )
    repeated_id_rows = documents.join(
        broadcast_if_small(flagged_ids.filter("kept"), metrics["n_repeated"]),
        join_condition,
        "left_semi",
    )
    return (
        unique_id_rows.union(repeated_id_rows.dropDuplicates(["doc_id", "text"]))
        if metrics["n_repeated"]
        else unique_id_rows
    )


def _compute_minhash_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each row's shingle count, set ``digest``, MinHash signature (``tokens``) and 64 one-bit MinHashes (``bits``)."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            shingle_sets = build_shingle_sets(batch["text"], shingle_words)
            signatures = np.stack(
                [compute_minhash_signature(shingles) for shingles in shingle_sets]
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "tokens": [signature.tobytes() for signature in signatures],
                    "bits": np.packbits(np.bitwise_count(signatures[:, :64]) & 1).view(
                        np.int64
                    ),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, tokens binary, bits long",
    )


def _deduplicate_sketches(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per distinct shingle set, and edges linking it to the documents with the same set."""
    valid_sketches = sketches.filter(
        (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    )
    sketch_aggs = [
        F.first(name).alias(name) for name in ("n_shingles", "tokens", "bits")
    ]
    distinct_sketches = materialize(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            F.max("doc_id").alias("last_id"),
            *sketch_aggs,
        )
    )
    duplicate_digests = distinct_sketches.filter(
        F.col("doc_id") < F.col("last_id")
    ).select("digest", F.col("doc_id").alias("a"))
    return distinct_sketches, valid_sketches.join(duplicate_digests, "digest").select(
        "a", F.col("doc_id").alias("b")
    )


def _build_leaf_nodes(
    distinct_sketches: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the members of every leaf ``node`` with at least two members, along with its ``dense`` flag."""
    # A pair shares a branch with probability similarity ** _TOKENS_PER_BRANCH, so splitting dense nodes adds pairs.
    density_threshold = 0.8 * settings.n_branches ** (-1 / _TOKENS_PER_BRANCH)
    needs_split = (F.col("n_members") > settings.block_documents) & ~F.col("dense")
    roots = F.array(
        *(
            F.xxhash64(F.lit(settings.seed), F.lit(tree))
            for tree in range(settings.n_trees)
        )
    )
    children = F.array(*map(_child_node, range(settings.n_branches)))

    frontier = distinct_sketches.withColumn("node", F.explode(roots))
    leaves = []
    while True:
        assignments = frontier.select(
            F.explode(children).alias("node"), "doc_id", "n_shingles", "bits"
        )
        shared_nodes = (
            assignments.groupBy("node")
            .count()
            .filter(F.col("count") > 1)
            .select("node")
        )
        members = materialize(lookup_join(assignments, shared_nodes, ["node"]))
        node_stats, metrics = materialize_and_measure(
            members.groupBy("node").agg(
                F.count("*").alias("n_members"),
                (_mean_pairwise_similarity() >= density_threshold).alias("dense"),
            ),
            n_nodes=F.count("*"),
            n_crowded=F.count_if(needs_split),
        )
        members = members.join(
            broadcast_if_small(node_stats, metrics["n_nodes"]), "node"
        )
        leaves.append(
            members.filter(~needs_split).select("node", "dense", "doc_id", "n_shingles")
        )
        if not metrics["n_crowded"]:
            return reduce(DataFrame.union, leaves)
        frontier = (
            members.filter(needs_split)
            .select("node", "doc_id", "bits")
            .join(distinct_sketches, ["doc_id", "bits"])
        )


def _child_node(branch: int) -> Column:
    """Return a document's child node id for ``branch``. The parent node determines which MinHash values are sampled."""
    positions = [
        F.pmod(F.xxhash64("node", F.lit(branch), F.lit(draw)), N_PERMUTATIONS)
        for draw in range(_TOKENS_PER_BRANCH)
    ]
    return F.xxhash64(
        "node",
        F.lit(branch),
        *(F.substr("tokens", 4 * position + 1, F.lit(4)) for position in positions),
    )


def _mean_pairwise_similarity() -> Column:
    """Return an aggregate that estimates a group's mean pairwise similarity from the imbalance of each sketch bit."""
    mean_square = (
        F.expr(
            " + ".join(
                f"pow(2 * sum(getbit(bits, {bit_index})) - count(*), 2)"
                for bit_index in range(64)
            )
        )
        / 64
    )
    return (mean_square / F.count("*") - 1) / (F.count("*") - 1)


def _build_candidate_groups(leaves: DataFrame) -> DataFrame:
    """Build the candidate groups of documents to compare, keyed by ``family``.

    A cluster of near duplicates produces a dense leaf on almost every branch. To compare it only once, dense
    leaves are merged by ``pivot``: the member of each leaf that appears in the most dense leaves.
    """
    dense_leaves = leaves.filter("dense")
    centrality = F.struct(
        F.count("*").over(Window.partitionBy("doc_id")), F.xxhash64("doc_id")
    )
    pivots = (
        dense_leaves.withColumn("rank", centrality)
        .groupBy("node")
        .agg(F.max_by("doc_id", "rank").alias("pivot"))
    )
    merged_leaves = (
        lookup_join(dense_leaves, pivots, ["node"])
        .withColumn("node", F.xxhash64("pivot"))
        .distinct()
    )
    candidate_groups = merged_leaves.unionByName(
        leaves.filter(~F.col("dense")), allowMissingColumns=True
    )
    return materialize(
        candidate_groups.select(
            F.col("node").alias("family"), "pivot", "doc_id", "n_shingles"
        )
    )


def _verify_candidate_links(
    candidate_groups: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return edges that yield the same connected components as all similar pairs within each candidate group.

    Each group is split into blocks, with its pivot replicated to every block. Members connected to the pivot in
    their own block are already connected to each other, so only the rest need comparing against the other blocks.
    """
    block_load = F.greatest(
        F.col("n_shingles") / settings.block_shingles,
        F.lit(1 / settings.block_documents),
    )
    n_blocks = F.col("n_blocks")
    is_pivot = F.col("doc_id").eqNullSafe(F.col("pivot"))
    large_groups = (
        candidate_groups.groupBy("family")
        .agg(F.ceil(F.sum(block_load)).alias("n_blocks"))
        .filter(n_blocks > 1)
    )
    large_groups, metrics = materialize_and_measure(large_groups, n_rows=F.count("*"))
    large_groups = broadcast_if_small(large_groups, metrics["n_rows"])

    block_ids = F.when(is_pivot, F.sequence(F.lit(0), n_blocks - 1)).otherwise(
        F.array(_block_id(n_blocks))
    )
    blocks = (
        candidate_groups.join(large_groups, "family", "left")
        .fillna({"n_blocks": 1})
        .withColumn("task", F.explode(block_ids))
    )
    comparisons = _compare_shingle_sets(blocks, texts, settings)
    if metrics["n_rows"]:
        members = comparisons.join(large_groups, "family").withColumn(
            "load", block_load
        )
        comparisons = comparisons.union(
            _compare_shingle_sets(_assign_block_pairs(members), texts, settings)
        )
    return comparisons.select(F.col("first_id").alias("a"), F.col("doc_id").alias("b"))


def _assign_block_pairs(members: DataFrame) -> DataFrame:
    """Assign members to tasks so that each block not yet connected to the pivot (not ``settled``) is paired with every block."""
    n_open = F.col("n_open")
    n_settled = F.col("n_settled")
    block = F.col("block")
    is_settled = F.col("settled")
    block_counts = members.groupBy("family").agg(
        F.ceil(F.sum(F.when(~is_settled, F.col("load")))).alias("n_open"),
        F.ceil(F.sum(F.when(is_settled, F.col("load")).otherwise(0))).alias(
            "n_settled"
        ),
    )
    paired_blocks = F.sequence(
        F.lit(0), n_open - 1 + F.when(is_settled, 0).otherwise(n_settled)
    )
    return (
        lookup_join(members, block_counts.filter(n_open > 0), ["family"])
        .withColumn(
            "block",
            F.when(is_settled, n_open + _block_id(n_settled)).otherwise(
                _block_id(n_open)
            ),
        )
        .withColumn("partner", F.explode(paired_blocks))
        .withColumn(
            "task", F.least(block, "partner") + n_open * F.greatest(block, "partner")
        )
    )


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("family", "doc_id"), n_blocks)


def _compare_shingle_sets(
    members: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compare the full shingle sets within each ``task`` of a candidate group.

    Returns the lowest id in each member's local component (``first_id``) and whether it contains the pivot (``settled``).
    """
    shingle_words = settings.shingle_words
    min_percent = settings.min_percent

    @F.arrow_udf(
        "array<struct<doc_id: long, n_shingles: long, first_id: long, settled: boolean>>"
    )
    def find_local_components(tasks: pa.Array) -> pa.Array:
        flat_members = tasks.flatten()
        doc_ids, is_pivot = (
            flat_members.field(name).to_numpy(zero_copy_only=False)
            for name in ("doc_id", "is_pivot")
        )
        offsets = tasks.offsets.to_numpy() - tasks.offsets[0].as_py()
        set_sizes, root_indices = np.zeros((2, len(flat_members)), np.int64)
        for start, end in zip(offsets, offsets[1:]):
            shingle_sets = build_shingle_sets(
                flat_members.field("text")[start:end], shingle_words
            )
            set_sizes[start:end], root_indices[start:end] = list(
                map(len, shingle_sets)
            ), start + find_similarity_components(shingle_sets, min_percent)
        columns = [
            doc_ids,
            set_sizes,
            doc_ids[root_indices],
            np.isin(root_indices, root_indices[is_pivot]),
        ]
        return pa.ListArray.from_arrays(
            offsets,
            pa.StructArray.from_arrays(
                columns, ["doc_id", "n_shingles", "first_id", "settled"]
            ),
        )

    member = F.struct(
        "doc_id", F.col("doc_id").eqNullSafe(F.col("pivot")).alias("is_pivot"), "text"
    )
    return materialize(
        lookup_join(
            texts, members.select("doc_id", "family", "pivot", "task"), ["doc_id"]
        )
        .groupBy("family", "pivot", "task")
        .agg(F.sort_array(F.collect_set(member)).alias("members"))
        .select("family", "pivot", F.inline(find_local_components("members")))
    )
