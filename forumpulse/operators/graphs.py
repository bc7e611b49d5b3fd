"""PageRank and connected components, implemented as iterative shuffles and aggregations.

Every pass is materialized to the shared scratch directory, so a lost executor costs at most one pass. Functions
that run on executors are nested, so that executors do not need this package installed.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumpulse.operators.blocks import cogroup
from forumpulse.operators.joins import broadcast_if_small
from forumpulse.store.scratch import materialize, materialize_and_measure

_ITERATIONS_PER_PASS = 12
_LINKS_PER_BLOCK = 2_000_000

# x0 is a node's current unnormalized rank. A pass also keeps its values from one, two and four iterations earlier.
_HISTORY_COLUMNS = {1: "x1", 2: "x2", 4: "x4"}

# Rank contributions to some of a block's nodes. The age is 0 for current rows, or a _HISTORY_COLUMNS key for history.
_INFLOW_SCHEMA = "block long, age long, ids array<long>, flows array<double>"


def page_rank(
    links: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    links_per_part: int = 100_000,
) -> DataFrame:
    """Compute the ``rank`` of every ``node`` in ``links``, which has one ``weight`` per ``source`` and ``target``.

    Ranks sum to 1, and dangling nodes distribute their rank evenly over all nodes. Ranks are therefore
    proportional to the solution of ``x = 1 + damping * inflow(x)``, which needs no global sum per iteration.
    The loop ends once the largest relative change in x over one iteration is at most ``tolerance``.

    Values are extrapolated towards their limit between passes, which saves over half of the iterations.
    Extrapolation is disabled if a pass improves less than plain iteration would, so the loop always converges.

    Nodes are indexed and partitioned into blocks with their links. A hub's links are sharded over one block per
    ``links_per_part``. An iteration shuffles only contributions summed per block and node, packed into arrays.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"damping must be at least 0 and below 1, not {damping}")
    nodes, n_nodes, n_blocks = _index_nodes(links, links_per_part)
    transitions = materialize(
        _build_transition_blocks(
            links, broadcast_if_small(nodes, n_nodes), damping, n_blocks
        )
    )
    state = nodes.select("id", "n_parts", F.lit(1.0).alias("x0"))
    change = F.abs(F.col("x0") - F.col("x1"))
    change_bound, should_extrapolate = math.inf, True
    while True:
        state = _run_pass(state, transitions, n_blocks)
        state, metrics = materialize_and_measure(
            state,
            largest=F.max(change / F.col("x0")),
            change=F.sum(change),
            total=F.sum("x0"),
        )
        if (metrics["largest"] or 0) <= tolerance:
            return state.join(nodes, "id").select(
                "node", (F.col("x0") / F.lit(metrics["total"])).alias("rank")
            )
        should_extrapolate = should_extrapolate and metrics["change"] <= change_bound
        change_bound = metrics["change"] * damping**_ITERATIONS_PER_PASS
        state = state.select(
            "id",
            "n_parts",
            (_extrapolate_limit(damping) if should_extrapolate else F.col("x0")).alias(
                "x0"
            ),
        )


def _index_nodes(links: DataFrame, links_per_part: int) -> tuple[DataFrame, int, int]:
    """Return the nodes with ``id``, ``out_weight`` and shard count ``n_parts``, plus the node and block counts."""
    endpoints = links.select(F.col("source").alias("node"), "weight").unionByName(
        links.select(F.col("target").alias("node")), allowMissingColumns=True
    )
    totals = endpoints.groupBy("node").agg(
        F.sum("weight").alias("out_weight"), F.count("weight").alias("n_links")
    )
    nodes, metrics = materialize_and_measure(
        totals.withColumn("id", F.monotonically_increasing_id()),
        n_nodes=F.count("*"),
        n_links=F.sum("n_links"),
    )
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(parallelism, math.ceil((metrics["n_links"] or 0) / _LINKS_PER_BLOCK))
    n_parts = F.least(F.floor(F.col("n_links") / links_per_part) + 1, F.lit(n_blocks))
    return (
        nodes.select("node", "id", "out_weight", n_parts.alias("n_parts")),
        metrics["n_nodes"],
        n_blocks,
    )


def _build_transition_blocks(
    links: DataFrame, nodes: DataFrame, damping: float, n_blocks: int
) -> DataFrame:
    """Build a serialized sparse transition matrix per source ``block`` and destination block (``home``).

    The layout is CSR-like: ``shares`` holds the damped transition weights, ``columns`` indexes into ``sources``,
    and ``starts`` holds the offset of each of the ``targets``. Links to hubs go in separate output rows.
    """

    def pack_matrix(block_links: pa.Table) -> pa.Table:
        block_links = block_links.sort_by("target")
        sources, columns = np.unique(
            block_links["source"].to_numpy(), return_inverse=True
        )
        targets, starts = np.unique(block_links["target"].to_numpy(), return_index=True)
        arrays = (
            sources,
            columns.astype(np.int32),
            block_links["share"].to_numpy(),
            targets,
            starts.astype(np.int32),
        )
        packed = {name: [values.tobytes()] for name, values in zip(array_names, arrays)}
        return pa.table({**{name: block_links[name][:1] for name in keys}, **packed})

    keys = ("block", "home", "n_parts")
    array_names = ("sources", "columns", "shares", "targets", "starts")
    out_links = links.join(nodes, F.col("source") == F.col("node")).select(
        F.pmod(F.col("id") + F.pmod(F.xxhash64("target"), "n_parts"), n_blocks).alias(
            "block"
        ),
        F.col("id").alias("source"),
        "target",
        (damping * F.col("weight") / F.col("out_weight")).alias("share"),
    )
    indexed_links = out_links.dropna(subset="share").join(
        nodes, F.col("target").eqNullSafe(F.col("node"))
    )
    target_block = F.pmod("id", n_blocks).alias("home")
    return (
        indexed_links.select(
            "block",
            target_block,
            "n_parts",
            "source",
            F.col("id").alias("target"),
            "share",
        )
        .repartition(n_blocks, *keys)
        .groupBy(*keys)
        .applyInArrow(
            pack_matrix,
            ", ".join(
                [
                    *(f"{name} long" for name in keys),
                    *(f"{name} binary" for name in array_names),
                ]
            ),
        )
    )


def _run_pass(state: DataFrame, transitions: DataFrame, n_blocks: int) -> DataFrame:
    """Run one pass of iterations and return each node's value with its history columns."""
    inflows = (
        state.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("n_parts") - 1)))
        .groupBy(F.pmod(F.col("id") + F.col("part"), n_blocks).alias("block"))
        .agg(
            F.collect_list(F.struct("id", (F.col("x0") - 1).alias("flow"))).alias("own")
        )
        .selectExpr("block", "0L AS age", "own.id AS ids", "own.flow AS flows")
    )
    for remaining in range(_ITERATIONS_PER_PASS, 0, -1):
        inflows = _propagate_ranks(
            inflows,
            transitions,
            n_blocks,
            keep_as=remaining if remaining in _HISTORY_COLUMNS else None,
        )
    primary_inflows = (
        inflows.select(
            "block", "age", F.inline(F.arrays_zip("ids", "flows")).alias("id", "flow")
        )
        .filter(F.pmod("id", n_blocks) == F.col("block"))
        .unionByName(state.select("id", "n_parts"), allowMissingColumns=True)
    )
    age_columns = {0: "x0", **_HISTORY_COLUMNS}
    values = (
        (1 + F.sum(F.when(F.col("age") == age, F.col("flow")).otherwise(0))).alias(
            age_columns[age]
        )
        for age in age_columns
    )
    return primary_inflows.groupBy("id").agg(F.max("n_parts").alias("n_parts"), *values)


def _propagate_ranks(
    inflows: DataFrame, transitions: DataFrame, n_blocks: int, keep_as: int | None
) -> DataFrame:
    """Run one PageRank iteration. If ``keep_as`` is set, retain the previous inflows as history with that age."""

    def make_row(block: int, age: int, ids: np.ndarray, flows: np.ndarray) -> pa.Table:
        ids, flows = (
            pa.ListArray.from_arrays([0, len(values)], values)
            for values in (ids, flows.astype(float))
        )
        return pa.table({"block": [block], "age": [age], "ids": ids, "flows": flows})

    def propagate_block(key: tuple, incoming: pa.Table, matrices: pa.Table) -> pa.Table:
        is_current = incoming["age"].to_numpy() == 0
        ids, flows = (
            incoming[name].filter(is_current).combine_chunks().flatten()
            for name in ("ids", "flows")
        )
        ids, indices = np.unique(ids.to_numpy(), return_inverse=True)
        totals = np.bincount(indices, flows.to_numpy())
        snapshot = make_row(key[0].as_py(), keep_as or 0, ids, totals)
        outgoing = [
            snapshot if keep_as else snapshot[:0],
            incoming.filter(~is_current).cast(snapshot.schema),
        ]

        # Append a sentinel so that lookups of nodes with no inflow stay in bounds.
        ids = np.append(ids, np.iinfo(np.int64).max)
        totals = np.append(totals, 0.0)
        for matrix in matrices.to_pylist():
            sources, targets = (
                np.frombuffer(matrix[name], np.int64) for name in ("sources", "targets")
            )
            columns, starts = (
                np.frombuffer(matrix[name], np.int32) for name in ("columns", "starts")
            )
            indices = np.searchsorted(ids, sources)
            values = 1 + totals[indices] * (ids[indices] == sources)
            flows = np.add.reduceat(
                values[columns] * np.frombuffer(matrix["shares"]), starts
            )
            outgoing += [
                make_row((matrix["home"] + part) % n_blocks, 0, targets, flows)
                for part in range(matrix["n_parts"])
            ]
        return pa.concat_tables(outgoing).combine_chunks()

    return cogroup(inflows, transitions, ["block"], n_blocks).applyInArrow(
        propagate_block, _INFLOW_SCHEMA
    )


def _extrapolate_limit(damping: float) -> Column:
    """Estimate the limit of a node's values, assuming geometric convergence (Aitken's delta-squared process).

    Each delta spans two iterations, because the values of two nodes that only link to each other oscillate.
    """
    delta = F.col("x0") - F.col("x2")
    previous_delta = F.col("x2") - F.col("x4")
    rate = F.least(
        F.greatest(F.try_divide(delta, previous_delta), F.lit(0.0)), F.lit(damping**2)
    )
    return F.greatest(F.col("x0") + delta * rate / (1 - rate), F.lit(1.0))


def connected_components(edges: DataFrame, seed: int = 0) -> DataFrame:
    """Assign a ``component`` label to every ``node`` in the edge columns ``a`` and ``b``, ignoring self-loops.

    The graph is contracted until no edge is left (after Łącki, Mirrokni and Włodarczyk, 2018). A pass
    merges nodes into nearby ones with a low hash. That shrinks any graph by a constant fraction on average,
    so even long chains take a logarithmic number of ever cheaper passes. Each label is a node of its component.
    """
    a, b = F.col("a"), F.col("b")
    unique_edges = (
        edges.filter(a != b)
        .select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
        .distinct()
    )
    edges, metrics = materialize_and_measure(unique_edges, most_nodes=2 * F.count("*"))
    if not metrics["most_nodes"]:
        return edges.toDF("node", "component")

    def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
        """Replace each node in ``column`` using ``mapping``, leaving unmapped nodes unchanged."""
        lookup = broadcast_if_small(
            mapping.toDF(column, "target"), metrics["most_nodes"]
        )
        return (
            df.join(lookup, column, "left")
            .withColumn(column, F.coalesce("target", column))
            .select(df.columns)
        )

    def priority(node: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node).alias("hash"), F.col(node).alias("node")
        )

    # Map each node to its min-hash neighbour, or to that neighbour's min-hash neighbour if its hash is lower.
    symmetric_edges = edges.toDF("node", "other").union(edges.select("b", "a"))
    min_neighbours = materialize(
        symmetric_edges.groupBy("node").agg(
            F.min(priority("other"))["node"].alias("near")
        )
    )
    candidates = relabel(
        min_neighbours.withColumn("far", F.col("near")), "far", min_neighbours
    )
    labels = materialize(
        candidates.select(
            "node",
            F.least(priority("near"), priority("far"))["node"].alias("component"),
        )
    )

    contracted = relabel(relabel(edges, "a", labels), "b", labels)
    return relabel(labels, "component", connected_components(contracted, seed + 1))
