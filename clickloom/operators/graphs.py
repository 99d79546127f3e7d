"""Iterative graph algorithms implemented with joins and aggregations.

Nodes have a `node` column, and edges have `source` and `target`. Each pass checkpoints its state
to shared storage, so query plans stay short and a lost executor costs at most one pass. The
loops run until convergence, with no iteration limit.
"""

from collections.abc import Sequence
from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from clickloom.operators.counting import with_share
from clickloom.operators.joins import lookup_join
from clickloom.sources.folders import materialize, scratch_folder

RANK_STEPS_PER_PASS = 6
BFS_HOPS_PER_PASS = 4

# Unlike plain iteration, extrapolation is not guaranteed to converge, so later passes skip it.
EXTRAPOLATION_PASSES = 12


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 4e-4
) -> DataFrame:
    """Compute each node's PageRank `score`, with relative error at most about twice `tolerance`.

    Edges must have a `weight` and no self-loops. The iteration solves `mass = 1 + damping * inflow`,
    whose solution is proportional to PageRank even with dangling nodes. Once a step changes no
    mass by more than `tolerance`, the relative error of every mass is within `tolerance`.

    Each pass ends with reduced rank extrapolation over its iterates (Sidi 2008), which roughly
    halves the number of steps needed.
    """
    if nodes.isEmpty():
        return nodes.withColumn("score", lit(1.0))

    mass_cols = [f"mass_{n}" for n in range(RANK_STEPS_PER_PASS + 1)]
    prior_masses = [
        expr(f"max(if(source = target, {name}, NULL)) AS {name}") for name in mass_cols
    ]
    deltas = [
        col(next_col) - col(prev_col) for prev_col, next_col in pairwise(mass_cols)
    ]

    with scratch_folder(nodes.sparkSession) as scratch:
        transitions = with_share(edges, "weight", ["source"], "share").drop("weight")
        links = scratch.keep(
            transitions.unionByName(_self_loops(nodes).withColumn("share", lit(0.0)))
        )
        state = nodes.withColumn(mass_cols[0], lit(1.0))
        for pass_index in count():
            for n, (prev_col, next_col) in enumerate(pairwise(mass_cols), start=1):
                inflow = F.sum(col("share") * col(prev_col))
                state = _send_messages(state, links).agg(
                    *prior_masses[:n], (1 + damping * inflow).alias(next_col)
                )
            state = scratch.keep(state)

            mass, residual = col(mass_cols[-1]), deltas[-1]
            if pass_index < EXTRAPOLATION_PASSES:
                weights = _solve_extrapolation_weights(state, deltas)
                mass = sum(
                    weight * col(name) for weight, name in zip(weights, mass_cols[1:])
                )
                residual = sum(weight * delta for weight, delta in zip(weights, deltas))
            total_mass, max_residual = state.select(
                F.sum(mass), F.max(F.abs(residual))
            ).first()
            if max_residual <= tolerance:
                break
            state = state.select("node", mass.alias(mass_cols[0]))
        return materialize(state.select("node", (mass / total_mass).alias("score")))


def shortest_paths(nodes: DataFrame, edges: DataFrame, root: str) -> DataFrame:
    """Return the BFS `depth` and predecessor (`previous`) of each node reachable from `root`.

    Ties are broken by the smallest predecessor.
    """
    with scratch_folder(nodes.sparkSession) as scratch:
        links = scratch.keep(edges.select("source", "target").union(_self_loops(nodes)))
        root_route = struct(
            lit(0).alias("depth"), lit(None).cast("string").alias("previous")
        )
        state = nodes.filter(col("node") == root).select(
            "node", root_route.alias("route")
        )
        extended_route = struct(
            (col("route.depth") + 1).alias("depth"), col("source").alias("previous")
        )
        candidate_route = when(col("source") == col("target"), col("route")).otherwise(
            extended_route
        )
        for hops in count(BFS_HOPS_PER_PASS, BFS_HOPS_PER_PASS):
            for _ in range(BFS_HOPS_PER_PASS):
                state = _send_messages(state, links).agg(
                    F.min(candidate_route).alias("route")
                )
            state = scratch.keep(state)
            if state.filter(col("route.depth") == hops).isEmpty():
                break
        return materialize(state.select("node", "route.*"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with its `component`, identified by a member node.

    Each pass assigns a new pseudo-random node order, merges each node into the minimum within two
    hops, and continues on the contracted graph. This collapses a star in one pass and shrinks any
    graph by a constant factor, so the number of passes is logarithmic in the graph size.
    """
    with scratch_folder(edges.sparkSession) as scratch:
        label_maps: list[DataFrame] = []
        while not label_maps or not edges.isEmpty():
            label_maps.append(
                scratch.keep(_min_label_within_two_hops(edges, seed=len(label_maps)))
            )
            edges = scratch.keep(_contract_edges(edges, label_maps[-1]))

        components = label_maps.pop()
        for labels in reversed(label_maps):
            final_labels = components.toDF("component", "final")
            components = lookup_join(labels, final_labels, ["component"]).select(
                "node", coalesce("final", "component").alias("component")
            )
        return materialize(components)


def _solve_extrapolation_weights(
    state: DataFrame, deltas: Sequence[Column]
) -> list[float]:
    """Solve for weights that sum to 1 and minimize the norm of the weighted sum of `deltas`."""
    dot_products = array(*(array(*(F.sum(a * b) for b in deltas)) for a in deltas))
    gram = np.array(state.select(dot_products).first()[0])
    ridge = (1e-13 * gram.trace() or 1.0) * np.eye(len(deltas))
    weights = np.linalg.solve(gram + ridge, np.ones(len(deltas)))
    return (weights / weights.sum()).tolist()


def _self_loops(nodes: DataFrame) -> DataFrame:
    """Build a self-loop for each node, so that it retains its state without a second join."""
    return nodes.select(col("node").alias("source"), col("node").alias("target"))


def _send_messages(state: DataFrame, links: DataFrame) -> GroupedData:
    """Send each node's state along its outgoing links and group the messages by target node."""
    messages = lookup_join(
        links, state.withColumnRenamed("node", "source"), ["source"], "inner"
    )
    return messages.groupBy(col("target").alias("node"))


def _min_label_within_two_hops(edges: DataFrame, seed: int) -> DataFrame:
    # Expand each edge into a link in each direction and a self-loop at each endpoint.
    endpoints = edges.select(array("source", "target").alias("ends"))
    links = endpoints.select(explode("ends").alias("source"), "ends").select(
        "source", explode("ends").alias("target")
    )
    sort_key = struct(xxhash64("source", lit(seed)), col("source").alias("component"))
    one_hop_labels = links.groupBy(col("target").alias("node")).agg(
        F.min(sort_key).alias("first")
    )
    return _send_messages(one_hop_labels, links).agg(
        F.min("first")["component"].alias("component")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("source", "target"):
        edges = lookup_join(
            edges, labels.toDF(endpoint, f"{endpoint}_group"), [endpoint]
        )
    label_cols = ("source_group", "target_group")
    return (
        edges.select(
            least(*label_cols).alias("source"), greatest(*label_cols).alias("target")
        )
        .filter(col("source") != col("target"))
        .distinct()
    )
