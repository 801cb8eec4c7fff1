"""Graph algorithms using iterative joins. Each iteration is materialized to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarnhouse.functions.sql import not_null
from tarnhouse.operators.skew import HotKeys, lookup_join
from tarnhouse.runtime import (
    freeing_intermediates,
    materialize,
    materialize_with_metrics,
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``(src, dst)`` edges with its ``component``.

    The label is an arbitrary node in the component. Each iteration contracts every node into the
    neighbour with the smallest hash and drops self-loops, until no edges remain (Bögeholz, Brand
    and Todor, "In-database connected component analysis", 2020). The graph shrinks geometrically,
    so even long chains converge quickly, and no component has to fit in a single partition.
    """
    with freeing_intermediates() as retain:
        edges = materialize(edges)
        label_stack = []
        while not label_stack or not edges.isEmpty():
            label_stack.append(materialize(_min_neighbour_labels(edges)))
            edges = materialize(_contract_edges(edges, label_stack[-1]))

        labels = label_stack.pop()
        while label_stack:
            next_labels = labels.selectExpr("node AS component", "component AS _later")
            labels = lookup_join(
                label_stack.pop(), next_labels, "component", spread_by="node"
            )
            labels = labels.selectExpr(
                "node", "coalesce(_later, component) AS component"
            )
        return retain(labels)


def _min_neighbour_labels(edges: DataFrame) -> DataFrame:
    rank_expr = "struct(xxhash64({0}) AS rank, {0} AS node)"
    min_endpoint = (
        f"least({rank_expr.format('src')}, {rank_expr.format('dst')}) AS candidate"
    )
    endpoints = edges.selectExpr("explode(array(src, dst)) AS node", min_endpoint)
    return endpoints.groupBy("node").agg(F.expr("min(candidate).node AS component"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    hot_keys = HotKeys(edges, "src", "dst")
    for key, other_key in (("src", "dst"), ("dst", "src")):
        lookup_df = labels.selectExpr(f"node AS {key}", f"component AS {key}_label")
        edges = lookup_join(
            edges, lookup_df, key, "inner", hot_keys=hot_keys, spread_by=other_key
        )
    undirected_edges = edges.selectExpr(
        "least(src_label, dst_label) AS src", "greatest(src_label, dst_label) AS dst"
    )
    return undirected_edges.where("src != dst").distinct()


def resolve_link_chains(links: DataFrame) -> DataFrame:
    """Resolve ``(node, target)`` links, at most one per node, to a target with no outgoing link.

    Returns each node's final ``target``, the number of ``hops`` and whether the chain ``ends``;
    the first two are null if it reaches a cycle. Pointer jumping doubles the distance covered in
    each iteration. If an iteration resolves no new chains, the remaining ones cannot terminate.
    """
    initial_df = links.selectExpr("node", "target", "1L AS hops", "false AS ends")
    chains, metrics = materialize_with_metrics(initial_df, open="count(*)")
    while metrics["open"]:
        next_hops = chains.selectExpr(
            "node AS target", "struct(target, hops, ends) AS onward"
        )
        extended_df = lookup_join(
            chains.where("NOT ends"), next_hops, "target"
        ).selectExpr(
            "node",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ends, true) AS ends",
        )
        prev_metrics = metrics
        chains, metrics = materialize_with_metrics(
            extended_df.unionByName(chains.where("ends")), open="count_if(NOT ends)"
        )
        if metrics == prev_metrics:
            break
    return chains.selectExpr(
        "node",
        "if(ends, target, NULL) AS target",
        "if(ends, hops, NULL) AS hops",
        "ends",
    )


def build_ancestor_closure(hierarchy: DataFrame) -> DataFrame:
    """Return all distinct ``(node, ancestor)`` pairs of a ``(node, parent)`` hierarchy.

    Includes self-pairs. Each iteration doubles the depth covered. Cycles are allowed.
    """
    closure = hierarchy.selectExpr("node", "explode(array(node, parent)) AS ancestor")
    closure = closure.where(not_null("ancestor"))
    metrics = None
    while True:
        next_hops = closure.selectExpr("node AS ancestor", "ancestor AS further")
        joined_df = lookup_join(closure, next_hops, "ancestor", "inner")
        extended_df = joined_df.selectExpr("node", "further AS ancestor")
        prev_metrics = metrics
        closure, metrics = materialize_with_metrics(
            extended_df.distinct(), pairs="count(*)"
        )
        if metrics == prev_metrics:
            return closure
