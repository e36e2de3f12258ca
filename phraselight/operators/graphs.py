"""Algorithms on undirected graphs, given as DataFrames of edges between the nodes `a` and `b`.

Each iteration is a join and an aggregation. State is checkpointed to scratch storage, which keeps
query plans short and limits recomputation after an executor failure to part of a few iterations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from phraselight.operators.joins import HASH_ROW_BYTES, LookupTable, JoinProbe, lookup
from phraselight.storage.scratch import materialize, materialize_and_aggregate

_ITERATIONS_PER_WRITE = 5
_NODE_BYTES = HASH_ROW_BYTES + 8


def page_rank(edges: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Return each `node` with its `strength` (sum of `n` over its edges) and PageRank `weight`.

    Weights are initialized uniformly and always sum to 1.
    """
    nodes, directed_edges = _index_graph(edges)
    n_nodes = max(nodes.rows.count(), 1)
    outgoing = JoinProbe(directed_edges, ["a"])
    strength = F.sum("n").alias("strength")
    ranks = directed_edges.groupBy("a").agg(
        strength, F.lit(1 / n_nodes).alias("weight")
    )
    for iteration in range(1, iterations + 1):
        unit_ranks = ranks.select(
            "a", (F.col("weight") / F.col("strength")).alias("per_unit")
        )
        contributions = outgoing.join(
            LookupTable(unit_ranks, n_nodes * _NODE_BYTES), "inner"
        )
        weight = (1 - damping) / n_nodes + damping * F.sum(
            F.col("n") * F.col("per_unit")
        )
        ranks = contributions.groupBy(F.col("b").alias("a")).agg(
            strength, weight.alias("weight")
        )
        if iteration % _ITERATIONS_PER_WRITE == 0:
            ranks = materialize(ranks)
    return lookup(ranks, nodes, ["a"]).select("node", "strength", "weight")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with the numeric ID of its connected `component`."""
    nodes, directed_edges = _index_graph(edges.select("a", "b"))
    return lookup(_find_component_roots(directed_edges), nodes, ["a"]).select(
        "node", F.col("parent").alias("component")
    )


def label_components_by_min_node(edges: DataFrame) -> DataFrame:
    """Return each integer `node` with the smallest node reachable from it as `component`."""
    return _find_component_roots(
        materialize(edges.select(_explode_bidirectional_edges()))
    ).toDF("node", "component")


def _find_component_roots(directed_edges: DataFrame) -> DataFrame:
    """Return each node `a` with the smallest node in its component as `parent`.

    Implements FastSV (Zhang, Azad and Hu, 2020). Each node points to a parent. Hooking points nodes
    and their parents to the minimum grandparent among the neighbors, and shortcutting halves the
    paths, so even a long chain converges in a logarithmic number of iterations.
    """
    outgoing = JoinProbe(directed_edges, ["a"])
    parents, (n_nodes,) = materialize_and_aggregate(
        directed_edges.groupBy("a").agg(F.min(F.least("a", "b")).alias("parent")),
        [F.count("*").alias("n")],
    )

    def to_node_table(df: DataFrame, *columns: str) -> LookupTable:
        return LookupTable(df.toDF(*columns), n_nodes * _NODE_BYTES)

    while True:
        ancestors = lookup(
            parents,
            to_node_table(parents, "parent", "grandparent"),
            ["parent"],
            "inner",
        )
        candidates = outgoing.join(
            to_node_table(ancestors.select("a", "grandparent"), "a", "offer"), "inner"
        )
        candidates = lookup(
            candidates, to_node_table(parents, "b", "parent"), ["b"], "inner"
        )
        hooks = candidates.select(F.explode(F.array("b", "parent")).alias("a"), "offer")
        shortcuts = ancestors.select("a", F.col("grandparent").alias("offer"), "parent")
        updated_parents, (n_changed,) = materialize_and_aggregate(
            shortcuts.unionByName(hooks, allowMissingColumns=True)
            .groupBy("a")
            .agg(F.min("offer").alias("parent"), F.min("parent").alias("former")),
            [F.expr("sum(IF(parent < former, 1, 0)) AS n_moved")],
        )
        parents = updated_parents.drop("former")
        if not n_changed:
            return parents


def _index_graph(edges: DataFrame) -> tuple[LookupTable, DataFrame]:
    """Return a table mapping each `node` to an ID `a`, and the bidirectional edges between IDs."""
    edges = materialize(edges)
    distinct_nodes = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    nodes = LookupTable.of(
        distinct_nodes.withColumn("a", F.monotonically_increasing_id())
    )
    for endpoint in ("a", "b"):
        node_ids = nodes.renamed("node", endpoint)
        edges = lookup(
            edges.withColumnRenamed(endpoint, "node"), node_ids, ["node"]
        ).drop("node")
    return nodes, materialize(
        edges.select(_explode_bidirectional_edges(), *edges.drop("a", "b").columns)
    )


def _explode_bidirectional_edges() -> Column:
    return F.expr("inline(array(struct(a, b), struct(b AS a, a AS b)))")
