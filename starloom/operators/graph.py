"""Connected components for entity resolution."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    lit,
    size,
    sort_array,
    xxhash64,
)

from starloom.operators import kernels
from starloom.operators.joins import lookup
from starloom.sources.scratch import materialize


def star_edges(df: DataFrame, node_col: str, match_cols: Sequence[str]) -> DataFrame:
    """Build edges ``a, b`` from each node to the minimum node id with the same ``match_cols`` values.

    A group of n nodes produces n - 1 edges rather than one for every pair.
    """
    hubs = (
        df.groupBy(*match_cols)
        .agg(F.min(node_col).alias("b"), F.max(node_col).alias("_last"))
        .filter("b < _last")
    )
    return (
        lookup(df, hubs, match_cols, "inner")
        .select(col(node_col).alias("a"), "b")
        .filter("a != b")
    )


def _contract_edges(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node with the ``roots`` of its local components, at most one per chunk of edges.

    Edges are partitioned by their higher-ranked endpoint, so every node merges at least with its lowest-ranked
    neighbour. The result is correct for any partitioning, so Spark is free to split skewed partitions. Sorting
    ensures that a task retried after executor loss produces the same chunks and the same roots.
    """
    ranked = edges.select(
        "a",
        "b",
        *[xxhash64(endpoint, lit(seed)).alias(f"rank_{endpoint}") for endpoint in "ab"],
    )
    rebalanced = ranked.withColumn("meeting", greatest("rank_a", "rank_b")).hint(
        "rebalance", "meeting"
    )
    sorted_edges = rebalanced.sortWithinPartitions("meeting", "a", "b").drop("meeting")
    local_roots = sorted_edges.mapInArrow(
        kernels.local_roots, "node bigint, root bigint"
    )
    return local_roots.groupBy("node").agg(
        sort_array(collect_set("root")).alias("roots")
    )


def connected_components(
    nodes: DataFrame, edges: DataFrame, min_id_col: str, size_col: str
) -> DataFrame:
    """Add each component's minimum node id (``min_id_col``) and size (``size_col``) to the single-column ``nodes``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020) with a union-find inside each task. Each
    iteration replaces nodes with their local roots, reducing the node count by a constant factor without adding
    edges, so even a long chain converges in a logarithmic number of iterations.
    """
    mappings = []
    for seed in count():
        mapping = materialize(_contract_edges(edges, seed))
        mappings.append(mapping.select("node", get("roots", 0).alias("root")))
        unmerged = mapping.filter(size("roots") > 1)
        if unmerged.isEmpty():
            break
        edges = (
            unmerged.select(explode("roots").alias("a"), get("roots", 0).alias("b"))
            .filter("a != b")
            .distinct()
        )

    labels = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        joined = lookup(mapping, labels.toDF("root", "final_root"), ["root"])
        labels = joined.select("node", coalesce("final_root", "root").alias("root"))
    if len(mappings) > 1:
        labels = materialize(labels)

    (node_col,) = nodes.columns
    components = materialize(
        labels.groupBy("root").agg(
            F.min("node").alias(min_id_col), F.count("*").alias(size_col)
        )
    )
    connected_nodes = lookup(labels, components, ["root"]).select(
        col("node").alias(node_col), min_id_col, size_col
    )
    return nodes.join(connected_nodes, node_col, "left").select(
        node_col,
        coalesce(min_id_col, node_col).alias(min_id_col),
        coalesce(size_col, lit(1)).alias(size_col),
    )
