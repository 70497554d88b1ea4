"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (a, b) with a representative node of its ``component``.

    In every step each node merges into the neighbour with the smallest hash, itself included. That
    shrinks the graph by a constant factor, so even a long chain takes only logarithmically many steps.
    Nodes with no edge to another node are omitted.
    """
    edges = _deduplicate_edges(edges)
    mappings = []
    for step in count():
        if edges.isEmpty():
            break
        mapping = _find_merge_targets(edges, step)
        mappings.append(mapping)
        lookups = [
            mapping.select(
                F.col("node").alias(side), F.col("component").alias(f"new_{side}")
            )
            for side in "ab"
        ]
        edges = _deduplicate_edges(
            edges.join(lookups[0], "a")
            .join(lookups[1], "b")
            .select("new_a", "new_b")
            .toDF("a", "b")
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = mapping.join(labels.toDF("component", "final"), "component", "left")
        labels = resolved.select(
            "node", F.coalesce("final", "component").alias("component")
        )
    return labels


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    normalized = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    return materialize(normalized.toDF("a", "b").distinct())


def _find_merge_targets(edges: DataFrame, step: int) -> DataFrame:
    a, b = (
        F.struct(F.xxhash64(F.lit(step), side).alias("hash"), F.col(side).alias("id"))
        for side in "ab"
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(a, b).alias("target")
    )
    return materialize(
        candidates.groupBy("node").agg(F.min("target")["id"].alias("component"))
    )
