"""Weighted PageRank implemented with iterative joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.joins import join_summary
from playmart.scratch import checkpoint, materialize

_STEPS_PER_CHECKPOINT = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``score`` of each ``node`` after ``iterations`` steps over (source, target, weight) edges.

    Scores start uniform and sum to 1. A node distributes the ``damping`` fraction of its score along its
    outgoing edges, or uniformly to all nodes if it has none; the rest is always distributed uniformly.

    The uniformly distributed score is held by a virtual node with a null ID, whose edges are the average of
    all nodes' edges. Each iteration is then one join and one sum, and needs no global total from the previous one.
    """
    nodes = materialize(nodes)
    num_nodes = nodes.count()
    transitions = materialize(
        _build_transition_weights(nodes, edges, max(num_nodes, 1), damping)
    )
    node_type = nodes.schema["node"].dataType
    scores = nodes.sparkSession.range(1).select(
        F.lit(None).cast(node_type).alias("source"), F.lit(1.0).alias("score")
    )
    for step in range(iterations):
        if step and step % _STEPS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
        contributions = join_summary(transitions, scores, ["source"]).withColumn(
            "score", F.col("score") * F.col("share")
        )
        scores = contributions.groupBy(F.col("target").alias("source")).agg(
            F.sum("score").alias("score")
        )

    scores = checkpoint(scores.withColumnRenamed("source", "node"))
    teleport_mass = scores.filter(F.col("node").isNull()).agg(F.sum("score")).scalar()
    score = F.coalesce("score", F.lit(0.0)) + teleport_mass / num_nodes
    return nodes.join(scores, "node", "left").select("node", score.alias("score"))


def _build_transition_weights(
    nodes: DataFrame, edges: DataFrame, size: int, damping: float
) -> DataFrame:
    """Return the transition probability from each source, including the virtual node, to each target."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    edge_transitions = join_summary(edges, out_weights, ["source"]).select(
        "source", "target", (damping * F.col("weight") / F.col("total")).alias("share")
    )
    teleport_transitions = (
        nodes.toDF("source")
        .join(out_weights, "source", "left")
        .select(
            "source",
            F.when(F.col("total").isNull(), 1.0).otherwise(1 - damping).alias("share"),
        )
    )
    transitions = materialize(
        edge_transitions.unionByName(teleport_transitions, allowMissingColumns=True)
    )
    virtual_transitions = transitions.groupBy("target").agg(
        (F.sum("share") / size).alias("share")
    )
    return transitions.unionByName(virtual_transitions, allowMissingColumns=True)
