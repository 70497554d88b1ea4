"""Artist relationships derived from shared names, session co-occurrence and play order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.components import connected_components
from playmart.operators.cooccurrence import find_top_cooccurring_items
from playmart.operators.joins import join_summary
from playmart.operators.pagerank import pagerank
from playmart.operators.spectral import cluster_items
from playmart.reports.sessions import with_previous_event
from playmart.scratch import materialize


def group_artist_identities(records: DataFrame) -> DataFrame:
    """Group artist ids that are transitively linked by shared names, since the logs cannot distinguish them.

    A group is identified by its smallest id. Each id is linked only to the smallest id for each of its
    names, so a placeholder name shared by many ids produces a star graph rather than all pairwise edges.
    """
    names = materialize(
        records.filter(F.col("artist_id").isNotNull())
        .select("artist_id", F.nullif("artist_name", F.lit("")).alias("name"))
        .distinct()
    )
    valid_names = names.filter(F.col("name").isNotNull())
    edges = join_summary(
        valid_names,
        valid_names.groupBy("name").agg(F.min("artist_id").alias("first_id")),
        ["name"],
    )
    components = connected_components(
        edges.select("artist_id", "first_id").toDF("a", "b")
    )
    labelled = names.join(
        components.toDF("artist_id", "component"), "artist_id", "left"
    ).withColumn("component", F.coalesce("component", "artist_id"))
    groups = labelled.groupBy("component").agg(
        F.min("artist_id").alias("group_id"),
        F.count_distinct("artist_id").alias("group_size"),
        F.count_distinct("name").alias("group_names"),
    )
    return join_summary(
        labelled.select("artist_id", "component").distinct(), groups, ["component"]
    ).drop("component")


def compute_artist_pagerank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over logged artist names, using transitions between artists within a session as edges."""
    transitions = materialize(
        with_previous_event(events, ["artist"])
        .groupBy(
            F.col("previous.artist").alias("source"), F.col("artist").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )
    artists = transitions.select(F.col("target").alias("node")).distinct()
    return pagerank(
        artists, transitions.filter(F.col("source") != F.col("target")), iterations
    ).toDF("artist", "score")


def find_similar_artists(plays: DataFrame, k: int = 5) -> DataFrame:
    """Return each artist's top ``k`` co-occurring artists by shared sessions, requiring at least two."""
    similar_artists = find_top_cooccurring_items(_to_session_memberships(plays), k)
    return similar_artists.toDF(
        "artist_id", "position", "similar_artist_id", "shared_sessions", "jaccard"
    )


def detect_communities(
    plays: DataFrame, num_communities: int | None = None
) -> DataFrame:
    """Cluster played artists into genre-like communities by session co-occurrence.

    A community is identified by the id of its most-heard artist. ``shared_sessions`` counts the sessions in
    which an artist co-occurs with another; an artist with none forms a singleton community. The number of
    communities is inferred from the data unless ``num_communities`` is given.
    """
    memberships = materialize(_to_session_memberships(plays).distinct())
    shared_sessions = (
        memberships.groupBy("group").count().filter(F.col("count") > 1).select("group")
    )
    clustered = materialize(
        cluster_items(
            materialize(
                join_summary(memberships, shared_sessions, ["group"], "left_semi")
            ),
            num_communities,
        )
    )
    communities = clustered.groupBy("cluster").agg(
        F.min(F.struct(-F.col("groups"), "item"))["item"].alias("community_id"),
        F.count("*").alias("community_size"),
    )
    assignments = join_summary(clustered, communities, ["cluster"])
    return (
        memberships.select("item")
        .distinct()
        .join(assignments, "item", "left")
        .select(
            F.col("item").alias("artist_id"),
            F.coalesce("community_id", "item").alias("community_id"),
            F.coalesce("community_size", F.lit(1)).alias("community_size"),
            F.coalesce("groups", F.lit(0)).alias("shared_sessions"),
        )
    )


def _to_session_memberships(plays: DataFrame) -> DataFrame:
    return plays.select(
        F.struct("sp_user_id", "sp_session_id").alias("group"),
        F.col("sp_artist_id").alias("item"),
    )
