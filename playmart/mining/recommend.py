"""Recommend artists that a listener has not played yet."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.operators.ordering import sort_into_partitions, with_row_number_per_key
from playmart.operators.ranking import get_top_per_group
from playmart.operators.spectral import cluster_items
from playmart.scratch import materialize

# Fallback cluster that contains every artist and has a small fixed weight for every user.
_GLOBAL_CLUSTER_ID = -1
_GLOBAL_CLUSTER_WEIGHT = 0.05
# Played ranks are collected in fixed-size buckets, which bounds array size even for a user who has played every artist.
_RANKS_PER_STRETCH = 1 << 16


def recommend_artists(
    plays: DataFrame, k: int = 10, scenes: int | None = None
) -> DataFrame:
    """Recommend the top ``k`` unplayed artists for each user, best first, or all of them if fewer remain.

    Artists are clustered by their listeners. An artist's score is the cluster's share of the user's artists
    times the artist's share of the cluster's listeners. The ranking within a cluster is therefore the same
    for all users, and a user's top ``k`` in it are the first ``k`` ranks they have not played. This avoids
    a cross join of users with the whole catalogue. The number of clusters is inferred from the data unless
    ``scenes`` is given.
    """
    user_artists = materialize(
        plays.select("sp_user_id", "sp_artist_id")
        .toDF("user_id", "artist_id")
        .distinct()
    )
    clustered = cluster_items(user_artists.toDF("group", "item"), scenes).toDF(
        "artist_id", "listeners", "scene"
    )
    artists = materialize(
        clustered.withColumn(
            "scene", F.explode(F.array("scene", F.lit(_GLOBAL_CLUSTER_ID)))
        )
    )

    cluster_totals = materialize(
        artists.groupBy("scene").agg(F.sum("listeners").alias("scene_listeners"))
    )
    ranked = with_row_number_per_key(
        sort_into_partitions(artists, ["scene", F.desc("listeners"), "artist_id"]),
        ["scene"],
        "rank",
    )
    rankings = materialize(
        ranked.join(cluster_totals, "scene").select(
            "scene",
            "rank",
            "artist_id",
            (F.col("listeners") / F.col("scene_listeners")).alias("popularity"),
        )
    )

    user_window = Window.partitionBy("user_id")
    share = F.col("played") / F.max("played").over(user_window)
    affinity = F.when(
        F.col("scene") == _GLOBAL_CLUSTER_ID, _GLOBAL_CLUSTER_WEIGHT
    ).otherwise(share)
    unplayed = _find_top_unplayed_ranks(user_artists.join(rankings, "artist_id"), k)
    affinities = materialize(
        unplayed.select("user_id", "scene", affinity.alias("taste"), "ranks")
    )
    # Most users share the same top-ranked candidates. Materialized separately, these are small enough to broadcast.
    candidate_ranks = affinities.select(
        "scene", F.explode("ranks").alias("rank")
    ).distinct()
    candidates = materialize(rankings.join(candidate_ranks, ["scene", "rank"]))

    # Any cluster's k-th candidate score is a lower bound for the user's top k, so prune lower scores before ranking.
    score = F.col("taste") * F.col("popularity")
    kth_candidates = affinities.withColumn("rank", F.get("ranks", k - 1)).join(
        candidates, ["scene", "rank"], "left"
    )
    with_threshold = kth_candidates.select(
        *affinities.columns,
        F.coalesce(F.max(score).over(user_window), F.lit(0.0)).alias("bar"),
    )
    scored = (
        with_threshold.withColumn("rank", F.explode("ranks"))
        .join(candidates, ["scene", "rank"])
        .filter(score >= F.col("bar"))
        .groupBy("user_id", "artist_id")
        .agg(F.max(score).alias("score"))
    )
    top_k = get_top_per_group(scored, ["user_id"], [F.desc("score"), "artist_id"], k)
    return top_k.select("user_id", "position", "artist_id", "score")


def _find_top_unplayed_ranks(played: DataFrame, k: int) -> DataFrame:
    """Return the count of ``played`` ranks and the first ``k`` unplayed ``ranks`` for each user and cluster.

    The returned ranks may exceed the number of artists in the cluster.
    """

    def get_leading_ranks(bucket: Column, length: Column) -> Column:
        start = bucket * _RANKS_PER_STRETCH
        return F.sequence(start + 1, start + F.least(length, F.lit(_RANKS_PER_STRETCH)))

    def get_unplayed_ranks(bucket: Column) -> Column:
        return F.coalesce(
            F.try_element_at("touched", bucket), get_leading_ranks(bucket, F.lit(k))
        )

    keys = ["user_id", "scene", "stretch"]
    bucketed = played.selectExpr(
        "user_id", "scene", "rank", f"(rank - 1) DIV {_RANKS_PER_STRETCH} AS stretch"
    )
    # Repartition before aggregating so that ranks are shuffled as scalars rather than single-element arrays.
    played_ranks = (
        bucketed.repartition(*keys)
        .groupBy(*keys)
        .agg(F.collect_list("rank").alias("taken"))
    )
    unplayed_ranks = F.slice(
        F.array_except(
            get_leading_ranks(F.col("stretch"), F.size("taken") + k), "taken"
        ),
        1,
        k,
    )
    buckets = played_ranks.select(
        *keys, F.size("taken").alias("played"), unplayed_ranks.alias("free")
    ).repartition("user_id")
    user_clusters = buckets.groupBy("user_id", "scene").agg(
        F.sum("played").alias("played"),
        F.map_from_entries(F.collect_list(F.struct("stretch", "free"))).alias(
            "touched"
        ),
    )
    buckets_to_scan = F.sequence(
        F.lit(0).cast("long"), F.size("touched") + k // _RANKS_PER_STRETCH
    )
    ranks = F.slice(F.flatten(F.transform(buckets_to_scan, get_unplayed_ranks)), 1, k)
    return user_clusters.select("user_id", "scene", "played", ranks.alias("ranks"))
