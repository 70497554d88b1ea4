"""Tests that recommendations scale, processing only a few rows per listener and artist."""

import random
from collections import Counter

import pytest

from playmart.mining import recommend
from playmart.mining.recommend import recommend_artists
from tests.builders import to_multiset, frame
from tests.metering import metered


def test_user_artist_pairs_are_not_reshuffled_every_iteration(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    user_events_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "id DIV 30 AS sp_user_id", "id"
    )
    plays_df = user_events_df.selectExpr(
        "sp_user_id", "pmod(xxhash64(id), 60) * 3 + sp_user_id % 3 AS sp_artist_id"
    )
    with metered(spark) as stages:
        actual = to_multiset(
            recommend_artists(plays_df, k=2, scenes=3).selectExpr(
                "user_id % 3 = artist_id % 3"
            )
        )
    assert actual == {(True,): 2000}
    assert sum(stage.shuffled_bytes for stage in stages) < 150 * 30_000


@pytest.fixture
def scenes_by_last_digit(monkeypatch):
    """Stub clustering to group artists by the last digit of their ID, so scoring can be tested in isolation."""

    def cluster_by_last_digit(memberships, clusters):
        return memberships.groupBy("item").count().selectExpr("*", "int(item % 10)")

    monkeypatch.setattr(recommend, "cluster_items", cluster_by_last_digit)


def test_candidates_are_not_shuffled(spark, configure, scenes_by_last_digit):
    # As in a large warehouse, the top-ranked artists can be broadcast but the full rankings and plays cannot.
    configure({"spark.sql.autoBroadcastJoinThreshold": "16k"})
    plays_df = spark.range(20_000).selectExpr(
        "xxhash64(id DIV 10) AS sp_user_id",
        "pmod(xxhash64(id), 500) * 10 + id % 10 AS sp_artist_id",
    )
    with metered(spark) as stages:
        assert len(recommend_artists(plays_df).collect()) == 2000 * 10
    num_candidates = 2000 * 10 * 10
    assert sum(stage.shuffled_rows for stage in stages) < num_candidates


@pytest.mark.parametrize("stretch", [2, 5, 1000])
def test_recommendations_match_brute_force_scoring(
    spark, monkeypatch, scenes_by_last_digit, stretch
):
    monkeypatch.setattr(recommend, "_RANKS_PER_STRETCH", stretch)
    rng, artists = random.Random(3), range(95)
    history_sizes = [95, 94, 92, 80, 60, 40] + [1, 2, 3, 8, 20] * 8
    artists_by_user = {
        user: set(rng.sample(artists, size)) for user, size in enumerate(history_sizes)
    }
    listener_counts = Counter(
        artist
        for played_artists in artists_by_user.values()
        for artist in played_artists
    )
    cluster_totals = Counter(artist % 10 for artist in listener_counts.elements())
    expected = []
    for user, played_artists in artists_by_user.items():
        user_cluster_counts = Counter(artist % 10 for artist in played_artists)
        scores = {
            artist: max(
                user_cluster_counts[artist % 10]
                / len(played_artists)
                * (listener_counts[artist] / cluster_totals[artist % 10]),
                0.05 * (listener_counts[artist] / listener_counts.total()),
            )
            for artist in set(artists) - played_artists
        }
        top_artists = sorted(scores, key=lambda artist: (-scores[artist], artist))[:4]
        expected += [
            (user, position, artist, scores[artist])
            for position, artist in enumerate(top_artists, start=1)
        ]
    plays_df = frame(
        spark,
        "sp_user_id sp_artist_id",
        [
            (user, artist)
            for user in artists_by_user
            for artist in artists_by_user[user]
        ],
    )
    assert sorted(recommend_artists(plays_df, k=4).collect()) == expected
