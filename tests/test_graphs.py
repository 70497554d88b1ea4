"""Test the graph operators against brute-force reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, permutations

import pytest

from playmart.mining import artists
from playmart.operators import cooccurrence
from playmart.operators.components import connected_components
from playmart.operators.cooccurrence import find_top_cooccurring_items
from playmart.operators.spectral import cluster_items, plan_stage_lengths
from playmart.scratch import materialize
from tests.builders import to_multiset, make_event, make_events_df, frame


def partition(labels):
    groups = defaultdict(set)
    for node, label in labels:
        groups[label].add(node)
    return {frozenset(group) for group in groups.values()}


def test_connected_components_of_long_chain_star_and_isolated_pair(spark):
    chain = random.Random(3).sample(range(300), 300)
    star = range(1000, 1200)
    edges = [
        *pairwise(chain),
        *[(1000, leaf) for leaf in star],
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
        (1, None),
    ]
    components = connected_components(frame(spark, "a b", edges)).collect()
    assert len(components) == 502
    assert partition(components) == {
        frozenset(chain),
        frozenset(star),
        frozenset({2000, 2001}),
    }


def brute_force_companions(memberships, k):
    groups_by_item = defaultdict(set)
    for group, item in memberships:
        groups_by_item[item].add(group)
    candidates_by_item = defaultdict(list)
    for item, other in permutations(groups_by_item, 2):
        shared_count = len(groups_by_item[item] & groups_by_item[other])
        if shared_count >= 2:
            candidates_by_item[item].append(
                (
                    -shared_count,
                    other,
                    shared_count / len(groups_by_item[item] | groups_by_item[other]),
                )
            )
    return {
        (item, rank, other, -negated_count, jaccard): 1
        for item, candidates in candidates_by_item.items()
        for rank, (negated_count, other, jaccard) in enumerate(
            sorted(candidates)[:k], 1
        )
    }


@pytest.mark.parametrize("short_group", [1, 5, 1000])
def test_top_cooccurring_items_are_exact_for_any_group_size_threshold(
    spark, short_group
):
    rng = random.Random(short_group)
    sizes = [80, 70, 30, 30, 12, 12, 12, 8, 8] + [
        rng.randrange(1, 6) for _ in range(80)
    ]
    memberships = [
        (group, item)
        for group, size in enumerate(sizes)
        for item in rng.sample(range(90), size)
    ]
    memberships += memberships[:50]
    top_items_df = find_top_cooccurring_items(
        frame(spark, "group item", memberships), 3, short_group
    )
    assert to_multiset(top_items_df) == brute_force_companions(memberships, 3)


def test_bounds_prune_most_candidate_pairs_in_large_groups(spark, monkeypatch):
    def spy_on_pairs(*args):
        pair_counts.append(generate_pairs(*args).count())
        return generate_pairs(*args)

    pair_counts = []
    generate_pairs = cooccurrence._meetings
    rng = random.Random(1)
    monkeypatch.setattr(cooccurrence, "_meetings", spy_on_pairs)
    memberships = [
        (group, item) for group in range(16) for item in rng.sample(range(600), 300)
    ]
    top_items_df = find_top_cooccurring_items(
        frame(spark, "group item", memberships), 3, short_group=16
    )
    assert to_multiset(top_items_df) == brute_force_companions(memberships, 3)
    assert sum(pair_counts) < 16 * 300**2 / 4


def brute_force_flow_rank(events, iterations):
    plays = {
        (e["user_id"], e["session_id"], e["ts"], e["item_in_session"], e["artist"])
        for e in events
    }
    plays = [play for play in plays if None not in play[:3] and play[4] is not None]
    plays.sort(key=lambda play: [(value is None, value) for value in play])
    edge_weights = Counter(
        (a[4], b[4]) for a, b in pairwise(plays) if a[:2] == b[:2] and a[4] != b[4]
    )
    out_weights = Counter(source for source, _ in edge_weights.elements())
    nodes = {play[4] for play in plays}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_weights[node])
        next_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for (source, target), weight in edge_weights.items():
            next_scores[target] += 0.85 * scores[source] * weight / out_weights[source]
        scores = next_scores
    return scores


def test_artist_pagerank_matches_brute_force(spark):
    rng = random.Random(4)
    events = [
        make_event(
            user_id=rng.choice([1, 2, 3, None]),
            session_id=rng.choice([1, 2, None]),
            ts=rng.choice([None, *range(12)]),
            item_in_session=rng.choice([0, 1, None]),
            artist=rng.choice(["Ava", "Ava", "Ava", "Bo", "bo", "Cy", "", None]),
        )
        for _ in range(200)
    ]
    events += events[:30] + [
        make_event(session_id=1, ts=99, artist="Dead End"),
        make_event(user_id=9, artist="Alone"),
    ]
    scores = dict(
        artists.compute_artist_pagerank(make_events_df(spark, events)).collect()
    )
    assert scores == pytest.approx(brute_force_flow_rank(events, 20), rel=1e-9)
    assert sum(scores.values()) == pytest.approx(1)


def make_session_plays_df(spark, sessions):
    rows = [
        (session_id % 7, session_id, artist)
        for session_id, session in enumerate(sessions)
        for artist in session
    ]
    return frame(spark, "sp_user_id sp_session_id sp_artist_id", rows)


def test_detect_communities_recovers_planted_communities(spark):
    rng = random.Random(5)
    communities = [[f"{letter}{i}" for i in range(15)] for letter in "ABCD"]
    all_artists = [artist for community in communities for artist in community]
    sessions = [
        rng.sample(rng.choice(communities), 5) + [rng.choice(all_artists)]
        for _ in range(400)
    ]
    assignments = artists.detect_communities(
        make_session_plays_df(spark, [*sessions, ["Hermit"]])
    ).collect()
    assert partition((row.artist_id, row.community_id) for row in assignments) == {
        *map(frozenset, [*communities, ["Hermit"]])
    }
    assert {row.community_size for row in assignments} == {1, 15}


def test_clustering_recovers_clusters_with_many_items(spark):
    # Three clusters of 4,000 items. Each group samples five items from one cluster and three from any cluster.
    samples_df = spark.range(0, 240_000, numPartitions=8).selectExpr(
        "id DIV 8 AS group", "id % 8 AS place", "id"
    )
    cluster_expr = "IF(place < 5, group % 3, pmod(xxhash64(id, 1), 3))"
    memberships_df = samples_df.selectExpr(
        "group", f"pmod(xxhash64(id), 4000) * 3 + {cluster_expr} AS item"
    ).distinct()
    assert len(plan_stage_lengths(12_000, 32)) > 1

    label_counts = to_multiset(
        cluster_items(materialize(memberships_df)).selectExpr("cluster", "item % 3")
    )
    (first, _), (second, _), (third, _) = top_counts = label_counts.most_common(3)
    assert (
        {label for label, _ in label_counts}
        == {first[0], second[0], third[0]}
        == {0, 1, 2}
    )
    assert sum(count for _, count in top_counts) > 0.9 * label_counts.total()


def test_clustering_recovers_more_clusters_than_initial_basis_size(spark):
    samples_df = spark.range(0, 24_000, numPartitions=4).selectExpr(
        "id DIV 5 AS group", "id"
    )
    memberships_df = samples_df.selectExpr(
        "group", "pmod(xxhash64(id), 60) * 40 + group % 40 AS item"
    ).distinct()
    label_counts = to_multiset(
        cluster_items(materialize(memberships_df)).selectExpr("cluster", "item % 40")
    )
    assert len(label_counts) == len({cluster for cluster, _ in label_counts}) == 40
