"""Test vector propagation over group memberships partitioned into blocks."""

import numpy as np
import pytest

from playmart.operators import blocked_groups
from playmart.operators.blocked_groups import BlockedGroups
from playmart.operators.spectral import cluster_items
from playmart.scratch import materialize
from tests.builders import to_multiset, frame
from tests.metering import metered


@pytest.mark.parametrize(
    "long_group", [0, 6, 100], ids=["all_long", "some_long", "none_long"]
)
def test_single_pass_matches_two_matrix_products(spark, monkeypatch, long_group):
    monkeypatch.setattr(blocked_groups, "_LONG_GROUP", long_group)
    incidence = (np.random.default_rng(1).random((30, 20)) < 0.3) | np.eye(
        30, 20, dtype=bool
    )
    memberships_df = frame(spark, "group item", np.argwhere(incidence).tolist())
    blocked = BlockedGroups(
        memberships_df, int(incidence.sum()), {"group": 2.0, "item": 3.0}
    )
    vectors_df = blocked.items.selectExpr(
        "key", "CAST(array(item, 1) AS array<float>) AS vector"
    )
    actual = dict(
        blocked.passed(vectors_df, 2, "double")
        .join(blocked.items, "key")
        .select("item", "vector")
        .collect()
    )
    group_means = (
        incidence
        @ np.column_stack([np.arange(20), np.ones(20)])
        / (incidence.sum(axis=1) + 2)[:, None]
    )
    expected = incidence.T @ group_means / (incidence.sum(axis=0) + 3)[:, None]
    assert np.allclose([actual[item] for item in range(20)], expected, rtol=1e-12)


def test_clustering_does_not_shuffle_a_vector_per_membership(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    samples_df = spark.range(0, 60_000, numPartitions=4).selectExpr(
        "id DIV 3 AS group", "id"
    )
    memberships_df = materialize(
        samples_df.selectExpr(
            "group", "pmod(xxhash64(id), 50) * 3 + group % 3 AS item"
        ).distinct()
    )
    with metered(spark) as stages:
        label_counts = to_multiset(
            cluster_items(memberships_df, 3).selectExpr("cluster", "item % 3")
        )
    assert sorted(label_counts.values()) == [50, 50, 50]
    assert sum(stage.shuffled_bytes for stage in stages) < 100 * 60_000


@pytest.mark.parametrize(
    "long_group", [0, 60, 1000], ids=["all_long", "one_long", "none_long"]
)
def test_multiple_passes_over_mixed_group_sizes_match_matrix_powers(
    spark, monkeypatch, long_group
):
    monkeypatch.setattr(blocked_groups, "_LONG_GROUP", long_group)
    incidence = np.random.default_rng(2).random((60, 80)) < np.outer(
        np.linspace(0.1, 1, 60), np.linspace(0.05, 1, 80)
    )
    incidence[0] = True
    memberships_df = frame(spark, "group item", np.argwhere(incidence).tolist())
    blocked = BlockedGroups(
        memberships_df, int(incidence.sum()), {"group": 2.0, "item": 3.0}
    )
    vectors_df = blocked.items.selectExpr(
        "key", "CAST(array(item, 1) AS array<float>) AS vector"
    )
    rows = (
        blocked.passed(vectors_df, 2, "double", passes=3)
        .select("entry.*", "previous", "vector")
        .collect()
    )
    items, group_counts, previous_vectors, final_vectors = map(
        np.array, zip(*sorted(rows))
    )
    transition = (incidence / (incidence.sum(axis=0) + 3)).T @ (
        incidence / (incidence.sum(axis=1) + 2)[:, None]
    )
    assert (items.tolist(), group_counts.tolist()) == (
        list(range(80)),
        incidence.sum(axis=0).tolist(),
    )
    assert np.allclose(
        previous_vectors,
        transition @ transition @ np.column_stack([np.arange(80), np.ones(80)]),
        rtol=1e-6,
        atol=0,
    )
    assert np.allclose(final_vectors, transition @ previous_vectors, rtol=1e-12, atol=0)


def test_large_groups_do_not_shuffle_a_vector_per_member(spark, configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(blocked_groups, "_LONG_GROUP", 1000)
    memberships_df = materialize(
        spark.range(15_000).selectExpr("id % 3 AS group", "id DIV 3 AS item")
    )
    blocked = BlockedGroups(memberships_df, 15_000, {"group": 1.0, "item": 1.0})
    vectors_df = blocked.items.selectExpr(
        "key", "transform(sequence(1, 32), axis -> float(hash(item, axis))) AS vector"
    )
    with metered(spark) as stages:
        assert len(blocked.passed(vectors_df, 32, "double").collect()) == 5000
    # Each vector is shuffled three times: to its item partition, then to a block and back to be returned as `previous`.
    assert sum(stage.shuffled_bytes for stage in stages) < 3.5 * 5000 * 32 * 4
    assert sum(stage.shuffled_rows for stage in stages) < 1.1 * 5000
