"""Test graph-based approximate nearest-neighbour search against brute force."""

from dataclasses import replace

import numpy as np
import pytest

from playmart.llm import neighbour_graph, neighbour_search, plans
from playmart.llm.neighbour_graph import nn_descent
from playmart.llm.neighbour_search import NeighbourIndex
from tests.llm.corpus import read_sample_rows, with_conflicting_columns


def brute_force_knn(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    neighbours_by_query = {}
    for query_id in query_ids:
        scores = (matrix * np.array(vectors[query_id], np.float64)).sum(axis=1)
        top_k_indices = [i for i in np.lexsort((ids, -scores)) if ids[i] != query_id][
            :k
        ]
        neighbours_by_query[query_id] = [
            (int(ids[i]), scores[i]) for i in top_k_indices
        ]
    return neighbours_by_query


def collect_neighbours_by_query(df):
    neighbours_by_query = {}
    for row in sorted(df.collect()):
        neighbours_by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def compute_recall(actual, expected):
    return np.mean(
        [
            len(dict(actual[query_id]).keys() & dict(top_k).keys()) / len(top_k)
            for query_id, top_k in expected.items()
        ]
    )


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def test_plan_meets_recall_target_with_exact_scores(spark, data_root):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_sample_rows(data_root, "embeddings", "sf0.1")
    }
    actual = collect_neighbours_by_query(
        plans.compute_nearest_neighbours(spark, str(data_root / "sf0.1"))
    )
    assert (
        compute_recall(
            actual,
            brute_force_knn(
                vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
            ),
        )
        >= 0.95
    )
    for query_id, neighbours in actual.items():
        assert np.allclose(
            [
                score - np.dot(vectors[query_id], vectors[vec_id])
                for vec_id, score in neighbours
            ],
            0,
            atol=1e-12,
        )


def test_maintains_recall_with_varying_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(1500, 12)) * rng.lognormal(0, 0.5, (1500, 1)) * 1e30
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    embeddings_df = make_embeddings_df(spark, list(vectors.items()))
    actual = collect_neighbours_by_query(
        NeighbourIndex.build(embeddings_df).search(
            embeddings_df.filter("vec_id % 20 = 0"), beam=60
        )
    )
    assert (
        compute_recall(actual, brute_force_knn(vectors, range(0, 1500, 20), 20)) >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_vectors = {
        -4: [1.0, 0.0],
        2: [1.0, 0.0],
        3: [1.0, 5.0],
        5: [-1.0, 1.0],
        9: [1.0, 0.0],
    }
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    embeddings = [
        *list(valid_vectors.items())[:-1],
        (9, [1.0]),
        (3, valid_vectors[3]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 20),
    ]
    embeddings = with_conflicting_columns(
        make_embeddings_df(spark, embeddings), "vector", "node"
    )
    assert collect_neighbours_by_query(
        NeighbourIndex.build(embeddings).search(embeddings)
    ) == brute_force_knn(valid_vectors, valid_vectors, 20)


def test_empty_input_returns_no_neighbours(spark):
    embeddings_df = make_embeddings_df(spark, [])
    assert NeighbourIndex.build(embeddings_df).search(embeddings_df).isEmpty()


def test_widens_beam_until_recall_target_is_met(spark):
    vectors = dict(enumerate(np.random.default_rng(2).normal(size=(600, 32)).tolist()))
    embeddings_df = make_embeddings_df(spark, list(vectors.items()))
    index = NeighbourIndex.build(embeddings_df, degree=6, settled=0.35)
    queries_df = embeddings_df.filter("vec_id % 20 = 0")
    expected = brute_force_knn(vectors, range(0, 600, 20), 10)
    assert (
        compute_recall(
            collect_neighbours_by_query(
                index.search(queries_df, k=10, beam=20, min_recall=0)
            ),
            expected,
        )
        < 0.85
    )
    assert (
        compute_recall(
            collect_neighbours_by_query(index.search(queries_df, k=10, beam=20)),
            expected,
        )
        >= 0.9
    )


def test_disconnected_graph_falls_back_to_exact_search(spark):
    vectors = dict(
        enumerate(
            np.random.default_rng(3)
            .integers(1, 99, size=(40, 8))
            .astype(float)
            .tolist()
        )
    )
    vectors = {7 * vec_id + vec_id % 3: vector for vec_id, vector in vectors.items()}
    embeddings_df = make_embeddings_df(spark, list(vectors.items()))
    index = NeighbourIndex.build(embeddings_df)
    disconnected_index = replace(
        index, adjacency=index.nodes.selectExpr("node", "array(node) AS neighbours")
    )
    with pytest.warns(UserWarning, match="exactly"):
        assert collect_neighbours_by_query(
            disconnected_index.search(embeddings_df, k=10)
        ) == brute_force_knn(vectors, vectors, 10)


def test_nn_descent_converges_only_when_no_two_hop_neighbour_is_better(spark):
    angles = np.random.default_rng(4).uniform(0, 2 * np.pi, 400)
    matrix = np.column_stack(
        [np.cos(angles), np.sin(angles), np.cos(9 * angles), np.sin(9 * angles)]
    )
    nodes_df = spark.createDataFrame(
        list(enumerate(matrix.tolist())), "node long, vector array<double>"
    )
    edges = np.array(
        sorted(
            nn_descent(nodes_df, degree=5, settled=0)
            .select("node", "neighbour")
            .collect()
        )
    )
    neighbours = edges[:, 1].reshape(400, 5)
    scores = matrix @ matrix.T
    improvable = [
        any(
            scores[node, candidate] > scores[node, neighbour_ids].min() + 0.01
            for candidate in {*neighbours[neighbour_ids].flat} - {node, *neighbour_ids}
        )
        for node, neighbour_ids in enumerate(neighbours)
    ]
    # A node whose in-degree exceeds ``degree`` only sees a subset of its reverse neighbours in each iteration.
    assert np.mean(improvable) < 0.01


def test_graph_is_independent_of_pool_grouping_and_arrow_batch_size(
    spark, configure, monkeypatch
):
    # Equal-magnitude components produce exact scores and many ties.
    matrix = np.random.default_rng(5).choice([-1.0, 1.0], size=(150, 24))
    nodes_df = spark.createDataFrame(
        list(enumerate(matrix.tolist(), -70)), "node long, vector array<double>"
    )
    baseline_edges = sorted(nn_descent(nodes_df, degree=4, settled=0.3).collect())
    monkeypatch.setattr(neighbour_graph, "_POOLS_PER_GROUP", 7)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    assert (
        sorted(nn_descent(nodes_df, degree=4, settled=0.3).collect()) == baseline_edges
    )
    assert (
        len(
            {
                (node, neighbour)
                for node, neighbour, _ in baseline_edges
                if node != neighbour
            }
        )
        == 4 * 150
    )
    assert all(
        score == matrix[node + 70] @ matrix[neighbour + 70]
        for node, neighbour, score in baseline_edges
    )


def test_search_meets_recall_target_scoring_under_20_percent_of_vectors(
    spark, monkeypatch
):
    matrix = np.random.default_rng(6).normal(size=(6000, 6))
    vectors = dict(
        enumerate((matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).tolist())
    )
    requested_counts = []
    fetched_counts = []
    original_scored = neighbour_search._scored

    def scored_spy(requests_df, nodes_df, *args):
        requested_counts.append(
            requests_df.selectExpr("sum(coalesce(array_size(nodes), 6000))").first()[0]
            or 0
        )
        fetched_counts.append(nodes_df.count())
        return original_scored(requests_df, nodes_df, *args)

    monkeypatch.setattr(neighbour_search, "_scored", scored_spy)
    embeddings_df = make_embeddings_df(spark, list(vectors.items()))
    query_ids = range(0, 6000, 1500)
    actual = collect_neighbours_by_query(
        NeighbourIndex.build(embeddings_df, degree=16).search(
            embeddings_df.filter("vec_id % 1500 = 0"), beam=24
        )
    )
    assert compute_recall(actual, brute_force_knn(vectors, query_ids, 20)) >= 0.9
    assert (
        0 < sum(requested_counts) / len(query_ids) < len(vectors) / 5
        and max(fetched_counts) < len(vectors) / 5
    )


def test_low_fanout_hop_shuffles_vectors_once_regardless_of_query_count(
    spark, monkeypatch
):
    vectors = dict(enumerate(np.random.default_rng(7).normal(size=(1100, 3)).tolist()))
    replication_factors = []
    original_scored = neighbour_search._scored

    def scored_spy(requests_df, nodes_df, limit, num_blocks, num_query_batches):
        replication_factors.append(num_query_batches)
        return original_scored(
            requests_df, nodes_df, limit, num_blocks, num_query_batches
        )

    monkeypatch.setattr(neighbour_search, "_scored", scored_spy)
    embeddings_df = make_embeddings_df(spark, list(vectors.items()))
    actual = collect_neighbours_by_query(
        NeighbourIndex.build(embeddings_df).search(embeddings_df, k=5, beam=40)
    )
    assert (
        set(replication_factors) == {1}
        and compute_recall(actual, brute_force_knn(vectors, vectors, 5)) >= 0.9
    )
