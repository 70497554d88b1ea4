"""Test initialization of the k-nearest-neighbour graph."""

import numpy as np

from playmart.llm import neighbour_graph
from playmart.llm.frames import stored
from playmart.llm.neighbour_graph import nn_descent


def test_initial_edges_let_nn_descent_converge_with_few_iterations_and_candidates(
    spark, monkeypatch
):
    matrix = np.random.default_rng(8).normal(size=(4000, 48))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    candidate_list_counts = []
    original_offers = neighbour_graph._offers

    def offers_spy(*args):
        candidate_lists_df = stored(original_offers(*args))
        candidate_list_counts.append(candidate_lists_df.count())
        return candidate_lists_df

    monkeypatch.setattr(neighbour_graph, "_offers", offers_spy)
    monkeypatch.setattr(neighbour_graph, "_POOLS_PER_GROUP", 100)
    nodes_df = spark.createDataFrame(
        list(enumerate(matrix.tolist())), "node long, vector array<double>"
    )
    edges = nn_descent(nodes_df).toArrow()
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    kth_best_scores = np.sort(scores, axis=1)[:, -24]
    sources = edges["node"].to_numpy()
    targets = edges["neighbour"].to_numpy()
    assert (
        len(edges) == 24 * 4000
        and np.mean(scores[sources, targets] >= kth_best_scores[sources]) > 0.9
    )
    assert len(candidate_list_counts) <= 2 and max(candidate_list_counts) < 15 * 4000
