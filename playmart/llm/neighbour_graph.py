"""Build a k-nearest-neighbour graph with NN-descent (Dong, Charikar and Li, WWW 2011), using joins.

A neighbour of a neighbour is likely to be a neighbour. In each iteration, every node's forward and reverse neighbours
are joined with their vectors and collected into a pool, where they are compared pairwise. Pool size is bounded, so
hub nodes with a high in-degree do not cause skew.

Initial edges come from cells of similar vectors (see :mod:`playmart.llm.neighbour_cells`). With random initialization,
larger graphs would need more and more iterations, in which nearly every pool produces candidates for each member.

Pools are processed in groups to reduce shuffle volume. Each vector is shuffled to a group once, however many of its
pools use it. A node's edges, or all of its candidates from one group, are shuffled as a single row.
"""

import itertools
from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.frames import (
    ddl_to_arrow_schema,
    to_record_batch,
    to_list_array,
    bytes_to_matrix,
    stored,
)
from playmart.llm.neighbour_cells import iter_top_k_candidates, assign_to_pools
from playmart.scratch import delete_materialized, discarding_scratch

# A node's adjacency list, sorted by descending score. "fresh" flags the newly added edges.
_ADJACENCY_SCHEMA = (
    "node long, neighbours array<long>, scores array<float>, fresh array<boolean>"
)
# Maximum pools per group, reduced if the members' vectors would exceed _ELEMENTS_PER_GROUP elements in total.
_POOLS_PER_GROUP = 4096
_ELEMENTS_PER_GROUP = 1 << 25
_POOL_BATCH_SIZE = 128
# Maximum new candidates per node from one pool in one iteration; later iterations find the rest.
_NUM_CANDIDATES = 3
# Initial edges per node from one cell; the node's other cells supply the rest.
_NUM_INITIAL_CANDIDATES = 8
# Existing neighbours are tracked by short hash tags, reseeded each iteration so that collisions do not persist.
_NUM_HASH_TAGS = 1024


def nn_descent(nodes: DataFrame, degree: int = 24, settled: float = 0.05) -> DataFrame:
    """Return edges (``node``, ``neighbour``, ``score``) to each node's approximate top ``degree`` by inner product.

    ``nodes`` must have unique ``node`` ids and non-zero, finite ``vector`` arrays of equal length. Iteration stops
    once the fraction of new edges is at most ``settled``. This always converges because an edge is only replaced by
    a better one. Scores have half precision and are only meant for ranking edges.
    """
    num_nodes, greatest, dimensions = nodes.agg(
        F.count("*"), F.max(_max_abs_value("vector")), F.max(F.size("vector"))
    ).first()
    pool_size = 2 * degree + 2
    pools_per_group = min(
        _POOLS_PER_GROUP, ceil(_ELEMENTS_PER_GROUP / (pool_size * (dimensions or 1)))
    )
    with discarding_scratch():
        quantized = F.arrow_udf(
            _quantize_to_float16, "struct<direction binary, scale float>"
        )("vector", F.lit(greatest or 1.0))
        vectors = stored(
            nodes.select("node", quantized.alias("packed")).select("node", "packed.*")
        )

        pools = assign_to_pools(vectors, num_nodes, dimensions or 1, degree)
        adjacency = stored(
            _merge_adjacency_lists(_generate_initial_candidates(pools, degree), degree)
        )

        for iteration in itertools.count(1) if num_nodes > pool_size else ():
            neighbour_tags = F.transform(
                "neighbours", lambda neighbour: _hash_tag(neighbour, iteration)
            ).alias("held")
            min_score, tag = F.get("scores", degree - 1).alias("floor"), _hash_tag(
                "node", iteration
            ).alias("tag")
            members = vectors.join(adjacency, "node", "left").select(
                *vectors.columns, min_score, neighbour_tags, tag
            )
            pool_assignments = add_reverse_edges(
                _explode_edges(adjacency),
                degree,
                F.xxhash64("node", "neighbour", F.lit(iteration)),
            )
            candidates = _offers(
                pool_assignments,
                members,
                ceil(num_nodes / pools_per_group),
                _NUM_CANDIDATES,
                degree,
            )
            existing = adjacency.withColumn(
                "fresh", F.array_repeat(F.lit(False), F.size("neighbours"))
            )
            previous, adjacency = adjacency, stored(
                _merge_adjacency_lists(candidates.union(existing), degree)
            )
            delete_materialized(previous)
            if (
                adjacency.agg(F.sum(F.size(F.array_remove("fresh", False)))).first()[0]
                <= settled * degree * num_nodes
            ):
                break
        return stored(_explode_edges(adjacency), keep=True)


def add_reverse_edges(edges: DataFrame, degree: int, order_by: Column) -> DataFrame:
    """Return all edges, plus the reverse of each node's first ``degree`` incoming edges, ranked by ``order_by``."""
    row_number = F.row_number().over(
        Window.partitionBy("neighbour").orderBy(order_by, "node")
    )
    top_incoming = edges.withColumn("number", row_number).filter(
        F.col("number") <= degree
    )
    return edges.select("node", "neighbour").union(
        top_incoming.select("neighbour", "node")
    )


def _explode_edges(adjacency: DataFrame) -> DataFrame:
    return adjacency.select(
        "node", F.inline(F.arrays_zip("neighbours", "scores"))
    ).toDF("node", "neighbour", "score")


def _hash_tag(node: str | Column, iteration: int) -> Column:
    return F.pmod(F.xxhash64(node, F.lit(iteration)), F.lit(_NUM_HASH_TAGS)).cast(
        "short"
    )


def _max_abs_value(vector: str) -> Column:
    return F.greatest(F.array_max(vector), -F.array_min(vector))


def _quantize_to_float16(vectors: pa.Array, greatest: pa.Array) -> pa.Array:
    """Quantize each vector to float16 values in [-1, 1], with a scale factor relative to the global maximum."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    magnitudes = np.abs(matrix).max(axis=1)
    directions = pa.array(
        [row.tobytes() for row in (matrix / magnitudes[:, None]).astype(np.float16)]
    )
    scales = pa.array((magnitudes / greatest.to_numpy()).astype(np.float32))
    return pa.StructArray.from_arrays([directions, scales], ["direction", "scale"])


def _generate_initial_candidates(pools: DataFrame, degree: int) -> DataFrame:
    """Return each node's nearest neighbours within each of its pools. Random pools supply up to the full ``degree``."""
    arrow_schema = ddl_to_arrow_schema(_ADJACENCY_SCHEMA)

    def find_pool_neighbours(pool: pa.Table) -> pa.Table:
        k = (
            degree
            if pool["cell"][0].as_py() < 0
            else min(degree, _NUM_INITIAL_CANDIDATES)
        )
        nodes = pool["node"].to_numpy()
        batches = [
            _select_top_neighbours(
                nodes[rows],
                nodes[candidates],
                scores,
                np.ones(len(rows), bool),
                k,
                arrow_schema,
            )
            for rows, candidates, scores in iter_top_k_candidates(_dequantize(pool), k)
            if len(rows)
        ]
        return pa.Table.from_batches(batches, arrow_schema)

    return pools.groupBy("cell", "part").applyInArrow(
        find_pool_neighbours, _ADJACENCY_SCHEMA
    )


def _dequantize(members: pa.Table) -> np.ndarray:
    return (
        bytes_to_matrix(members["direction"], np.float16)
        * members["scale"].to_numpy()[:, None]
    )


def _offers(
    seats: DataFrame, members: DataFrame, groups: int, most: int, degree: int
) -> DataFrame:
    """Return the top ``degree`` candidates per node and pool group. ``seats`` holds the (pool, node) assignments."""
    arrow_schema = ddl_to_arrow_schema(_ADJACENCY_SCHEMA)

    def find_group_candidates(
        assignments: pa.Table, member_table: pa.Table
    ) -> pa.Table:
        nodes, candidates, scores = _local_join(
            assignments, member_table.sort_by("node"), most
        )
        return pa.Table.from_batches(
            [
                _select_top_neighbours(
                    nodes,
                    candidates,
                    scores,
                    np.ones(len(nodes), bool),
                    degree,
                    arrow_schema,
                )
            ]
        )

    seats = seats.toDF("pool", "node").withColumn(
        "group", F.pmod(F.xxhash64("pool"), F.lit(groups))
    )
    group_members = seats.select("group", "node").distinct().join(members, "node")
    # Re-alias the columns with toDF, or Spark treats those with shared lineage on both sides as ambiguous.
    left, right = (
        df.toDF(*df.columns).groupBy("group") for df in (seats, group_members)
    )
    return left.cogroup(right).applyInArrow(find_group_candidates, _ADJACENCY_SCHEMA)


def _local_join(seats: pa.Table, members: pa.Table, most: int) -> list[np.ndarray]:
    """Find up to ``most`` top candidates per pool member that are not yet its neighbours and beat its worst edge.

    ``members`` must be sorted by node. Returns parallel arrays of nodes, candidates and scores.
    """
    nodes = members["node"].to_numpy()
    pool_indices = np.unique(seats["pool"].to_numpy(), return_inverse=True)[1]
    assignment_keys = np.sort(
        pool_indices * len(nodes) + np.searchsorted(nodes, seats["node"].to_numpy())
    )
    pool_indices, member_indices = np.divmod(
        assignment_keys[_is_run_start(assignment_keys)], len(nodes)
    )
    positions = _positions_within_runs(pool_indices)
    pool_members = np.full((pool_indices[-1] + 1, positions.max() + 1), -1)
    pool_members[pool_indices, positions] = member_indices

    matrix = _dequantize(members)
    min_scores = members["floor"].fill_null(-np.inf).to_numpy()
    tags = members["tag"].to_numpy()
    neighbour_tags = members["held"].combine_chunks()
    results = []
    for rows in np.split(
        pool_members, range(_POOL_BATCH_SIZE, len(pool_members), _POOL_BATCH_SIZE)
    ):
        vectors = matrix[rows]
        scores = vectors @ vectors.transpose(0, 2, 1)
        scores += np.where(rows < 0, -np.inf, 0).astype(np.float32)[:, None, :]
        scores[:, np.arange(rows.shape[1]), np.arange(rows.shape[1])] = -np.inf
        scores[_has_edge_to_tag(neighbour_tags, tags, rows)] = -np.inf
        for _ in range(min(most, rows.shape[1])):
            best_positions = scores.argmax(axis=2)[:, :, None]
            best_scores = np.take_along_axis(scores, best_positions, axis=2)[:, :, 0]
            np.put_along_axis(scores, best_positions, -np.inf, axis=2)
            is_better = (rows >= 0) & (best_scores > min_scores[rows])
            candidate_rows = np.take_along_axis(rows, best_positions[:, :, 0], axis=1)
            results.append(
                (
                    nodes[rows[is_better]],
                    nodes[candidate_rows[is_better]],
                    best_scores[is_better],
                )
            )
    return [np.concatenate(chunks) for chunks in zip(*results)]


def _has_edge_to_tag(
    neighbour_tags: pa.Array, tags: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Return a mask per pool in ``rows`` of whether each member already has a neighbour with each candidate's tag."""
    tag_lists = neighbour_tags.take(np.maximum(rows, 0).ravel())
    has_tag = np.zeros((rows.size, _NUM_HASH_TAGS), bool)
    has_tag[
        tag_lists.value_parent_indices().to_numpy(), tag_lists.flatten().to_numpy()
    ] = True
    return np.take_along_axis(
        has_tag.reshape(*rows.shape, _NUM_HASH_TAGS), tags[rows][:, None, :], axis=2
    )


def _merge_adjacency_lists(adjacency: DataFrame, degree: int) -> DataFrame:
    """Merge each node's adjacency lists into one, keeping the top ``degree`` edges."""
    sorted_by_node = adjacency.repartition("node").sortWithinPartitions("node")
    return sorted_by_node.mapInArrow(
        partial(_merge_sorted_batches, degree, ddl_to_arrow_schema(_ADJACENCY_SCHEMA)),
        _ADJACENCY_SCHEMA,
    )


def _merge_sorted_batches(
    degree: int, layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Merge batches sorted by node. Only the last node's merged list is carried over, which keeps memory bounded."""
    carryover = []
    for batch in filter(len, batches):
        adjacency = pa.concat_batches([*carryover, batch.cast(layout)])
        nodes = (
            adjacency["node"]
            .take(adjacency["neighbours"].value_parent_indices())
            .to_numpy()
        )
        neighbours, scores, is_new = (
            column.flatten().to_numpy(zero_copy_only=False)
            for column in adjacency.columns[1:]
        )
        merged = _select_top_neighbours(
            nodes, neighbours, scores, is_new, degree, layout
        )
        yield merged.slice(0, len(merged) - 1)
        carryover = [merged.slice(len(merged) - 1)]
    yield from carryover


def _select_top_neighbours(
    nodes: np.ndarray,
    neighbours: np.ndarray,
    scores: np.ndarray,
    is_new: np.ndarray,
    degree: int,
    layout: pa.Schema,
) -> pa.RecordBatch:
    """Select each node's top ``degree`` distinct neighbours; ties go to the smaller id. Existing edges are not new."""
    node_indices, neighbour_indices = (
        np.unique(ids, return_inverse=True)[1] for ids in (nodes, neighbours)
    )
    edge_keys = node_indices * len(neighbours) + neighbour_indices
    order = np.argsort(2 * edge_keys + is_new)
    edge_starts = np.flatnonzero(_is_run_start(edge_keys[order]))
    unique_rows, scores = order[edge_starts], np.maximum.reduceat(
        scores[order], edge_starts
    )
    ranked = np.lexsort((-scores, node_indices[unique_rows]))
    ranked = ranked[_positions_within_runs(node_indices[unique_rows]) < degree]
    top_rows = unique_rows[ranked]
    node_starts = np.flatnonzero(_is_run_start(nodes[top_rows]))
    list_columns = [
        to_list_array(values, np.append(node_starts, len(top_rows)))
        for values in (neighbours[top_rows], scores[ranked], is_new[top_rows])
    ]
    return to_record_batch([nodes[top_rows[node_starts]], *list_columns], layout)


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


def _positions_within_runs(values: np.ndarray) -> np.ndarray:
    positions = np.arange(len(values))
    return positions - np.maximum.accumulate(positions * _is_run_start(values))
