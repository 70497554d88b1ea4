"""Approximate nearest neighbour search by inner product, using beam search over an NN-descent graph.

All queries traverse the graph together, one hop per iteration. Each hop joins the queries' frontiers (their best
unexpanded nodes) with the adjacency lists, and routes the resulting candidates for scoring to the blocks that store
their vectors. Neither the graph nor the vectors are ever broadcast or collected.
"""

import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.frames import (
    ddl_to_arrow_schema,
    to_record_batch,
    to_list_array,
    stored,
)
from playmart.llm.neighbour_graph import add_reverse_edges, nn_descent
from playmart.operators.bloom import apply_bloom_filter
from playmart.scratch import delete_materialized, discarding_scratch

# Approximate sizes: vector components per block, and node ids plus query components per batch of a block's requests.
_ELEMENTS_PER_BLOCK = 1 << 21
_ELEMENTS_PER_BATCH = 1 << 22
_NUM_ENTRY_NODES = 4
_MIN_IMPROVEMENT = 0.002
_REQUEST_SCHEMA = (
    "query_id long, vector array<double>, floor double, block long, nodes array<long>"
)
# Sorting a beam in ascending order puts the nearest node first and breaks ties by node id.
_BEAM_TYPE = "array<struct<distance double, node long>>"


@dataclass(frozen=True)
class NeighbourIndex:
    """Graph index where identical vectors share a ``node`` (their smallest id); ``rows`` maps ``vec_id`` to node."""

    rows: DataFrame
    nodes: DataFrame
    adjacency: DataFrame
    dimensions: int

    @classmethod
    def build(
        cls, embeddings_df: DataFrame, degree: int = 24, settled: float = 0.05
    ) -> "NeighbourIndex":
        """Build an index over ``embeddings_df`` (``vec_id``, ``embedding``).

        Rows are dropped if the id is null, or if the vector is null, empty, all zero, or has a null or non-finite
        component. Shorter vectors are zero-padded to the longest. Rows are deduplicated by id, keeping the
        lexicographically smallest vector. Other columns are ignored, and searching an empty index returns no
        rows.
        """
        dimensions = (
            _clean_embeddings(embeddings_df, None)
            .agg(F.max(F.size("vector")))
            .first()[0]
            or 1
        )
        with discarding_scratch():
            vectors_df = stored(_clean_embeddings(embeddings_df, dimensions))
            nodes_df = stored(
                vectors_df.groupBy("vector").agg(F.min("vec_id").alias("node")),
                keep=True,
            )
            id_to_node_df = stored(
                vectors_df.join(nodes_df, "vector").select("vec_id", "node"), keep=True
            )
            edges_df = add_reverse_edges(
                nn_descent(nodes_df, degree, settled), degree, F.desc("score")
            )
            edges_df = edges_df.union(nodes_df.select("node", "node"))
            adjacency_df = edges_df.groupBy("node").agg(
                F.collect_set("neighbour").alias("neighbours")
            )
            return cls(
                id_to_node_df, nodes_df, stored(adjacency_df, keep=True), dimensions
            )

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        beam: int = 320,
        min_recall: float = 0.93,
        sample_size: int = 200,
    ) -> DataFrame:
        """Find the ``k`` nearest rows for each of ``queries`` (``vec_id``, ``embedding``), excluding self-matches.

        Columns: ``query_id``, ``rank`` (1-based), ``vec_id``, and ``score``, the inner product of the original
        vectors in double precision. Ties are broken by the smaller id. Invalid queries produce no rows.

        Each query keeps its best ``beam`` nodes and finishes once all of them are expanded. The required beam
        width depends on the data, so recall is measured against brute force on ``sample_size`` queries. While
        it is below ``min_recall``, the beam width doubles and all queries resume. If recall stops improving, the
        true neighbours are unreachable in the graph, so the method warns and falls back to exact search.
        """
        beam = max(beam, k + 1)
        with discarding_scratch():
            # Each query starts from a few fixed entry nodes, plus its own node if its vector is indexed.
            entry_nodes = [
                row.node
                for row in self.nodes.orderBy(F.xxhash64("node"))
                .limit(_NUM_ENTRY_NODES)
                .collect()
            ]
            start_nodes = F.array_compact(
                F.array_append(F.lit(entry_nodes).cast("array<long>"), F.col("node"))
            )
            state_df = _clean_embeddings(queries, self.dimensions).join(
                self.nodes, "vector", "left"
            )
            state_df = state_df.select(
                F.col("vec_id").alias("query_id"), "vector", start_nodes.alias("open")
            )
            state_df = stored(state_df.withColumn("beam", F.array().cast(_BEAM_TYPE)))
            ground_truth_df, recall = (
                self._brute_force(state_df, k + 1, sample_size),
                -1.0,
            )
            while True:
                state_df = self._walk(state_df, beam)
                is_hit = F.array_contains(
                    F.slice("beam.node", 1, k + 1), F.col("node")
                ).cast("int")
                prev_recall, recall = (
                    recall,
                    ground_truth_df.join(state_df, "query_id")
                    .agg(F.avg(is_hit))
                    .first()[0],
                )
                if recall is None or recall >= min_recall:
                    top_nodes_df = state_df.select(
                        "query_id", F.inline(F.slice("beam", 1, k + 1))
                    )
                    break
                if recall < prev_recall + _MIN_IMPROVEMENT:
                    warnings.warn(
                        f"Recall stays at {recall:.3f}, so the search is done exactly",
                        stacklevel=2,
                    )
                    top_nodes_df = self._exactly(state_df, k + 1)
                    break
                state_df, beam = (
                    state_df.withColumn("open", F.col("beam.node")),
                    2 * beam,
                )

            members_df = _top_k_per_key(self.rows, "node", ["vec_id"], k + 1).drop(
                "rank"
            )
            matches_df = (
                top_nodes_df.join(members_df, "node")
                .filter("vec_id != query_id")
                .withColumn("score", 0.0 - F.col("distance"))
            )
            nearest_df = _top_k_per_key(
                matches_df, "query_id", [F.desc("score"), "vec_id"], k
            )
            return stored(
                nearest_df.select("query_id", "rank", "vec_id", "score"), keep=True
            )

    @discarding_scratch()
    def _walk(self, state_df: DataFrame, beam: int) -> DataFrame:
        """Run hops until all queries finish. Whenever half have finished, exclude those from later hops."""
        num_nodes, avg_degree = self.adjacency.agg(
            F.count("*"), F.avg(F.size("neighbours"))
        ).first()
        blocks = self._blocks(num_nodes)
        is_active = F.size("open") > 0
        finished_dfs = []
        while True:
            num_queries, num_active, frontier_size = state_df.agg(
                F.count("*"), F.count_if(is_active), F.sum(F.size("open"))
            ).first()
            if not num_active:
                return stored(
                    reduce(DataFrame.unionByName, finished_dfs, state_df), keep=True
                )
            prev_state_df = state_df
            if 2 * num_active <= num_queries:
                finished_dfs.append(stored(state_df.filter(~is_active)))
                state_df = state_df.filter(is_active)
            # Each request batch replicates the vectors, so use only as many batches as a block's requests need.
            num_edges = frontier_size * avg_degree
            queries_per_block = num_active / ceil(blocks / beam)
            num_batches = ceil(
                (num_edges / blocks + queries_per_block * self.dimensions)
                / _ELEMENTS_PER_BATCH
            )
            state_df = stored(
                self._hop(state_df, beam, blocks, num_batches, num_edges < num_nodes)
            )
            delete_materialized(prev_state_df)

    def _blocks(self, nodes: int) -> int:
        return _next_prime(ceil(nodes * self.dimensions / _ELEMENTS_PER_BLOCK))

    def _exactly(self, state_df: DataFrame, count: int) -> DataFrame:
        """Return the exact ``count`` nearest nodes per query by scoring every query batch against every block."""
        blocks = self._blocks(self.nodes.count())
        block_id = F.explode(
            F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1))
        ).alias("block")
        null_filters = F.lit(None).cast("double").alias("floor"), F.lit(None).cast(
            "array<long>"
        ).alias("nodes")
        requests_df = state_df.select("query_id", "vector", block_id, *null_filters)
        num_batches = ceil(
            state_df.count() * (self.dimensions + 2 * count) / _ELEMENTS_PER_BATCH
        )
        scored_df = _scored(requests_df, self.nodes, count, blocks, num_batches)
        candidates_df = scored_df.select("query_id", F.inline("found"))
        return _top_k_per_key(
            candidates_df, "query_id", ["distance", "node"], count
        ).drop("rank")

    def _brute_force(
        self, state_df: DataFrame, count: int, sample_size: int
    ) -> DataFrame:
        """Return the exact ``count`` nearest nodes for up to ``sample_size`` queries, used only to measure recall."""
        is_sampled = (
            F.pmod(
                F.xxhash64("query_id"),
                F.lit(max(1, state_df.count() // max(sample_size, 1))),
            )
            == 0
        )
        sample = (
            state_df.filter(is_sampled)
            .select("query_id", "vector")
            .orderBy("query_id")
            .limit(sample_size)
            .collect()
        )
        query_ids = np.array([row.query_id for row in sample], np.int64)
        query_matrix = np.array([row.vector for row in sample]).reshape(
            len(sample), self.dimensions
        )
        schema = "query_id long, node long, score double"
        scorer = partial(
            _top_k_per_batch,
            query_ids,
            query_matrix,
            count,
            ddl_to_arrow_schema(schema),
        )
        scored_df = self.nodes.mapInArrow(scorer, schema)
        return stored(
            _top_k_per_key(
                scored_df, "query_id", [F.desc("score"), "node"], count
            ).select("query_id", "node")
        )

    def _hop(
        self, state_df: DataFrame, beam: int, blocks: int, lots: int, prefilter: bool
    ) -> DataFrame:
        """Expand each frontier by one hop. With fewer edges than nodes, ``prefilter`` shuffles only target vectors."""
        frontier_df = state_df.select("query_id", F.explode("open").alias("node")).join(
            self.adjacency, "node"
        )
        targets_df = frontier_df.select(F.explode("neighbours").alias("node"))
        vectors_df = (
            apply_bloom_filter(self.nodes, targets_df, ["node"])
            if prefilter
            else self.nodes
        )
        reached_df = frontier_df.groupBy("query_id").agg(
            F.flatten(F.collect_list("neighbours")).alias("reached")
        )
        min_score = (0.0 - F.get("beam", beam - 1)["distance"]).alias("floor")
        candidates_df = state_df.join(reached_df, "query_id").select(
            "query_id", "vector", min_score, "reached", "beam.node"
        )
        requests_df = candidates_df.mapInArrow(
            partial(_route_requests, blocks, ddl_to_arrow_schema(_REQUEST_SCHEMA)),
            _REQUEST_SCHEMA,
        )
        scored_df = _scored(requests_df, vectors_df, beam, blocks, lots)
        results_df = scored_df.groupBy("query_id").agg(
            F.flatten(F.collect_list("found")).alias("found")
        )
        merged_beam = F.slice(
            F.sort_array(F.concat("beam", F.coalesce("found", F.array()))), 1, beam
        )
        updated_df = state_df.join(results_df, "query_id", "left").withColumn(
            "merged", merged_beam
        )
        next_frontier = F.array_except("merged.node", "beam.node")
        return updated_df.select(
            "query_id",
            "vector",
            next_frontier.alias("open"),
            F.col("merged").alias("beam"),
        )


def _scored(
    requests: DataFrame, nodes: DataFrame, most: int, blocks: int, lots: int
) -> DataFrame:
    """Score requests per block, salting them into ``lots`` batches and replicating the vectors to split hot blocks."""
    requests = requests.withColumn("lot", F.pmod(F.xxhash64("query_id"), F.lit(lots)))
    salt = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lots - 1)))
    vectors_df = nodes.withColumns(
        {"block": F.pmod("node", F.lit(blocks)), "lot": salt}
    )

    def score_group(request_table: pa.Table, vector_table: pa.Table) -> pa.Table:
        return _score_requests(
            request_table if len(vector_table) else request_table.slice(0, 0),
            vector_table,
            most,
        )

    cogrouped = requests.groupBy("block", "lot").cogroup(
        vectors_df.groupBy("block", "lot")
    )
    return cogrouped.applyInArrow(score_group, f"query_id long, found {_BEAM_TYPE}")


def _clean_embeddings(embeddings_df: DataFrame, dimensions: int | None) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    valid_df = embeddings_df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    if dimensions is None:
        return valid_df.select(vector.alias("vector"))
    padded = F.slice(
        F.concat(vector, F.array_repeat(F.lit(0.0), dimensions - F.size(vector))),
        1,
        dimensions,
    )
    return valid_df.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(padded).alias("vector")
    )


def _top_k_per_key(
    df: DataFrame, key: str, order_by: list[str | Column], count: int
) -> DataFrame:
    """Return the top ``count`` rows per key with their ``rank``; Spark prunes the rest before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= count)


def _next_prime(minimum: int) -> int:
    """Return a prime modulus, which distributes ids evenly even if they are all multiples of a round number."""
    return next(
        n
        for n in range(max(minimum, 7), 2 * minimum + 8)
        if all(n % d for d in range(2, int(n**0.5) + 1))
    )


def _to_numpy_arrays(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return list(column.to_numpy(zero_copy_only=False))


def _route_requests(
    blocks: int, layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each query's candidate nodes, drop those already in its beam, and group the rest by block."""
    for batch in batches:
        for row_idx, (candidates, beam_nodes) in enumerate(
            zip(_to_numpy_arrays(batch[3]), _to_numpy_arrays(batch[4]))
        ):
            nodes = np.sort(candidates)
            nodes = nodes[
                np.append(True, np.diff(nodes) != 0) & ~np.isin(nodes, beam_nodes)
            ]
            nodes = nodes[np.argsort(nodes % blocks, kind="stable")]
            block_ids, offsets = np.unique(nodes % blocks, return_index=True)
            query_columns = [
                column.take(np.full(len(block_ids), row_idx))
                for column in batch.columns[:3]
            ]
            yield to_record_batch(
                [
                    *query_columns,
                    block_ids,
                    to_list_array(nodes, np.append(offsets, len(nodes))),
                ],
                layout,
            )


def _top_k_per_batch(
    query_ids: np.ndarray,
    queries: np.ndarray,
    count: int,
    layout: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in (batch.sort_by("node") for batch in batches):
        scores = queries @ np.stack(_to_numpy_arrays(batch["vector"])).T
        top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        nodes = batch["node"].to_numpy()[top_indices]
        scores = np.take_along_axis(scores, top_indices, axis=1)
        yield to_record_batch(
            [np.repeat(query_ids, top_indices.shape[1]), nodes.ravel(), scores.ravel()],
            layout,
        )


def _score_requests(requests: pa.Table, block: pa.Table, beam: int) -> pa.Table:
    """Return each request's top ``beam`` nodes scoring at least ``floor``. Null ``nodes`` selects the whole block."""
    distances = [np.zeros(0)]
    top_nodes = [np.zeros(0, np.int64)]
    if len(requests):
        block = block.sort_by("node")
        ids = block["node"].to_numpy()
        vectors = np.stack(_to_numpy_arrays(block["vector"]))
        min_scores = requests["floor"].fill_null(-np.inf).to_numpy()
        for query, min_score, nodes in zip(
            _to_numpy_arrays(requests["vector"]),
            min_scores,
            _to_numpy_arrays(requests["nodes"]),
        ):
            nodes, node_vectors = (
                (ids, vectors)
                if nodes is None
                else (nodes, vectors.take(ids.searchsorted(nodes), axis=0))
            )
            # Unlike a matrix product, einsum sums every row in the same order, so tied scores stay tied.
            scores = np.einsum("ij,j->i", node_vectors, query)
            selected = np.flatnonzero(scores >= min_score)
            selected = selected[np.argsort(-scores[selected], kind="stable")[:beam]]
            distances.append(-scores[selected])
            top_nodes.append(nodes[selected])
    entries = pa.StructArray.from_arrays(
        [np.concatenate(distances), np.concatenate(top_nodes)], ["distance", "node"]
    )
    offsets = pa.array(np.cumsum([len(nodes) for nodes in top_nodes]), pa.int32())
    return pa.table(
        {
            "query_id": requests["query_id"],
            "found": pa.ListArray.from_arrays(offsets, entries),
        }
    )
