"""Assign similar vectors to overlapping cells, which provide the initial edges of a nearest-neighbour graph.

Each node is assigned to the cells of its nearest pivots by cosine similarity, so nearby nodes are likely to share a
cell. The pivots are a sample of at most 16,384 nodes. Oversized cells are split randomly into pools of bounded size,
which limits the comparisons per node and lets each pool be scored by matrix multiplication.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import to_list_array, bytes_to_matrix, stored

_MAX_PIVOTS = 1 << 14
_MAX_PIVOT_ELEMENTS = 1 << 22
# Target cell size as a fraction of all nodes, capped at _NODES_PER_CELL. Cells over twice the target are split.
_CELL_FRACTION = 1 / 48
_NODES_PER_CELL = 3072
_ROW_BATCH_SIZE = 256
_NUM_STRIPES = 128


def assign_to_pools(
    vectors: DataFrame, num_nodes: int, dimensions: int, cells: int
) -> DataFrame:
    """Return one row per packed vector and assigned pool, where ``cell`` and ``part`` identify the pool.

    Each node is assigned to up to ``cells`` pivot cells, plus cell -1, which is partitioned randomly. Cells no larger
    than a node's neighbourhood would not speed up NN-descent, so small inputs use a second random partitioning,
    cell -2, instead of pivot cells.
    """
    neighbourhood_size = 2 * cells + 2
    cell_size = max(
        neighbourhood_size, min(_NODES_PER_CELL, ceil(num_nodes * _CELL_FRACTION))
    )
    cell_ids = F.array(F.lit(-2))
    if cell_size > neighbourhood_size:
        num_pivots = max(
            1,
            min(
                num_nodes * cells // cell_size,
                _MAX_PIVOTS,
                _MAX_PIVOT_ELEMENTS // dimensions,
            ),
        )
        pivots = (
            vectors.orderBy(F.xxhash64("node"), "node")
            .limit(num_pivots)
            .select("direction")
            .toArrow()
        )
        find_nearest = partial(
            _find_nearest_pivots,
            bytes_to_matrix(pivots["direction"], np.float16),
            min(cells, len(pivots)),
        )
        cell_ids = F.arrow_udf(
            lambda directions: find_nearest(directions), "array<int>"
        )("direction")
    vectors_with_cells = stored(
        vectors.withColumn("cells", F.array_append(cell_ids, -1))
    )
    assignments = vectors_with_cells.select(
        *vectors.columns, F.explode("cells").alias("cell")
    )
    max_pool_size = F.when(F.col("cell") < 0, cell_size).otherwise(2 * cell_size)
    pool_counts = assignments.groupBy("cell").agg(
        F.ceil(F.count("*") / max_pool_size).alias("parts")
    )
    part_id = F.pmod(F.xxhash64("node", -1 - F.col("cell")), F.col("parts")).alias(
        "part"
    )
    return assignments.join(F.broadcast(pool_counts), "cell").select(
        *assignments.columns, part_id
    )


def iter_top_k_candidates(
    matrix: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (rows, candidate rows, inner products) that include each row's top ``k`` neighbours.

    Columns are grouped into stripes. The ``k``-th largest stripe maximum is a lower bound that few other scores
    reach, so filtering on it avoids sorting each row.
    """
    num_stripes = max(_NUM_STRIPES, 2 * k)
    padded = np.pad(matrix, ((0, -len(matrix) % num_stripes), (0, 0))).T
    for start in range(0, len(matrix), _ROW_BATCH_SIZE):
        scores = matrix[start : start + _ROW_BATCH_SIZE] @ padded
        scores[:, len(matrix) :] = -np.inf
        np.fill_diagonal(scores[:, start:], -np.inf)
        stripe_maxima = scores.reshape(len(scores), -1, num_stripes).max(axis=1)
        thresholds = np.maximum(
            np.partition(stripe_maxima, -k, axis=1)[:, -k], np.finfo(scores.dtype).min
        )
        rows, candidates = np.divmod(
            np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1]
        )
        yield rows + start, candidates, scores[rows, candidates]


def _find_nearest_pivots(
    pivots: np.ndarray, cells: int, directions: pa.Array
) -> pa.Array:
    matrix, pivots = bytes_to_matrix(directions, np.float16).astype(
        np.float32
    ), pivots.astype(np.float32)
    pivot_norms = np.linalg.norm(pivots, axis=1)
    nearest_pivots = [
        np.argpartition(batch @ pivots.T / pivot_norms, -cells, axis=1)[
            :, -cells:
        ].astype(np.int32)
        for batch in np.split(
            matrix, range(_ROW_BATCH_SIZE, len(matrix), _ROW_BATCH_SIZE)
        )
    ]
    return to_list_array(
        np.concatenate(nearest_pivots).ravel(), np.arange(len(matrix) + 1) * cells
    )
