"""Spectral clustering of items by the groups that they occur in.

Subspace iteration repeatedly averages random item vectors over groups and back over items, so that they converge
to the leading eigenvectors of the regularised bipartite item-group graph (Qin and Rohe, NIPS 2013). Clusters are
then assigned by column-pivoted QR (Damle, Minden and Ying, 2019), which needs no random restarts. Each pass
shuffles a few copies of the item vectors (see :mod:`playmart.operators.blocked_groups`) and never self-joins
the members of a group. The data collected to the driver grows only with the number of clusters.
"""

import json
import math
from itertools import chain, repeat

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.operators.blocked_groups import BlockedGroups
from playmart.scratch import materialize

# Extra dimensions beyond the number of clusters, to speed up convergence.
_OVERSAMPLING_DIMS = 8
_MIN_PASSES = 4
# With more passes per stage, the dominant eigenvector grows so large that the others are lost to rounding error.
_PASSES_PER_STAGE = 5
_INITIAL_CLUSTERS = 24
# Minimum ratio between consecutive eigenvalues that counts as a clear eigengap.
_MIN_EIGENGAP_RATIO = 1.3
# Iteration stops once another pass would rotate no required eigenvector by more than this.
_RESIDUAL_TOLERANCE = 0.1
# Number of pivot candidates (items with the largest residual norms) collected per batch.
_PIVOT_FETCH_SIZE = 2000
_EPSILON = 1e-12


def cluster_items(memberships: DataFrame, num_clusters: int | None = None) -> DataFrame:
    """Return each ``item`` of the distinct (group, item) rows with its ``groups`` count and its ``cluster``.

    Unless ``num_clusters`` is given, the last wide eigengap determines the number of clusters, and the
    cluster limit is doubled until the spectrum shows a clear gap or reaches the noise level.
    ``memberships`` is read several times, so it should be materialized.
    """
    graph = _Graph(memberships)
    if graph.items == 0:
        return memberships.select(
            "item", F.lit(0).cast("bigint").alias("groups"), F.lit(0).alias("cluster")
        )

    max_clusters = num_clusters or _INITIAL_CLUSTERS
    while True:
        iterates, eigenvalues, basis = _iterate_until_converged(
            graph, max_clusters, num_clusters
        )
        gaps = (
            eigenvalues[1:max_clusters] / eigenvalues[2 : max_clusters + 1]
            if len(eigenvalues) > max_clusters
            else None
        )
        if (
            num_clusters
            or gaps is None
            or gaps.max() >= _MIN_EIGENGAP_RATIO
            or eigenvalues[max_clusters] <= graph.noise_level()
        ):
            break
        max_clusters *= 2

    scored = iterates.withColumn(
        "leanings",
        _multiply_by_matrix(
            "after", basis @ _compute_cluster_rotation(iterates, basis)
        ),
    )
    best_cluster = F.array_position("leanings", F.array_max("leanings")) - 1
    return scored.select("item", "groups", best_cluster.cast("int").alias("cluster"))


def _iterate_until_converged(
    graph: "_Graph", max_clusters: int, num_clusters: int | None
) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """Return the last two iterates, all eigenvalues found, and the matrix mapping vectors to the leading eigenvectors."""
    size = max_clusters + _OVERSAMPLING_DIMS
    vectors = graph.random_vectors(size)
    stage_lengths = plan_stage_lengths(graph.items, size)
    for stage, num_passes in enumerate(
        chain(stage_lengths, repeat(_MIN_PASSES)), start=1
    ):
        iterates = graph.last_move(vectors, size, num_passes)
        eigenvalues, coefficients, residuals = _compute_eigenpairs(iterates, size)
        basis = coefficients / eigenvalues
        size = len(eigenvalues)
        num_components = num_clusters or _find_last_wide_eigengap(
            eigenvalues[: max_clusters + 1]
        )
        if (
            stage >= len(stage_lengths)
            and residuals[:num_components].max() <= _RESIDUAL_TOLERANCE
        ):
            return iterates, eigenvalues, basis[:, :num_components]
        # Start the next stage from the current eigenvector estimates, normalised to unit length.
        vectors = iterates.select(
            "key",
            _multiply_by_matrix("after", basis).cast("array<float>").alias("vector"),
        )


def plan_stage_lengths(num_items: int, num_dims: int) -> list[int]:
    """Return the number of passes in each stage before the first convergence check.

    Random vectors capture only ``num_dims / num_items`` of a cluster's eigenvector, and every pass multiplies
    that fraction by a roughly constant factor, so the number of passes is logarithmic in ``num_items / num_dims``.
    """
    num_passes = max(_MIN_PASSES, math.ceil(math.log(num_items / num_dims)))
    num_stages = math.ceil(num_passes / _PASSES_PER_STAGE)
    return [math.ceil(num_passes / num_stages)] * num_stages


class _Graph:
    """Bipartite item-group graph, regularised by adding each side's mean degree to the degrees of its nodes."""

    def __init__(self, memberships: DataFrame):
        num_rows, num_groups, num_items = memberships.agg(
            F.count("*"), F.count_distinct("group"), F.count_distinct("item")
        ).first()
        self.items, self.groups = num_items, num_groups
        self.mean_degree = {
            "group": num_rows / max(num_groups, 1),
            "item": num_rows / max(num_items, 1),
        }
        self.blocked = (
            BlockedGroups(memberships, num_rows, self.mean_degree) if num_rows else None
        )

    def noise_level(self) -> float:
        """Return the largest eigenvalue expected from random groups (Marchenko-Pastur), with a safety margin."""
        trace = self.items / (4 * self.mean_degree["group"])
        return 1.5 * trace * (self.items**-0.5 + self.groups**-0.5) ** 2

    def random_vectors(self, size: int) -> DataFrame:
        """Return a deterministic pseudo-random ``vector`` for each item ``key``, scaled down for frequent items."""
        signs = F.expr(
            f"transform(sequence(0, {size - 1}), axis -> IF(xxhash64(item, axis) < 0, -1, 1))"
        )
        vector = F.transform(
            signs, lambda sign: (sign / F.sqrt(self._degree())).cast("float")
        )
        return self.blocked.items.select("key", vector.alias("vector"))

    def last_move(self, vectors: DataFrame, size: int, num_passes: int) -> DataFrame:
        """Return each item's ``key``, ``groups``, ``degree`` and its vector ``before`` and ``after`` the final pass.

        Earlier passes only refine the subspace, so single precision is enough. The final pass uses double
        precision because the eigenvalues are computed from it.
        """
        propagated = self.blocked.passed(vectors, size, "double", num_passes)
        iterates = propagated.select(
            "key",
            "entry.*",
            F.col("previous").alias("before"),
            F.col("vector").alias("after"),
        )
        return materialize(iterates.withColumn("degree", self._degree()))

    def _degree(self) -> Column:
        return F.col("groups") + self.mean_degree["item"]


def _multiply_by_matrix(vector_col: str, matrix: np.ndarray) -> Column:
    """Multiply the array column ``vector_col`` by a constant matrix."""

    def dot(weights: Column) -> Column:
        return F.aggregate(
            F.zip_with(vector_col, weights, lambda x, w: x * w),
            F.lit(0.0),
            lambda acc, x: acc + x,
        )

    return F.transform(
        F.from_json(F.lit(json.dumps(matrix.T.tolist())), "array<array<double>>"), dot
    )


def _compute_eigenpairs(
    iterates: DataFrame, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return eigenvalues in descending order, eigenvector coefficients and residuals, using Rayleigh-Ritz."""
    factors = [("value", "before"), ("value", "after"), ("after[axis]", "after")]
    sum_exprs = [
        f"sum({left} * degree * {right}[{axis}])"
        for left, right in factors
        for axis in range(size)
    ]
    exploded = iterates.select("*", F.posexplode("before").alias("axis", "value"))
    sums = exploded.groupBy("axis").agg(*map(F.expr, sum_exprs)).collect()
    gram_before, gram_cross, gram_after = np.hsplit(np.array(sorted(sums))[:, 1:], 3)
    gram_eigenvalues, gram_eigenvectors = np.linalg.eigh(gram_before)
    nonzero_mask = gram_eigenvalues > gram_eigenvalues.max() * _EPSILON
    whitening = gram_eigenvectors[:, nonzero_mask] / np.sqrt(
        gram_eigenvalues[nonzero_mask]
    )
    eigenvalues, rotation = np.linalg.eigh(whitening.T @ gram_cross @ whitening)
    order = [
        index for index in np.argsort(-eigenvalues) if eigenvalues[index] > _EPSILON
    ]
    eigenvalues, coefficients = eigenvalues[order], (whitening @ rotation)[:, order]
    squared_norms = np.sum(coefficients * (gram_after @ coefficients), axis=0)
    return (
        eigenvalues,
        coefficients,
        np.sqrt(np.maximum(squared_norms / eigenvalues**2 - 1, 0)),
    )


def _find_last_wide_eigengap(eigenvalues: np.ndarray) -> int:
    """Return the number of eigenvalues before the last gap that is at least half as wide as the widest.

    Gaps are log ratios. The first eigenvalue only reflects item frequency, so its gap is ignored.
    """
    if len(eigenvalues) < 3:
        return len(eigenvalues)
    gaps = np.log(eigenvalues[1:-1] / eigenvalues[2:])
    return int(np.flatnonzero(gaps >= gaps.max() / 2)[-1]) + 2


def _compute_cluster_rotation(iterates: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Return the rotation that aligns the axes with the most widely separated items, one pivot per cluster.

    Each pivot is the item with the largest residual norm after projecting out the earlier pivots. Norms never
    increase, so the top candidates are collected and reused until an uncollected item could have a larger norm.
    """
    pivots = []
    residual_projector = np.eye(basis.shape[1])
    while len(pivots) < basis.shape[1]:
        squared_norm = F.aggregate(
            _multiply_by_matrix("after", basis @ residual_projector),
            F.lit(0.0),
            lambda acc, x: acc + x * x,
        )
        scored = iterates.select(
            "item", "after", "degree", (squared_norm * F.col("degree")).alias("squared")
        )
        candidates = (
            scored.orderBy(F.desc("squared"), "item").limit(_PIVOT_FETCH_SIZE).collect()
        )
        points = (
            np.array(
                [math.sqrt(row.degree) * np.array(row.after) for row in candidates]
            )
            @ basis
        )
        uncollected_bound = (
            candidates[-1].squared if len(candidates) == _PIVOT_FETCH_SIZE else 0.0
        )
        for num_selected in range(basis.shape[1] - len(pivots)):
            residual = points @ residual_projector
            norms = np.linalg.norm(residual, axis=1)
            if num_selected and norms.max() ** 2 < uncollected_bound:
                break
            pivots.append(points[np.argmax(norms)])
            direction = residual[np.argmax(norms)] / (norms.max() or 1.0)
            residual_projector -= np.outer(direction, direction)
    u, _, vt = np.linalg.svd(np.array(pivots).T)
    return u @ vt
