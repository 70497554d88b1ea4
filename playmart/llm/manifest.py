"""Dataset manifest backed by a persistent Merkle tree, where each edit creates a new version by path copying.

The tree is stored once, in aligned blocks. Each block is a full subtree a few levels high, and the block roots of
one tier are the input nodes of the next. A version stores only copies of the edited leaf's ancestors, first within
its block and then in the tiers above, and shares all other nodes with the manifest. Paths are propagated top-down,
block by block, to avoid join skew: no join key has more than one block's rows, although all versions end at the root.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import truncating_divide
from playmart.llm.frames import disable_broadcast, stored
from playmart.operators.ordering import (
    sort_into_partitions,
    with_row_number_per_key,
    with_position,
)
from playmart.scratch import discarding_scratch

LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_DIGEST_HEX_LENGTH = 64
# One ancestor on a path: its concatenated child digests and the index of the child that lies on the path.
_PATH_STEP_TYPE = "struct<children string, slot int>"


class _TreeShape(NamedTuple):
    """Number of children per node and number of levels per block."""

    arity: int
    height: int

    @property
    def block_nodes(self) -> int:
        return self.arity**self.height


@dataclass(frozen=True)
class Manifest:
    """One Merkle tree per shard and a top-level tree over the shard subroots, all stored as tiers of blocks."""

    columns: tuple[str, ...]
    shape: _TreeShape
    leaves: DataFrame
    subroots: DataFrame
    shard_tiers: list[DataFrame]
    top_tiers: list[DataFrame]

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        columns: Sequence[str] = LEAF_COLUMNS,
        shard_by: str = "lang",
        arity: int = 8,
        block_height: int = 3,
    ) -> "Manifest":
        """Build a manifest with one leaf per row.

        A leaf is the SHA-256 of the row's ``columns``, each encoded as ``-`` if null, else ``<bytes>:<value>``.
        Leaves are sorted by ascending ``doc_id`` within each shard. Each group of ``arity`` consecutive nodes (the
        last may be smaller) is replaced by the SHA-256 of its concatenated hex digests until one subroot remains.
        Subroots are sorted bytewise by ``shard_by``, nulls first, and combined into the root in the same way.
        ``block_height`` does not affect any digest.

        Texts are hashed in full, and an empty string hashes differently from null. Null ids sort last, ties on id
        are broken by leaf digest, and duplicate rows each get a leaf. Other columns are ignored. An empty DataFrame
        has no root.
        """
        if arity < 2 or block_height < 1:
            raise ValueError("arity must be at least 2, and block_height at least 1")
        shape = _TreeShape(arity, block_height)
        shard = F.coalesce(
            F.concat(F.lit("="), F.col(shard_by).cast("string")), F.lit("")
        ).alias("shard")
        with discarding_scratch():
            hashed = stored(
                docs.select(shard, "doc_id", _hash_leaf(columns).alias("digest"))
            )
            numbered = with_row_number_per_key(
                sort_into_partitions(hashed, hashed.columns), ["shard"], "number"
            )
            leaves = stored(
                numbered.select(
                    *hashed.columns, (F.col("number") - 1).alias("position")
                ),
                keep=True,
            )
        shard_tiers = _build_tiers(leaves, shape)
        subroots = with_position(
            sort_into_partitions(shard_tiers[-1].select("shard", "digest"), ["shard"]),
            "position",
        )
        top_tiers = _build_tiers(subroots.withColumn("shard", F.lit("")), shape)
        return cls(tuple(columns), shape, leaves, subroots, shard_tiers, top_tiers)

    def root(self) -> str | None:
        """Return the Merkle root of the dataset, or None if it is empty."""
        root_row = self.top_tiers[-1].select("digest").first()
        return root_row and root_row.digest

    def proofs(self) -> DataFrame:
        """Return each row's inclusion proof: ``doc_id``, ``leaf``, ``subroot``, ``root`` and leaf-to-root ``path``."""
        return self._with_paths(self.leaves).select(
            "doc_id", "leaf", "subroot", "root", "path"
        )

    def versions(self, edits: DataFrame) -> DataFrame:
        """Return the :meth:`proofs`, each with the tree version produced by editing only that row.

        ``edits`` contains the original rows plus a ``new_<name>`` column for each changed column. ``copies`` holds
        the version's new node digests from leaf to root, and ``version_root`` is the last of them. An unchanged row
        has no copies, and its root is recomputed from its original leaf. An edit applies to all duplicates of its
        row, distinct edits of the same row each produce a version, and edits that match no row are ignored.
        """
        edited_columns = [
            f"new_{name}" if f"new_{name}" in edits.columns else name
            for name in self.columns
        ]
        changes = edits.select(
            _hash_leaf(self.columns).alias("digest"),
            _hash_leaf(edited_columns).alias("new_leaf"),
        )
        proofs = self._with_paths(
            self.leaves.join(
                disable_broadcast(stored(changes.distinct())), "digest", "left"
            )
        )
        proofs = proofs.withColumn(
            "nodes",
            recompute_path_digests(F.coalesce("new_leaf", "leaf"), F.col("path")),
        )
        copies = (
            F.when(F.col("new_leaf") != F.col("leaf"), F.col("nodes"))
            .otherwise(F.array())
            .alias("copies")
        )
        version_root = F.element_at("nodes", -1).alias("version_root")
        return proofs.select(
            "doc_id", "leaf", "subroot", "root", "path", copies, version_root
        )

    def _with_paths(self, leaves: DataFrame) -> DataFrame:
        """Add each leaf's path: the steps within its block, followed by the block's shared path to the root."""
        block_paths = self.top_tiers[-1].select(
            "shard", "block", F.col("digest").alias("root")
        )
        block_paths = _propagate_paths_down(
            block_paths.withColumn("path", F.array().cast(f"array<{_PATH_STEP_TYPE}>")),
            self.top_tiers,
            self.shape,
        )
        shards = self.subroots.select(
            "shard", F.col("position").alias("block"), F.col("digest").alias("subroot")
        )
        block_paths = (
            block_paths.drop("shard")
            .join(disable_broadcast(shards), "block")
            .withColumn("block", F.lit(0).cast("long"))
        )
        block_paths = _propagate_paths_down(
            stored(block_paths), self.shard_tiers[1:], self.shape
        )
        blocks = (
            self.shard_tiers[0]
            .drop("digest")
            .join(disable_broadcast(block_paths), ["shard", "block"])
        )
        leaves_with_block = leaves.withColumn(
            "block", truncating_divide(F.col("position"), self.shape.block_nodes)
        )
        joined = leaves_with_block.withColumnRenamed("digest", "leaf").join(
            blocks.hint("merge"), ["shard", "block"]
        )
        return joined.withColumn(
            "path",
            _build_path_to_root(F.col("position") % self.shape.block_nodes, self.shape),
        )


def recompute_path_digests(leaf: Column, path: Column) -> Column:
    """Recompute the leaf-to-root digests with ``leaf`` substituted at the start of ``path``, e.g. to verify a proof."""

    def append_parent(digests: Column, step: Column) -> Column:
        return F.array_append(
            digests, F.sha2(_replace_child_digest(step, F.element_at(digests, -1)), 256)
        )

    return F.aggregate(path, F.array(leaf).cast("array<string>"), append_parent)


def get_sibling_digests(path: Column) -> Column:
    """Concatenate the sibling digests along ``path``, level by level and from left to right."""
    return F.array_join(
        F.transform(path, lambda step: _replace_child_digest(step, F.lit(""))), ""
    )


def _replace_child_digest(step: Column, child: Column) -> Column:
    return F.overlay(
        step["children"],
        child,
        step["slot"] * _DIGEST_HEX_LENGTH + 1,
        _DIGEST_HEX_LENGTH,
    )


def _hash_leaf(columns: Sequence[str]) -> Column:
    values = [F.col(name).cast("string") for name in columns]
    length_prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(
        F.concat(*[F.coalesce(value, F.lit("-")) for value in length_prefixed]), 256
    )


def _build_tiers(nodes: DataFrame, shape: _TreeShape) -> list[DataFrame]:
    """Build block tiers over ``nodes`` (shard, position, digest), lowest first. The last has one block per shard."""
    tiers = []
    max_position = nodes.agg(F.max("position")).first()[0] or 0
    while max_position or not tiers:
        tiers.append(stored(_blocks(nodes, shape)))
        nodes = tiers[-1].select("shard", F.col("block").alias("position"), "digest")
        max_position = max_position // shape.block_nodes
    return tiers


def _blocks(nodes: DataFrame, shape: _TreeShape) -> DataFrame:
    """Return each block's root ``digest`` and, in ``level_<n>``, its level-n digests concatenated per parent."""
    sorted_digests = F.sort_array(F.collect_list(F.struct("position", "digest")))[
        "digest"
    ].alias("digests")
    blocks = nodes.groupBy(
        "shard", truncating_divide(F.col("position"), shape.block_nodes).alias("block")
    ).agg(sorted_digests)
    group_starts = F.sequence(F.lit(1), F.size("digests"), F.lit(shape.arity))
    sibling_groups = F.transform(
        group_starts,
        lambda start: F.array_join(F.slice("digests", start, shape.arity), ""),
    )
    # If block 0 reduces to one node before its top level, it was not full, so that node is already the shard's root.
    has_parent = (F.col("block") > 0) | (F.size("digests") > 1)
    for level in range(shape.height):
        blocks = blocks.withColumn(f"level_{level}", F.when(has_parent, sibling_groups))
        parents = F.transform(f"level_{level}", lambda children: F.sha2(children, 256))
        blocks = blocks.withColumn("digests", F.coalesce(parents, "digests"))
    return blocks.withColumn("digest", F.col("digests")[0]).drop("digests")


def _propagate_paths_down(
    block_paths: DataFrame, tiers: list[DataFrame], shape: _TreeShape
) -> DataFrame:
    """Extend each highest-tier block's ``path`` to the root down through ``tiers`` to the blocks below the lowest."""
    for blocks in reversed(tiers):
        n_nodes = F.coalesce(
            truncating_divide(
                F.length(F.array_join("level_0", "")), _DIGEST_HEX_LENGTH
            ),
            F.lit(1),
        )
        nodes = blocks.join(disable_broadcast(block_paths), ["shard", "block"])
        nodes = nodes.withColumn("place", F.explode(F.sequence(F.lit(0), n_nodes - 1)))
        position = F.col("block") * shape.block_nodes + F.col("place")
        block_paths = nodes.withColumns(
            {"path": _build_path_to_root(F.col("place"), shape), "block": position}
        ).select(*block_paths.columns)
    return block_paths


def _build_path_to_root(offset: Column, shape: _TreeShape) -> Column:
    """Return the steps from the bottom-level node at ``offset`` to its block's root, then the block's ``path``."""
    steps = []
    for level in range(shape.height):
        node_index = truncating_divide(offset, shape.arity**level)
        children = F.get(
            f"level_{level}", truncating_divide(node_index, shape.arity).cast("int")
        )
        steps.append(
            F.when(
                children.isNotNull(),
                F.struct(children, node_index % shape.arity).cast(_PATH_STEP_TYPE),
            )
        )
    return F.concat(F.array_compact(F.array(*steps)), "path")
