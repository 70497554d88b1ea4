"""Average vectors from items to their groups and back, without shuffling one vector per membership.

Whole groups are packed into blocks once, and items are partitioned into the same number of shards. In each pass an
item's vector is sent once to every block that contains the item, the block computes its group means, and one sum per
item is sent back. A group is assigned to the block of its rarest item, which keeps rare items in few blocks.

A wide group would still pull many rare items into its block. Those on the same shard therefore form a subgroup, which
is pre-aggregated on the shard and sent like a single item. The group mean it gets back is applied to all its members.
"""

from collections.abc import Callable
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from playmart.operators.joins import join_summary
from playmart.scratch import materialize

_MEMBERS_PER_BLOCK = 1 << 22
_MIN_BLOCKS = 7
# A group is wide above this many members per shard. Items with a degree below the group's size form its subgroups.
_WIDE_GROUPS_PER_SHARD = 3
# In a group larger than this, all items are put in subgroups.
_LONG_GROUP = 1 << 17
# Colocate a group with its rarest item only if that item could pull at most this many memberships into one block.
_MAX_SAMPLE_SIZE = 1 << 16
_VECTORS_PER_MESSAGE = 1 << 12

# Vectors addressed to block or shard ``place``, in dimension-major order. Blocks return ``kept`` messages unchanged.
_MESSAGE_SCHEMA = "place int, kept boolean, dtype string, keys binary, vectors binary"
_DTYPES = {"float": np.float32, "double": np.float64}
# The only packed columns that need 64 bits. The others are counts or indexes within one block or shard.
_LONG_COLUMNS = ("keys", "degrees")


class BlockedGroups:
    """Distinct (group, item) rows, partitioned for vector averaging.

    ``items`` maps each ``item`` to a ``key`` and its degree, ``groups``. Each mean divides its sum by the number of
    terms plus the ``damping`` for its side, "group" or "item".
    """

    def __init__(self, memberships: DataFrame, rows: int, damping: dict[str, float]):
        self._damping = damping
        self._count = max(_MIN_BLOCKS, ceil(rows / _MEMBERS_PER_BLOCK))
        item_degrees = memberships.groupBy("item").agg(F.count("*").alias("groups"))
        self.items = materialize(
            item_degrees.withColumn("key", F.monotonically_increasing_id())
        )
        parts = self._parts(memberships)
        is_subgroup = F.col("key").isNotNull()

        member_lists = parts.groupBy("group").agg(
            F.flatten(
                F.collect_list(
                    F.when(is_subgroup, F.array("key")).otherwise(F.col("members"))
                )
            ).alias("members"),
            F.sum(F.size("members")).alias("degree"),
            F.min(F.when(~is_subgroup, F.col("rarest"))).alias("rarest"),
        )
        can_colocate = F.col("rarest.groups") * F.size("members") <= _MAX_SAMPLE_SIZE
        block_id = self._place(
            F.when(can_colocate, F.xxhash64("rarest.key")).otherwise(
                F.xxhash64("group")
            )
        )
        schema = (
            "place int, keys array<long>, degrees binary, sizes binary, members binary"
        )
        packed = materialize(
            self._by_place(
                member_lists.select(block_id, "members", "degree")
            ).applyInArrow(_block, schema)
        )
        self._blocks = packed.drop("keys")

        entries = self.items.unionByName(
            parts.filter(is_subgroup).select("key", "members"), allowMissingColumns=True
        )
        routes = packed.select(
            F.col("place").alias("block"), F.explode("keys").alias("key")
        )
        schema = StructType.fromDDL(
            "place int, keys binary, degrees binary, sizes binary, members binary, senders binary, blocks binary"
        ).add("items", ArrayType(self.items.schema["item"].dataType))
        self._shelves = materialize(
            self._met(
                self._shelved(entries), self._shelved(routes), _build_shard, schema
            )
        )

    def passed(
        self, vectors: DataFrame, size: int, precision: str, passes: int = 1
    ) -> DataFrame:
        """Average each ``key``'s ``vector`` of ``size`` floats over its groups and back, ``passes`` times.

        The last pass runs in ``precision``, the others in single precision. The result also contains
        ``previous``, the input vector of the last pass, and ``entry``, a struct of the key's item and groups.
        """
        shards = self._shelves.drop("items")
        damping = self._damping
        messages = self._shelved(vectors)
        shard_fn = partial(_initialize_shard, size=size)
        for is_last in [False] * (passes - 1) + [True]:
            dtype = _DTYPES[precision if is_last else "float"]
            messages = self._met(
                shards,
                messages,
                partial(shard_fn, dtype=dtype, keep=is_last),
                _MESSAGE_SCHEMA,
            )
            block_fn = partial(
                _aggregate_block,
                dtype=dtype,
                damping=damping["group"],
                shelves=self._count,
            )
            messages = self._met(self._blocks, messages, block_fn, _MESSAGE_SCHEMA)
            shard_fn = partial(_update_shard, damping=damping["item"])
        schema = StructType.fromDDL(
            f"key long, groups long, previous array<float>, vector array<{precision}>"
        )
        finalize_fn = partial(
            _finalize_shard, dtype=_DTYPES[precision], damping=damping["item"]
        )
        result = self._met(
            self._shelves, messages, finalize_fn, schema.add(self.items.schema["item"])
        )
        return result.select(
            "key", F.struct("item", "groups").alias("entry"), "previous", "vector"
        )

    def _parts(self, memberships: DataFrame) -> DataFrame:
        """Split each group's member keys into one row per subgroup, with a negative ``key``, and one for the rest."""
        sizes = memberships.groupBy("group").agg(F.count("*").alias("size"))
        wide_groups = materialize(
            sizes.filter(
                F.col("size") > min(_WIDE_GROUPS_PER_SHARD * self._count, _LONG_GROUP)
            )
        )
        members = join_summary(
            join_summary(memberships, self.items, ["item"]).drop("item"),
            wide_groups,
            ["group"],
            "left",
        )
        in_subgroup = F.col("size") > F.least("groups", F.lit(_LONG_GROUP))
        parts = members.groupBy(
            "group", F.when(in_subgroup, self._place("key")).alias("shelf")
        ).agg(
            F.collect_list("key").alias("members"),
            F.min(F.struct("groups", "key")).alias("rarest"),
        )
        key = F.col("shelf") - (F.monotonically_increasing_id() + 1) * self._count
        return materialize(parts.select("group", key.alias("key"), "members", "rarest"))

    def _place(self, key: str | Column) -> Column:
        return F.pmod(key, F.lit(self._count)).cast("int").alias("place")

    def _shelved(self, rows: DataFrame) -> DataFrame:
        return rows.select(self._place("key"), "*")

    def _met(
        self,
        left: DataFrame,
        right: DataFrame,
        func: Callable,
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup both sides by ``place`` and apply ``func`` to each pair of Arrow tables."""
        cogrouped = self._by_place(left).cogroup(self._by_place(right))
        return cogrouped.applyInArrow(
            lambda left_table, right_table: func(left_table, right_table), schema
        )

    def _by_place(self, rows: DataFrame) -> GroupedData:
        # Re-alias the columns, because Spark treats those with shared lineage on both sides of a cogroup as ambiguous.
        return (
            rows.toDF(*rows.columns)
            .repartitionById(self._count, "place")
            .groupBy("place")
        )


def _block(lists: pa.Table) -> pa.Table:
    """Pack a block into one row: sorted member keys, group degrees and sizes, and each member's index."""
    members = lists["members"].combine_chunks()
    keys, indexes = np.unique(members.flatten().to_numpy(), return_inverse=True)
    packed = _pack_columns(
        degrees=lists["degree"], sizes=members.value_lengths(), members=indexes
    )
    return pa.table({"place": lists["place"][:1], "keys": [keys], **packed})


def _build_shard(stock: pa.Table, routes: pa.Table) -> pa.Table:
    """Pack a shard into one row: sorted subgroup and item keys, subgroup members, and the routing table to blocks."""
    stock = stock.sort_by("key")
    keys = stock["key"].to_numpy()
    num_subgroups = np.searchsorted(keys, 0)
    members = stock["members"].combine_chunks()[:num_subgroups]
    items = stock["item"].combine_chunks()[num_subgroups:]
    packed = _pack_columns(
        keys=keys,
        degrees=stock["groups"][num_subgroups:],
        sizes=members.value_lengths(),
        members=np.searchsorted(keys[num_subgroups:], members.flatten().to_numpy()),
        senders=np.searchsorted(keys, routes["key"].to_numpy()),
        blocks=routes["block"],
    )
    return pa.table(
        {
            "place": stock["place"][:1],
            **packed,
            "items": pa.ListArray.from_arrays([0, len(items)], items),
        }
    )


def _initialize_shard(
    shelf: pa.Table, rows: pa.Table, size: int, dtype: type, keep: bool
) -> pa.Table:
    vectors = (
        rows.sort_by("key")["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, size)
    )
    return _scatter_vectors(
        shelf, np.ascontiguousarray(vectors.T, np.float32), dtype, keep
    )


def _update_shard(
    shelf: pa.Table, parcels: pa.Table, damping: float, dtype: type, keep: bool
) -> pa.Table:
    return _scatter_vectors(
        shelf, _gather_vectors(shelf, parcels, damping, np.float32), dtype, keep
    )


def _finalize_shard(
    shelf: pa.Table, parcels: pa.Table, damping: float, dtype: type
) -> pa.Table:
    keys, previous = _opened(parcels, kept=True)
    (degrees,) = _unpack_columns(shelf, "degrees")
    offsets = pa.array(np.arange(len(keys) + 1) * len(previous), pa.int32())
    vectors = {
        "previous": previous,
        "vector": _gather_vectors(shelf, parcels, damping, dtype),
    }
    arrays = {
        name: pa.ListArray.from_arrays(offsets, pa.array(matrix.T.ravel()))
        for name, matrix in vectors.items()
    }
    return pa.table(
        {
            "key": keys,
            "groups": degrees,
            **arrays,
            "item": shelf["items"].combine_chunks().flatten(),
        }
    )


def _scatter_vectors(
    shelf: pa.Table, vectors: np.ndarray, dtype: type, keep: bool
) -> pa.Table:
    """Build a shard's messages to the blocks from its item vectors. With ``keep``, the shard gets these vectors back."""
    keys, sizes, members, senders, blocks = _unpack_columns(
        shelf, "keys", "sizes", "members", "senders", "blocks"
    )
    sums = np.array(
        [_sum_segments(dim_values, members, sizes) for dim_values in vectors], dtype
    )
    num_subgroups = len(sizes)
    is_subgroup = senders < len(sizes)
    messages = [
        _build_messages(
            keys[:num_subgroups], sums, senders[is_subgroup], blocks[is_subgroup]
        ),
        _build_messages(
            keys[num_subgroups:],
            vectors,
            senders[~is_subgroup] - num_subgroups,
            blocks[~is_subgroup],
        ),
    ]
    if keep:
        indexes = np.arange(len(keys) - num_subgroups)
        messages.append(
            _build_messages(
                keys[num_subgroups:],
                vectors,
                indexes,
                np.full_like(indexes, shelf["place"][0].as_py()),
                True,
            )
        )
    return pa.concat_tables(messages)


def _aggregate_block(
    block: pa.Table, parcels: pa.Table, damping: float, dtype: type, shelves: int
) -> pa.Table:
    """Build a block's replies: for each item and subgroup, the sum of the means of its groups in this block."""
    passthrough = parcels.filter(parcels["kept"])
    if not len(block):
        return passthrough
    degrees, sizes, members = _unpack_columns(block, "degrees", "sizes", "members")
    keys, vectors = _opened(parcels)
    sums = np.empty(vectors.shape, dtype)
    for dim_sums, dim_values in zip(sums, vectors):
        means = _sum_segments(dim_values, members, sizes) / (degrees + damping)
        dim_sums[:] = np.bincount(members, np.repeat(means, sizes), len(keys))
    return pa.concat_tables(
        [passthrough, _build_messages(keys, sums, np.arange(len(keys)), keys % shelves)]
    )


def _gather_vectors(
    shelf: pa.Table, parcels: pa.Table, damping: float, dtype: type
) -> np.ndarray:
    """Compute a shard's new item vectors from the sums returned for its items and their subgroups."""
    keys, degrees, sizes, members = _unpack_columns(
        shelf, "keys", "degrees", "sizes", "members"
    )
    recipients, sums = _opened(parcels)
    recipients = np.searchsorted(keys, recipients)
    vectors = np.empty((len(sums), len(degrees)), dtype)
    for dim_means, dim_sums in zip(vectors, sums):
        subgroup_sums, item_sums = np.split(
            np.bincount(recipients, dim_sums, len(keys)), [len(sizes)]
        )
        dim_means[:] = (
            item_sums
            + np.bincount(members, np.repeat(subgroup_sums, sizes), len(degrees))
        ) / (degrees + damping)
    return vectors


def _sum_segments(
    values: np.ndarray, members: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    return np.add.reduceat(values.astype(np.float64)[members], np.cumsum(sizes) - sizes)


def _build_messages(
    keys: np.ndarray,
    vectors: np.ndarray,
    indexes: np.ndarray,
    targets: np.ndarray,
    kept: bool = False,
) -> pa.Table:
    """Batch the keys and vectors at ``indexes`` into messages for the corresponding partitions in ``targets``."""
    order = np.lexsort((indexes, targets))
    runs = np.split(order, np.flatnonzero(np.diff(targets[order])) + 1)
    batches = [
        run[i : i + _VECTORS_PER_MESSAGE]
        for run in runs
        for i in range(0, len(run), _VECTORS_PER_MESSAGE)
    ]
    return pa.table(
        {
            "place": pa.array([targets[batch[0]] for batch in batches], pa.int32()),
            "kept": pa.repeat(kept, len(batches)),
            "dtype": pa.repeat(vectors.dtype.str, len(batches)),
            "keys": pa.array(
                (keys[indexes[batch]].tobytes() for batch in batches), pa.binary()
            ),
            "vectors": pa.array(
                (vectors.take(indexes[batch], axis=1).tobytes() for batch in batches),
                pa.binary(),
            ),
        }
    )


def _opened(parcels: pa.Table, kept: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the messages whose flag equals ``kept`` into sorted keys and vectors with one row per dimension."""
    keys, vectors = [], []
    for index in np.flatnonzero(parcels["kept"].to_numpy() == kept):
        keys.append(np.frombuffer(parcels["keys"][index].as_buffer(), np.int64))
        values = np.frombuffer(
            parcels["vectors"][index].as_buffer(), parcels["dtype"][index].as_py()
        )
        vectors.append(values.reshape(-1, len(keys[-1])))
    keys = np.concatenate(keys)
    vectors = np.hstack(vectors)
    order = np.argsort(keys, kind="stable")
    for dim_values in vectors:
        dim_values[:] = dim_values[order]
    return keys[order], vectors


def _pack_columns(**columns) -> dict[str, list[bytes]]:
    return {
        name: [np.asarray(values).astype(_get_column_dtype(name)).tobytes()]
        for name, values in columns.items()
    }


def _unpack_columns(row: pa.Table, *names: str) -> list[np.ndarray]:
    return [
        np.frombuffer(row[name][0].as_buffer(), _get_column_dtype(name)).astype(
            np.int64
        )
        for name in names
    ]


def _get_column_dtype(column: str) -> type:
    return np.int64 if column in _LONG_COLUMNS else np.int32
