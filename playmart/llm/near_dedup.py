"""Cluster near-duplicate documents with b-bit MinHash LSH, without materializing all pairs in a bucket.

Documents with identical shingle sets collapse into one node. Nodes that share an LSH band are candidates, and are
compared in two passes:

1. Each node is compared only with the most central node of each of its buckets. This connects a cluster of near
   duplicates with work linear in its size.
2. Buckets that still span several components are split into tiles, where nodes outside the largest component are
   compared with all other nodes. Every candidate pair is therefore either compared or already connected.

Pages generated from one template form large buckets without being similar enough to match. Before such a bucket
is tiled, the shingles unique to each node are counted. This gives an upper bound on similarity, which is used to
skip comparisons that cannot match.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm import minhash
from playmart.llm.frames import (
    left_join_as_struct,
    flat_map_texts,
    disable_broadcast,
    stored,
    temp_column_name,
    with_arrow_columns,
)
from playmart.operators.components import connected_components
from playmart.operators.joins import join_summary
from playmart.scratch import delete_materialized, discarding_scratch

# A node's weight is 1, plus 1 per this many shingles. Sizing tiles by weight keeps their texts within task memory.
_SHINGLES_PER_WEIGHT = 2000
# Counting a region's shingles costs about as much as shuffling each of its texts to this many tiles.
_LARGE_BUCKET_BLOCKS = 2


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, tile_weight: int = 256
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    A document's shingles are its distinct n-grams of ``shingle_words`` words, split on ASCII whitespace with A-Z
    lowercased; a shorter text is a single shingle. Two documents match if the exact Jaccard similarity of their
    shingle sets is at least ``percent``. ``component_id`` is the smallest id in the connected component of matches,
    and that document is ``kept``. Banding and estimation have a combined false negative rate of 3e-6 at exactly 80
    percent similarity, 3e-9 at 85, and less above that. ``tile_weight`` controls how many nodes one task compares,
    not which pairs are candidates.

    Null or blank texts have no shingles and match nothing. Rows with a null id also match nothing; they get a null
    ``component_id`` and are kept. Rows with a duplicate id are all returned and treated as one document.
    Texts are never truncated. Other columns are ignored, and empty input produces an empty result.
    """
    if not 0 < percent <= 100 or shingle_words < 1:
        raise ValueError("percent must be from 1 to 100, and shingle_words at least 1")
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    sketch_fn = partial(
        minhash.sketch, shingle_words, minhash.choose_rows_per_band(percent / 100)
    )
    schema = "n_shingles long, digest binary, signature array<long>, bands array<long>"
    with discarding_scratch():
        sketches = stored(
            with_arrow_columns(texts, sketch_fn, schema, "text").drop("text")
        )
        sketch_aggs = [
            F.first(name).alias(name) for name in ("n_shingles", "signature", "bands")
        ]
        valid_sketches = sketches.filter("digest IS NOT NULL AND doc_id IS NOT NULL")
        unique_sketches = stored(
            valid_sketches.groupBy("digest").agg(
                F.min("doc_id").alias("node"), *sketch_aggs
            )
        )
        members = _get_shared_bucket_members(unique_sketches)
        # Band keys make up most of both tables, so free them before shuffling any text.
        doc_digests = stored(sketches.select("doc_id", "n_shingles", "digest"))
        nodes = stored(unique_sketches.drop("bands"))
        delete_materialized(sketches, unique_sketches)
        groups = _BucketClusterer(
            texts, nodes, members, shingle_words, percent, tile_weight
        ).groups()
        digest_groups = stored(
            nodes.join(groups, "node", "left").select(
                "digest", F.coalesce("group", "node").alias("group")
            )
        )
        component_id = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("group", "doc_id")
        )
        labelled_docs = doc_digests.join(digest_groups, "digest", "left").withColumn(
            "component_id", component_id
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("component_id"))
        return stored(
            labelled_docs.select(
                "doc_id", "n_shingles", "component_id", is_kept.alias("kept")
            ),
            keep=True,
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep one document per near-duplicate group, with its columns unchanged. Also deduplicate rows by id."""
    grouped_by_id = (
        find_near_duplicate_groups(docs, shingle_words, percent)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    id_status = grouped_by_id.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    joined, status_col = left_join_as_struct(
        docs, [F.col("doc_id")], stored(id_status.filter("NOT kept OR rows > 1"))
    )
    row_number_col = temp_column_name()
    duplicate_id_docs = joined.filter(F.col(status_col)["kept"])
    unique_docs = joined.filter(F.col(status_col).isNull())
    if id_status.filter("kept AND rows > 1").isEmpty():
        return unique_docs.drop(status_col)
    ranked = duplicate_id_docs.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy("doc_id").orderBy("text")),
    )
    return unique_docs.union(
        ranked.filter(F.col(row_number_col) == 1).drop(row_number_col)
    ).drop(status_col)


def _get_shared_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``key``, ``node`` and bucket ``size`` for each member of every LSH bucket with more than one node."""
    band_keys = nodes.select("node", F.explode("bands").alias("key"))
    # Buckets from different bands often contain the same nodes, so deduplicate them by content hash.
    bucket_stats = band_keys.groupBy("key").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("content")
    )
    buckets = stored(
        bucket_stats.filter("size > 1")
        .groupBy("content", "size")
        .agg(F.min("key").alias("key"))
    )
    return stored(band_keys.join(disable_broadcast(buckets.drop("content")), "key"))


class _BucketClusterer:
    """Finds connected components of near duplicates among nodes that share an LSH bucket."""

    def __init__(
        self,
        texts: DataFrame,
        nodes: DataFrame,
        members: DataFrame,
        shingle_words: int,
        percent: int,
        tile_weight: int,
    ):
        self.members = members
        self.shingle_words = shingle_words
        self.percent = percent
        self.tile_weight = tile_weight
        self.cutoff = minhash.min_similarity_estimate(percent / 100)
        weight = (
            (1 + F.col("n_shingles") / _SHINGLES_PER_WEIGHT)
            .cast("float")
            .alias("weight")
        )
        centrality = members.groupBy("node").agg(F.sum("size").alias("centrality"))
        self.nodes = stored(
            nodes.select("node", "signature", "n_shingles", weight).join(
                centrality, "node"
            )
        )
        signatures = disable_broadcast(
            self.nodes.select("node", "signature", "n_shingles")
        )
        self.texts = stored(texts.toDF("node", "text").join(signatures, "node"))

    def groups(self) -> DataFrame:
        """Label each ``node`` that has an edge with the smallest node id in its component, as ``group``."""
        members = stored(
            self.members.join(self.nodes.drop("signature", "n_shingles"), "node")
        )
        centres = members.groupBy("key").agg(
            F.max(F.struct("centrality", "node"))["node"].alias("centre")
        )
        non_centres = stored(
            members.join(stored(centres), "key").filter("node != centre")
        )
        groups = _find_connected_components(
            self._links(self._around_centres(non_centres))
        )
        labelled = non_centres.join(groups, "node", "left").withColumn(
            "group", F.coalesce("group", "node")
        )
        edges = self._links(
            self._across_components(
                stored(labelled.select("key", "node", "group", "weight"))
            )
        )
        if edges.isEmpty():
            return groups
        # Spark cannot split skewed partitions in a full outer join, so use a left join and an anti join instead.
        group_merges = _find_connected_components(edges)
        relabelled = groups.join(group_merges.toDF("group", "merged"), "group", "left")
        newly_linked = group_merges.join(groups.select("node"), "node", "left_anti")
        return stored(
            newly_linked.union(relabelled.select("node", F.coalesce("merged", "group")))
        )

    def _around_centres(self, non_centres: DataFrame) -> DataFrame:
        signatures = self.nodes.select("node", "signature")
        pairs = (
            non_centres.select("centre", "node", "weight")
            .distinct()
            .join(signatures, "node")
        )
        pairs = pairs.join(signatures.toDF("centre", "other"), "centre")
        is_candidate = (
            minhash.estimate_jaccard(F.col("signature"), F.col("other")) >= self.cutoff
        )
        pairs = stored(pairs.filter(is_candidate).select("centre", "node", "weight"))
        block_counts = stored(
            pairs.groupBy("centre").agg(self._blocks(F.sum("weight")).alias("blocks"))
        )
        tile_id = F.xxhash64("centre", F.pmod(F.xxhash64("node"), "blocks")).alias(
            "tile"
        )
        tiles = pairs.join(block_counts, "centre").select(
            tile_id, F.explode(F.array("centre", "node")).alias("node")
        )
        return tiles.distinct().withColumn("group", F.col("node"))

    def _across_components(self, members: DataFrame) -> DataFrame:
        """Assign nodes to tiles by region: one bucket, or all large buckets with the same largest component.

        A cluster of near duplicates fills a bucket in every band. Merging those buckets shuffles its texts once
        instead of once per band.
        """
        group_weights = members.groupBy("key", "group").agg(
            F.sum("weight").alias("weight")
        )
        largest_group = F.max(F.struct("weight", "group"))["group"]
        leader = F.when(F.sum("weight") > self.tile_weight / 4, largest_group).alias(
            "leader"
        )
        mixed_buckets = stored(
            group_weights.groupBy("key")
            .agg(F.count("*").alias("groups"), leader)
            .filter("groups > 1")
        )
        region = (
            F.when(F.col("leader").isNull(), F.col("key"))
            .otherwise(F.xxhash64("leader"))
            .alias("region")
        )
        is_inside = F.col("group").eqNullSafe(F.col("leader")).alias("inside")
        members = stored(
            members.join(mixed_buckets, "key")
            .select(region, is_inside, "node", "group", "weight")
            .distinct()
        )
        members = self._thinned(members)

        # Nodes flagged "inside" go in the last blocks of a region, which need not be compared with each other.
        block_counts = [
            self._blocks(F.sum(F.when(F.col("inside") == flag, F.col("weight"))))
            for flag in (False, True)
        ]
        regions = stored(
            members.groupBy("region")
            .agg(*block_counts)
            .toDF("region", "open", "closed")
            .fillna(0)
        )
        node_hash = F.xxhash64("node", "region")
        is_inside = F.col("inside")
        block_id = F.when(
            is_inside, F.col("open") + F.pmod(node_hash, "closed")
        ).otherwise(F.pmod(node_hash, "open"))
        num_partners = F.when(is_inside, F.col("open")).otherwise(
            F.col("open") + F.col("closed")
        )
        assignments = members.join(regions.filter("open > 0"), "region").withColumn(
            "block", block_id
        )
        assignments = assignments.withColumn(
            "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
        )
        tile_id = F.xxhash64(
            "region", F.least("block", "partner"), F.greatest("block", "partner")
        )
        return assignments.select(tile_id.alias("tile"), "node", "group")

    def _thinned(self, members: DataFrame) -> DataFrame:
        """Prune unmatchable ``members`` from large regions, and flag as many of the rest as possible ``inside``.

        At threshold t, a match must share at least a fraction t of each node's shingles, and 2t / (1 + t) of the
        smaller node's. A node that shares less than t with all other nodes in large regions has no match there.
        Two nodes that each share less than 2t / (1 + t), flagged ``distant``, cannot match each other. Where the
        distant nodes outweigh the largest component, they replace it as the ``inside`` nodes, which need not be
        compared with each other.
        """
        outside_weights = (
            members.filter("NOT inside")
            .groupBy("region")
            .agg(F.sum("weight").alias("weight"))
        )
        large_regions = stored(
            outside_weights.filter(
                F.col("weight") > _LARGE_BUCKET_BLOCKS * self.tile_weight
            ).select("region")
        )
        if large_regions.isEmpty():
            return members
        candidates = members.join(large_regions, "region", "left_semi")
        num_shared = F.col("n_shingles") - F.col("n_own")
        num_shingles = F.col("n_shingles")
        is_unmatchable = 100 * num_shared < self.percent * num_shingles
        is_distant = (100 + self.percent) * num_shared < 2 * self.percent * num_shingles
        pruning_flags = self._own_shingles(candidates).select(
            "node", is_unmatchable.alias("hopeless"), is_distant.alias("distant")
        )
        candidates = stored(
            candidates.join(disable_broadcast(stored(pruning_flags)), "node", "left")
            .fillna(False)
            .filter("NOT hopeless")
        )
        weight_diff = F.sum(
            F.col("weight")
            * (F.col("distant").cast("int") - F.col("inside").cast("int"))
        )
        candidates = join_summary(
            candidates,
            candidates.groupBy("region").agg((weight_diff > 0).alias("mostly_distant")),
            ["region"],
        )
        candidates = candidates.withColumn(
            "inside",
            F.when(F.col("mostly_distant"), F.col("distant")).otherwise(
                F.col("inside")
            ),
        )
        return stored(
            members.join(large_regions, "region", "left_anti").unionByName(
                candidates.select(*members.columns)
            )
        )

    def _own_shingles(self, candidates: DataFrame) -> DataFrame:
        """Count the shingles unique to each node among ``candidates``. Ids with multiple rows are omitted."""
        texts = self.texts.join(
            disable_broadcast(stored(candidates.select("node").distinct())), "node"
        )
        node_range_fn = partial(minhash.shingle_holders, self.shingle_words)
        node_ranges = flat_map_texts(
            texts.select("text", "node"),
            node_range_fn,
            "shingle long, least long, greatest long",
        )
        node_ranges = node_ranges.groupBy("shingle").agg(
            F.min("least").alias("node"), F.max("greatest").alias("greatest")
        )
        unique_counts = (
            node_ranges.filter("node = greatest")
            .groupBy("node")
            .agg(F.count("*").alias("n_own"))
        )
        node_stats = texts.groupBy("node").agg(
            F.count("*").alias("rows"), F.max("n_shingles").alias("n_shingles")
        )
        return unique_counts.join(
            disable_broadcast(node_stats.filter("rows = 1")), "node"
        )

    def _blocks(self, weight: Column) -> Column:
        return F.ceil(weight / self.tile_weight)

    def _links(self, tiles: DataFrame) -> DataFrame:
        match_params = self.shingle_words, self.percent, self.cutoff

        def find_edges(tile: pa.Table) -> pa.Table:
            return minhash.find_tile_edges(*match_params, tile)

        tiles_with_text = stored(tiles).join(self.texts.drop("n_shingles"), "node")
        return stored(
            tiles_with_text.groupBy("tile").applyInArrow(find_edges, "a long, b long")
        )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with the smallest node id in its connected component, as ``group``."""
    with discarding_scratch():
        labels = stored(connected_components(edges))
        min_nodes = labels.groupBy("component").agg(F.min("node").alias("group"))
        return stored(
            join_summary(labels, min_nodes, ["component"]).select("node", "group"),
            keep=True,
        )
