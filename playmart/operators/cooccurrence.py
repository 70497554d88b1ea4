"""Exact top-k co-occurring items by number of shared groups, without generating all pairs in a large group.

Pairs in small groups, of a bounded size, are enumerated directly. Large groups are also counted exactly,
using three optimizations:

* Items that belong to exactly the same large groups form an equivalence class and are compared once per class.
  Since ties go to the smaller item, only the first few members of a class can appear in any item's top k.
* Two classes that share two large groups share one that is the largest of neither. So each class is
  paired only within its other groups. A very large group, which is the largest of all its members, generates no
  pairs at all. Each task keeps only its top few pairs, so the full set is never materialized or shuffled.
* A pair is counted in the smallest group it shares, so its overlap is at most the number of groups either class has
  from that one on. Probing a few classes first gives each class a lower bound that its top matches must reach, and
  pairs whose upper bound is below it are pruned before the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import truncating_divide
from playmart.operators.joins import join_summary
from playmart.operators.ranking import get_top_per_group
from playmart.scratch import materialize

MIN_COOCCURRENCES = 2


def find_top_cooccurring_items(
    memberships: DataFrame, k: int, short_group: int = 128
) -> DataFrame:
    """For each item in the (group, item) rows, find the ``k`` others that share the most groups with it (at least two).

    Returns item, position, other, shared and jaccard. Ties go to the smaller other item, and duplicate rows
    are ignored. ``short_group``, the maximum size of a small group, affects performance but never the result.
    """
    members = materialize(memberships.select("group", "item").distinct())
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    large_groups = materialize(sizes.filter(F.col("size") > short_group))

    pairs = _count_small_group_pairs(members.join(large_groups, "group", "left_anti"))
    if not large_groups.isEmpty():
        pairs = _add_large_group_counts(
            pairs, materialize(members.join(large_groups, "group")), k, short_group
        )
    top_pairs = get_top_per_group(
        pairs.filter(F.col("shared") >= MIN_COOCCURRENCES),
        ["item"],
        [F.desc("shared"), "other"],
        k,
    )

    counts = members.groupBy("item").agg(F.count("*").alias("groups"))
    with_counts = join_summary(
        top_pairs.join(counts, "item"), counts.toDF("other", "other_groups"), ["other"]
    )
    union_size = F.col("groups") + F.col("other_groups") - F.col("shared")
    return with_counts.select(
        "item",
        "position",
        "other",
        "shared",
        (F.col("shared") / union_size).alias("jaccard"),
    )


def _count_small_group_pairs(members: DataFrame) -> DataFrame:
    """Count shared groups per ordered pair of items. Each pair is counted in one direction and then mirrored."""
    item_lists = members.groupBy("group").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    later_items = F.slice("items", F.col("index") + 2, F.size("items"))
    counts = (
        item_lists.select("items", F.posexplode("items").alias("index", "a"))
        .select("a", F.explode(later_items).alias("b"))
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )
    symmetric_pairs = F.array(
        *[
            F.struct(F.col(x).alias("item"), F.col(y).alias("other"))
            for x, y in ("ab", "ba")
        ]
    )
    return counts.select(F.inline(symmetric_pairs), "shared")


def _add_large_group_counts(
    small_group_pairs: DataFrame, members: DataFrame, k: int, tile_size: int
) -> DataFrame:
    """Return all candidate top-``k`` pairs, with their small-group and large-group counts combined."""
    items = _assign_equivalence_classes(members)
    classes = materialize(
        items.groupBy("class").agg(
            F.min("item").alias("item"), F.first("groups").alias("groups")
        )
    )
    others = items.toDF("other", "other_class", "other_groups")
    first_members = materialize(
        get_top_per_group(others, ["other_class"], ["other"], k + 1).select(
            "other_class", "other"
        )
    )
    matches = _find_top_classes(classes, k + 1, tile_size).join(
        first_members, "other_class"
    )
    ranked = get_top_per_group(
        matches, ["class"], [F.desc("long_shared"), "other"], k + 1
    )
    top_matches = materialize(ranked.select("class", "other"))
    large_group_pairs = (
        items.join(top_matches, "class")
        .filter(F.col("item") != F.col("other"))
        .select("item", "other", F.lit(0))
    )

    candidates = (
        small_group_pairs.union(large_group_pairs)
        .groupBy("item", "other")
        .agg(F.sum("shared").alias("shared"))
    )
    with_classes = candidates.join(items, "item", "left").join(others, "other", "left")
    large_group_count = F.coalesce(
        F.size(F.array_intersect("groups", "other_groups")), F.lit(0)
    )
    return with_classes.select(
        "item", "other", (F.col("shared") + large_group_count).alias("shared")
    )


def _assign_equivalence_classes(members: DataFrame) -> DataFrame:
    """Return each item with its class (a 128-bit digest of its large groups) and their hashes, ordered by group size."""
    digest = F.struct(
        *[
            F.bit_xor(F.xxhash64(F.lit(half), "group")).alias(f"half_{half}")
            for half in (0, 1)
        ]
    )
    group_hashes = F.sort_array(
        F.collect_list(F.struct("size", F.xxhash64("group").alias("hash")))
    )["hash"]
    return materialize(
        members.groupBy("item").agg(digest.alias("class"), group_hashes.alias("groups"))
    )


def _find_top_classes(classes: DataFrame, k: int, tile_size: int) -> DataFrame:
    """For each class, find the ``k`` classes that share the most large groups with it (at least two)."""
    postings = classes.select(
        "*",
        F.posexplode(F.slice("groups", 1, F.size("groups") - 1)).alias(
            "index", "group"
        ),
    )
    postings = postings.withColumn("bound", F.size("groups") - F.col("index"))
    shared_groups = F.array_intersect("groups", "other_groups")
    pairs = _meetings(
        postings, _compute_lower_bounds(postings, k, max(k, tile_size)), tile_size
    )
    pairs = pairs.filter(F.get(shared_groups, 0) == F.col("group"))
    pairs = pairs.select(
        "class",
        "other_class",
        "first_other",
        F.size(shared_groups).alias("long_shared"),
    )
    eligible_pairs = pairs.filter(F.col("long_shared") >= MIN_COOCCURRENCES)
    top_pairs = get_top_per_group(
        eligible_pairs, ["class"], [F.desc("long_shared"), "first_other"], k
    )
    return top_pairs.select("class", "other_class", "long_shared")


def _compute_lower_bounds(places: DataFrame, k: int, num_probes: int) -> DataFrame:
    """Compute a lower bound on each class's ``k``-th best overlap from ``num_probes`` classes in its smallest group."""
    probes = get_top_per_group(places, ["group"], [F.desc("bound"), "item"], num_probes)
    pairs = join_summary(
        places.filter("index = 0"),
        probes.select("group", F.col("groups").alias("seen")),
        ["group"],
    )
    overlaps = pairs.select(
        "class", F.size(F.array_intersect("groups", "seen")).alias("floor")
    )
    ranked = get_top_per_group(overlaps, ["class"], [F.desc("floor")], k)
    return materialize(ranked.filter(F.col("position") == k).select("class", "floor"))


def _meetings(places: DataFrame, floors: DataFrame, tile_size: int) -> DataFrame:
    """Generate candidate pairs per group: each class with those that could reach its lower bound, plus a few extra.

    A group's classes are ordered by descending upper bound and split into tiles of about ``tile_size``, to spread the
    work across tasks. A class is joined only to the first tiles, and to none where its own upper bound is too low.
    """

    def count_above(level: Column) -> Column:
        higher_levels = F.filter("levels", lambda x: x["level"] > level)
        return F.aggregate(
            higher_levels, F.lit(0).cast("long"), lambda acc, x: acc + x["count"]
        )

    own_level = _quantize_bound(F.col("bound"))
    lower_bound = F.greatest("floor", F.lit(MIN_COOCCURRENCES))
    histogram = places.groupBy("group", own_level.alias("level")).count()
    histogram = histogram.groupBy("group").agg(
        F.collect_list(F.struct("level", "count")).alias("levels")
    )
    with_histogram = join_summary(places, histogram, ["group"])
    position = count_above(own_level) + F.pmod(
        F.xxhash64("class"), count_above(own_level - 1) - count_above(own_level)
    )
    targets = with_histogram.select(
        "group", truncating_divide(position, tile_size), "class", "item", "groups"
    )
    targets = targets.toDF(
        "group", "tile", "other_class", "first_other", "other_groups"
    )
    queries = join_summary(
        places.join(floors, "class", "left").filter(F.col("bound") >= lower_bound),
        histogram,
        ["group"],
    )
    tiles = F.sequence(
        F.lit(0).cast("long"),
        truncating_divide(count_above(_quantize_bound(lower_bound) - 1) - 1, tile_size),
    )
    tiled_queries = queries.select(
        "group", "class", "groups", F.explode(tiles).alias("tile")
    )
    return tiled_queries.join(targets.hint("merge"), ["group", "tile"])


def _quantize_bound(bound: Column) -> Column:
    """Map a bound to an order-preserving log scale of under 250 levels, so a group's histogram fits in one row."""
    return F.floor(8 * F.log2(bound))
