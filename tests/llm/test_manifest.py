"""Test the manifest and its versions against Merkle trees built from scratch in pure Python."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from playmart.llm.manifest import Manifest, recompute_path_digests, get_sibling_digests
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

DOCUMENT_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(
        *[
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        ]
    )


def get_merkle_path(nodes, index, arity):
    """Return the digests on the path from the node at ``index`` to the root, and their siblings."""
    path, siblings = [nodes[index]], []
    while len(nodes) > 1:
        group_start = index - index % arity
        siblings += nodes[group_start:index] + nodes[index + 1 : group_start + arity]
        nodes, index = [
            digest(*nodes[i : i + arity]) for i in range(0, len(nodes), arity)
        ], index // arity
        path.append(nodes[index])
    return path, siblings


def rebuild_tree_per_edit(rows, edit_fn, arity=8):
    """Yield each row's ID, leaf, subroot, root, siblings, and its path in the tree rebuilt with only that row edited."""
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0], leaf_of(row)))
    shards = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    subroots = [
        get_merkle_path(list(map(leaf_of, shard)), 0, arity)[0][-1] for shard in shards
    ]
    for shard_index, shard in enumerate(shards):
        leaves, (upper_path, upper_siblings) = list(
            map(leaf_of, shard)
        ), get_merkle_path(subroots, shard_index, arity)
        for leaf_index, row in enumerate(shard):
            new_shard_path, shard_siblings = get_merkle_path(
                [
                    *leaves[:leaf_index],
                    leaf_of(edit_fn(row)),
                    *leaves[leaf_index + 1 :],
                ],
                leaf_index,
                arity,
            )
            new_upper_path, _ = get_merkle_path(
                [
                    *subroots[:shard_index],
                    new_shard_path[-1],
                    *subroots[shard_index + 1 :],
                ],
                shard_index,
                arity,
            )
            yield row[0], leaves[leaf_index], subroots[shard_index], upper_path[
                -1
            ], "".join(
                shard_siblings + upper_siblings
            ), new_shard_path + new_upper_path[
                1:
            ]


def make_edge_case_rows():
    """Build shards sized just below, at and just above node and block boundaries, plus edge-case rows."""
    shard_sizes = {
        None: 1,
        "": 2,
        "Z": 7,
        "de": 8,
        "en": 65,
        "es": 9,
        "fr": 64,
        "é": 1,
        "ｚ": 27,
        "\U0001f600": 28,
    }
    langs = [lang for lang, size in shard_sizes.items() for _ in range(size)]
    rows = [
        (index * 37 % 401 - 99, "web", lang, 9, generate_text(index, 4))
        for index, lang in enumerate(langs)
    ]
    rows += [
        (500, None, "odd", None, text)
        for text in [*EDGE_CASE_TEXTS, generate_text(1, 50_000)]
    ]
    return rows + [
        (None, None, "odd", None, None),
        (None, "-", "odd", -1, "1:-"),
        *[(7, "web", "odd", 4, "same")] * 90,
    ]


@pytest.mark.parametrize("arity, block_height", [(8, 1), (3, 2), (8, 3)])
def test_each_version_matches_full_rebuild_with_single_edit(
    spark, many_slices, arity, block_height
):
    def apply_edit(row):
        return (*row[:4], row[4] and row[4] + "!") if (row[0] or 0) % 2 else row

    rows = make_edge_case_rows()
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(5),
        "digest",
        "shard",
        "path",
        "position",
    )
    edits_df = docs_df.filter("doc_id % 2 != 0 OR doc_id = 500")
    edits_df = edits_df.withColumn(
        "new_text", F.expr("IF(doc_id = 500, text, text || '!')")
    )
    versions_df = Manifest.build(
        docs_df, arity=arity, block_height=block_height
    ).versions(edits_df)
    actual_df = versions_df.withColumns(
        {
            "path": get_sibling_digests(F.col("path")),
            "copies": F.array_join("copies", ""),
        }
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        (*proof, "".join(nodes) if nodes[0] != proof[1] else "", nodes[-1])
        for *proof, nodes in rebuild_tree_per_edit(rows, apply_edit, arity)
    )


def test_single_leaf_is_root_and_each_distinct_edit_creates_version(spark):
    row = (1, "web", "en", 2, "Hi")
    manifest = Manifest.build(spark.createDataFrame([row], DOCUMENT_SCHEMA))
    proofs_df = manifest.proofs().withColumn(
        "path", recompute_path_digests(F.col("leaf"), F.col("path"))
    )
    assert manifest.root() == leaf_of(row) and proofs_df.collect() == [
        (1, *[leaf_of(row)] * 3, [leaf_of(row)])
    ]
    edits = [(*row, "a"), (*row, "a"), (*row, None), (2, *row[1:], "unknown row")]
    versions = manifest.versions(
        spark.createDataFrame(edits, f"{DOCUMENT_SCHEMA}, new_source string")
    ).collect()
    expected = [leaf_of((1, source, *row[2:])) for source in ("a", None)]
    assert sorted(version.version_root for version in versions) == sorted(expected)


def test_empty_manifest_has_no_root(spark):
    docs_df = spark.createDataFrame([], DOCUMENT_SCHEMA)
    manifest = Manifest.build(docs_df)
    assert manifest.root() is None and manifest.versions(docs_df).isEmpty()
