"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from playmart.llm import minhash, near_dedup, plans
from playmart.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)


def get_shingles(text, shingle_size):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_near_dedup(texts, shingle_size, threshold_pct):
    shingle_sets = {
        doc_id: get_shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    adjacency = defaultdict(set)
    for left_id, left in shingle_sets.items():
        for right_id, right in shingle_sets.items():
            if (
                left_id < right_id
                and left
                and 100 * min(len(left), len(right))
                >= threshold_pct * max(len(left), len(right))
            ):
                intersection_size = len(left & right)
                if 100 * intersection_size >= threshold_pct * (
                    len(left) + len(right) - intersection_size
                ):
                    adjacency[left_id].add(right_id)
                    adjacency[right_id].add(left_id)
    group_ids = {}
    for min_id in sorted(shingle_sets):
        stack = [min_id]
        while stack:
            if (doc_id := stack.pop()) not in group_ids:
                group_ids[doc_id] = min_id
                stack += adjacency[doc_id]
    return {
        doc_id: (
            len(shingle_sets[doc_id]),
            group_ids[doc_id],
            doc_id == group_ids[doc_id],
        )
        for doc_id in shingle_sets
    }


def collect_results(df):
    return {doc_id: tuple(row)[1:] for doc_id, row in collect_by_id(df).items()}


def test_chains_and_clusters_near_threshold_match_brute_force_across_tiles(spark):
    chain = [generate_text(1, 200)]
    for seed in range(12):
        chain.append(replace_random_words(chain[-1], seed, 4))
    cluster = [
        replace_random_words(generate_text(2, 70), seed, 1 + seed % 3)
        for seed in range(150)
    ]
    shared_header = [
        generate_text(3, 80) + " " + generate_text(seed, 20) for seed in range(100, 140)
    ]
    texts = [
        *chain[::-1],
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "SOLO ",
        "a b",
        "b a",
        *cluster,
        *shared_header,
        *[generate_text(4, 30)] * 50,
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "digest", "node", "group"
    )
    expected = brute_force_near_dedup(dict(enumerate(texts)), 3, 85)
    assert 20 < sum(is_kept for *_, is_kept in expected.values()) < 200
    assert (
        collect_results(find_near_duplicate_groups(docs_df, 3, 85, tile_weight=8))
        == expected
    )


@pytest.mark.parametrize("own_words", [20, 10])
def test_templated_documents_avoid_all_pairs_tiling_without_missing_duplicates(
    spark, monkeypatch, own_words
):
    def links_spy(clusterer, tiles_df):
        tile_row_counts.append(tiles_df.count())
        return original_links(clusterer, tiles_df)

    tile_row_counts = []
    original_links = near_dedup._BucketClusterer._links
    monkeypatch.setattr(near_dedup._BucketClusterer, "_links", links_spy)
    texts = [
        f"{generate_text(1, 100 - own_words)} {generate_text(seed, own_words, 10**9)}"
        for seed in range(2, 1002)
    ]
    texts += [f"{text} again" for text in texts[:3]]
    actual = collect_results(
        find_near_duplicate_groups(
            make_documents_df(spark, texts), 3, 85, tile_weight=16
        )
    )
    assert (
        actual == brute_force_near_dedup(dict(enumerate(texts)), 3, 85)
        and not actual[1000][2]
    )
    # All-pairs tiling would replicate each document more than 60 times.
    assert sum(tile_row_counts) < 10 * len(texts)


def test_jaccard_estimate_corrects_for_random_collisions(spark):
    texts = [
        generate_text(1, 2000),
        *[
            replace_random_words(generate_text(1, 2000), num_edits, num_edits)
            for num_edits in (20, 100, 400)
        ],
        generate_text(2, 2000),
    ]
    signatures = minhash.sketch(3, 6, pa.array(texts))[2].to_pylist()
    pairs_df = spark.createDataFrame(
        [(signatures[0], other) for other in signatures], "a array<long>, b array<long>"
    )
    estimates = [
        row[0]
        for row in pairs_df.select(
            minhash.estimate_jaccard(F.col("a"), F.col("b"))
        ).collect()
    ]
    shingle_sets = [get_shingles(text, 3) for text in texts]
    assert np.allclose(
        estimates,
        [
            len(shingle_sets[0] & other) / len(shingle_sets[0] | other)
            for other in shingle_sets
        ],
        atol=0.12,
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text = generate_text(5, 100)
    rows = [
        (7, text),
        (7, text),
        (8, replace_random_words(text, 1, 1)),
        (None, text),
        (9, None),
        (10, None),
        (11, generate_text(6, 9)),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows), "kept", "rows")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id or 0 for row in deduplicated_df.collect()) == [
        0,
        7,
        9,
        10,
        11,
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_plan_matches_brute_force_on_sample_corpus(spark, data_root):
    actual = collect_results(
        plans.detect_near_duplicates(spark, str(data_root / "sf0.01"))
    )
    assert actual == brute_force_near_dedup(read_sample_texts(data_root), 3, 85)
