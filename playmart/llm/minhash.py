"""Shingling, b-bit MinHash signatures (Li and König, WWW 2010), and pairwise comparison within a tile."""

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.llm.frames import to_list_array, iter_slices
from playmart.llm.words import (
    LOWERCASE_TOKEN_TABLE,
    combine_hashes,
    distinct,
    split_words,
    hash_windows,
)

NUM_PERMUTATIONS = 256
BITS_PER_HASH = 2
SIGNATURE_LONGS = NUM_PERMUTATIONS * BITS_PER_HASH // 64
# Maximum probability that the similarity estimate rejects a pair exactly at the threshold.
_ESTIMATE_FALSE_NEGATIVE_RATE = 1e-9
# The same bound for LSH banding. Bands are made as selective as this rate allows.
_BAND_FALSE_NEGATIVE_RATE = 1e-5
_LOW_BIT_MASK = sum(1 << shift for shift in range(0, 64, BITS_PER_HASH))
_PERMUTATION_INDICES = np.arange(NUM_PERMUTATIONS, dtype=np.uint64)
_HASH_MULTIPLIERS = (
    combine_hashes(_PERMUTATION_INDICES, _PERMUTATION_INDICES + np.uint64(1))
    | np.uint64(1)
).astype(np.uint32)[:, None]
_SHINGLE_BATCH_SIZE = 512
_COLUMN_BATCH_SIZE = 4096


def choose_rows_per_band(threshold: float) -> int:
    """Return the largest LSH band size that meets the target false negative rate for a pair at the threshold."""
    return max(
        (
            rows
            for rows in range(1, 7)
            if (1 - threshold**rows) ** (NUM_PERMUTATIONS // rows)
            <= _BAND_FALSE_NEGATIVE_RATE
        ),
        default=1,
    )


def min_similarity_estimate(threshold: float) -> float:
    """Return the estimated similarity below which a pair has a negligible probability of meeting the threshold."""
    match_prob = threshold + (1 - threshold) / 2**BITS_PER_HASH
    tail_prob = 0.0
    for num_matches in range(NUM_PERMUTATIONS + 1):
        tail_prob += (
            comb(NUM_PERMUTATIONS, num_matches)
            * match_prob**num_matches
            * (1 - match_prob) ** (NUM_PERMUTATIONS - num_matches)
        )
        if tail_prob > _ESTIMATE_FALSE_NEGATIVE_RATE:
            return _correct_for_collisions(NUM_PERMUTATIONS - num_matches + 0.5)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity from two packed signatures."""
    num_mismatches = F.lit(0)
    for index in range(SIGNATURE_LONGS):
        xor_bits = mismatch_bits = left[index].bitwiseXOR(right[index])
        for shift in range(1, BITS_PER_HASH):
            mismatch_bits = mismatch_bits.bitwiseOR(
                F.shiftrightunsigned(xor_bits, shift)
            )
        num_mismatches += F.bit_count(mismatch_bits.bitwiseAND(_LOW_BIT_MASK))
    return _correct_for_collisions(num_mismatches)


def compute_shingle_sets(texts: pa.Array, length: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes. A text under ``length`` words is one shingle."""
    words = split_words(texts, LOWERCASE_TOKEN_TABLE)
    hashes = words.hashes()
    shingles = hash_windows(hashes, length)
    return [
        (
            distinct(shingles[start : stop - length + 1])
            if stop - start >= length
            else hash_windows(hashes[start:stop], max(1, stop - start))
        )
        for start, stop in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())
    ]


def shingle_holders(length: int, texts: pa.Array, nodes: pa.Array) -> list:
    """Return each distinct shingle with the minimum and maximum id of the ``nodes`` that contain it."""
    shingle_sets = compute_shingle_sets(texts, length)
    shingles = np.concatenate([np.zeros(0, np.uint64), *shingle_sets]).view(np.int64)
    order = np.argsort(shingles)
    node_ids = np.repeat(
        nodes.to_numpy(), [len(shingle_set) for shingle_set in shingle_sets]
    )[order]
    unique_shingles, run_starts = np.unique(shingles[order], return_index=True)
    return [
        unique_shingles,
        np.minimum.reduceat(node_ids, run_starts),
        np.maximum.reduceat(node_ids, run_starts),
    ]


def sketch(length: int, rows_per_band: int, texts: pa.Array) -> list:
    """Compute each text's shingle count, 128-bit shingle set digest, packed signature and LSH band keys."""
    shingle_sets = compute_shingle_sets(texts, length)
    minhashes = np.full(
        (len(shingle_sets), NUM_PERMUTATIONS), np.iinfo(np.uint32).max, np.uint32
    )
    for row, shingles in zip(minhashes, shingle_sets):
        shingles_u32 = shingles.astype(np.uint32)
        for start in range(0, len(shingles_u32), _SHINGLE_BATCH_SIZE):
            np.minimum(
                row,
                (
                    _HASH_MULTIPLIERS
                    * shingles_u32[start : start + _SHINGLE_BATCH_SIZE]
                ).min(axis=1),
                out=row,
            )
    # The low bits of a product depend only on the low bits of its factors, so rehash before truncating to b bits.
    rehashed = combine_hashes(minhashes.astype(np.uint64), _PERMUTATION_INDICES)
    low_bits = (rehashed & np.uint64(2**BITS_PER_HASH - 1)).reshape(
        -1, 64 // BITS_PER_HASH
    )
    signatures = np.bitwise_or.reduce(
        low_bits << np.arange(0, 64, BITS_PER_HASH, dtype=np.uint64), axis=1
    )
    num_bands = NUM_PERMUTATIONS // rows_per_band
    band_keys = (
        rehashed[:, : num_bands * rows_per_band].reshape(-1, rows_per_band).sum(axis=1)
    )
    row_offsets = np.arange(len(shingle_sets) + 1)
    return [
        [len(shingles) for shingles in shingle_sets],
        [
            xxhash.xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ],
        to_list_array(signatures.view(np.int64), row_offsets * SIGNATURE_LONGS),
        to_list_array(band_keys.view(np.int64), row_offsets * num_bands),
    ]


def find_tile_edges(
    length: int, percent: int, cutoff: float, tile: pa.Table
) -> pa.Table:
    """Return spanning edges (a, b) that connect the ``group`` values of similar texts in a tile.

    Signatures filter out most pairs; the remaining candidates are verified against their full shingle sets.
    """
    groups = tile["group"].to_numpy()
    signatures = (
        tile["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .view(np.uint64)
        .reshape(len(groups), -1)
    )
    num_mismatches = np.zeros((len(groups), len(groups)), np.uint16)
    for column in signatures.T:
        xor_bits = mismatch_bits = column[:, None] ^ column
        for shift in range(1, BITS_PER_HASH):
            mismatch_bits = mismatch_bits | xor_bits >> np.uint64(shift)
        num_mismatches += np.bitwise_count(mismatch_bits & np.uint64(_LOW_BIT_MASK))
    is_candidate = (_correct_for_collisions(num_mismatches) >= cutoff) & (
        groups[:, None] != groups
    )
    rows = np.flatnonzero(is_candidate.any(axis=1))
    edges = set()
    if len(rows):
        texts = tile["text"].take(rows).combine_chunks()
        intersections = _compute_intersection_sizes(
            [
                shingles
                for (batch,) in iter_slices([texts])
                for shingles in compute_shingle_sets(batch, length)
            ]
        )
        sizes = intersections.diagonal()
        is_similar = 100 * intersections >= percent * (
            sizes[:, None] + sizes - intersections
        )
        for component_mask in _iter_connected_components(
            is_similar & is_candidate[np.ix_(rows, rows)]
        ):
            min_group, *other_groups = np.unique(groups[rows[component_mask]]).tolist()
            edges.update((min_group, group) for group in other_groups)
    return pa.table(
        {
            name: pa.array([edge[index] for edge in edges], pa.int64())
            for index, name in enumerate("ab")
        }
    )


def _correct_for_collisions(num_mismatches):
    """Estimate similarity from the number of mismatched b-bit hashes, correcting for random collisions."""
    collision_prob = 1 / 2**BITS_PER_HASH
    return (1 - num_mismatches / NUM_PERMUTATIONS - collision_prob) / (
        1 - collision_prob
    )


def _compute_intersection_sizes(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the sets' incidence matrix by its transpose."""
    sizes = [len(shingle_set) for shingle_set in shingle_sets]
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    is_repeat = np.diff(shingles[order]) == 0
    is_shared = np.append(is_repeat, False) | np.append(False, is_repeat)
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[order][is_shared]
    columns = np.cumsum(np.append(True, ~is_repeat)[is_shared]) - 1
    intersections = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMN_BATCH_SIZE):
        batch = slice(*np.searchsorted(columns, [start, start + _COLUMN_BATCH_SIZE]))
        incidence = np.zeros(
            (len(shingle_sets), columns[batch][-1] - start + 1), np.float32
        )
        incidence[rows[batch], columns[batch] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def _iter_connected_components(adjacency: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a boolean node mask for each connected component that has at least one edge."""
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        component_mask = frontier = np.arange(len(unvisited)) == unvisited.argmax()
        while frontier.any():
            frontier = adjacency[frontier].any(axis=0) & ~component_mask
            component_mask = component_mask | frontier
        unvisited &= ~component_mask
        yield component_mask
