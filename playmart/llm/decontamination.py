"""Find benchmark passages in documents using word-level Wu-Manber search (Wu and Manber, TR 94-17, 1994)."""

from collections import defaultdict
from collections.abc import Iterable
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import (
    left_join_as_struct,
    to_list_array,
    iter_slices,
    stored,
    with_arrow_columns,
)
from playmart.llm.words import (
    LOWERCASE_ALPHANUMERIC_TABLE,
    Words,
    combine_hashes,
    build_coverage_mask,
    split_words,
    hash_windows,
)

_CONTAMINATION_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
# The text is split into lanes of this many words, so all lane cursors advance in one vectorized operation.
_WORDS_PER_LANE = 64
# Shift table sizing: the minimum number of one-byte slots per block, and the minimum number in total.
_SLOTS_PER_BLOCK, _LEAST_SLOTS = 4, 1 << 18
# Each 64-bit entry packs a window's bucket key in the high 32 bits and its benchmark byte offset in the low 32 bits.
_POSITION_MASK = np.uint64((1 << 32) - 1)


class _PatternIndex(NamedTuple):
    """The shift table and sorted entries for all benchmark windows of a given length."""

    length: int
    shifts: np.ndarray
    entries: np.ndarray


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, batch_bytes: int = 48 << 20
) -> DataFrame:
    """Annotate each document with its n-gram overlap with the ``benchmark`` items (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. Every n-gram of ``window``
    words in an item is searched for; shorter items are matched in full. The added columns are ``n_words``,
    ``hit_words`` (zero-based positions of the words covered by any match), ``item_ids`` (the matching items,
    as sorted strings) and ``contaminated``.

    The search index is broadcast, so the benchmark is split into batches of about ``batch_bytes`` of text. Each
    Python worker holds one batch, which for prose takes three to four times its size in memory. The first batch is
    searched in a single scan with no shuffle, and each additional batch costs another scan of the documents.

    A null or empty document or item text has no words. Duplicate items count once, a null item id becomes the
    empty string, and each document row is evaluated on its own full text, regardless of its id. Empty input produces
    empty output, an empty benchmark flags nothing, and existing columns with the output names are overwritten.
    """
    if window < 1 or not 0 < batch_bytes <= 1 << 30:
        raise ValueError(
            "window must be at least 1, and batch_bytes from 1 byte to 1 GiB"
        )
    items_df = benchmark.filter(F.length("text") > 0)
    items_df = items_df.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"
    ).distinct()
    num_batches = max(
        1,
        ceil(
            (items_df.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / batch_bytes
        ),
    )

    def search_batch(df: DataFrame, batch_id: int) -> DataFrame:
        batch_items = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_batches)) == batch_id
        ).toArrow()
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_benchmark_index(batch_items, window)
        )
        return with_arrow_columns(
            df, partial(_search, broadcast_index), _CONTAMINATION_SCHEMA, "text"
        )

    result_df = search_batch(docs, 0)
    if num_batches > 1:
        array_cols = ["hit_words", "item_ids"]
        digest = F.sha2("text", 256)
        batch_dfs = (
            search_batch(docs.select("text"), batch_id).filter(F.size("item_ids") > 0)
            for batch_id in range(1, num_batches)
        )
        hit_dfs = [
            stored(df.select(digest.alias("digest"), *array_cols)) for df in batch_dfs
        ]
        hits_by_digest = reduce(DataFrame.union, hit_dfs).groupBy("digest")
        result_df, hits_col = left_join_as_struct(
            result_df,
            [digest],
            hits_by_digest.agg(
                *[F.flatten(F.collect_set(c)).alias(c) for c in array_cols]
            ),
        )
        merged_cols = {
            c: F.sort_array(F.array_union(c, F.coalesce(F.col(hits_col)[c], F.array())))
            for c in array_cols
        }
        result_df = result_df.withColumns(merged_cols).drop(hits_col)
    return result_df.withColumn("contaminated", F.size("hit_words") > 0)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return the documents that contain no benchmark window, with their columns unchanged."""
    nested_df = docs.select(F.struct("*").alias("document"), "text")
    return (
        find_contamination(nested_df, benchmark, window)
        .filter(~F.col("contaminated"))
        .select("document.*")
    )


def _build_benchmark_index(items: pa.Table, window: int) -> tuple:
    """Return the item ids, their space-terminated words, each item's byte offset, and a pattern index per length.

    Items are processed one slice at a time, so peak memory is little more than the size of the result.
    """
    benchmark_text = bytearray()
    item_offsets = [np.zeros(0, np.int64)]
    parts_by_length = defaultdict(list)
    for (texts,) in iter_slices([items["text"].combine_chunks()]):
        words = split_words(texts, LOWERCASE_ALPHANUMERIC_TABLE)
        hashes, word_counts = words.hashes(), words.counts()
        word_offsets = len(benchmark_text) + np.append(
            0, np.cumsum(words.ends - words.starts + 1)
        )
        benchmark_text += b" ".join([*words.data.split(), b""])
        item_offsets.append(word_offsets[words.bounds[:-1]])
        short_item_starts = {
            int(length): words.bounds[:-1][word_counts == length]
            for length in set(word_counts)
            if 0 < length < window
        }
        for length, starts in (
            short_item_starts | {window: words.window_starts(window)}
        ).items():
            if len(starts):
                parts_by_length[length].append(
                    _hash_windows(words, hashes, word_offsets, starts, length)
                )
    pattern_indexes = [
        tuple(_build_pattern_index(length, *zip(*parts)))
        for length, parts in parts_by_length.items()
    ]
    return (
        items["item_id"].to_pylist(),
        benchmark_text,
        np.concatenate(item_offsets),
        pattern_indexes,
    )


def _get_block_size(length: int) -> int:
    return min(3, (length + 1) // 2)


def _hash_windows(
    words: Words,
    hashes: np.ndarray,
    word_offsets: np.ndarray,
    starts: np.ndarray,
    length: int,
) -> tuple:
    """Return the entries for the windows at ``starts``, their block hashes, and each block's distance to a window end."""
    block_hashes = hash_windows(hashes, _get_block_size(length))
    suffix_offset = length - _get_block_size(length)
    # Deduplicate windows within each item.
    item_indices = words.owners(starts).astype(np.uint64)
    starts = starts[
        np.unique(
            combine_hashes(hash_windows(hashes, length)[starts], item_indices),
            return_index=True,
        )[1]
    ]
    distances = np.full(
        len(block_hashes), suffix_offset + 1, np.min_scalar_type(length)
    )
    for offset in range(suffix_offset + 1):
        distances[starts + offset] = suffix_offset - offset
    # Bucket windows by their suffix block, then subdivide by their prefix block.
    entries = combine_hashes(
        block_hashes[starts + suffix_offset], block_hashes[starts]
    ) & ~_POSITION_MASK | word_offsets[starts].astype(np.uint64)
    return (
        entries,
        block_hashes[distances <= suffix_offset].astype(np.uint32),
        distances[distances <= suffix_offset],
    )


def _build_pattern_index(
    length: int, entries: tuple, block_hashes: tuple, distances: tuple
) -> _PatternIndex:
    """Build the index for one length. A block shifts the cursor to the nearest possible window end, or else past it."""
    num_slots = max(
        _LEAST_SLOTS, 1 << (_SLOTS_PER_BLOCK * sum(map(len, block_hashes))).bit_length()
    )
    shifts = np.full(
        num_slots, length - _get_block_size(length) + 1, distances[0].dtype
    )
    for slice_hashes, slice_distances in zip(block_hashes, distances):
        np.minimum.at(shifts, slice_hashes & np.uint32(num_slots - 1), slice_distances)
    sorted_entries = np.concatenate(entries)
    sorted_entries.sort()
    return _PatternIndex(length, shifts, sorted_entries)


def _search(tables: Broadcast, texts: pa.Array) -> list:
    item_ids, benchmark_text, item_offsets, pattern_indexes = tables.value
    words = split_words(texts, LOWERCASE_ALPHANUMERIC_TABLE)
    hashes = words.hashes()
    match_starts = []
    match_lengths = []
    matched_ids = [set() for _ in range(len(texts))]
    for pattern_index in map(_PatternIndex._make, pattern_indexes):
        for text_idx, start, bucket in _find_candidate_matches(
            words, hashes, pattern_index
        ):
            phrase, offsets = (
                words.phrase(start, pattern_index.length) + b" ",
                pattern_index.entries[bucket] & _POSITION_MASK,
            )
            if matched_offsets := [
                offset
                for offset in offsets.tolist()
                if benchmark_text.startswith(phrase, offset)
            ]:
                match_starts.append(start)
                match_lengths.append(pattern_index.length)
                matched_ids[text_idx].update(
                    item_ids[item_no - 1]
                    for item_no in item_offsets.searchsorted(matched_offsets, "right")
                )
    hit_positions = np.flatnonzero(
        build_coverage_mask(
            np.array(match_starts, np.int64),
            np.array(match_lengths, np.int64),
            len(hashes),
        )
    )
    hit_words = to_list_array(
        hit_positions - words.bounds[words.owners(hit_positions)],
        np.searchsorted(hit_positions, words.bounds),
    )
    return [words.counts(), hit_words, [sorted(ids) for ids in matched_ids]]


def _find_candidate_matches(
    words: Words, hashes: np.ndarray, pattern_index: _PatternIndex
) -> Iterable[tuple[int, int, slice]]:
    """Return the text index, start position and bucket of entries to verify for each candidate match."""
    block_size = _get_block_size(pattern_index.length)

    def hash_blocks_at(positions: np.ndarray) -> np.ndarray:
        return hash_windows(
            hashes[positions + np.arange(block_size)[:, None]], block_size
        )[0]

    suffix_offset = pattern_index.length - block_size
    cursors = np.arange(0, len(hashes) - pattern_index.length + 1, _WORDS_PER_LANE)
    lane_ends = np.minimum(
        cursors + _WORDS_PER_LANE, len(hashes) - pattern_index.length + 1
    )
    zero_shift_positions = [cursors[:0]]
    while len(cursors):
        shifts = pattern_index.shifts[
            hash_blocks_at(cursors + suffix_offset)
            & np.uint64(len(pattern_index.shifts) - 1)
        ]
        zero_shift_positions.append(cursors[shifts == 0])
        cursors = cursors + np.maximum(shifts, 1).astype(np.int64)
        cursors, lane_ends = (
            cursors[cursors < lane_ends],
            lane_ends[cursors < lane_ends],
        )

    starts = np.concatenate(zero_shift_positions)
    keys = combine_hashes(
        hash_blocks_at(starts + suffix_offset), hash_blocks_at(starts)
    )
    text_indices = words.owners(starts)
    low = pattern_index.entries.searchsorted(keys & ~_POSITION_MASK)
    high = pattern_index.entries.searchsorted(keys | _POSITION_MASK, "right")
    is_candidate = (low < high) & (
        starts + pattern_index.length <= words.bounds[text_indices + 1]
    )
    return zip(
        text_indices[is_candidate],
        starts[is_candidate],
        map(slice, low[is_candidate], high[is_candidate]),
    )
