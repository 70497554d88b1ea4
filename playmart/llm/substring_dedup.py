"""Deduplicate long word sequences across documents by repeatedly doubling the length of matching windows.

A window can only be a duplicate if its sub-windows are. Short windows are therefore compared across the corpus
first, and only those shared by at least two documents are doubled at each level: 13, 25 and 50 words by default.

Before the final level, it is enough to track one sub-window per full window, provided every occurrence selects
the same one. That sub-window is the seed, or minimizer: the lowest-hash first-level window that starts in the first
half of the full window (winnowing; Schleimer, Wilkerson and Aiken, SIGMOD 2003). Adjacent windows share seeds, so
the only level that covers the entire corpus shuffles about one position in thirteen, with no false negatives.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import (
    left_join_as_struct,
    flat_map_texts,
    stored,
    refresh_n_chars,
    with_arrow_columns,
)
from playmart.llm.words import (
    TOKEN_TABLE,
    Words,
    combine_hashes,
    build_coverage_mask,
    split_words,
    sum_by_text,
    hash_windows,
)
from playmart.scratch import delete_materialized, discarding_scratch

_POSITION_MASK = np.uint64((1 << 32) - 1)


def remove_repeated_substrings(
    docs: DataFrame, min_words: int = 50, shortest: int = 12
) -> DataFrame:
    """Remove from ``text`` every span of ``min_words`` words that also occurs under a lower ``doc_id``.

    Words are split on ASCII whitespace and compared without normalization, always against the original input.
    Removing a word also removes its trailing whitespace. Adds ``n_words`` (before removal) and ``n_removed``, and
    updates ``n_chars`` if present. The initial window length comes from repeatedly halving ``min_words`` without
    going below ``shortest``. Doubling stops when no candidates remain or at ``min_words``, whose windows cover any
    longer duplicate. Full windows are identified by two 64-bit hashes: the window's and its seed's.

    Null text stays null and has zero words. Duplicates within a ``doc_id`` are kept, so rows sharing an id do not
    affect each other. Rows with a null id are left unchanged and excluded from matching. Texts are never truncated.
    Empty input gives empty output, and existing columns with the output names are overwritten.
    """
    if min_words < 2:
        raise ValueError("min_words must be at least 2")
    lengths = [(min_words + 1) // 2, min_words]
    while lengths[0] > 1 and (lengths[0] + 1) // 2 >= shortest:
        lengths.insert(0, (lengths[0] + 1) // 2)
    with discarding_scratch():
        duplicates = stored(_find_duplicate_windows(docs, lengths), keep=True)
    joined, match_col = left_join_as_struct(docs, [F.col("doc_id")], duplicates)
    schema = "text string, n_words long, n_removed long"
    deduplicated = with_arrow_columns(
        joined,
        partial(_remove_duplicate_spans, min_words),
        schema,
        "text",
        F.col(match_col)["survivors"],
    )
    return refresh_n_chars(deduplicated.drop(match_col))


def _find_duplicate_windows(docs: DataFrame, lengths: list[int]) -> DataFrame:
    """Return, per affected document, the hashes of its full windows that also occur in an earlier document."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select("text", "doc_id")
    candidates = texts.withColumn("survivors", F.lit(None).cast("array<long>"))
    for level, length in enumerate(lengths):
        is_final_level = length == lengths[-1]
        join_keys = ["seed", "hash"] if is_final_level else ["hash"]
        schema = ", ".join(f"{name} long" for name in ["doc_id", *join_keys])
        windows = stored(
            flat_map_texts(
                candidates, partial(_build_level_windows, lengths, level), schema
            )
        )
        doc_id_ranges = windows.groupBy(*join_keys).agg(
            F.min("doc_id").alias("first"), F.max("doc_id").alias("last")
        )
        shared_keys = stored(
            doc_id_ranges.filter(F.col("first") < F.col("last")).drop("last")
        )
        duplicates = windows.join(shared_keys, join_keys)
        if is_final_level:
            duplicates = duplicates.filter(F.col("doc_id") > F.col("first"))
        matched_hashes = duplicates.groupBy("doc_id").agg(
            F.collect_list("hash").alias("survivors")
        )
        if is_final_level or shared_keys.isEmpty():
            return matched_hashes
        matched_hashes = stored(matched_hashes)
        delete_materialized(windows, shared_keys)
        next_candidates = (
            candidates.drop("survivors")
            .join(matched_hashes, "doc_id")
            .select("text", "doc_id", "survivors")
        )
        prev_candidates = candidates
        candidates = stored(next_candidates)
        delete_materialized(prev_candidates, matched_hashes)


def _build_level_windows(
    lengths: list[int],
    level: int,
    texts: pa.Array,
    doc_ids: pa.Array,
    survivors: pa.Array,
) -> list:
    """Build the windows to compare at ``level`` by extending the seeds that matched at the previous level."""
    words = split_words(texts, TOKEN_TABLE)
    hashes = words.hashes()
    starts = words.window_starts(lengths[-1])
    seeds = _sliding_argmin(
        hash_windows(hashes, lengths[0]), lengths[-1] - lengths[-2] + 1
    )[starts]
    if level:
        prev_hashes = hash_windows(hashes, lengths[level - 1])[seeds]
        is_candidate = _is_in_owner_list(prev_hashes, words.owners(seeds), survivors)
        starts = starts[is_candidate]
        seeds = seeds[is_candidate]
        prev_hashes = prev_hashes[is_candidate]
    is_final_level = level == len(lengths) - 1
    positions = starts if is_final_level else seeds[np.diff(seeds, prepend=-1) > 0]
    doc_indices = words.owners(positions)
    window_hashes = hash_windows(hashes, lengths[level])[positions]
    unique_indices = np.sort(
        np.unique(
            combine_hashes(window_hashes, doc_indices.astype(np.uint64)),
            return_index=True,
        )[1]
    )
    keys = [prev_hashes, window_hashes] if is_final_level else [window_hashes]
    return [
        doc_ids.take(doc_indices[unique_indices]),
        *(key[unique_indices].view(np.int64) for key in keys),
    ]


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the minimum hash in each sliding window, taking the leftmost on ties."""
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window_size:
        step = min(width, window_size - width)
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    return (minima & _POSITION_MASK).astype(np.int64)


def _is_in_owner_list(
    hashes: np.ndarray, doc_indices: np.ndarray, hash_lists: pa.Array
) -> np.ndarray:
    """Return a mask of the hashes that appear in their own document's hash list."""
    flat_hashes = hash_lists.flatten().to_numpy().view(np.uint64)
    flat_doc_indices = np.repeat(
        np.arange(len(hash_lists), dtype=np.uint64),
        pc.list_value_length(hash_lists).fill_null(0),
    )
    lookup_keys = pa.array(combine_hashes(flat_hashes, flat_doc_indices))
    return pc.is_in(
        combine_hashes(hashes, doc_indices.astype(np.uint64)), lookup_keys
    ).to_numpy(zero_copy_only=False)


def _remove_duplicate_spans(min_words: int, texts: pa.Array, copies: pa.Array) -> list:
    n_words = split_words(texts, TOKEN_TABLE).counts()
    n_removed = np.zeros(len(texts), np.int64)
    has_duplicates = copies.is_valid()
    words = split_words(texts.filter(has_duplicates), TOKEN_TABLE)
    starts = words.window_starts(min_words)
    is_duplicate = _is_in_owner_list(
        hash_windows(words.hashes(), min_words)[starts],
        words.owners(starts),
        copies.filter(has_duplicates),
    )
    remove_mask = build_coverage_mask(
        starts[is_duplicate], min_words, len(words.starts)
    )
    n_removed[has_duplicates.to_numpy(zero_copy_only=False)] = sum_by_text(
        remove_mask, words.bounds
    )
    originals = texts.filter(has_duplicates).cast(pa.binary()).to_pylist()
    deduplicated = pa.array(
        [
            _remove_words(text, doc_index, words, remove_mask)
            for doc_index, text in enumerate(originals)
        ],
        pa.binary(),
    )
    return [
        pc.replace_with_mask(texts, has_duplicates, deduplicated.view(pa.string())),
        n_words,
        n_removed,
    ]


def _remove_words(
    text: bytes | None, doc_index: int, words: Words, remove_mask: np.ndarray
) -> bytes | None:
    word_start, word_end = words.bounds[doc_index : doc_index + 2]
    if not remove_mask[word_start:word_end].any():
        return text
    byte_offsets = np.append(
        words.starts[word_start:word_end] - words.offsets[doc_index], len(text)
    )
    span_bounds = [
        0,
        *byte_offsets[
            np.flatnonzero(
                np.diff(remove_mask[word_start:word_end], prepend=False, append=False)
            )
        ],
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(span_bounds[0::2], span_bounds[1::2])
    )
