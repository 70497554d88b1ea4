"""Build the two independent feature views used to co-train the document quality classifier.

The content view uses only the text and carries no source information. The metadata view uses only the page's
categories and layout, not its wording: replacing letters with other letters leaves the view unchanged.
"""

import zlib
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from playmart.llm.words import (
    Words,
    distinct,
    sum_by_text,
    get_text_bytes,
    hash_windows,
)

# Words and categories are hashed into this many buckets, capping a serialized view at 33 kB for any text length.
NUM_TOKEN_BUCKETS = 1 << 14
# Inclusive upper bounds of the word-length histogram bins, in bytes. Longer words go into an overflow bin.
_NGRAM_SIZES = (1, 2, 4, 8, 16)
# Character classes: one per ASCII symbol, plus one each for uppercase, lowercase, digits and non-ASCII bytes.
_SYMBOL_BYTES = [byte for byte in range(0x20, 0x7F) if not chr(byte).isalnum()]
_CHAR_CLASSES = [
    *([symbol] for symbol in _SYMBOL_BYTES),
    range(0x41, 0x5B),
    range(0x61, 0x7B),
    range(0x30, 0x3A),
    range(0x80, 0x100),
]
_BYTE_TO_CHAR_CLASS = np.array(
    [[byte in char_class for char_class in _CHAR_CLASSES] for byte in range(256)],
    np.float32,
)


class View(NamedTuple):
    """Batch features: document ``i`` has float16 features ``measures[i]`` and ``tokens[bounds[i]:bounds[i + 1]]``."""

    measures: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.measures)), np.diff(self.bounds))

    def means(self, values: np.ndarray) -> np.ndarray:
        """Average the per-token ``values`` by document, returning 0 for documents with no tokens."""
        return np.bincount(self.owners(), values, len(self.measures)) / np.maximum(
            np.diff(self.bounds), 1
        )

    def packed(self) -> list[bytes]:
        """Serialize each document as 16-bit values: the dense feature count, the dense features, then the tokens."""
        header = np.uint16(self.measures.shape[1]).tobytes()
        tokens = [
            self.tokens[start:end].tobytes()
            for start, end in pairwise(self.bounds.tolist())
        ]
        return [
            header + features.tobytes() + doc_tokens
            for features, doc_tokens in zip(self.measures, tokens)
        ]

    @classmethod
    def unpacked(cls, rows: pa.Array) -> "View":
        """Deserialize one or more documents produced by :meth:`packed`."""
        data, offsets = get_text_bytes(rows)
        values = data.view(np.uint16)
        starts = offsets // 2
        prefix_indices = starts[:-1, None] + np.arange(1 + int(values[0]))
        bounds = starts - prefix_indices.shape[1] * np.arange(len(starts))
        return cls(
            values[prefix_indices[:, 1:]].view(np.float16),
            np.delete(values, prefix_indices.ravel()),
            bounds,
        )


def build_category_tokens(category_cols: Sequence[str]) -> Column:
    """Hash each category column's value to one token, treating null as a regular value."""
    tokens = [
        F.pmod(F.xxhash64(F.lit(name), name), F.lit(NUM_TOKEN_BUCKETS))
        for name in category_cols
    ]
    return F.array(*tokens).cast("array<int>")


def build_content_view(texts: pa.Array, words: Words) -> View:
    """Build features from each text's distinct words, character class frequencies and repetition metrics."""
    data, offsets = get_text_bytes(texts)
    char_freqs = np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets)],
        np.float32,
    )
    char_freqs = (
        char_freqs @ _BYTE_TO_CHAR_CLASS / np.maximum(np.diff(offsets), 1)[:, None]
    )
    compression_ratios = np.array(
        [len(zlib.compress(data[a:b], 1)) for a, b in pairwise(offsets)]
    ) / (np.diff(offsets) + 1)
    hashes = words.hashes()
    word_counts = np.maximum(words.counts(), 1)
    doc_indices = np.repeat(np.arange(len(texts)), words.counts())
    repetition = []
    for ngram_size in (1, 3):
        starts = words.window_starts(ngram_size)
        ngram_hashes = hash_windows(hashes, ngram_size)[starts]
        keys = doc_indices[starts].astype(np.uint64) << np.uint64(
            40
        ) | ngram_hashes >> np.uint64(24)
        distinct_counts = np.bincount(
            (distinct(keys) >> np.uint64(40)).astype(np.int64), minlength=len(texts)
        )
        repetition.append(
            (np.bincount(doc_indices[starts], minlength=len(texts)) - distinct_counts)
            / word_counts
        )
    adjacent_repeat_rates = (
        np.bincount(
            doc_indices[1:][(np.diff(hashes) == 0) & (np.diff(doc_indices) == 0)],
            minlength=len(texts),
        )
        / word_counts
    )
    # Square roots stabilize variance across low and high frequencies; the factor matches the other features' scale.
    repetition = np.column_stack([*repetition, adjacent_repeat_rates])
    features = np.column_stack(
        [
            4 * np.sqrt(char_freqs),
            repetition,
            np.sqrt(repetition),
            np.log(compression_ratios),
        ]
    )
    doc_token_keys = distinct(
        doc_indices * NUM_TOKEN_BUCKETS
        + (hashes % np.uint64(NUM_TOKEN_BUCKETS)).astype(np.int64)
    )
    bounds = np.searchsorted(
        doc_token_keys, NUM_TOKEN_BUCKETS * np.arange(len(texts) + 1)
    )
    return View(
        features.astype(np.float16),
        (doc_token_keys % NUM_TOKEN_BUCKETS).astype(np.uint16),
        bounds,
    )


def build_metadata_view(
    texts: pa.Array, words: Words, category_tokens: pa.Array
) -> View:
    """Build features from :func:`build_category_tokens` output, byte, word and line counts, and word lengths."""
    byte_counts = pc.binary_length(texts).fill_null(0).to_numpy() + 1
    word_counts = words.counts() + 1
    line_counts = pc.count_substring(texts.fill_null(""), "\n").to_numpy() + 1
    features = np.log(
        np.column_stack(
            [byte_counts, byte_counts / word_counts, word_counts / line_counts]
        )
    )
    left, right = np.triu_indices(features.shape[1])
    length_bins = np.searchsorted(_NGRAM_SIZES, words.ends - words.starts)
    length_freqs = [
        np.sqrt(sum_by_text(length_bins == bin_index, words.bounds) / word_counts)
        for bin_index in range(len(_NGRAM_SIZES) + 1)
    ]
    features = np.column_stack(
        [features, features[:, left] * features[:, right], *length_freqs]
    )
    bounds = np.append(0, np.cumsum(pc.list_value_length(category_tokens).to_numpy()))
    return View(
        features.astype(np.float16),
        category_tokens.flatten().to_numpy().astype(np.uint16),
        bounds,
    )
