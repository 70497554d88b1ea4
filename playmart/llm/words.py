"""Vectorized tokenization and word hashing for batches of texts, operating on their UTF-8 bytes."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = 0x20
_WHITESPACE = b" \t\n\v\f\r"
_NON_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# Odd multipliers with well-distributed bits: the golden ratio constant and the two SplitMix64 mixing constants.
_GOLDEN, _MIX_1, _MIX_2 = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def _build_translation_table(separators: bytes, fold_case: bool) -> bytes:
    table = bytes(_SPACE if byte in separators else byte for byte in range(256))
    return table.lower() if fold_case else table


# Translation tables that define tokenization by mapping each separator to a space. Case folding is ASCII-only.
TOKEN_TABLE = _build_translation_table(_WHITESPACE, fold_case=False)
LOWERCASE_TOKEN_TABLE = _build_translation_table(_WHITESPACE, fold_case=True)
LOWERCASE_ALPHANUMERIC_TABLE = _build_translation_table(
    _NON_ALPHANUMERIC, fold_case=True
)


class Words(NamedTuple):
    """A tokenized batch of texts. Word ``w`` is ``data[starts[w]:ends[w]]``.

    Text ``i`` begins at byte ``offsets[i]`` and contains the words from ``bounds[i]`` up to ``bounds[i + 1]``.
    """

    data: bytes
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each of the word ``positions``."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start position of every window of ``length`` words that fits within a single text."""
        return np.flatnonzero(
            np.repeat(self.bounds[1:], self.counts()) - np.arange(len(self.starts))
            >= length
        )

    def phrase(self, start: int, length: int) -> bytes:
        """Return ``length`` words (at least one) from position ``start``, joined by single spaces."""
        return b" ".join(
            self.data[self.starts[start] : self.ends[start + length - 1]].split()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, mixing its bytes directly if it has at most 16 and using XXH3 otherwise."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = combine_hashes(
            lengths.astype(np.uint64),
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)],
        )
        long_indices = np.flatnonzero(lengths > 8)
        second_chunks = (
            uint64_view[self.starts[long_indices] + 8]
            & _LOW_BYTE_MASKS[np.minimum(lengths[long_indices] - 8, 8)]
        )
        hashes[long_indices] = combine_hashes(hashes[long_indices], second_chunks)
        long_indices = long_indices[lengths[long_indices] > 16]
        spans = zip(
            self.starts[long_indices].tolist(), self.ends[long_indices].tolist()
        )
        hashes[long_indices] = np.array(
            [xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans],
            np.uint64,
        )
        return hashes


def get_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets, ending with the total length. Nulls count as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array, translation_table: bytes) -> Words:
    """Tokenize ``texts`` using one of the translation tables above. A null text has no words."""
    data, offsets = get_text_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()).fill_null(b""), b"", b" ")
    )
    # Pad the buffer so that 64-bit reads of the last word stay in bounds.
    data = data.tobytes().translate(translation_table) + b" " * 16
    edges = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False)
    )
    starts = edges[0::2].copy()
    ends = edges[1::2].copy()
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of 64-bit values element-wise."""
    mixed = first * _GOLDEN + second
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIX_1
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MIX_2
    mixed ^= mixed >> np.uint64(32)
    return mixed


def hash_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every sliding window of ``length`` values by recursively combining the hashes of its two halves."""
    if length == 1:
        return hashes
    half_hashes = hash_windows(hashes, length - length // 2)
    step = length // 2
    return combine_hashes(half_hashes[:-step], half_hashes[step:])


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct ``values`` in ascending order."""
    sorted_values = np.sort(values)
    return (
        sorted_values[np.append(True, sorted_values[1:] != sorted_values[:-1])]
        if len(sorted_values)
        else sorted_values
    )


def build_coverage_mask(
    starts: np.ndarray, lengths: np.ndarray | int, size: int
) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the given spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + lengths, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def sum_by_text(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of ``values[bounds[i]:bounds[i + 1]]`` for each text ``i``."""
    return np.diff(np.append(0, np.cumsum(values))[bounds])
