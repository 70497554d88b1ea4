"""Batch tokenization with a word-level cache, so each distinct word is tokenized only once."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from playmart.llm.words import get_text_bytes

_WORDS_PER_CALL = 10_000
_PUNCTUATION = b".,;:!?#$%&*"
_SPACE, _LINE_FEED = 0x20, 0x0A


class WordTokenizer:
    """Caching wrapper that returns the same ids as a ``tokenizers`` tokenizer with ``add_special_tokens=False``.

    A byte-level tokenizer never merges across the start of whitespace, or a letter with the punctuation after it.
    Texts are split at those points and the segments looked up in the cache. Other tokenizer types encode whole texts.
    The cache is cleared once it exceeds ``max_cache_size`` words, which bounds memory per task.
    """

    def __init__(self, tokenizer_json: str, max_cache_size: int = 1_000_000):
        self._most_remembered = max_cache_size
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(json.loads(tokenizer_json))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's start offset, followed by the total. Nulls have no tokens."""
        data, offsets = get_text_bytes(texts)
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[offsets] = True
        if self._by_word:
            split_mask[1:-1] |= _find_safe_splits(data)
        split_offsets = np.flatnonzero(split_mask)
        segments = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
        )
        segments = segments.dictionary_encode()
        encoded = self._ids_of(segments.dictionary).take(segments.indices)
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)],
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_list(pa.uint32())
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        if len(self._words) > self._most_remembered or not self._by_word:
            self._forget()
        input_indices = pc.index_in(self._words, words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = np.flatnonzero(
            input_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        encoded_batches = [
            self._encoded(new_words.slice(start, _WORDS_PER_CALL))
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        self._words, self._ids = pa.concat_arrays(
            [self._words, new_words]
        ), pa.concat_arrays([self._ids, *encoded_batches])
        return self._ids.take(cache_indices)

    def _encoded(self, words: pa.Array) -> pa.Array:
        texts = [
            word.decode(errors="replace")
            for word in words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        ]
        encoding = self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(texts) + 1))
        return pa.LargeListArray.from_arrays(
            bounds, pa.array(encoding.ids, pa.uint32())
        )


def _find_safe_splits(data: np.ndarray) -> np.ndarray:
    """Return a mask of the adjacent byte pairs that a byte-level tokenizer is guaranteed to split."""
    # Only printable ASCII and two-byte characters from U+00C0 onward are assumed to be non-whitespace.
    is_non_space = (data > _SPACE) & (data < 0x7F)
    is_printable_ascii = is_non_space.copy()
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    next_bytes = data[1:]
    split_mask = is_non_space[:-1] & (
        (next_bytes == _SPACE) | (next_bytes == _LINE_FEED)
    )
    split_mask[1:] |= (
        split_mask[:-1] & (next_bytes[:-1] == _LINE_FEED) & is_printable_ascii[2:]
    )
    is_letter = (data[:-1] | 0x20) - ord("a") < 26
    return split_mask | is_letter & np.isin(
        next_bytes, np.frombuffer(_PUNCTUATION, np.uint8), kind="table"
    )


def _preserves_word_boundaries(tokenizer_config: dict) -> bool:
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and tokenizer_config.get("normalizer") is None
        and not any(
            set(token["content"].encode()) & {_SPACE, _LINE_FEED, *_PUNCTUATION}
            or token["lstrip"]
            or token["rstrip"]
            for token in tokenizer_config.get("added_tokens", ())
        )
    )
