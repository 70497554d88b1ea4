"""Tests that the vectorised word splitter and tokenizer match their reference implementations."""

import os
import re
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm.frames import iter_slices
from playmart.llm.tokenizing import WordTokenizer
from playmart.llm.words import (
    LOWERCASE_ALPHANUMERIC_TABLE,
    TOKEN_TABLE,
    split_words,
    hash_windows,
)
from tests.llm.corpus import lower_ascii

TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "a",
    "Bc",
    "é",
    "漢",
    " ",
    " ",
    "\x85",
    "\0",
    "'s",
    "'",
    ".",
    "!",
    "7",
    "<|endoftext|>",
    "x" * 9,
]
TEXTS_STRATEGY = st.lists(
    st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
    min_size=1,
    max_size=5,
)


@given(TEXTS_STRATEGY)
@settings(deadline=None)
def test_split_words_matches_regex_and_hashes_match_only_for_equal_ngrams(texts):
    for translation_table, pattern, normalize in (
        (TOKEN_TABLE, r"[^\x20\x09-\x0D]+", lambda text: text or ""),
        (LOWERCASE_ALPHANUMERIC_TABLE, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii),
    ):
        expected = [re.findall(pattern, normalize(text)) for text in texts]
        words = split_words(
            pa.array(["skipped", *texts], pa.string()).slice(1), translation_table
        )
        actual = [
            words.data[start:end].decode()
            for start, end in zip(words.starts, words.ends)
        ]
        assert (actual, words.counts().tolist()) == (
            sum(expected, []),
            [len(doc_words) for doc_words in expected],
        )
        for window_size in (1, 3):
            ngrams = list(zip(*[actual[offset:] for offset in range(window_size)]))
            hashes = hash_windows(words.hashes(), window_size).tolist()
            assert (
                len(set(zip(ngrams, hashes, strict=True)))
                == len(set(ngrams))
                == len(set(hashes))
            )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_caching_does_not_change_token_ids(name):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    word_tokenizer = WordTokenizer(tokenizer_json)

    @given(TEXTS_STRATEGY)
    @settings(deadline=None, max_examples=400)
    def assert_matches_reference(texts):
        ids, offsets = word_tokenizer.encode(pa.array(texts, pa.string()))
        actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
        assert actual == [
            reference_tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts
        ]

    assert_matches_reference()


def test_iter_slices_yields_each_row_once_without_splitting_it():
    texts = pa.array(["a" * size for size in (0, 5, 50, 3, 3, 3, 3, 0)])
    batches = [batch.to_pylist() for (batch,) in iter_slices([texts], 10)]
    assert len(batches) > 2 and sum(batches, []) == texts.to_pylist()
