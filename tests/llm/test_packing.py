"""Test that sequence packing preserves every token, with no overlaps and little padding."""

import os
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import plans
from playmart.llm.packing import assemble_sequences, solve_subset_sum, pack_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], plans.TOKENIZER_FILE)


def tokenize_texts(tokenizer_path, texts):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }


def get_validated_sequence_sizes(pieces):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == sizes[piece.sequence_id] and piece.length > 0
        sizes[piece.sequence_id] += piece.length
    assert list(sizes) == list(range(len(sizes)))
    return list(sizes.values())


@given(
    st.dictionaries(st.integers(1, 30), st.integers(1, 3), max_size=5),
    st.integers(0, 60),
)
def test_subset_sum_solution_is_optimal(counts, capacity):
    reachable_sums = {
        np.dot(list(counts), multiplicities)
        for multiplicities in product(*[range(count + 1) for count in counts.values()])
    }
    selected = solve_subset_sum(counts, capacity)
    assert selected <= Counter(counts)
    assert sum(selected.elements()) == max(
        total for total in reachable_sums if total <= capacity
    )


def test_documents_round_trip_when_many_share_a_hard_to_pack_length(
    spark, tokenizer_path
):
    texts = (
        EDGE_CASE_TEXTS[:5]
        + [generate_text(seed, seed * 3) for seed in range(40)]
        + [" a" * 39] * 200
        + [" a" * 127]
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "length", "position", "group"
    )
    pieces_df = pack_documents(docs_df, tokenizer_path, capacity=64, max_slack=2)
    pieces = pieces_df.collect()
    restored_tokens = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(restored_tokens[piece.doc_id])
        restored_tokens[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert restored_tokens == tokenize_texts(tokenizer_path, dict(enumerate(texts)))
    sizes = get_validated_sequence_sizes(pieces)
    assert max(sizes) == 64 and min(sizes[:-1]) >= 62

    for sequence in assemble_sequences(pieces_df, 64).collect():
        parts = sorted(
            (piece.offset, piece.ids)
            for piece in pieces
            if piece.sequence_id == sequence.sequence_id
        )
        ids = b"".join(ids for _, ids in parts)
        assert sequence.ids == (
            ids if (len(ids) // 4).bit_count() == 1 else ids.ljust(256, b"\0")
        )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark, tokenizer_path):
    pieces = pack_documents(
        make_documents_df(spark, [(None, "a"), (1, "b c"), (1, "b c")]), tokenizer_path
    ).collect()
    assert get_validated_sequence_sizes(pieces) == [8]
    assert pack_documents(make_documents_df(spark, []), tokenizer_path).isEmpty()


def test_plan_packs_sample_corpus_losslessly_with_little_padding(
    spark, data_root, tokenizer_path
):
    expected = tokenize_texts(tokenizer_path, read_sample_texts(data_root))
    pieces = plans.build_packed_pieces(spark, str(data_root / "sf0.01")).collect()
    packed_token_counts = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.start):
        ids = np.array(expected[piece.doc_id], "<u4")
        assert (piece.start, piece.doc_tokens) == (
            packed_token_counts[piece.doc_id],
            len(ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.start : piece.start + piece.length]
        )
        packed_token_counts[piece.doc_id] += piece.length
    assert packed_token_counts == {doc_id: len(ids) for doc_id, ids in expected.items()}
    sizes = get_validated_sequence_sizes(pieces)
    assert max(sizes) <= 1024 and sum(sizes) > 0.995 * 1024 * len(sizes)
