"""Tests that the backtracking encoder and the decoder match the sentencepiece library exactly."""

import random
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from playmart.llm import plans
from playmart.llm.sentence_pieces import (
    TOKEN_ID_DTYPE,
    PieceEncoder,
    PieceModel,
    decode_pieces,
    encode_pieces,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)

# Adversarial inputs: runs of spaces (all merge scores tie), special symbols and out-of-vocabulary characters.
HARD_TEXTS = [
    *[
        " " * count + suffix
        for count in (1, 2, 15, 16, 17, 31, 40)
        for suffix in ("", "a", "\n")
    ],
    "▁a▁▁b ▁",
    "<s></s><unk><0x41><|endoftext|>",
    "a\x00b\r\n});\r\r�� \U0001fae0\U0010ffff",
    "=" * 333 + "ab" * 500,
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=plans.resolve_tokenizer_path(plans.SENTENCEPIECE_MODEL_FILE)
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load(plans.resolve_tokenizer_path(plans.SENTENCEPIECE_MODEL_FILE))


def packed(ids):
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def reference_bpe_merge(text, scores):
    """Apply naive BPE: merge the highest-scoring adjacent pair, leftmost on ties, until no merges remain."""
    parts = list(text)
    while candidates := [a + b for a, b in pairwise(parts) if a + b in scores]:
        i = [a + b for a, b in pairwise(parts)].index(max(candidates, key=scores.get))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@settings(max_examples=500, deadline=None)
@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(0, 5), min_size=1
    ),
    st.text("abc", min_size=1, max_size=30),
)
def test_backtracking_matches_reference_bpe_for_arbitrary_scores(scores, text):
    synthetic_model = PieceModel(
        {piece: piece_id for piece_id, piece in enumerate(scores)},
        scores,
        [],
        [],
        -1,
        -1,
    )
    assert PieceEncoder(synthetic_model).split(text) == reference_bpe_merge(
        text, scores
    )


def test_encoding_matches_library_for_every_piece_and_random_sequences(library, model):
    rng, pieces = random.Random(1), list(model.ids)
    texts = pieces + [
        "".join(rng.choices(pieces[: rng.choice([300, 32_000])], k=12))
        for _ in range(5000)
    ]
    ids, offsets = PieceEncoder(model).encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == library.encode(
        texts
    )


def test_round_trip_matches_library_for_edge_cases(spark, library, model):
    texts = [*EDGE_CASE_TEXTS, *HARD_TEXTS, generate_text(1, 250_000)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*texts, (None, "Solo"), (3, "Solo")]),
        "ids",
        "n_tokens",
        "other",
    )
    rows = decode_pieces(
        encode_pieces(docs_df.withColumn("given", docs_df.text), model), model
    ).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        ids = library.encode(row.given or "", add_bos=True, add_eos=True)
        assert (row.ids, row.n_tokens, row.text, row.other) == (
            packed(ids),
            len(ids),
            library.decode(ids),
            "mine",
        )
    no_bos_eos_df = encode_pieces(
        make_documents_df(spark, [None, "Solo"]), model, add_begin=False, add_end=False
    )
    assert {
        doc_id: row.ids for doc_id, row in collect_by_id(no_bos_eos_df).items()
    } == {0: b"", 1: packed(library.encode("Solo"))}
    assert decode_pieces(encode_pieces(docs_df.limit(0), model), model).isEmpty()


def test_decoding_matches_library_for_non_canonical_id_sequences(spark, library, model):
    rng = random.Random(2)
    byte_ids = [
        model.byte_ids[byte] for byte in b" A\xe2\x96\x81\xc3\xa9\xf0\x9f\xed\xa0\xff"
    ]
    candidate_ids = [
        0,
        1,
        2,
        *byte_ids,
        *[model.ids[piece] for piece in (" ", "  ", " a", "in")],
    ]
    rows = [rng.choices(candidate_ids, k=rng.randrange(7)) for _ in range(3000)]
    ids_df = spark.createDataFrame(
        [*enumerate(map(packed, rows)), (-1, None)], "doc_id long, ids binary"
    )
    actual = {
        doc_id: row.text
        for doc_id, row in collect_by_id(decode_pieces(ids_df, model)).items()
    }
    assert actual == {
        doc_id: library.decode(ids) if ids else ""
        for doc_id, ids in enumerate([[], *rows], -1)
    }


def test_round_trip_plan_matches_library_on_sample_corpus(spark, data_root, library):
    actual = collect_by_id(
        plans.run_sentencepiece_round_trip(spark, str(data_root / "sf0.01"))
    )
    for doc_id, text in read_sample_texts(data_root).items():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        digests = (
            sha256(packed(ids)).hexdigest(),
            sha256(library.decode(ids).encode()).hexdigest(),
        )
        assert actual[doc_id] == (doc_id, len(ids), *digests)
