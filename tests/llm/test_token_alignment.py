"""Tests that token alignments and their corpus-wide counts match a reference built on the tokenizer libraries."""

from bisect import bisect_left, bisect_right
from collections import Counter
from hashlib import sha256
from itertools import accumulate, pairwise

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from playmart.llm import plans
from playmart.llm.sentence_pieces import PieceModel
from playmart.llm.token_alignment import align_tokenizers
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)
from tests.llm.test_sentence_pieces import HARD_TEXTS


def align_tokens(text, tokenizer, sp_processor):
    """Return both token counts, the serialized alignment groups and the linked token ID pairs for one text."""
    b_ids = sp_processor.encode(text or "")
    pieces = [sp_processor.id_to_piece(token_id) for token_id in b_ids]
    b_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if sp_processor.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(b_ids, pieces)
    ]
    if not text or b"".join(b_bytes) != f" {text}".encode():
        return 0, 0, [], []
    encoding = tokenizer.encode(f" {text}", add_special_tokens=False)
    a_ids = encoding.ids
    a_ends, b_ends = (
        list(accumulate(map(len, tokens))) for tokens in (encoding.tokens, b_bytes)
    )
    groups = [
        "|".join(
            ",".join(
                map(str, ids[bisect_right(ends, start) : bisect_right(ends, stop)])
            )
            for ids, ends in ((a_ids, a_ends), (b_ids, b_ends))
        )
        for start, stop in pairwise([0, *sorted({*a_ends} & {*b_ends})])
    ]
    links = [
        (a_id, b_id)
        for a_id, (start, stop) in zip(a_ids, pairwise([0, *a_ends]))
        for b_id in b_ids[bisect_right(b_ends, start) : bisect_left(b_ends, stop) + 1]
    ]
    return len(a_ids), len(b_ids), groups, links


def brute_force_alignment_stats(rows):
    tokenizer = Tokenizer.from_file(plans.resolve_tokenizer_path(plans.TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    sp_processor = SentencePieceProcessor(
        model_file=plans.resolve_tokenizer_path(plans.SENTENCEPIECE_MODEL_FILE)
    )
    alignments = [
        (doc_id, *align_tokens(text, tokenizer, sp_processor)) for doc_id, text in rows
    ]
    counts = Counter(pair for *_, links in alignments for pair in set(links))
    max_counts = {pair[0]: count for pair, count in reversed(counts.most_common())}
    for doc_id, n_a, n_b, groups, links in alignments:
        n_best = sum(counts[pair] == max_counts[pair[0]] for pair in links)
        yield doc_id, n_a, n_b, len(groups), len(links), n_best, sum(
            map(counts.get, links)
        ), ";".join(groups)


def align(docs_df, **settings):
    model = PieceModel.load(
        plans.resolve_tokenizer_path(plans.SENTENCEPIECE_MODEL_FILE)
    )
    return align_tokenizers(
        docs_df, plans.resolve_tokenizer_path(plans.TOKENIZER_FILE), model, **settings
    )


@pytest.mark.parametrize(
    "settings",
    [{}, {"spill_records": 1, "radix_bits": 1, "fan_in": 2}],
    ids=["one", "many"],
)
def test_edge_cases_match_reference_with_single_and_multi_tier_merges(spark, settings):
    texts = [
        *EDGE_CASE_TEXTS,
        *HARD_TEXTS,
        *[generate_text(seed, 30) for seed in range(40)],
        *["Unquestionably the same."] * 40,
    ]
    rows = [
        *enumerate([*texts, generate_text(1, 200_000)]),
        (None, "Solo"),
        (None, "naïve"),
        (3, "Solo"),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows, partitions=6), "row", "groups", "run"
    )
    assert Counter(map(tuple, align(docs_df, **settings).collect())) == Counter(
        brute_force_alignment_stats(rows)
    )


def test_input_without_tokens_returns_zero_counts_or_no_rows(spark):
    # The third text is invalid UTF-8.
    docs_df = spark.sql(
        "SELECT * FROM VALUES (1, NULL), (2, ''), (3, string(X'61FF')) AS docs(doc_id, text)"
    )
    assert sorted(align(docs_df).collect()) == [
        (doc_id, 0, 0, 0, 0, 0, 0, "") for doc_id in (1, 2, 3)
    ]
    assert align(docs_df.limit(0)).isEmpty()


def test_alignment_plan_matches_reference_on_sample_corpus(spark, data_root):
    expected = [
        (*counts, groups and sha256(groups.encode()).hexdigest())
        for *counts, groups in brute_force_alignment_stats(
            read_sample_texts(data_root).items()
        )
    ]
    assert sorted(
        plans.compute_token_alignments(spark, str(data_root / "sf0.01")).collect()
    ) == sorted(expected)
