"""Tests that line and substring deduplication match their reference implementations."""

from hashlib import sha256
from itertools import pairwise

import pytest
import xxhash

from playmart.llm import plans
from playmart.llm.line_dedup import remove_repeated_chunks
from playmart.llm.substring_dedup import remove_repeated_substrings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    replace_random_words,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)


def lines(seed, count):
    return [generate_text(seed * 1000 + i, 4) for i in range(count)]


def reference_chunk_boundaries(all_lines):
    """Return chunk boundaries at local minima of the two-line rolling hash, computing each hash from scratch."""
    hashes = [0, *map(xxhash.xxh3_64_intdigest, all_lines)]
    rolling_hashes = [
        (previous * 1_000_003 + current) % (2**61 - 1)
        for previous, current in pairwise(hashes)
    ]
    boundaries = [
        i
        for i in range(2, len(all_lines) - 1)
        if rolling_hashes[i - 1] > rolling_hashes[i] < rolling_hashes[i + 1]
    ]
    return [0, *boundaries, len(all_lines)]


def reference_chunk_dedup(texts):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        all_lines = (text or "").encode().split(b"\n")
        retained_lines = []
        for start, stop in pairwise(reference_chunk_boundaries(all_lines)):
            chunk = b"\n".join(all_lines[start:stop])
            if stop - start < 2 or chunk.isspace() or chunk not in seen:
                retained_lines += all_lines[start:stop]
            seen.add(chunk)
        results[doc_id] = (
            text and b"\n".join(retained_lines).decode(),
            len(all_lines) - len(retained_lines),
        )
    return results


def reference_window_dedup(texts, window_size):
    seen, results = set(), {}
    for doc_id, text in sorted(texts.items()):
        words = (text or "").encode().split()
        windows = [
            b" ".join(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        removed = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        seen.update(windows)
        results[doc_id] = (
            len(words),
            len(removed),
            [word for i, word in enumerate(words) if i not in removed],
        )
    return results


def test_chunk_dedup_is_shift_invariant_and_keeps_first_occurrence(spark):
    passage = lines(1, 60)
    texts = [
        "\n".join(lines(seed, seed) + passage + lines(seed + 50, 3))
        for seed in range(2, 12)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n\n\n\n",
        "\n\n\n\n",
        "\n".join(lines(99, 20) * 3),
        "a\nb",
        "a\nb",
        "a\nB",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "version", "spans", "n_lines"
    ).selectExpr("*", "0L AS n_chars")
    actual = collect_by_id(remove_repeated_chunks(docs_df))
    expected = reference_chunk_dedup(dict(enumerate(texts)))
    assert {
        doc_id: (row.text, row.n_removed_lines) for doc_id, row in actual.items()
    } == expected
    assert actual[0].text == texts[0] and all(
        48 <= actual[doc_id].n_removed_lines <= 60 for doc_id in range(1, 10)
    )
    assert all(
        row.spans == "mine" and row.n_chars == len(row.text)
        for row in actual.values()
        if row.text
    )


def test_chunk_dedup_handles_null_and_duplicate_ids(spark):
    rows = [(None, "a\nb"), (1, "a\nb"), (1, "a\nb"), (2, "a\nb"), (2, "c\nd")]
    actual = sorted(
        (row.doc_id or 0, row.text)
        for row in remove_repeated_chunks(make_documents_df(spark, rows)).collect()
    )
    assert actual == [(0, "a\nb"), (1, "a\nb"), (1, "a\nb"), (2, ""), (2, "c\nd")]


@pytest.mark.parametrize("min_words, shortest", [(50, 12), (9, 2)])
def test_substring_dedup_removes_exactly_the_duplicate_windows(
    spark, min_words, shortest
):
    passage = generate_text(1, 400).split()
    texts = [
        f"{generate_text(size, size)}\n{' '.join(passage[size : 2 * size])}\t {generate_text(-size, 7)}"
        for size in range(44, 56)
    ]
    texts = [
        " ".join(passage),
        *texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        replace_random_words(" ".join(passage), 1, 5),
        generate_text(2, 60) * 3,
    ]
    texts += [
        "la " * 70,
        "la " * 50,
        "la " * 49,
        "LA " * 70,
        *[generate_text(seed, 300, 2) for seed in range(5)],
    ]
    texts += [generate_text(3, 9000), generate_text(3, 9000)[20_000:]]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "survivors", "hash", "n_words"
    )
    rows_by_id = collect_by_id(remove_repeated_substrings(docs_df, min_words, shortest))
    expected = reference_window_dedup(dict(enumerate(texts)), min_words)
    actual = {
        doc_id: (row.n_words, row.n_removed, (row.text or "").encode().split())
        for doc_id, row in rows_by_id.items()
    }
    assert actual == expected
    assert all(
        row.text == texts[doc_id] and row.survivors == "mine"
        for doc_id, row in rows_by_id.items()
        if not row.n_removed
    )


def test_substring_dedup_handles_null_and_duplicate_ids(spark):
    rows = [
        (None, "a b c d"),
        (1, "a b c d"),
        (1, "a b c d"),
        (2, "x\na b c d\ty"),
        (2, None),
    ]
    actual = remove_repeated_substrings(make_documents_df(spark, rows), 4).collect()
    assert sorted((row.doc_id or 0, row.text or "") for row in actual) == [
        (0, "a b c d"),
        (1, "a b c d"),
        (1, "a b c d"),
        (2, ""),
        (2, "x\ny"),
    ]


@pytest.mark.parametrize(
    "operator", [remove_repeated_chunks, remove_repeated_substrings]
)
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_documents_df(spark, [])).isEmpty()


def test_dedup_plans_match_reference_on_sample_corpus(spark, data_root):
    texts = read_sample_texts(data_root)
    data_dir = str(data_root / "sf0.01")
    assert {
        doc_id: tuple(row)[1:]
        for doc_id, row in collect_by_id(
            plans.detect_duplicate_substrings(spark, data_dir)
        ).items()
    } == {
        doc_id: (n_words, n_removed, sha256(b" ".join(retained_words)).hexdigest())
        for doc_id, (n_words, n_removed, retained_words) in reference_window_dedup(
            texts, 50
        ).items()
    }
    actual = collect_by_id(plans.remove_duplicate_lines(spark, data_dir))
    assert {
        doc_id: (row.text, row.n_removed_lines) for doc_id, row in actual.items()
    } == reference_chunk_dedup(texts)
