"""Test Wu-Manber contamination search against a brute-force reference."""

import re
from hashlib import sha256

import pytest

from playmart.llm import plans
from playmart.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    lower_ascii,
    generate_text,
    read_sample_texts,
    with_conflicting_columns,
)


def brute_force_contamination(texts, items, window=10):
    def split_words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + window]), set()
            ).add(str(item_id))
    results = {}
    for doc_id, text in texts.items():
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        results[doc_id] = (len(words), sorted(hit_positions), sorted(matched_ids))
    return results


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("batch_bytes", [4 << 20, 400])
def test_finds_all_matches_across_item_lengths_and_batch_sizes(spark, batch_bytes):
    items = [
        (item_id, generate_text(item_id, length, 3))
        for item_id, length in enumerate([5, 6, 7, 9, 10, 11, 40, 40, 90])
    ]
    items += [
        (10, "SOLO!"),
        (11, None),
        (12, " - "),
        (13, "äöü, 漢字 x"),
        (100, items[6][1]),
        items[6],
    ]
    texts = (
        EDGE_CASE_TEXTS
        + [generate_text(seed, 300, 3) for seed in range(50, 70)]
        + [items[7][1].upper().replace(" ", ",\n")] * 2
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts), "n_words", "digest"
    )
    actual = collect_by_id(
        find_contamination(
            docs_df, make_benchmark_df(spark, items), batch_bytes=batch_bytes
        )
    )
    expected = brute_force_contamination(dict(enumerate(texts)), items)
    assert {
        doc_id: (row.n_words, row.hit_words, row.item_ids)
        for doc_id, row in actual.items()
    } == expected
    assert {row.digest for row in actual.values()} == {"mine"}


def test_drops_only_contaminated_documents_without_matching_across_boundaries(spark):
    words = generate_text(1, 10).split()
    docs_df = make_documents_df(
        spark,
        [" ".join(words[:5]), " ".join(words[5:]), (None, " ".join(words)), None],
        1,
    )
    docs_df = with_conflicting_columns(
        docs_df.orderBy("doc_id").coalesce(1), "contaminated", "document"
    )
    clean_df = drop_contaminated(
        docs_df, make_benchmark_df(spark, [(None, " ".join(words))])
    )
    assert (clean_df.columns, set(collect_by_id(clean_df))) == (
        docs_df.columns,
        {0, 1, 3},
    )


def test_40_mb_benchmark_uses_single_scan_without_shuffle(spark):
    def get_item_words(item_id):
        return [
            sha256(f"{item_id}-{position}".encode()).hexdigest()[:9]
            for position in range(1000)
        ]

    text_expr = "array_join(transform(sequence(0, 999), n -> left(sha2(concat(id, '-', n), 256), 9)), ' ') AS text"
    benchmark_df = spark.range(4000).selectExpr("id AS item_id", text_expr)
    passages = [
        get_item_words(0)[:10],
        ["clean", *get_item_words(3999)[-11:]],
        get_item_words(7)[-5:] + get_item_words(8)[:9],
    ]
    docs_df = spark.createDataFrame(
        enumerate(map(" ".join, passages)), "doc_id long, text string"
    )
    result_df = find_contamination(docs_df, benchmark_df)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
    assert [(row.hit_words, row.item_ids) for row in result_df.collect()] == [
        ([*range(10)], ["0"]),
        ([*range(1, 12)], ["3999"]),
        ([], []),
    ]


def test_finds_match_at_end_of_long_document(spark):
    docs_df = make_documents_df(
        spark, [f"{generate_text(1, 300_000)} {generate_text(2, 10)}"]
    )
    assert (
        find_contamination(
            docs_df, make_benchmark_df(spark, [(1, generate_text(2, 10))])
        )
        .first()
        .hit_words[0]
        == 300_000
    )


def test_handles_empty_inputs(spark):
    assert (
        not find_contamination(
            make_documents_df(spark, ["a"]), make_benchmark_df(spark, [])
        )
        .first()
        .contaminated
    )
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
    ).isEmpty()


def test_plan_matches_brute_force_on_sample_corpus(spark, data_root):
    expected = brute_force_contamination(
        read_sample_texts(data_root),
        read_sample_texts(data_root, "benchmark", "item_id").items(),
    )
    actual = collect_by_id(
        plans.compute_benchmark_overlap(spark, str(data_root / "sf0.01"))
    )
    assert any(row.contaminated for row in actual.values())
    assert {doc_id: tuple(row)[1:] for doc_id, row in actual.items()} == {
        doc_id: (
            n_words,
            len(hit_positions),
            len(item_ids),
            sha256(",".join(item_ids).encode()).hexdigest(),
            bool(hit_positions),
        )
        for doc_id, (n_words, hit_positions, item_ids) in expected.items()
    }
