"""End-to-end tests for the corpus pipeline, using a synthetic corpus with one test case per stage."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from playmart.llm import plans
from tests.llm.corpus import EDGE_CASE_TEXTS, replace_random_words, generate_text

DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)


def write_corpus(spark, output_dir, texts, labels, benchmark_items):
    rows = [
        (doc_id, text, None, "web", text and len(text) or None, "mine")
        for doc_id, text in texts.items()
    ]
    spark.createDataFrame(rows, DOCUMENT_SCHEMA).write.parquet(
        f"{output_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )


def test_each_stage_drops_expected_documents_and_clean_documents_are_packed(
    spark, tmp_path
):
    texts = {
        doc_id: (
            generate_text(doc_id, 100 + doc_id)
            if doc_id % 4
            else f"w{doc_id} " * (100 + doc_id)
        )
        for doc_id in range(80)
    }
    footer = "\n".join(generate_text(seed, 8) for seed in range(500, 520))
    texts |= {
        101: generate_text(101, 90) + "\n" + footer,
        102: generate_text(102, 90) + "\n" + footer,
        103: texts[1] + "\n" + texts[2],
    }
    texts |= {
        104: texts[103],
        105: replace_random_words(texts[3], 1, 1),
        106: generate_text(106, 90) + " " + generate_text(999, 12),
    }
    texts |= dict(enumerate(EDGE_CASE_TEXTS[:3], 200))
    write_corpus(
        spark,
        tmp_path,
        texts,
        [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(60)],
        [(1, generate_text(999, 30))],
    )

    docs_df, remaining_ids = spark.read.parquet(f"{tmp_path}/documents.parquet"), set(
        texts
    )
    dropped_ids_by_stage = [{*range(0, 80, 4), 200, 201, 202}, {104}, {105}, {106}]
    for (name, stage), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        stage(spark, docs_df, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        previous_df, docs_df, remaining_ids = (
            docs_df,
            spark.read.parquet(f"{tmp_path}/{name}"),
            remaining_ids - dropped_ids,
        )
        assert docs_df.dtypes == previous_df.dtypes
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(remaining_ids)
    cleaned = {row.doc_id: row for row in docs_df.collect()}
    assert cleaned[101].text == texts[101] and cleaned[102].n_chars == len(
        cleaned[102].text
    ) < len(texts[102])
    segments = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert {segment.doc_id for segment in segments} == remaining_ids
    assert all(
        len(np.frombuffer(segment.ids, "<u4")) == segment.length for segment in segments
    )


@pytest.mark.parametrize(
    "texts, packed", [({}, []), ({1: "a b", None: "c d", 2: None}, [0, 1])]
)
def test_pipeline_handles_empty_tables_and_null_ids(spark, tmp_path, texts, packed):
    write_corpus(spark, tmp_path, texts, [], [])
    assert (
        sorted(
            segment.doc_id or 0
            for segment in corpus_pipeline.run(spark, str(tmp_path)).collect()
        )
        == packed
    )


def test_pipeline_packs_duplicate_row_once_and_long_text_without_truncation(
    spark, tmp_path
):
    long_text = "\n".join(generate_text(seed, 100) for seed in range(2000))
    write_corpus(
        spark,
        tmp_path,
        {1: long_text, 2: long_text + " more", 3: "a b"},
        [],
        [(1, generate_text(-1, 12, 7))],
    )
    duplicate_df = spark.createDataFrame(
        [(3, "a b", None, "web", 3, "mine")], DOCUMENT_SCHEMA
    )
    duplicate_df.write.mode("append").parquet(f"{tmp_path}/documents.parquet")
    lengths = dict(
        corpus_pipeline.run(spark, str(tmp_path))
        .groupBy("doc_id")
        .sum("length")
        .collect()
    )
    n_tokens = len(
        Tokenizer.from_file(plans.resolve_tokenizer_path(plans.TOKENIZER_FILE))
        .encode(long_text)
        .ids
    )
    assert (lengths[1], lengths[3]) == (n_tokens + 1, 3) and lengths[2] < n_tokens / 100
