"""Helpers for building small test corpora. All texts are synthetic."""

import random

import pyarrow.parquet as pq

# Edge cases every operator must handle: null, empty, whitespace-only, single word, non-ASCII, and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "Solo",
    "ÄÖÜ äöü 漢字 x \U0001f600",
    "z" * 100_000,
]


def generate_text(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def replace_random_words(text, seed, num_edits):
    """Return ``text`` with up to ``num_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark, texts, partitions=3):
    """Create a documents DataFrame from (doc_id, text) pairs or plain texts, which use their list index as doc_id."""
    rows = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").repartition(
        partitions
    )


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.selectExpr("*", *[f"'mine' AS {name}" for name in names])


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def read_sample_rows(data_root, table, scale="sf0.01"):
    return pq.read_table(data_root / scale / f"{table}.parquet").to_pylist()


def read_sample_texts(data_root, table="documents", key="doc_id"):
    return {row[key]: row["text"] for row in read_sample_rows(data_root, table)}


def lower_ascii(text):
    return (text or "").encode().lower().decode()
