"""Turn raw documents into training sequences: quality filtering, deduplication, decontamination and packing.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``labels`` and ``benchmark``, and processes the
full output of the previous stage. All stages but the last preserve the input columns, whatever their names.
No stage truncates long texts, and every stage returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.decontamination import drop_contaminated
from playmart.llm.frames import stored
from playmart.llm.line_dedup import remove_repeated_chunks
from playmart.llm.near_dedup import drop_near_duplicates
from playmart.llm.plans import pack_with_checksums, read_table
from playmart.llm.quality import train_quality_model
from playmart.scratch import delete_materialized, discarding_scratch


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the co-trained classifier rejects: junk, toxic, null and blank texts.

    A score of exactly 0.5 passes. Rows are scored independently, so duplicates are all kept or all dropped.
    """
    return train_quality_model(docs, read_table(spark, sf_dir, "labels")).filter(docs)


def dedupe_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, dropping a document only if all of its lines are removed.

    A chunk is kept in the document with the smallest id. Rows with a null or empty text or a null id pass through
    unchanged, and duplicate rows are preserved.
    """
    deduped_df = remove_repeated_chunks(
        docs.select("doc_id", "text", F.struct("*").alias("document"))
    )
    retained_df = deduped_df.filter(
        (F.col("n_removed_lines") == 0) | (F.col("n_removed_lines") < F.col("n_lines"))
    )
    updated_cols = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return retained_df.select(
        *[
            updated_cols.get(name, F.col("document")[name]).alias(name)
            for name in docs.columns
        ]
    )


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, similarity of at least 0.8).

    Rows with a null or blank text or a null id never match and are kept. Rows that share an id are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share a word 10-gram with the benchmark or contain an entire shorter benchmark item.

    Null and empty texts are kept. Rows are checked independently, so duplicates are all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its token ids and its position in a 1024-token sequence.

    A null or empty text yields only the EOS token. Every row is packed, including duplicates and rows with a null id.
    """
    return pack_with_checksums(docs)


STAGES = [
    ("quality", keep_good),
    ("line_dedup", dedupe_lines),
    ("near_dedup", dedupe_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with discarding_scratch():
            previous_docs, docs = docs, stored(stage(spark, docs, sf_dir), keep=True)
        delete_materialized(previous_docs)
    return docs
