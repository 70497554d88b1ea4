"""Query plans that apply the operators to the tables in a corpus directory, as functions of ``(spark, data_dir)``.

The directory contains ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings`` as Parquet. When an
operator's output is large, its plan returns counts and digests that are sufficient to validate it.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.decontamination import find_contamination
from playmart.llm.html_text import extract_main_text
from playmart.llm.licenses import scan_licenses
from playmart.llm.line_dedup import remove_repeated_chunks
from playmart.llm.near_dedup import find_near_duplicate_groups
from playmart.llm.neighbour_search import NeighbourIndex
from playmart.llm.packing import pack_documents
from playmart.llm.quality import train_quality_model
from playmart.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from playmart.llm.substring_dedup import remove_repeated_substrings
from playmart.llm.token_alignment import align_tokenizers
from playmart.llm.url_filter import label_pages_by_content, filter_urls

TOKENIZER_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
# Each rule is (host, path prefix, verdict).
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
QUERY_ID_MODULUS = 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality scores, with its ``toxic`` and ``keep`` flags."""
    docs_df = read_table(spark, data_dir, "documents")
    model = train_quality_model(docs_df, read_table(spark, data_dir, "labels"))
    return model.score(docs_df).select(
        "doc_id", "content_score", "metadata_score", "score", "toxic", "keep"
    )


def compute_benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarize the matching benchmark items."""
    overlap_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        _count("hit_words").alias("n_hit"),
        _count("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def detect_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of base phrase matches in each document, along with all its licence labels."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _count("base_hits").alias("n_base"),
        F.array_min("base_hits.start").alias("first_word"),
        F.array_max("base_hits.start").alias("last_word"),
        _concat_sorted_distinct(F.col("base_hits.label")).alias("base_labels"),
        _concat_sorted_distinct(F.concat("base_hits.label", "detections.label")).alias(
            "labels"
        ),
        "score",
    )


def build_packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece with a checksum in place of its token ids."""
    return pack_with_checksums(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("ids")


def pack_with_checksums(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the packed pieces with an ``ids_crc32`` checksum. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    pieces_df = pack_documents(
        docs_df, resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def detect_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using three-word shingles and an 85% similarity threshold."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=85
    )


def remove_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that appear earlier in the corpus."""
    deduped_df = remove_repeated_chunks(read_table(spark, data_dir, "documents"))
    return deduped_df.select("doc_id", "n_lines", "n_removed_lines", "text")


def detect_duplicate_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word spans duplicated from earlier documents, and hash the remaining text."""
    deduped_df = remove_repeated_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.trim(normalized_text), 256).alias("kept_sha256"),
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by :data:`URL_RULES`, falling back to path templates learned from page content."""
    rules_df = spark.range(1).select(
        F.inline(F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES]))
    )
    pages_df = read_table(spark, data_dir, "pages")
    classified_df = filter_urls(
        pages_df,
        rules_df.toDF("host", "path", "verdict"),
        label_pages_by_content(pages_df),
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def compute_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours among all vectors for each vector whose id is divisible by 20."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings_df).search(
        embeddings_df.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0), k=20
    )


def compute_token_alignments(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level tokens with its SentencePiece tokens, and hash the alignment groups."""

    def hash_groups(groups: Column) -> Column:
        return F.when(groups == "", "").otherwise(F.sha2(groups, 256))

    docs_df = read_table(spark, data_dir, "documents")
    model = PieceModel.load(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    aligned_df = align_tokenizers(
        docs_df,
        resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        model,
        keep_groups_as=hash_groups,
    )
    return aligned_df.withColumnRenamed("groups", "groups_sha256")


def run_sentencepiece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with SentencePiece, returning digests of the token ids and decoded text."""
    model = PieceModel.load(
        resolve_tokenizer_path(SENTENCEPIECE_MODEL_FILE, tokenizer_dir)
    )
    decoded_df = decode_pieces(
        encode_pieces(read_table(spark, data_dir, "documents"), model), model
    )
    digests = F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias(
        "decoded_sha256"
    )
    return decoded_df.select("doc_id", "n_tokens", *digests)


def _count(column_name: str) -> Column:
    return F.size(column_name).cast("long")


def _concat_sorted_distinct(values: Column) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(values)), ",")
