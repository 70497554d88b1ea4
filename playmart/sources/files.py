"""Recursive readers for directories of JSON files. Only storage markers such as ``_SUCCESS`` are skipped.

The directory listing determines how each file is passed to Spark's text reader, so the executors read it once, in
place. Most files are read by a directory scan. Files in hidden subdirectories or selected from a listing are passed
as explicit paths. The reader ignores hidden file names even then, so those are aliased through a ViewFs mount table.
"""

import re
from collections.abc import Iterator
from functools import reduce
from math import ceil
from urllib.parse import unquote
from uuid import uuid4

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playmart.scratch import materialize
from playmart.sources.listing import MARKER, NO_HOST, Listing, list_folder

# Match paths that Spark may treat as hidden, based on any path segment or on the file name alone, respectively.
_HIDDEN_PATH_PATTERN = r"/[_.]|\._COPYING_(?:/|\z)"
_HIDDEN_NAME_PATTERN = r"/[_.][^/]*\z|\._COPYING_\z"
_ALIASES_PER_SCAN = 5000
# Approximate target size of a task, in documents or in bytes.
_DOCUMENTS_PER_TASK = 4096
_BYTES_PER_TASK = 32 << 20


def read_lines(spark: SparkSession, directory: str, numbered: bool = True) -> DataFrame:
    """Read every file under ``directory`` with :func:`read_lines_from_files`."""
    return read_lines_from_files(list_folder(spark, directory), numbered)


def read_documents(spark: SparkSession, directory: str) -> DataFrame:
    """Read every file under ``directory`` with :func:`read_documents_from_files`."""
    return read_documents_from_files(list_folder(spark, directory))


def read_lines_from_files(listing: Listing, numbered: bool = True) -> DataFrame:
    """Read each line of the listed files as (file_path, line_no, line). No other file is opened.

    Numbering writes a compressed copy of the text to the scratch directory. If it is disabled, line_no is null.
    """
    lines = _read_text_files(listing, wholetext=False)
    if numbered:
        return number_lines(lines)
    return lines.select(
        "file_path", F.lit(None).cast("bigint").alias("line_no"), "line"
    )


def read_documents_from_files(listing: Listing) -> DataFrame:
    """Read each listed file as (file_path, body), including empty files.

    By default, Spark starts a task, and so writes an output file, for every 32 documents however small they are.
    The splits are coalesced into larger partitions to avoid this overhead without a shuffle.
    """
    documents = _read_text_files(listing, wholetext=True).select(
        "file_path", F.col("line").alias("body")
    )
    estimated_tasks = (
        len(listing.entries) / _DOCUMENTS_PER_TASK
        + (pc.sum(listing.entries["size"]).as_py() or 0) / _BYTES_PER_TASK
    )
    num_partitions = max(
        listing.spark.sparkContext.defaultParallelism, ceil(estimated_tasks)
    )
    return documents.coalesce(num_partitions).union(
        listing.empty_files().withColumn("body", F.lit(""))
    )


def stream_lines(
    spark: SparkSession, directory: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from files as they arrive. Use :func:`number_lines` to number each micro-batch.

    Names that begin with ``_`` or ``.`` are ignored, since writers use them for in-progress files.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return _with_source_location(
        reader.text(directory).filter(~_get_file_uri().rlike(MARKER)), _get_file_uri()
    )


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign 1-based line numbers within each file. ``lines`` must still be in its original read order.

    A large file is read as multiple splits. Each task numbers its own rows, and each split is then offset
    by the line count of the preceding splits, so no single task has to process the whole file.
    """
    indexed_lines = materialize(
        lines.withColumn("read_order", F.monotonically_increasing_id())
    )
    split_stats = indexed_lines.groupBy("file_path", "split_start").agg(
        F.count("*").alias("lines"), F.min("read_order").alias("first")
    )
    lines_before = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy("split_start")
    ) - F.col("lines")
    offsets = split_stats.select(
        "file_path", "split_start", (lines_before + 1 - F.col("first")).alias("shift")
    )
    return indexed_lines.join(
        materialize(offsets), ["file_path", "split_start"]
    ).select(
        "file_path", (F.col("read_order") + F.col("shift")).alias("line_no"), "line"
    )


def _read_text_files(listing: Listing, wholetext: bool) -> DataFrame:
    scans = list(_build_scans(listing, wholetext))
    if not scans:
        return listing.spark.range(0).selectExpr(
            "'' AS file_path", "id AS split_start", "'' AS line"
        )
    return reduce(DataFrame.union, scans)


def _build_scans(listing: Listing, wholetext: bool) -> Iterator[DataFrame]:
    """Yield scans that together read each non-empty file in the listing exactly once."""

    def read_text(paths: str | list[str], **options: str) -> DataFrame:
        return listing.spark.read.options(**options).text(
            paths, wholetext=wholetext, recursiveFileLookup=True
        )

    uris = listing.entries.filter(pc.field("size") > 0)["file_path"]
    if listing.is_whole:
        # Spark and Arrow apply the same pattern to the relative path, starting at the directory's trailing slash.
        is_visible = ~F.substr(_get_file_uri(), F.lit(len(listing.base))).rlike(
            f"{_HIDDEN_PATH_PATTERN}|{MARKER}"
        )
        hidden_uris = uris.filter(
            pc.match_substring_regex(
                pc.utf8_slice_codeunits(uris, len(listing.base) - 1),
                _HIDDEN_PATH_PATTERN,
            )
        )
        if len(hidden_uris) < len(uris):
            yield _with_source_location(
                read_text(listing.folder).filter(is_visible), _get_file_uri()
            )
        uris = hidden_uris

    has_hidden_name = pc.match_substring_regex(uris, _HIDDEN_NAME_PATTERN)
    if explicit_uris := uris.filter(pc.invert(has_hidden_name)).to_pylist():
        yield _with_source_location(
            read_text(
                [
                    re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
                    for uri in explicit_uris
                ]
            ),
            _get_file_uri(),
        )

    hidden_name_uris = uris.filter(has_hidden_name).to_pylist()
    for start in range(0, len(hidden_name_uris), _ALIASES_PER_SCAN):
        target_uris, mount_table = (
            hidden_name_uris[start : start + _ALIASES_PER_SCAN],
            f"playmart-{uuid4().hex}",
        )
        # Each alias is the file's index plus its extension, which determines the compression codec.
        aliases = [
            str(file_index) + "".join(re.findall(r"\.[^\W_]+\Z", uri))
            for file_index, uri in enumerate(target_uris)
        ]
        viewfs_options = {
            f"fs.viewfs.mounttable.{mount_table}.link./{alias}": uri
            for alias, uri in zip(aliases, target_uris)
        }
        viewfs_options["fs.viewfs.enable.inner.cache"] = "false"
        file_index = F.substring_index("_metadata.file_name", ".", 1).cast("int")
        text_df = read_text(
            [f"viewfs://{mount_table}/{alias}" for alias in aliases], **viewfs_options
        )
        yield _with_source_location(
            text_df, F.get(F.split(F.lit("\n".join(target_uris)), "\n"), file_index)
        )


def _with_source_location(text_df: DataFrame, uri: Column) -> DataFrame:
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return text_df.select(
        uri.alias("file_path"), split_start, F.col("value").alias("line")
    )


def _get_file_uri() -> Column:
    return F.regexp_replace("_metadata.file_path", NO_HOST, "$1:/")
