"""Deduplicate multi-line passages across a corpus using content-defined chunking."""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import (
    left_join_as_struct,
    flat_map_texts,
    disable_broadcast,
    stored,
    refresh_n_chars,
    with_arrow_columns,
)
from playmart.operators.bloom import apply_bloom_filter
from playmart.scratch import discarding_scratch

_HASH_MODULUS = (1 << 61) - 1
_HASH_BASE = 1_000_003
# Key each text by document id and content hash to distinguish rows that share an id.
_TEXT_KEY_COLUMNS = ["doc_id", "version"]


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, reach: int = 1
) -> DataFrame:
    """Remove from each ``text`` the chunks that are byte-identical to an earlier chunk in the corpus.

    A rolling hash is computed over ``window`` line hashes, and a text is split wherever that hash is a strict local
    minimum within ``reach`` line breaks on either side. Boundaries therefore depend only on nearby lines, so a
    passage is chunked the same way wherever it occurs. Chunks have at least two lines, and about ``2 * reach + 1``
    on average. The first occurrence by ``doc_id`` and line number is kept. Chunk contents are shuffled only for
    hashes that occur more than once.

    Adds ``n_lines`` (before removal) and ``n_removed_lines``, and updates ``n_chars`` if present. Lines are split on
    line feeds. Null and empty texts have no lines and are left unchanged, as are single-line texts, whitespace-only
    chunks and rows with a null id. Duplicate rows with the same id count as one occurrence. Texts are never
    truncated. Empty input gives empty output, and existing columns with the same names are overwritten.
    """
    if window < 1 or reach < 1:
        raise ValueError("window and reach must be at least 1")
    with discarding_scratch():
        duplicate_spans = stored(_find_duplicate_spans(docs, window, reach), keep=True)
    joined, match_col = left_join_as_struct(
        docs, [F.col("doc_id"), F.xxhash64("text")], disable_broadcast(duplicate_spans)
    )
    schema = "text string, n_lines long, n_removed_lines long"
    return refresh_n_chars(
        with_arrow_columns(
            joined, _remove_line_spans, schema, "text", F.col(match_col)["spans"]
        ).drop(match_col)
    )


def _find_duplicate_spans(docs: DataFrame, window: int, reach: int) -> DataFrame:
    """Return the line ``spans`` that duplicate an earlier chunk, with one row per affected text."""
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        "text", "doc_id", F.xxhash64("text").alias("version")
    )
    schema = "doc_id long, version long, first int, stop int, hash long"
    chunks = stored(flat_map_texts(texts, partial(_hash_chunks, window, reach), schema))
    duplicate_hashes = stored(
        chunks.groupBy("hash").count().filter("count > 1").select("hash")
    )
    spans = F.collect_set(F.struct("first", "stop")).alias("spans")
    candidates = stored(
        chunks.join(disable_broadcast(duplicate_hashes), "hash")
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(spans)
    )

    candidate_texts = apply_bloom_filter(texts, candidates, ["version"]).join(
        disable_broadcast(candidates), _TEXT_KEY_COLUMNS
    )
    lines = candidate_texts.withColumn("lines", F.split("text", "\n"))
    passage = F.array_join(
        F.slice("lines", F.col("first") + 1, F.col("stop") - F.col("first")), "\n"
    )
    passages = stored(
        lines.select(*_TEXT_KEY_COLUMNS, "lines", F.inline("spans")).select(
            *_TEXT_KEY_COLUMNS, "first", "stop", passage.alias("bytes")
        )
    )
    location = F.struct(*_TEXT_KEY_COLUMNS, "first")
    first_occurrences = stored(
        passages.groupBy("bytes").agg(F.min(location).alias("original"))
    )
    return (
        passages.join(disable_broadcast(first_occurrences), "bytes")
        .filter(location != F.col("original"))
        .groupBy(*_TEXT_KEY_COLUMNS)
        .agg(spans)
    )


def find_chunk_boundaries(lines: list[bytes], window: int, reach: int) -> list[int]:
    """Return the starting line index of each chunk, followed by the total line count."""
    hashes = [xxhash.xxh3_64_intdigest(line) for line in lines]
    outgoing_weight = pow(_HASH_BASE, window, _HASH_MODULUS)
    rolling_hash = 0
    window_hashes = []
    for incoming, outgoing in zip(hashes, [0] * window + hashes):
        rolling_hash = (
            rolling_hash * _HASH_BASE + incoming - outgoing * outgoing_weight
        ) % _HASH_MODULUS
        window_hashes.append(rolling_hash)
    boundaries = [
        i
        for i in range(2, len(lines) - 1)
        if window_hashes[i]
        < min(
            window_hashes[max(0, i - reach) : i] + window_hashes[i + 1 : i + reach + 1]
        )
    ]
    return [0, *boundaries, len(lines)]


def _hash_chunks(
    window: int, reach: int, texts: pa.Array, doc_ids: pa.Array, versions: pa.Array
) -> list:
    rows, starts, stops, hashes = [], [], [], []
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        lines = (text or b"").split(b"\n")
        for start, stop in pairwise(find_chunk_boundaries(lines, window, reach)):
            chunk = b"\n".join(lines[start:stop])
            if stop - start > 1 and not chunk.isspace():
                rows.append(row)
                starts.append(start)
                stops.append(stop)
                hashes.append(xxhash.xxh3_64_intdigest(chunk))
    rows = pa.array(rows, pa.int32())
    return [
        doc_ids.take(rows),
        versions.take(rows),
        starts,
        stops,
        np.array(hashes, np.uint64).view(np.int64),
    ]


def _remove_line_spans(texts: pa.Array, all_spans: pa.Array) -> list:
    output_texts = texts.cast(pa.binary()).to_pylist()
    n_lines = []
    n_removed = []
    for row, spans in enumerate(all_spans.to_pylist()):
        removed_indices = {
            i for span in spans or () for i in range(span["first"], span["stop"])
        }
        n_lines.append(output_texts[row].count(b"\n") + 1 if output_texts[row] else 0)
        n_removed.append(len(removed_indices))
        if removed_indices:
            output_texts[row] = b"\n".join(
                line
                for i, line in enumerate(output_texts[row].split(b"\n"))
                if i not in removed_indices
            )
    return [pa.array(output_texts, pa.binary()).view(pa.string()), n_lines, n_removed]
