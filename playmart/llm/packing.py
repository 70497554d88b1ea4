"""Pack tokenized documents into sequences of fixed capacity by minimum bin slack (Gupta and Ho, 1999).

Pieces of equal length are interchangeable, so the packing is planned on a histogram of piece lengths, whose size
is bounded by the sequence capacity. Spark then assigns the actual pieces to the planned positions.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.frames import (
    ddl_to_arrow_schema,
    to_record_batch,
    iter_slices,
    stored,
)
from playmart.llm.tokenizing import WordTokenizer

_BYTES_PER_TOKEN_ID = 4
_PIECE_SCHEMA = "doc_id long, start long, length int, doc_tokens long, ids binary, task int, full_before long"
# Pieces of each length are salted into this many groups for numbering, so a common length does not cause task skew.
_NUM_GROUPS = 256


class Placement(NamedTuple):
    """Target positions for ``pieces`` pieces of one length, starting at piece index ``first``.

    Pieces are placed in contiguous runs of ``together``, starting at token ``position`` and every ``stride`` tokens
    after it. Positions are global token offsets across all sequences.
    """

    length: int
    first: int
    pieces: int
    together: int
    position: int
    stride: int


def pack_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 0,
    max_slack: int = 8,
) -> DataFrame:
    """Return one row per document piece, with its position in a sequence of at most ``capacity`` tokens.

    Each text is encoded with the ``tokenizers`` file at ``tokenizer_path`` and terminated with ``end_id``, then
    split into full sequences and one remainder. Remainders are packed by :func:`plan_placements`, so every sequence
    but the last has at most ``max_slack`` unused tokens.

    Columns: ``doc_id``, ``start`` (token offset of the piece in its document), ``length``, ``doc_tokens``, ``ids``
    (little-endian unsigned 32-bit), ``sequence_id`` (consecutive from 0) and ``offset`` in the sequence.

    A null or empty text yields only ``end_id``. Rows with null or duplicate ids are still packed, and texts are
    never truncated. Other columns are ignored, and empty input produces no pieces.
    """
    spark = docs_df.sparkSession
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"json": Path(tokenizer_path).read_text(encoding="utf-8")}
    )
    splitter = partial(
        _tokenize_and_split,
        tokenizer_broadcast,
        capacity,
        end_id,
        ddl_to_arrow_schema(_PIECE_SCHEMA),
    )
    pieces_df = stored(
        docs_df.select("text", F.col("doc_id").cast("long")).mapInArrow(
            splitter, _PIECE_SCHEMA
        )
    )
    length_counts = dict(pieces_df.groupBy("length").count().collect())
    num_full_sequences = length_counts.pop(capacity, 0)
    placements_df = spark.createDataFrame(
        plan_placements(length_counts, capacity, max_slack),
        ", ".join(f"{name} long" for name in Placement._fields),
    )
    full_df = _assign_full_sequences(
        pieces_df.filter(F.col("length") == capacity), capacity
    )
    remainders_df = _apply_placements(
        pieces_df.filter(F.col("length") < capacity), placements_df
    )
    remainders_df = remainders_df.withColumn(
        "position", F.col("position") + num_full_sequences * capacity
    )
    return _split_at_sequence_boundaries(full_df.unionByName(remainders_df), capacity)


def assemble_sequences(
    pieces_df: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Return one row per ``sequence_id``, with its ``ids`` padded to ``capacity`` and its piece ``lengths``.

    A sequence whose length is a power of two is already a usable batch shape, so it is not padded.
    """
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "length", "ids")))
    sequences_df = pieces_df.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    ids = F.reduce(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_ids = F.rpad(
        ids,
        capacity * _BYTES_PER_TOKEN_ID,
        F.lit(pad_id.to_bytes(_BYTES_PER_TOKEN_ID, "little")),
    )
    ids = F.when(F.bit_count("tokens") == 1, ids).otherwise(padded_ids)
    return sequences_df.select(
        "sequence_id", ids.alias("ids"), F.col("pieces.length").alias("lengths")
    )


def plan_placements(
    length_counts: Mapping[int, int], capacity: int, max_slack: int
) -> list[Placement]:
    """Plan placements for all pieces, given the number of pieces of each length.

    The longest remaining piece starts a sequence, :func:`solve_subset_sum` fills the rest, and that pattern is
    repeated as often as the counts allow. Pieces that no pattern brings within ``max_slack`` of the capacity
    are concatenated after the patterns, and later split at sequence boundaries.
    """
    remaining, placements, leftovers, position = +Counter(length_counts), [], [], 0
    while remaining:
        longest = max(remaining)
        first_piece = Counter([longest])
        pattern = first_piece + solve_subset_sum(
            remaining - first_piece, capacity - longest
        )
        if (
            capacity - sum(length * count for length, count in pattern.items())
            > max_slack
        ):
            leftovers.append((longest, remaining.pop(longest)))
            continue
        repeats, offset = (
            min(remaining[length] // count for length, count in pattern.items()),
            0,
        )
        for length, count in sorted(pattern.items(), reverse=True):
            first_index = length_counts[length] - remaining[length]
            placements.append(
                Placement(
                    length,
                    first_index,
                    count * repeats,
                    count,
                    position + offset,
                    capacity,
                )
            )
            offset += length * count
        remaining -= {length: count * repeats for length, count in pattern.items()}
        position += repeats * capacity
    for length, num_pieces in leftovers:
        placements.append(
            Placement(
                length,
                length_counts[length] - num_pieces,
                num_pieces,
                1,
                position,
                length,
            )
        )
        position += length * num_pieces
    return placements


def solve_subset_sum(length_counts: Mapping[int, int], max_sum: int) -> Counter:
    """Return the multiset of lengths, bounded by ``length_counts``, with the largest sum not exceeding ``max_sum``.

    Reachable sums are tracked in a bitset, where bit ``s`` is set if the sum ``s`` is reachable. Long pieces are
    tried first, which saves the short ones for filling gaps in later sequences.
    """
    reachable = 1
    mask = (1 << max_sum + 1) - 1
    history = []
    for length in sorted(
        (length for length in length_counts if length <= max_sum), reverse=True
    ):
        history.append((length, reachable))
        remaining = min(length_counts[length], max_sum // length)
        chunk_size = 1
        while remaining:
            chunk_size = min(chunk_size, remaining)
            reachable |= (reachable << chunk_size * length) & mask
            remaining = remaining - chunk_size
            chunk_size = chunk_size * 2
        if reachable >> max_sum:
            break
    total = reachable.bit_length() - 1
    selected = Counter()
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            selected[length] += 1
            total -= length
    return selected


def _tokenize_and_split(
    definition: Broadcast,
    capacity: int,
    end_id: int,
    layout: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers reuse a broadcast value across tasks, so storing the tokenizer in it preserves its word cache.
    if "tokenizer" not in definition.value:
        definition.value["tokenizer"] = WordTokenizer(definition.value["json"])
    tokenizer = definition.value["tokenizer"]
    partition_id = TaskContext.get().partitionId()
    num_full_pieces = 0
    for texts, doc_ids in (
        chunk for batch in batches for chunk in iter_slices(batch.columns, 3 << 20)
    ):
        ids, doc_offsets = tokenizer.encode(texts)
        ids = np.insert(ids, doc_offsets[1:], end_id).astype("<u4")
        doc_offsets = doc_offsets + np.arange(len(doc_offsets))
        token_counts = np.diff(doc_offsets)
        piece_counts = -(-token_counts // capacity)
        doc_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
        starts = (
            np.arange(len(doc_idx)) - (np.cumsum(piece_counts) - piece_counts)[doc_idx]
        ) * capacity
        lengths = np.minimum(token_counts[doc_idx] - starts, capacity)
        byte_offsets = (
            np.append(doc_offsets[doc_idx] + starts, len(ids)) * _BYTES_PER_TOKEN_ID
        )
        packed_ids = pa.Array.from_buffers(
            pa.large_binary(),
            len(doc_idx),
            [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)],
        )
        is_full = lengths == capacity
        full_piece_idx = num_full_pieces + np.cumsum(is_full) - is_full
        num_full_pieces += int(is_full.sum())
        columns = [
            doc_ids.take(doc_idx),
            starts,
            lengths,
            token_counts[doc_idx],
            packed_ids,
            np.full(len(doc_idx), partition_id),
            full_piece_idx,
        ]
        yield to_record_batch(columns, layout)


def _assign_full_sequences(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Assign full pieces to the first sequences, numbering them from per-task counts to avoid shuffling them."""
    task_offset = F.sum("count").over(Window.orderBy("task")) - F.col("count")
    offsets_df = (
        pieces_df.groupBy("task").count().select("task", task_offset.alias("before"))
    )
    position = (F.col("before") + F.col("full_before")) * capacity
    return pieces_df.join(F.broadcast(offsets_df), "task").select(
        *pieces_df.columns[:5], position.alias("position")
    )


def _apply_placements(pieces_df: DataFrame, placements_df: DataFrame) -> DataFrame:
    """Number the pieces of each length and join them to the plan to compute their positions.

    The sizes of both broadcast tables are bounded by the capacity, not by the corpus size.
    """
    salted_df = pieces_df.withColumn(
        "group", F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_GROUPS))
    )
    group_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("group")
    ) - F.col("count")
    offsets_df = (
        salted_df.groupBy("length", "group")
        .count()
        .select("length", "group", group_offset.alias("before"))
    )
    rank_in_group = F.row_number().over(
        Window.partitionBy("length", "group").orderBy("doc_id", "start", F.crc32("ids"))
    )
    numbered_df = salted_df.withColumn("in_group", rank_in_group).join(
        F.broadcast(offsets_df), ["length", "group"]
    )
    index_in_placement = F.col("before") + F.col("in_group") - 1 - F.col("first")
    joined_df = numbered_df.join(F.broadcast(placements_df), "length").withColumn(
        "number", index_in_placement
    )
    position = F.expr(
        "position + number div together * stride + number % together * length"
    )
    return joined_df.filter("number >= 0 AND number < pieces").select(
        *pieces_df.columns[:5], position.alias("position")
    )


def _split_at_sequence_boundaries(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Convert global positions to sequence ids and offsets, splitting pieces that cross a sequence boundary."""
    remaining_capacity = capacity - F.col("position") % capacity
    head = F.struct(
        F.lit(0).cast("long").alias("skip"),
        F.least("length", remaining_capacity).alias("take"),
    )
    tail = F.struct(
        remaining_capacity.alias("skip"),
        (F.col("length") - remaining_capacity).alias("take"),
    )
    return (
        pieces_df.select("*", F.inline(F.array(head, tail)))
        .filter("take > 0")
        .selectExpr(
            "doc_id",
            "start + skip AS start",
            "take AS length",
            "doc_tokens",
            f"substring(ids, int(skip) * {_BYTES_PER_TOKEN_ID} + 1, int(take) * {_BYTES_PER_TOKEN_ID}) AS ids",
            f"(position + skip) div {capacity} AS sequence_id",
            f"(position + skip) % {capacity} AS offset",
        )
    )
