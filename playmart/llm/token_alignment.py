"""Align the tokens of a byte-level tokenizer (A) and a SentencePiece model (B) by byte span.

Cross-tokenizer distillation and token label transfer need to know which tokens cover the same text, and how
frequent each pair is. Each task aligns its own partition; :mod:`playmart.llm.spill_counts` counts the pairs.
"""

import json
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmart.llm.frames import (
    ddl_to_arrow_schema,
    disable_broadcast,
    iter_slices,
    stored,
)
from playmart.llm.sentence_pieces import PieceEncoder, PieceModel
from playmart.llm.spill_counts import (
    ID_BITS,
    MAX_SPILL_ROWS,
    RUNS_SCHEMA,
    Spill,
    compute_row_contributions,
)
from playmart.llm.tokenizing import WordTokenizer
from playmart.llm.words import get_text_bytes
from playmart.scratch import discarding_scratch

_SIZE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
# A single pass over the texts emits both document rows and run rows, so they share one schema.
_ALIGNMENT_SCHEMA = f"row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, {RUNS_SCHEMA}"
# Separator after an id, in order: within a side, between sides, between groups, and at the end of the text.
_SEPARATORS = (",", "|", ";", "")
# Each worker holds two tokenizers and many per-token arrays, so caches and slices are smaller than the defaults.
_MAX_CACHE_SIZE = 1 << 18
_SLICE_BYTES = 1 << 18


class _Tokens(NamedTuple):
    """Flattened token ids for a batch of texts; text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray

    def of_texts(self, mask: np.ndarray) -> "_Tokens":
        counts = np.diff(self.bounds)
        return _Tokens(
            self.ids[np.repeat(mask, counts)], np.append(0, np.cumsum(counts * mask))
        )


def align_tokenizers(
    docs: DataFrame,
    byte_level_path: str,
    piece_model: PieceModel,
    keep_groups_as: Callable[[Column], Column] | None = None,
    spill_records: int = 1_000_000,
    radix_bits: int = 5,
    fan_in: int = 64,
) -> DataFrame:
    """Return one row per document with its A/B token alignment and corpus-wide link frequency statistics.

    A encodes the text with a prefix space, treating special tokens as plain text; B adds that space itself. Their
    token counts are ``n_a`` and ``n_b``. Shared token boundaries split the tokens into ``n_groups`` groups,
    serialized in ``groups`` as ``a1,a2|b1;a3|b2,b3``. This column is several times larger than the text, so
    ``keep_groups_as`` can transform it before it is materialized. ``n_links`` counts links: token pairs with
    overlapping byte spans. An id pair's document frequency is the number of documents in which it is linked.
    ``count_sum`` sums that frequency over the links, and ``n_best`` counts the links with the highest frequency for
    their A id, including ties. The last three arguments tune task size and do not affect results.

    Text that is null, empty or does not round-trip byte for byte through both tokenizers yields zero counts and
    empty groups. Texts are never truncated. Every row counts as a document, including duplicates and rows with a
    null ``doc_id``. Other columns are ignored, and empty input gives empty output.
    """
    if spill_records < 1 or not 0 <= radix_bits <= 16 or fan_in < 2:
        raise ValueError(
            "spill_records must be at least 1, radix_bits from 0 to 16, and fan_in at least 2"
        )
    tokenizer_config = json.loads(Path(byte_level_path).read_text(encoding="utf-8")) | {
        "added_tokens": []
    }
    if (
        max(len(tokenizer_config["model"]["vocab"]), len(piece_model.surfaces))
        > 1 << ID_BITS
    ):
        raise ValueError(f"A vocabulary may have at most {1 << ID_BITS} ids")
    texts = docs.select(
        F.when(F.is_valid_utf8("text"), F.col("text")).alias("text"),
        F.col("doc_id").cast("long"),
        F.monotonically_increasing_id().alias("row"),
    )
    models = docs.sparkSession.sparkContext.broadcast(
        {"a": json.dumps(tokenizer_config), "b": tuple(piece_model)}
    )
    aligned = texts.mapInArrow(
        partial(
            _align_batches,
            models,
            spill_records,
            radix_bits,
            ddl_to_arrow_schema(_ALIGNMENT_SCHEMA),
        ),
        _ALIGNMENT_SCHEMA,
    )
    if keep_groups_as:
        aligned = aligned.withColumn("groups", keep_groups_as(F.col("groups")))
    with discarding_scratch():
        # Materialize documents and their runs together so row numbers stay consistent across task retries.
        aligned = stored(aligned)
        runs = aligned.filter("run IS NOT NULL").select(
            *ddl_to_arrow_schema(RUNS_SCHEMA).names
        )
        scored = aligned.filter("row IS NOT NULL").join(
            disable_broadcast(compute_row_contributions(runs, fan_in)), "row", "left"
        )
        score_cols = [
            F.coalesce(name, F.lit(0)).alias(name) for name in ("n_best", "count_sum")
        ]
        return stored(
            scored.select("doc_id", *_SIZE_COLUMNS, *score_cols, "groups"), keep=True
        )


def _align_batches(
    models: Broadcast,
    spill_records: int,
    radix_bits: int,
    layout: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the aligner there keeps the tokenizer caches warm.
    if "aligner" not in models.value:
        models.value["aligner"] = _Aligner(
            models.value["a"], PieceModel(*models.value["b"])
        )
    aligner, spill = models.value["aligner"], None
    slices = (
        batch_slice
        for batch in batches
        if len(batch)
        for batch_slice in iter_slices(batch.columns, _SLICE_BYTES)
    )
    for texts, doc_ids, rows in slices:
        spill = spill or Spill(rows[0].as_py())
        alignment, a_ids, b_ids = aligner.align(texts)
        spill.add(np.repeat(rows.to_numpy(), alignment["n_links"]), a_ids, b_ids)
        null_columns = dict.fromkeys(layout.names, pa.nulls(len(rows)))
        yield pa.RecordBatch.from_pydict(
            null_columns | alignment | {"row": rows, "doc_id": doc_ids}
        ).cast(layout)
        # A slice has at most one row per byte, so flush if the next one could exceed the spill's row limit.
        if (
            spill.size >= spill_records
            or rows[-1].as_py() - spill.first_row + _SLICE_BYTES >= MAX_SPILL_ROWS
        ):
            yield pa.RecordBatch.from_pylist(spill.runs(radix_bits), layout)
            spill = None
    if spill:
        yield pa.RecordBatch.from_pylist(spill.runs(radix_bits), layout)


class _Aligner:
    """Per-worker token aligner that holds both tokenizers."""

    def __init__(self, tokenizer_json: str, piece_model: PieceModel):
        self._a = WordTokenizer(tokenizer_json, _MAX_CACHE_SIZE)
        self._b = PieceEncoder(piece_model, _MAX_CACHE_SIZE)
        surfaces = (
            _decode_byte_level_vocab(json.loads(tokenizer_json)["model"]["vocab"]),
            piece_model.surfaces,
        )
        self._surfaces = [
            pa.array(token_bytes, pa.large_binary()) for token_bytes in surfaces
        ]
        self._lengths = [
            pc.binary_length(token_bytes).to_numpy() for token_bytes in self._surfaces
        ]
        ids = range(max(map(len, surfaces)))
        self._spellings = pa.array(
            [f"{token_id}{separator}" for token_id in ids for separator in _SEPARATORS],
            pa.large_binary(),
        )

    def align(self, texts: pa.Array) -> tuple[dict, np.ndarray, np.ndarray]:
        """Return the per-text count and group columns, plus the A and B ids of every link in text order."""
        prefixed = pc.binary_replace_slice(texts.fill_null(""), 0, 0, " ")
        encodings = _Tokens(*self._a.encode(prefixed)), _Tokens(*self._b.encode(texts))
        round_trip_masks = [
            pc.equal(_concat_byte_strings(table, *tokens), prefixed.cast(table.type))
            for table, tokens in zip(self._surfaces, encodings)
        ]
        a, b = (
            tokens.of_texts(pc.and_(*round_trip_masks).to_numpy(zero_copy_only=False))
            for tokens in encodings
        )

        # Between consecutive token boundaries from either tokenizer, exactly one A token overlaps one B token.
        a_ends, b_ends = (
            np.cumsum(lengths[tokens.ids])
            for lengths, tokens in zip(self._lengths, (a, b))
        )
        is_a_end, is_b_end = np.zeros((2, a_ends.max(initial=0) + 1), bool)
        is_a_end[a_ends] = is_b_end[b_ends] = True
        link_ends = np.flatnonzero(is_a_end | is_b_end)
        linked_a, linked_b = (
            np.cumsum(is_end) - is_end
            for is_end in (is_a_end[link_ends], is_b_end[link_ends])
        )

        last_a = np.flatnonzero(is_b_end[a_ends])
        last_b = np.flatnonzero(is_a_end[b_ends])
        bounds = (
            a.bounds,
            b.bounds,
            np.searchsorted(last_a, a.bounds),
            np.searchsorted(linked_a, a.bounds),
        )
        alignment = dict(
            zip(_SIZE_COLUMNS, map(np.diff, bounds)),
            groups=self._spelled(a, b, last_a, last_b),
        )
        return alignment, a.ids[linked_a], b.ids[linked_b]

    def _spelled(
        self, a: _Tokens, b: _Tokens, last_a: np.ndarray, last_b: np.ndarray
    ) -> pa.Array:
        """Serialize each text's groups to a string, given the index of the last A and B token in every group."""
        sizes = np.column_stack(
            [np.diff(last, prepend=-1) for last in (last_a, last_b)]
        ).ravel()
        is_a = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        token_ids = np.empty(len(is_a), np.int32)
        token_ids[np.flatnonzero(is_a)], token_ids[np.flatnonzero(~is_a)] = a.ids, b.ids
        separator_ids = np.zeros(len(is_a), np.int32)
        side_ends = np.cumsum(sizes) - 1
        bounds = a.bounds + b.bounds
        separator_ids[side_ends[0::2]], separator_ids[side_ends[1::2]] = (
            _SEPARATORS.index("|"),
            _SEPARATORS.index(";"),
        )
        separator_ids[bounds[bounds > 0] - 1] = _SEPARATORS.index("")
        return _concat_byte_strings(
            self._spellings, token_ids * len(_SEPARATORS) + separator_ids, bounds
        )


def _concat_byte_strings(
    table: pa.Array, indices: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Look up ``indices`` in ``table`` and concatenate the byte strings within each range defined by ``bounds``."""
    data, offsets = get_text_bytes(table.take(indices))
    buffers = [None, pa.py_buffer(offsets[bounds]), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def _decode_byte_level_vocab(vocabulary: dict[str, int]) -> list[bytes]:
    """Return the raw bytes for each id. Visible Latin-1 characters map to themselves; U+0100 onward encode the rest."""
    escaped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    codepoint_to_byte = dict(enumerate(escaped_bytes, 256))
    surfaces = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        surfaces[token_id] = token.translate(codepoint_to_byte).encode(
            "latin-1", "replace"
        )
    return surfaces
