"""SentencePiece encoding by backtracking (van Antwerpen and Neubeck, 2024), and the matching decoder.

A piece sequence is the BPE encoding of a text if and only if each adjacent pair is the BPE encoding of its own
text, so the merges never need to run over the full text. At each position, the encoder tries pieces from longest
to shortest until one is compatible with the previous piece. If none is, it marks the position as failed and
backtracks by one piece.
"""

import re
from functools import cached_property, lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from playmart.llm.frames import with_arrow_columns
from playmart.llm.words import get_text_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
_SPACE_MARKER = "▁"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
# Validates a model on load: the encoding differs if the model normalizes characters or whitespace, or is not BPE.
_PROBE_TEXT = (
    "  Unquestionably\tthe ﬁnest Ａ1 cafés,  internationalisations \U0001fae0\n"
)


class PieceModel(NamedTuple):
    """A BPE model. ``ids`` and ``scores`` are keyed by piece text; ``surfaces`` maps each id to its bytes."""

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    byte_ids: list[int]
    begin_id: int
    end_id: int

    @classmethod
    def load(cls, path: str) -> "PieceModel":
        """Load a ``.model`` file, which must be a BPE model with byte fallback and no normalization."""
        processor = SentencePieceProcessor(model_file=path)
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        ids, scores, surfaces = {}, {}, []
        for token_id in range(processor.get_piece_size()):
            if processor.is_byte(token_id):
                surfaces.append(bytes([byte_ids.index(token_id)]))
            elif processor.is_control(token_id) or processor.is_unknown(token_id):
                surfaces.append(processor.decode([token_id]).encode())
            else:
                piece = processor.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
                ids[piece], scores[piece] = token_id, processor.get_score(token_id)
                surfaces.append(piece.encode())
        model = cls(
            ids, scores, surfaces, byte_ids, processor.bos_id(), processor.eos_id()
        )
        if PieceEncoder(model).encode(pa.array([_PROBE_TEXT]))[
            0
        ].tolist() != processor.encode(_PROBE_TEXT):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and without normalisation"
            )
        return model


def encode_pieces(
    docs: DataFrame, model: PieceModel, add_begin: bool = True, add_end: bool = True
) -> DataFrame:
    """Tokenize ``text`` without truncation, adding ``ids`` (packed little-endian uint32) and ``n_tokens``.

    Null or empty text yields only the BOS and EOS ids. Invalid UTF-8 is treated as U+FFFD. Time and memory are
    linear in text length, even for a single long word. Merges with equal scores are applied leftmost first.
    Rows are encoded independently without a shuffle, so duplicates are allowed and empty input gives empty
    output. Existing columns with the output names are overwritten.
    """
    encoder = PieceEncoder(model)
    bos = _pack_ids([model.begin_id] * add_begin)
    eos = _pack_ids([model.end_id] * add_end)

    def encode_batch(texts: pa.Array) -> list:
        ids, bounds = encoder.encode(texts)
        sequences = [
            bos + ids[start:end].tobytes() + eos
            for start, end in pairwise(bounds.tolist())
        ]
        return [sequences, np.diff(bounds) + add_begin + add_end]

    return with_arrow_columns(
        docs, encode_batch, "ids binary, n_tokens long", F.make_valid_utf8("text")
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode each row's ``ids`` into ``text``, overwriting any existing column of that name.

    BOS and EOS ids are skipped, and the prefix space added during encoding is stripped. Byte ids that do not form
    valid UTF-8 decode to U+FFFD. Null or empty ids decode to an empty string; out-of-vocabulary ids raise an error.
    """
    surfaces = pa.array(model.surfaces, pa.large_binary())
    is_control = np.array([not surface for surface in model.surfaces])
    space_prefixed_ids = {
        token_id for piece, token_id in model.ids.items() if piece.startswith(" ")
    }

    def decode_ids(ids: np.ndarray) -> str:
        data, offsets = get_text_bytes(surfaces.take(ids))
        control_mask = is_control[ids]
        # Split at control tokens, since a multi-byte character cannot span a BOS or EOS id.
        text = "".join(map(_decode_utf8, np.split(data, offsets[:-1][control_mask])))
        return (
            text[1:]
            if text and ids[control_mask.argmin()] in space_prefixed_ids
            else text
        )

    def decode_batch(packed_ids: pa.Array) -> list:
        return [
            [
                decode_ids(np.frombuffer(ids or b"", TOKEN_ID_DTYPE))
                for ids in packed_ids.to_pylist()
            ]
        ]

    return with_arrow_columns(df, decode_batch, "text string", "ids")


class PieceEncoder:
    """Per-task text encoder. Lookup tables are built lazily, so it is cheap to serialize.

    ``max_cache_size`` limits the segment and piece-pair LRU caches. It bounds memory and does not affect results.
    """

    def __init__(self, model: PieceModel, max_cache_size: int = 1 << 19):
        self._model = model
        self._most_remembered = max_cache_size

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's start offset, followed by the total. Nulls have no tokens.

        Texts are split between characters that are never adjacent in a piece; each distinct segment is encoded once.
        """
        unescaped = pc.replace_substring(texts, _SPACE_MARKER, " ")
        data, offsets = get_text_bytes(
            pc.if_else(
                pc.equal(unescaped, ""),
                unescaped,
                pc.binary_replace_slice(unescaped, 0, 0, " "),
            )
        )
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[1:-1] = self._always_apart[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        split_mask[offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        segments = pa.LargeStringArray.from_buffers(
            len(split_offsets) - 1, pa.py_buffer(split_offsets), pa.py_buffer(data)
        )
        segments = segments.dictionary_encode()
        packed_ids = list(
            map(
                self._remembered_ids, segments.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        ids, starts = get_text_bytes(
            pa.array(packed_ids, pa.large_binary()).take(segments.indices)
        )
        return (
            ids.view(TOKEN_ID_DTYPE),
            starts[np.searchsorted(split_offsets, offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def split(self, text: str) -> list[str]:
        """Split non-empty text into pieces. Each out-of-vocabulary character becomes its own piece."""
        longest_match = list(text)
        longest_prefix = self._shorter
        is_compatible = self._remembered_compatible
        for last_index, piece in self._automaton.iter(text):
            longest_match[last_index + 1 - len(piece)] = piece
        failed_bitset = bytearray(len(text) // 8 + 1)
        stack, position, piece = [""], 0, longest_match[0]
        while True:
            end = position + len(piece)
            if not piece:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                piece = stack.pop()
                position -= len(piece)
            elif failed_bitset[end >> 3] >> (end & 7) & 1 or not is_compatible(
                stack[-1], piece
            ):
                piece = longest_prefix.get(piece, "")
            elif end == len(text):
                return [*stack[1:], piece]
            else:
                stack.append(piece)
                position, piece = end, longest_match[end]

    def _compatible(self, left: str, right: str) -> bool:
        """Check whether BPE on ``left + right`` reproduces the same pieces. ``left`` is empty for the first piece."""
        parts = list(left + right)
        scores = self._model.scores
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(pairwise(parts))
            if a + b in scores
        ]:
            _, i = min(merges)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts == ([left, right] if left else [right])

    def _ids(self, segment: str) -> bytes:
        packed_ids = self._packed_ids
        return b"".join(
            [
                packed_ids.get(piece) or self._byte_ids(piece)
                for piece in self.split(segment)
            ]
        )

    def _byte_ids(self, character: str) -> bytes:
        return _pack_ids([self._model.byte_ids[byte] for byte in character.encode()])

    @cached_property
    def _remembered_ids(self):
        return lru_cache(self._most_remembered)(self._ids)

    @cached_property
    def _remembered_compatible(self):
        return lru_cache(self._most_remembered)(self._compatible)

    @cached_property
    def _packed_ids(self) -> dict[str, bytes]:
        return {
            piece: token_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little")
            for piece, token_id in self._model.ids.items()
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self._model.ids:
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _shorter(self) -> dict[str, str]:
        """Map each multi-character piece to its longest proper prefix that is also a piece."""
        vocab = self._model.ids
        return {
            piece: next(
                (
                    piece[:end]
                    for end in range(len(piece) - 1, 1, -1)
                    if piece[:end] in vocab
                ),
                piece[0],
            )
            for piece in vocab
            if len(piece) > 1
        }

    @cached_property
    def _always_apart(self) -> np.ndarray:
        """Lookup table of byte pairs that are safe to split: on a character boundary and never adjacent in a piece."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for first, second in {
            pair for piece in self._model.ids for pair in pairwise(piece.encode())
        }:
            can_split[first, second] = False
        return can_split.ravel()


def _pack_ids(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def _decode_utf8(data: np.ndarray) -> str:
    try:
        return str(data, "utf-8")
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", str(data, "utf-8", "surrogateescape"))
