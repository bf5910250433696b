"""SentencePiece tokenization with byte offsets into the original text.

Text is normalised here so that its alignment to the original can be tracked. SentencePiece only
segments the normalised text, and token boundaries are then mapped back through the alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from meterloom.llm.batches import map_rows
from meterloom.llm.normalizer import CharacterMap, Normalizer
from meterloom.llm.tables import to_utf8_bytes

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, in that order.
PIECES, TRAINER_SPEC, NORMALIZER_SPEC = 1, 2, 3
PIECE_TEXT, PIECE_TYPE = 1, 3
SPACE_AS_SUFFIX_FIELD = 24
CHARACTER_MAP, DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES = 2, 3, 4, 5

# Enum values of the piece type field.
USER_DEFINED, BYTE = 4, 6

ENCODED_SCHEMA = "doc_id bigint, ids array<int>, starts array<int>, ends array<int>"


class PieceModel:
    """A trained SentencePiece model of any model type."""

    def __init__(self, serialized: bytes):
        self.serialized = serialized
        fields = list(_iter_protobuf_fields(serialized))
        pieces = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(
                _iter_protobuf_fields(
                    b"".join(value for number, value in fields if number == spec_field)
                )
            )
            for spec_field in (TRAINER_SPEC, NORMALIZER_SPEC)
        )
        self.normalizer = Normalizer(
            rules=CharacterMap(normalizer_spec.get(CHARACTER_MAP, b"")),
            symbols=tuple(
                p[PIECE_TEXT] for p in pieces if p.get(PIECE_TYPE) == USER_DEFINED
            ),
            adds_space=bool(normalizer_spec.get(DUMMY_PREFIX, True)),
            space_is_suffix=bool(trainer_spec.get(SPACE_AS_SUFFIX_FIELD, False)),
            squeezes_spaces=bool(normalizer_spec.get(REMOVE_EXTRA_SPACES, True)),
            marks_spaces=bool(normalizer_spec.get(ESCAPE_SPACES, True)),
        )
        self._sizes = np.array(
            [
                1 if piece.get(PIECE_TYPE) == BYTE else len(piece[PIECE_TEXT])
                for piece in pieces
            ]
        )

        # Disable built-in normalisation by appending a spec: later protobuf fields override earlier ones.
        flags = (DUMMY_PREFIX, REMOVE_EXTRA_SPACES, ESCAPE_SPACES)
        override_spec = bytes([CHARACTER_MAP << 3 | 2, 0]) + b"".join(
            bytes([flag << 3, 0]) for flag in flags
        )
        segmenter_proto = (
            serialized
            + bytes([NORMALIZER_SPEC << 3 | 2, len(override_spec)])
            + override_spec
        )
        self._segmenter = SentencePieceProcessor(model_proto=segmenter_proto)

    @classmethod
    def load(cls, path: str | Path) -> PieceModel:
        """Load a model file from the driver's local filesystem."""
        return cls(Path(path).read_bytes())

    def encode(
        self, text: bytes, add_bos: bool, add_eos: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and their ``len(ids) + 1`` boundaries as byte offsets in ``text``."""
        normalized, source_offsets = self.normalizer.normalize(text)
        ids = np.array(self._segmenter.encode(normalized), np.int32)
        token_sizes = self._sizes[ids]
        if (ids == self._segmenter.unk_id()).any():
            token_sizes = [
                len(p.encode())
                for p in self._segmenter.encode_as_pieces(normalized.decode())
            ]
        bos_ids = [self._segmenter.bos_id()] * add_bos
        eos_ids = [self._segmenter.eos_id()] * add_eos
        if -1 in bos_ids + eos_ids:
            raise ValueError("the model has no such start or end id")
        ids = np.concatenate([bos_ids, ids, eos_ids]).astype(np.int32)
        token_sizes = np.concatenate(
            [[0] * (1 + add_bos), token_sizes, [0] * add_eos]
        ).astype(np.int64)
        return ids, source_offsets[token_sizes.cumsum()]


def encode_pieces(
    documents: DataFrame, model: PieceModel, add_bos: bool = False, add_eos: bool = True
) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, token ``ids`` and half-open UTF-8 byte spans.

    The ids match SentencePiece's own output. Spans never overlap: when one character produces
    several tokens, the last gets its span and the others get empty spans, as do BOS and EOS tokens.
    Null text is treated as empty. Returns one row per input row, including null and duplicate ids;
    other columns are ignored.
    """

    def encode_row(doc_id: int | None, text: bytes) -> tuple:
        ids, offsets = model.encode(text, add_bos, add_eos)
        return doc_id, ids, offsets[:-1], offsets[1:]

    return map_rows(
        documents.select(col("doc_id").cast("bigint"), to_utf8_bytes("text")),
        encode_row,
        ENCODED_SCHEMA,
    )


def decode_pieces(ids: Column, model: PieceModel) -> Column:
    """Decode an array column of token ids to text. Null input returns null."""
    serialized = model.serialized

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = SentencePieceProcessor(model_proto=serialized)
        for batch in batches:
            rows = (
                row.values.to_numpy().tolist() if row.is_valid else None
                for row in batch
            )
            texts = [
                None if row is None else processor.decode(row) or "" for row in rows
            ]
            yield pa.array(texts, pa.string())

    return arrow_udf(decode, "string")(ids)


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
