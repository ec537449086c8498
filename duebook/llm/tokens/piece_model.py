"""Load the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

# SentencePiece's whitespace marker. Pieces are stored here with plain spaces, which take one byte instead of three.
_SPACE_MARK = "\u2581"

# Protobuf field numbers, enum values and wire types used in the model file.
_PIECE_FIELD = 1
_TRAINER_FIELD = 2
_TYPE_FIELD = 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_VARINT, _SIZED = 0, 2
_FIXED_SIZES = {1: 8, 5: 4}

_UNKNOWN_TEXT = " \u2047 "


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == _SIZED
                else (_FIXED_SIZES[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _parse_types(content: bytes, field_number: int) -> list[int]:
    """Parse the piece types or model type, since the ``sentencepiece`` library does not expose them all."""
    return [
        dict(_fields(message)).get(_TYPE_FIELD, 1)
        for number, message in _fields(content)
        if number == field_number
    ]


class PieceModel:
    """A unigram or BPE model without user-defined or unused pieces. Unsupported models raise ``ValueError``."""

    def __init__(self, content: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=content)
        piece_types = _parse_types(content, _PIECE_FIELD)
        model_type = [_UNIGRAM, *_parse_types(content, _TRAINER_FIELD)][-1]
        if model_type not in (_UNIGRAM, _BPE) or set(piece_types) - {
            _NORMAL,
            _UNKNOWN,
            _CONTROL,
            _BYTE,
        }:
            raise ValueError(
                "Only unigram and BPE models without user-defined or unused pieces are supported"
            )
        self.is_bpe = model_type == _BPE
        self.unknown_id = self._processor.unk_id()
        self.marks_start = self.mark(b"a").startswith(b" ")
        self.scores: dict[str, float] = {}
        self._packed_ids: dict[str, bytes] = {}
        self._packed_bytes: dict[int, bytes] = {}
        self.surfaces = pa.array(
            [
                self._add(piece_id, piece_type)
                for piece_id, piece_type in enumerate(piece_types)
            ],
            pa.binary(),
        )
        self._parts_words = np.ones((256, 256), bool)
        self._parts_words[:, 0x80:0xC0] = False
        vocab_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.scores), np.uint8
        )
        self._parts_words[vocab_bytes[:-1], vocab_bytes[1:]] = False

    def _add(self, piece_id: int, piece_type: int) -> bytes:
        """Register a piece in the lookup tables and return its surface form as bytes."""
        piece = self._processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        packed_id = struct.pack("<i", piece_id)
        if piece_type == _NORMAL:
            self.scores[piece], self._packed_ids[piece] = (
                self._processor.get_score(piece_id),
                packed_id,
            )
            return piece.encode()
        if piece_type == _BYTE:
            value = int(piece.strip("<>"), 16)
            self._packed_bytes[value] = packed_id
            return bytes([value])
        return _UNKNOWN_TEXT.encode() if piece_type == _UNKNOWN else b""

    def mark(self, text: bytes) -> bytes:
        """Apply the model's normalisation to ``text``, using a plain space as the word-start marker."""
        return (
            self._processor.normalize(text).replace(_SPACE_MARK.encode(), b" ")
            if text
            else b""
        )

    def word_starts(self, normalised: np.ndarray) -> np.ndarray:
        """For each byte after the first, return whether it starts a character at a boundary that no piece can span."""
        return self._parts_words[normalised[:-1], normalised[1:]]

    def packed_ids(self, piece: str) -> bytes:
        """Return the packed int32 id of ``piece``. Out-of-vocabulary characters use byte fallback or the unknown id."""
        if packed_id := self._packed_ids.get(piece):
            return packed_id
        if self._packed_bytes:
            return b"".join(self._packed_bytes[value] for value in piece.encode())
        return struct.pack("<i", self.unknown_id)
