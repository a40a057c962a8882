"""Reads the parts of a SentencePiece model file that encoding depends on.

The file is one protobuf message.  Only its wire format is needed here, so no
generated protobuf classes are: a message is a list of (field number, value)
pairs, where a value is a number or the bytes of a string or sub-message.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
SPACE = "▁"


@dataclass(frozen=True)
class PieceModel:
    """Pieces by id with score and kind, and how texts are normalised before matching."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    algorithm: int
    unknown_id: int
    charsmap: bytes
    add_space_prefix: bool
    squeeze_spaces: bool
    escape_spaces: bool
    byte_fallback: bool


def _varint(data: bytes, at: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        byte = data[at]
        at += 1
        value |= (byte & 127) << shift
        if byte < 128:
            return value, at
        shift += 7


def _fields(data: bytes) -> list[tuple[int, int | float | bytes]]:
    found: list[tuple[int, int | float | bytes]] = []
    at = 0
    while at < len(data):
        tag, at = _varint(data, at)
        wire = tag & 7
        if wire == 0:
            value, at = _varint(data, at)
        elif wire == 2:
            size, at = _varint(data, at)
            value, at = data[at:at + size], at + size
        elif wire == 5:
            value, at = struct.unpack_from("<f", data, at)[0], at + 4
        elif wire == 1:
            value, at = struct.unpack_from("<d", data, at)[0], at + 8
        else:
            raise ValueError(f"not a SentencePiece model: wire type {wire}")
        found.append((tag >> 3, value))
    return found


def read_model(data: bytes) -> PieceModel:
    """Parse the bytes of a ``.model`` file; defaults are those of the format."""
    pieces, scores, kinds = [], [], []
    trainer: dict = {}
    rules: dict = {}
    for number, value in _fields(data):
        if number == 1:
            piece = dict(_fields(value))
            pieces.append(piece.get(1, b"").decode("utf-8"))
            scores.append(piece.get(2, 0.0))
            kinds.append(piece.get(3, NORMAL))
        elif number == 2:
            trainer = dict(_fields(value))
        elif number == 3:
            rules = dict(_fields(value))
    return PieceModel(
        pieces, scores, kinds,
        algorithm=trainer.get(3, UNIGRAM),
        unknown_id=kinds.index(UNKNOWN),
        charsmap=rules.get(2, b""),
        add_space_prefix=bool(rules.get(3, 1)),
        squeeze_spaces=bool(rules.get(4, 1)),
        escape_spaces=bool(rules.get(5, 1)),
        byte_fallback=bool(trainer.get(35, 0)),
    )


def words_are_separate(model: PieceModel) -> bool:
    """Whether no piece runs on from one word into the next, so that words can be encoded one by one."""
    return not any(SPACE in piece.lstrip(SPACE) for piece in model.pieces)
