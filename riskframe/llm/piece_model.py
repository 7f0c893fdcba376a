"""Load the vocabulary of a SentencePiece BPE model from its ``.model`` file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path
from typing import Self

# Enum values for piece types and the BPE model type, as defined by the SentencePiece file format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
SPACE_MARK = "▁"


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (data[offset] & 0x7F) << shift
        if data[offset] < 0x80:
            return value, offset + 1
        offset, shift = offset + 1, shift + 7


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (4 if tag & 7 == 5 else 8, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


@dataclass(frozen=True)
class PieceModel:
    """Vocabulary pieces, scores and types indexed by id, with space markers replaced by spaces."""

    pieces: list[str]
    scores: list[float]
    types: list[int]
    adds_space: bool
    unknown_text: str
    begin_id: int
    end_id: int

    @classmethod
    def read(cls, path: str) -> Self:
        """Load a model, raising ``ValueError`` for settings the encoder does not fully support."""
        fields = list(_fields(Path(path).read_bytes()))
        entries = [
            dict(_fields(entry)) for field_number, entry in fields if field_number == 1
        ]
        trainer, normaliser, denormaliser = (
            dict(_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3, 5)
        )
        pieces = [entry[1].decode().replace(SPACE_MARK, " ") for entry in entries]
        types = [entry.get(3, NORMAL) for entry in entries]
        normal_pieces = {
            piece for piece, piece_type in zip(pieces, types) if piece_type == NORMAL
        }
        requirements = {
            "be a BPE model": trainer.get(3) == _BPE_MODEL_TYPE,
            "fall back to bytes": trainer.get(35) == 1,
            "put spaces before words": not trainer.get(24),
            "leave text unnormalised": not normaliser.get(2)
            and not denormaliser.get(2),
            "keep all white space": normaliser.get(4) == 0
            and normaliser.get(5, 1) == 1,
            "have no user-defined or unused pieces": set(types)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "list every character of its pieces": normal_pieces.issuperset(
                "".join(normal_pieces)
            ),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"{path} must {', and '.join(unmet)}")
        return cls(
            pieces,
            [struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries],
            types,
            adds_space=normaliser.get(3, 1) == 1,
            unknown_text=trainer.get(44, " ⁇ ".encode()).decode(),
            begin_id=trainer.get(41, 1),
            end_id=trainer.get(42, 2),
        )
