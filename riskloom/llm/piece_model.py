"""Minimal protobuf reader and writer for the SentencePiece model fields used by the encoder."""

from collections.abc import Iterator

# Protobuf field numbers for ModelProto, SentencePiece, TrainerSpec and NormalizerSpec, respectively.
PIECES, TRAINER, NORMALIZER = 1, 2, 3
PIECE_TEXT, PIECE_TYPE = 1, 3
MODEL_TYPE, SPACE_AS_SUFFIX = 3, 24
CHARACTER_MAP = 2
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_SPACES = 4
ESCAPE_SPACES = 5
# Enum values for PIECE_TYPE and MODEL_TYPE.
USER_DEFINED_PIECE, BYTE_PIECE = 4, 6
BPE_MODEL = 2

SPACE_MARK = "▁".encode()

_VARINT, _BYTES = 0, 2
_FIXED_WIDTHS = {1: 8, 5: 4}


class PieceModel:
    """A parsed SentencePiece model, with each piece and spec stored as a dict keyed by field number."""

    def __init__(self, serialized: bytes) -> None:
        self.pieces = []
        self.trainer = {}
        self.normalizer = {}
        for field_number, value in read_fields(serialized):
            if field_number == PIECES:
                self.pieces.append(dict(read_fields(value)))
            elif field_number == TRAINER:
                self.trainer.update(read_fields(value))
            elif field_number == NORMALIZER:
                self.normalizer.update(read_fields(value))

    def splits_at_spaces(self) -> bool:
        """Return whether words can be encoded independently because no piece spans the start of a run of spaces."""
        vocab = {piece[PIECE_TEXT] for piece in self.pieces}
        spans_words = any("▁" in text.decode().lstrip("▁") for text in vocab)
        return (
            self.trainer.get(MODEL_TYPE) == BPE_MODEL
            and SPACE_MARK in vocab
            and not spans_words
        )


def with_normalizer(serialized: bytes, settings: dict[int, int | bytes]) -> bytes:
    """Override normalizer settings by appending them to the model, since protobuf keeps a field's last value."""
    return serialized + write_field(
        NORMALIZER, b"".join(write_field(*setting) for setting in settings.items())
    )


def read_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        wire_type = tag & 7
        value, pos = (
            (_FIXED_WIDTHS[wire_type], pos)
            if wire_type in _FIXED_WIDTHS
            else _read_varint(message, pos)
        )
        if wire_type != _VARINT:
            value, pos = message[pos : pos + value], pos + value
        yield tag >> 3, value


def write_field(field_number: int, value: int | bytes) -> bytes:
    """Serialize a single protobuf field."""
    if isinstance(value, bytes):
        return _varint(field_number << 3 | _BYTES) + _varint(len(value)) + value
    return _varint(field_number << 3 | _VARINT) + _varint(value)


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    if message[pos] < 128:
        return message[pos], pos + 1
    high_bits, next_pos = _read_varint(message, pos + 1)
    return high_bits << 7 | message[pos] & 127, next_pos


def _varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + _varint(value >> 7)
    )
