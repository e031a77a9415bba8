"""SentencePiece text normalization that tracks the source offset of every normalized byte."""

import re
from typing import NamedTuple

import numpy as np

from riskloom.llm.piece_model import (
    ADD_DUMMY_PREFIX,
    CHARACTER_MAP,
    ESCAPE_SPACES,
    PIECE_TEXT,
    PIECE_TYPE,
    REMOVE_EXTRA_SPACES,
    SPACE_AS_SUFFIX,
    SPACE_MARK,
    USER_DEFINED_PIECE,
    PieceModel,
)

_SPACE = ord(" ")


class AlignedBytes(NamedTuple):
    """Normalized bytes with the source offset of each byte, plus a trailing end offset."""

    data: bytes
    origins: np.ndarray


class CharacterMap:
    """A model's compiled character map: a double-array trie of source strings, followed by their replacements."""

    def __init__(self, compiled: bytes) -> None:
        trie_bytes = int.from_bytes(compiled[:4], "little")
        units = np.frombuffer(compiled[4 : 4 + trie_bytes], "<u4").astype(np.int64)
        self.labels = units & 0x800000FF
        self.ends_key = units & 0x100 != 0
        self.jumps = units >> 10 << ((units & 0x200) >> 6)
        self.values = units & 0x7FFFFFFF
        self.replacements = compiled[4 + trie_bytes :]

    def longest_prefixes(self, data: bytes) -> dict[int, tuple[int, bytes]]:
        """Map each match offset to its longest key's length and replacement, using a vectorized trie traversal."""
        codes = np.frombuffer(data + b"\0", np.uint8)
        starts = np.flatnonzero(codes & 0xC0 != 0x80)
        nodes = np.full(len(starts), self.jumps[0])
        depth = 0
        matches = {}
        while len(starts):
            next_bytes = codes[starts + depth]
            nodes ^= next_bytes
            has_transition = (self.labels[nodes] == next_bytes) & (next_bytes != 0)
            starts = starts[has_transition]
            nodes = nodes[has_transition]
            depth = depth + 1
            is_terminal = self.ends_key[nodes]
            nodes ^= self.jumps[nodes]
            for start, offset in zip(
                starts[is_terminal].tolist(), self.values[nodes[is_terminal]].tolist()
            ):
                matches[start] = (
                    depth,
                    self.replacements[offset : self.replacements.index(0, offset)],
                )
        return matches


class Normalizer:
    """Applies a model's character map and whitespace rules."""

    def __init__(self, model: PieceModel) -> None:
        compiled = model.normalizer.get(CHARACTER_MAP)
        self.character_map = CharacterMap(compiled) if compiled else None
        self.adds_space = model.normalizer.get(ADD_DUMMY_PREFIX, True)
        self.squeezes_spaces = model.normalizer.get(REMOVE_EXTRA_SPACES, True)
        self.escapes_spaces = model.normalizer.get(ESCAPE_SPACES, True)
        self.space_is_suffix = model.trainer.get(SPACE_AS_SUFFIX, False)
        user_defined = [
            piece
            for piece in model.pieces
            if piece.get(PIECE_TYPE) == USER_DEFINED_PIECE
        ]
        symbols = sorted(
            (piece[PIECE_TEXT] for piece in user_defined), key=len, reverse=True
        )
        self.protected = (
            re.compile(b"(?=(%s))" % b"|".join(map(re.escape, symbols)))
            if symbols
            else None
        )

    def normalize(self, source: bytes) -> AlignedBytes:
        """Normalize valid UTF-8. All bytes produced from one character or map key share its source offset."""
        matches = self._longest_matches(source)
        content_start = 0
        data, origins = _apply_replacements(source, matches)
        if self.squeezes_spaces:
            (data, origins), content_start = _collapse_spaces(
                data, origins
            ), _skip_leading_spaces(source, matches)
        if content_start == len(source):
            return AlignedBytes(data, origins)
        space = SPACE_MARK if self.escapes_spaces else b" "
        widths = (np.frombuffer(data + b"\0", np.uint8) == _SPACE) * (
            len(space) - 1
        ) + 1
        data = data.replace(b" ", space)
        origins = np.repeat(origins, widths)
        if self.adds_space and not self.space_is_suffix:
            data = space + data
            origins = np.concatenate(
                [np.full(len(space), content_start, np.int32), origins]
            )
        if self.squeezes_spaces:
            data = data.decode().rstrip(space.decode()).encode()
            origins = origins[: len(data) + 1]
        if self.adds_space and self.space_is_suffix:
            data = data + space
            origins = np.concatenate([origins, origins[-1:].repeat(len(space))])
        return AlignedBytes(data, origins)

    def _longest_matches(self, source: bytes) -> dict[int, tuple[int, bytes]]:
        """Return character map matches by start offset. User-defined symbols take precedence and map to themselves."""
        matches = (
            self.character_map.longest_prefixes(source) if self.character_map else {}
        )
        if self.protected:
            matches.update(
                (match.start(), (len(match[1]), match[1]))
                for match in self.protected.finditer(source)
            )
        return matches


def _apply_replacements(
    source: bytes, matches: dict[int, tuple[int, bytes]]
) -> AlignedBytes:
    """Replace non-overlapping matches from left to right and copy the remaining bytes unchanged."""
    is_lead_byte = np.frombuffer(source + b"\0", np.uint8) & 0xC0 != 0x80
    character_starts = np.maximum.accumulate(
        np.arange(len(is_lead_byte), dtype=np.int32) * is_lead_byte
    )
    parts, origins, consumed = [], [], 0
    for start, (length, replacement) in sorted(matches.items()):
        if start >= consumed:
            parts += [source[consumed:start], replacement]
            origins += [
                character_starts[consumed:start],
                np.full(len(replacement), start, np.int32),
            ]
            consumed = start + length
    return AlignedBytes(
        b"".join([*parts, source[consumed:]]),
        np.concatenate([*origins, character_starts[consumed:]]),
    )


def _skip_leading_spaces(source: bytes, matches: dict[int, tuple[int, bytes]]) -> int:
    offset = 0
    while (match := matches.get(offset, (1, source[offset : offset + 1])))[1] == b" ":
        offset += match[0]
    return offset


def _collapse_spaces(data: bytes, origins: np.ndarray) -> AlignedBytes:
    """Strip leading spaces and collapse every remaining run to the spaces from its first source offset."""
    keep_mask = np.ones(len(origins), bool)
    for run in re.finditer(rb"\A +| {2,}", data):
        start, stop = run.span()
        keep_mask[start:stop] = (origins[start:stop] == origins[start]) & (start > 0)
    return AlignedBytes(
        np.frombuffer(data, np.uint8)[keep_mask[:-1]].tobytes(), origins[keep_mask]
    )
