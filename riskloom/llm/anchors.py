"""Split texts into passages so that identical byte windows always get the same anchor.

A window's anchor is its minimum n-gram hash, which depends only on the window's bytes (winnowing;
Schleimer et al., 2003). Adjacent windows usually share an anchor, and a run of such windows forms a passage.
"""

from typing import NamedTuple

import numpy as np

from riskloom.llm.batches import sliding_uint64, lengths_to_offsets, mix64

# Hash in tiles small enough to fit in the CPU cache.
_TILE_BYTES = 1 << 15


class Passages(NamedTuple):
    """Parallel arrays of each passage's source row, start offset in the concatenated texts, size and anchor."""

    rows: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    anchors: np.ndarray


def split_passages(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> Passages:
    """Split texts into passages of at most ``window_size`` windows, covering every window exactly once."""
    if len(data) < window_size:
        return Passages(*np.empty((4, 0), np.int64))
    changes, anchors = _find_anchor_changes(data, window_size, ngram_size)
    starts = np.union1d(changes, offsets[:-1][offsets[:-1] < len(data)])
    rows = np.searchsorted(offsets, starts, side="right") - 1
    window_counts = (
        np.minimum(
            np.append(starts[1:], len(data)), offsets[rows + 1] - window_size + 1
        )
        - starts
    )
    passage_counts = -(-window_counts.clip(0) // window_size)
    run_ids = np.repeat(np.arange(len(starts)), passage_counts)
    run_offsets = (
        np.arange(len(run_ids)) - lengths_to_offsets(passage_counts)[run_ids]
    ) * window_size
    starts = starts[run_ids] + run_offsets
    sizes = (
        np.minimum(window_counts[run_ids] - run_offsets, window_size) + window_size - 1
    )
    return Passages(
        rows[run_ids],
        starts,
        sizes,
        anchors[np.searchsorted(changes, starts, "right") - 1].view(np.int64),
    )


def _find_anchor_changes(
    data: np.ndarray, window_size: int, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and anchors of windows whose anchor differs from the previous window's."""
    positions, anchors, prev_anchor = [], [], None
    for tile_start in range(0, len(data) - window_size + 1, _TILE_BYTES):
        hashes = _gram_hashes(
            data[tile_start : tile_start + _TILE_BYTES + window_size - 1], ngram_size
        )
        minima = _sliding_minima(hashes, window_size - ngram_size + 1)
        changes = np.flatnonzero(
            np.append(minima[0] != prev_anchor, minima[1:] != minima[:-1])
        )
        positions.append(tile_start + changes)
        anchors.append(minima[changes])
        prev_anchor = minima[-1]
    return np.concatenate(positions), np.concatenate(anchors)


def _gram_hashes(data: np.ndarray, ngram_size: int) -> np.ndarray:
    span = min(ngram_size, 8)
    hashes = sliding_uint64(data)[: len(data) - span + 1] & np.uint64(
        2 ** (8 * span) - 1
    )
    while span < ngram_size:
        step = min(span, ngram_size - span)
        hashes = mix64(hashes[:-step]) + hashes[step:]
        span = span + step
    return mix64(hashes)


def _sliding_minima(values: np.ndarray, window_size: int) -> np.ndarray:
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values
