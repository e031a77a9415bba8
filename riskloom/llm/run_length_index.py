"""A run-length Burrows-Wheeler transform (BWT) index for computing matching statistics over a block of passages.

Repetitive text has long runs in its BWT. The index stores only the runs and samples the suffix array at run
boundaries (Gagie, Navarro and Prezza, 2020). A suffix's longest match at another position is always with one of its
two neighbours in suffix order. When scanning from right to left, a neighbour in the same run remains adjacent and
its match grows by one byte. At a run boundary, the new neighbour is the boundary sample of that byte's next run.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from riskloom.llm.batches import sliding_uint64, lengths_to_offsets

# Two ranks and a position are packed into one 64-bit sort key.
_POSITION_BITS = 21
MAX_SYMBOLS = 2**_POSITION_BITS - 1


class RunLengthIndex:
    """An index of passages that each occur ``copies`` times. Duplicates lengthen runs without using extra memory."""

    def __init__(self, passages: Sequence[bytes], copies: Sequence[int]) -> None:
        self.sizes = np.array([len(passage) for passage in passages])
        data = b"\0".join([*passages, b""])
        if len(data) > MAX_SYMBOLS:
            raise ValueError(f"A block holds {MAX_SYMBOLS} bytes at most")
        separators = np.cumsum(self.sizes + 1) - 1
        symbols = np.frombuffer(data, np.uint8).astype(np.uint16) + 2
        symbols[separators] = 1
        suffixes = _suffix_array(symbols)
        first_rows = lengths_to_offsets(np.repeat(copies, self.sizes + 1)[suffixes])
        self.separator_rows = first_rows[np.argsort(suffixes[: len(passages)])]

        bwt = symbols[suffixes - 1]
        bounds = np.concatenate(
            [[0], np.flatnonzero(bwt[1:] != bwt[:-1]) + 1, [len(data)]]
        )
        self.run_starts = first_rows[bounds]
        by_symbol = np.argsort(bwt[bounds[:-1]], kind="stable")
        self.shifts = np.empty(len(by_symbol), np.int64)
        self.shifts[by_symbol] = (
            lengths_to_offsets(np.diff(self.run_starts)[by_symbol])[:-1]
            - self.run_starts[by_symbol]
        )

        # After LF-mapping, a run's last suffix is adjacent to the first suffix of the same byte's next run.
        last_samples = suffixes[bounds[by_symbol[:-1] + 1] - 1]
        first_samples = suffixes[bounds[by_symbol[1:]]]
        remaining_bytes = np.repeat(separators, self.sizes + 1) - np.arange(len(data))
        lcp = _common_prefix_lengths(
            data, remaining_bytes, last_samples - 1, first_samples - 1
        )
        self.match_above, self.match_below = np.zeros((2, len(by_symbol)), np.int32)
        self.match_below[by_symbol[:-1]], self.match_above[by_symbol[1:]] = lcp, lcp

    def matching_statistics(
        self,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Compute matching statistics for all passages in one vectorized right-to-left scan.

        Each step yields passage indices, a position in each passage, and the length of the longest substring
        starting there that also occurs at another position.
        """
        passage_order = np.argsort(-self.sizes, kind="stable")
        sizes = self.sizes[passage_order]
        rows = self.separator_rows[passage_order]
        lcp_above = lcp_below = np.zeros(len(passage_order), np.int32)
        steps = np.arange(1, sizes[0] + 1)
        for step, n_active in zip(steps, np.searchsorted(-sizes, -steps, side="right")):
            rows = rows[:n_active]
            runs = np.searchsorted(self.run_starts, rows, side="right") - 1
            lcp_above = np.where(
                rows == self.run_starts[runs],
                self.match_above[runs],
                lcp_above[:n_active] + 1,
            )
            lcp_below = np.where(
                rows + 1 == self.run_starts[runs + 1],
                self.match_below[runs],
                lcp_below[:n_active] + 1,
            )
            rows = rows + self.shifts[runs]
            yield passage_order[:n_active], sizes[:n_active] - step, np.maximum(
                lcp_above, lcp_below
            )

    def long_matches(self, min_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each passage's first and last position with a match of at least ``min_length``, or -1 if none."""
        first, last = np.full((2, len(self.sizes)), -1)
        for passages, positions, lengths in self.matching_statistics():
            match_indices = np.flatnonzero(lengths >= min_length)
            if len(match_indices):
                passages = passages[match_indices]
                positions = positions[match_indices]
                first[passages], last[passages] = positions, np.maximum(
                    last[passages], positions
                )
        return first, last


def _suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. Symbols must fit in nine bits."""
    size = len(symbols)
    padded = np.append(symbols, np.zeros(3, np.int64))
    keys = padded[:-3] << 27 | padded[1:-2] << 18 | padded[2:-1] << 9 | padded[3:]
    depth = 4
    suffixes = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    positions = slots = np.arange(size)
    while len(positions):
        packed = keys << _POSITION_BITS | positions
        packed.sort()
        keys = packed >> _POSITION_BITS
        positions = packed & MAX_SYMBOLS
        suffixes[slots] = positions
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        groups = np.maximum.accumulate(slots * is_boundary[:-1]) + 1
        ranks[positions] = groups
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        positions, slots = positions[tied], slots[tied]
        keys = groups[tied] << _POSITION_BITS | ranks.take(
            positions + depth, mode="clip"
        )
        depth = 2 * depth
    return suffixes


def _common_prefix_lengths(
    data: bytes, remaining_bytes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each position pair's longest common prefix (LCP) length, 8 bytes at a time, capped at passage ends."""
    words = sliding_uint64(data).copy()
    limits = np.minimum(remaining_bytes[left], remaining_bytes[right])
    lcp = np.zeros(len(left), np.int64)
    pending = np.flatnonzero(limits)
    offset = 0
    while len(pending):
        difference = words[left[pending] + offset] ^ words[right[pending] + offset]
        lcp[pending] += np.bitwise_count(~difference & (difference - np.uint64(1))) // 8
        offset += 8
        pending = pending[difference == 0]
        pending = pending[limits[pending] > offset]
    return np.minimum(lcp, limits)
