"""Pack document pieces into training sequences using best-two-fit bin packing (Friesen and Langston, 1991).

Each sequence is filled greedily with the longest piece that still fits. If capacity remains, its shortest piece is
swapped for the pair of unpacked pieces that best fills the available space.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.runtime.scratch import materialize

_PLACEMENT_COLUMNS = ("sequence_id", "offset")
# Pieces shorter than this fraction of the capacity are never swapped in; they are more useful for small gaps.
_MIN_EXCHANGE_SHARE = 1 / 16


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    length_col: str = "length",
    pool_size: int = 16_384,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece, filling each sequence contiguously from offset 0.

    Pieces are hash-partitioned into pools of about ``pool_size`` rows, which are packed in parallel. Each pool
    follows the corpus's length distribution, so efficiency is close to that of global packing. The result is
    independent of input order and partitioning; ties between equal lengths are broken by the same hash.

    Pieces are never split: those whose length is null, negative or above ``capacity`` get a null ``sequence_id``
    and ``offset``. Duplicate rows are packed independently, and empty input returns an empty DataFrame. Existing
    ``sequence_id`` and ``offset`` columns are overwritten; all other columns are preserved.
    """
    pieces = pieces.drop(*_PLACEMENT_COLUMNS)
    staged = materialize(
        pieces.select(
            F.struct("*").alias("piece"),
            pieces[length_col].cast("long").alias("length"),
        )
    )
    n_pools = max(1, math.ceil(staged.count() / pool_size))
    # Spark cannot hash map columns, so serialize rows that contain them to JSON first.
    row_hash = F.xxhash64(
        F.to_json("piece") if "map<" in pieces.schema.simpleString() else "piece"
    )
    pooled = staged.withColumn("draw", row_hash).withColumn(
        "pool", F.pmod("draw", F.lit(n_pools))
    )

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by("draw")
        lengths = pool["length"].fill_null(-1).to_pylist()
        sequence_ids = [None] * len(pool)
        offsets = [None] * len(pool)
        for bin_index, bin_items in enumerate(best_two_fit(lengths, capacity)):
            sequence_id = bin_index * n_pools + pool["pool"][0].as_py()
            offset = 0
            for item in bin_items:
                sequence_ids[item], offsets[item] = sequence_id, offset
                offset += lengths[item]
        placement_arrays = [
            pa.array(values, pa.int64()) for values in (sequence_ids, offsets)
        ]
        return pa.table(
            [pool["piece"], *placement_arrays], ["piece", *_PLACEMENT_COLUMNS]
        )

    schema = staged.select(
        "piece", *(F.lit(None).cast("long").alias(name) for name in _PLACEMENT_COLUMNS)
    ).schema
    return (
        pooled.groupBy("pool")
        .applyInArrow(pack_pool, schema)
        .select("piece.*", *_PLACEMENT_COLUMNS)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ``ids`` and the start ``offsets`` of its pieces."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    sequences = (
        packed.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(parts.alias("parts"))
    )
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    return sequences.select(
        "sequence_id", ids.alias("ids"), F.col("parts.offset").alias("offsets")
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> Iterator[list[int]]:
    """Yield each bin as a list of indices into ``lengths``, skipping lengths outside ``[0, capacity]``."""
    unpacked = _UnpackedItems()
    for item, length in enumerate(lengths):
        if 0 <= length <= capacity:
            unpacked.put(length, item)
    while unpacked.lengths:
        bin_items, slack = [], capacity
        while (length := unpacked.longest_within(slack)) is not None:
            bin_items.append(unpacked.take(length))
            slack -= length
        shortest = lengths[bin_items[-1]]
        pair = (
            unpacked.best_pair(slack + shortest, capacity * _MIN_EXCHANGE_SHARE)
            if slack and bin_items[1:]
            else ()
        )
        if sum(pair) > shortest:
            unpacked.put(shortest, bin_items.pop())
            bin_items.extend(unpacked.take(length) for length in pair)
        yield bin_items


class _UnpackedItems:
    """Unpacked items indexed by length."""

    def __init__(self) -> None:
        self.items: dict[int, list[int]] = defaultdict(list)
        self.lengths: list[int] = []

    def put(self, length: int, item: int) -> None:
        if not self.items[length]:
            self.lengths.insert(bisect_right(self.lengths, length), length)
        self.items[length].append(item)

    def take(self, length: int) -> int:
        if len(self.items[length]) == 1:
            del self.lengths[bisect_right(self.lengths, length) - 1]
        return self.items[length].pop()

    def longest_within(self, capacity: int) -> int | None:
        n_fitting = bisect_right(self.lengths, capacity)
        return self.lengths[n_fitting - 1] if n_fitting else None

    def best_pair(self, capacity: int, min_length: float) -> tuple[int, ...]:
        """Return the two lengths that best fill ``capacity``. Ties favour balanced pairs to conserve short items."""
        lengths = np.array(
            self.lengths[: bisect_right(self.lengths, capacity)], np.int64
        )
        shorter = np.arange(
            bisect_left(self.lengths, min_length),
            bisect_right(self.lengths, capacity // 2),
        )[::-1]
        longer = np.searchsorted(lengths, capacity - lengths[shorter], side="right") - 1
        if (
            len(shorter)
            and longer[0] == shorter[0]
            and len(self.items[self.lengths[shorter[0]]]) == 1
        ):
            shorter, longer = shorter[1:], longer[1:]
        if not len(shorter):
            return ()
        best = np.argmax(lengths[shorter] + lengths[longer])
        return self.lengths[longer[best]], self.lengths[shorter[best]]
