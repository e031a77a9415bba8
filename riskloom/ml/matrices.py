"""Run NumPy on executors by converting each Arrow batch of an array column to a matrix."""

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Partition summaries are shuffled in blocks of _BLOCK_SIZE values and summed by at most _REDUCE_TASKS tasks.
_BLOCK_SIZE = 1024
_REDUCE_TASKS = 8


def as_matrix(arrays: pa.Array, width: int) -> np.ndarray:
    """Convert a batch of arrays to matrix rows, validating that each has exactly ``width`` finite values."""
    if arrays.null_count or (arrays.value_lengths().to_numpy() != width).any():
        raise ValueError(f"Every vector must have {width} elements")
    matrix = arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), width)
    if not np.isfinite(matrix).all():
        raise ValueError("Vectors must be finite and complete; fill the gaps first")
    return matrix


def map_matrix(
    array_col: Column, width: int, function: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a row-preserving matrix function to each batch of an array column, returning a new array column."""

    @F.arrow_udf("array<double>")
    def transform_batch(arrays: pa.Array) -> pa.Array:
        result = function(as_matrix(arrays, width))
        offsets = np.arange(len(result) + 1, dtype=np.int32) * result.shape[1]
        return pa.ListArray.from_arrays(offsets, result.ravel())

    return transform_batch(array_col.cast("array<double>"))


def _pack_blocks(blocks: Mapping[int, np.ndarray]) -> pa.RecordBatch:
    serialized_blocks = pa.array(
        [block.tobytes() for block in blocks.values()], pa.binary()
    )
    return pa.record_batch(
        {"start": pa.array(list(blocks), pa.int32()), "numbers": serialized_blocks}
    )


def _sum_blocks(batches: Iterable[pa.RecordBatch]) -> dict[int, np.ndarray]:
    sums = defaultdict(float)
    for batch in batches:
        for start, serialized_block in zip(
            batch["start"].to_pylist(), batch["numbers"]
        ):
            sums[start] += np.frombuffer(serialized_block.as_py(), np.float64)
    return sums


def sum_over_partitions(
    arrays: DataFrame,
    width: int,
    summarize: Callable[[Iterator[np.ndarray]], np.ndarray],
    size: int,
) -> np.ndarray:
    """Reduce each partition of a single-column DataFrame to ``size`` values and sum the results element-wise.

    Executors sum the results block by block, so the driver collects only the total regardless of partition count.
    """

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summary = (
            summarize(as_matrix(batch.column(0), width) for batch in batches)
            .astype(np.float64)
            .ravel()
        )
        yield _pack_blocks(
            {
                start: summary[start : start + _BLOCK_SIZE]
                for start in range(0, size, _BLOCK_SIZE)
            }
        )

    def reduce_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _pack_blocks(_sum_blocks(batches))

    blocks_df = arrays.toDF("row").mapInArrow(
        summarize_partition, "start int, numbers binary"
    )
    n_tasks = min(math.ceil(size / _BLOCK_SIZE), _REDUCE_TASKS) or 1
    block_sums = (
        blocks_df.repartition(n_tasks, "start")
        .mapInArrow(reduce_blocks, blocks_df.schema)
        .toArrow()
    )
    total = np.zeros(size)
    for start, block in _sum_blocks(block_sums.to_batches()).items():
        total[start : start + _BLOCK_SIZE] = block
    return total
