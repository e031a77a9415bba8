"""Feature binning (one byte per feature) and deterministic key-based sampling for training trees on large tables."""

import math
import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import quoted
from riskloom.ml.matrices import as_matrix
from riskloom.ml.vectors import feature_array

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# As in Spark ML, bin edges are quantiles of a sample (``_EDGE_ROWS`` rows). Tree training still uses every row.
BINS = 32
_EDGE_ROWS = 10_000
# The fastest mode of NumPy's ``take``, for indices that are known to be in bounds.
UNCHECKED_INDEX_MODE = "wrap"


def tree_inputs(features: Sequence[str]) -> Column:
    # Cast to float so trees don't split on the low-order bits of aggregated features, which depend on summation order.
    return feature_array(features).cast("array<float>")


def random_draws(hashes: np.ndarray, tree_id: int) -> np.ndarray:
    """Return a pseudorandom 16-bit integer per row for the given tree, using the SplitMix64 mixer."""
    mixed = hashes + np.uint64(tree_id * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    return (mixed >> 48).view(np.int64)


def _key_hash(key: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.lit("bootstrap"), quoted(key))


def _compute_edges(values: np.ndarray) -> np.ndarray:
    """Return the midpoints of adjacent distinct values, or only those after each quantile if there are too many."""
    distinct, counts = np.unique(values.astype(np.float64), return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= BINS:
        return midpoints
    quantile_indices = np.searchsorted(
        counts.cumsum(), len(values) * np.arange(1, BINS) / BINS
    )
    return np.unique(midpoints.take(quantile_indices, mode="clip"))


def fit_bin_edges(
    train: DataFrame, features: Sequence[str], key: str, seed: int
) -> list[np.ndarray]:
    """Compute the bin edges for each feature from a sample of the training rows."""
    sample = (
        train.orderBy(_key_hash(key, seed))
        .limit(_EDGE_ROWS)
        .select(tree_inputs(features))
        .toArrow()
    )
    return [
        _compute_edges(values)
        for values in as_matrix(sample.column(0).combine_chunks(), len(features)).T
    ]


def assign_bins(rows: np.ndarray, edges: Sequence[np.ndarray]) -> np.ndarray:
    """Return the bin index of every feature value, flattened in row-major order."""
    return np.stack(
        [np.searchsorted(*pair).astype(np.int8) for pair in zip(edges, rows.T)], axis=1
    ).ravel()


def pack_binned_blocks(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    seed: int,
    edges: Sequence[np.ndarray],
    n_partitions: int,
) -> DataFrame:
    """Repartition by key and serialize each block of rows into binary ``hashes``, ``labels`` and ``bins`` columns."""

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, labels = (
                column.to_numpy(zero_copy_only=False) for column in batch.columns[:2]
            )
            if not np.isin(labels, (0, 1)).all():
                raise ValueError(f"Every {label} must be 0 or 1")
            arrays = (
                hashes,
                labels.astype(np.int8),
                assign_bins(as_matrix(batch.column(2), len(edges)), edges),
            )
            yield pa.record_batch(
                [[array.tobytes()] for array in arrays], ["hashes", "labels", "bins"]
            )

    columns = (
        _key_hash(key, seed),
        F.col(quoted(label)).cast("double"),
        tree_inputs(features),
    )
    repartitioned = (
        train.repartition(n_partitions, quoted(key))
        .select(*columns)
        .toDF("hash", "label", "inputs")
    )
    return repartitioned.mapInArrow(
        pack_batches, "hashes binary, labels binary, bins binary"
    )


def unpack_binned_blocks(
    packed: Iterable[Iterable[bytes]], n_features: int, max_rows: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Deserialize one partition of ``pack_binned_blocks`` output.

    Yields (hashes, labels, bin matrix) in evenly sized blocks of at most ``max_rows`` rows.
    """
    columns = zip(zip(*packed), (np.uint64, np.int8, np.int8))
    if arrays := [np.frombuffer(b"".join(column), dtype) for column, dtype in columns]:
        hashes, labels, bins = arrays
        n_blocks = math.ceil(len(hashes) / max_rows)
        yield from zip(
            *(
                np.array_split(array, n_blocks)
                for array in (hashes, labels, bins.reshape(-1, n_features))
            )
        )
