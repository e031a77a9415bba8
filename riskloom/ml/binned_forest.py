"""A random forest for large tables, grown level by level from distributed histograms (Panda et al., 2009).

Spark ML passes each row through all trees at once, so on large tables it is memory-bound and caches several values
per row and tree. This implementation caches each row as one byte per feature. At each level, tasks build histograms
one tree at a time, which are shuffled by tree to the tasks that select the splits. Bootstrap sampling uses key
hashes and counts are integers, so the trees don't depend on how the rows are partitioned.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.ml.bins import (
    BINS,
    UNCHECKED_INDEX_MODE,
    fit_bin_edges,
    assign_bins,
    pack_binned_blocks,
    unpack_binned_blocks,
    random_draws,
    tree_inputs,
)
from riskloom.ml.matrices import map_matrix
from riskloom.ml.vectors import PROBABILITY, SMALL_PARTITION_ROWS, NoTrainingRows
from riskloom.operators.fitted import FittedStep
from riskloom.operators.sample import class_sizes
from riskloom.runtime.scratch import cached

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_CELLS_PER_TASK = 16_000_000
_BLOCK_ROWS = 16_384
# Up to this depth, evaluating every node of a level on 64-row bitmasks is faster than per-row traversal.
_BITWISE_LEVELS = 9
# Lookup table from a 16-bit hash to a Poisson(1) draw: the number of times a row appears in a bootstrap sample.
_POISSON = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.int8)


class _Tree(NamedTuple):
    """A decision tree stored as parallel arrays indexed by node.

    A row goes to ``child``, or to ``child + 1`` if its bin for ``feature`` exceeds ``cut``. A leaf is its own child.
    ``share`` is the weighted positive rate, and ``gain`` is the impurity decrease.
    """

    level: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    child: np.ndarray
    share: np.ndarray
    gain: np.ndarray

    def leaves(self, bins: np.ndarray, row_offsets: np.ndarray) -> np.ndarray:
        """Return the leaf index for each row, given its offset into the flattened ``bins``."""
        nodes = np.zeros(len(row_offsets), np.int64)
        for _ in range(self.level[-1]):
            nodes = self.child.take(nodes) + (
                bins.take(row_offsets + self.feature.take(nodes)) > self.cut.take(nodes)
            )
        return nodes

    def routes(self) -> tuple[list[np.ndarray], np.ndarray]:
        """Return each path's split condition at every level, and its node index within the last level.

        The index is negative if the path ends at an earlier leaf. Bit ``n`` of a path is set if it branches right
        at level ``n``. A condition is a row index into ``_Block.above``.
        """
        nodes, conditions = np.zeros(1, np.int64), []
        for _ in range(self.level[-1]):
            conditions.append(
                self.feature[nodes] * BINS + np.minimum(self.cut[nodes], BINS - 1)
            )
            left = self.child[nodes]
            nodes = np.concatenate([left, left + (left != nodes)])
        return conditions, nodes - np.searchsorted(self.level, self.level[-1])

    def pruned(self) -> "_Tree":
        """Return a copy without the splits whose leaves all predict the same label, matching Spark ML's pruning."""
        tree = _Tree(*map(np.array, self))
        nodes = np.arange(len(self.level))
        for level in reversed(range(tree.level[-1])):
            parents = nodes[(tree.level == level) & (tree.child != nodes)]
            children = tree.child[parents] + np.array([[0], [1]])
            prunable = parents[
                (tree.child[children] == children).all(axis=0)
                & np.equal(*(tree.share[children] > 0.5))
            ]
            tree.child[prunable], tree.cut[prunable], tree.gain[prunable] = (
                prunable,
                BINS,
                0,
            )
        return tree


class _Block(NamedTuple):
    """A block of rows, preprocessed once for all trees. ``codes`` holds ``2 * bin + label`` by row and feature.

    ``above`` holds a bitmask of the rows that branch right for each feature and threshold, packed 64 rows per word.
    """

    hashes: np.ndarray
    codes: np.ndarray
    above: np.ndarray

    def paths(self, conditions: Sequence[np.ndarray]) -> np.ndarray:
        """Return each row's bit-encoded path, given the split ``conditions`` from ``_Tree.routes``."""
        row_masks = np.empty((2 ** len(conditions), self.above.shape[1]), np.uint64)
        row_masks[0] = 2**64 - 1
        paths = np.zeros(len(self.hashes), np.uint16)
        for level in conditions:
            left = row_masks[: len(level)]
            right = row_masks[len(level) : 2 * len(level)]
            self.above.take(level, axis=0, out=right, mode=UNCHECKED_INDEX_MODE)
            right &= left
            left ^= right
            paths += np.unpackbits(
                np.bitwise_or.reduce(right).view(np.uint8), count=len(paths)
            ) * np.uint16(len(level))
        return paths


def _prepare_blocks(
    batches: Iterator[pa.RecordBatch], n_features: int
) -> Iterator[_Block]:
    """Yield a partition's rows in blocks sized to fit the CPU cache."""
    packed = (row.values() for batch in batches for row in batch.to_pylist())
    for hashes, labels, bins in unpack_binned_blocks(packed, n_features, _BLOCK_ROWS):
        columns = np.pad(bins.T.copy(), ((0, 0), (0, -len(bins) % 64)))
        masks = np.concatenate(
            [
                np.packbits(columns > threshold).reshape(n_features, -1)
                for threshold in range(BINS)
            ],
            axis=1,
        )
        yield _Block(
            hashes,
            2 * bins + labels[:, None],
            masks.view(np.uint64).reshape(n_features * BINS, -1),
        )


_TREE_SCHEMA = (
    "tree bigint, level array<bigint>, feature array<bigint>, cut array<tinyint>, child array<bigint>, "
    "share array<double>, gain array<double>"
)


def _new_leaves(level: int, first_node: int, positive_rates: np.ndarray) -> _Tree:
    n = len(positive_rates)
    thresholds = np.full(n, BINS, np.int8)
    return _Tree(
        np.full(n, level),
        np.zeros(n, np.int64),
        thresholds,
        first_node + np.arange(n),
        positive_rates,
        np.zeros(n),
    )


def _bootstrap_counts(hashes: np.ndarray, tree_id: int) -> np.ndarray:
    """Return the number of times each row appears in a tree's bootstrap sample."""
    return _POISSON.take(random_draws(hashes, tree_id), mode=UNCHECKED_INDEX_MODE)


def _positive_rate(weights: np.ndarray) -> np.ndarray:
    totals = weights[..., 0] + weights[..., 1]
    return weights[..., 1] / np.where(totals > 0, totals, 1)


def _impurity(weights: np.ndarray) -> np.ndarray:
    """Return the Gini impurity scaled by the total weight, given the weights of both classes."""
    return 2 * weights[..., 0] * _positive_rate(weights)


@dataclass(frozen=True)
class _LevelSplitter:
    """Splits the nodes at one ``depth`` of the ``trees``, which are keyed by tree ID."""

    trees: dict[int, _Tree]
    depth: int
    width: int
    class_weights: np.ndarray
    seed: int

    def _candidates(self, tree_id: int) -> np.ndarray:
        """Sample ``ceil(sqrt(width))`` candidate features for each node to split."""
        n_nodes = np.count_nonzero(self.trees[tree_id].level == self.depth)
        draws = np.random.default_rng(
            [self.seed % 2**64, tree_id, self.depth]
        ).random((n_nodes, self.width))
        return draws.argsort(axis=1)[:, : math.ceil(math.sqrt(self.width))]

    def _sampled(self, blocks: Sequence[_Block], tree_id: int) -> Iterator[tuple]:
        """Find the sampled rows in each block that reach the tree's last level.

        Yields the block, the row indices, their node indices within that level and their bootstrap counts.
        """
        tree = self.trees[tree_id]
        conditions, path_to_node = (
            tree.routes() if self.depth <= _BITWISE_LEVELS else (None, None)
        )
        for block in blocks:
            sample_counts = _bootstrap_counts(block.hashes, tree_id)
            if conditions is None:
                row_offsets = np.arange(len(sample_counts)) * self.width
                nodes = tree.leaves(block.codes >> 1, row_offsets) - np.searchsorted(
                    tree.level, self.depth
                )
            else:
                nodes = path_to_node.take(
                    block.paths(conditions), mode=UNCHECKED_INDEX_MODE
                )
            rows = np.flatnonzero((sample_counts > 0) & (nodes >= 0))
            yield block, rows, nodes.take(
                rows, mode=UNCHECKED_INDEX_MODE
            ), sample_counts.take(rows, mode=UNCHECKED_INDEX_MODE).astype(np.int32)

    def _count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield per-tree histograms of a partition's sampled rows by candidate feature, node, bin and label.

        Counts are serialized with the smallest dtype that fits.
        """
        blocks = list(_prepare_blocks(batches, self.width))
        for tree_id in self.trees:
            candidates = self._candidates(tree_id).T.copy()
            counts = np.zeros(
                (len(candidates), candidates.shape[1] * BINS * 2), np.int32
            )
            for block, rows, nodes, sample_counts in self._sampled(blocks, tree_id):
                row_offsets = rows * self.width
                node_offsets = nodes * (BINS * 2)
                weights = sample_counts.astype(np.float64)
                for histogram, features in zip(counts, candidates):
                    indices = features.take(nodes, mode=UNCHECKED_INDEX_MODE)
                    indices += row_offsets
                    indices[:] = block.codes.take(indices, mode=UNCHECKED_INDEX_MODE)
                    indices += node_offsets
                    if len(histogram) < len(indices):
                        histogram += np.bincount(
                            indices, weights, len(histogram)
                        ).astype(np.int32)
                    else:
                        np.add.at(histogram, indices, sample_counts)
            downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
            yield pa.record_batch(
                {
                    "tree": pa.array([tree_id], pa.int32()),
                    "counts": [downcast_counts.tobytes()],
                }
            )

    def _grown(self, tree_id: int, counts: np.ndarray) -> _Tree:
        """Return the tree with the best split applied to each node at this depth; nodes with no gain remain leaves."""
        tree = _Tree(*map(np.array, self.trees[tree_id]))
        candidates = self._candidates(tree_id)
        nodes = np.flatnonzero(tree.level == self.depth)
        left = (
            counts.reshape(-1, len(nodes), BINS, 2).swapaxes(0, 1).cumsum(axis=2)
            * self.class_weights
        )
        total = left[:, :1, -1:]
        right = total - left
        gains = _impurity(total) - _impurity(left) - _impurity(right)
        to_split = np.flatnonzero(
            gains.max(axis=(1, 2)) > 1e-12 * total.sum(axis=(1, 2, 3))
        )
        candidate, threshold = np.divmod(
            gains.reshape(len(nodes), -1).argmax(axis=1)[to_split], BINS
        )

        parents = nodes[to_split]
        tree.share[nodes] = _positive_rate(total).ravel()
        tree.feature[parents], tree.cut[parents] = (
            candidates[to_split, candidate],
            threshold,
        )
        tree.child[parents], tree.gain[parents] = (
            len(tree.level) + 2 * np.arange(len(to_split)),
            gains[to_split, candidate, threshold],
        )
        positive_rates = _positive_rate(
            np.stack(
                [
                    left[to_split, candidate, threshold],
                    right[to_split, candidate, threshold],
                ],
                axis=1,
            )
        ).ravel()
        return _Tree(
            *map(
                np.concatenate,
                zip(tree, _new_leaves(self.depth + 1, len(tree.level), positive_rates)),
            )
        )

    def _split(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for tree_id, counts in zip(batch["tree"].to_pylist(), batch["counts"]):
                if tree_id not in totals:
                    totals[tree_id] = np.zeros(
                        self._candidates(tree_id).size * BINS * 2, np.int64
                    )
                buffer = counts.as_buffer()
                totals[tree_id] += np.frombuffer(
                    buffer, f"u{len(buffer) // len(totals[tree_id])}"
                )
        for tree_id, counts in totals.items():
            arrays = {
                name: [values]
                for name, values in self._grown(tree_id, counts)._asdict().items()
            }
            yield pa.record_batch({"tree": [tree_id], **arrays})

    def run(self, blocks: DataFrame, n_partitions: int) -> dict[int, _Tree]:
        """Split this level and return the updated trees, keyed by tree ID."""
        counts = blocks.mapInArrow(self._count, "tree int, counts binary")
        repartitioned = counts.repartitionById(
            min(n_partitions, len(self.trees)), F.col("tree")
        )
        tree_rows = zip(
            *repartitioned.mapInArrow(self._split, _TREE_SCHEMA).toArrow().columns
        )
        return {
            tree_id.as_py(): _Tree(*(array.values.to_numpy() for array in arrays))
            for tree_id, *arrays in tree_rows
        }


@dataclass
class BinnedForest(FittedStep):
    """A fitted forest that adds ``probability``, the leaf positive rate averaged over all trees."""

    features: Sequence[str]
    edges: Sequence[np.ndarray]
    trees: Sequence[_Tree]

    def importances(self) -> list[float]:
        """Return each feature's normalized impurity decrease, giving equal weight to every tree that has a split."""
        gains = [
            np.bincount(tree.feature, tree.gain, len(self.features))
            for tree in self.trees
        ]
        total = sum(gain / (gain.sum() or 1.0) for gain in gains)
        return (total / (total.sum() or 1.0)).tolist()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        edges, trees = self.edges, self.trees

        def predict(rows: np.ndarray) -> np.ndarray:
            bins = assign_bins(rows, edges)
            row_offsets = np.arange(len(rows)) * len(edges)
            return sum(
                tree.share.take(tree.leaves(bins, row_offsets)) for tree in trees
            )[:, None] / len(trees)

        return dataset.withColumn(
            PROBABILITY, map_matrix(tree_inputs(self.features), len(edges), predict)[0]
        )


def fit_binned_forest(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    n_trees: int,
    max_depth: int,
    balanced: bool,
    seed: int,
    rows_per_partition: int | None = None,
) -> BinnedForest:
    """Fit the forest described in ``fit_forest``, in one pass per level. Rows sharing a key are sampled together."""
    class_counts = class_sizes(train, label)
    n_features = len(features)
    n_rows = sum(class_counts.values())
    if n_rows == 0:
        raise NoTrainingRows("There are no rows to train on")
    weights = {
        float(value): n_rows / (len(class_counts) * count)
        for value, count in class_counts.items()
        if balanced
    }
    class_weights = np.array([weights.get(value, 1.0) for value in (0, 1)])

    cores = train.sparkSession.sparkContext.defaultParallelism
    min_partitions = math.ceil(n_rows * n_features / _CELLS_PER_TASK)
    n_partitions = max(
        min_partitions,
        min(
            math.ceil(n_rows / SMALL_PARTITION_ROWS),
            cores * math.ceil(min_partitions / cores),
        ),
    )
    if rows_per_partition is not None:
        n_partitions = math.ceil(n_rows / rows_per_partition)
    edges = fit_bin_edges(train, features, key, seed)
    packed = pack_binned_blocks(train, features, label, key, seed, edges, n_partitions)

    forest = {tree_id: _new_leaves(0, 0, np.zeros(1)) for tree_id in range(n_trees)}
    with cached(packed) as blocks:
        for level in range(max(max_depth, 1)):
            active_trees = {
                tree_id: tree
                for tree_id, tree in forest.items()
                if tree.level[-1] == level
            }
            if active_trees:
                forest |= _LevelSplitter(
                    active_trees, level, n_features, class_weights, seed
                ).run(blocks, n_partitions)
    fitted_trees = [
        tree.pruned() if max_depth else _new_leaves(0, 0, tree.share[:1])
        for tree in forest.values()
    ]
    return BinnedForest(features, edges, fitted_trees)
