"""An array-backed balanced kd-tree for low-dimensional points."""

import math
from collections.abc import Iterator

import numpy as np


class KdTree:
    """Splits at the median of the highest-variance dimension until each leaf holds about ``leaf_rows`` points."""

    def __init__(self, points: np.ndarray, leaf_rows: float) -> None:
        self.depth = math.ceil(math.log2(max(1, len(points) / leaf_rows)))
        num_internal = 2**self.depth - 1
        self.axes = np.zeros(num_internal, np.int64)
        self.cuts = np.zeros(num_internal)
        lows = np.full((2 * num_internal + 1, points.shape[1]), -np.inf)
        highs, points_by_node = -lows, {0: points}
        for node in range(num_internal):
            subset = points_by_node.pop(node)
            left = 2 * node + 1
            right = 2 * node + 2
            if len(subset):
                self.axes[node] = subset.var(axis=0).argmax()
                self.cuts[node] = np.median(subset[:, self.axes[node]])
            axis, split = self.axes[node], self.cuts[node]
            points_by_node[left], points_by_node[right] = (
                subset[subset[:, axis] <= split],
                subset[subset[:, axis] > split],
            )
            lows[[left, right]], highs[[left, right]] = lows[node], highs[node]
            highs[left, axis], lows[right, axis] = min(split, highs[node, axis]), max(
                split, lows[node, axis]
            )
        self.lows = lows[num_internal:]
        self.highs = highs[num_internal:]

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose bounding box contains each point."""
        nodes = np.zeros(len(points), np.int64)
        rows = np.arange(len(points))
        for _ in range(self.depth):
            nodes = 2 * nodes + 1 + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.cuts)

    def leaf_distances(self, point: np.ndarray) -> np.ndarray:
        """Return the squared distance from a point to each leaf's bounding box."""
        deltas = np.maximum(self.lows - point, point - self.highs).clip(0)
        return np.einsum("ij,ij->i", deltas, deltas)


class PointIndex:
    """A nearest-neighbour index that groups points by kd-tree leaf."""

    def __init__(self, points: np.ndarray, leaf_rows: int = 256) -> None:
        self.points = points
        self.tree = KdTree(points, leaf_rows)
        leaves = self.tree.leaves_of(points)
        self.members = [
            np.flatnonzero(leaves == leaf) for leaf in range(len(self.tree.lows))
        ]

    def nearest_first(
        self, point: np.ndarray, initial_batch_size: int = 32
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all row indices and their squared distances, nearest first, in batches of increasing size.

        Leaves are visited lazily, nearest first. A row is yielded once no unvisited leaf can contain a closer point.
        """
        lower_bounds = self.tree.leaf_distances(point)
        unvisited = np.argsort(lower_bounds, kind="stable")
        rows, distances, num_leaves, batch_size = (
            np.empty(0, np.int64),
            np.empty(0),
            1,
            initial_batch_size,
        )
        while len(unvisited):
            new_rows = np.concatenate(
                [self.members[leaf] for leaf in unvisited[:num_leaves]]
            )
            unvisited, num_leaves = unvisited[num_leaves:], 2 * num_leaves
            deltas = self.points[new_rows] - point
            rows = np.append(rows, new_rows)
            distances = np.append(distances, np.einsum("ij,ij->i", deltas, deltas))
            within_bound = distances <= (
                lower_bounds[unvisited[0]] if len(unvisited) else np.inf
            )
            ready = np.flatnonzero(within_bound)[np.argsort(distances[within_bound])]
            while len(ready):
                yield rows[ready[:batch_size]], distances[ready[:batch_size]]
                ready, batch_size = ready[batch_size:], batch_size + min(
                    batch_size, len(ready)
                )
            rows = rows[~within_bound]
            distances = distances[~within_bound]
