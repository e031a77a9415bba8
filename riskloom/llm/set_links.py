"""Link similar sets within groups of any size without materializing all pairs.

A tile of a few hundred sets is compared with one matrix product and emits one edge per member rather than per pair.
A small group fits in one tile. A large group takes three steps, which together find all connections:

1. Hash-partition its members into tiles and replicate a few pivots to every tile. This connects a group of
   near-duplicates.
2. If the group still has multiple components, prune members with too many unique elements to reach the similarity
   threshold. This filters out texts that only share boilerplate.
3. Compare the remaining members outside the largest component with all remaining members, tile by tile. Only this
   step can take quadratic time, when many sets are all just below the threshold.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby, repeat
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_row_stream, mix64
from riskloom.llm.skew import aggregate_for_skew_join
from riskloom.runtime.scratch import materialize

_ELEMENTS_PER_PRODUCT = 2048


@dataclass(frozen=True)
class Tiling:
    """Tiling settings: the average rows and payload bytes per block, and the number of pivots per large group."""

    rows: int = 512
    payload_bytes: int = 4 << 20
    pivots: int = 8

    def load(self) -> Column:
        """Return an aggregate expression for the fractional number of blocks that the members require."""
        return F.greatest(
            F.count("*") / self.rows, F.sum(F.length("payload")) / self.payload_bytes
        )


def link_similar(
    members: DataFrame,
    to_set: Callable[[bytes], np.ndarray],
    threshold: Fraction,
    tiling: Tiling,
) -> DataFrame:
    """Return ``(id, label)`` edges that give the exact connected components at Jaccard similarity >= ``threshold``.

    ``members`` must be a materialized table of ``group``, ``id`` and ``payload``. Members are only compared within
    their group. ``to_set`` converts a payload to distinct 64-bit integers.
    """
    bucket = F.pmod(F.hash("id"), F.lit(tiling.pivots))
    pivots = F.array_compact(
        F.array(
            *(F.min(F.when(bucket == i, F.col("id"))) for i in range(tiling.pivots))
        )
    )
    groups = members.groupBy("group").agg(
        F.ceil(tiling.load()).alias("blocks"), pivots.alias("pivots")
    )
    large_groups = materialize(groups.filter("blocks > 1"))
    labels = materialize(
        _label_tiles(_assign_initial_tiles(members, large_groups), to_set, threshold)
    )

    large_group_labels = labels.filter(F.col("blocks").isNotNull())
    connectivity = large_group_labels.groupBy("group").agg(
        (F.min("label") != F.max("label")).alias("in_parts")
    )
    disconnected_groups = materialize(connectivity.filter("in_parts").select("group"))
    if disconnected_groups.isEmpty():
        return labels.select("id", "label")

    unresolved = large_group_labels.join(disconnected_groups, "group", "left_semi")
    candidates = materialize(
        unresolved.join(
            _find_isolated_members(unresolved, to_set, threshold),
            ["group", "id"],
            "left_anti",
        )
    )
    cross_component_labels = _label_tiles(
        _build_cross_component_tiles(candidates, tiling), to_set, threshold
    )
    return labels.union(cross_component_labels).select("id", "label")


def similar_components(sets: list[np.ndarray], threshold: Fraction) -> np.ndarray:
    """Label each set with the lowest index in its connected component of the Jaccard similarity graph."""
    sizes = np.array([len(elements) for elements in sets])
    overlaps = _intersection_sizes(sets, sizes)
    adjacency = (
        overlaps * threshold.denominator
        >= (sizes + sizes[:, None] - overlaps) * threshold.numerator
    )
    labels = np.arange(len(sets))
    while True:
        min_labels = (
            np.where(adjacency, labels, labels[:, None]).min(axis=1).clip(max=labels)
        )
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _intersection_sizes(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes between different sets, using only elements found in multiple sets."""
    _, elements, frequencies = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = frequencies > 1
    keep_mask = is_shared[elements]
    rows = np.repeat(np.arange(len(sets)), sizes)[keep_mask]
    columns = (np.cumsum(is_shared) - 1)[elements[keep_mask]]
    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    n_shared = int(is_shared.sum())
    for start in range(0, n_shared, _ELEMENTS_PER_PRODUCT):
        incidence = np.zeros(
            (len(sets), min(_ELEMENTS_PER_PRODUCT, n_shared - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _ELEMENTS_PER_PRODUCT)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps


def _block_id(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("id"), n_blocks)


def _assign_initial_tiles(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Hash each member to a tile and replicate pivots to the group's other tiles. Replicas have null ``blocks``."""
    flagged = members.join(large_groups, "group", "left").withColumn(
        "pivot", F.array_contains("pivots", F.col("id"))
    )
    primary_tile = _block_id(F.coalesce("blocks", F.lit(1)))
    tiles = F.when(F.col("pivot"), F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(primary_tile)
    )
    assigned = flagged.withColumn("tile", F.explode(tiles))
    return assigned.withColumn(
        "blocks", F.when(F.col("tile") == primary_tile, F.col("blocks"))
    )


def _label_tiles(tiles: DataFrame, to_set: Callable, threshold: Fraction) -> DataFrame:
    """Label each member with the first id in its connected component within the tile. Pivots sort first.

    Rows with non-null ``blocks`` keep their payload because they may need to be compared again.
    """

    def label_components(rows: Iterator[tuple]) -> Iterator[tuple]:
        for tile_key, members in groupby(rows, itemgetter(0, 1)):
            _, _, block_counts, ids, payloads = zip(*members)
            roots = similar_components(list(map(to_set, payloads)), threshold)
            for n_blocks, member_id, payload, root in zip(
                block_counts, ids, payloads, roots
            ):
                yield *tile_key, n_blocks, member_id, (
                    payload if n_blocks else None
                ), ids[root]

    ordered = tiles.repartition("group", "tile").sortWithinPartitions(
        "group", "tile", F.desc("pivot"), "id"
    )
    schema = "group long, tile long, blocks long, id long, payload binary, label long"
    return map_row_stream(
        ordered.select("group", "tile", "blocks", "id", "payload"),
        label_components,
        schema,
        256,
    )


def _find_isolated_members(
    members: DataFrame, to_set: Callable, threshold: Fraction
) -> DataFrame:
    """Return the members whose fraction of elements shared with the rest of their group is below ``threshold``.

    Elements are pre-aggregated per tile so that common ones do not become hot keys: each tile emits an element once,
    with its owner's id if only one member contains it.
    """

    def aggregate_elements(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (group, _, n_slices), tile in groupby(rows, itemgetter(0, 1, 2)):
            ids, sets = zip(
                *((member_id, to_set(payload)) for *_, member_id, payload in tile)
            )
            sizes = np.array([len(elements) for elements in sets])
            elements, first_indices, frequencies = np.unique(
                np.concatenate(sets), return_index=True, return_counts=True
            )
            owners = np.repeat(np.arange(len(ids)), sizes)[first_indices]
            # Count the elements of an id with multiple sets as shared, so that the id is never pruned.
            frequencies += np.array([ids.count(member_id) > 1 for member_id in ids])[
                owners
            ]
            records = np.column_stack(
                [
                    elements.view(np.int64),
                    frequencies,
                    np.array(ids)[owners],
                    sizes[owners],
                ]
            )
            element_slices = mix64(elements) % np.uint64(n_slices)
            order = np.argsort(element_slices, kind="stable")
            slice_ids, starts = np.unique(element_slices[order], return_index=True)
            for slice_id, chunk in zip(
                slice_ids.tolist(), np.split(records[order], starts[1:])
            ):
                yield group, slice_id, chunk.tobytes()

    def count_exclusive_elements(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (group, _), chunks in groupby(rows, itemgetter(0, 1)):
            records = np.frombuffer(
                b"".join(map(itemgetter(2), chunks)), np.int64
            ).reshape(-1, 4)
            _, first_indices, tile_counts = np.unique(
                records[:, 0], return_index=True, return_counts=True
            )
            exclusive = records[
                first_indices[(tile_counts == 1) & (records[first_indices, 1] == 1)]
            ]
            owners, first_indices, counts = np.unique(
                exclusive[:, 2], return_index=True, return_counts=True
            )
            yield from zip(
                repeat(group),
                owners.tolist(),
                exclusive[first_indices, 3].tolist(),
                counts.tolist(),
            )

    tiles = members.select("group", "tile", "blocks", "id", "payload")
    tiles = tiles.repartition("group", "tile").sortWithinPartitions("group", "tile")
    element_stats = map_row_stream(
        tiles,
        aggregate_elements,
        "group long, slice long, records binary",
        rows_per_batch=4,
    )
    slices = element_stats.repartition("group", "slice").sortWithinPartitions(
        "group", "slice"
    )
    counts = map_row_stream(
        slices, count_exclusive_elements, "group long, id long, size long, private long"
    )
    shared_counts = counts.groupBy("group", "id", "size").agg(
        (F.col("size") - F.sum("private")).alias("shared")
    )
    return shared_counts.filter(
        F.col("shared") * threshold.denominator < F.col("size") * threshold.numerator
    )


def _build_cross_component_tiles(candidates: DataFrame, tiling: Tiling) -> DataFrame:
    """Pair each block of members outside a group's largest component with every block in the group."""
    components = candidates.groupBy("group", "label").agg(tiling.load().alias("load"))
    largest = F.max(F.struct("load", "label")).alias("top")
    total_load = F.sum("load").alias("total")
    layout = aggregate_for_skew_join(
        components, ["group"], largest, total_load
    ).selectExpr(
        "group",
        "top.label AS largest",
        "ceil(total - top.load) AS outer_blocks",
        "ceil(top.load) AS inner_blocks",
    )
    n_outer = F.col("outer_blocks")
    n_inner = F.col("inner_blocks")
    is_outer = F.col("label") != F.col("largest")
    block = F.when(is_outer, _block_id(n_outer)).otherwise(n_outer + _block_id(n_inner))
    other_block = F.explode(
        F.sequence(F.lit(0), F.when(is_outer, n_outer + n_inner).otherwise(n_outer) - 1)
    )
    paired = (
        candidates.join(layout.filter(n_outer > 0), "group")
        .withColumn("own", block)
        .withColumn("partner", other_block)
    )
    tile = F.least("own", "partner") * (n_outer + n_inner) + F.greatest(
        "own", "partner"
    )
    return paired.withColumns(
        {"tile": tile, "pivot": F.lit(False), "blocks": F.lit(None).cast("long")}
    )
