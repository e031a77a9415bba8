"""Approximate cosine nearest neighbour search using low-dimensional stable projections (Sun et al., 2014).

Unit vectors are projected onto a few random Gaussian directions. The squared distance between two projections is
the true squared distance times a chi-square variable. The search retrieves candidates from a kd-tree in order of
projected distance and rescores them on the original vectors. It terminates early once any vector closer than the
current k-th best would already have been retrieved with probability ``confidence``.

The top levels of the tree partition the rows into cells, each indexed by its own tree within a task. A query probes
its own cell first, and then only the cells that the early termination test cannot prune.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.batches import lengths_to_offsets
from riskloom.llm.kd_tree import KdTree, PointIndex
from riskloom.llm.skew import aggregate_for_skew_join
from riskloom.runtime.scratch import materialize

_ROUNDING_TOLERANCE = 1e-9
_MIN_SAMPLES_PER_CELL = 4


@dataclass(frozen=True)
class SearchSettings:
    """Settings for approximate nearest neighbour search.

    ``confidence`` is the minimum probability of finding each true neighbour; the other settings only tune
    performance. Cells are fitted on at most ``sample_rows`` rows, but every row is indexed. Each task processes
    about ``rows_per_shard`` rows (larger cells are sharded by id) and about ``queries_per_block`` queries.
    """

    confidence: float = 0.98
    projections: int = 16
    rows_per_shard: int = 16_384
    queries_per_block: int = 512
    sample_rows: int = 32_768
    seed: int = 42


DEFAULT_SETTINGS = SearchSettings()


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    settings: SearchSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return up to ``k`` approximate nearest neighbours per query as ``query_id``, ``rank``, id and ``score``.

    The score is the double-precision cosine similarity of the original vectors, with ties broken by the smaller
    id. Rows with the query's own id are excluded. Ids must be integers. Duplicate ids count once: a query uses
    its smallest vector, and a candidate uses its closest.

    Rows are skipped if the id is null or the vector is null, empty, all zeros, or has a null or non-finite value.
    Shorter vectors are zero-padded. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    rows = _filter_valid_vectors(vectors, id_col, vector_col)
    query_rows = (
        _filter_valid_vectors(queries, id_col, vector_col)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )
    sizes = rows.select(F.size("vector"), F.lit(True)).union(
        query_rows.select(F.size("vector"), F.lit(False))
    )
    n_dims, n_rows = (
        sizes.toDF("size", "indexed").agg(F.max("size"), F.count_if("indexed")).first()
    )
    space = _RandomProjection(n_dims or 1, settings)
    cells = _fit_cells(rows, n_rows, space, settings)

    @F.arrow_udf("long")
    def assign_cell(vector: pa.Array) -> pa.Array:
        return pa.array(cells.leaves_of(space.project(space.matrix(vector))))

    index = materialize(rows.withColumn("cell", assign_cell("vector")))
    shards = materialize(
        index.groupBy("cell").agg(
            F.ceil(F.count("*") / settings.rows_per_shard).alias("shards")
        )
    )
    home_shard = F.pmod(F.xxhash64("id"), "shards")
    index = index.join(shards, "cell").select(
        "id", "vector", "cell", home_shard.alias("shard")
    )
    query_rows = query_rows.withColumn("home", assign_cell("vector"))
    search = partial(
        _search_shards,
        index=index,
        space=space,
        k=k,
        queries_per_block=settings.queries_per_block,
    )

    @F.arrow_udf("array<long>")
    def find_probe_cells(vector: pa.Array, min_score: pa.Array) -> pa.Array:
        balls = zip(
            space.project(space.matrix(vector)), map(space.reach, min_score.to_pylist())
        )
        cell_ids = [
            np.flatnonzero(cells.leaf_distances(centre) <= radius_sq)
            for centre, radius_sq in balls
        ]
        return pa.array(cell_ids, pa.list_(pa.int64()))

    home_probes = query_rows.join(shards, F.col("home") == F.col("cell"))
    home_results = materialize(
        search(
            home_probes.withColumns(
                {"shard": home_shard, "floor": F.lit(None).cast("double")}
            )
        )
    )
    min_scores = (
        _rank_neighbours(home_results)
        .filter(F.col("rank") == k)
        .selectExpr("query_id AS id", "score AS floor")
    )
    probes = query_rows.join(min_scores, "id", "left").withColumn(
        "cell", F.explode(find_probe_cells("vector", "floor"))
    )
    probes = probes.join(shards, "cell").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    other_results = search(
        probes.filter((F.col("cell") != F.col("home")) | (F.col("shard") != home_shard))
    )
    top_k = _rank_neighbours(home_results.union(other_results)).filter(
        F.col("rank") <= k
    )
    return top_k.select("query_id", "rank", F.col("id").alias(id_col), "score")


def chi_square_quantile(probability: float, degrees_of_freedom: int) -> float:
    """Compute the chi-square quantile (inverse CDF) by bisection."""

    def cdf(value: float) -> float:
        shapes = (degrees_of_freedom / 2 + term for term in range(int(value) + 100))
        return sum(
            math.exp(shape * math.log(value / 2) - value / 2 - math.lgamma(shape + 1))
            for shape in shapes
        )

    low, high = 0.0, 4.0 * degrees_of_freedom + 100
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


class _RandomProjection:
    """Gaussian random projection and its early termination bound."""

    def __init__(self, n_dims: int, settings: SearchSettings) -> None:
        self.directions = np.random.default_rng(settings.seed).standard_normal(
            (n_dims, settings.projections)
        )
        self.quantile = chi_square_quantile(settings.confidence, settings.projections)

    def matrix(self, vectors: pa.Array) -> np.ndarray:
        """Zero-pad vectors and scale each by a power of two, which preserves cosines and avoids overflow."""
        matrix = np.zeros((len(vectors), len(self.directions)))
        matrix[
            np.arange(matrix.shape[1]) < vectors.value_lengths().to_numpy()[:, None]
        ] = vectors.flatten()
        return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])

    def project(self, matrix: np.ndarray) -> np.ndarray:
        return matrix @ self.directions / np.linalg.norm(matrix, axis=1, keepdims=True)

    def reach(self, min_score: float | None) -> float:
        """Return the squared search radius in projected space for cosine similarities above ``min_score``."""
        return (
            np.inf
            if min_score is None
            else self.quantile * (2 - 2 * min_score) + _ROUNDING_TOLERANCE
        )


def _filter_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = df.select(
        df[id_col].cast("long").alias("id"),
        df[vector_col].cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return rows.filter(
        F.col("id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _fit_cells(
    rows: DataFrame, n_rows: int, space: _RandomProjection, settings: SearchSettings
) -> KdTree:
    """Fit the top-level kd-tree on the projections of a deterministic sample."""

    @F.arrow_udf("array<double>")
    def project(vector: pa.Array) -> pa.Array:
        points = space.project(space.matrix(vector))
        return pa.ListArray.from_arrays(
            lengths_to_offsets([points.shape[1]] * len(points)).astype(np.int32),
            points.ravel(),
        )

    sampled_rows = rows.filter(
        F.pmod(F.xxhash64("id", "vector"), F.lit(max(n_rows, 1))) < settings.sample_rows
    )
    sample = (
        sampled_rows.select("id", project("vector").alias("point"))
        .orderBy("id")
        .limit(settings.sample_rows)
    )
    points = (
        sample.toArrow()["point"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, settings.projections)
    )
    return KdTree(
        points,
        max(
            _MIN_SAMPLES_PER_CELL,
            len(points) * settings.rows_per_shard / max(n_rows, 1),
        ),
    )


def _search_shards(
    visits: DataFrame,
    index: DataFrame,
    space: _RandomProjection,
    k: int,
    queries_per_block: int,
) -> DataFrame:
    """Cogroup each shard with every block of queries routed to it, and search each group."""
    shard_keys = ["cell", "shard"]
    visits = materialize(visits.select(*shard_keys, "id", "vector", "floor"))
    blocks = aggregate_for_skew_join(
        visits, shard_keys, F.ceil(F.count("*") / queries_per_block).alias("blocks")
    )
    salted_queries = (
        visits.join(blocks, shard_keys)
        .withColumn("block", F.pmod(F.hash("id"), "blocks"))
        .drop("blocks")
    )
    block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    replicas = (
        index.join(blocks, shard_keys)
        .select(*shard_keys, block_ids, "id", "vector")
        .toDF(*shard_keys, "block", "id", "vector")
    )

    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        return _search_shard(queries, rows, space, k)

    cogrouped = salted_queries.groupBy(*shard_keys, "block").cogroup(
        replicas.groupBy(*shard_keys, "block")
    )
    return cogrouped.applyInArrow(search, "query_id long, id long, score double")


def _search_shard(
    queries: pa.Table, rows: pa.Table, space: _RandomProjection, k: int
) -> pa.Table:
    results = []
    if len(queries) and len(rows):
        shard = _Shard(rows.sort_by("id"), space)
        vectors = space.matrix(queries["vector"].combine_chunks())
        for query_id, vector, min_score in zip(
            queries["id"].to_pylist(), vectors, queries["floor"].to_pylist()
        ):
            results += [
                (query_id, *neighbour)
                for neighbour in zip(*shard.search(query_id, vector, min_score, k))
            ]
    result_type = pa.struct(
        [("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]
    )
    return pa.Table.from_struct_array(pa.array(results, result_type))


class _Shard:
    def __init__(self, rows: pa.Table, space: _RandomProjection) -> None:
        self.space = space
        self.ids = rows["id"].to_numpy()
        self.matrix = space.matrix(rows["vector"].combine_chunks())
        self.norms = np.linalg.norm(self.matrix, axis=1)
        self.index = PointIndex(space.project(self.matrix))

    def search(
        self, query_id: int, vector: np.ndarray, min_score: float | None, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k ids and cosine scores. ``min_score`` is the k-th best score from another shard, if any."""
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        norm = np.linalg.norm(vector)
        for rows, distances in self.index.nearest_first(
            self.space.project(vector[None])[0]
        ):
            if distances[0] > self.space.reach(min_score):
                break
            rows = rows[
                (distances <= self.space.reach(min_score))
                & (self.ids[rows] != query_id)
            ]
            cosines = np.einsum("ij,j->i", self.matrix[rows], vector) / (
                self.norms[rows] * norm
            )
            meets_threshold = cosines >= (-np.inf if min_score is None else min_score)
            ids = np.append(ids, self.ids[rows[meets_threshold]])
            scores = np.append(scores, cosines[meets_threshold])
            order = np.lexsort((ids, -scores))
            top_k = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
            ids, scores = ids[top_k], scores[top_k]
            min_score = scores[-1] if len(ids) == k else min_score
        return ids, scores


def _rank_neighbours(candidates: DataFrame) -> DataFrame:
    deduplicated = (
        candidates.repartition("query_id")
        .groupBy("query_id", "id")
        .agg(F.max("score").alias("score"))
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return deduplicated.withColumn("rank", F.row_number().over(rank_window))
