import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.llm.kd_tree import PointIndex
from riskloom.llm.neighbours import (
    SearchSettings,
    chi_square_quantile,
    nearest_neighbours,
)
from riskloom.llm.queries import similar_embeddings
from tests.llm.brute_force import cosine_similarity, find_nearest_neighbours
from tests.support import rows

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def validate_and_compute_recall(
    actual: list[tuple], vectors: dict, query_ids: list[int]
) -> float:
    """Validate ranks and scores, then return recall@5 against a brute-force search."""
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in query_ids for rank in range(1, 6)
    ]
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))
    assert all(
        abs(score - cosine_similarity(vectors[query_id], vectors[vec_id])) < 1e-12
        for query_id, _, vec_id, score in actual
    )
    expected = {
        (query_id, vec_id)
        for query_id in query_ids
        for vec_id in find_nearest_neighbours(vectors, query_id, 5)
    }
    return len(expected & {(row[0], row[2]) for row in actual}) / len(expected)


@pytest.mark.parametrize(
    ("probability", "degrees", "value"),
    [(0.95, 1, 3.841), (0.99, 6, 16.812), (0.5, 16, 15.338)],
)
def test_chi_square_quantiles_match_published_values(probability, degrees, value):
    assert chi_square_quantile(probability, degrees) == pytest.approx(value, abs=1e-3)


def test_kd_tree_returns_all_points_sorted_by_distance():
    points = np.random.default_rng(0).normal(size=(700, 3)).round(1)
    points[:300] = 1
    indices, distances = map(
        np.concatenate, zip(*PointIndex(points, leaf_rows=8).nearest_first(np.zeros(3)))
    )
    assert sorted(indices) == list(range(700))
    np.testing.assert_allclose(distances, np.sort((points**2).sum(axis=1)))


def test_recall_on_sample_embeddings(spark, sample_dir):
    embeddings_pdf = pd.read_parquet(f"{sample_dir}/embeddings.parquet")
    vectors = {
        vec_id: vector.astype(float)
        for vec_id, vector in zip(embeddings_pdf.vec_id, embeddings_pdf.embedding)
    }
    assert (
        validate_and_compute_recall(
            rows(similar_embeddings(spark, sample_dir)),
            vectors,
            list(range(0, 500, 50)),
        )
        >= 0.9
    )


def test_recall_across_cells_shards_and_blocks_with_skewed_data(table, like_a_cluster):
    matrix = np.random.default_rng(1).normal(size=(900, 24))
    matrix[::3] = matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(VECTOR_SCHEMA, *vectors.items())
    settings = SearchSettings(rows_per_shard=100, queries_per_block=16, sample_rows=200)
    actual = rows(
        nearest_neighbours(
            vectors_df, vectors_df.where("vec_id % 20 = 0"), settings=settings
        )
    )
    assert validate_and_compute_recall(actual, vectors, list(range(0, 900, 20))) >= 0.95
    assert [vec_id for query_id, _, vec_id, _ in actual if query_id == 600] == [
        0,
        3,
        6,
        9,
        12,
    ]


def test_handles_edge_case_rows(table):
    invalid_rows = enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]], start=10
    )
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [1e300, 1e300]),
        (3, [-1.0]),
        (3, [-1.0]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = table(VECTOR_SCHEMA, *valid_rows, *invalid_rows).withColumns(
        dict.fromkeys(["id", "score", "cell"], F.lit("x"))
    )
    cos_45 = pytest.approx(math.sqrt(0.5))
    actual = rows(nearest_neighbours(vectors_df, vectors_df))
    assert (
        actual[:3] == [(1, 1, 2, cos_45), (1, 2, 3, -1.0), (2, 1, 1, cos_45)]
        and len(actual) == 6
    )
    assert nearest_neighbours(table(VECTOR_SCHEMA), vectors_df).count() == 0
