import math

import numpy as np
import pandas as pd
import pytest
from riskloom.ml.vectors import assemble_features
from riskloom.queries import features
from tests.support import right_singular_vectors


def test_assemble_features_handles_special_characters_in_column_names(table):
    vector = (
        assemble_features(table("`a.b` int, `c``d` double", (1, 2.5)), ["c`d", "a.b"])
        .first()
        .features
    )
    assert vector.toArray().tolist() == [2.5, 1.0]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_embedding_projection_matches_local_svd(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    vectors = (
        pd.read_parquet(f"{data_dir}/embeddings.parquet")
        .set_index("vec_id")
        .embedding.dropna()
        .sort_index()
    )
    valid_vectors = vectors[
        [len(vector) == 64 and np.isfinite(vector).all() for vector in vectors]
    ]
    matrix = np.stack(valid_vectors).astype(float)
    long_pdf = features.svd_projection(spark, data_dir).toPandas()
    projected_pdf = long_pdf.pivot(index="vec_id", columns="component", values="value")
    assert list(projected_pdf.index) == list(valid_vectors.index) and list(
        projected_pdf
    ) == list(range(1, 51))
    np.testing.assert_allclose(
        projected_pdf, matrix @ right_singular_vectors(matrix)[1][:, :50], atol=1e-8
    )


def test_svd_projection_is_empty_without_embeddings(spark, empty_dir):
    assert features.svd_projection(spark, empty_dir).count() == 0


def test_explained_variance_matches_local_svd(spark, sample_dir, local_features):
    ratios, _ = right_singular_vectors(local_features.train.to_numpy())
    report_pdf = (
        features.pca_explained_variance(spark, sample_dir)
        .toPandas()
        .sort_values("component")
    )
    assert list(report_pdf.component) == list(range(1, 69))
    np.testing.assert_allclose(report_pdf.variance_ratio, ratios, atol=1e-10)
    np.testing.assert_allclose(report_pdf.cumulative_ratio, ratios.cumsum(), atol=1e-10)
    assert list(report_pdf.kept) == list(ratios.cumsum() - ratios <= 0.95)


def test_pca_projects_both_splits_onto_training_components(
    spark, sample_dir, local_features
):
    ratios, components = right_singular_vectors(local_features.train.to_numpy())
    retained_components = components[:, ratios.cumsum() - ratios <= 0.95]
    long_pdf = features.pca_projection(spark, sample_dir).toPandas()
    for split in ("train", "test"):
        projected_pdf = long_pdf[long_pdf.split == split].pivot(
            index="sk_id_curr", columns="component", values="value"
        )
        np.testing.assert_allclose(
            projected_pdf,
            getattr(local_features, split) @ retained_components,
            atol=1e-7,
        )
