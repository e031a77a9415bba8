import numpy as np
import pandas as pd
import pytest
from riskloom.queries import models, sampling, streams
from tests.support import (
    LocalFeatures,
    validate_and_index_scores,
    fit_logistic_regression,
    logistic_scores,
    pairwise_auc,
    read_csv_folder,
    right_singular_vectors,
)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_scorecard_matches_reference_fit_in_batch_and_streaming(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train_pdf, test_pdf = (
        pd.read_parquet(f"{data_dir}/application_{split}.parquet")
        for split in ("train", "test")
    )
    numeric_pdf = train_pdf.select_dtypes("number").drop(
        columns=["sk_id_curr", "target"]
    )
    numeric_pdf = numeric_pdf.loc[:, numeric_pdf.isna().mean() <= 0.3]
    means = numeric_pdf.mean()
    scales = numeric_pdf.fillna(means).std(ddof=0).replace(0, 1)
    weights = fit_logistic_regression(
        ((numeric_pdf - means) / scales).fillna(0).to_numpy(),
        train_pdf.target.to_numpy(),
    )

    terms_pdf = (
        models.logistic_coefficients(spark, data_dir).toPandas().set_index("term")
    )
    assert (
        list(terms_pdf.index) == [*numeric_pdf, "intercept"]
        and terms_pdf.coefficient["flag_mobile"] == 0
    )
    np.testing.assert_allclose(terms_pdf.coefficient, np.roll(weights, -1), atol=2e-5)
    np.testing.assert_allclose(terms_pdf.centre, [*means, np.nan])
    np.testing.assert_allclose(terms_pdf.divisor, [*scales, np.nan])

    scaled_pdf = (
        (test_pdf.sort_values("sk_id_curr")[list(numeric_pdf)] - means) / scales
    ).fillna(0)
    streaming_scores = validate_and_index_scores(
        streams.stream_score_applications(spark, data_dir)
    )
    np.testing.assert_allclose(
        streaming_scores, logistic_scores(weights, scaled_pdf.to_numpy()), atol=2e-5
    )


def test_variant_scores_match_reference_fit(
    spark, sample_dir, local_features, tmp_path
):
    ratios, components = right_singular_vectors(local_features.train.to_numpy())
    projections = {
        "Baseline": None,
        "PCA": components[:, ratios.cumsum() - ratios <= 0.95],
        "SVD": components[:, :50],
    }
    scores_pdf = models.score_logistic_variants(
        spark, sample_dir, str(tmp_path)
    ).toPandas()
    assert set(scores_pdf.variant) == set(projections)
    for variant, projection in projections.items():
        variant_scores = validate_and_index_scores(
            scores_pdf[scores_pdf.variant == variant]
        )
        np.testing.assert_allclose(
            variant_scores, local_features.optimal_scores(projection), atol=2e-5
        )
        assert variant_scores.equals(
            validate_and_index_scores(
                read_csv_folder(tmp_path / "predictions" / variant)
            )
        )


def test_feature_set_auc_matches_reference_fit(spark, sample_dir, local_features):
    split_pdf = (
        sampling.holdout_split(spark, sample_dir).toPandas().drop(columns="n_holdout")
    )
    application_cols, bureau_cols, previous_cols = np.split(
        local_features.unscaled.columns, [11, 19]
    )
    feature_sets = {
        "application": [*application_cols],
        "with_bureau": [*application_cols, *bureau_cols],
        "with_previous": [*application_cols, *previous_cols],
        "all": [*application_cols, *bureau_cols, *previous_cols],
    }
    lift = {
        row.feature_set: row[1:]
        for row in models.history_feature_lift(spark, sample_dir).collect()
    }
    assert set(lift) == set(feature_sets)
    for name, feature_cols in feature_sets.items():
        reference = LocalFeatures(
            split_pdf.join(local_features.unscaled[feature_cols], on="sk_id_curr")
        )
        expected_auc = pairwise_auc(
            reference.all_labels[reference.test.index], reference.optimal_scores()
        )
        assert lift[name] == (
            len(feature_cols),
            320,
            pytest.approx(expected_auc, abs=3e-4),
        )
