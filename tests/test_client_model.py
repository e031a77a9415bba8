"""Tests for scoring with a saved model and for out-of-fold scoring."""

import numpy as np
import pandas as pd

from riskloom import cli
from riskloom.operators.sample import assign_folds
from riskloom.plans.client_model import SCORING_TABLES, ClientModel
from riskloom.plans.feature_tables import STANDARD_APPLICATION_FEATURES
from riskloom.queries import models
from tests.support import (
    LocalFeatures,
    validate_and_index_scores,
    pairwise_auc,
    read_csv_folder,
    rows,
)


def test_saved_model_scores_are_independent_of_batch(
    spark, sample_dir, local_features, tmp_path
):
    scores = validate_and_index_scores(
        models.score_new_clients(spark, sample_dir, str(tmp_path))
    )
    raw_tables = {
        name: pd.read_parquet(f"{sample_dir}/{name}.parquet") for name in SCORING_TABLES
    }
    is_missing = (
        raw_tables["application_test"]
        .set_index("sk_id_curr")[list(STANDARD_APPLICATION_FEATURES)]
        .isna()
    )
    features = local_features.unscaled.copy()
    for name, raw_col in zip(features, is_missing):
        features.loc[is_missing.index[is_missing[raw_col]], name] = features.loc[
            local_features.train.index, name
        ].mean()
    split = np.where(features.index.isin(is_missing.index), "test", "train")
    expected = LocalFeatures(
        features.assign(split=split, target=local_features.all_labels).reset_index()
    )
    np.testing.assert_allclose(scores, expected.optimal_scores(), atol=2e-5)

    model_path = str(tmp_path / "client_model.json")
    days_instalment = raw_tables["installments_payments"].days_instalment
    saved_fills = (
        ClientModel.load(spark, model_path).fills["installments_payments"].fills
    )
    assert (
        days_instalment.notna().all()
        and saved_fills["days_instalment"] == days_instalment.median()
    )
    subset_ids = scores.index[:7]
    for name, pdf in raw_tables.items():
        (
            pdf[pdf.sk_id_curr.isin(subset_ids)] if "sk_id_curr" in pdf else pdf
        ).to_parquet(tmp_path / f"{name}.parquet")
    cli.main(["score", str(tmp_path), model_path, str(tmp_path / "few")])
    np.testing.assert_allclose(
        validate_and_index_scores(read_csv_folder(tmp_path / "few")),
        scores[subset_ids],
        rtol=1e-9,
    )


def test_out_of_fold_scores_match_reference_model(spark, sample_dir, local_features):
    scored = (
        models.cross_validated_scores(spark, sample_dir)
        .toPandas()
        .set_index("sk_id_curr")
        .sort_index()
    )
    assert list(scored.target) == list(local_features.labels) and set(scored.fold) == {
        1,
        2,
        3,
        4,
        5,
    }
    for fold, holdout in scored.groupby("fold"):
        splits = scored[["target"]].assign(
            split=np.where(scored.fold == fold, "test", "train")
        )
        expected = LocalFeatures(
            splits.join(local_features.unscaled).reset_index()
        ).optimal_scores()
        np.testing.assert_allclose(holdout.probability, expected, atol=5e-5)
        np.testing.assert_allclose(
            holdout.fold_auc, pairwise_auc(holdout.target, holdout.probability)
        )


def test_folds_are_stratified_shuffled_and_deterministic(spark):
    clients = spark.range(1003).selectExpr("id", "int(id % 11 = 0) AS label")
    folds = assign_folds(clients, "id", "label")
    pdf = folds.join(clients, "id").toPandas()
    fold_sizes = pd.crosstab(pdf.fold, pdf.label, margins=True).drop("All")
    assert (fold_sizes.max() - fold_sizes.min() <= 1).all() and abs(
        pdf.fold.corr(pdf.id)
    ) < 0.1
    assert rows(folds) == rows(assign_folds(clients.repartition(3), "id", "label"))
