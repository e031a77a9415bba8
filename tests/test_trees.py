"""Tests for tree ensembles. Training the full boosted model runs thousands of Spark jobs, so only one test does it."""

import numpy as np
import pytest
from riskloom.ml.vectors import repartition_and_sort_by_key
from riskloom.operators.sample import holdout_split
from riskloom.queries import models
from tests.support import validate_and_index_scores, rank_correlation, read_csv_folder


def test_balanced_forest_correlates_with_logistic_model_and_scores_above_base_rate(
    spark, sample_dir, local_features
):
    scores = validate_and_index_scores(models.score_random_forest(spark, sample_dir))
    assert list(scores.index) == list(local_features.test.index)
    assert rank_correlation(scores, local_features.optimal_scores()) > 0.5
    assert scores.mean() > local_features.labels.mean()


def test_partition_count_scales_with_row_count(spark):
    assert [
        repartition_and_sort_by_key(spark.range(size), "id", 100).rdd.getNumPartitions()
        for size in (300, 3000)
    ] == [3, 30]


def test_full_boosted_model_correlates_with_logistic_model(
    spark, sample_dir, local_features, tmp_path
):
    scores = validate_and_index_scores(
        models.score_boosted_trees(spark, sample_dir, str(tmp_path))
    )
    assert list(scores.index) == list(local_features.test.index)
    assert rank_correlation(scores, local_features.optimal_scores()) >= 0.3
    assert scores.mean() < 2 * local_features.labels.mean()
    assert scores.equals(
        validate_and_index_scores(
            read_csv_folder(tmp_path / "predictions" / "boosted_trees")
        )
    )
