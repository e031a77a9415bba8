import numpy as np
import pytest

from riskloom.ml import network as training
from riskloom.ml.layers import Layers, adam_step
from riskloom.ml.network import fit_mlp
from riskloom.queries import models
from tests.support import (
    validate_and_index_scores,
    pairwise_auc,
    rank_correlation,
    read_csv_folder,
)


def test_gradient_matches_finite_differences_with_dropout():
    rng = np.random.default_rng(0)
    layers = Layers((4, 6, 5, 3, 1), (0.3, 0.3))
    parameters = 3 * layers.initial_parameters(0.3, rng).astype(float)
    batch = rng.normal(size=(16, 4))
    labels = rng.integers(2, size=16)

    def evaluate(weights):
        return layers.loss_and_gradient(
            weights, batch, labels, np.random.default_rng(1)
        )

    deltas = 1e-6 * np.eye(len(parameters))
    numerical_grad = [
        (evaluate(parameters + delta)[0] - evaluate(parameters - delta)[0]) / 2e-6
        for delta in deltas
    ]
    np.testing.assert_allclose(evaluate(parameters)[1], numerical_grad, atol=1e-7)


def test_adam_step_size_equals_learning_rate_for_constant_gradient():
    state = np.zeros((3, 2))
    for step in (1, 2, 3):
        adam_step(state, np.array([5.0, -0.01]), step, rate=0.001)
    np.testing.assert_allclose(state[0], [-0.003, 0.003], rtol=1e-5)


def test_sharded_training_learns_feature_interaction_deterministically(
    spark, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    points_df = spark.range(6001).selectExpr(
        "id",
        "hash(id, 1) / 1e9 AS x",
        "hash(id, 2) / 1e9 AS y",
        "int(x * y > 0) AS label",
    )
    train_df = points_df.where("id < 5001")
    holdout_df = points_df.where("id >= 5001")

    def fit(df):
        return fit_mlp(
            df, ["x", "y"], "label", "id", epochs=4, batch_size=64, rows_per_shard=1280
        )

    network = fit(train_df)
    assert [epoch.n_rows for epoch in network.history] == [5001] * 4
    scores_pdf = network.transform(holdout_df).toPandas()
    assert pairwise_auc(scores_pdf.label, scores_pdf.probability) > 0.98
    assert np.array_equal(network.parameters, fit(train_df.repartition(7)).parameters)


def test_training_ignores_empty_shards(table):
    single_key_df = table("id int, x double, label int", *[(1, 0.5, 1)] * 3)
    network = fit_mlp(single_key_df, ["x"], "label", "id", epochs=1, rows_per_shard=1)
    assert network.history[0].n_rows == 3 and np.isfinite(network.parameters).all()


@pytest.mark.parametrize("n_rows", [2000, 20_000])
def test_shard_size_is_stable_as_row_count_grows(spark, monkeypatch, n_rows):
    shard_sizes = []

    def record_shard_sizes(df, *args, sum_over_partitions=training.sum_over_partitions):
        shard_sizes.extend(
            row[1]
            for row in df.selectExpr("spark_partition_id() AS id")
            .groupBy("id")
            .count()
            .collect()
        )
        return sum_over_partitions(df, *args)

    monkeypatch.setattr(training, "sum_over_partitions", record_shard_sizes)
    points_df = spark.range(n_rows).selectExpr("id", "id % 7 AS x", "id % 2 AS label")
    fit_mlp(
        points_df, ["x"], "label", "id", hidden=(4, 4, 4), epochs=1, rows_per_shard=1024
    )
    assert (
        sum(shard_sizes) == n_rows and 900 < min(shard_sizes) <= max(shard_sizes) < 1100
    )


def test_network_scores_correlate_with_logistic_model(
    spark, sample_dir, local_features, tmp_path
):
    scores = validate_and_index_scores(
        models.score_neural_network(spark, sample_dir, str(tmp_path))
    )
    assert list(scores.index) == list(local_features.test.index)
    assert rank_correlation(scores, local_features.optimal_scores()) > 0.6

    loss_pdf = models.network_training_loss(spark, sample_dir).toPandas()
    assert list(loss_pdf.epoch) == list(range(1, 21)) and set(loss_pdf.n_rows) == {1600}
    assert 0 < loss_pdf.loss.iloc[-1] < min(loss_pdf.loss.iloc[0], 0.35)
    assert list(
        read_csv_folder(tmp_path / "network_training_loss").loss
    ) == pytest.approx(list(loss_pdf.loss), rel=1e-9)
