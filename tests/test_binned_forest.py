import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier

from riskloom.ml import binned_forest
from riskloom.ml.binned_forest import fit_binned_forest
from riskloom.ml.trees import fit_forest

FEATURES = ["noise", "signal", "flag", "constant"]


def clients(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "id",
        "hash(id, 1) / 2e9 AS noise",
        "hash(id, 2) / 2e9 AS signal",
        "id % 2 AS flag",
        "1 AS constant",
        "int(signal + flag / 2 > 1 + hash(id, 3) / 2e9) AS label",
    )


def predict_probabilities(model, df):
    return model.transform(df).toPandas().sort_values("id").probability.to_numpy()


def test_forest_on_large_table_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    train = clients(spark, 70_000)
    model_a, model_b = (
        fit_forest(train, FEATURES, "label", "id", 4, 3, rows_per_partition=n)
        for n in (None, 30_000)
    )
    assert np.array_equal(
        predict_probabilities(model_a, train), predict_probabilities(model_b, train)
    )


@pytest.mark.parametrize("balanced", [True, False])
def test_scores_and_importances_match_spark_ml(spark, balanced):
    train = clients(spark, 8000)
    args = train, FEATURES, "label", "id", 300, 4, balanced, 42
    binned_model = fit_binned_forest(*args)
    spark_model = fit_forest(*args)
    assert (
        np.abs(
            predict_probabilities(binned_model, train)
            - predict_probabilities(spark_model, train)
        ).mean()
        < 0.025
    )
    assert binned_model.importances() == pytest.approx(
        spark_model.importances(), abs=0.06
    )
    assert binned_model.importances()[-1] == 0 and sum(
        binned_model.importances()
    ) == pytest.approx(1)


def test_split_minimizes_gini_impurity_on_full_weighted_bootstrap_sample(spark):
    train = clients(spark, 25_000).selectExpr("id", "label", "floor(5 * signal) AS x")
    forest = fit_binned_forest(train, ["x"], "label", "id", 1, 1, True, 42)
    pdf = (
        forest.transform(train)
        .selectExpr("*", "xxhash64(42, 'bootstrap', id) AS draw")
        .toPandas()
    )
    bootstrap_counts = binned_forest._bootstrap_counts(
        pdf.draw.to_numpy().view(np.uint64), 0
    )
    assert (bootstrap_counts.mean(), bootstrap_counts.var()) == pytest.approx(
        (1, 1), abs=0.04
    )
    weights = bootstrap_counts / pdf.groupby("label").label.transform("size")

    def predict_with_split(threshold):
        is_left = pdf.x <= threshold
        return (weights * pdf.label).groupby(is_left).transform(
            "sum"
        ) / weights.groupby(is_left).transform("sum")

    expected = min(
        map(predict_with_split, pdf.x.unique()),
        key=lambda p: (weights * p * (1 - p)).sum(),
    )
    np.testing.assert_allclose(pdf.probability, expected, rtol=1e-10)


def test_single_class_yields_no_splits_and_missing_values_raise(spark):
    train = clients(spark, 100).where("label = 1")
    forest = fit_binned_forest(train, FEATURES, "label", "id", 3, 10, True, 42)
    assert set(predict_probabilities(forest, train)) == {1} and set(
        forest.importances()
    ) == {0}
    with pytest.raises(ValueError, match="fill the gaps first"):
        fit_binned_forest(
            train.selectExpr("*", "nullif(flag, 1) AS x"),
            ["x"],
            "label",
            "id",
            3,
            10,
            True,
            42,
        )


def make_packed_rows(n_rows, n_bins):
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**64, n_rows, np.uint64)
    bins = rng.integers(0, n_bins, (n_rows, 4), np.int8)
    labels = (rng.random(n_rows) < bins[:, 0] // 8 / 6).astype(np.int8)
    columns = {"hashes": hashes, "labels": labels, "bins": bins}
    return (
        pa.record_batch({name: [values.tobytes()] for name, values in columns.items()}),
        hashes,
        labels,
        bins,
    )


@pytest.mark.parametrize("n_rows, n_bytes", [(100, 1), (1000, 2), (100_000, 4)])
def test_shuffled_counts_use_smallest_integer_type(n_rows, n_bytes):
    splitter = binned_forest._LevelSplitter(
        {0: binned_forest._new_leaves(0, 0, np.zeros(1))}, 0, 4, np.ones(2), 42
    )
    partitions = make_packed_rows(n_rows, 1), make_packed_rows(300, 32)
    histograms = [next(splitter._count([batch])) for batch, *_ in partitions]
    assert len(histograms[0]["counts"][0].as_py()) == 2 * 32 * 2 * n_bytes
    hashes, labels = (
        np.concatenate([partition[index] for partition in partitions])
        for index in (1, 2)
    )
    (tree,) = next(splitter._split(histograms)).to_pylist()
    assert tree["share"][0] == pytest.approx(
        np.average(labels, weights=binned_forest._bootstrap_counts(hashes, 0))
    )


def test_counts_are_exact_and_first_ten_levels_skip_per_row_traversal(monkeypatch):
    batch, hashes, labels, bins = make_packed_rows(20_001, 32)
    tree = binned_forest._new_leaves(0, 0, np.zeros(1))
    row_indices = np.arange(len(bins))
    find_leaves = binned_forest._Tree.leaves
    for depth in range(12):
        splitter = binned_forest._LevelSplitter({3: tree}, depth, 4, np.ones(2), 42)
        candidates = splitter._candidates(3)
        nodes = find_leaves(tree, bins, row_indices * 4) - np.count_nonzero(
            tree.level < depth
        )
        is_active = nodes >= 0
        expected = np.zeros((2, len(candidates), 32, 2), np.int64)
        for slot, features in enumerate(candidates[nodes[is_active]].T):
            histogram_indices = (
                slot,
                nodes[is_active],
                bins[row_indices[is_active], features],
                labels[is_active],
            )
            np.add.at(
                expected,
                histogram_indices,
                binned_forest._bootstrap_counts(hashes, 3)[is_active],
            )

        monkeypatch.setattr(
            binned_forest._Tree, "leaves", None if depth < 10 else find_leaves
        )
        counts = next(splitter._count([batch]))["counts"][0].as_py()
        assert counts == expected.astype(np.min_scalar_type(expected.max())).tobytes()
        assert not any(next(splitter._count([]))["counts"][0].as_py())
        tree = splitter._grown(3, expected)
    assert is_active.any() and not is_active.all()
