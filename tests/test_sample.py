from collections import Counter

import pytest

from riskloom.operators import sample
from riskloom.queries import sampling
from tests.support import rows, run_sql


def make_labelled_df(spark, n_rows, n_positives):
    return spark.range(n_rows).selectExpr("id", f"int(id < {n_positives}) AS label")


@pytest.mark.parametrize(
    ("sizes", "quotas"),
    [
        ({0: 90, 1: 10}, {0: 18, 1: 2}),
        ({0: 11, 1: 4}, {0: 2, 1: 1}),
        ({0: 3, 1: 3}, {0: 1, 1: 0}),
        ({0: 2, 1: 2}, {0: 0, 1: 0}),
        ({}, {}),
    ],
)
def test_class_quotas_use_largest_remainder_method(sizes, quotas):
    assert sample.class_quotas(sizes, 0.2) == quotas


@pytest.mark.parametrize(
    ("size", "n_holdout"), [(0, 0), (1, 1), (11, 3), (15, 3), (50_001, 10_001)]
)
def test_holdout_size_is_20_percent_rounded_up(spark, size, n_holdout):
    train_rows, holdout_rows = (
        rows(df) for df in sample.holdout_split(spark.range(size), "id")
    )
    assert len(holdout_rows) == n_holdout
    assert sorted(train_rows + holdout_rows) == [(key,) for key in range(size)]


def test_sample_depends_on_seed_but_not_partitioning(spark):
    clients_df = make_labelled_df(spark, 5000, 500)
    sampled_rows = rows(sample.stratified_sample(clients_df, "id", "label"))
    assert Counter(label for _, label in sampled_rows) == {0: 900, 1: 100}
    assert sampled_rows == rows(
        sample.stratified_sample(clients_df.repartition(7), "id", "label")
    )
    assert sampled_rows != rows(
        sample.stratified_sample(clients_df, "id", "label", seed=1)
    )


def test_holdout_is_uniform_across_key_ranges(spark):
    _, holdout_df = sample.holdout_split(spark.range(20_000), "id")
    assert all(
        330 < count < 470
        for count in Counter(key // 2000 for key, in rows(holdout_df)).values()
    )


def test_class_with_zero_quota_is_not_sampled(spark):
    marked_df = sample.mark_stratified_sample(
        make_labelled_df(spark, 20, 1), "id", "label"
    )
    assert rows(marked_df.groupBy("label", "class_quota", "in_sample").count()) == [
        (0, 4, False, 15),
        (0, 4, True, 4),
        (1, 0, False, 1),
    ]


def test_balanced_weights_give_classes_equal_total_weight(spark):
    weights_df = (
        sample.with_balanced_weights(make_labelled_df(spark, 100, 10), "label")
        .select("label", "weight")
        .distinct()
    )
    assert rows(weights_df) == [(0, 100 / 180), (1, 5.0)]
    assert rows(
        sample.with_balanced_weights(make_labelled_df(spark, 1, 0), "label")
    ) == [(0, 0, 1.0)]


def test_rejects_invalid_arguments(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample.holdout_split(spark.range(5), "id", test_fraction=20)
    with pytest.raises(ValueError, match="too many"):
        sample.class_sizes(spark.range(sample.MAX_CLASSES + 1), "id")


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_sampling_queries_mark_every_labelled_row(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    labels = run_sql(
        "SELECT sk_id_prev, target FROM previous_application JOIN application_train USING (sk_id_curr)",
        data_dir,
    )
    marked_pdf = sampling.stratified_sample(spark, data_dir).toPandas()
    assert sorted(zip(marked_pdf.sk_id_prev, marked_pdf.target)) == sorted(
        zip(*labels.to_pydict().values())
    )
    assert marked_pdf.in_sample.sum() == len(marked_pdf) // 5
    for _, class_pdf in marked_pdf.groupby("target"):
        assert set(class_pdf.class_quota) == {class_pdf.in_sample.sum()}
        assert (
            abs(
                class_pdf.in_sample.sum()
                - len(marked_pdf) // 5 * len(class_pdf) / len(marked_pdf)
            )
            < 1
        )

    split_pdf = sampling.holdout_split(spark, data_dir).toPandas()
    assert sorted(split_pdf.sk_id_curr) == sorted(
        run_sql("FROM application_train", data_dir)["sk_id_curr"].to_pylist()
    )
    assert (split_pdf.n_holdout == -(-len(split_pdf) // 5)).all()
    assert (split_pdf.split == "holdout").sum() == -(-len(split_pdf) // 5)
