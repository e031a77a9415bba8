import numpy as np

from riskloom.ml.matrices import sum_over_partitions


def test_sum_over_partitions_emits_few_rows_for_large_vectors(spark, monkeypatch):
    arrays_df = spark.range(0, 40, 1, 4).selectExpr("array(double(id))")
    size = 50_001
    partial_dfs = []

    def spy_map_in_arrow(df, *args, map_in_arrow=type(arrays_df).mapInArrow):
        partial_dfs.append(map_in_arrow(df, *args))
        return partial_dfs[-1]

    monkeypatch.setattr(type(arrays_df), "mapInArrow", spy_map_in_arrow)
    total = sum_over_partitions(
        arrays_df,
        1,
        lambda batches: sum(batch.sum() for batch in batches) * np.arange(size),
        size,
    )
    assert np.array_equal(total, sum(range(40)) * np.arange(size))
    assert partial_dfs[0].count() < 400
