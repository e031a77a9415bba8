"""Tests for partition sizing in tree training.

Each partition shuffles one histogram per tree node, so large tables must not be split into many small partitions.
"""

import pytest
from pyspark.ml.classification import GBTClassifier

from riskloom.ml.vectors import tree_partitions
from riskloom.sources.tables import TrainTest
from tests.support import Crash


@pytest.fixture
def boosted_partitions(spark, monkeypatch):
    """Provide a function that counts the partitions a job passes to GBTClassifier.fit for 200,000-client tables."""

    def intercept_fit(estimator, df):
        raise Crash(df.rdd.getNumPartitions())

    def count_partitions(job):
        clients_df = spark.range(200_000).selectExpr(
            "id AS sk_id_curr", "id % 2 AS target", "id % 7 AS x"
        )
        with pytest.raises(Crash) as exc_info:
            job(TrainTest(clients_df, clients_df.drop("target")))
        return exc_info.value.args[0]

    monkeypatch.setattr(GBTClassifier, "fit", intercept_fit)
    return count_partitions


def test_partitions_grow_to_size_limit_before_count_increases():
    expected = {
        1: 1,
        16_000: 2,
        60_000: 6,
        1_200_000: 6,
        1_200_001: 12,
        120_000_000: 600,
    }
    assert {n_rows: tree_partitions(n_rows) for n_rows in expected} == expected
