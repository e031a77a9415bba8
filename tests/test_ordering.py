import math
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from riskloom.operators import ordering
from tests.support import rows


def test_sorts_missing_values_last_and_breaks_ties_by_name(table):
    scores_df = table(
        "name string, score double",
        ("d", None),
        ("c", 1.0),
        ("e", math.nan),
        ("b", 1.0),
        ("a", 0.5),
    )
    assert [
        row.name
        for row in ordering.sort_descending(scores_df, "score", "name").collect()
    ] == list("bcade")
    assert [
        row.name for row in ordering.top_k(scores_df, "score", 2, "name").collect()
    ] == ["b", "c"]


def test_preview_preserves_duplicate_rows(table):
    assert rows(ordering.preview(table("v int", None, 2, 1, 1), n=3)) == [
        (0, 1),
        (1, 1),
        (2, 2),
    ]


@pytest.fixture
def repetitive(spark, like_a_cluster):
    """Return a skewed DataFrame of 6,000 rows in 12 partitions, with a third of the rows sharing one value."""
    return spark.range(0, 6000, 1, 12).selectExpr(
        "if(id % 3 = 0, 500, pmod(hash(id), 1000)) AS v"
    )


def test_row_numbers_follow_global_order(repetitive):
    numbered_df = ordering.with_row_number(repetitive, [F.desc("v")], "number")
    expected = sorted((row.v for row in repetitive.collect()), reverse=True)
    assert rows(numbered_df.select("number", "v")) == list(enumerate(expected))


def test_running_total_accumulates_ties_row_by_row(repetitive):
    totals_df = ordering.running_total(repetitive, "v", ["v"], "total", rank="rank")
    expected = accumulate(sorted(row.v for row in repetitive.collect()))
    assert rows(totals_df.select("rank", "total")) == list(enumerate(expected, start=1))


def test_running_total_uses_one_partition_per_range(repetitive):
    totals_df = ordering.running_total(repetitive, "v", ["v"], rank="rank").withColumn(
        "task", F.spark_partition_id()
    )
    partition_stats = rows(
        totals_df.groupBy("task").agg(F.min("rank"), F.max("rank"), F.count("*"))
    )
    assert len(partition_stats) == 8 and all(
        last - first + 1 == size for _, first, last, size in partition_stats
    )


def test_running_total_treats_missing_values_as_zero(table):
    df = table("id int, v double", (1, None), (2, 0.5), (3, math.nan), (4, 0.25))
    assert rows(ordering.running_total(df, "v", ["id"]).drop("v")) == [
        (1, 0),
        (2, 0.5),
        (3, 0.5),
        (4, 0.75),
    ]


def test_range_partitioning_spreads_duplicates_across_partitions(repetitive):
    sizes_df = (
        ordering.repartition_by_range(repetitive, ["v"], "slice")
        .groupBy("slice")
        .count()
    )
    assert max(row["count"] for row in sizes_df.collect()) < 6000 / 5


def test_row_numbers_are_stable_after_shuffle_and_cache_loss(spark, like_a_cluster):
    numbered_df = ordering.with_row_number(
        spark.range(6000).selectExpr("id", "id % 7 AS tied"), ["tied"], "number"
    )
    expected = rows(numbered_df)
    sc = spark.sparkContext
    sc._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        sc.getConf().get("spark.executor.id")
    )
    spark.catalog.clearCache()
    assert rows(numbered_df) == rows(numbered_df.select("*")) == expected
