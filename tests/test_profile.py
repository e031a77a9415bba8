import math

import numpy as np
import pandas as pd
import pytest

from riskloom.operators import profile
from riskloom.queries.cleaning import approx_fill_medians
from riskloom.queries.profiling import approx_cardinality
from tests.support import rows, run_sql


@pytest.fixture
def gappy(table):
    return table(
        "n double, t string, full int",
        (1.0, "", 1),
        (math.nan, "NA", 1),
        (None, None, 1),
        (None, "", 1),
    )


def test_nan_counts_as_missing_but_empty_string_does_not(gappy):
    assert rows(profile.null_ratios(gappy)) == [
        ("full", 4, 0, 0.0),
        ("n", 4, 3, 0.75),
        ("t", 4, 1, 0.25),
    ]
    assert rows(profile.missing_report(gappy)) == [("n", 3, 0.75, 1), ("t", 1, 0.25, 2)]
    assert rows(profile.total_nulls(gappy)) == [(12, 4)]
    assert rows(profile.row_completeness(gappy)) == [(4, 1)]


def test_value_distribution_excludes_nulls_from_denominator(gappy):
    assert rows(profile.value_distribution(gappy, ["t"])) == [
        ("t", "", 2, 2 / 3, 1),
        ("t", "NA", 1, 1 / 3, 2),
    ]


def test_category_cardinality_is_empty_without_string_columns(gappy):
    assert rows(profile.category_cardinality(gappy.drop("t"))) == []


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_cardinality_is_within_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = approx_cardinality(spark, data_dir).collect()
    assert len(estimates) == 42
    count_queries = (
        f"(SELECT [count({row[1]}), count(DISTINCT {row[1]})] FROM {row[0]})"
        for row in estimates
    )
    exact_counts = run_sql(f"SELECT [{', '.join(count_queries)}]", data_dir)[0][
        0
    ].as_py()
    for row, (n_present, n_distinct) in zip(estimates, exact_counts):
        assert row.n_present == n_present
        assert abs(row.approx_distinct - n_distinct) <= 0.03 * n_distinct


def test_approx_cardinality_is_within_tolerance_for_many_distinct_values(spark):
    [row] = profile.approx_cardinality(spark.range(1_000_000), ["id"]).collect()
    assert row.approx_distinct == pytest.approx(1_000_000, rel=0.03)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_approx_medians_are_within_rank_tolerance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    estimates = approx_fill_medians(spark, data_dir).collect()
    assert len(estimates) == 19
    for row in estimates:
        values = (
            pd.read_parquet(f"{data_dir}/{row.table_name}.parquet")[row.column_name]
            .dropna()
            .to_numpy()
        )
        assert row.n_observed == len(values)
        if len(values):
            assert (
                max(
                    np.mean(values < row.approx_median),
                    np.mean(values > row.approx_median),
                )
                <= 0.501
            )
        else:
            assert row.approx_median is None
