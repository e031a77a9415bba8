import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import aggregate
from riskloom.plans.bureau import client_bureau_rollup, loan_delinquency
from tests.support import rows

AGG_FUNCTIONS = ["min", "max", "mean", "median", "sum", "count", "nunique"]


@pytest.mark.parametrize(
    "limits",
    [{}, {"MAX_BUFFERED_ROWS": 12}, {"MAX_BUFFERED_ROWS": 12, "MAX_BROADCAST_KEYS": 3}],
    ids=["small_groups", "some_large_groups", "many_large_groups"],
)
def test_aggregations_match_pandas(spark, like_a_cluster, monkeypatch, limits):
    for name, limit in limits.items():
        monkeypatch.setattr(aggregate, name, limit)
    rng, n_rows = np.random.default_rng(3), 3000
    keys = np.where(rng.random(n_rows) < 1 / 3, 0, rng.integers(1, 170, n_rows))
    pdf = pd.DataFrame(
        {
            "key": np.where(rng.random(n_rows) < 0.02, np.nan, keys),
            "amount": np.where(
                (rng.random(n_rows) < 0.2) | (keys % 9 == 1),
                np.nan,
                rng.normal(size=n_rows),
            ),
            "value": rng.integers(0, 4, n_rows),
        }
    )
    spec = {"amount": AGG_FUNCTIONS, "value": AGG_FUNCTIONS}
    result = aggregate.aggregate_by_spec(
        spark.createDataFrame(pdf), "key", spec
    ).toPandas()
    expected = pdf.groupby("key").agg(spec)
    expected.columns = ["_".join(name) for name in expected.columns]
    pd.testing.assert_frame_equal(
        result.set_index("key").sort_index(), expected, check_dtype=False, rtol=1e-12
    )


def test_median_is_exact_when_group_exceeds_buffer_limit(spark):
    size = 2 * aggregate.MAX_BUFFERED_ROWS
    loans = spark.range(size + 3).selectExpr(
        f"int(id >= {size}) AS loan", "id * id AS amount"
    )
    expected = [(0, ((size / 2 - 1) ** 2 + (size / 2) ** 2) / 2), (1, (size + 1) ** 2)]
    assert rows(aggregate.group_median(loans, "loan", ["amount"])) == expected


def test_aggregate_by_spec_skips_missing_columns(table):
    loans = table("id int, a int", (1, 2), (1, 4))
    partial_result = aggregate.aggregate_by_spec(
        loans, "id", {"b": ["max"], "a": ["mean"]}
    )
    assert partial_result.first().asDict() == {"id": 1, "a_mean": 3}
    empty_result = aggregate.aggregate_by_spec(loans, "id", {"b": ["max"]})
    assert (empty_result.columns, empty_result.count()) == (["id"], 0)


def test_unknown_aggregate_function_raises(table):
    with pytest.raises(ValueError, match="average"):
        aggregate.aggregate_named(table("id int, a int"), "id", a=("a", "average"))


def test_conditional_counts_and_shares(table):
    balances = table(
        "id int, dpd double",
        (1, 0.0),
        (1, 5.0),
        (1, 5.0),
        (1, None),
        (2, math.nan),
        (None, 1.0),
    )
    is_past_due = F.col("dpd").between(1, 99)
    assert rows(aggregate.group_count_if(balances, "id", "dpd", is_past_due)) == [
        (1, 3, 2),
        (2, 0, 0),
    ]
    assert rows(aggregate.group_share(balances, "id", is_past_due)) == [
        (1, 4, 2, 0.5),
        (2, 1, 0, 0.0),
    ]
    assert rows(aggregate.group_nunique(balances, "id", "dpd")) == [(1, 2), (2, 0)]


@pytest.fixture
def reports(table):
    statuses = [(10, status) for status in ("C", "0", "1", "2", "X")] + [
        (11, "5"),
        (11, None),
    ]
    return table("sk_id_bureau bigint, status string", *statuses).withColumn(
        "months_balance", F.lit(-1)
    )


def test_unknown_status_codes_count_as_non_delinquent(reports):
    assert rows(loan_delinquency(reports)) == [(10, 2, 0.6, 0.4), (11, 5, 2.5, 0.5)]


def test_client_rollup_weights_loans_equally(table, reports):
    bureau = table(
        "sk_id_bureau bigint, sk_id_curr bigint, days_credit bigint, days_credit_enddate double, "
        "days_credit_update bigint, amt_credit_sum double, amt_credit_sum_debt double",
        (10, 1, -50, -5.0, -2, 100.0, math.nan),
        (12, 1, -90, None, -7, 50.0, None),
    )
    assert rows(client_bureau_rollup(bureau, reports)) == [
        (1, 2, 0.3, 0.2, -90, 0, -2, 150, 0)
    ]
