import math

import pytest
from riskloom.operators import impute
from riskloom.operators.clean import drop_sparse_columns, fit_cleaner
from riskloom.plans.previous import FILL_RULES
from tests.support import rows


def column(df):
    return [row[0] for row in df.collect()]


def test_impute_mean_does_not_truncate_for_integer_columns(table):
    assert column(impute.impute_mean(table("v bigint", 1, 2, 3, 9, None), ["v"])) == [
        1,
        2,
        3,
        9,
        3.75,
    ]


def test_impute_mean_preserves_constant_column(table):
    assert set(
        column(impute.impute_mean(table("v double", 0.1, 0.1, 0.1, None), ["v"]))
    ) == {0.1}


def test_impute_median_interpolates_and_ignores_nan(table):
    df = table("v double", 1.0, 2.0, 3.0, 10.0, None, math.nan)
    assert column(impute.impute_median(df, ["v"])) == [1, 2, 3, 10, 2.5, 2.5]


def test_impute_mode_ignores_nulls_and_breaks_ties_by_smallest_value(table):
    assert (
        column(
            impute.impute_mode(
                table("v string", "b", "a", "b", "a", None, None, None), ["v"]
            )
        )[4:]
        == ["a"] * 3
    )


def test_impute_mode_compares_tied_numbers_numerically(table):
    assert column(impute.impute_mode(table("v bigint", 10, 9, None), ["v"])) == [
        10,
        9,
        9,
    ]


def test_impute_extreme_ignores_nan(table):
    df = table("high double, low bigint", (1.0, 1), (9.0, 9), (math.nan, None))
    assert impute.impute_extreme(df, ["high"], ["low"]).collect()[2] == (9.0, 1)


@pytest.mark.parametrize("strategy", ["mean", "median", "min", "max"])
def test_all_missing_column_stays_null(table, strategy):
    df = table("n double, t string", (None, None), (math.nan, None))
    assert rows(impute.fit_imputer(df, strategy).transform(df)) == [(None, None)] * 2


def test_fill_constant_only_fills_columns_of_matching_type(table):
    df = table("n bigint, x double, t string", (None, math.nan, None))
    assert rows(impute.fill_constant(df)) == [(0, 0.0, None)]
    assert impute.fill_constant(df).dtypes == df.dtypes
    assert rows(impute.fill_constant(df.drop("x"), "unknown")) == [(None, "unknown")]


def test_impute_by_rules_applies_first_matching_rule(table):
    expected = {
        "amt_payment_mean": 0,
        "sk_dpd_mean_x": 2,
        "days_instalment_max": 2,
        "sk_dpd_max_y": 9,
        "months_balance_min_x": 1,
        "num_instalment_version_nunique": 0,
        "cnt_payment": None,
    }
    schema = ", ".join(f"{name} double" for name in expected)
    loans = table(
        schema, *((value,) * len(expected) for value in (1.0, 2.0, 9.0, math.nan))
    )
    assert impute.impute_by_rules(loans, FILL_RULES).collect()[3].asDict() == expected


def test_unknown_fill_strategy_raises(table):
    with pytest.raises(ValueError, match="Unknown fill strategy average"):
        impute.fit_fills(table("v double"), {"v": "average"})


@pytest.fixture
def sparse(table):
    """Return ten rows with three missing values in ``a``, four in ``b`` and an all-null ``id`` column."""
    values = (
        (None, 1.0 if index > 2 else None, 2.0 if index > 3 else math.nan)
        for index in range(10)
    )
    return table("id int, a double, b double", *values)


def test_drop_sparse_columns_keeps_column_at_missing_rate_threshold(sparse):
    assert drop_sparse_columns(sparse).columns == ["a"]
    assert drop_sparse_columns(sparse, keep=["id"]).columns == ["id", "a"]
    assert drop_sparse_columns(sparse.filter("false")).columns == sparse.columns


def test_cleaner_skips_excluded_columns_and_imputes_kept_columns(sparse):
    cleaned = fit_cleaner(sparse, "median", exclude=["id"], keep=["b"]).transform(
        sparse
    )
    assert set(rows(cleaned)) == {(None, 1.0, 2.0)}
