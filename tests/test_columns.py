import math

import pytest
from pyspark.sql import functions as F

from riskloom.functions.scalars import map_values, ratio, to_cents
from riskloom.functions.sql import literal, quoted
from riskloom.operators import columns
from riskloom.queries.cleaning import project_columns
from tests.support import rows


def test_literals_round_trip_through_sql_parser(spark):
    values = [
        None,
        True,
        -(2**63),
        2**63 - 1,
        0.1,
        -5e-324,
        math.inf,
        "",
        "it's \\n ${env:HOME} `é`",
        "'); --",
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_quoted_names_resolve(spark):
    names = ["a.b", "c`d", " e ", 'f,"g"', "*"]
    df = spark.range(1).selectExpr(*map(str, range(len(names)))).toDF(*names)
    assert list(df.selectExpr(*map(quoted, names)).first()) == [0, 1, 2, 3, 4]


def test_map_values_uses_default_without_exact_match(table):
    codes = table("code string", "1", " 1", "X", None)
    scores = codes.select(map_values(F.col("code"), {"1": 1}, default=-1))
    assert [row[0] for row in scores.collect()] == [1, -1, -1, -1]


def test_ratio_uses_float_division_and_returns_null_for_zero_denominator(table):
    assert rows(
        table("a bigint, b bigint", (1, 4), (1, 0)).select(ratio("a", "b"))
    ) == [(0.25,), (None,)]


def test_to_cents_rounds_half_away_from_zero(table):
    assert rows(
        table("amount double", 0.125, -0.125).select(to_cents(F.col("amount")))
    ) == [(-13,), (13,)]


@pytest.fixture
def loans(table):
    return table(
        "id bigint, amt_a double, kind string, AMT_b int, `x.y` double",
        (1, math.nan, "k", 2, 3.0),
    )


def test_keep_columns_uses_requested_order_and_rejects_missing_columns(loans):
    assert columns.keep_columns(loans, ["id"], ["x.y", "kind"]).columns == [
        "id",
        "x.y",
        "kind",
    ]
    with pytest.raises(ValueError, match="absent"):
        columns.keep_columns(loans, ["id"], ["absent"])


def test_drop_columns_is_strict_by_default(loans):
    assert columns.drop_columns(loans, ["x.y", "amt_b"], strict=False).columns == [
        "id",
        "amt_a",
        "kind",
        "AMT_b",
    ]
    with pytest.raises(ValueError, match="amt_b"):
        columns.drop_columns(loans, ["x.y", "amt_b"])


def test_strict_projection_reports_unknown_column(spark, sample_dir):
    with pytest.raises(ValueError, match="has no column amt_unknown$"):
        project_columns(spark, sample_dir, strict=True)


def test_selection_by_type_and_by_case_sensitive_name(loans):
    assert columns.select_by_type(loans, "numeric").columns == [
        "id",
        "amt_a",
        "AMT_b",
        "x.y",
    ]
    assert columns.select_by_type(loans, "text", ["id"]).columns == ["id", "kind"]
    assert columns.select_by_name(loans, ["amt_", "."], ["id"]).columns == [
        "id",
        "amt_a",
        "x.y",
    ]


def test_rows_with_null_or_nan_labels_are_dropped(table):
    labels = table(
        "id bigint, label double", (1, 0.0), (2, None), (3, math.nan), (None, 1.0)
    )
    assert rows(columns.drop_missing_rows(labels, ["label"])) == [(1, 0.0), (None, 1.0)]


def test_features_exclude_keys_and_label(loans):
    ordered, features = columns.split_features_label(loans, ["id"], "AMT_b")
    assert features == ["amt_a", "kind", "x.y"]
    assert ordered.columns == ["id", "AMT_b", *features]


def test_align_schema_zero_fills_missing_columns_and_drops_extras(table):
    train = table("x double, c_b int, c_c int")
    test = table("c_d int, x double, c_b int", (1, 2.5, 1))
    aligned = columns.align_schema(test, like=train)
    assert aligned.dtypes == [("x", "double"), ("c_b", "int"), ("c_c", "int")]
    assert rows(aligned) == [(2.5, 1, 0)]
