import pandas as pd
import pytest

from riskloom.operators import encode
from riskloom.operators.columns import align_schema, feature_columns, keep_columns
from riskloom.operators.impute import fit_imputer
from riskloom.runtime.scratch import materialize
from riskloom.sources.tables import read_table
from tests.support import rows


def test_one_hot_appends_indicators_and_encodes_null_as_zeros(table):
    df = table("c string, id int", ("b", 1), ("a", 2), ("c", 3), (None, 4))
    assert encode.one_hot(df).columns == ["id", "c_a", "c_b", "c_c"]
    assert rows(encode.one_hot_drop_first(df)) == [
        (1, 1, 0),
        (2, 0, 0),
        (3, 0, 1),
        (4, 0, 0),
    ]


@pytest.mark.parametrize("drop_first", [False, True])
def test_one_hot_matches_pandas_get_dummies(spark, awkward_dir, drop_first):
    df = read_table(spark, awkward_dir, "application_train").select(
        "sk_id_curr", "organization_type", "region_code"
    )
    encoded = encode.fit_one_hot(df, drop_first=drop_first).transform(df)
    expected = pd.get_dummies(df.toPandas(), drop_first=drop_first, dtype=int)
    assert list(feature_columns(encoded)) == list(expected)
    assert rows(encoded) == sorted(expected.itertuples(index=False, name=None))


def test_vocabulary_modes_match_imputer_fill_values(table):
    values = [("b", "😀", None), ("b", "\uffff", None), ("a", None, None)]
    df = table("clear string, tied string, void string", *values)
    expected = {"clear": "b", "tied": "\uffff", "void": None}
    assert encode.fit_vocabulary(df).modes() == fit_imputer(df).fills == expected


def test_unseen_categories_are_encoded_as_zeros(table):
    encoder = encode.fit_one_hot(table("c string", "a", "b"))
    assert rows(encoder.transform(table("c string", "A", "b"))) == [(0, 0), (0, 1)]


def test_materialize_preserves_case_sensitive_feature_names(table):
    materialized = materialize(
        encode.one_hot(table("c string", "Paid", "paid", "paid"))
    )
    assert feature_columns(materialized) == {"c_Paid": "c_Paid", "c_paid": "c_paid#2"}
    assert rows(keep_columns(materialized, [], ["c_paid"])) == [(0,), (1,), (1,)]


def test_align_schema_matches_on_exact_feature_name(table):
    mixed_case = encode.one_hot(table("c string", "Paid", "paid"))
    lowercase = encode.one_hot(table("c string", "paid"))
    assert rows(align_schema(lowercase, like=mixed_case)) == [(0, 1)]
    assert feature_columns(align_schema(mixed_case, like=lowercase)) == {
        "c_paid": "c_paid"
    }


def test_one_hot_avoids_column_name_collisions(table):
    encoded = encode.one_hot(table("a string, a_b string, a_b_c int", ("b_c", "c", 7)))
    assert encoded.first().asDict() == {"a_b_c": 7, "a_b_c#2": 1, "a_b_c#3": 1}


def test_exceeding_max_indicators_raises_instead_of_truncating(table):
    df = table("c string", "a", "b", "c")
    with pytest.raises(ValueError, match="label_encode or raise max_indicators"):
        encode.one_hot(df, max_indicators=2)
    assert encode.one_hot(df, max_indicators=3).columns == ["c_a", "c_b", "c_c"]


def test_label_encode_uses_lexicographic_order(table):
    regions = table("id int, `r.c` string", (1, "R2"), (2, "R10"), (3, "R2"), (4, None))
    assert rows(encode.label_encode(regions, "r.c")) == [
        (1, 1),
        (2, 0),
        (3, 1),
        (4, None),
    ]


def test_switches_from_one_hot_to_label_encoding_above_fifteen_categories(spark):
    df = spark.range(48).selectExpr("string(id % 15) AS few", "string(id % 16) AS many")
    encoded = encode.encode_by_cardinality(df)
    assert encoded.columns == ["many", *sorted(f"few_{value}" for value in range(15))]
    assert {row.many for row in encoded.collect()} == set(range(16))
