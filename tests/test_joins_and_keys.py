import math

import pytest

from riskloom.operators import joins, keys
from tests.support import rows


def test_duplicate_column_names_get_suffixes_in_join_order(table):
    base_df = table("name string, id int", ("a", 1), ("b", 2))
    right_dfs = [table("id int, dpd int", (1, 10)), table("dpd int, id int", (20, 2))]
    joined_df = joins.join_with_suffixes(base_df, right_dfs, "id")
    assert joined_df.columns == ["name", "id", "dpd_x", "dpd_y"]
    assert rows(joined_df) == [("a", 1, 10, None), ("b", 2, None, 20)]


def test_column_name_collisions_are_case_insensitive(table):
    joined_df = joins.left_join(
        table("id int, day_MONDAY int"), table("id int, day_monday int"), "id"
    )
    assert joined_df.columns == ["id", "day_MONDAY_x", "day_monday_y"]


def test_rejects_suffixed_name_that_collides_with_existing_column(table):
    with pytest.raises(ValueError, match="dpd"):
        joins.left_join(
            table("id int, dpd int, dpd_x int"), table("id int, dpd int"), "id"
        )


def test_attach_label_keeps_only_rows_with_labelled_parent(table):
    child_df = table("id int, loan int", (1, 10), (1, 11), (2, 20), (3, 30), (None, 40))
    parent_df = table(
        "id int, label int, other int", (1, 1, 0), (2, None, 0), (None, 0, 0)
    )
    assert rows(joins.attach_label(child_df, parent_df, "id", "label")) == [
        (1, 10, 1),
        (1, 11, 1),
    ]


def test_feature_join_fills_missing_values_on_both_sides(table):
    base_df = table("id int, own double, label int", (1, math.nan, None), (2, 5.0, 1))
    enriched_df = joins.join_and_fill_features(
        base_df, [table("id int, extra int", (2, 7), (3, 8))], "id", exclude=["label"]
    )
    assert rows(enriched_df) == [(1, 0.0, None, 0), (2, 5.0, 1, 7)]


def test_filter_by_keys_does_not_fan_out_or_deduplicate_rows(table):
    payments_df = table("amount int, id int", (5, 1), (5, 1), (6, 2), (7, None))
    assert rows(
        joins.filter_by_keys(payments_df, table("id int", 1, 1, None), "id")
    ) == [(5, 1), (5, 1)]


def test_inner_join_keeps_only_matching_keys(table):
    assert rows(
        joins.inner_join(
            table("id int", 1, 2), table("id int, v int", (2, 5), (3, 6)), "id"
        )
    ) == [(2, 5)]


@pytest.fixture
def sides(table):
    return table("id int", 1, 2, 2, 3, 10, None), table("id int", 3, 4, None), "id"


def test_key_sets_ignore_duplicates_and_nulls(sides):
    assert rows(keys.distinct_keys(sides[0], "id")) == [(1,), (2,), (3,), (10,)]
    assert rows(keys.common_keys(*sides)) == [(3,)]
    assert rows(keys.missing_keys(*sides)) == [(1,), (2,), (10,)]
    assert rows(keys.orphan_keys(*sides)) == [(1, 1), (2, 2), (10, 1)]


def test_coverage_counts_all_keys_and_limits_examples(sides):
    assert rows(keys.key_coverage(*sides, examples=2)) == [
        ("left_only", 3, 2, "1,2"),
        ("right_only", 1, 1, "4"),
    ]
    assert rows(keys.relation_coverage(*sides)) == [(1, 1, 3, 1, 4, 1)]
