"""Key coverage and referential integrity checks. Key sets stay distributed; only counts and examples are collected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import quoted
from riskloom.operators.columns import union_tables


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys."""
    return df.select(quoted(key)).dropna().distinct()


def key_counts(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the row counts ``n_left`` and ``n_right`` for every key in either table, including null.

    Uses a single aggregation instead of a join, so hot keys are partially aggregated before the shuffle.
    """
    union_df = left.selectExpr(quoted(key), "true AS is_left").union(
        right.selectExpr(quoted(key), "false")
    )
    return union_df.groupBy(quoted(key)).agg(
        F.expr("count_if(is_left) AS n_left"),
        F.expr("count_if(NOT is_left) AS n_right"),
    )


def _filter_key_counts(
    left: DataFrame, right: DataFrame, key: str, condition: str
) -> DataFrame:
    return key_counts(left, right, key).filter(
        f"{quoted(key)} IS NOT NULL AND {condition}"
    )


def common_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys present in both tables."""
    return _filter_key_counts(left, right, key, "n_left > 0 AND n_right > 0").select(
        quoted(key)
    )


def missing_keys(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return the distinct keys present in ``left`` but not in ``right``."""
    return _filter_key_counts(left, right, key, "n_left > 0 AND n_right = 0").select(
        quoted(key)
    )


def orphan_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return each child ``key_value`` missing from the parent table, with its row count ``n_rows``."""
    return _filter_key_counts(child, parent, key, "n_right = 0").selectExpr(
        f"{quoted(key)} AS key_value", "n_left AS n_rows"
    )


def key_coverage(
    left: DataFrame,
    right: DataFrame,
    key: str,
    examples: int = 10,
    sides: tuple[str, str] = ("left_only", "right_only"),
) -> DataFrame:
    """Count the unmatched keys on each ``side`` and list the smallest ones as examples."""

    def summarize(condition: str) -> DataFrame:
        unmatched_df = _filter_key_counts(left, right, key, condition).selectExpr(
            f"{quoted(key)} AS id"
        )
        count_df = unmatched_df.selectExpr("count(*) AS n_ids")
        examples_df = unmatched_df.orderBy("id").limit(examples)
        return count_df.unionByName(examples_df, allowMissingColumns=True).selectExpr(
            "max(n_ids) AS n_ids",
            "int(count(id)) AS n_examples",
            "array_join(CAST(sort_array(collect_list(id)) AS array<string>), ',') AS examples",
        )

    conditions = ("n_left > 0 AND n_right = 0", "n_left = 0 AND n_right > 0")
    return union_tables(dict(zip(sides, map(summarize, conditions))), "side")


def relation_coverage(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return one row counting common, parent-only and child-only keys, and matched, orphan and null-key child rows."""
    counts_df = key_counts(child, parent, key).selectExpr(
        f"{quoted(key)} IS NOT NULL AS has_key",
        "n_left AS n_child",
        "n_right > 0 AS in_parent",
    )
    return counts_df.selectExpr(
        "count_if(has_key AND in_parent AND n_child > 0) AS common_keys",
        "count_if(has_key AND n_child = 0) AS parent_only_keys",
        "count_if(has_key AND NOT in_parent) AS child_only_keys",
        "coalesce(sum(n_child) FILTER (WHERE has_key AND in_parent), 0) AS matched_rows",
        "coalesce(sum(n_child) FILTER (WHERE has_key AND NOT in_parent), 0) AS orphan_rows",
        "coalesce(sum(n_child) FILTER (WHERE NOT has_key), 0) AS null_key_rows",
    )
