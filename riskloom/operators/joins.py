"""Single-key joins between a base table and its lookup tables. Null keys never match.

No broadcast hints are used, because every lookup table grows with the data. Spark broadcasts a side if its
runtime size is small enough, and otherwise splits skewed partitions. Skew join optimization only applies
when both sides are read directly from the join's shuffle, so lookups are not deduplicated before the join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import quoted
from riskloom.operators.columns import drop_missing_rows, numeric_columns
from riskloom.operators.impute import fill_constant


def _join(left: DataFrame, right: DataFrame, key: str, how: str) -> DataFrame:
    """Join on ``key``, preserving column order. Overlapping non-key names (case-insensitive) get ``_x`` and ``_y``."""
    overlap = set(map(str.lower, left.columns)) & set(map(str.lower, right.columns)) - {
        key.lower()
    }
    left_cols = [
        f"{name}_x" if name.lower() in overlap else name for name in left.columns
    ]
    right_cols = [
        f"{name}_y" if name.lower() in overlap else name for name in right.columns
    ]
    output_cols = [*left_cols, *(name for name in right_cols if name != key)]
    if len(set(map(str.lower, output_cols))) < len(output_cols):
        raise ValueError(
            f"The suffixes _x and _y cannot keep {', '.join(sorted(overlap))} apart"
        )
    return (
        left.toDF(*left_cols)
        .join(right.toDF(*right_cols), key, how)
        .selectExpr(*map(quoted, output_cols))
    )


def left_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left-join on ``key``, suffixing overlapping column names with ``_x`` and ``_y``."""
    return _join(left, right, key, "left")


def inner_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Inner-join on ``key``, suffixing overlapping column names with ``_x`` and ``_y``."""
    return _join(left, right, key, "inner")


def join_with_suffixes(
    base_df: DataFrame, lookup_dfs: Sequence[DataFrame], key: str
) -> DataFrame:
    """Left-join each lookup table in order. The joins share a partitioning, so ``base_df`` is shuffled only once."""
    for lookup_df in lookup_dfs:
        base_df = left_join(base_df, lookup_df, key)
    return base_df


def attach_label(
    child_df: DataFrame, labels_df: DataFrame, key: str, label: str
) -> DataFrame:
    """Join each parent's label onto its child rows, dropping rows without a label."""
    return inner_join(
        child_df,
        drop_missing_rows(labels_df.select(quoted(key), quoted(label)), [label]),
        key,
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key exists in ``keys_df``. The semi join neither adds nor removes duplicates."""
    return df.join(keys_df.select(quoted(key)), key, "left_semi").selectExpr(
        *map(quoted, df.columns)
    )


def join_and_fill_features(
    base_df: DataFrame,
    feature_dfs: Sequence[DataFrame],
    key: str,
    fill_value: float = 0,
    exclude: Sequence[str] = (),
) -> DataFrame:
    """Left-join feature tables, then fill missing values in all numeric columns except ``key`` and ``exclude``."""
    joined_df = join_with_suffixes(base_df, feature_dfs, key)
    return fill_constant(
        joined_df, fill_value, numeric_columns(joined_df, exclude=[key, *exclude])
    )
