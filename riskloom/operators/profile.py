"""Column-level data profiling. Each profile scans the table once, regardless of the number of columns.

Broadcasts and unpartitioned windows are only used on data with one row per column or class.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql import inline_rows, literal, nan_to_null_exprs, quoted
from riskloom.operators.columns import union_tables, text_columns, unpivot_columns
from riskloom.operators.ordering import with_row_number

# A sketch with 2 ** 14 registers takes 8 KB and has a standard error of 0.8%.
_HLL_PRECISION_BITS = 14


def describe_columns(
    df: DataFrame,
    cols: Sequence[str],
    build_metrics: Callable[[str, str], Mapping[str, str]],
) -> DataFrame:
    """Return one row per column with its ``column_name`` and the SQL aggregates from ``build_metrics(name, expr)``.

    ``expr`` is the column's SQL expression with NaN converted to null.
    """
    if not cols:
        raise ValueError("There is no column to describe")
    exprs = nan_to_null_exprs(df)
    return df.selectExpr(
        inline_rows(
            {"column_name": literal(name), **build_metrics(name, exprs[name])}
            for name in cols
        )
    )


def schema_summary(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, total row count and count of non-null, non-NaN values."""
    dtypes = dict(df.dtypes)
    positions = {name: index for index, name in enumerate(dtypes)}
    return describe_columns(
        df,
        df.columns,
        lambda name, expr: {
            "column_index": literal(positions[name]),
            "data_type": literal(dtypes[name]),
            "n_rows": "count(*)",
            "n_present": f"count({expr})",
        },
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return the total row count ``n_rows`` and the missing value count ``n_missing`` for each column."""
    return describe_columns(
        df,
        df.columns,
        lambda _, expr: {
            "n_rows": "count(*)",
            "n_missing": f"count(*) - count({expr})",
        },
    )


def null_ratios(df: DataFrame) -> DataFrame:
    """Return ``null_counts`` with each column's ``missing_ratio``, which is null for an empty table."""
    return null_counts(df).selectExpr(
        "*", "try_divide(n_missing, n_rows) AS missing_ratio"
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Report the columns that have missing values, with a ``missing_rank`` by descending missing count."""
    rank_window = Window.orderBy(F.desc("n_missing"), "column_name")
    missing_df = null_ratios(df).filter("n_missing > 0").drop("n_rows")
    return missing_df.withColumn("missing_rank", F.row_number().over(rank_window))


def total_nulls(df: DataFrame, **subtotals: Column) -> DataFrame:
    """Return one row with the table's ``n_cells`` and ``missing_cells``.

    Each keyword argument is a predicate on ``null_ratios`` and adds a missing-cell subtotal for the matching columns.
    """
    aggs = (
        F.sum(F.when(cond, F.col("n_missing")).otherwise(0)).alias(name)
        for name, cond in subtotals.items()
    )
    return null_ratios(df).agg(
        F.sum("n_rows").alias("n_cells"),
        F.sum("n_missing").alias("missing_cells"),
        *aggs,
    )


def row_completeness(df: DataFrame) -> DataFrame:
    """Return one row with ``n_rows`` and ``complete_rows``, the number of rows with no missing values."""
    is_complete = " AND ".join(
        f"{expr} IS NOT NULL" for expr in nan_to_null_exprs(df).values()
    )
    return df.selectExpr(
        "count(*) AS n_rows", f"count_if({is_complete}) AS complete_rows"
    )


def value_ranges(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the total row count and the minimum, maximum and mean of each numeric column."""
    return describe_columns(
        df,
        cols,
        lambda _, expr: {
            "n_rows": "count(*)",
            "min_value": f"double(min({expr}))",
            "max_value": f"double(max({expr}))",
            "mean_value": f"double(avg({expr}))",
        },
    )


def category_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the row count ``n_rows`` per ``column_name`` and non-null ``value``, with values cast to string."""
    long_df = unpivot_columns(df, cols, "string").filter("value IS NOT NULL")
    return long_df.groupBy("column_name", "value").agg(F.count("*").alias("n_rows"))


def value_distribution(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return each value's row count, ``share`` of the column's non-null rows and ``value_rank`` by frequency.

    Ranking is distributed, so it scales to columns in which every value is unique.
    """
    ranked_df = with_row_number(
        category_counts(df, cols), ["column_name", F.desc("n_rows"), "value"], "place"
    )
    stats_df = ranked_df.groupBy("column_name").agg(
        F.sum("n_rows").alias("total"), F.min("place").alias("top")
    )
    return ranked_df.join(F.broadcast(stats_df), "column_name").selectExpr(
        "column_name",
        "value",
        "n_rows",
        "n_rows / total AS share",
        "place - top + 1 AS value_rank",
    )


def class_balance(df: DataFrame, label: str) -> DataFrame:
    """Return the row count, share and frequency rank of each class in ``label``."""
    counts_df = df.groupBy(quoted(label)).agg(F.count("*").alias("n_rows"))
    return counts_df.selectExpr(
        "*",
        "n_rows / sum(n_rows) OVER () AS share",
        f"row_number() OVER (ORDER BY n_rows DESC, {quoted(label)}) AS value_rank",
    )


def category_cardinality(df: DataFrame) -> DataFrame:
    """Return ``n_levels``, the exact number of distinct non-null values, for each string column."""
    cols = text_columns(df)
    counts_df = category_counts(df, cols)
    if not cols:
        return counts_df.selectExpr("column_name", "n_rows AS n_levels")
    return counts_df.selectExpr(
        inline_rows(
            {
                "column_name": literal(name),
                "n_levels": f"count_if(column_name = {literal(name)})",
            }
            for name in cols
        )
    )


def approx_cardinality(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return each column's exact ``n_present`` and a HyperLogLog estimate of its distinct count.

    Values are hashed first because the sketch ignores empty strings.
    """

    def build_metrics(_: str, expr: str) -> dict[str, str]:
        sketch = f"hll_sketch_agg(if({expr} IS NULL, NULL, xxhash64({expr})), {_HLL_PRECISION_BITS})"
        return {
            "n_present": f"count({expr})",
            "approx_distinct": f"hll_sketch_estimate({sketch})",
        }

    return describe_columns(df, cols, build_metrics)


def compare_categories(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compare the categories of each string column between the train and test sets.

    Returns each value's row count in both sets, its ``presence`` (``both``, ``train_only`` or ``test_only``),
    and whether it is the smallest value in each set, which drop-first encoding omits.
    """
    union_df = union_tables({"train": train_df, "test": test_df}, "_side")
    counts_df = (
        unpivot_columns(
            union_df,
            text_columns(union_df, exclude=["_side"]),
            "string",
            keep=["_side"],
        )
        .filter("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(
            *(
                F.expr(f"count_if(_side = '{side}') AS n_{side}")
                for side in ("train", "test")
            )
        )
    )
    min_values_df = counts_df.groupBy("column_name").agg(
        *(
            F.expr(f"min(value) FILTER (WHERE n_{side} > 0) AS smallest_{side}")
            for side in ("train", "test")
        )
    )
    return counts_df.join(F.broadcast(min_values_df), "column_name").selectExpr(
        *counts_df.columns,
        "CASE WHEN n_test = 0 THEN 'train_only' WHEN n_train = 0 THEN 'test_only' ELSE 'both' END AS presence",
        "value <=> smallest_train AS first_in_train",
        "value <=> smallest_test AS first_in_test",
    )
