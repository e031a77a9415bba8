"""Grouped aggregates: ``min``, ``max``, ``mean``, ``median``, ``sum``, ``count`` and ``nunique``.

Rows with a missing key are dropped, null and NaN values are ignored, and an empty sum is 0. Partial aggregation
runs before the shuffle, so a hot key shuffles one row per task. Only the median needs all of a group's
values; groups too large for one task fall back to a distributed sort.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import nan_to_null_exprs, quoted
from riskloom.operators.columns import as_double, require_columns, unpivot_columns
from riskloom.operators.ordering import running_total
from riskloom.runtime.scratch import materialize

# Maximum group size for Spark's built-in median, which buffers a group's values in memory.
MAX_BUFFERED_ROWS = 100_000
# Maximum number of large-group keys to broadcast. Above this, all groups use the sort-based median.
MAX_BROADCAST_KEYS = 1_000_000

_FUNCTIONS = {
    "min": "min({})",
    "max": "max({})",
    "mean": "avg({})",
    "median": "median({})",
    "sum": "coalesce(sum({}), 0)",
    "count": "count({})",
    "nunique": "count(DISTINCT {})",
}
_COUNTS = ("count", "nunique")


def _drop_missing_keys(df: DataFrame, key: str) -> DataFrame:
    return df.filter(f"{nan_to_null_exprs(df)[key]} IS NOT NULL")


def _aggregate(
    df: DataFrame, key: str, aggs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    value_exprs = nan_to_null_exprs(df)
    return df.groupBy(quoted(key)).agg(
        *(
            F.expr(f"{_FUNCTIONS[fn].format(value_exprs[col])} AS {quoted(name)}")
            for name, (col, fn) in aggs.items()
        )
    )


def _sorted_medians(
    df: DataFrame, key: str, aggs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Compute medians for groups of any size using one running total over all groups' sorted value counts.

    Sentinel rows before and after a group each subtract its size, and each value adds twice its count. The total
    therefore returns to 0 between groups, and within a group it crosses 0 at the middle value or values.
    """
    group_cols = [quoted(key), "column_name"]
    unpivoted_df = unpivot_columns(
        df, sorted({col for col, _ in aggs.values()}), "double", keep=[key]
    )
    counts_df = unpivoted_df.groupBy(*group_cols, "value").agg(
        F.count("value").alias("n")
    )
    sizes_df = counts_df.groupBy(*group_cols).agg(F.sum("n").alias("n"))
    steps_df = counts_df.selectExpr(
        *group_cols, "1 AS part", "value", "2 * n AS step"
    ).union(sizes_df.selectExpr(*group_cols, "explode(array(0, 2))", "NULL", "-n"))
    running_total_df = running_total(
        steps_df, "step", [*group_cols, "part", "value"], name="total"
    )
    middle_values_df = running_total_df.filter("total - step <= 0 AND 0 <= total")
    return middle_values_df.groupBy(quoted(key)).agg(
        *(
            F.avg(F.when(F.col("column_name") == col, F.col("value"))).alias(name)
            for name, (col, _) in aggs.items()
        )
    )


def _medians(
    df: DataFrame, key: str, aggs: Mapping[str, tuple[str, str]], sizes_df: DataFrame
) -> DataFrame:
    """Compute exact medians with Spark's built-in median for small groups and a distributed sort for large ones."""
    large_keys_df = sizes_df.filter(f"_size > {MAX_BUFFERED_ROWS}").select(quoted(key))
    n_large_groups = large_keys_df.count()
    if n_large_groups == 0:
        return _aggregate(df, key, aggs)
    if n_large_groups > MAX_BROADCAST_KEYS:
        return _sorted_medians(df, key, aggs)
    large_keys_df = F.broadcast(materialize(large_keys_df))
    small_group_medians_df = _aggregate(
        df.join(large_keys_df, key, "left_anti"), key, aggs
    )
    return small_group_medians_df.union(
        _sorted_medians(df.join(large_keys_df, key, "left_semi"), key, aggs)
    )


def aggregate_named(df: DataFrame, key: str, /, **aggs: tuple[str, str]) -> DataFrame:
    """Group by ``key`` and compute named aggregations given as ``name=(column, function)``.

    Medians take two passes: the first materializes group sizes and other aggregates; the second computes the medians.
    """
    require_columns(df.columns, [key, *(col for col, _ in aggs.values())])
    if unknown_functions := {fn for _, fn in aggs.values()} - set(_FUNCTIONS):
        raise ValueError(
            f"Unknown aggregate function {', '.join(sorted(unknown_functions))}"
        )
    valid_df = _drop_missing_keys(df, key)
    median_aggs = {name: agg for name, agg in aggs.items() if agg[1] == "median"}
    other_aggs = {name: agg for name, agg in aggs.items() if name not in median_aggs}
    if not median_aggs:
        return _aggregate(valid_df, key, other_aggs)
    summary_df = materialize(
        _aggregate(valid_df, key, other_aggs | {"_size": (key, "count")})
    )
    medians_df = _medians(valid_df, key, median_aggs, summary_df)
    return (summary_df.join(medians_df, key) if other_aggs else medians_df).selectExpr(
        *map(quoted, [key, *aggs])
    )


def aggregate_columns(df: DataFrame, key: str, spec: Mapping[str, str]) -> DataFrame:
    """Apply one aggregate function per column, preserving the column names."""
    return aggregate_named(df, key, **{col: (col, fn) for col, fn in spec.items()})


def spec_features(spec: Mapping[str, Sequence[str]]) -> dict[str, tuple[str, str]]:
    """Expand an aggregation spec into a mapping from ``<column>_<function>`` to ``(column, function)``."""
    return {
        f"{col}_{fn}": (col, fn) for col, functions in spec.items() for fn in functions
    }


def aggregate_by_spec(
    df: DataFrame, key: str, spec: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Compute several aggregates per column, named ``<column>_<function>``. All but counts are cast to double.

    Columns missing from ``df`` are skipped. If none remain, return an empty DataFrame with only the key column.
    """
    features = spec_features(
        {col: functions for col, functions in spec.items() if col in df.columns}
    )
    if not features:
        return df.select(quoted(key)).filter("false")
    double_cols = [name for name, (_, fn) in features.items() if fn not in _COUNTS]
    return as_double(aggregate_named(df, key, **features), double_cols)


def group_median(df: DataFrame, key: str, cols: Sequence[str]) -> DataFrame:
    """Compute each column's exact median per group, averaging the two middle values for an even count."""
    return aggregate_columns(df, key, dict.fromkeys(cols, "median"))


def group_nunique(df: DataFrame, key: str, col: str) -> DataFrame:
    """Compute a column's exact distinct count per group, ignoring missing values."""
    return aggregate_columns(df, key, {col: "nunique"})


def group_count_if(df: DataFrame, key: str, col: str, predicate: Column) -> DataFrame:
    """Count non-missing ``col`` values (``n_present``) and rows matching ``predicate`` (``n_matching``) per group."""
    grouped = _drop_missing_keys(df, key).groupBy(quoted(key))
    return grouped.agg(
        F.expr(f"count({nan_to_null_exprs(df)[col]}) AS n_present"),
        F.count_if(predicate).alias("n_matching"),
    )


def group_share(df: DataFrame, key: str, predicate: Column) -> DataFrame:
    """Compute the fraction of rows matching ``predicate`` per group as ``share``, with ``n_rows`` and ``n_matching``."""
    counts_df = group_count_if(df, key, key, predicate).withColumnRenamed(
        "n_present", "n_rows"
    )
    return counts_df.withColumn("share", F.col("n_matching") / F.col("n_rows"))
