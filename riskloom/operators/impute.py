"""Imputation of missing values (null or NaN) using global column statistics.

All columns are fitted together and imputed in a single projection. Columns with no observed values remain null.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import Scalar, literal, nan_to_null_exprs
from riskloom.operators.columns import (
    numeric_columns,
    replace_columns,
    require_columns,
    text_columns,
    unpivot_columns,
)
from riskloom.operators.fitted import FittedStep
from riskloom.operators.order_statistics import exact_medians
from riskloom.runtime.concurrency import run_concurrently

# The name of a column statistic, or a numeric constant.
Strategy = Literal["mean", "median", "mode", "min", "max"] | int | float

_AGGREGATES = {
    # Clamp to [min, max] so floating-point error cannot shift the mean of a constant column.
    "mean": "least(greatest(avg(double({0})), min({0})), max({0}))",
    "min": "min({0})",
    "max": "max({0})",
}


@dataclass
class Imputer(FittedStep):
    """Fills missing values per column. ``fractional`` columns are cast to double to avoid truncating the fill value."""

    fills: Mapping[str, Scalar]
    fractional: Sequence[str] = ()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset.columns, self.fills)
        exprs = nan_to_null_exprs(dataset)
        exprs.update({name: f"double({exprs[name]})" for name in self.fractional})
        return replace_columns(
            dataset,
            {
                name: f"coalesce({exprs[name]}, {literal(value)})"
                for name, value in self.fills.items()
            },
        )


class FillRule(NamedTuple):
    """An imputation ``strategy`` for columns whose name contains ``name_part``."""

    name_part: str
    strategy: Strategy


def _compute_aggregates(
    df: DataFrame, statistics: Mapping[str, str]
) -> dict[str, Scalar]:
    exprs = nan_to_null_exprs(df)
    row = df.selectExpr(
        *(_AGGREGATES[stat].format(exprs[name]) for name, stat in statistics.items())
    ).first()
    return dict(zip(statistics, row))


def _compute_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, Scalar]:
    """Compute modes with one distributed count per data type; Spark's ``mode`` would buffer the values in one task."""
    modes = dict.fromkeys(cols)
    dtypes = dict(df.dtypes)
    for dtype in {dtypes[name] for name in cols}:
        long_df = unpivot_columns(
            df, [col for col in cols if dtypes[col] == dtype], dtype
        ).filter("value IS NOT NULL")
        counts_df = long_df.groupBy("column_name", "value").agg(
            F.count("*").alias("n_rows")
        )
        modes.update(
            counts_df.groupBy("column_name")
            .agg(F.expr("min(struct(-n_rows, value)).value"))
            .collect()
        )
    return modes


def fit_fills(
    df: DataFrame, strategies: Mapping[str, Strategy], reusable: bool = True
) -> Imputer:
    """Fit an imputer with a separate strategy for each column.

    Set ``reusable=False`` if it will only be applied to ``df``, to skip medians for columns with no missing values.
    """
    require_columns(df.columns, strategies)
    unknown = {stat for stat in strategies.values() if isinstance(stat, str)} - {
        "median",
        "mode",
        *_AGGREGATES,
    }
    if unknown:
        raise ValueError(f"Unknown fill strategy {', '.join(sorted(unknown))}")

    def cols_for(*stats: str) -> dict[str, str]:
        return {
            name: strategy for name, strategy in strategies.items() if strategy in stats
        }

    median_fn = partial(exact_medians, only_with_gaps=not reusable)
    jobs = [
        (_compute_aggregates, cols_for(*_AGGREGATES)),
        (median_fn, [*cols_for("median")]),
        (_compute_modes, [*cols_for("mode")]),
    ]
    fill_values = dict(strategies)
    for fitted_values in run_concurrently(
        df.sparkSession, *(partial(fit, df, cols) for fit, cols in jobs if cols)
    ):
        fill_values.update(fitted_values)
    return Imputer(fill_values, fractional=[*cols_for("mean", "median")])


def fit_imputer(
    train_df: DataFrame,
    strategy: Strategy = "median",
    exclude: Collection[str] = (),
    reusable: bool = True,
) -> Imputer:
    """Fit an imputer that uses ``strategy`` for numeric columns and the mode for string columns."""
    numeric_strategies = dict.fromkeys(numeric_columns(train_df, exclude), strategy)
    return fit_fills(
        train_df,
        numeric_strategies | dict.fromkeys(text_columns(train_df, exclude), "mode"),
        reusable,
    )


def _impute(df: DataFrame, strategies: Mapping[str, Strategy]) -> DataFrame:
    return fit_fills(df, strategies, reusable=False).transform(df)


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Impute numeric columns with their mean."""
    return _impute(df, dict.fromkeys(cols, "mean"))


def impute_median(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Impute numeric columns with their exact median."""
    return _impute(df, dict.fromkeys(cols, "median"))


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Impute columns with their mode. Ties resolve to the smallest value."""
    return _impute(df, dict.fromkeys(cols, "mode"))


def impute_extreme(
    df: DataFrame, max_cols: Sequence[str] = (), min_cols: Sequence[str] = ()
) -> DataFrame:
    """Impute ``max_cols`` with the column maximum and ``min_cols`` with the column minimum."""
    return _impute(df, dict.fromkeys(max_cols, "max") | dict.fromkeys(min_cols, "min"))


def fill_constant(
    df: DataFrame, value: float | str = 0, cols: Sequence[str] | None = None
) -> DataFrame:
    """Fill missing values with a constant. ``cols`` defaults to all numeric or string columns, matching its type."""
    if cols is None:
        cols = text_columns(df) if isinstance(value, str) else numeric_columns(df)
    return Imputer(dict.fromkeys(cols, value)).transform(df)


def fit_rules(
    df: DataFrame,
    rules: Sequence[FillRule],
    exclude: Collection[str] = (),
    reusable: bool = True,
) -> Imputer:
    """Fit an imputer using the first rule matching each numeric column's name; unmatched columns get no fill value."""
    cols = numeric_columns(df, exclude)
    matches = {
        name: [rule.strategy for rule in rules if rule.name_part in name]
        for name in cols
    }
    imputer = fit_fills(
        df,
        {name: strategies[0] for name, strategies in matches.items() if strategies},
        reusable,
    )
    return Imputer({**dict.fromkeys(cols), **imputer.fills}, imputer.fractional)


def impute_by_rules(
    df: DataFrame, rules: Sequence[FillRule], exclude: Collection[str] = ()
) -> DataFrame:
    """Impute each numeric column using the first rule matching its name; with no match, missing values stay null."""
    return fit_rules(df, rules, exclude, reusable=False).transform(df)
