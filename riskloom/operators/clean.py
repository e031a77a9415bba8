"""Standard cleaning for raw tables: drop sparse columns and impute missing values in the rest."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import inline_rows, literal, nan_to_null_exprs
from riskloom.operators.columns import drop_columns, numeric_columns
from riskloom.operators.fitted import FittedStep
from riskloom.operators.impute import Imputer, Strategy, fit_imputer
from riskloom.operators.profile import null_ratios, total_nulls

# A column is sparse if its missing ratio is strictly above this threshold.
SPARSE_THRESHOLD = 0.3


def _find_sparse_columns(
    df: DataFrame, threshold: float, keep: Collection[str]
) -> tuple[list[str], dict[str, int]]:
    """Return the sparse columns not listed in ``keep``, and the missing value count of every column."""
    null_stats = null_ratios(df).collect()
    sparse_cols = [
        row.column_name
        for row in null_stats
        if row.n_missing and row.missing_ratio > threshold
    ]
    return [name for name in sparse_cols if name not in keep], {
        row.column_name: row.n_missing for row in null_stats
    }


def drop_sparse_columns(
    df: DataFrame, threshold: float = SPARSE_THRESHOLD, keep: Collection[str] = ()
) -> DataFrame:
    """Drop columns whose missing ratio is strictly above ``threshold``, except those in ``keep``."""
    sparse_cols, _ = _find_sparse_columns(df, threshold, keep)
    return drop_columns(df, sparse_cols)


def count_cells_to_fill(
    df: DataFrame, threshold: float = SPARSE_THRESHOLD, exclude: Sequence[str] = ()
) -> DataFrame:
    """Return one row with ``n_cells``, ``missing_cells`` and the ``cells_to_fill`` after dropping sparse columns."""
    should_impute = (F.col("missing_ratio") <= threshold) & ~F.col("column_name").isin(
        list(exclude)
    )
    return total_nulls(df, cells_to_fill=should_impute)


@dataclass
class Cleaner(FittedStep):
    """Fitted step that drops sparse columns and imputes the rest. Stores per-column missing counts from fit time."""

    dropped: Sequence[str]
    imputer: Imputer
    missing: Mapping[str, int]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.imputer.transform(drop_columns(dataset, self.dropped, strict=False))

    def report(self, cleaned_df: DataFrame) -> DataFrame:
        """Report how each original column was cleaned, with its row count, missing count and sum in ``cleaned_df``."""
        value_exprs = nan_to_null_exprs(cleaned_df)
        numeric_cols = numeric_columns(cleaned_df)

        def build_report_row(name: str) -> dict[str, str]:
            is_kept = name not in self.dropped
            fill_value = self.imputer.fills.get(name)
            return {
                "column_name": literal(name),
                "n_rows": "count(*)",
                "missing_before": f"bigint({self.missing[name]})",
                "kept": literal(is_kept),
                "fill_number": f"double({literal(fill_value if name in numeric_cols else None)})",
                "fill_text": f"string({literal(None if name in numeric_cols else fill_value)})",
                "missing_after": (
                    f"count(*) - count({value_exprs[name]})"
                    if is_kept
                    else "bigint(NULL)"
                ),
                "sum_after": (
                    f"sum(double({value_exprs[name]}))"
                    if name in numeric_cols
                    else "double(NULL)"
                ),
            }

        return cleaned_df.selectExpr(inline_rows(map(build_report_row, self.missing)))


def fit_cleaner(
    df: DataFrame,
    strategy: Strategy,
    exclude: Collection[str] = (),
    keep: Collection[str] = (),
    threshold: float = SPARSE_THRESHOLD,
) -> Cleaner:
    """Find sparse columns to drop and fit an imputer on the rest, using ``strategy`` for numbers and mode for strings.

    Columns in ``exclude``, such as IDs, are left unchanged. Columns in ``keep`` are imputed even if they are sparse.
    """
    sparse_cols, missing_counts = _find_sparse_columns(df, threshold, [*exclude, *keep])
    return Cleaner(
        sparse_cols,
        fit_imputer(df, strategy, exclude=[*exclude, *sparse_cols]),
        missing_counts,
    )
