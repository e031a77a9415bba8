"""Helpers to select, drop, align and reshape columns. None of them triggers a shuffle or a Spark job."""

from collections.abc import Collection, Iterable, Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

from riskloom.functions.sql import Scalar, array_of, literal, nan_to_null_exprs, quoted

# Column metadata key that stores a feature's exact name.
FEATURE_NAME = "feature_name"


def _columns_of_type(
    df: DataFrame, dtype: type[DataType], exclude: Collection[str]
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, dtype) and field.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return _columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the string column names in schema order."""
    return _columns_of_type(df, StringType, exclude)


def feature_columns(df: DataFrame, exclude: Collection[str] = ()) -> dict[str, str]:
    """Map each feature's exact name to its column name, in schema order.

    The names match unless Spark cannot use the exact name, for example when two features differ only by case.
    """
    return {
        field.metadata.get(FEATURE_NAME, field.name): field.name
        for field in df.schema
        if field.name not in exclude
    }


def require_columns(
    available: Collection[str], required: Iterable[str], table_name: str = "The table"
) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing_cols = [name for name in required if name not in available]
    if missing_cols:
        raise ValueError(f"{table_name} has no column {', '.join(missing_cols)}")


def keep_columns(
    df: DataFrame, keys: Sequence[str], features: Sequence[str] = ()
) -> DataFrame:
    """Select the keys followed by the features, in the given order."""
    column_mapping = feature_columns(df)
    require_columns(column_mapping, [*keys, *features])
    return df.selectExpr(*(quoted(column_mapping[name]) for name in [*keys, *features]))


def drop_columns(
    df: DataFrame, cols: Collection[str], strict: bool = True
) -> DataFrame:
    """Drop columns by exact name. Unknown names raise an error if ``strict`` and are ignored otherwise."""
    if strict:
        require_columns(df.columns, cols)
    return df.selectExpr(*(quoted(name) for name in df.columns if name not in cols))


def select_by_type(
    df: DataFrame, column_type: Literal["numeric", "text"], keys: Sequence[str] = ()
) -> DataFrame:
    """Select the keys followed by the remaining numeric or string columns."""
    selector = {"numeric": numeric_columns, "text": text_columns}[column_type]
    return df.selectExpr(*map(quoted, [*keys, *selector(df, keys)]))


def select_by_name(
    df: DataFrame, substrings: Collection[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Select the keys followed by the other columns whose names contain any of ``substrings`` (case-sensitive)."""
    matching_cols = [
        name
        for name in df.columns
        if name not in keys and any(substr in name for substr in substrings)
    ]
    return df.selectExpr(*map(quoted, [*keys, *matching_cols]))


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace columns with SQL expressions in a single projection, preserving column order."""
    require_columns(df.columns, expressions)
    return df.selectExpr(
        *(
            (
                f"{expressions[name]} AS {quoted(name)}"
                if name in expressions
                else quoted(name)
            )
            for name in df.columns
        )
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN values with null."""
    return replace_columns(df, nan_to_null_exprs(df))


def as_double(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Cast the given columns to double."""
    return replace_columns(df, {name: f"double({quoted(name)})" for name in cols})


def drop_missing_rows(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop rows where any of the given columns is null or NaN."""
    return df.dropna(subset=[quoted(name) for name in subset])


def split_features_label(
    df: DataFrame, keys: Sequence[str], label: str
) -> tuple[DataFrame, list[str]]:
    """Return ``df`` reordered as keys, label and features (all other columns), along with the feature column names."""
    features = [name for name in df.columns if name not in (*keys, label)]
    return df.selectExpr(*map(quoted, [*keys, label, *features])), features


def align_schema(df: DataFrame, like: DataFrame, fill_value: Scalar = 0) -> DataFrame:
    """Match the columns and column order of ``like``, filling missing columns with ``fill_value`` and dropping extras."""
    source_cols = feature_columns(df)
    target_types = dict(like.dtypes)
    select_exprs = [
        (
            quoted(source_cols[feature])
            if feature in source_cols
            else f"CAST({literal(fill_value)} AS {target_types[column]})"
        )
        for feature, column in feature_columns(like).items()
    ]
    return rename_features(df.selectExpr(*select_exprs), feature_columns(like))


def rename_features(df: DataFrame, column_mapping: Mapping[str, str]) -> DataFrame:
    """Rename all columns by position, using a feature-to-column mapping as returned by ``feature_columns``."""

    def with_feature_metadata(feature: str, column: str) -> Column | str:
        if feature == column:
            return quoted(column)
        return F.col(quoted(column)).alias(column, metadata={FEATURE_NAME: feature})

    return df.toDF(*column_mapping.values()).select(
        *(with_feature_metadata(*names) for names in column_mapping.items())
    )


def unpivot_columns(
    df: DataFrame, cols: Sequence[str], dtype: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``cols`` to long format with the ``keep`` columns, ``column_name`` and ``value``. NaN becomes null."""
    id_cols = [quoted(name) for name in keep]
    value_exprs = nan_to_null_exprs(df)
    name_array = array_of(map(literal, cols))
    value_array = array_of(f"CAST({value_exprs[name]} AS {dtype})" for name in cols)
    return df.selectExpr(
        *id_cols, f"posexplode({value_array}) AS (_position, _cell)"
    ).selectExpr(
        *id_cols,
        f"string({name_array}[_position]) AS column_name",
        f"CAST(_cell AS {dtype}) AS value",
    )


def union_tables(tables: Mapping[str | int, DataFrame], source_col: str) -> DataFrame:
    """Union tables by column name, prepending each table's name as ``source_col``. Missing columns are null."""
    tagged_dfs = [
        df.select(F.lit(name).alias(source_col), "*") for name, df in tables.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
