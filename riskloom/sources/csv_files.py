"""Read and write CSV files with a header, in the spreadsheet and pandas dialect (quotes escaped by doubling)."""

import json
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.functions.csv_text import (
    ends_inside_quotes,
    is_missing_token,
    parse_field,
    infer_field_type,
)
from riskloom.functions.sql import quoted
from riskloom.operators.columns import (
    feature_columns,
    keep_columns,
    rename_features,
    nan_to_null,
    text_columns,
    unpivot_columns,
)
from riskloom.operators.ordering import with_row_number
from riskloom.runtime.filesystem import exists, read_text, write_text

# JSON sidecar file that maps column headers to original feature names. Written only when they differ.
FEATURE_NAMES_FILE = "_feature_names.json"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # If unset, this defaults to the NUL character, which would then be dropped from quoted text.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _build_strict_reader(spark: SparkSession, multiline: bool) -> DataFrameReader:
    """Build a reader that fails on malformed records and on headers that don't match the schema."""
    return spark.read.options(
        **_CSV_OPTIONS, multiLine=multiline, mode="FAILFAST", enforceSchema=False
    )


def _any_line_matches(spark: SparkSession, path: str, condition: Column) -> bool:
    """Return whether any line's ``value`` matches ``condition``. The scan is parallel regardless of file count."""
    return spark.read.text(path).where(condition).count() > 0


def read_csv_text(
    spark: SparkSession,
    path: str,
    names: Sequence[str] | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read every column as a string. If ``names`` is given, each file's header must match it.

    Files are split across tasks unless a field contains a line break, in which case each file is read by one task.
    ``multiline=True`` skips the line break scan and never splits files; ``multiline=False`` raises on a line break.
    """
    is_multiline = multiline or _any_line_matches(
        spark, path, ends_inside_quotes(F.col("value"))
    )
    if is_multiline and multiline is False:
        raise ValueError(
            f"{path} has a line break inside a field, where one record per line was expected"
        )
    schema = (
        None
        if names is None
        else StructType([StructField(name, StringType()) for name in names])
    )
    return _build_strict_reader(spark, is_multiline).csv(path, schema)


def infer_types(raw_df: DataFrame, cols: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type (``bigint``, ``double`` or ``string``) that fits all values of each column."""
    if not cols:
        return {}
    field_types = (
        unpivot_columns(raw_df, cols, "string")
        .select("column_name", infer_field_type(F.col("value")))
        .distinct()
        .collect()
    )
    return {
        name: max(
            (dtype for column, dtype in field_types if column == name), default="double"
        )
        for name in cols
    }


def apply_types(raw_df: DataFrame, known: Mapping[str, str] | None = None) -> DataFrame:
    """Convert missing-value tokens to null and cast each column to its ``known`` or inferred type.

    A value that cannot be cast fails the job instead of silently becoming null.
    """
    known = known or {}
    types = {
        **known,
        **infer_types(raw_df, [name for name in raw_df.columns if name not in known]),
    }
    return raw_df.select(
        *(_cast_or_fail(name, types[name]).alias(name) for name in raw_df.columns)
    )


def _cast_or_fail(name: str, dtype: str) -> Column:
    field = F.col(quoted(name))
    cast_attempts = [
        (
            parse_field(field, dtype)
            if dtype in ("bigint", "double")
            else field.try_cast(dtype)
        )
    ]
    if dtype == "bigint":
        # pandas writes integers as floats (e.g. 2.0) when the column contains nulls.
        cast_attempts.append(
            parse_field(F.regexp_replace(field, r"[.]0* *\z", ""), dtype)
        )
    cast_error = F.raise_error(
        F.concat(F.lit(f"Column {name} holds a value that is no {dtype}: "), field)
    )
    return F.when(~is_missing_token(field), F.coalesce(*cast_attempts, cast_error))


def read_csv(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str] | None = None,
    multiline: bool | None = None,
    known: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a CSV file or directory using ``schema`` (column name to type), or infer the types from all values.

    Integer columns with nulls are inferred as double, which loses precision on large IDs, so pass their types in
    ``known``. Original feature names saved by ``write_csv`` are restored.
    """
    raw_df = read_csv_text(
        spark, path, None if schema is None else list(schema), multiline
    )
    sidecar_path = f"{path}/{FEATURE_NAMES_FILE}"
    feature_names = (
        json.loads(read_text(spark, sidecar_path))
        if exists(spark, sidecar_path)
        else {}
    )
    return rename_features(
        apply_types(raw_df, schema or known),
        {feature_names.get(name, name): name for name in raw_df.columns},
    )


def read_columns(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    multiline: bool | None = None,
    known: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read only ``columns``, using their ``known`` or inferred types. Other columns are never cast."""
    return apply_types(
        keep_columns(read_csv_text(spark, path, multiline=multiline), columns), known
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with a directory of CSV files and return a DataFrame that reads them back.

    Null and NaN are written as empty fields, and all strings round-trip, including the empty string and ``NA``.
    Single-column tables write null as ``NA`` instead, because readers skip blank lines. The returned DataFrame is
    lazy. Files with string columns are scanned for embedded line breaks and split across tasks if there are none.
    """
    spark = df.sparkSession
    is_single_column = len(df.columns) == 1
    nan_to_null(df).write.mode("overwrite").options(
        **_CSV_OPTIONS, nullValue="NA" if is_single_column else ""
    ).csv(path)
    if feature_names := {
        column: feature
        for feature, column in feature_columns(df).items()
        if column != feature
    }:
        write_text(spark, f"{path}/{FEATURE_NAMES_FILE}", json.dumps(feature_names))
    multiline = not "".join(df.columns).isprintable()
    if text_columns(df):
        # Reading line by line would also strip a leading byte order mark (BOM) from any record.
        needs_multiline = ends_inside_quotes(F.col("value")) | F.col(
            "value"
        ).startswith("\ufeff")
        multiline = (
            multiline
            or is_single_column
            or _any_line_matches(spark, path, needs_multiline)
        )
    # The parser maps unquoted empty fields to nullValue. A unique sentinel keeps "" distinct from null.
    return _build_strict_reader(spark, multiline).csv(
        path, df.schema, nullValue="NA" if is_single_column else uuid.uuid4().hex
    )


def write_csv_indexed(
    df: DataFrame, path: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Like ``write_csv``, but prepend a zero-based ``row_index`` column ordered by ``order_by``."""
    indexed_df = with_row_number(nan_to_null(df), order_by, "row_index")
    return write_csv(indexed_df.select("row_index", *map(quoted, df.columns)), path)


def write_predictions(
    predictions: DataFrame, path: str, key: str, score_col: str = "probability"
) -> DataFrame:
    """Write the key and score columns as CSV, renaming the score to ``target``."""
    return write_csv(predictions.select(key, F.col(score_col).alias("target")), path)
