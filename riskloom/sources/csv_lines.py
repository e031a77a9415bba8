"""Parse and validate incoming CSV stored as a table of ``line_id``, ``file_name``, ``line_no`` and ``raw_line``.

Each row is parsed independently, so parsing works the same in batch and streaming, regardless of file size.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.csv_text import (
    is_missing_token,
    parse_field,
    split_fields,
    infer_field_type,
    unquote,
)

LINE_COLUMNS = ("line_id", "file_name", "line_no", "raw_line")
SKIPPED, ACCEPTED = "skipped", "accepted"
ERROR_OUTCOMES = BAD_SHAPE, MISSING_ID, BAD_NUMBER = (
    "bad_shape",
    "missing_id",
    "bad_number",
)


def _with_column_evaluated_once(df: DataFrame, name: str, column: Column) -> DataFrame:
    """Add an expensive column through a generator so that filter pushdown doesn't re-evaluate it."""
    return df.withColumn(name, F.explode(F.array(column)))


def _with_fields(lines: DataFrame) -> DataFrame:
    return _with_column_evaluated_once(lines, "fields", split_fields(F.col("raw_line")))


def _count_true(conditions: Iterable[Column]) -> Column:
    return sum((condition.cast("int") for condition in conditions), F.lit(0))


def _is_header() -> Column:
    return F.col("line_no") == 1


def _is_empty() -> Column:
    return F.col("raw_line") == ""


def _has_expected_field_count(schema: Mapping[str, str]) -> Column:
    return F.array_size("fields").eqNullSafe(len(schema))


def _field_text(schema: Mapping[str, str], name: str) -> Column:
    return unquote(F.get("fields", list(schema).index(name)))


def classify_lines(lines: DataFrame, schema: Mapping[str, str], key: str) -> DataFrame:
    """Parse each line against ``schema`` and add its typed fields and validation ``outcome``.

    Headers and empty lines are ``skipped``. Other lines are ``accepted`` or labeled with their first error:
    ``bad_shape`` for malformed quoting or a wrong field count, ``missing_id`` for a missing ``key``, and
    ``bad_number`` for a numeric field that is present but cannot be parsed as its type.
    """
    fields_df = _with_fields(lines).select(
        *LINE_COLUMNS,
        _has_expected_field_count(schema).alias("has_width"),
        *(_field_text(schema, name).alias(name) for name in schema),
    )
    numeric_cols = [name for name, dtype in schema.items() if dtype != "string"]
    parsed_df = fields_df.select(
        *LINE_COLUMNS,
        "has_width",
        is_missing_token(fields_df[key]).alias("lacks_key"),
        _count_true(~is_missing_token(fields_df[name]) for name in numeric_cols).alias(
            "numbers_given"
        ),
        *(
            parse_field(fields_df[name], dtype).alias(name)
            for name, dtype in schema.items()
        ),
    )
    parsed_numeric_count = _count_true(
        parsed_df[name].isNotNull() for name in numeric_cols
    )
    outcome = (
        F.when(_is_header() | _is_empty(), SKIPPED)
        .when(~parsed_df["has_width"], BAD_SHAPE)
        .when(parsed_df["lacks_key"], MISSING_ID)
        .when(parsed_df["numbers_given"] > parsed_numeric_count, BAD_NUMBER)
        .otherwise(ACCEPTED)
    )
    return _with_column_evaluated_once(parsed_df, "outcome", outcome).select(
        *LINE_COLUMNS, "outcome", *schema
    )


def get_accepted_records(classified_df: DataFrame) -> DataFrame:
    """Return the ``line_id`` and typed fields of each accepted line."""
    return classified_df.filter(F.col("outcome") == ACCEPTED).drop(
        "file_name", "line_no", "raw_line", "outcome"
    )


def get_quarantined_lines(classified_df: DataFrame) -> DataFrame:
    """Return the raw lines that failed validation, with their rejection ``reason``."""
    outcome = F.col("outcome")
    return classified_df.filter(outcome.isin(*ERROR_OUTCOMES)).select(
        *LINE_COLUMNS, outcome.alias("reason")
    )


def build_validation_report(classified_df: DataFrame, key: str) -> DataFrame:
    """Count each file's lines by outcome, and the duplicate keys among its accepted lines."""
    outcome = F.col("outcome")
    accepted_key = F.when(outcome == ACCEPTED, F.col(key))
    return classified_df.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        *(
            F.count_if(outcome == name).alias(f"n_{name}")
            for name in (SKIPPED, *ERROR_OUTCOMES, ACCEPTED)
        ),
        (F.count(accepted_key) - F.count_distinct(accepted_key)).alias(
            "n_repeated_ids"
        ),
    )


def parse_columns(
    lines: DataFrame, schema: Mapping[str, str], columns: Sequence[str]
) -> DataFrame:
    """Parse only ``columns`` from each well-formed record. Missing or invalid values become null."""
    records = _with_fields(lines.filter(~_is_header() & ~_is_empty())).filter(
        _has_expected_field_count(schema)
    )
    return records.select(
        "line_id",
        *(
            parse_field(_field_text(schema, name), schema[name]).alias(name)
            for name in columns
        ),
    )


def infer_file_schemas(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all correctly quoted records whose field count matches the header.

    Fields are aggregated by file, field count and column index before the join with the header, so large files
    don't cause data skew.
    """
    join_keys = ["file_name", "width", "column_index"]

    def explode_fields(df: DataFrame) -> DataFrame:
        return (
            _with_fields(df.filter(~_is_empty()))
            .withColumn("width", F.array_size("fields"))
            .select(
                "file_name",
                "width",
                F.posexplode("fields").alias("column_index", "field"),
            )
            .select(*join_keys, unquote(F.col("field")).alias("text"))
        )

    # Deduplicate headers, keeping the first one for each file.
    headers = (
        lines.filter(_is_header())
        .groupBy("file_name")
        .agg(F.min_by("raw_line", "line_id").alias("raw_line"))
    )
    text = F.col("text")
    field_stats = (
        explode_fields(lines.filter(~_is_header()))
        .groupBy(*join_keys, infer_field_type(text).alias("type_needed"))
        .agg(
            F.count("*").alias("n_records"),
            F.count_if(is_missing_token(text)).alias("n_missing"),
        )
    )
    return (
        explode_fields(headers)
        .join(field_stats, join_keys, "left")
        .groupBy("file_name", "column_index", text.alias("column_name"))
        .agg(
            F.coalesce(F.max("type_needed"), F.lit("double")).alias("inferred_type"),
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("n_records", "n_missing")
            ),
        )
    )
