"""CSV ingestion and export queries."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.ordering import ascending_sort_keys
from riskloom.plans.intake import classify_applicant_lines, ingest_applications
from riskloom.queries.common import resolve_output_folder
from riskloom.sources.csv_files import read_csv, write_csv, write_csv_indexed
from riskloom.sources.csv_lines import (
    infer_file_schemas,
    parse_columns,
    build_validation_report,
)
from riskloom.sources.schemas import APPLICANT_FIELDS, CLIENT_ID_COL
from riskloom.sources.tables import read_table


def ingest_application_csv(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the valid records from applicant files, and quarantine invalid lines."""
    lines_df = read_table(spark, sf_dir, "application_lines")
    return ingest_applications(lines_df, resolve_output_folder(spark, output_dir))


def csv_validation_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report line counts by validation outcome and the number of duplicate applicant IDs per input file."""
    return build_validation_report(
        classify_applicant_lines(read_table(spark, sf_dir, "application_lines")),
        CLIENT_ID_COL,
    )


def infer_csv_schema(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer each input file's column types from all its values to reveal schema drift between files."""
    return infer_file_schemas(read_table(spark, sf_dir, "application_lines"))


def read_csv_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse the client ID and external score of each input record, ignoring the values of other fields."""
    return parse_columns(
        read_table(spark, sf_dir, "application_lines"),
        APPLICANT_FIELDS,
        [CLIENT_ID_COL, "ext_score_2"],
    )


def export_bureau_csv(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write bureau loans, including free text, as CSV, overwriting any previous export, and read them back.

    The files are read as a downstream consumer would read them, so empty strings and tokens like ``NA`` become null.
    """
    bureau_df = read_table(spark, sf_dir, "bureau")
    path = f"{resolve_output_folder(spark, output_dir)}/bureau"
    write_csv(bureau_df, path)
    return read_csv(spark, path, dict(bureau_df.dtypes))


def export_indexed_csv(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write installment payments as CSV with a row index ordered by all columns, and read them back."""
    payments_df = read_table(spark, sf_dir, "installments_payments")
    path = f"{resolve_output_folder(spark, output_dir)}/installments_payments"
    return write_csv_indexed(
        payments_df, path, ascending_sort_keys(payments_df.columns)
    )
