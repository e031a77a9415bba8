"""Data profiling queries for the raw tables: schemas, missing values and category distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import profile
from riskloom.operators.clean import count_cells_to_fill
from riskloom.operators.columns import text_columns
from riskloom.operators.encode import MAX_ONE_HOT_LEVELS
from riskloom.operators.ordering import preview
from riskloom.queries.common import union_table_reports
from riskloom.sources.schemas import (
    LABEL_COL,
    RAW_SCHEMAS,
    get_id_columns,
    get_id_and_label_columns,
)
from riskloom.sources.tables import read_applications, read_table

TEXT_TABLES = tuple(
    table for table, schema in RAW_SCHEMAS.items() if "string" in schema.values()
)
DISTRIBUTION_TABLES = ("application_train", "previous_application", "bureau_balance")


def schema_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each raw table's columns with their position, data type and non-missing count."""
    return union_table_reports(spark, sf_dir, profile.schema_summary)


def missing_value_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List each raw table's columns that have missing values, ranked by descending missing count."""
    return union_table_reports(spark, sf_dir, profile.missing_report)


def missing_cell_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each raw table's missing values and how many of them cleaning will impute."""
    return union_table_reports(
        spark,
        sf_dir,
        lambda df: count_cells_to_fill(df, exclude=get_id_and_label_columns(df)),
    )


def target_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the class distribution (default vs. non-default) of the training clients."""
    return profile.class_balance(
        read_table(spark, sf_dir, "application_train"), LABEL_COL
    )


def category_distributions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each category's share and rank in the training applications, previous applications and bureau balances."""
    return union_table_reports(
        spark,
        sf_dir,
        lambda df: profile.value_distribution(df, text_columns(df)),
        DISTRIBUTION_TABLES,
    )


def category_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each string column's exact cardinality and the resulting encoding (one-hot or label)."""
    encoding = F.when(F.col("n_levels") <= MAX_ONE_HOT_LEVELS, "one_hot").otherwise(
        "label"
    )
    return union_table_reports(
        spark, sf_dir, profile.category_cardinality, TEXT_TABLES
    ).withColumn("encoding", encoding)


def approx_cardinality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the distinct count of each ID and string column in a single pass, without a wide shuffle."""
    return union_table_reports(
        spark,
        sf_dir,
        lambda df: profile.approx_cardinality(
            df, [*get_id_columns(df), *text_columns(df)]
        ),
    )


def preview_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first five bureau balance rows, sorted by all columns so the result is deterministic."""
    return preview(read_table(spark, sf_dir, "bureau_balance"))


def train_test_level_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List all application categories, flagging those that would misalign train and test if encoded separately."""
    return profile.compare_categories(*read_applications(spark, sf_dir))
