"""Column selection and missing-value imputation queries for the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators import clean
from riskloom.operators.columns import (
    as_double,
    drop_columns,
    keep_columns,
    nan_to_null,
    numeric_columns,
    select_by_name,
    select_by_type,
    text_columns,
)
from riskloom.operators.impute import (
    fit_imputer,
    impute_extreme,
    impute_mean,
    impute_median,
    impute_mode,
)
from riskloom.operators.order_statistics import approx_medians
from riskloom.operators.profile import row_completeness
from riskloom.plans.histories import clean_histories
from riskloom.plans.previous import build_imputed_loans
from riskloom.queries.common import union_table_reports, resolve_output_folder
from riskloom.sources.schemas import (
    BUREAU_LOAN_ID_COL,
    CLIENT_ID_COL,
    HISTORY_TABLES,
    LABEL_COL,
    PREVIOUS_LOAN_ID_COL,
    get_id_and_label_columns,
)
from riskloom.sources.tables import read_applications, read_histories, read_table

COLUMNS_TO_DROP = ("amt_down_payment", "amt_unknown")
MAX_IMPUTED_COLUMNS = ("amt_credit_max_overdue", "days_credit_enddate")
MIN_IMPUTED_COLUMNS = ("days_enddate_fact", "amt_credit_sum")
LOAN_TERM_COLUMNS = (
    "amt_annuity",
    "amt_application",
    "amt_credit",
    "amt_goods_price",
    "days_decision",
    "cnt_payment",
)


def project_columns(
    spark: SparkSession, sf_dir: str, strict: bool = False
) -> DataFrame:
    """Select the key, amount and day columns of previous applications, excluding ``COLUMNS_TO_DROP``.

    A column to drop that does not exist is ignored, or raises an error naming it if ``strict`` is set.
    """
    key_cols = [PREVIOUS_LOAN_ID_COL, CLIENT_ID_COL]
    numeric_df = select_by_type(
        read_table(spark, sf_dir, "previous_application"), "numeric", key_cols
    )
    return nan_to_null(
        drop_columns(
            select_by_name(numeric_df, ["amt_", "days_"], key_cols),
            COLUMNS_TO_DROP,
            strict,
        )
    )


def drop_sparse_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop each raw table's sparse columns and report kept and dropped columns, total rows and complete rows."""

    def drop_and_summarize(df: DataFrame) -> DataFrame:
        pruned_df = clean.drop_sparse_columns(df, keep=get_id_and_label_columns(df))
        dropped_cols = [name for name in df.columns if name not in pruned_df.columns]
        return row_completeness(pruned_df).select(
            "n_rows",
            F.lit(",".join(pruned_df.columns)).alias("kept_columns"),
            F.lit(",".join(dropped_cols)).alias("dropped_columns"),
            "complete_rows",
        )

    return union_table_reports(spark, sf_dir, drop_and_summarize)


def impute_mean_applications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the numeric columns of the training applications, imputed with the column mean."""
    numeric_df = select_by_type(
        read_table(spark, sf_dir, "application_train").drop(LABEL_COL),
        "numeric",
        [CLIENT_ID_COL],
    )
    return impute_mean(numeric_df, numeric_columns(numeric_df, exclude=[CLIENT_ID_COL]))


def impute_mode_applications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the string columns of the training applications, imputed with the column mode."""
    string_df = select_by_type(
        read_table(spark, sf_dir, "application_train"), "text", [CLIENT_ID_COL]
    )
    return impute_mode(string_df, text_columns(string_df))


def impute_median_installments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute missing values in installment payments with the exact column median."""
    payments_df = read_table(spark, sf_dir, "installments_payments")
    return impute_median(
        payments_df, numeric_columns(payments_df, exclude=[PREVIOUS_LOAN_ID_COL])
    )


def impute_column_extremes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute bureau loans with the column maximum (arrears, planned end) or minimum (actual end, credit amount)."""
    bureau_df = read_table(spark, sf_dir, "bureau")
    loans_df = keep_columns(
        bureau_df, [BUREAU_LOAN_ID_COL], [*MAX_IMPUTED_COLUMNS, *MIN_IMPUTED_COLUMNS]
    )
    return impute_extreme(loans_df, MAX_IMPUTED_COLUMNS, MIN_IMPUTED_COLUMNS)


def impute_by_name_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each previous application's loan terms and history features, imputed using column name rules."""
    previous_df = keep_columns(
        read_table(spark, sf_dir, "previous_application"),
        [PREVIOUS_LOAN_ID_COL, CLIENT_ID_COL],
        LOAN_TERM_COLUMNS,
    )
    return build_imputed_loans(
        as_double(previous_df, LOAN_TERM_COLUMNS), read_histories(spark, sf_dir)
    )


def fit_and_apply_imputer(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Impute the test applications with the medians and modes of the training applications."""
    train_df, test_df = read_applications(spark, sf_dir)
    imputer = fit_imputer(train_df, "median", exclude=[CLIENT_ID_COL, LABEL_COL])
    return keep_columns(
        imputer.transform(test_df), [CLIENT_ID_COL], list(imputer.fills)
    )


def explore_and_clean_applications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean the training applications and report each column's fill value and missing counts before and after."""
    train_df = read_table(spark, sf_dir, "application_train")
    cleaner = clean.fit_cleaner(train_df, "mean", exclude=[CLIENT_ID_COL, LABEL_COL])
    return cleaner.report(cleaner.transform(train_df)).selectExpr(
        "column_name",
        "n_rows",
        "missing_before AS n_missing",
        "try_divide(missing_before, n_rows) AS missing_ratio",
        "NOT kept AS dropped",
        "fill_number",
        "fill_text",
        "missing_after",
    )


def clean_loan_histories(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the three history tables, write them as CSV and return a per-column report on the written files."""
    return clean_histories(
        read_histories(spark, sf_dir), resolve_output_folder(spark, output_dir)
    ).report


def approx_fill_medians(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the approximate median of every numeric history column, with a rank error of at most 0.05%."""
    return union_table_reports(
        spark,
        sf_dir,
        lambda df: approx_medians(df, numeric_columns(df, [PREVIOUS_LOAN_ID_COL])),
        HISTORY_TABLES,
    )
