"""Queries over credit bureau loans and their monthly balance records."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.columns import keep_columns, nan_to_null
from riskloom.operators.joins import attach_label, inner_join
from riskloom.plans import bureau as plan
from riskloom.plans.feature_tables import SPLIT, stack_splits
from riskloom.queries.common import resolve_output_folder
from riskloom.sources.schemas import BUREAU_LOAN_ID_COL, CLIENT_ID_COL, LABEL_COL
from riskloom.sources.tables import read_applications, read_table, read_tables

_BUREAU_TABLES = ("bureau", "bureau_balance")
_BUREAU_AND_LABEL_TABLES = (*_BUREAU_TABLES, "application_train")


def loan_delinquency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the maximum delay, mean delay and fraction of late months for each loan with balance records."""
    return plan.loan_delinquency(read_table(spark, sf_dir, "bureau_balance"))


def loan_unpaid_months(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the non-null month count, unpaid month count and unpaid ratio for each loan with balance records."""
    return plan.loan_unpaid_months(read_table(spark, sf_dir, "bureau_balance"))


def bureau_loans_with_delays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join delay features to every bureau loan, treating loans without balance records as never late."""
    bureau_df, balance_df = read_tables(spark, sf_dir, _BUREAU_TABLES).values()
    return plan.loans_with_delays(bureau_df, plan.loan_delinquency(balance_df))


def client_bureau_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate delinquency and debt per client directly from the raw bureau tables."""
    return plan.client_bureau_rollup(
        *read_tables(spark, sf_dir, _BUREAU_TABLES).values()
    )


def prepare_bureau_features(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return eight bureau features per client, and save the six most important loan features."""
    tables = read_tables(spark, sf_dir, _BUREAU_AND_LABEL_TABLES).values()
    return plan.write_bureau_features(*tables, resolve_output_folder(spark, output_dir))


def bureau_features_labelled(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return bureau features for labelled clients, and save the loan-level tables."""
    tables = read_tables(spark, sf_dir, _BUREAU_AND_LABEL_TABLES).values()
    return plan.bureau_features_labelled(
        *tables, resolve_output_folder(spark, output_dir)
    )


def label_bureau_loans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the bureau loans of training clients, joined with each client's default label."""
    bureau_df, train_df = read_tables(
        spark, sf_dir, ["bureau", "application_train"]
    ).values()
    loan_term_cols = [
        "credit_type",
        "days_credit",
        "amt_credit_sum",
        "amt_credit_sum_debt",
    ]
    return nan_to_null(
        keep_columns(
            attach_label(bureau_df, train_df, CLIENT_ID_COL, LABEL_COL),
            [BUREAU_LOAN_ID_COL, CLIENT_ID_COL, LABEL_COL],
            loan_term_cols,
        )
    )


def applications_with_bureau(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return income, credit amount, external score and bureau features for applicants with bureau loans."""
    application_cols = ["amt_income_total", "amt_credit", "ext_score_2"]
    applications_df = keep_columns(
        stack_splits(*read_applications(spark, sf_dir)),
        [SPLIT, CLIENT_ID_COL, LABEL_COL],
        application_cols,
    )
    features_df = plan.bureau_features(
        *read_tables(spark, sf_dir, _BUREAU_TABLES).values()
    )
    return inner_join(nan_to_null(applications_df), features_df, CLIENT_ID_COL)


def default_rate_by_delinquency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the default rate of training clients, grouped by their maximum delay on any bureau loan."""
    bureau_df, balance_df, train_df = read_tables(
        spark, sf_dir, _BUREAU_AND_LABEL_TABLES
    ).values()
    return plan.default_rate_by_delinquency(train_df, bureau_df, balance_df)


def client_debt_running_total(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank clients by bureau debt and add a running total to show debt concentration."""
    return plan.debt_concentration(read_table(spark, sf_dir, "bureau"))
