"""Queries on the monthly balance and payment histories of previous loans with this lender."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.aggregate import aggregate_by_spec
from riskloom.operators.columns import (
    nan_to_null,
    numeric_columns,
    union_tables,
    unpivot_columns,
)
from riskloom.operators.joins import filter_by_keys
from riskloom.plans import histories, previous
from riskloom.queries.common import resolve_output_folder
from riskloom.runtime.scratch import materialize
from riskloom.sources.csv_files import write_csv
from riskloom.sources.schemas import CLIENT_ID_COL, PREVIOUS_LOAN_ID_COL
from riskloom.sources.tables import read_histories, read_table, read_tables

NAMED_SPECS = {
    "pos_cash": histories.POS_CASH_SPEC,
    "credit_card": histories.CREDIT_CARD_SPEC,
    "installments": histories.INSTALLMENTS_SPEC,
}


def pos_cash_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 13 features per POS or cash loan. Medians are exact regardless of group size."""
    return histories.pos_cash_rollup(read_table(spark, sf_dir, "pos_cash_balance"))


def credit_card_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 11 features per credit card loan."""
    return histories.credit_card_rollup(
        read_table(spark, sf_dir, "credit_card_balance")
    )


def installments_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute 12 payment features per loan."""
    return histories.installments_rollup(
        read_table(spark, sf_dir, "installments_payments")
    )


def rollup_available_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all three rollup specs to the credit card balances, skipping features whose input column is missing."""
    card_balances = read_table(spark, sf_dir, "credit_card_balance")
    unpivoted = {}
    for name, spec in NAMED_SPECS.items():
        rollup = aggregate_by_spec(card_balances, PREVIOUS_LOAN_ID_COL, spec)
        unpivoted[name] = unpivot_columns(
            rollup,
            numeric_columns(rollup, [PREVIOUS_LOAN_ID_COL]),
            "double",
            keep=[PREVIOUS_LOAN_ID_COL],
        )
    return union_tables(unpivoted, "spec").withColumnRenamed("column_name", "feature")


def loan_history_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Left join previous applications to their 36 history features, leaving nulls where a history is missing."""
    applications = read_table(spark, sf_dir, "previous_application").select(
        PREVIOUS_LOAN_ID_COL, CLIENT_ID_COL
    )
    return histories.join_loan_histories(applications, read_histories(spark, sf_dir))


def payments_of_test_clients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the installment payments on test clients' previous loans."""
    table_names = ["installments_payments", "previous_application", "application_test"]
    payments, applications, test = read_tables(spark, sf_dir, table_names).values()
    # Materialize the loan IDs so Spark knows their size and, if small, can broadcast them to avoid shuffling payments.
    loan_ids = materialize(
        filter_by_keys(applications, test, CLIENT_ID_COL).select(PREVIOUS_LOAN_ID_COL)
    )
    return nan_to_null(filter_by_keys(payments, loan_ids, PREVIOUS_LOAN_ID_COL))


def previous_loan_features(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the 49 previous-loan features for each client with a previous application."""
    applications = read_table(spark, sf_dir, "previous_application")
    client_features = previous.previous_loan_features(
        applications, read_histories(spark, sf_dir)
    )
    return write_csv(
        client_features,
        f"{resolve_output_folder(spark, output_dir)}/previous_loan_features",
    )
