"""Previous-loan histories: clean monthly balances and payments, and aggregate them to one row per loan."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.operators.aggregate import aggregate_by_spec
from riskloom.operators.clean import fit_cleaner
from riskloom.operators.columns import union_tables
from riskloom.operators.joins import join_with_suffixes
from riskloom.runtime.concurrency import map_concurrently
from riskloom.sources.csv_files import write_csv
from riskloom.sources.schemas import PREVIOUS_LOAN_ID_COL, get_id_columns
from riskloom.sources.tables import LoanHistories

# Loan-level aggregations for each history column.
POS_CASH_SPEC = {
    "months_balance": ("min", "max", "mean"),
    "cnt_instalment": ("mean", "median", "max"),
    "cnt_instalment_future": ("mean", "median", "min"),
    "sk_dpd": ("mean", "max"),
    "sk_dpd_def": ("mean", "max"),
}
CREDIT_CARD_SPEC = {
    "months_balance": ("min", "max", "mean"),
    "amt_balance": ("mean", "max"),
    "amt_credit_limit_actual": ("mean", "max"),
    "sk_dpd": ("mean", "max"),
    "sk_dpd_def": ("mean", "max"),
}
INSTALLMENTS_SPEC = {
    "num_instalment_version": ("nunique",),
    "num_instalment_number": ("max",),
    "days_instalment": ("mean", "min", "max"),
    "days_entry_payment": ("mean", "min", "max"),
    "amt_instalment": ("sum", "mean"),
    "amt_payment": ("sum", "mean"),
}
HISTORY_SPECS = {
    "pos_cash_balance": POS_CASH_SPEC,
    "credit_card_balance": CREDIT_CARD_SPEC,
    "installments_payments": INSTALLMENTS_SPEC,
}


class CleanedHistories(NamedTuple):
    """The cleaned history tables and a lazily evaluated per-column cleaning report."""

    tables: LoanHistories
    report: DataFrame


def clean_histories(
    histories: LoanHistories, output_dir: str | None = None, keep: Collection[str] = ()
) -> CleanedHistories:
    """Drop each table's sparse columns, except those in ``keep``, and impute the rest with median/mode.

    If ``output_dir`` is set, the tables are written there as CSV and the report is computed from the written files.
    """

    def clean_table(name: str) -> tuple[DataFrame, DataFrame]:
        raw = getattr(histories, name)
        cleaner = fit_cleaner(raw, "median", exclude=get_id_columns(raw), keep=keep)
        cleaned = cleaner.transform(raw)
        if output_dir is not None:
            cleaned = write_csv(cleaned, f"{output_dir}/cleaned_{name}")
        report = cleaner.report(cleaned)
        return cleaned, report.filter(~report["column_name"].isin(get_id_columns(raw)))

    results = map_concurrently(
        histories[0].sparkSession, clean_table, histories._fields
    )
    return CleanedHistories(
        LoanHistories(*(cleaned for cleaned, _ in results.values())),
        union_tables(
            {name: report for name, (_, report) in results.items()}, "table_name"
        ),
    )


def pos_cash_rollup(pos_cash_balance: DataFrame) -> DataFrame:
    """Aggregate monthly balances into 13 features per point-of-sale (POS) or cash loan."""
    return aggregate_by_spec(pos_cash_balance, PREVIOUS_LOAN_ID_COL, POS_CASH_SPEC)


def credit_card_rollup(credit_card_balance: DataFrame) -> DataFrame:
    """Aggregate monthly balances into 11 features per credit card loan."""
    return aggregate_by_spec(
        credit_card_balance, PREVIOUS_LOAN_ID_COL, CREDIT_CARD_SPEC
    )


def installments_rollup(installments_payments: DataFrame) -> DataFrame:
    """Aggregate installment payments into 12 features per loan, excluding payments without a loan ID."""
    return aggregate_by_spec(
        installments_payments, PREVIOUS_LOAN_ID_COL, INSTALLMENTS_SPEC
    )


def join_loan_histories(previous: DataFrame, histories: LoanHistories) -> DataFrame:
    """Join the three rollups to each previous application.

    Duplicate column names are suffixed with ``_x`` (POS/cash) or ``_y`` (credit card).
    """
    rollups = [
        pos_cash_rollup(histories.pos_cash_balance),
        credit_card_rollup(histories.credit_card_balance),
        installments_rollup(histories.installments_payments),
    ]
    return join_with_suffixes(previous, rollups, PREVIOUS_LOAN_ID_COL)
