"""Read the raw tables from a directory of Parquet files."""

from collections.abc import Collection
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime.concurrency import map_concurrently
from riskloom.sources.schemas import APPLICATION_TABLES, HISTORY_TABLES, RAW_SCHEMAS


class TrainTest(NamedTuple):
    """Labeled clients for training and unlabeled clients for scoring."""

    train: DataFrame
    test: DataFrame


class LoanHistories(NamedTuple):
    """Monthly balance and payment history tables for previous loans."""

    pos_cash_balance: DataFrame
    credit_card_balance: DataFrame
    installments_payments: DataFrame


class RawTables(NamedTuple):
    """The eight raw extracts used to build features."""

    application_train: DataFrame
    application_test: DataFrame
    bureau: DataFrame
    bureau_balance: DataFrame
    previous_application: DataFrame
    pos_cash_balance: DataFrame
    credit_card_balance: DataFrame
    installments_payments: DataFrame

    @property
    def applications(self) -> TrainTest:
        return TrainTest(self.application_train, self.application_test)

    @property
    def histories(self) -> LoanHistories:
        return LoanHistories(
            self.pos_cash_balance, self.credit_card_balance, self.installments_payments
        )


def get_table_path(folder: str, name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its stored schema."""
    return spark.read.parquet(get_table_path(folder, name))


def read_tables(
    spark: SparkSession, folder: str, names: Collection[str] = RAW_SCHEMAS
) -> dict[str, DataFrame]:
    """Read the named tables, defaulting to all eight raw tables."""
    return map_concurrently(spark, partial(read_table, spark, folder), names)


def read_applications(spark: SparkSession, folder: str) -> TrainTest:
    """Read the train and test application tables."""
    return TrainTest(*read_tables(spark, folder, APPLICATION_TABLES).values())


def read_histories(spark: SparkSession, folder: str) -> LoanHistories:
    """Read the three history tables for previous loans."""
    return LoanHistories(**read_tables(spark, folder, HISTORY_TABLES))


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """Read all eight raw tables."""
    return RawTables(**read_tables(spark, folder))
