"""Referential integrity audits: join key coverage and the rows that feature joins would drop."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import keys
from riskloom.operators.columns import union_tables
from riskloom.operators.joins import filter_by_keys
from riskloom.plans.feature_tables import SPLIT, stack_splits
from riskloom.sources.schemas import (
    APPLICATION_TABLES,
    CLIENT_ID_COL,
    LOAN_TABLES,
    FOREIGN_KEYS,
)
from riskloom.sources.tables import read_tables


def _union_relation_audits(
    spark: SparkSession,
    sf_dir: str,
    audit_fn: Callable[[DataFrame, DataFrame, str], DataFrame],
) -> DataFrame:
    tables = read_tables(spark, sf_dir)
    audits = {}
    for child, (key, parents) in FOREIGN_KEYS.items():
        parent_keys = reduce(
            DataFrame.union, (tables[name].select(key) for name in parents)
        )
        audits[child] = audit_fn(tables[child], parent_keys, key)
    return union_tables(audits, "child_table")


def orphan_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the foreign keys in loan and history tables that have no parent row, with their row counts."""
    return _union_relation_audits(spark, sf_dir, keys.orphan_keys)


def relation_key_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count matched and unmatched keys and rows between each child table and its parent."""
    return _union_relation_audits(spark, sf_dir, keys.relation_coverage)


def feature_key_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count clients with previous-loan features but no training row, and vice versa, with example IDs."""
    previous, train = read_tables(
        spark, sf_dir, ["previous_application", "application_train"]
    ).values()
    return keys.key_coverage(
        previous, train, CLIENT_ID_COL, sides=("features_only", "train_only")
    )


def clients_without_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the applicants missing from each loan ``source``. Their features from that source will all be 0."""
    tables = read_tables(spark, sf_dir, [*APPLICATION_TABLES, *LOAN_TABLES])
    applicants = stack_splits(*(tables[name] for name in APPLICATION_TABLES))
    return union_tables(
        {
            name: keys.missing_keys(applicants, tables[name], CLIENT_ID_COL)
            for name in LOAN_TABLES
        },
        "source",
    )


def clients_in_all_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the train and test applicants who have both bureau loans and previous applications."""
    train, test, bureau, previous = read_tables(
        spark, sf_dir, [*APPLICATION_TABLES, *LOAN_TABLES]
    ).values()
    applicants = stack_splits(train, test).select(SPLIT, CLIENT_ID_COL)
    return filter_by_keys(
        applicants, keys.common_keys(bureau, previous, CLIENT_ID_COL), CLIENT_ID_COL
    )
