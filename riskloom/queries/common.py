"""Shared query helpers."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.columns import union_tables
from riskloom.runtime.concurrency import map_concurrently
from riskloom.runtime.scratch import new_scratch_path
from riskloom.sources.schemas import RAW_SCHEMAS
from riskloom.sources.tables import read_table


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new path in the shared scratch space."""
    return output_dir or new_scratch_path(spark, "output")


def union_table_reports(
    spark: SparkSession,
    sf_dir: str,
    report_fn: Callable[[DataFrame], DataFrame],
    tables: Collection[str] = RAW_SCHEMAS,
) -> DataFrame:
    """Apply ``report_fn`` to each table and union the results with a leading ``table_name`` column."""
    reports = map_concurrently(
        spark, lambda table: report_fn(read_table(spark, sf_dir, table)), tables
    )
    return union_tables(reports, "table_name")
