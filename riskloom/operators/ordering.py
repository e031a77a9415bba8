"""Sorting, top-k selection, and global row numbers and running totals.

A window without ``partitionBy`` would move all rows to one task. Instead, the data is split into range partitions
of similar size, each is processed independently, and the totals of preceding partitions are added as an offset.
Spark resamples the range boundaries on every action, so the partitioned data is materialized before use.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql import nan_to_null_exprs, quoted
from riskloom.runtime.scratch import materialize

_SLICE = "_slice"
_SALT = "_salt"
_LOCAL = "_local"
_OFFSET = "_offset"


def ascending_sort_keys(cols: Sequence[str]) -> list[Column]:
    """Return an ascending, nulls-last sort key for each column, in the given order."""
    return [F.asc_nulls_last(quoted(name)) for name in cols]


def sort_descending(df: DataFrame, sort_col: str, tiebreaker: str) -> DataFrame:
    """Sort by ``sort_col`` descending with missing values last, then by ``tiebreaker`` ascending."""
    return df.orderBy(
        F.expr(nan_to_null_exprs(df)[sort_col]).desc_nulls_last(), quoted(tiebreaker)
    )


def top_k(df: DataFrame, sort_col: str, k: int, tiebreaker: str) -> DataFrame:
    """Return the first ``k`` rows of ``sort_descending``; each task keeps only its local top ``k``."""
    return sort_descending(df, sort_col, tiebreaker).limit(k)


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[Column | str] | None = None
) -> DataFrame:
    """Return the first ``n`` rows with a leading ``row_index`` column, ordered by all columns by default."""
    sort_keys = order_by or ascending_sort_keys(df.columns)
    head_df = df.orderBy(*sort_keys).limit(n)
    return head_df.select(
        (F.row_number().over(Window.orderBy(*sort_keys)) - 1).alias("row_index"), "*"
    )


def repartition_by_range(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Range-partition by ``order_by`` and add the partition ID, which follows the sort order, as column ``name``.

    The sort key is salted with the input partition ID to spread skewed keys across multiple partitions.
    """
    salted_df = df.withColumn(_SALT, F.spark_partition_id())
    return (
        salted_df.repartitionByRange(*order_by, _SALT)
        .drop(_SALT)
        .withColumn(name, F.spark_partition_id())
    )


def _partition_offset(total: Column) -> Column:
    """Sum ``total`` over all preceding partitions. The unpartitioned window only processes one row per partition."""
    preceding_window = Window.orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(total).over(preceding_window), F.lit(0))


def _with_partition_aggregates(
    partitioned_df: DataFrame, *agg_exprs: Column
) -> DataFrame:
    # The broadcast side has one row per shuffle partition.
    return partitioned_df.join(
        F.broadcast(partitioned_df.groupBy(_SLICE).agg(*agg_exprs)), _SLICE
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add a global 0-based row number ordered by ``order_by``, shuffling the rows only once."""
    partitioned_df = materialize(
        repartition_by_range(df, order_by, _SLICE)
        .sortWithinPartitions(*order_by)
        .withColumn(_LOCAL, F.monotonically_increasing_id())
    )
    offset = _partition_offset(F.count("*")) - F.min(_LOCAL)
    return _with_partition_aggregates(partitioned_df, offset.alias(_OFFSET)).select(
        *map(quoted, df.columns), (F.col(_LOCAL) + F.col(_OFFSET)).alias(name)
    )


def running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[Column | str],
    name: str = "running_total",
    rank: str | None = None,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col`` and, optionally, a 1-based ``rank`` column.

    Tied rows are accumulated one at a time, and missing values count as 0.
    """
    exprs = {rank: F.lit(1)} if rank else {}
    exprs[name] = F.expr(f"coalesce({nan_to_null_exprs(df)[value_col]}, 0)")
    partitioned_df = materialize(repartition_by_range(df, order_by, _SLICE))
    offsets = [
        _partition_offset(F.sum(expr)).alias(output_col)
        for output_col, expr in exprs.items()
    ]
    window = (
        Window.partitionBy(_SLICE)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        output_col: F.col(quoted(output_col)) + F.sum(expr).over(window)
        for output_col, expr in exprs.items()
    }
    # Give each range partition (one file) its own task; the window's hash partitioning would distribute them unevenly.
    balanced_df = _with_partition_aggregates(partitioned_df, *offsets).repartitionById(
        max(1, len(partitioned_df.inputFiles())), F.col(_SLICE)
    )
    return balanced_df.withColumns(totals).drop(_SLICE)
