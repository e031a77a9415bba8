"""Skew handling for joining a table to its own per-key aggregates, where a hot key may hold a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def aggregate_for_skew_join(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute ``df.groupBy(keys).agg(aggregates)`` so that a join on the keys can use skew join optimization.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from the join's own
    shuffle. Returning the keys as aggregates hides their partitioning, which forces that shuffle on the result.
    """
    grouped = df.groupBy(*(F.col(key).alias(f"by_{key}") for key in keys))
    return grouped.agg(*(F.max(key).alias(key) for key in keys), *aggregates).drop(
        *(f"by_{key}" for key in keys)
    )
