"""Feature array and vector conversions, and deterministic partitioning for reproducible training."""

import math
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import array_of, quoted

FEATURES = "features"
PROBABILITY = "probability"

SMALL_PARTITION_ROWS = 10_000
LARGE_PARTITION_ROWS = 200_000
PARTITION_STEP = 6


class NoTrainingRows(ValueError):
    """Raised when fitting a model on an empty DataFrame."""


def count_training_rows(train_df: DataFrame) -> int:
    """Return the row count, or raise ``NoTrainingRows`` if the DataFrame is empty."""
    n_rows = train_df.count()
    if n_rows == 0:
        raise NoTrainingRows("There are no rows to train on")
    return n_rows


def feature_array(features: Sequence[str]) -> Column:
    """Combine the feature columns into an array of doubles. Nulls become NaN, which all estimators reject."""
    # The lambda also excludes wide arrays from whole-stage codegen, where they would exceed JVM compilation limits.
    array_expr = array_of(f"double({quoted(name)})" for name in features)
    return F.expr(f"transform({array_expr}, x -> coalesce(x, double('NaN')))")


def assemble_features(
    df: DataFrame, features: Sequence[str], precision: str = "double"
) -> DataFrame:
    """Add the Spark ML vector column ``features``. Unlike ``VectorAssembler``, this accepts any column name."""
    return df.withColumn(
        FEATURES, array_to_vector(feature_array(features).cast(f"array<{precision}>"))
    )


def binary_label(label: str) -> Column:
    """Convert a 0/1 column to the ``label`` column that Spark ML classifiers expect.

    Declaring both classes in the metadata saves a pass over the data and allows training on single-class input.
    """
    metadata = {"ml_attr": {"type": "nominal", "num_vals": 2}}
    return F.col(quoted(label)).cast("double").alias("label", metadata=metadata)


def tree_partitions(n_rows: int) -> int:
    """Choose the partition count for tree training: up to six small partitions, then six more whenever they fill up.

    Each partition shuffles one histogram per tree node regardless of its row count, so histogram overhead dominates
    with many small partitions. The count ignores cluster size, which would otherwise affect the fitted trees.
    """
    steps = math.ceil(n_rows / (PARTITION_STEP * LARGE_PARTITION_ROWS))
    return min(math.ceil(n_rows / SMALL_PARTITION_ROWS), steps * PARTITION_STEP)


def repartition_and_sort_by_key(
    df: DataFrame, key: str, rows_per_partition: int | None = None
) -> DataFrame:
    """Hash-partition by ``key`` and sort within each partition.

    Partitions hold up to roughly ``rows_per_partition`` rows; if it is omitted, ``tree_partitions`` sets the count.
    Spark ML seeds its sampling per partition, so this layout and a fixed seed make a forest reproducible.
    """
    n_rows = count_training_rows(df)
    n_partitions = (
        tree_partitions(n_rows)
        if rows_per_partition is None
        else math.ceil(n_rows / rows_per_partition)
    )
    return df.repartition(n_partitions, quoted(key)).sortWithinPartitions(quoted(key))
