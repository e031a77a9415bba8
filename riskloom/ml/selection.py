"""Feature importance ranking and feature selection.

An importance table has just one row per ``feature`` with its ``importance``, so an unpartitioned window is safe.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.functions.sql import quoted
from riskloom.ml.trees import fit_forest
from riskloom.ml.vectors import NoTrainingRows
from riskloom.operators.columns import feature_columns, unpivot_columns
from riskloom.operators.encode import MAX_INDICATORS
from riskloom.operators.ordering import sort_descending
from riskloom.operators.sample import SEED
from riskloom.runtime.local import create_local_dataframe

RANKING_TREES = 100
# Default cutoffs for the three selection rules, and the number of features in an importance report.
CUMULATIVE_LIMIT = 0.80
TOP_FEATURES = 6
IMPORTANCE_THRESHOLD = 0.005
REPORTED_FEATURES = 20


@dataclass(frozen=True)
class RankingSettings:
    """Feature ranking settings for a plan: tree count, partition size and maximum number of indicator columns."""

    trees: int = RANKING_TREES
    rows_per_partition: int | None = None
    max_indicators: int = MAX_INDICATORS

    def importances(
        self, df: DataFrame, features: Sequence[str], label: str, key: str
    ) -> DataFrame:
        """Run ``feature_importance`` with these settings."""
        return feature_importance(
            df,
            features,
            label,
            key,
            self.trees,
            rows_per_partition=self.rows_per_partition,
        )


FULL_RANKING = RankingSettings()


def _normalize_importances(
    spark: SparkSession, scores: Mapping[str, float]
) -> DataFrame:
    total = sum(scores.values()) or 1.0
    normalized = [(name, score / total) for name, score in scores.items()]
    return create_local_dataframe(
        spark, normalized, "feature string, importance double"
    )


def feature_importance(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    n_trees: int = RANKING_TREES,
    max_depth: int = 10,
    seed: int = SEED,
    rows_per_partition: int | None = None,
) -> DataFrame:
    """Compute each feature's Gini importance using an unweighted random forest.

    Importances sum to 1, or are all 0 if no split is possible, as with single-class or empty input.
    """
    try:
        forest = fit_forest(
            df,
            features,
            label,
            key,
            n_trees,
            max_depth,
            balanced=False,
            seed=seed,
            rows_per_partition=rows_per_partition,
        )
        importances = forest.importances()
    except NoTrainingRows:
        importances = [0.0] * len(features)
    names = {column: name for name, column in feature_columns(df).items()}
    return _normalize_importances(
        df.sparkSession,
        {names[column]: score for column, score in zip(features, importances)},
    )


def correlation_importance(
    df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Compute normalized absolute correlations with the label, a single-pass alternative to forest importances."""
    pair = ("value", quoted(label))
    # Spark's built-in corr fails on a constant column in ANSI mode.
    corr_expr = F.try_divide(
        F.regr_sxy(*pair), F.sqrt(F.regr_sxx(*pair) * F.regr_syy(*pair))
    )
    correlations = dict(
        unpivot_columns(df, features, "double", keep=[label])
        .groupBy("column_name")
        .agg(corr_expr)
        .collect()
    )
    return _normalize_importances(
        df.sparkSession, {name: abs(correlations.get(name) or 0.0) for name in features}
    )


def rank_features(importance_df: DataFrame) -> DataFrame:
    """Add ``feature_rank`` and ``cumulative_importance`` in descending importance order, breaking ties by name."""
    rank_window = Window.orderBy(F.desc("importance"), "feature")
    cumulative_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return importance_df.select(
        "feature",
        "importance",
        F.row_number().over(rank_window).alias("feature_rank"),
        F.sum("importance").over(cumulative_window).alias("cumulative_importance"),
    )


def within_cumulative(limit: float = CUMULATIVE_LIMIT) -> Column:
    """Match ranked features with cumulative importance at most ``limit``, excluding the feature that crosses it."""
    return F.col("cumulative_importance") <= limit


def within_top(k: int = TOP_FEATURES) -> Column:
    """Match the top ``k`` ranked features."""
    return F.col("feature_rank") <= k


def above_threshold(threshold: float = IMPORTANCE_THRESHOLD) -> Column:
    """Match features with importance strictly above ``threshold``."""
    return F.col("importance") > threshold


def select_cumulative(
    importance_df: DataFrame, limit: float = CUMULATIVE_LIMIT
) -> DataFrame:
    """Select the top features whose cumulative importance is at most ``limit``. The result may be empty."""
    return rank_features(importance_df).filter(within_cumulative(limit))


def select_top(importance_df: DataFrame, k: int = TOP_FEATURES) -> DataFrame:
    """Select the ``k`` most important features."""
    return rank_features(importance_df).filter(within_top(k))


def select_above(
    importance_df: DataFrame, threshold: float = IMPORTANCE_THRESHOLD
) -> DataFrame:
    """Select the features whose importance is strictly above ``threshold``."""
    return rank_features(importance_df).filter(above_threshold(threshold))


def feature_list(importance_df: DataFrame) -> list[str]:
    """Collect the feature names in descending importance order."""
    return [
        row.feature
        for row in sort_descending(importance_df, "importance", "feature").collect()
    ]
