"""Reproducible training of random forests and gradient-boosted trees."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import quoted
from riskloom.ml.binned_boosting import BinnedBoosting, fit_binned_boosting
from riskloom.ml.binned_forest import BinnedForest, fit_binned_forest
from riskloom.ml.vectors import (
    FEATURES,
    PROBABILITY,
    assemble_features,
    binary_label,
    repartition_and_sort_by_key,
)
from riskloom.operators.fitted import FittedStep
from riskloom.operators.sample import SEED, with_balanced_weights
from riskloom.runtime.scratch import get_checkpoint_folder

FOREST_TREES = 200
BOOSTED_TREES = 500
# Maximum row count for fitting a random forest with Spark ML.
SMALL_FOREST_ROWS = 60_000
# Maximum cell count (rows x features) for boosting with Spark ML, whose cost per pass scales with that count.
SMALL_BOOSTING_CELLS = 2_000_000

# The low-order bits of an aggregated feature depend on summation order, so trees should not split on them.
_PRECISION = "float"


@dataclass
class TreeEnsemble(FittedStep):
    """Fitted Spark ML ensemble that scores the feature columns and adds the positive class ``probability``."""

    features: Sequence[str]
    model: RandomForestClassificationModel | GBTClassificationModel

    def importances(self) -> list[float]:
        """Return the normalized impurity-based feature importances."""
        return self.model.featureImportances.toArray().tolist()

    def _transform(self, dataset: DataFrame) -> DataFrame:
        scored_df = self.model.transform(
            assemble_features(dataset, self.features, _PRECISION)
        )
        return scored_df.select(
            *map(quoted, dataset.columns),
            vector_to_array(PROBABILITY)[1].alias(PROBABILITY),
        )


def _fit(
    estimator: RandomForestClassifier | GBTClassifier,
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    rows_per_partition: int | None,
) -> TreeEnsemble:
    weight_cols = (
        [estimator.getWeightCol()] if estimator.isSet(estimator.weightCol) else []
    )
    assembled_df = assemble_features(
        repartition_and_sort_by_key(train_df, key, rows_per_partition),
        features,
        _PRECISION,
    )
    prepared_df = assembled_df.select(FEATURES, binary_label(label), *weight_cols)
    # Checkpoint to keep partitions and row order stable across jobs. Spark ML checkpoints to the same directory.
    get_checkpoint_folder(train_df.sparkSession)
    return TreeEnsemble(
        features,
        estimator.fit(prepared_df.checkpoint())
        .setRawPredictionCol("")
        .setPredictionCol(""),
    )


def fit_forest(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    n_trees: int = FOREST_TREES,
    max_depth: int = 10,
    balanced: bool = True,
    seed: int = SEED,
    rows_per_partition: int | None = None,
) -> TreeEnsemble | BinnedForest:
    """Fit a random forest with bootstrap sampling, Gini impurity and sqrt(n_features) candidates per split.

    With ``balanced``, both classes get equal total weight. ``key`` identifies a row, and ``rows_per_partition``
    sets the task size. Small datasets use Spark ML, whose bootstrap samples depend on partitioning and row order;
    see ``repartition_and_sort_by_key``. Large datasets use ``fit_binned_forest`` to fit the same kind of forest.
    """
    if train_df.count() > SMALL_FOREST_ROWS:
        return fit_binned_forest(
            train_df,
            features,
            label,
            key,
            n_trees,
            max_depth,
            balanced,
            seed,
            rows_per_partition,
        )
    estimator = RandomForestClassifier(
        numTrees=n_trees,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=seed,
    )
    if balanced:
        train_df = with_balanced_weights(train_df, label, "_weight")
        estimator = estimator.setWeightCol("_weight")
    return _fit(estimator, train_df, features, label, key, rows_per_partition)


def fit_boosted_trees(
    train_df: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    n_trees: int = BOOSTED_TREES,
    learning_rate: float = 0.05,
    max_depth: int = 6,
    seed: int = SEED,
    rows_per_partition: int | None = None,
) -> TreeEnsemble | BinnedBoosting:
    """Fit gradient-boosted trees with logistic loss, subsampling 80% of the rows and 80% of the features.

    The first tree is fitted on squared error with weight 1; later trees are scaled by ``learning_rate``. Small
    datasets use Spark ML, which samples features per split. Large datasets use ``fit_binned_boosting``, which
    samples them per tree and starts each tree before the previous few have finished.
    """
    if max_depth > 0 and train_df.count() * len(features) > SMALL_BOOSTING_CELLS:
        return fit_binned_boosting(
            train_df,
            features,
            label,
            key,
            n_trees,
            learning_rate,
            max_depth,
            seed,
            rows_per_partition,
        )
    estimator = GBTClassifier(
        maxIter=n_trees,
        stepSize=learning_rate,
        maxDepth=max_depth,
        subsamplingRate=0.8,
        featureSubsetStrategy="0.8",
        seed=seed,
    )
    return _fit(estimator, train_df, features, label, key, rows_per_partition)


def predict_by_stage(
    ensemble: TreeEnsemble | BinnedBoosting,
    df: DataFrame,
    stages: Sequence[int],
    keep_cols: Sequence[str],
) -> DataFrame:
    """Return ``keep_cols``, ``n_trees`` and ``probability`` at each of the increasing tree counts in ``stages``.

    Margins are additive across stages, so the input is scanned once and each tree is evaluated once.
    """
    if isinstance(ensemble, BinnedBoosting):
        stage_cols = F.lit(list(stages)).alias("n_trees"), ensemble.probabilities(
            stages
        ).alias(PROBABILITY)
        scored_df = df.select(*map(quoted, keep_cols), *stage_cols)
        return scored_df.select(
            *map(quoted, keep_cols), F.inline(F.arrays_zip("n_trees", PROBABILITY))
        )
    scored_df = assemble_features(df, ensemble.features, _PRECISION)
    margin = F.lit(0.0)
    predictions = []
    for start, stop in pairwise([0, *stages]):
        submodel = _slice_ensemble(df.sparkSession, ensemble.model, start, stop)
        scored_df = submodel.setRawPredictionCol(f"_margins_{stop}").transform(
            scored_df
        )
        margin += vector_to_array(f"_margins_{stop}")[1]
        scored_df = scored_df.withColumn(f"_margin_{stop}", margin)
        margin = F.col(f"_margin_{stop}")
        predictions.append(
            F.struct(
                F.lit(stop).alias("n_trees"),
                (1 / (1 + F.exp(-2 * margin))).alias(PROBABILITY),
            )
        )
    return scored_df.select(*map(quoted, keep_cols), F.inline(F.array(*predictions)))


def _slice_ensemble(
    spark: SparkSession, model: GBTClassificationModel, start: int, stop: int
) -> GBTClassificationModel:
    """Build a margin-only model from trees ``[start, stop)``. The constructor is only available on the JVM."""
    java_model = model._java_obj
    if not 0 <= start < stop <= java_model.getNumTrees():
        raise ValueError(
            f"Cannot go from {start} to {stop} trees of {java_model.getNumTrees()}"
        )
    ml = spark._jvm.org.apache.spark.ml
    trees = spark.sparkContext._gateway.new_array(
        ml.regression.DecisionTreeRegressionModel, stop - start
    )
    spark._jvm.System.arraycopy(java_model.trees(), start, trees, 0, stop - start)
    submodel = ml.classification.GBTClassificationModel(
        java_model.uid(), trees, java_model.treeWeights()[start:stop]
    )
    return GBTClassificationModel(submodel).setProbabilityCol("").setPredictionCol("")
