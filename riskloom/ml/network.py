"""A feed-forward network with distributed training by parameter averaging (McDonald et al., 2010).

Spark ML's multilayer perceptron does not support ReLU, dropout or Adam. This module partitions the rows into
shards once. In each epoch, every shard shuffles its rows and runs mini-batch Adam from the same initial state,
and Spark averages the results. An epoch is one job whose tasks depend only on their rows and seeds, so a failed
task can be safely retried.
"""

import logging
import math
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.sql import quoted
from riskloom.ml.layers import Layers, adam_step
from riskloom.ml.matrices import map_matrix, sum_over_partitions
from riskloom.ml.vectors import PROBABILITY, NoTrainingRows, feature_array
from riskloom.operators.fitted import FittedStep
from riskloom.operators.sample import SEED, class_sizes
from riskloom.runtime.local import create_local_dataframe
from riskloom.runtime.scratch import cached

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EPOCHS = 20
ROWS_PER_SHARD = 16 * 512

_log = logging.getLogger(__name__)


class EpochLoss(NamedTuple):
    """The row count and unweighted mean batch loss for one epoch."""

    epoch: int
    n_rows: int
    loss: float


@dataclass
class Network(FittedStep):
    """A fitted network that adds a ``probability`` column with the predicted probability of label 1."""

    features: Sequence[str]
    layers: Layers
    parameters: np.ndarray
    history: Sequence[EpochLoss]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        layers = self.layers
        parameters = self.parameters.astype(np.float64)
        scores = map_matrix(
            feature_array(self.features),
            len(self.features),
            lambda rows: layers.predict(parameters, rows),
        )
        return dataset.withColumn(PROBABILITY, scores[0])


def _rebatch(matrices: Iterable[np.ndarray], size: int) -> Iterator[np.ndarray]:
    """Regroup rows into batches of ``size``; only the last may be smaller."""
    remainder = ()
    for matrix in matrices:
        rows = np.concatenate([remainder, matrix]) if len(remainder) else matrix
        n_batched_rows = len(rows) - len(rows) % size
        yield from (
            rows[start : start + size] for start in range(0, n_batched_rows, size)
        )
        remainder = rows[n_batched_rows:]
    if len(remainder):
        yield remainder


@dataclass(frozen=True)
class _TrainingEpoch:
    """One training epoch, resuming from the Adam ``state`` after ``steps`` optimizer steps."""

    layers: Layers
    state: np.ndarray
    steps: int
    batch_size: int
    rate: float
    seed: tuple[int, int]

    def _train_shard(self, matrices: Iterable[np.ndarray]) -> np.ndarray:
        """Train on one shard; return its row count, batch count, total loss and state weighted by row count."""
        rng = np.random.default_rng([*self.seed, TaskContext.get().partitionId()])
        state = self.state.copy()
        n_rows, n_batches, total_loss = 0, 0, 0.0
        for n_batches, batch in enumerate(_rebatch(matrices, self.batch_size), start=1):
            loss, gradient = self.layers.loss_and_gradient(
                state[0], batch[:, :-1], batch[:, -1], rng
            )
            adam_step(state, gradient, self.steps + n_batches, self.rate)
            n_rows += len(batch)
            total_loss += loss
        return np.concatenate(
            [[n_rows, n_batches, total_loss], n_rows * state.ravel().astype(np.float64)]
        )

    def run(self, shards: DataFrame) -> tuple[np.ndarray, int, int, float]:
        """Return the averaged state, row count, batch count and mean batch loss across all shards."""
        shuffled_df = shards.sortWithinPartitions(
            F.xxhash64(*map(F.lit, self.seed), "key")
        ).select("row")
        totals = sum_over_partitions(
            shuffled_df,
            self.layers.sizes[0] + 1,
            self._train_shard,
            3 + self.state.size,
        )
        n_rows, n_batches, total_loss = totals[:3].tolist()
        state = (totals[3:] / n_rows).astype(np.float32).reshape(self.state.shape)
        return state, int(n_rows), int(n_batches), total_loss / n_batches


def fit_mlp(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    hidden: Sequence[int] = (128, 64, 32),
    dropout: Sequence[float] = (0.3, 0.3),
    epochs: int = EPOCHS,
    batch_size: int = 512,
    rate: float = 0.001,
    rows_per_shard: int = ROWS_PER_SHARD,
    seed: int = SEED,
) -> Network:
    """Fit an MLP by minimizing cross-entropy on standardized features, using every row once per epoch.

    Rows are hash-partitioned by ``key`` into shards of up to roughly ``rows_per_shard``, so work per task does
    not grow with the dataset. Larger shards take more optimizer steps between averaging rounds; smaller shards
    increase parallelism.
    """
    class_counts = class_sizes(train, label)
    n_rows = sum(class_counts.values())
    if n_rows == 0:
        raise NoTrainingRows("There are no rows to train on")
    n_shards = math.ceil(n_rows / rows_per_shard)
    layers = Layers((len(features), *hidden, 1), tuple(dropout))
    parameters = layers.initial_parameters(
        (class_counts.get(1, 0) + 0.5) / (n_rows + 1), np.random.default_rng(seed)
    )
    state = np.stack([parameters, np.zeros_like(parameters), np.zeros_like(parameters)])

    row = feature_array([*features, label]).cast("array<float>")
    steps, history = 0, []
    with cached(
        train.select(F.col(quoted(key)).alias("key"), row.alias("row")).repartition(
            n_shards, "key"
        )
    ) as shards:
        for epoch in range(1, epochs + 1):
            state, n_seen, n_batches, loss = _TrainingEpoch(
                layers, state, steps, batch_size, rate, (seed, epoch)
            ).run(shards)
            steps += math.ceil(n_batches / n_shards)
            history.append(EpochLoss(epoch, n_seen, loss))
            _log.info("Pass %d of %d: loss %.4f", epoch, epochs, loss)
    return Network(features, layers, state[0], history)


def training_loss(spark: SparkSession, network: Network) -> DataFrame:
    """Return the row count and training loss for each epoch."""
    return create_local_dataframe(
        spark, network.history, "epoch int, n_rows bigint, loss double"
    )
