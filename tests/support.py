"""Helpers for comparing Spark results with DuckDB, and reference implementations of the metrics."""

import os
from contextlib import AbstractContextManager
from pathlib import Path
from types import ModuleType
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime.filesystem import write_marker

# Disable partition coalescing and automatic broadcast joins so small tables are planned like large ones.
CLUSTER_PLAN_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for entry in os.scandir(data_dir):
            if entry.name.endswith(".parquet"):
                path_pattern = (
                    f"{entry.path}/*.parquet" if entry.is_dir() else entry.path
                )
                connection.execute(
                    f"CREATE VIEW {entry.name.removesuffix('.parquet')} AS FROM '{path_pattern}'"
                )
        return pa.table(connection.sql(sql))


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all columns, floating-point ones last, so that rounding errors do not change the row order."""
    sort_columns = sorted(
        table.column_names, key=lambda name: pa.types.is_floating(table[name].type)
    )
    return table.sort_by([(name, "ascending") for name in sort_columns])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance, as summation order varies."""
    actual, expected = (
        data.toArrow() if isinstance(data, DataFrame) else data
        for data in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted with nulls last."""
    return sorted(
        map(tuple, df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def read_csv_folder(folder: Path) -> pd.DataFrame:
    """Read a folder of CSV part files with pandas, independently of Spark."""
    parts = [
        pd.read_csv(path, float_precision="round_trip")
        for path in sorted(folder.glob("*.csv"))
    ]
    return pd.concat(part for part in parts if len(part))


def pairwise_auc(labels, scores) -> float | None:
    """Compute the exact ROC AUC by comparing every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    has_score = ~np.isnan(scores)
    positives = scores[has_score & (labels == 1)]
    negatives = scores[has_score & (labels == 0)]
    if not len(positives) or not len(negatives):
        return None
    return float(
        np.mean(
            [
                (score > negatives).mean() + (score == negatives).mean() / 2
                for score in positives
            ]
        )
    )


def rank_correlation(left: pd.Series, right: pd.Series) -> float:
    """Compute Spearman's correlation over the index values where both series are non-null."""
    ranks = pd.concat([left, right], axis=1).dropna().rank()
    return float(ranks.corr().iloc[0, 1])


def fit_logistic_regression(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the intercept and coefficients that minimize summed log loss plus an L2 penalty of 0.5 * ||coef||^2."""
    design = np.column_stack([np.ones(len(features)), features])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = logistic_scores(weights, features)
        hessian = (design.T * (probabilities * (1 - probabilities))) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty @ weights
        )
    return weights


def logistic_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -(weights[0] + features @ weights[1:])))


def right_singular_vectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the normalized squared singular values and the right singular vectors.

    Each vector's sign is chosen so that its largest-magnitude element is positive.
    """
    _, singular_values, vectors = np.linalg.svd(matrix, full_matrices=False)
    signs = np.sign([vector[np.abs(vector).argmax()] for vector in vectors])
    return singular_values**2 / np.sum(singular_values**2), vectors.T * signs


class LocalFeatures:
    """Train and test features in pandas, indexed by client and standardized with training set statistics."""

    def __init__(self, features: pd.DataFrame) -> None:
        features = features.set_index("sk_id_curr").sort_index()
        is_train = features.pop("split") == "train"
        self.all_labels = features.pop("target")
        self.unscaled = features.astype(float)
        scaled = (features - features[is_train].mean()) / features[is_train].std(
            ddof=0
        ).replace(0, 1)
        self.train, self.test, self.labels = (
            scaled[is_train],
            scaled[~is_train],
            self.all_labels[is_train],
        )

    def optimal_scores(self, components: np.ndarray | None = None) -> pd.Series:
        """Score the test set with an exact logistic regression fit, optionally projecting onto ``components`` first."""
        components = np.eye(self.train.shape[1]) if components is None else components
        weights = fit_logistic_regression(
            self.train.to_numpy() @ components, self.labels.to_numpy()
        )
        return pd.Series(
            logistic_scores(weights, self.test.to_numpy() @ components), self.test.index
        )


def validate_and_index_scores(scores: DataFrame | pd.DataFrame) -> pd.Series:
    """Assert that there is one probability per client and return the scores as a series sorted by client ID."""
    pdf = scores.toPandas() if isinstance(scores, DataFrame) else scores
    series = pdf.set_index("sk_id_curr").iloc[:, -1].sort_index()
    assert series.index.is_unique and series.between(0, 1).all()
    return series


class Crash(Exception):
    """Raised to simulate a process crash."""


def crash_before_marker(
    module: ModuleType, path_substring: str
) -> AbstractContextManager:
    """Patch a module to crash after writing data but before writing a marker whose path contains ``path_substring``."""

    def write_or_crash(spark: SparkSession, path: str) -> None:
        if path_substring in path:
            raise Crash(path)
        write_marker(spark, path)

    return mock.patch.object(module, "write_marker", write_or_crash)
