"""Resumable feature build that skips completed stages and rebuilds incomplete ones."""

import logging
from collections.abc import Callable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.columns import union_tables
from riskloom.operators.profile import value_ranges
from riskloom.plans.applications import application_features
from riskloom.plans.bureau import bureau_features
from riskloom.plans.feature_tables import (
    STANDARD_APPLICATION_FEATURES,
    feature_names,
    build_feature_table,
)
from riskloom.plans.previous import previous_loan_features
from riskloom.runtime.filesystem import list_names, write_marker
from riskloom.sources.tables import RawTables

_log = logging.getLogger(__name__)


class StageStore:
    """Store one Parquet table per stage under ``folder``, tracking completion with marker files.

    Input changes do not invalidate completed stages, so use a new folder when the data changes.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def path(self, stage: str) -> str:
        """Return the output path of a stage."""
        return f"{self._folder}/{stage}"

    def begin_run(self) -> int:
        """Record the start of a run and return its 1-based run number."""
        run = len(list_names(self._spark, f"{self._folder}/_runs")) + 1
        write_marker(self._spark, f"{self._folder}/_runs/{run}")
        return run

    def finished(self) -> dict[str, int]:
        """Map each completed stage to the number of the run that completed it."""
        markers = (
            name.rpartition(".")
            for name in list_names(self._spark, f"{self._folder}/_finished")
        )
        return {stage: int(run) for stage, _, run in markers}

    def write(self, stage: str, df: DataFrame, run: int) -> None:
        """Write a stage, overwriting any partial output from an interrupted run, then mark it complete."""
        df.write.mode("overwrite").parquet(self.path(stage))
        write_marker(self._spark, f"{self._folder}/_finished/{stage}.{run}")

    def read(self, stage: str) -> DataFrame:
        """Read the output of a completed stage."""
        if stage not in self.finished():
            raise LookupError(f"Stage {stage} is not finished in {self._folder}")
        return self._spark.read.parquet(self.path(stage))


def build_features(
    raw_tables: RawTables,
    store: StageStore,
    features: Sequence[str] = STANDARD_APPLICATION_FEATURES,
) -> None:
    """Run the ``bureau``, ``previous``, ``train_final`` and ``test_final`` stages, skipping completed ones."""
    get_applications = cache(
        lambda: application_features(*raw_tables.applications, features)
    )

    def join_history_features(df: DataFrame) -> DataFrame:
        return build_feature_table(df, store.read("bureau"), store.read("previous"))

    stage_builders: dict[str, Callable[[], DataFrame]] = {
        "bureau": lambda: bureau_features(raw_tables.bureau, raw_tables.bureau_balance),
        "previous": lambda: previous_loan_features(
            raw_tables.previous_application, raw_tables.histories
        ),
        "train_final": lambda: join_history_features(get_applications().train),
        "test_final": lambda: join_history_features(get_applications().test),
    }
    run = store.begin_run()
    completed_stages = store.finished()
    for stage, build in stage_builders.items():
        if stage in completed_stages:
            _log.info(
                "Run %d keeps stage %s from run %d", run, stage, completed_stages[stage]
            )
        else:
            _log.info("Run %d builds stage %s", run, stage)
            store.write(stage, build(), run)


def build_report(store: StageStore) -> DataFrame:
    """Report the run number, row count, value range and mean for each feature of every completed stage."""

    def profile_stage(stage: str, run: int) -> DataFrame:
        stage_df = store.read(stage)
        ranges_df = value_ranges(stage_df, feature_names(stage_df))
        return ranges_df.select(
            F.col("column_name").alias("feature"),
            F.lit(run).alias("finished_in_run"),
            *ranges_df.columns[1:],
        )

    return union_tables(
        {stage: profile_stage(stage, run) for stage, run in store.finished().items()},
        "stage",
    )
