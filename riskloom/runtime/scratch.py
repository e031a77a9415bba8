"""Materialize intermediate tables to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from riskloom.runtime.filesystem import resolve_hadoop_path
from riskloom.runtime.session import using_settings

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_lock = threading.Lock()
_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("made_in_scope")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    with _lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(
                spark.conf.get(_CHECKPOINT_DIR_KEY, None)
                or _create_temp_folder(sc.master)
            )
        return sc.getCheckpointDir()


def _create_temp_folder(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor of {master} can reach"
        )
    folder = tempfile.mkdtemp(prefix="riskloom-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and return a DataFrame that reads it back.

    Unlike a cache, the table returns the same rows after executor loss, supports column pruning on later scans, and
    gives the planner accurate size statistics. It is deleted when the program or its ``scratch_scope`` exits.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    if (scratch_paths := _scoped_scratch_paths.get(None)) is not None:
        scratch_paths.append(path)
    else:
        fs, hadoop_path = resolve_hadoop_path(df.sparkSession, path)
        fs.deleteOnExit(hadoop_path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that ``materialize`` created inside the block."""
    scratch_paths = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            fs, hadoop_path = resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def materialize_phase(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and clean up its intermediate scratch tables and shuffle files.

    This limits a job's peak disk usage to that of its largest phase rather than the sum of all phases.
    """
    outer_context = copy_context()
    with using_settings(spark, _SHUFFLE_CLEANUP_SETTINGS), scratch_scope(spark):
        return outer_context.run(materialize, build_fn())


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for repeated reads and unpersist it on exit. Lost partitions are recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
