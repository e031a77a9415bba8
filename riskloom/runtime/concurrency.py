"""Submit independent Spark jobs concurrently so that straggler tasks don't leave the cluster idle."""

from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

K = TypeVar("K")
R = TypeVar("R")


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run the jobs in threads that inherit the caller's job group and context; return their results in order."""
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(len(jobs)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[K], R], keys: Collection[K]
) -> dict[K, R]:
    """Run ``job`` on each key concurrently and return a mapping from key to result."""
    return dict(
        zip(keys, run_concurrently(spark, *(partial(job, key) for key in keys)))
    )
