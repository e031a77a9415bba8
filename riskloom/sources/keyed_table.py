"""A Parquet table that supports upserts by key, for clusters without a transactional table format.

Keys are hashed into buckets. Each upsert writes its rows as a new version, then a manifest of each bucket's live
versions, and finally a commit marker named after the change ID. Readers use the latest committed manifest, so they
never see a partial write, and upserts are idempotent: a committed change is never reapplied. No operation lists the
version history. The table assumes a single writer and never deletes old versions.
"""

import json
import re
from bisect import bisect_left
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from riskloom.runtime.filesystem import (
    exists,
    list_names,
    read_text,
    write_marker,
    write_text,
)

# The next upsert compacts any bucket with this many versions, which caps the versions a read has to merge.
MAX_LIVE_VERSIONS = 16

_VERSION, _BUCKET = "_version", "_bucket"


class Manifest(NamedTuple):
    """A table version, the ID of the change that created it, and the live versions of each bucket."""

    version: int
    change: str | None
    live: list[list[int]]


class KeyedTable:
    """A table with one row per ``key``, stored under ``folder`` and hash-partitioned into ``buckets`` buckets.

    The latest row for a key replaces earlier ones, unless ``merge`` is given to combine rows into one per key.
    An existing table keeps its original bucket count.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: Sequence[str],
        schema: StructType,
        buckets: int = 1,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._key = list(key)
        self._buckets = buckets
        self._schema = StructType([*schema, StructField(_VERSION, IntegerType())])
        self._merge = merge or self._newest

    def manifest(self) -> Manifest:
        """Return the latest committed manifest. Version numbers are contiguous, so exponential search finds it."""
        upper_bound = 1
        while exists(self._spark, self._path(upper_bound)):
            upper_bound *= 2
        num_versions = bisect_left(
            range(upper_bound),
            True,
            key=lambda version: not exists(self._spark, self._path(version)),
        )
        for version in reversed(range(num_versions)):
            if list_names(self._spark, f"{self._path(version)}/_change"):
                return Manifest(
                    *json.loads(
                        read_text(self._spark, f"{self._path(version)}/_manifest.json")
                    )
                )
        return Manifest(-1, None, [[] for _ in range(self._buckets)])

    def has(self, change_id: str) -> bool:
        """Return whether ``change_id`` has already been committed."""
        if not re.fullmatch(r"[\w-][\w.-]*", change_id):
            raise ValueError(
                f"The name of a change must be usable as a file name, unlike {change_id!r}"
            )
        pointer_path = f"{self._folder}/_changes/{change_id}"
        version = (
            read_text(self._spark, pointer_path)
            if exists(self._spark, pointer_path)
            else ""
        )
        return bool(version) and exists(
            self._spark, f"{self._path(int(version))}/_change/{change_id}"
        )

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read a snapshot, unaffected by later upserts. If ``keys`` is given, filter to them and prune other buckets."""
        live_versions = self.manifest().live
        if keys is None:
            buckets, rows = range(len(live_versions)), self._stored(
                live_versions, range(len(live_versions))
            )
        else:
            buckets = [
                row[0]
                for row in self._with_bucket(keys, len(live_versions))
                .select(_BUCKET)
                .distinct()
                .collect()
            ]
            rows = self._stored(live_versions, buckets).join(
                keys.select(*self._key), self._key, "left_semi"
            )
        return (
            self._merge(rows)
            if any(len(live_versions[bucket]) > 1 for bucket in buckets)
            else rows
        ).drop(_VERSION)

    def last_upserted(self) -> DataFrame:
        """Return the rows written by the latest change."""
        version, _, live_versions = self.manifest()
        return self._stored(
            [[version] * (version in versions) for versions in live_versions],
            range(len(live_versions)),
        ).drop(_VERSION)

    def upsert(self, rows: DataFrame, change_id: str) -> bool:
        """Upsert ``rows`` (one per key). Return False without writing if ``change_id`` is already committed."""
        if self.has(change_id):
            return False
        version, _, live_versions = self.manifest()
        if buckets_to_compact := [
            bucket
            for bucket, versions in enumerate(live_versions)
            if len(versions) >= MAX_LIVE_VERSIONS
        ]:
            retained_versions = [
                [] if bucket in buckets_to_compact else versions
                for bucket, versions in enumerate(live_versions)
            ]
            version, _, live_versions = self._write(
                self._merge(self._stored(live_versions, buckets_to_compact)),
                version + 1,
                None,
                retained_versions,
            )
        self._write(rows, version + 1, change_id, live_versions)
        return True

    def superseded_paths(self) -> list[str]:
        """List version directories whose Parquet files new reads no longer need, for cleanup by a retention job."""
        latest_version, _, live_versions = self.manifest()
        referenced_versions = set().union(*live_versions)
        return [
            self._path(version)
            for version in range(latest_version)
            if version not in referenced_versions
        ]

    def _path(self, version: int) -> str:
        return f"{self._folder}/version-{version:09d}"

    def _with_bucket(self, rows: DataFrame, buckets: int) -> DataFrame:
        key_cols = (F.col(name).cast(self._schema[name].dataType) for name in self._key)
        return rows.withColumn(
            _BUCKET,
            F.pmod(F.xxhash64(*key_cols), F.lit(buckets)) if buckets > 1 else F.lit(0),
        )

    def _stored(
        self, live_versions: list[list[int]], buckets: Iterable[int]
    ) -> DataFrame:
        paths = (
            f"{self._path(version)}/{_BUCKET}={bucket}"
            for bucket in buckets
            for version in live_versions[bucket]
        )
        return self._spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _write(
        self,
        rows: DataFrame,
        version: int,
        change_id: str | None,
        live_versions: list[list[int]],
    ) -> Manifest:
        """Write and commit a version on top of ``live_versions``. A version without a ``change_id`` is a compaction."""
        path = self._path(version)
        rows = self._with_bucket(rows, len(live_versions)).withColumn(
            _VERSION, F.lit(version)
        )
        rows = rows.repartition(_BUCKET) if len(live_versions) > 1 else rows
        # Any files an interrupted writer left at this version were never committed, so overwrite them.
        rows.write.option("partitionOverwriteMode", "static").parquet(
            path, "overwrite", partitionBy=_BUCKET
        )
        partition_dirs = set(list_names(self._spark, path))
        live_versions = [
            versions + [version] * (f"{_BUCKET}={bucket}" in partition_dirs)
            for bucket, versions in enumerate(live_versions)
        ]
        manifest = Manifest(version, change_id, live_versions)
        write_text(self._spark, f"{path}/_manifest.json", json.dumps(manifest))
        if change_id:
            write_text(
                self._spark, f"{self._folder}/_changes/{change_id}", str(version)
            )
        write_marker(self._spark, f"{path}/_change/{change_id or '+compaction'}")
        return manifest

    def _newest(self, rows: DataFrame) -> DataFrame:
        version_rank = F.row_number().over(
            Window.partitionBy(self._key).orderBy(F.desc(_VERSION))
        )
        return rows.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
