"""Directory listing and small-file I/O on any Hadoop-compatible file system (HDFS, object stores, local disk)."""

from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is an existing file rather than a directory."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it doesn't exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    entries = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Concatenate the paths in the JVM to fetch the listing in one Py4J call instead of one per entry.
    listing = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        entries
    ).mkString("\n")
    return sorted(entry.rpartition("/")[2] for entry in listing.splitlines())


def write_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It cannot be partially written, so it can signal that other output is complete."""
    fs, marker_path = resolve_hadoop_path(spark, path)
    fs.create(marker_path, False).close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file without running a Spark job."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file without running a Spark job."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
