"""Streaming sources and sinks with exactly-once semantics across restarts."""

import posixpath
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.runtime.filesystem import is_file

Trigger = Mapping[str, bool | str]

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep a job running.
AVAILABLE_NOW: Trigger = {"availableNow": True}


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_bytes: int = 256 * 2**30,
) -> DataFrame:
    """Read a Parquet stream from ``path``, either a directory of incoming files or a single file."""
    if is_file(spark, path):
        # Spark can only stream a single file if its path is a glob pattern.
        parent, name = posixpath.split(path)
        path = posixpath.join(parent, "{" + name + "}")
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )


def start_parquet_append(
    stream: DataFrame, path: str, checkpoint: str, trigger: Trigger
) -> StreamingQuery:
    """Append each row to a Parquet table exactly once. Spark's file sink hides files from failed batches."""
    return stream.writeStream.trigger(**trigger).start(
        path, "parquet", checkpointLocation=checkpoint
    )


def start_foreach_batch(
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, str], bool],
    checkpoint: str,
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``apply_batch`` with each micro-batch of new or updated rows and a name that is stable across replays.

    ``apply_batch`` must return False for a batch it has already processed.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not apply_batch(batch_df, f"batch{batch_id}"):
            # Force evaluation: Spark only commits a replayed batch's state if its rows are computed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return writer.trigger(**trigger).start(checkpointLocation=checkpoint)
