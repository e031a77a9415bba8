"""Helpers for running Python functions on text in Arrow batches bounded by byte size rather than row count."""

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

SLICE_BYTES = 2 << 20
_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at twice ``SLICE_BYTES``, unless the session already sets a limit.

    With Spark's default of 64 MB, each task holds several copies of a batch off-heap. The setting must stay in
    place, because Spark reads it at query execution time.
    """
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, 2 * SLICE_BYTES)


def text_or_empty(text: Column | str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string and invalid bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def byte_slices(values: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a string or binary array into consecutive slices that exceed ``max_bytes`` by at most one value."""
    byte_offsets = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    slice_starts = np.flatnonzero(np.diff(byte_offsets // max_bytes, prepend=-1))
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(values)])
    )


def map_texts(
    text: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF to batch slices of whole texts, sanitized by ``text_or_empty``."""
    limit_arrow_batch_size(SparkSession.active())

    @F.arrow_udf(return_type)
    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in byte_slices(texts):
                yield func(texts[row_slice])
            pa.default_memory_pool().release_unused()

    return process_slices(text_or_empty(text))


def map_row_stream(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: StructType | str,
    rows_per_batch: int = 4096,
) -> DataFrame:
    """Stream each partition's rows through ``func`` in order, without loading the whole partition into memory."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        results = iter(func(rows))
        while output_rows := list(islice(results, rows_per_batch)):
            yield pa.record_batch(
                list(map(list, zip(*output_rows))), schema=arrow_schema
            )

    return df.mapInArrow(process_partition, schema)


def broadcast_cached(
    spark: SparkSession, data: object, factory: Callable[..., T]
) -> Callable[[], T]:
    """Broadcast model-sized ``data`` and return a getter for ``factory(data)``, which is cached across tasks."""
    broadcast = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["data"])
        return cache["built"]

    return get_or_build


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array that contains no nulls."""
    values = values.cast(pa.large_binary())
    offsets = np.frombuffer(values.buffers()[1], np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    data = np.frombuffer(values.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def sliding_uint64(data: np.ndarray | bytes) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end of the data."""
    return np.ndarray(len(data), "<u8", bytes(data) + bytes(8), strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit integers."""
    mixed = values * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    return mixed
