"""Exact substring deduplication across a corpus, using run-length indexes.

A corpus is too large for a single index. Identical windows share an anchor, so it is enough to index each anchor's
passages together.

1. Split texts into anchored passages. Shuffle only their locations, and drop those whose anchor occurs only once.
2. Count identical passages and fetch the bytes of one occurrence of each.
3. Index blocks of whole anchor groups and use their matching statistics to find the repeated windows.
4. Join the repeated ranges back to every occurrence of their passage.

An anchor inside boilerplate may be a hot key with too many distinct passages for one block. Those passages are
processed recursively as texts and re-anchored on longer n-grams. The last level anchors on whole windows, so only
identical windows share an anchor.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from riskloom.llm.anchors import split_passages
from riskloom.llm.batches import (
    SLICE_BYTES,
    limit_arrow_batch_size,
    byte_slices,
    flatten_bytes,
    map_row_stream,
)
from riskloom.llm.run_length_index import MAX_SYMBOLS, RunLengthIndex
from riskloom.runtime.scratch import materialize, materialize_phase

# Composite keys of two hashes each. A passage is identified by its anchor and the digest of its bytes.
_TEXT = ["key", "tag"]
_PASSAGE = ["anchor", "digest"]
_OCCURRENCE_SCHEMA = "anchor long, digest long, key long, tag long, start int, size int, copies long, repeated boolean, salt int"
_REMAINDER_SCHEMA = (
    "struct<spans: array<struct<start: long, stop: long>>, kept: binary, text: string>"
)


def remove_repeated_substrings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "deduplicated",
    min_bytes: int = 200,
    block_bytes: int = 1 << 17,
) -> DataFrame:
    """Remove repeated substrings of at least ``min_bytes`` from each text and add the result as ``output_col``.

    Texts are compared as UTF-8 bytes. Every occurrence is removed, including overlapping ones within a text;
    matches never span texts. The output struct has the maximal removed ``spans`` (``start`` and ``stop`` byte
    offsets), the ``kept`` bytes, and ``text``: those bytes decoded, dropping partial characters at span boundaries.
    ``block_bytes`` sets the index size and does not affect the result.

    A null text stays null, with no spans and no kept bytes. Texts shorter than ``min_bytes`` are unchanged, and
    long texts are never truncated. Every row counts as a document, so duplicate rows match each other, and ids may
    be null. Empty input gives empty output, and an existing ``output_col`` is replaced.

    ``docs`` is read three times and must have a deterministic row order, as a materialized table does.
    """
    if min_bytes < 1 or 2 * (block_bytes + 2 * min_bytes) > MAX_SYMBOLS:
        raise ValueError(
            f"min_bytes must be positive, and block_bytes + 2 * min_bytes at most {MAX_SYMBOLS // 2}"
        )
    key_cols = F.xxhash64(docs[id_col], docs[text_col]), F.hash(docs[text_col]).cast(
        "long"
    )
    keyed_docs = docs.select(*key_cols, F.struct("*")).toDF(*_TEXT, "row")
    original_text = F.col("row")[text_col]
    data = F.coalesce(original_text, F.lit("")).cast("binary")
    texts = keyed_docs.select(
        *_TEXT, data.alias("data"), F.lit(1).cast("long").alias("copies")
    )
    ngram_sizes = sorted(
        {max(1, min_bytes // 4), max(1, 3 * min_bytes // 4), min_bytes}
    )

    def collect_ranges_by_text() -> DataFrame:
        ranges = _find_repeated_ranges(texts, min_bytes, ngram_sizes, block_bytes)
        return ranges.groupBy(*_TEXT).agg(
            F.collect_set(F.array("start", "stop")).alias("marks")
        )

    docs_with_ranges = keyed_docs.join(
        materialize_phase(docs.sparkSession, collect_ranges_by_text), _TEXT, "left"
    )
    # Mark the UDF nondeterministic so that a filter on its result does not re-evaluate it in a second worker.
    remove_ranges_udf = F.arrow_udf(
        _remove_ranges_batch, _REMAINDER_SCHEMA
    ).asNondeterministic()
    remainder = remove_ranges_udf(F.when(F.col("marks").isNotNull(), data), "marks")
    result = F.coalesce(
        remainder, F.struct(F.array(), data, original_text).cast(_REMAINDER_SCHEMA)
    )
    passthrough_cols = (
        F.col("row")[name].alias(name) for name in docs.drop(output_col).columns
    )
    return docs_with_ranges.select(*passthrough_cols, result.alias(output_col))


def _find_repeated_ranges(
    texts: DataFrame, window: int, ngram_sizes: Sequence[int], block_bytes: int
) -> DataFrame:
    """Return possibly overlapping byte ranges whose union covers exactly the repeated windows of each text."""
    occurrences = materialize(
        _find_candidate_occurrences(texts, window, ngram_sizes[0])
    )
    passages = materialize(_distinct_passages(occurrences, texts))
    anchor_sizes = passages.groupBy("anchor").agg(
        F.sum(F.col("size") + 1).alias("bytes")
    )
    hot_anchors = (
        materialize(anchor_sizes.filter(F.col("bytes") > block_bytes).select("anchor"))
        if ngram_sizes[1:]
        else None
    )
    if hot_anchors is None or not hot_anchors.count():
        matches = _index_and_match(passages, window, block_bytes)
    else:
        hot_texts = (
            passages.join(hot_anchors, "anchor")
            .select(*_PASSAGE, "data", "copies")
            .toDF(*texts.columns)
        )
        hot_ranges = _find_repeated_ranges(
            materialize(hot_texts), window, ngram_sizes[1:], block_bytes
        )
        matches = _index_and_match(
            passages.join(hot_anchors, "anchor", "left_anti"), window, block_bytes
        )
        matches = matches.union(
            hot_ranges.groupBy(*_TEXT).agg(F.min("start"), F.max("stop"))
        )
    # All windows in a passage overlap, so its repeated windows form one contiguous range.
    ranges = occurrences.join(
        materialize(matches.toDF(*_PASSAGE, "first", "last")), _PASSAGE
    )
    return ranges.selectExpr(*_TEXT, "start + first AS start", "start + last AS stop")


def _find_candidate_occurrences(
    texts: DataFrame, window: int, ngram_size: int
) -> DataFrame:
    """Return the passage occurrences whose anchor appears more than once or may repeat within the passage."""
    limit_arrow_batch_size(texts.sparkSession)
    slice_bytes = max(1, SLICE_BYTES * (window - ngram_size + 8) // window)

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in byte_slices(batch["data"], slice_bytes):
                yield _extract_occurrences(batch[row_slice], window, ngram_size)

    occurrences = texts.filter(F.length("data") >= window).mapInArrow(
        extract_from_batches, _OCCURRENCE_SCHEMA
    )
    flagged = occurrences.withColumn(
        "company", F.count("*").over(Window.partitionBy("anchor", "salt")) > 1
    )
    return flagged.filter("repeated OR company").drop("repeated", "salt", "company")


def _extract_occurrences(
    texts: pa.RecordBatch, window: int, ngram_size: int
) -> pa.RecordBatch:
    """Extract passage occurrences, salting all but each anchor's first, which is used for the cross-batch count."""
    data, offsets = flatten_bytes(texts["data"])
    rows, starts, sizes, anchors = split_passages(data, offsets, window, ngram_size)
    buffer = data.tobytes()
    contents = [
        buffer[start:stop]
        for start, stop in zip(starts.tolist(), (starts + sizes).tolist())
    ]
    digests = np.fromiter(
        map(xxh3_64_intdigest, contents), np.uint64, len(contents)
    ).view(np.int64)
    keys, tags, copies = (texts[name].to_numpy()[rows] for name in (*_TEXT, "copies"))
    _, first_indices, groups, counts = np.unique(
        anchors, return_index=True, return_inverse=True, return_counts=True
    )
    salts = (keys + starts).astype(np.int32) & 0xFFFF | 1
    salts[first_indices] = 0
    periodic = np.fromiter(
        (_may_have_internal_repeat(content, window) for content in contents),
        bool,
        len(contents),
    )
    repeated = (counts[groups] > 1) | (copies > 1) | periodic
    numeric_cols = [
        (starts - offsets[rows]).astype(np.int32),
        sizes.astype(np.int32),
        copies,
    ]
    names = [*_PASSAGE, *_TEXT, "start", "size", "copies", "repeated", "salt"]
    return pa.record_batch(
        [anchors, digests, keys, tags, *numeric_cols, repeated, salts], names
    )


def _may_have_internal_repeat(passage: bytes, window: int) -> bool:
    """Check a necessary condition for two equal windows: the bytes shared by all windows recur later in the passage."""
    shared_start = len(passage) - window
    return (
        passage.find(
            passage[shared_start : min(window, shared_start + 16)], shared_start + 1
        )
        >= 0
    )


def _distinct_passages(occurrences: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct passage with its bytes, size and occurrence count."""
    source = F.min(F.struct(*_TEXT, "start", "size")).alias("source")
    counts = (
        occurrences.groupBy(*_PASSAGE)
        .agg(F.sum("copies").alias("copies"), source)
        .select("*", "source.*")
    )
    lookups = counts.groupBy(*_TEXT).agg(
        F.collect_list(F.array(*_PASSAGE, "copies", "start", "size")).alias("wanted")
    )
    sources = (
        texts.drop("copies")
        .join(lookups, _TEXT)
        .dropDuplicates(_TEXT)
        .select("data", "wanted")
    )

    def extract_passages(rows: Iterator[tuple]) -> Iterator[tuple]:
        for data, passages in rows:
            for anchor, digest, copies, start, size in sorted(
                passages, key=itemgetter(3)
            ):
                yield anchor, digest, copies, size, data[start : start + size]

    return map_row_stream(
        sources,
        extract_passages,
        "anchor long, digest long, copies long, size int, data binary",
    )


def _index_and_match(passages: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """Return the byte range covered by each passage's repeated windows, omitting passages that have none."""

    def match_blocks(rows: Iterator[tuple]) -> Iterator[tuple]:
        for block in _group_into_blocks(rows, block_bytes):
            anchors, digests, copies, contents = zip(*block)
            first, last = RunLengthIndex(contents, copies).long_matches(window)
            ranges = zip(anchors, digests, first.tolist(), (last + window).tolist())
            yield from (match for match in ranges if match[2] >= 0)

    partitioned = (
        passages.select(*_PASSAGE, "copies", "data")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return map_row_stream(
        partitioned, match_blocks, "anchor long, digest long, start int, stop int"
    )


def _group_into_blocks(
    rows: Iterable[tuple], block_bytes: int
) -> Iterator[list[tuple]]:
    """Batch rows sorted by anchor into blocks, keeping each anchor's rows in the same block."""
    block, size = [], 0
    for _, group in groupby(rows, itemgetter(0)):
        for row in group:
            block.append(row)
            size += len(row[-1]) + 1
        if size >= block_bytes:
            yield block
            block, size = [], 0
    if block:
        yield block


def _remove_ranges_batch(data: pa.Array, marks: pa.Array) -> pa.Array:
    span_type = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
    result_type = pa.struct(
        [("spans", pa.list_(span_type)), ("kept", pa.binary()), ("text", pa.string())]
    )
    return pa.array(
        [
            ranges and _remove_ranges(text.as_py(), ranges)
            for text, ranges in zip(data, marks.to_pylist())
        ],
        result_type,
    )


def _remove_ranges(
    data: bytes, marks: list[list[int]]
) -> tuple[list[tuple[int, int]], bytes, str]:
    bounds = []
    for start, stop in sorted(marks):
        if bounds and start <= bounds[-1]:
            bounds[-1] = max(bounds[-1], stop)
        else:
            bounds += [start, stop]
    parts = [
        data[start:stop]
        for start, stop in zip([0, *bounds[1::2]], [*bounds[::2], len(data)])
    ]
    return (
        list(zip(bounds[::2], bounds[1::2])),
        b"".join(parts),
        "".join(part.decode(errors="ignore") for part in parts),
    )
