"""Near-duplicate detection using MinHash LSH, verified against the full shingle sets.

1. Compute each text's MinHash signature: the minima of many universal hash functions over its shingles. Documents
   with identical shingle sets are linked immediately, and only one representative is processed further.
2. Bucket documents by signature band, and compare full signatures within each bucket. Connected components of the
   matching pairs form the candidate groups.
3. Compute exact Jaccard similarity only within each candidate group. Connected components of the verified pairs
   are the final duplicate clusters.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from riskloom.llm.batches import map_texts, mix64, text_or_empty
from riskloom.llm.components import connected_components
from riskloom.llm.set_links import Tiling, link_similar
from riskloom.runtime.scratch import materialize, materialize_phase

_SKETCH_SCHEMA = "struct<n_shingles: long, set_hash: binary, signature: binary>"
_SHINGLES_PER_STEP = 512
_SIGNATURE_FALSE_NEGATIVE_RATE = 1e-6


@dataclass(frozen=True)
class MinHashSettings:
    """MinHash LSH settings. The default false negative rate is about 6e-6 at the threshold, and lower above it."""

    shingle_words: int = 5
    threshold: float = 0.75
    bands: int = 32
    rows_per_band: int = 4
    seed: int = 42
    tiling: Tiling = Tiling()

    @property
    def hashes(self) -> int:
        return self.bands * self.rows_per_band

    def min_agreement(self) -> int:
        """Return how many signature values must match, allowing a 1e-6 false negative rate at the threshold."""
        n, p = self.hashes, self.threshold
        cdf = accumulate(
            math.comb(n, count) * p**count * (1 - p) ** (n - count)
            for count in range(n + 1)
        )
        return next(
            count
            for count, probability in enumerate(cdf)
            if probability > _SIGNATURE_FALSE_NEGATIVE_RATE
        )


DEFAULT_SETTINGS = MinHashSettings()


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: MinHashSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` (the smallest id in its cluster) and ``kept`` flag.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text shorter than the shingle size forms a single
    shingle; a null or blank text has none and matches nothing. Texts are never truncated, and the similarity
    threshold is inclusive. Shingles are compared by their 64-bit hashes.

    Ids must be integers. Rows with the same id belong to the same component, and rows with a null id are kept and
    never matched. Other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = docs.select(
        docs[id_col].cast("long").alias("id"), docs[text_col].alias("text")
    )
    clusters = materialize_phase(
        docs.sparkSession, partial(_cluster_duplicates, texts, settings)
    )
    is_representative = F.col("id").eqNullSafe(F.col("component_id"))
    return clusters.select(
        F.col("id").alias(id_col),
        "n_shingles",
        "component_id",
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    settings: MinHashSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` cluster, preserving all columns.

    Rows with the same id and text are deduplicated.
    """
    clusters = find_near_duplicates(docs, id_col, text_col, settings).toDF(
        "id", "size", "component", "kept"
    )
    rows = docs.select(
        docs[id_col].cast("long"), F.xxhash64(docs[text_col]), F.struct("*")
    ).toDF("id", "hash", "row")
    return (
        rows.join(clusters.filter("NOT kept"), "id", "left_anti")
        .dropDuplicates(["id", "hash"])
        .select("row.*")
    )


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted, distinct hashes of a text's shingles of ``shingle_words`` words."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    shingles = word_hashes
    for width in range(1, min(shingle_words, len(word_hashes))):
        shingles = mix64(shingles[:-1]) + word_hashes[width:]
    shingles.sort()
    return np.append(shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]])


def _cluster_duplicates(texts: DataFrame, settings: MinHashSettings) -> DataFrame:
    sketch = map_texts(
        "text", partial(_compute_sketches, settings=settings), _SKETCH_SCHEMA
    )
    sketches = materialize(
        texts.select("id", sketch.alias("sketch")).select("id", "sketch.*")
    )
    valid_sketches = sketches.filter("id IS NOT NULL AND n_shingles > 0")
    by_set = valid_sketches.groupBy("set_hash")
    distinct_sets = materialize(
        by_set.agg(F.min("id").alias("first"), F.first("signature").alias("payload"))
    )
    exact_match_edges = valid_sketches.join(distinct_sets, "set_hash").select(
        "id", "first"
    )
    representatives = distinct_sets.select(F.col("first").alias("id"), "payload")

    candidate_groups = materialize_phase(
        texts.sparkSession, partial(_find_candidate_groups, representatives, settings)
    )
    payload = text_or_empty("text").cast("binary").alias("payload")
    candidates = materialize(
        texts.join(candidate_groups, "id").select("group", "id", payload).distinct()
    )
    to_set = partial(shingle_set, shingle_words=settings.shingle_words)
    verified_edges = link_similar(
        candidates,
        to_set,
        Fraction(settings.threshold).limit_denominator(),
        settings.tiling,
    )

    components = connected_components(verified_edges.union(exact_match_edges))
    clusters = sketches.join(components, F.col("id") == F.col("node"), "left")
    return clusters.select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component_id")
    )


def _compute_sketches(texts: pa.Array, settings: MinHashSettings) -> pa.Array:
    """Compute each text's shingle count, set hash and signature (multiply-add-shift: ``(a * x + b) >> 32``)."""
    multipliers, offsets = np.random.default_rng(settings.seed).integers(
        0, 2**64, (2, settings.hashes, 1), np.uint64
    )
    sketches = []
    for text in texts.cast(pa.binary()).to_pylist():
        shingles = shingle_set(text, settings.shingle_words)
        keys = shingles >> np.uint64(32)
        min_hashes = np.full(settings.hashes, 2**64 - 1, np.uint64)
        for start in range(0, len(keys), _SHINGLES_PER_STEP):
            hashed = multipliers * keys[start : start + _SHINGLES_PER_STEP]
            hashed += offsets
            np.minimum(min_hashes, hashed.min(axis=1), out=min_hashes)
        signature = (min_hashes >> np.uint64(32)).astype("<u4").tobytes()
        sketches.append((len(shingles), xxh3_128_digest(shingles.tobytes()), signature))
    fields = [
        ("n_shingles", pa.int64()),
        ("set_hash", pa.binary()),
        ("signature", pa.binary()),
    ]
    return pa.array(sketches, pa.struct(fields))


def _signature_set(signature: bytes) -> np.ndarray:
    """Convert a signature to a set of MinHash values, each tagged with its position."""
    min_hashes = np.frombuffer(signature, "<u4")
    return np.arange(len(min_hashes), dtype=np.uint64) << np.uint64(32) | min_hashes


def _find_candidate_groups(
    originals: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return the ``id`` and ``group`` of each document that shares an LSH bucket with a similar signature."""
    band_bytes = 4 * settings.rows_per_band
    bands = (
        f"xxhash64({band}, substring(payload, {band * band_bytes + 1}, {band_bytes}))"
        for band in range(settings.bands)
    )
    buckets = originals.selectExpr("id", f"explode(array({', '.join(bands)})) AS group")
    # Similar documents collide in many bands, so deduplicate buckets with identical members.
    bucket_stats = buckets.groupBy("group").agg(
        F.min("id"), F.max("id"), F.count("*"), F.bit_xor(F.xxhash64("id"))
    )
    collisions = bucket_stats.toDF("group", "first", "last", "size", "roster").filter(
        "first < last"
    )
    distinct = (
        collisions.groupBy("first", "last", "size", "roster")
        .agg(F.min("group").alias("group"))
        .select("group")
    )
    members = materialize(buckets.join(distinct, "group").join(originals, "id"))

    min_matches = settings.min_agreement()
    threshold = Fraction(min_matches, 2 * settings.hashes - min_matches)
    components = connected_components(
        link_similar(members, _signature_set, threshold, settings.tiling)
    )
    roots = components.select("component").distinct().select("component", "component")
    return components.union(roots).toDF("id", "group")
