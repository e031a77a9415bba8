"""Fuzzy document fingerprints using context-triggered piecewise hashing (Kornblum, 2006).

A text is split wherever the rolling hash of the last seven bytes falls in the lowest ``1 / block size`` of the hash
range, and each chunk contributes one signature character. Chunk boundaries depend only on nearby bytes, so an edit
changes only the characters of the affected chunks. The fingerprint format is
``block size:signature:signature at twice the block size``.
"""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.batches import sliding_uint64, map_texts, mix64

CONTEXT_BYTES = 7

_BASE64_ALPHABET = np.frombuffer(
    (string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/").encode(),
    np.uint8,
)


def fingerprint(text: Column | str, max_chunks: int = 64) -> Column:
    """Fingerprint a whole text using the smallest power-of-two block size that gives at most ``max_chunks`` chunks.

    Identical texts have identical fingerprints. Null is treated as an empty string, whose fingerprint is ``1::``.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _fingerprint(data, max_chunks)
                for data in texts.cast(pa.binary()).to_pylist()
            ],
            pa.string(),
        )

    return map_texts(text, fingerprint_batch, "string")


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Score two fingerprints from 0 to 1, as one minus the edit distance divided by the longer signature's length.

    Signatures are compared at the smallest common block size, and score 0 if there is none. Identical
    fingerprints score 1, including those of empty texts. The result is null if either input is null.
    """
    left = F.split(left, ":")
    right = F.split(right, ":")
    common_size = F.greatest(left[0].cast("double"), right[0].cast("double"))

    def select_signature(parts: Column) -> Column:
        ratio = common_size / parts[0].cast("double")
        return F.when(ratio == 1, parts[1]).when(ratio == 2, parts[2])

    left_sig = select_signature(left)
    right_sig = select_signature(right)
    similarity = 1 - F.levenshtein(left_sig, right_sig) / F.greatest(
        F.length(left_sig), F.length(right_sig), F.lit(1)
    )
    return F.when(
        left.isNotNull() & right.isNotNull(), F.coalesce(similarity, F.lit(0.0))
    )


def _fingerprint(data: bytes, max_chunks: int) -> str:
    if not data:
        return "1::"
    contexts = sliding_uint64(bytes(CONTEXT_BYTES - 1) + data)[
        : len(data)
    ] << np.uint64(8 * (8 - CONTEXT_BYTES))
    hashes = mix64(mix64(contexts + np.uint64(1)))
    # Each leading zero bit doubles the block size at which a hash triggers a boundary. Choose a block size that
    # excludes the first boundary that would exceed max_chunks.
    log2_block_size = 0
    if len(data) > max_chunks:
        log2_block_size = (
            65
            - int(
                np.partition(hashes[:-1], max_chunks - 1)[max_chunks - 1]
            ).bit_length()
        )
    return f"{2**log2_block_size}:{_signature(hashes, log2_block_size)}:{_signature(hashes, log2_block_size + 1)}"


def _signature(hashes: np.ndarray, log2_block_size: int) -> str:
    """Encode each chunk as one Base64 character, derived from the sum of its rolling hashes."""
    chunk_starts = np.concatenate(
        [[0], np.flatnonzero(hashes[:-1] < (1 << 64) >> log2_block_size) + 1]
    )
    return (
        _BASE64_ALPHABET[np.add.reduceat(hashes, chunk_starts) >> np.uint64(58)]
        .tobytes()
        .decode()
    )
