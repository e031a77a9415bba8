"""Tokenize documents with a ``tokenizers`` file and split the token IDs into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.batches import map_texts, broadcast_cached
from riskloom.llm.word_cache import WordCache

_PIECES_SCHEMA = "array<struct<start: long, length: long, ids: binary>>"
_WORDS_PER_CALL = 256
# Detects tokenizers that preserve whitespace or use context across it: they encode this differently word by word.
_PROBE_TEXT = " It's  a\ttest .\n\nOf 12 345 , 'll Σ ΟΔΟΣ ́x ?! \r\nend "


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split the token IDs into chunks of ``max_tokens``.

    Returns one row per chunk with the document ID, ``piece`` (zero-based chunk index), ``start`` (token offset),
    ``length`` and ``ids`` (little-endian 32-bit integers). Only a document's last chunk may be shorter. Special
    tokens, padding and truncation are disabled in the tokenizer. The tokenizer file is read on the driver.

    A null or empty text produces one chunk containing only ``end_id``. Every row is treated as a document, including
    duplicates and rows with a null ID. Other columns are ignored, and empty input produces an empty result.
    """
    chunker_factory = partial(_TokenChunker, max_tokens=max_tokens, end_id=end_id)
    get_chunker = broadcast_cached(
        docs.sparkSession,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        chunker_factory,
    )
    chunks = map_texts(
        docs[text_col], lambda texts: get_chunker().pieces(texts), _PIECES_SCHEMA
    )
    chunks_df = docs.select(
        docs[id_col].alias("document"), F.posexplode(chunks).alias("piece", "tokens")
    )
    return chunks_df.select(F.col("document").alias(id_col), "piece", "tokens.*")


class _TokenChunker:
    def __init__(self, tokenizer_json: str, max_tokens: int, end_id: int) -> None:
        self.max_tokens, self.end_id = max_tokens, end_id
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        word_suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        cacheable = word_suffix and sum(
            self.encode_words(_PROBE_TEXT.split()), []
        ) == self.encode_text(_PROBE_TEXT)
        self.cache = WordCache(self.encode_words) if cacheable else None

    def encode_text(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode_words(self, words: list[str]) -> list[list[int]]:
        ids = [[] for _ in words]
        for offset in range(0, len(words), _WORDS_PER_CALL):
            batch = words[offset : offset + _WORDS_PER_CALL]
            encoding = self.tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            for word_idx, token_id in zip(encoding.word_ids, encoding.ids):
                ids[offset + word_idx].append(token_id)
        return ids

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray | list[int]]:
        if self.cache is None:
            return map(self.encode_text, texts.to_pylist())
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        ids = self.cache.encode(words.flatten())
        return iter(
            np.split(
                ids.flatten().to_numpy(),
                ids.offsets.take(words.offsets).to_numpy()[1:-1],
            )
        )

    def cut(self, ids: np.ndarray | list[int]) -> list[tuple[int, int, bytes]]:
        ids = np.append(ids, self.end_id).astype("<u4")
        chunks = (
            (start, ids[start : start + self.max_tokens])
            for start in range(0, len(ids), self.max_tokens)
        )
        return [(start, len(chunk), chunk.tobytes()) for start, chunk in chunks]

    def pieces(self, texts: pa.Array) -> pa.Array:
        chunk_type = pa.struct(
            [("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
        )
        return pa.array(
            [self.cut(ids) for ids in self.encode(texts)], pa.list_(chunk_type)
        )
