"""SentencePiece encoding and decoding. Encoding preserves each piece's byte span in the original text.

Texts are normalized here to track the source offset of each byte. The sentencepiece library runs with its own
normalizer disabled and only segments the text. Piece boundaries are then mapped back to source offsets.
"""

from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from riskloom.llm.batches import map_texts, lengths_to_offsets, broadcast_cached
from riskloom.llm.piece_model import (
    ADD_DUMMY_PREFIX,
    BYTE_PIECE,
    CHARACTER_MAP,
    PIECE_TEXT,
    PIECE_TYPE,
    REMOVE_EXTRA_SPACES,
    SPACE_MARK,
    PieceModel,
    with_normalizer,
)
from riskloom.llm.piece_normalizer import Normalizer
from riskloom.llm.word_cache import WordCache

_ENCODING_SCHEMA = "struct<ids: array<int>, starts: array<int>, stops: array<int>>"
_NO_NORMALIZATION = {CHARACTER_MAP: b"", ADD_DUMMY_PREFIX: 0, REMOVE_EXTRA_SPACES: 0}


def encode_pieces(
    docs: DataFrame,
    model_path: str,
    text_col: str = "text",
    output_col: str = "pieces",
    add_end_id: bool = True,
) -> DataFrame:
    """Tokenize texts into ``output_col``, a struct of token ``ids`` and their ``starts`` and ``stops`` in UTF-8 bytes.

    The ids match the library's output without sampling. Pieces with no source text of their own have an empty span:
    the dummy space, the EOS token, and all but the last piece of a character that is split into several pieces.

    A null text is treated as empty and yields only the EOS id. Texts are never truncated. Duplicate rows are
    preserved, empty input gives empty output, and an existing ``output_col`` is replaced. The model file is read
    on the driver.
    """
    encoder = broadcast_cached(
        docs.sparkSession,
        Path(model_path).read_bytes(),
        partial(Encoder, add_end_id=add_end_id),
    )
    return docs.withColumn(
        output_col,
        map_texts(
            docs[text_col], lambda texts: encoder().encode(texts), _ENCODING_SCHEMA
        ),
    )


def decode_pieces(
    df: DataFrame, model_path: str, ids_col: str = "ids", output_col: str = "decoded"
) -> DataFrame:
    """Decode token ids to text in ``output_col``, replacing any existing column of that name.

    Null ids are skipped, and a null or empty array decodes to an empty string. Out-of-vocabulary ids raise an error.
    """
    processor = broadcast_cached(
        df.sparkSession, Path(model_path).read_bytes(), _load_processor
    )

    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        id_lists = (
            row.values.drop_null().to_numpy().tolist() if row.is_valid else []
            for row in ids
        )
        return pa.array(
            [processor().decode(row) if row else "" for row in id_lists], pa.string()
        )

    return df.withColumn(output_col, decode(F.col(ids_col)))


def _load_processor(serialized: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=serialized, num_threads=1)


class Encoder:
    """Encodes Arrow arrays of texts with a SentencePiece model."""

    def __init__(self, serialized: bytes, add_end_id: bool) -> None:
        model = PieceModel(serialized)
        self.normalizer = Normalizer(model)
        self.segmenter = _load_processor(with_normalizer(serialized, _NO_NORMALIZATION))
        self.end_id = self.segmenter.eos_id() if add_end_id else None
        self.by_word = model.splits_at_spaces()
        self.cache = WordCache(self.segmenter.encode, max_bytes=8 << 20)
        sizes = [
            1 if piece.get(PIECE_TYPE) == BYTE_PIECE else len(piece[PIECE_TEXT])
            for piece in model.pieces
        ]
        self.piece_bytes = np.array(sizes, np.int32)

    def encode(self, texts: pa.Array) -> pa.StructArray:
        """Return the token ids and source spans of each text. ``texts`` must not contain nulls."""
        aligned = [
            self.normalizer.normalize(text)
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        text_offsets = lengths_to_offsets([len(text.data) for text in aligned])
        ids, piece_offsets = self._segment(
            self._words(b"".join(text.data for text in aligned), text_offsets)
        )
        first_pieces = np.searchsorted(piece_offsets, text_offsets)
        columns = [], [], []
        for text, offset, (start, stop) in zip(
            aligned, text_offsets, pairwise(first_pieces)
        ):
            bounds = text.origins[piece_offsets[start : stop + 1] - offset]
            for column, values in zip(
                columns, (ids[start:stop], bounds[:-1], bounds[1:])
            ):
                column.append(values)
            if self.end_id is not None:
                for column, values in zip(
                    columns, ([self.end_id], bounds[-1:], bounds[-1:])
                ):
                    column.append(values)
        row_offsets = pa.array(
            lengths_to_offsets(np.diff(first_pieces) + (self.end_id is not None)),
            pa.int32(),
        )
        arrays = [
            pa.ListArray.from_arrays(
                row_offsets, np.concatenate(column, dtype=np.int32)
            )
            for column in columns
        ]
        return pa.StructArray.from_arrays(arrays, ["ids", "starts", "stops"])

    def _words(self, data: bytes, text_offsets: np.ndarray) -> pa.Array:
        """Split normalized texts before each run of space marks if the model allows it; otherwise keep them whole."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.by_word:
            codes = np.frombuffer(bytes(3) + data + bytes(3), np.uint8)
            is_space = (
                (codes[:-2] == SPACE_MARK[0])
                & (codes[1:-1] == SPACE_MARK[1])
                & (codes[2:] == SPACE_MARK[2])
            )
            is_boundary = is_space[3:] & ~is_space[:-3]
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary).astype(np.int32)
        return pa.StringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )

    def _segment(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all words and the offsets of their pieces in the normalized bytes."""
        encoded = self.cache.encode(words)
        ids = encoded.flatten().to_numpy()
        word_offsets = encoded.offsets.to_numpy()
        sizes = self.piece_bytes[ids]
        # Without byte fallback, an unknown token can cover text of any length, so re-encode as strings to measure it.
        for i in np.unique(
            np.searchsorted(
                word_offsets, np.flatnonzero(ids == self.segmenter.unk_id()), "right"
            )
            - 1
        ):
            pieces = self.segmenter.encode(words[i].as_py(), out_type=str)
            sizes[word_offsets[i] : word_offsets[i + 1]] = [
                len(piece.encode()) for piece in pieces
            ]
        return ids, lengths_to_offsets(sizes)
