"""Cache token IDs per distinct word, for tokenizers whose tokens never cross a word boundary."""

from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc


class WordCache:
    """Caches the token IDs that ``encode_words`` returns for each word, using at most ``max_bytes`` of memory.

    Entries are never evicted, because frequent words tend to appear early. Once the cache is full, uncached words
    are re-encoded when they recur.
    """

    def __init__(
        self,
        encode_words: Callable[[list[str]], list[list[int]]],
        max_bytes: int = 24 << 20,
    ) -> None:
        self.encode_words = encode_words
        self.max_bytes = max_bytes
        self.words = pa.array([], pa.string())
        self.encodings = pa.array([], pa.list_(pa.int32()))

    def encode(self, words: pa.Array) -> pa.ListArray:
        """Return the token IDs for each word."""
        dict_array = words.dictionary_encode()
        hit_indices = pc.indices_nonzero(pc.is_in(self.words, dict_array.dictionary))
        cached_words = self.words.take(hit_indices)
        new_words = dict_array.dictionary.filter(
            pc.invert(pc.is_in(dict_array.dictionary, cached_words))
        )
        new_encodings = pa.array(
            self.encode_words(new_words.to_pylist()), self.encodings.type
        )
        encoding_indices = pc.index_in(
            dict_array.dictionary, pa.concat_arrays([cached_words, new_words])
        )
        encodings = pa.concat_arrays([self.encodings.take(hit_indices), new_encodings])
        if (
            sum(
                array.nbytes
                for array in (self.words, self.encodings, new_words, new_encodings)
            )
            <= self.max_bytes
        ):
            self.words = pa.concat_arrays([self.words, new_words])
            self.encodings = pa.concat_arrays([self.encodings, new_encodings])
        return encodings.take(encoding_indices.take(dict_array.indices))
