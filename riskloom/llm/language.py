"""Compression-based language identification: predict the language whose dictionary compresses a text best.

Each language has a Zstandard raw-content dictionary built from phrases in its training texts. A text is compressed
with every dictionary, and the prediction is rejected when the two smallest compressed sizes are too close.
"""

import random
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.scalars import map_values
from riskloom.llm.batches import map_texts, broadcast_cached, text_or_empty

UNDETERMINED = "und"
EXCERPT_CHARS = 512
# Compress in fixed-size windows; otherwise a long text would act as its own dictionary.
WINDOW_BYTES = 2048

_PHRASE_WORDS = 3
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_RESULT_SCHEMA = (
    "struct<lang: string, score: double, margin: double, accepted: boolean>"
)


@dataclass(frozen=True)
class LanguageModel:
    """Compression dictionaries keyed by language, in descending order of language frequency."""

    dictionaries: dict[str, bytes]


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    examples_per_language: int = 1000,
    max_languages: int = 256,
) -> LanguageModel:
    """Build a compression dictionary per language from a deterministic sample of document excerpts.

    Each dictionary uses at most ``examples_per_language`` excerpts of ``EXCERPT_CHARS`` characters, so the model
    does not grow with the corpus. Raises ``ValueError`` if there are more than ``max_languages`` languages. Rows
    with a null language or no letters are ignored; if no rows remain, the model is empty.
    """
    labelled = docs.select(
        docs[lang_col].alias("lang"), text_or_empty(docs[text_col]).alias("text")
    )
    labelled = labelled.filter(F.col("lang").isNotNull())
    counts = (
        labelled.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"{lang_col} has more than {max_languages} values; raise max_languages if that is intended"
        )
    if not counts:
        return LanguageModel({})
    excerpt_start = (
        F.greatest((F.length("text") - EXCERPT_CHARS) / 2, F.lit(0)).cast("int") + 1
    )
    excerpts = labelled.select(
        "lang", F.substring("text", excerpt_start, EXCERPT_CHARS).alias("excerpt")
    )
    sample_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("excerpt"), "excerpt")
    )
    # Downsample by hash to about twice the target size, so a frequent language cannot overload a single task.
    hash_bucket = F.pmod(
        F.xxhash64("excerpt"), map_values(F.col("lang"), dict(counts), default=1)
    )
    candidates = excerpts.filter(
        (hash_bucket < 2 * examples_per_language) & F.col("excerpt").rlike(r"\p{L}")
    )
    sample = candidates.distinct().withColumn("place", sample_rank)
    by_language = defaultdict(list)
    for lang, excerpt, _ in sample.filter(
        F.col("place") <= examples_per_language
    ).collect():
        by_language[lang].append(excerpt)
    return LanguageModel(
        {
            lang: _build_dictionary(by_language[lang])
            for lang, _ in counts
            if lang in by_language
        }
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text_col: str = "text",
    output_col: str = "language",
    min_margin: float = 0.02,
) -> DataFrame:
    """Add ``output_col``, a struct of ``lang``, ``score``, ``margin`` and ``accepted``, to every row.

    ``margin`` is the relative reduction in compressed size from the second-best language to the best (1 for a
    single-language model), and ``accepted`` is true when it is at least ``min_margin``. ``score``, from 0 to 1, is
    the best language's normalized weight, where each extra compressed byte halves a language's weight. Ties
    resolve to the more frequent language and are not accepted.

    If the text is null or has no letters, or the model is empty, the result is ``und`` with score 0 and is not
    accepted. Texts are never truncated. Duplicate rows are preserved, empty input returns an empty DataFrame,
    and an existing ``output_col`` is overwritten.
    """
    classifier = broadcast_cached(
        docs.sparkSession,
        model.dictionaries,
        partial(_Classifier, min_margin=min_margin),
    )
    return docs.withColumn(
        output_col,
        map_texts(
            docs[text_col], lambda texts: classifier().judge(texts), _RESULT_SCHEMA
        ),
    )


def _words(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield each text's lowercase words, dropping digits and ASCII punctuation, which carry no language signal."""
    for text in pc.utf8_lower(texts).cast(pa.binary()).to_pylist():
        yield text.translate(_LETTERS_ONLY).split()


def _build_dictionary(excerpts: list[str]) -> bytes:
    """Concatenate distinct short phrases, shuffled so a quoted foreign passage cannot produce a long match."""
    phrases = set()
    for words in _words(pa.array(excerpts)):
        phrases.update(
            b" ".join(words[i : i + _PHRASE_WORDS])
            for i in range(0, len(words), _PHRASE_WORDS)
        )
    shuffled = random.Random(0).sample(sorted(phrases), len(phrases))
    return b" ".join([b"", *shuffled, b""]).ljust(8)


class _Classifier:
    def __init__(self, dictionaries: dict[str, bytes], min_margin: float) -> None:
        self.languages = np.array([*dictionaries, UNDETERMINED], object)
        self.min_margin = min_margin
        self.compressors = []
        # These parameters leave literals uncompressed, so only matches reduce the output size.
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST,
            target_length=1,
            min_match=5,
            window_log=22,
            hash_log=17,
            chain_log=16,
            search_log=1,
        )
        for content in dictionaries.values():
            dictionary = zstandard.ZstdCompressionDict(
                content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
            )
            dictionary.precompute_compress(compression_params=params)
            self.compressors.append(
                zstandard.ZstdCompressor(
                    dict_data=dictionary, compression_params=params
                )
            )

    def sizes(self, texts: pa.Array) -> np.ndarray:
        """Return compressed sizes in bytes, with one row per text and one column per dictionary."""
        normalized = (b" ".join([b"", *words, b""]) for words in _words(texts))
        windows = [
            [text[i : i + WINDOW_BYTES] for i in range(0, len(text), WINDOW_BYTES)]
            for text in normalized
        ]
        sizes = np.zeros((len(texts), max(1, len(self.compressors))))
        for column, compressor in enumerate(self.compressors):
            sizes[:, column] = [
                sum(len(compressor.compress(window)) for window in text)
                for text in windows
            ]
        return sizes

    def judge(self, texts: pa.Array) -> pa.StructArray:
        sizes = self.sizes(texts)
        ranked = np.sort(sizes, axis=1)
        margin = (
            1 - ranked[:, 0] / ranked[:, 1].clip(1)
            if len(self.compressors) > 1
            else np.ones(len(texts))
        )
        score = 1 / np.exp2(ranked[:, :1] - ranked).sum(axis=1)
        classifiable = np.asarray(pc.match_substring_regex(texts, r"\pL")) & bool(
            self.compressors
        )
        lang = pa.array(
            self.languages[np.where(classifiable, sizes.argmin(axis=1), -1)],
            pa.string(),
        )
        columns = [
            lang,
            score * classifiable,
            margin * classifiable,
            classifiable & (margin >= self.min_margin),
        ]
        return pa.StructArray.from_arrays(
            columns, ["lang", "score", "margin", "accepted"]
        )
