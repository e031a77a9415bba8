"""Detect license names and notices by diagonal voting, using only Spark built-in functions.

Every word n-gram in a document is hashed and joined to its occurrences in the templates. Each hit votes for a
diagonal: its document position minus its template offset. An exact copy puts all its votes on one diagonal, and
each inserted or deleted word shifts later hits to an adjacent one. Nearby diagonals are therefore merged, and the
resulting span is verified by its word-level edit distance from the template.
"""

import re
import string
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.license_templates import LICENSE_TEMPLATES, Template
from riskloom.runtime.local import create_local_dataframe

# After ASCII lowercasing, a word is a sequence of a-z, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Template n-gram tables above this size use a shuffle join instead of a broadcast join.
MAX_BROADCAST_GRAMS = 200_000

_DOCUMENT_KEYS = ("doc_id", "text_hash")
_GRAM_SCHEMA = "gram array<string>, places array<struct<template int, offset int, spelling string>>"
_UNKNOWN_WORD = "?"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = LICENSE_TEMPLATES,
    id_col: str = "doc_id",
    text_col: str = "text",
    ngram_size: int = 3,
) -> DataFrame:
    """Return one row per document with its id, ``n_words``, and license ``matches`` sorted by position.

    Each match has ``start`` and ``stop`` (zero-based word positions, stop exclusive), ``label`` and ``similarity``,
    which is one minus the word-level edit distance divided by the template length. Words not covered by a matching
    n-gram count as edits.

    Null or empty texts have no words and no matches, and texts are never truncated. Rows are deduplicated by id
    and text, with a null id treated as a regular value. Other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    template_words = [_tokenize(template.text) for template in templates]
    if not template_words or not all(template_words):
        raise ValueError("A scan needs templates, and every template needs a word")
    texts = docs.select(
        docs[id_col].alias("doc_id"),
        F.coalesce(docs[text_col], F.lit("")).alias("text"),
    )
    hits = _find_gram_hits(texts, template_words, ngram_size).repartition(
        *_DOCUMENT_KEYS
    )
    max_gaps = [
        int((1 - template.min_similarity) * len(words))
        for template, words in zip(templates, template_words)
    ]
    bands = _merge_diagonals(_vote_on_diagonals(hits), _lookup_by_template(max_gaps))
    match = _verified_match(templates, template_words)
    result = bands.groupBy(*_DOCUMENT_KEYS).agg(
        F.max("n_words").alias("n_words"), F.collect_list(match).alias("matches")
    )
    return result.select(
        F.col("doc_id").alias(id_col),
        "n_words",
        F.sort_array("matches").alias("matches"),
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _encode_words_as_chars(words: list[str]) -> str:
    """Encode each distinct word as a unique character, so string edit distance counts word edits."""
    word_to_char = {
        word: chr(0x10000 + i) for i, word in enumerate(dict.fromkeys(words))
    }
    return "".join(word_to_char[word] for word in words)


def _lookup_by_template(values: list) -> Column:
    return F.lit(values)[F.col("template")]


def _index_template_grams(
    template_words: list[list[str]], ngram_size: int
) -> dict[int, dict[tuple, list]]:
    """Build an inverted index per n-gram width. A template shorter than ``ngram_size`` is one shorter n-gram."""
    index = defaultdict(lambda: defaultdict(list))
    for template_id, words in enumerate(template_words):
        width = min(ngram_size, len(words))
        encoded = _encode_words_as_chars(words)
        for offset in range(len(words) - width + 1):
            span = slice(offset, offset + width)
            index[width][tuple(words[span])].append(
                (template_id, offset, encoded[span])
            )
    return index


def _find_gram_hits(
    texts: DataFrame, template_words: list[list[str]], ngram_size: int
) -> DataFrame:
    """Find n-grams that occur in a template. Always keep a document's first position to preserve its word count."""
    grams_by_width = _index_template_grams(template_words, ngram_size)
    word_fields = [f"word_{shift}" for shift in range(max(grams_by_width))]
    lowercased = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized = texts.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.regexp_extract_all(lowercased, F.lit(WORD_PATTERN), 0).alias("words"),
    )
    shifted = (
        F.slice("words", shift + 1, F.size("words")).alias(name)
        for shift, name in enumerate(word_fields)
    )
    doc_grams = tokenized.withColumn("n_words", F.size("words").cast("long")).select(
        *_DOCUMENT_KEYS,
        "n_words",
        F.posexplode_outer(F.arrays_zip(*shifted)).alias("position", "ahead"),
    )
    for width, grams in grams_by_width.items():
        lookup = create_local_dataframe(texts.sparkSession, grams.items(), _GRAM_SCHEMA)
        lookup = lookup.withColumn("hash", F.xxhash64("gram")).withColumnRenamed(
            "places", f"places_{width}"
        )
        lookup = F.broadcast(lookup) if len(grams) <= MAX_BROADCAST_GRAMS else lookup
        words = [F.col("ahead")[name] for name in word_fields[:width]]
        doc_grams = doc_grams.join(lookup, F.xxhash64(*words) == F.col("hash"), "left")
        verified_hits = F.when(
            F.col("gram") == F.array(*words), F.col(f"places_{width}")
        )
        doc_grams = doc_grams.withColumn(f"places_{width}", verified_hits).drop(
            "hash", "gram"
        )
    hit_cols = [F.col(f"places_{width}") for width in grams_by_width]
    hits = doc_grams.filter(
        F.coalesce(*hit_cols).isNotNull() | (F.coalesce("position", F.lit(0)) == 0)
    )
    return hits.select(
        *_DOCUMENT_KEYS,
        "n_words",
        "position",
        F.inline_outer(F.flatten(F.array_compact(F.array(*hit_cols)))),
    )


def _vote_on_diagonals(hits: DataFrame) -> DataFrame:
    """Group hits by diagonal. An n-gram repeated in its template is assigned to the diagonal with the most votes."""
    hits = hits.withColumn("diagonal", F.col("position") - F.col("offset"))
    hits = hits.withColumn(
        "votes",
        F.count("*").over(Window.partitionBy(*_DOCUMENT_KEYS, "template", "diagonal")),
    )
    rank_window = Window.partitionBy(*_DOCUMENT_KEYS, "template", "position").orderBy(
        F.desc("votes"), "diagonal"
    )
    best_hits = hits.withColumn("choice", F.row_number().over(rank_window)).filter(
        "choice = 1"
    )
    return best_hits.groupBy(*_DOCUMENT_KEYS, "n_words", "template", "diagonal").agg(
        F.collect_list(F.struct("position", "spelling")).alias("hits")
    )


def _merge_diagonals(diagonals: DataFrame, max_gap: Column) -> DataFrame:
    """Merge consecutive diagonals at most ``max_gap`` apart into bands, with hits sorted by position."""
    window = Window.partitionBy(*_DOCUMENT_KEYS, "template").orderBy("diagonal")
    gaps = diagonals.withColumn(
        "apart", F.col("diagonal") - F.lag("diagonal").over(window) > max_gap
    )
    bands = gaps.withColumn("band", F.count_if("apart").over(window))
    return bands.groupBy(*_DOCUMENT_KEYS, "n_words", "template", "band").agg(
        F.sort_array(F.flatten(F.collect_list("hits"))).alias("hits")
    )


def _verified_match(
    templates: Sequence[Template], template_words: list[list[str]]
) -> Column:
    """Return a band's match struct, or null if its similarity is below the template's threshold."""
    hits = F.col("hits")

    def pad_to_next_hit(hit: Column, index: Column) -> Column:
        n_words = F.coalesce(
            F.get(hits, index + 1).position - hit.position, F.length(hit.spelling)
        )
        return F.rpad(hit.spelling, n_words, F.lit(_UNKNOWN_WORD))

    encoded_template = _lookup_by_template(
        [_encode_words_as_chars(words) for words in template_words]
    )
    edit_distance = F.levenshtein(
        F.array_join(F.transform(hits, pad_to_next_hit), ""), encoded_template
    )
    similarity = (F.length(encoded_template) - edit_distance) / F.length(
        encoded_template
    )
    last_hit = F.element_at(hits, -1)
    match = F.struct(
        hits[0].position.cast("long").alias("start"),
        (last_hit.position + F.length(last_hit.spelling)).cast("long").alias("stop"),
        _lookup_by_template([template.label for template in templates]).alias("label"),
        similarity.alias("similarity"),
    )
    return F.when(
        similarity
        >= _lookup_by_template(
            [float(template.min_similarity) for template in templates]
        ),
        match,
    )
