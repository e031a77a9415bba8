"""Score toxicity by matching clauses against a weighted finite-state grammar."""

import math
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from riskloom.llm.batches import map_texts
from riskloom.llm.toxicity_grammar import (
    DEFAULT_WEIGHTS,
    INSULT,
    INSULT_WEIGHTS,
    TARGET,
    WORD,
    WORD_CLASSES,
    match_clause,
)

WORD_PATTERN = r"[\p{L}\p{M}\p{N}_]+(?:'[\p{L}\p{M}\p{N}_]+)?"
KNOWN_INSULTS = {
    word: weight for weight, words in INSULT_WEIGHTS.items() for word in words.split()
}

_TOKEN_PATTERN = WORD_PATTERN + '|[,"“”«»]'
_CLAUSE_END_PATTERN = r"[.!?;\n]+"
_RESULT_SCHEMA = "struct<score: double, toxic: boolean, clauses: long>"


@dataclass(frozen=True)
class ToxicityModel:
    """Weights for insult words, insult stems (prefixes) and grammar rules, plus score calibration parameters.

    A text's evidence is the sum of its match weights. Its log odds are
    ``bias + evidence_slope * log(evidence) + length_slope * log_length``, and ``background`` is the minimum score.
    The defaults work for English without fitting.
    """

    words: Mapping[str, float] = field(default_factory=KNOWN_INSULTS.copy)
    stems: Mapping[str, float] = field(default_factory=dict)
    weights: Mapping[str, float] = field(default_factory=DEFAULT_WEIGHTS.copy)
    bias: float = 1.4
    evidence_slope: float = 2.0
    length_slope: float = 0.0
    background: float = 0.01


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "toxicity",
) -> DataFrame:
    """Add ``output_col``, a struct of ``score`` (0 to 1), ``toxic`` (score >= 0.5) and ``clauses`` (number matched).

    Texts with no match, including null or empty ones, get the model's background score. Texts are never truncated.
    Duplicate rows are preserved, empty input produces an empty result, and an existing ``output_col`` is replaced.
    """
    matcher = ClauseMatcher(model)

    def score_batch(texts: pa.Array) -> pa.Array:
        evidence = np.zeros(len(texts))
        clause_counts = np.zeros(len(texts), np.int64)
        for row, matches in matcher.matched_clauses(texts):
            evidence[row] += sum(
                weight * math.prod(map(model.weights.get, sorted(names)))
                for weight, names in matches
            )
            clause_counts[row] += 1
        matched = evidence > 0
        log_odds = model.bias + model.length_slope * log_length(texts)[matched]
        scores = np.full(len(texts), model.background)
        scores[matched] = logistic(
            log_odds + model.evidence_slope * np.log(evidence[matched])
        ).clip(model.background)
        return pa.StructArray.from_arrays(
            [scores, scores >= 0.5, clause_counts], ["score", "toxic", "clauses"]
        )

    return docs.withColumn(
        output_col, map_texts(docs[text_col], score_batch, _RESULT_SCHEMA)
    )


def log_length(texts: pa.Array) -> np.ndarray:
    """Return ``log(1 + size in kilobytes)`` for each text. Longer texts contain more matches by chance."""
    return np.log1p(pc.binary_length(texts).to_numpy() / 1000)


def logistic(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


class ClauseMatcher:
    """Splits texts into clauses, classifies their tokens and matches them against the grammar."""

    def __init__(self, model: ToxicityModel) -> None:
        self.classes = {
            word: (symbol, 1.0)
            for symbol, words in WORD_CLASSES.items()
            for word in words.split()
        }
        self.classes.update(
            (word, (INSULT, weight)) for word, weight in model.words.items()
        )
        self.stem_weights = dict(model.stems)
        self.stems = tuple(sorted(model.stems, key=len, reverse=True))
        # Every match requires an insult or a target, so text containing neither can be skipped.
        trigger_words = [*model.words, *model.stems, *WORD_CLASSES[TARGET].split()]
        self.trigger = "|".join(
            r"\b" * word[0].isascii() + word.partition("'")[0] for word in trigger_words
        )

    def classify(self, token: str) -> tuple[str, float]:
        """Return the token's word class and weight."""
        if token in self.classes:
            return self.classes[token]
        if token.startswith(self.stems):
            return INSULT, self.stem_weights[next(filter(token.startswith, self.stems))]
        return WORD, 1.0

    def matched_clauses(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, list[tuple[float, frozenset[str]]]]]:
        """Yield the row index and matches for each clause with at least one match."""
        lowered = pc.utf8_lower(texts)
        tokenize = regex.compile(_TOKEN_PATTERN).findall
        rows = pc.indices_nonzero(pc.match_substring_regex(lowered, self.trigger))
        split_texts = [
            re.split(_CLAUSE_END_PATTERN, text.replace("’", "'"))
            for text in lowered.take(rows).to_pylist()
        ]
        clauses = pa.array(split_texts, pa.list_(pa.string()))
        has_trigger = pc.match_substring_regex(clauses.flatten(), self.trigger)
        parent_rows = rows.take(clauses.value_parent_indices().filter(has_trigger))
        for row, clause in zip(
            parent_rows.to_pylist(), clauses.flatten().filter(has_trigger).to_pylist()
        ):
            if matches := match_clause(map(self.classify, tokenize(clause))):
                yield row, matches
