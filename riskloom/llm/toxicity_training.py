"""Fit the toxicity model to labelled documents: first the vocabulary, then the grammar weights.

Spark counts words and prefixes by label. Terms that are far more frequent in toxic texts become candidates, and a
candidate is selected only if it covers toxic texts that the other selected terms do not. This excludes harmless
words that appear in a frequently duplicated toxic text.
"""

import heapq
import math
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_texts, text_or_empty
from riskloom.llm.toxicity import (
    KNOWN_INSULTS,
    WORD_PATTERN,
    ClauseMatcher,
    ToxicityModel,
    log_length,
    logistic,
)
from riskloom.llm.toxicity_grammar import DEFAULT_WEIGHTS
from riskloom.runtime.scratch import materialize, scratch_scope

STEM_LETTERS = range(4, 11)
# Minimum ratio of a candidate's frequency in toxic texts to its frequency in clean texts.
MIN_RATE_RATIO = 10
# Minimum G statistic for selecting a candidate (p < 1e-6).
MIN_EVIDENCE = 25

_STEM_MARK = "*"
_NAMES = list(DEFAULT_WEIGHTS)
_PATTERNS = np.array(list(product((0, 1), repeat=len(_NAMES))))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_examples: int = 20_000,
    max_candidates: int = 5_000,
) -> ToxicityModel:
    """Fit a model on a deterministic sample of at most ``max_examples`` labelled rows; 1 is toxic and 0 is clean.

    At most ``max_candidates`` words and stems are considered for the vocabulary. Labels other than 0 or 1 (including
    nulls) and labels with no matching document are ignored. Texts are deduplicated and count as toxic if any
    duplicate is. Returns the default model if either class has no examples.
    """
    labels_df = labels.select(
        labels[id_col].alias("id"), labels[label_col].cast("int").alias("label")
    )
    sample = (
        labels_df.filter(F.col("label").isin(0, 1))
        .orderBy(F.xxhash64("id"), "id", "label")
        .limit(max_examples)
    )
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).join(
        F.broadcast(sample), "id"
    )
    with scratch_scope(docs.sparkSession):
        examples = materialize(
            texts.groupBy(text_or_empty("text").alias("text")).agg(
                F.max("label").alias("label")
            )
        )
        if examples.select("label").distinct().count() < 2:
            return ToxicityModel()
        return _fit_weights(examples, _fit_vocabulary(examples, max_candidates))


def _fit_vocabulary(examples: DataFrame, max_candidates: int) -> ToxicityModel:
    normalized_text = F.replace(F.lower("text"), F.lit("’"), F.lit("'"))
    distinct_words = F.array_distinct(
        F.regexp_extract_all(normalized_text, F.lit(WORD_PATTERN), 0)
    )
    occurrences = examples.select(
        F.xxhash64("text"), "label", F.explode(distinct_words)
    )
    occurrences = materialize(occurrences.toDF("example", "label", "word"))
    toxic_occurrences = occurrences.filter("label = 1")
    toxic_sizes = dict(toxic_occurrences.groupBy("example").count().collect())
    clean_size = occurrences.count() - sum(toxic_sizes.values())
    if not toxic_sizes or not clean_size:
        return ToxicityModel()

    count_exprs = F.count_if(F.col("label") == 1).alias("toxic"), F.count_if(
        F.col("label") == 0
    ).alias("clean")
    counts = materialize(occurrences.groupBy("word").agg(*count_exprs))
    stem_exprs = (
        f"if(length(word) >= {size}, left(word, {size}) || '{_STEM_MARK}', NULL)"
        for size in STEM_LETTERS
    )
    entry = F.explode(F.array_compact(F.array("word", *map(F.expr, stem_exprs))))
    entries = (
        counts.withColumn("entry", entry)
        .groupBy("entry")
        .sum("toxic", "clean")
        .toDF("entry", "toxic", "clean")
    )
    meets_rate_ratio = (
        F.col("toxic") / sum(toxic_sizes.values())
        >= MIN_RATE_RATIO * (F.col("clean") + 1) / clean_size
    )
    candidates = (
        entries.filter(meets_rate_ratio)
        .orderBy(F.desc("toxic"), "entry")
        .limit(max_candidates)
    )
    postings = toxic_occurrences.withColumn("entry", entry).join(
        F.broadcast(candidates), "entry"
    )
    inverted_index = (
        postings.groupBy("entry", "clean")
        .agg(F.collect_list("example").alias("examples"))
        .toArrow()
    )
    selected = _SetCover(inverted_index, toxic_sizes, clean_size).choose()

    words = {
        entry: weight
        for entry, weight in selected.items()
        if not entry.endswith(_STEM_MARK)
    }
    stems = {
        entry.removesuffix(_STEM_MARK): weight
        for entry, weight in selected.items()
        if entry not in words
    }
    model = ToxicityModel(KNOWN_INSULTS | words, stems)
    # Weight each observed word individually, so that a harmless word with a toxic stem gets a low weight.
    vocab_pattern = "|".join([*stems, *(f"{word}$" for word in model.words)])
    vocab_counts = counts.filter(F.col("word").rlike(f"^(?:{vocab_pattern})"))
    top_words = vocab_counts.orderBy(
        (F.col("toxic") + F.col("clean")).desc(), "word"
    ).take(max_candidates)
    classify = ClauseMatcher(model).classify
    word_weights = {
        word: (toxic + classify(word)[1]) / (toxic + clean + 1)
        for word, toxic, clean in top_words
    }
    return replace(model, words=model.words | word_weights)


class _SetCover:
    """Selects vocabulary entries by greedy set cover of the toxic examples."""

    def __init__(
        self, inverted_index: pa.Table, toxic_sizes: dict[int, int], clean_size: int
    ) -> None:
        example_ids = np.array(sorted(toxic_sizes))
        entries = inverted_index["entry"].to_pylist()
        self.sizes = np.array([toxic_sizes[example_id] for example_id in example_ids])
        self.clean_size = clean_size
        self.clean = dict(zip(entries, inverted_index["clean"].to_pylist()))
        self.uses = {
            entry: np.searchsorted(example_ids, ids.values)
            for entry, ids in zip(entries, inverted_index["examples"])
        }
        self.times_covered = np.zeros(len(example_ids), np.int64)

    def evidence(self, entry: str) -> float:
        """Return the G statistic comparing an entry's frequency in uncovered toxic examples and in clean examples."""
        uncovered = self.times_covered == 0
        occurrences = self.uses[entry][uncovered[self.uses[entry]]]
        toxic_count = len(occurrences)
        clean_count = self.clean[entry]
        toxic_size = self.sizes[uncovered].sum()
        pooled_rate = (toxic_count + clean_count) / (toxic_size + self.clean_size)
        if len(np.unique(occurrences)) < 2 or toxic_count <= pooled_rate * toxic_size:
            return 0.0
        groups = (toxic_count, toxic_size), (clean_count, self.clean_size)
        return 2 * sum(
            count * math.log(count / (pooled_rate * size))
            for count, size in groups
            if count
        )

    def choose(self) -> dict[str, float]:
        """Greedily select entries that meet ``MIN_EVIDENCE``, prune redundant ones and return weights for the rest.

        Ties go to the most specific entry. A weight is the smoothed fraction of occurrences that are toxic.
        """
        queue = sorted(
            (-self.evidence(entry), -len(entry.rstrip(_STEM_MARK)), entry)
            for entry in self.uses
        )
        selected = []
        while queue:
            _, specificity, entry = heapq.heappop(queue)
            if (g_statistic := self.evidence(entry)) < MIN_EVIDENCE:
                continue
            if queue and g_statistic < -queue[0][0]:
                heapq.heappush(queue, (-g_statistic, specificity, entry))
            else:
                selected.append(entry)
                self.times_covered[self.uses[entry]] += 1
        weights = {}
        for entry in selected:
            self.times_covered[self.uses[entry]] -= 1
            if self.evidence(entry) >= MIN_EVIDENCE:
                self.times_covered[self.uses[entry]] += 1
                weights[entry] = len(self.uses[entry]) / (
                    len(self.uses[entry]) + self.clean[entry] + 1
                )
        return weights


def _fit_weights(examples: DataFrame, model: ToxicityModel) -> ToxicityModel:
    """Fit the grammar weights and calibration to each example's evidence, summed by combination of weight names."""
    matcher = ClauseMatcher(model)
    columns = {
        frozenset(np.compress(pattern, _NAMES).tolist()): column
        for column, pattern in enumerate(_PATTERNS)
    }

    def extract_features(texts: pa.Array) -> pa.Array:
        sums = np.zeros((len(texts), len(columns)))
        for row, matches in matcher.matched_clauses(texts):
            for weight, names in matches:
                sums[row, columns[names]] += weight
        return pa.array(
            list(np.column_stack([sums, log_length(texts)])), pa.list_(pa.float64())
        )

    features_df = examples.select(
        F.xxhash64("text"),
        "label",
        map_texts("text", extract_features, "array<double>"),
    )
    table = features_df.toDF("example", "label", "numbers").toArrow().sort_by("example")
    features = table["numbers"].combine_chunks().flatten().to_numpy()
    labels = table["label"].to_numpy()
    sums, lengths = np.hsplit(features.reshape(len(labels), -1), [-1])
    matched = sums.any(axis=1)
    background = (labels[~matched].sum() + 1) / (
        (~matched).sum() + 1 / model.background
    )
    prior = np.array(
        [
            model.bias,
            model.evidence_slope,
            model.length_slope,
            *np.log(list(model.weights.values())),
        ]
    )
    bias, evidence_slope, length_slope, *log_weights = _fit_map_estimate(
        prior, sums[matched], lengths[matched], labels[matched]
    )
    weights = dict(zip(_NAMES, map(math.exp, log_weights)))
    return ToxicityModel(
        model.words,
        model.stems,
        weights,
        bias,
        evidence_slope,
        length_slope,
        float(background),
    )


def _fit_map_estimate(
    prior: np.ndarray, sums: np.ndarray, lengths: np.ndarray, labels: np.ndarray
) -> list[float]:
    """Minimize log loss plus half the squared distance from the prior, using damped Gauss-Newton steps."""
    parameters = prior.copy()
    for _ in range(100):
        weighted_sums = sums * np.exp(_PATTERNS @ parameters[3:])
        evidence = weighted_sums.sum(axis=1, keepdims=True)
        design_matrix = np.hstack([np.ones_like(evidence), np.log(evidence), lengths])
        probabilities = logistic(design_matrix @ parameters[:3])
        jacobian = np.hstack(
            [design_matrix, parameters[1] * weighted_sums @ _PATTERNS / evidence]
        )
        hessian = jacobian.T * (
            probabilities * (1 - probabilities)
        ) @ jacobian + np.eye(len(prior))
        step = np.linalg.solve(
            hessian, jacobian.T @ (probabilities - labels) + parameters - prior
        )
        parameters -= step / max(2, 2 * np.abs(step).max())
    return parameters.tolist()
