"""Brute-force reference implementations of the corpus operators."""

import re
from collections import Counter
from itertools import combinations

import numpy as np


def find_repeated_spans(
    texts: list[bytes], window_size: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by windows that occur more than once in the corpus."""
    counts = Counter(
        text[offset : offset + window_size]
        for text in texts
        for offset in range(len(text) - window_size + 1)
    )
    result = []
    for text in texts:
        duplicate_mask = np.zeros(len(text) + 2, np.int8)
        for offset in range(len(text) - window_size + 1):
            if counts[text[offset : offset + window_size]] > 1:
                duplicate_mask[offset + 1 : offset + 1 + window_size] = 1
        boundaries = np.flatnonzero(np.diff(duplicate_mask)).tolist()
        result.append(list(zip(boundaries[::2], boundaries[1::2])))
    return result


def without(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    for start, stop in reversed(spans):
        text = text[:start] + text[stop:]
    return text


def get_shingles(text: str | None) -> frozenset:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return frozenset(
        tuple(words[offset : offset + 5])
        for offset in range(max(1, len(words) - 4))
        if words
    )


def find_connected_components(nodes, edges) -> dict:
    labels = {node: node for node in nodes}
    while any(labels[src] != labels[dst] for src, dst in edges):
        for src, dst in edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels


def compute_near_duplicate_rows(texts: dict[int, str | None]) -> list[tuple]:
    """Return each document's ID, shingle count, component and keep flag, using all-pairs Jaccard similarity."""
    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= 75 * (len(shingles[a]) + len(shingles[b]) - overlap)
    ]
    labels = find_connected_components(shingles, edges)
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in sorted(shingles)
    ]


def cosine_similarity(a, b) -> float:
    return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))


def find_nearest_neighbours(
    vectors: dict[int, list[float]], query_id: int, k: int
) -> list[int]:
    candidate_ids = (vec_id for vec_id in vectors if vec_id != query_id)
    return sorted(
        candidate_ids,
        key=lambda vec_id: (
            -cosine_similarity(vectors[query_id], vectors[vec_id]),
            vec_id,
        ),
    )[:k]


def first_fit_decreasing(lengths: list[int], capacity: int) -> int:
    """Return the number of bins used by first-fit decreasing bin packing."""
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        bin_index = next(
            (
                i
                for i, remaining in enumerate(remaining_capacities)
                if remaining >= length
            ),
            len(remaining_capacities),
        )
        remaining_capacities[bin_index : bin_index + 1] = [
            (
                remaining_capacities[bin_index]
                if bin_index < len(remaining_capacities)
                else capacity
            )
            - length
        ]
    return len(remaining_capacities)
