import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm.anchors import split_passages
from riskloom.llm.batches import lengths_to_offsets
from riskloom.llm.repeats import remove_repeated_substrings
from riskloom.llm.run_length_index import RunLengthIndex
from tests.llm.brute_force import find_repeated_spans, without
from tests.llm.made_up import generate_text, replace_random_words
from tests.support import rows

SHORT_BYTES = st.lists(st.sampled_from(b"\0\1\xff"), min_size=1, max_size=30).map(bytes)


def assert_matches_brute_force(cleaned_df, window_size: int) -> None:
    actual = cleaned_df.select(
        "text", "deduplicated.spans", "deduplicated.kept"
    ).collect()
    texts = [(text or "").encode() for text, _, _ in actual]
    expected = find_repeated_spans(texts, window_size)
    assert [list(map(tuple, spans)) for _, spans, _ in actual] == expected
    assert [kept_bytes for _, _, kept_bytes in actual] == list(
        map(without, texts, expected)
    )


@given(
    st.lists(
        st.tuples(SHORT_BYTES, st.sampled_from([1, 1, 2, 10**12])),
        min_size=1,
        max_size=6,
    )
)
@settings(deadline=None, database=None)
def test_matching_statistics_return_longest_match_at_other_positions(passage_counts):
    passages, counts = zip(*passage_counts)
    suffixes = {
        (row, pos): passage[pos:]
        for row, passage in enumerate(passages)
        for pos in range(len(passage))
    }

    def get_longest_match_length(location: tuple[int, int]) -> int:
        candidates = (
            suffix
            for other, suffix in suffixes.items()
            if other != location or counts[location[0]] > 1
        )
        return max(
            (
                len(os.path.commonprefix([suffixes[location], candidate]))
                for candidate in candidates
            ),
            default=0,
        )

    steps = RunLengthIndex(passages, counts).matching_statistics()
    actual = {(row, pos): length for step in steps for row, pos, length in zip(*step)}
    assert actual == {
        location: get_longest_match_length(location) for location in suffixes
    }


def test_run_length_index_compresses_repetitive_text():
    versions = [
        replace_random_words(generate_text(100, 1), 1, seed).encode()
        for seed in range(200)
    ]
    assert (
        len(RunLengthIndex(versions, [1] * 200).run_starts)
        < sum(map(len, versions)) / 20
    )


@pytest.mark.parametrize("gram", [1, 5, 12])
def test_identical_windows_share_anchor_and_all_windows_are_covered(gram):
    rng = random.Random(gram)
    texts = [
        bytes(rng.choices(b"ab", k=size)) for size in (0, 11, 12, 40_000, 0, 300)
    ] + [b"a" * 99, b""]
    data = b"".join(texts)
    offsets = lengths_to_offsets(list(map(len, texts)))
    anchors, window_starts = {}, []
    for _, start, size, anchor in zip(
        *split_passages(np.frombuffer(data, np.uint8), offsets, 12, gram)
    ):
        for pos in range(start, start + size - 11):
            assert anchors.setdefault(data[pos : pos + 12], anchor) == anchor
            window_starts.append(pos)
    assert window_starts == [
        pos
        for start, stop in zip(offsets, offsets[1:])
        for pos in range(start, stop - 11)
    ]


def test_handles_edge_case_rows(documents):
    passage = generate_text(99, 1)
    duplicate = (20, generate_text(60, 2))
    docs_df = documents(
        None,
        "",
        *(f"{delimiter}{passage[:200]}{delimiter}" for delimiter in "12"),
        *(f"{delimiter}{passage[300:499]}{delimiter}" for delimiter in "34"),
        "x" * 200,
        "y" * 201,
        "5" + "abcdefg" * 30 + "6",
        f"{generate_text(50_000, 3)} {generate_text(60, 4)} {generate_text(9, 5)} {generate_text(60, 4)}",
        duplicate,
        duplicate,
        (None, generate_text(60, 6) + "a"),
        (None, generate_text(60, 6) + "b"),
    )
    cleaned_df = remove_repeated_substrings(
        docs_df.withColumns(
            dict.fromkeys(["key", "row", "marks", "deduplicated"], F.lit(1))
        )
    )
    assert (
        cleaned_df.columns == ["doc_id", "text", "key", "row", "marks", "deduplicated"]
        and cleaned_df.count() == 14
    )
    assert_matches_brute_force(cleaned_df, 200)
    assert remove_repeated_substrings(documents()).count() == 0


def test_splitting_skewed_anchors_preserves_all_matches(documents, like_a_cluster):
    rng = random.Random(7)
    boilerplate = generate_text(5, 7)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 90))) for _ in range(150)]
    texts += [
        f"{generate_text(3, seed)} {boilerplate} {generate_text(3, -seed)}"
        for seed in range(150)
    ] + [generate_text(20, 8)] * 150
    assert_matches_brute_force(
        remove_repeated_substrings(
            documents(*texts).repartition(5), min_bytes=16, block_bytes=300
        ),
        16,
    )


def test_drops_partial_utf8_characters_at_span_boundaries(documents):
    cleaned_df = remove_repeated_substrings(
        documents("1 sameé!", "2 sameè?", None), min_bytes=6
    )
    assert rows(cleaned_df.select("deduplicated.kept", "deduplicated.text")) == [
        (b"", None),
        (b"1\xa9!", "1!"),
        (b"2\xa8?", "2?"),
    ]
