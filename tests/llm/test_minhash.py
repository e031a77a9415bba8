import random
from fractions import Fraction
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from riskloom.llm.components import connected_components
from riskloom.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from riskloom.llm.set_links import Tiling, link_similar
from tests.llm.brute_force import compute_near_duplicate_rows, find_connected_components
from tests.llm.made_up import generate_text, replace_random_words, words
from tests.support import rows


def test_connected_components_handles_long_path_star_and_degenerate_edges(table):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (700, 701),
        (701, 700),
        (800, 800),
    ]
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = rows(connected_components(table("a long, b long", *edges, (900, None))))
    assert actual == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )


def test_tiling_large_group_preserves_connected_components(table, like_a_cluster):
    rng = random.Random(2)
    sets = [frozenset(rng.sample(range(16), 7)) for _ in range(150)]
    sets += [
        frozenset([0, 1, 2, 3, *range(100 * i, 100 * i + 3)]) for i in range(1, 50)
    ]
    payloads = (
        (0, member_id, bytes(np.array([*elements], np.uint64)))
        for member_id, elements in enumerate(sets)
    )
    members_df = table("group long, id long, payload binary", *payloads)
    edges_df = link_similar(
        members_df,
        lambda payload: np.frombuffer(payload, np.uint64),
        Fraction(3, 4),
        Tiling(rows=16),
    )
    nodes = range(len(sets))
    expected = [
        (a, b)
        for a, b in combinations(nodes, 2)
        if 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b])
    ]
    assert len(expected) > 30 and find_connected_components(
        nodes, rows(edges_df)
    ) == find_connected_components(nodes, expected)


def test_matches_brute_force_on_skewed_groups_chains_and_boilerplate(documents):
    original = generate_text(200, 1)
    boilerplate = generate_text(60, 2)
    tokens = words(400, 3)
    texts = [
        replace_random_words(original, 1 + seed % 8, seed) for seed in range(90)
    ] + [generate_text(50, 4)] * 90
    texts += [
        f"{boilerplate} {generate_text(8 + seed, 100 + seed)}" for seed in range(60)
    ]
    texts += [" ".join(tokens[start : start + 100]) for start in range(0, 100, 10)]
    random.Random(5).shuffle(texts)
    actual_df = find_near_duplicates(
        documents(*texts), settings=MinHashSettings(tiling=Tiling(rows=24))
    )
    assert rows(actual_df) == compute_near_duplicate_rows(dict(enumerate(texts)))


def test_handles_edge_case_rows(documents):
    long_text = generate_text(100_000, 6)
    at_threshold = ["a b c d e f g", "a b c d e f g h"]
    below_threshold = ["i j k l m n", "i j k l m n o"]
    short_texts = ["One two", " one\tTWO\n", "one two three", "É", "é", "one\u00a0two"]
    texts = dict(
        enumerate(
            [
                None,
                "",
                " \n",
                " \n",
                *short_texts,
                *at_threshold,
                *below_threshold,
                long_text,
                replace_random_words(long_text, 999, 7),
            ]
        )
    )
    docs_df = documents(*texts.items(), (15, texts[15]), (None, "one two"))
    actual = rows(
        find_near_duplicates(
            docs_df.withColumns(
                dict.fromkeys(["id", "kept", "group", "sketch"], F.lit("x"))
            )
        )
    )
    assert actual == [
        *compute_near_duplicate_rows(texts),
        actual[15],
        (None, 1, None, True),
    ]
    assert [doc_id for doc_id, *_, is_kept in actual if not is_kept] == [5, 11, 15, 15]
    assert find_near_duplicates(documents()).count() == 0


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(documents):
    docs_df = documents(
        (2, "a"), (1, "A"), (1, "A"), (3, None), (None, "a"), (None, "b")
    ).withColumn("row", F.lit(7))
    assert rows(drop_near_duplicates(docs_df)) == [
        (1, "A", 7),
        (3, None, 7),
        (None, "a", 7),
        (None, "b", 7),
    ]
