import math
import random
import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.packing import assemble_sequences, best_two_fit, pack_pieces
from riskloom.llm.queries import WORD_TOKENIZER, packed_documents
from riskloom.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from riskloom.llm.word_cache import WordCache
from tests.llm.brute_force import first_fit_decreasing
from tests.llm.made_up import generate_text
from tests.support import rows


def expected_pieces(docs, tokenizer_name: str, piece_size: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    pieces = []
    for doc_id, text in docs:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        chunks = (
            (start, token_ids[start : start + piece_size])
            for start in range(0, len(token_ids), piece_size)
        )
        pieces += [
            (doc_id, start // piece_size, start, len(chunk), chunk.tobytes())
            for start, chunk in chunks
        ]
    return pieces


def test_best_two_fit_replaces_shortest_piece_with_tighter_pair():
    lengths = [5, 4, 4, 3, 2, 2]
    assert [
        [lengths[item] for item in bin_items] for bin_items in best_two_fit(lengths, 10)
    ] == [[5, 3, 2], [4, 4, 2]]
    assert first_fit_decreasing(lengths, 10) == 3


def test_best_two_fit_beats_first_fit_decreasing_on_medium_lengths():
    lengths = random.Random(1).choices(range(400, 650), k=900)
    assert len(list(best_two_fit(lengths, 2048))) < 0.97 * first_fit_decreasing(
        lengths, 2048
    )


@given(st.lists(st.integers(0, 30), max_size=60))
@settings(deadline=None, database=None)
def test_every_item_is_packed_once_and_no_bin_overflows(lengths):
    bins = list(best_two_fit(lengths, 30))
    assert sorted(sum(bins, [])) == list(range(len(lengths)))
    assert all(sum(lengths[item] for item in bin_items) <= 30 for bin_items in bins)


def test_word_cache_encodes_all_words_when_full():
    cache = WordCache(
        lambda words: [list(word.encode()) for word in words], max_bytes=40
    )
    for words in (
        ["ab", "", "ab"],
        ["a long word", "ab", "c"],
        [],
        ["c", "a long word"],
    ):
        assert cache.encode(pa.array(words, pa.string())).to_pylist() == [
            list(word.encode()) for word in words
        ]
    assert cache.words.to_pylist() == ["ab", ""]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_ids_match_reference_tokenizer_on_edge_case_texts(documents, name):
    rng = random.Random(2)
    alphabet = [
        *" \t\n\r\x0b\x0c\x1c\x85\xa0\0aAΣİ1.'",
        "\u0301",
        "'s",
        "😀",
        "<|endoftext|>",
    ]
    random_texts = ("".join(rng.choices(alphabet, k=40)) for _ in range(300))
    docs = [
        *enumerate(
            [
                None,
                "",
                " ",
                "a " * 15,
                "a " * 16,
                generate_text(40_000, 3),
                *random_texts,
            ]
        ),
        (None, "x"),
        (None, "x"),
    ]
    pieces_df = tokenize_into_pieces(
        documents(*docs).withColumn("piece", F.lit("x")),
        resolve_tokenizer_path(name),
        16,
        0,
    )
    assert rows(pieces_df) == expected_pieces(docs, name, 16)


def test_sample_document_packing_is_contiguous_and_near_optimal(spark, sample_dir):
    docs_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    plan_pdf = packed_documents(spark, sample_dir).toPandas()
    expected = expected_pieces(
        zip(docs_pdf.doc_id, docs_pdf.text), WORD_TOKENIZER, 2048
    )
    assert sorted(row[:5] for row in plan_pdf.itertuples(False)) == [
        (*row[:4], zlib.crc32(row[4])) for row in expected
    ]
    end_offsets = (
        plan_pdf.sort_values("offset")
        .groupby("sequence_id")
        .length.cumsum()
        .sort_index()
    )
    assert (
        end_offsets == plan_pdf.offset + plan_pdf.length
    ).all() and end_offsets.max() == 2048
    assert plan_pdf.sequence_id.nunique() <= math.ceil(plan_pdf.length.sum() / 2048) + 1


def test_sequences_are_unique_across_pools_and_independent_of_partitioning(spark):
    pieces_df = spark.range(400).selectExpr("id", "1 + id % 9 AS length")
    packed_df = pack_pieces(pieces_df, 10, pool_size=50)
    assert (
        packed_df.groupBy("sequence_id")
        .agg(F.sum("length").alias("used"))
        .agg(F.max("used"))
        .first()[0]
        == 10
    )
    assert rows(packed_df) == rows(
        pack_pieces(pieces_df.repartition(3), 10, pool_size=50)
    )


def test_packs_and_assembles_edge_case_pieces(table):
    schema = "length int, ids binary, pool string, offset string"
    pieces = [
        (2, b"aa", "p", "old"),
        (2, b"aa", "p", "old"),
        (None, b"", None, None),
        (6, b"x", "q", None),
    ]
    packed_df = pack_pieces(table(schema, *pieces), 5)
    assert rows(packed_df.drop("ids")) == [
        (2, "p", 0, 0),
        (2, "p", 0, 2),
        (6, "q", None, None),
        (None,) * 4,
    ]
    assert rows(assemble_sequences(packed_df)) == [(0, b"aaaa", [0, 2])]
    assert pack_pieces(table(schema), 5).count() == 0


def test_packing_preserves_map_columns(spark):
    pieces_df = spark.range(6).selectExpr(
        "2 AS length", "map('id', id) AS tags", "array(map(id, 1)) AS `more.tags`"
    )
    columns = "tags.id", "sequence_id", "offset"
    packed_rows = rows(pack_pieces(pieces_df, 4).select(*columns))
    assert [row[0] for row in packed_rows] == list(range(6))
    assert sorted(row[1:] for row in packed_rows) == [
        (sequence, offset) for sequence in range(3) for offset in (0, 2)
    ]
    assert packed_rows == rows(
        pack_pieces(pieces_df.orderBy(F.desc("tags.id")), 4).select(*columns)
    )
