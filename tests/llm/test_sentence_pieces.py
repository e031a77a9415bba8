import hashlib
import random
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from riskloom.llm import piece_model as fields
from riskloom.llm.piece_model import (
    PieceModel,
    read_fields,
    with_normalizer,
    write_field,
)
from riskloom.llm.queries import PIECE_MODEL, piece_round_trip
from riskloom.llm.sentence_pieces import Encoder, decode_pieces, encode_pieces
from riskloom.llm.tokens import resolve_tokenizer_path
from tests.llm.made_up import generate_text
from tests.support import rows

BYTE_FALLBACK = 35


def with_compatibility_map(model: bytes) -> bytes:
    nfkc_spec = PieceModel(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    ).normalizer
    return with_normalizer(
        model,
        {
            fields.CHARACTER_MAP: nfkc_spec[fields.CHARACTER_MAP],
            fields.REMOVE_EXTRA_SPACES: 1,
        },
    )


def with_map_and_all_spaces(model: bytes) -> bytes:
    return with_normalizer(
        with_compatibility_map(model), {fields.REMOVE_EXTRA_SPACES: 0}
    )


def with_user_symbol(model: bytes) -> bytes:
    piece = write_field(fields.PIECE_TEXT, "ﬁ①".encode()) + write_field(
        fields.PIECE_TYPE, fields.USER_DEFINED_PIECE
    )
    return with_compatibility_map(model) + write_field(fields.PIECES, piece)


def without_byte_fallback(model: bytes) -> bytes:
    def is_byte_piece(field_number: int, value: bytes) -> bool:
        return field_number == fields.PIECES and (
            fields.PIECE_TYPE,
            fields.BYTE_PIECE,
        ) in read_fields(value)

    filtered_model = b"".join(
        write_field(*field) for field in read_fields(model) if not is_byte_piece(*field)
    )
    return filtered_model + write_field(fields.TRAINER, write_field(BYTE_FALLBACK, 0))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    "variant",
    [
        bytes,
        with_compatibility_map,
        with_map_and_all_spaces,
        with_user_symbol,
        without_byte_fallback,
    ],
)
def test_ids_and_spans_match_sentencepiece(variant):
    model = variant(Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes())
    rng = random.Random(4)
    alphabet = [
        *"   \t\n\0\1\xa0\u3000\u200bae1▁ﬁ①㍿¨ｶﾞ한𓀀😀\ufffd",
        "\u0301",
        "\u1112\u1161",
        "the",
        "</s>",
    ]
    texts = [
        "",
        " ",
        "\1",
        *("".join(rng.choices(alphabet, k=rng.randint(1, 12))) for _ in range(1500)),
    ]
    processor = SentencePieceProcessor(model_proto=model)
    for text, actual in zip(
        texts, Encoder(model, add_end_id=False).encode(pa.array(texts)).to_pylist()
    ):
        expected = processor.encode_as_offset_mapping(text.encode())
        assert actual["ids"] == expected["ids"], text
        assert list(zip(actual["starts"], actual["stops"])) == list(
            map(tuple, expected["offsets"])
        ), text


def test_edge_case_rows_round_trip_through_spans_and_decoding(documents):
    model = resolve_tokenizer_path(PIECE_MODEL)
    docs_df = documents(
        None,
        "",
        "  two  spaces\n𓀀 é",
        generate_text(100_000, 1),
        (None, "same"),
        (None, "same"),
    )
    encoded_df = encode_pieces(docs_df.withColumn("pieces", F.lit(0)), model)
    actual = decode_pieces(encoded_df, model, "pieces.ids").collect()
    assert len(actual) == 6 and actual[0].pieces.ids == actual[1].pieces.ids == [2]
    for row in actual:
        source = (row.text or "").encode()
        assert (
            b"".join(
                source[start:stop]
                for start, stop in zip(row.pieces.starts, row.pieces.stops)
            )
            == source
        )
        assert row.decoded.encode() == source
    assert encode_pieces(documents(), model).count() == 0


def test_null_ids_are_skipped(table):
    decoded_df = decode_pieces(
        table("ids array<int>", None, [], [None, 2]),
        resolve_tokenizer_path(PIECE_MODEL),
    )
    assert rows(decoded_df.select("decoded")) == [("",)] * 3


def test_report_matches_sentencepiece_on_sample_documents(spark, sample_dir):
    docs_pdf = pd.read_parquet(f"{sample_dir}/documents.parquet")
    processor = SentencePieceProcessor(resolve_tokenizer_path(PIECE_MODEL))
    encoded = zip(docs_pdf.doc_id, processor.encode(list(docs_pdf.text), add_eos=True))
    assert rows(piece_round_trip(spark, sample_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(processor.decode(ids)),
        )
        for doc_id, ids in encoded
    ]
