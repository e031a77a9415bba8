import pytest

from riskloom.llm.fingerprints import fingerprint, fingerprint_similarity
from tests.llm.made_up import generate_text


@pytest.fixture
def compare(table):
    def compute_similarities(*pairs):
        pairs_df = table("one string, other string", *pairs)
        return [
            row[0]
            for row in pairs_df.select(
                fingerprint_similarity(fingerprint("one"), fingerprint("other"))
            ).collect()
        ]

    return compute_similarities


@pytest.mark.parametrize("length", [60, 1000, 200_000])
def test_similarity_is_high_for_edited_text_and_low_for_unrelated_text(compare, length):
    text = generate_text(length, 1)
    other_text = generate_text(length, 2)
    edit_size = len(text) // 10
    edited_texts = [
        other_text[:edit_size] + text,
        text[edit_size:],
        text[:-edit_size] + other_text[:edit_size],
    ]
    *edited_scores, unrelated_score = compare(
        *((text, candidate) for candidate in (*edited_texts, other_text))
    )
    assert all(0.7 < score < 1 for score in edited_scores) and unrelated_score < 0.25


def test_handles_null_empty_short_and_periodic_texts(compare):
    equivalent_pairs = [(None, ""), ("é", "é"), ("ab" * 9000, "ab" * 9000)]
    assert compare(*equivalent_pairs, ("", "a"), ("a" * 9000, "b" * 9000)) == [
        1,
        1,
        1,
        0,
        0,
    ]


def test_uses_smallest_block_size_within_signature_length_limit(documents):
    docs_df = documents(
        *(generate_text(length, length) for length in range(1, 400, 7)), "\0" * 999
    )
    for short_fp, default_fp in docs_df.select(
        fingerprint("text", 16), fingerprint("text")
    ).collect():
        (short_block_size, short_signature, _), (block_size, signature, _) = (
            short_fp.split(":"),
            default_fp.split(":"),
        )
        assert len(short_signature) <= 16 and len(signature) <= 64
        assert (int(short_block_size) > int(block_size)) == (len(signature) > 16)


def test_compares_signatures_at_smallest_common_block_size(table):
    pairs = [
        ("4:abcd:xy", "4:abXd:zz"),
        ("4:abcd:xy", "8:xz:q"),
        ("8:xy:q", "4:abcd:xy"),
        ("4:a:a", "16:a:a"),
    ]
    pairs_df = table("one string, other string", *pairs, ("1::", None))
    assert [
        row[0]
        for row in pairs_df.select(fingerprint_similarity("one", "other")).collect()
    ] == [0.75, 0.5, 1, 0, None]


def test_handles_empty_input(documents):
    assert documents().select(fingerprint("text")).collect() == []
