"""All conversations in these tests are synthetic."""

import hashlib
import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm.chat_format import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    audit_conversations,
    format_conversations,
)
from riskloom.llm.chat_layouts import (
    to_canonical_turns,
    schema_fingerprint,
    map_layouts,
)
from tests.support import rows

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
EDGE_CASE_TEXT = st.lists(
    st.sampled_from([*DEFAULT_TEMPLATE.controls, *"\\<|>[\né", "im_end|>", "<|im_"])
).map("".join)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture
def records(spark, tmp_path):
    def load_records(*contents: dict):
        lines = (
            json.dumps({"conv_id": conv_id, **content})
            for conv_id, content in enumerate(contents)
        )
        (tmp_path / "records.json").write_text("\n".join(lines))
        return spark.read.json(str(tmp_path / "records.json"))

    return load_records


def test_detects_layout_per_record_in_mixed_table(records):
    mixed_df = records(
        {"prompt": "Hi", "completion": "Hello", "rating": 5},
        {"instruction": "Add", "input": "1 2", "output": "3", "system": "Be brief"},
        {"instruction": "Greet", "output": "Hey"},
        {
            "messages": [
                {"role": "user", "content": "A", "name": "x"},
                None,
                {"role": "tool", "content": None},
            ]
        },
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "R"},
            ]
        },
        {"prompt": "No answer"},
    )
    mapped_rows = rows(map_layouts(mixed_df).drop("turns"))
    expected_layouts = [
        "prompt_completion",
        "instruction_output",
        "instruction_output",
        "messages",
        "speaker_values",
        None,
    ]
    assert [layout for *_, layout in mapped_rows] == expected_layouts
    assert mapped_rows[3][1] == schema_fingerprint(
        ["messages[].role", "messages[].content"]
    )
    assert rows(to_canonical_turns(mixed_df)) == [
        (0, 0, "user", "Hi"),
        (0, 1, "assistant", "Hello"),
        (1, 0, "system", "Be brief"),
        (1, 1, "user", "Add\n\n1 2"),
        (1, 2, "assistant", "3"),
        (2, 0, "user", "Greet"),
        (2, 1, "assistant", "Hey"),
        (3, 0, "user", "A"),
        (3, 1, "tool", ""),
        (4, 0, "user", "Q"),
        (4, 1, "assistant", "R"),
    ]


def test_concatenates_nested_content_parts(records):
    parts = [
        {"type": "text", "text": "one "},
        {"type": "image"},
        {"type": "text", "text": "two"},
    ]
    nested_df = records(
        {
            "messages": [
                {"role": "user", "content": parts},
                {"role": "assistant", "content": []},
            ]
        }
    )
    assert rows(to_canonical_turns(nested_df)) == [
        (0, 0, "user", "one two"),
        (0, 1, "assistant", ""),
    ]


@given(EDGE_CASE_TEXT, EDGE_CASE_TEXT)
@settings(deadline=None, database=None)
def test_escapes_all_control_strings_and_round_trips(role, text):
    template = DEFAULT_TEMPLATE
    assert not any(control in template.escape(text) for control in template.controls)
    turn = (
        template.turn_start
        + template.escape(role)
        + template.role_end
        + template.escape(text)
        + template.turn_end
    )
    assert list(template.parse(turn * 2)) == [(role, text)] * 2


def test_loss_mask_covers_only_assistant_text(table):
    formatted = format_conversations(
        table(TURN_SCHEMA, (1, 1, "assistant", "😀</s>"), (1, 0, "user", "[INST]"))
    ).first()
    user_prefix = "<|im_start|>user<|im_sep|>"
    assistant_prefix = "<|im_start|>assistant<|im_sep|>"
    assert (
        formatted.text
        == f"{user_prefix}[\\INST]<|im_end|>{assistant_prefix}😀<\\/s><|im_end|>"
    )
    assert [formatted.text[start:stop] for start, stop in formatted.loss_spans] == [
        "😀<\\/s>"
    ]


def test_handles_edge_case_rows_and_multi_block_conversation(table):
    long_text = "long " * 300_000
    turns = [
        (0, "user", None),
        (1, "assistant", "a"),
        (1, "assistant", "a"),
        (1, "assistant", "b"),
        (2, None, "c"),
    ]
    turns += [
        (5, "assistant", long_text),
        (5, "user", "d"),
        (None, "assistant", "last"),
    ]
    turns_df = table(
        TURN_SCHEMA, *((7, *turn) for turn in reversed(turns)), (None, None, None, None)
    )
    turns_df = to_canonical_turns(
        turns_df.withColumns(
            dict.fromkeys(["prompt", "turns", "block", "layout"], F.lit("x"))
        )
    )
    formatted_df = format_conversations(turns_df, turns_per_block=2)
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns)
    assert formatted_df.filter("conv_id = 7").count() == 5
    assert rows(audit_conversations(formatted_df).drop("formatted_chars")) == [
        (7, 8, sha256(transcript), len(long_text) + 7, sha256(f"aab{long_text}last")),
        (None, 1, sha256("\n\n"), 0, sha256("")),
    ]
    assert (
        audit_conversations(
            format_conversations(to_canonical_turns(table(TURN_SCHEMA)))
        ).count()
        == 0
    )


@pytest.mark.parametrize("marker", ["\n\n", "#", "\\end"])
def test_rejects_ambiguous_marker(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)
