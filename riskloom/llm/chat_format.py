"""Render canonical turns as training text with a loss mask, in a format that round-trips exactly."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.batches import map_row_stream, text_or_empty

_PART_SCHEMA = "block long, part long, n_turns long, text string, loss_spans array<struct<start: long, stop: long>>"
_AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters, other strings a tokenizer may treat as control tokens, and the roles included in the loss.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each control
    string. Content therefore cannot open or close a turn, and the original can always be restored.
    """

    turn_start: str = "<|im_start|>"
    role_end: str = "<|im_sep|>"
    turn_end: str = "<|im_end|>"
    reserved: tuple[str, ...] = (
        "<s>",
        "</s>",
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    loss_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        for token in self.controls:
            if len(token) < 2 or "\\" in token:
                raise ValueError(
                    f"The control string {token!r} needs two characters or more, and no backslash"
                )
        for marker in (self.role_end, self.turn_end):
            if any(marker.endswith(marker[:size]) for size in range(1, len(marker))):
                raise ValueError(
                    f"The marker {marker!r} overlaps itself, so the end of a text would be ambiguous"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.role_end, self.turn_end, *self.reserved

    def escape(self, text: str) -> str:
        text = text.replace("\\", "\\\\")
        for token in self.controls:
            while token in text:
                text = text.replace(token, f"{token[0]}\\{token[1:]}")
        return text

    def unescape(self, text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text and yield ``(role, text)`` for each turn."""
        for turn in formatted.split(self.turn_end)[:-1]:
            role, _, text = turn.removeprefix(self.turn_start).partition(self.role_end)
            yield self.unescape(role), self.unescape(text)


DEFAULT_TEMPLATE = ChatTemplate()


def format_conversations(
    turns_df: DataFrame,
    template: ChatTemplate = DEFAULT_TEMPLATE,
    turns_per_block: int = 1024,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Format canonical turns into rows of ``conv_id``, ``block``, ``part``, ``n_turns``, ``text`` and ``loss_spans``.

    Spans are code point offsets into ``text`` that cover the content of ``loss_roles`` turns, excluding delimiters.
    A typical conversation produces one row. A very long one is distributed across tasks in blocks of
    ``turns_per_block`` turn numbers, and a block is split after the turn that reaches ``part_chars``. Concatenating
    the rows in block and part order gives the full conversation.

    Turns are sorted by turn number, nulls last, with ties broken by role and text. Duplicate turns are kept.
    A null role or text is treated as empty, other columns are ignored, and empty input produces an empty result.
    """
    block = F.floor(F.col("turn") / turns_per_block).alias("block")
    cleaned_df = turns_df.select(
        "conv_id",
        block,
        "turn",
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    sort_cols = "conv_id", "block", "turn", "role", "text"
    sorted_df = (
        cleaned_df.repartition("conv_id", "block")
        .sortWithinPartitions(*sort_cols)
        .drop("turn")
    )

    def render_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, block_rows in groupby(rows, itemgetter(0, 1)):
            for part, rendered in enumerate(
                _render_parts(map(itemgetter(2, 3), block_rows), template, part_chars)
            ):
                yield *key, part, *rendered

    return map_row_stream(
        sorted_df,
        render_partition,
        f"{_id_field(turns_df)}, {_PART_SCHEMA}",
        rows_per_batch=64,
    )


def audit_conversations(
    formatted_df: DataFrame, template: ChatTemplate = DEFAULT_TEMPLATE
) -> DataFrame:
    """Parse formatted conversations and compute checksums of their turns and of the text in their loss spans.

    ``turns_sha256`` hashes each turn's role and text, each followed by a newline. ``loss_chars`` and ``loss_sha256``
    cover the unescaped span text. Hashing is sequential, so a single task streams all parts of a conversation.
    """
    parts_df = formatted_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", F.asc_nulls_last("block"), "part"
    )

    def audit_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv_id, conv_parts in groupby(rows, itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = formatted_chars = 0
            for _, text, spans in conv_parts:
                parsed_turns = list(template.parse(text))
                loss_text = "".join(
                    template.unescape(text[span["start"] : span["stop"]])
                    for span in spans
                )
                turns_hash.update(
                    "".join(
                        f"{role}\n{content}\n" for role, content in parsed_turns
                    ).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(parsed_turns)
                loss_chars += len(loss_text)
                formatted_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

    return map_row_stream(
        parts_df.select("conv_id", "text", "loss_spans"),
        audit_partition,
        f"{_id_field(formatted_df)}, {_AUDIT_SCHEMA}",
    )


def _id_field(df: DataFrame) -> str:
    return f"conv_id {df.schema['conv_id'].dataType.simpleString()}"


def _render_parts(
    turns: Iterable[tuple[str, str]], template: ChatTemplate, part_chars: int
) -> Iterator[tuple]:
    rendered, spans, length = [], [], 0
    for role, text in turns:
        header = template.turn_start + template.escape(role) + template.role_end
        body = template.escape(text)
        if role in template.loss_roles:
            spans.append((length + len(header), length + len(header) + len(body)))
        rendered.append(header + body + template.turn_end)
        length += len(rendered[-1])
        if length >= part_chars:
            yield len(rendered), "".join(rendered), spans
            rendered, spans, length = [], [], 0
    if rendered:
        yield len(rendered), "".join(rendered), spans
