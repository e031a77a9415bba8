"""Normalize prompt, instruction and message records with different layouts into canonical turns.

A record's fingerprint is the hash of its nested field paths. It selects one of the declarative mappings below, so
a new layout only needs a new entry. Fields that no mapping reads are excluded from the fingerprint.
"""

import hashlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

_TURNS_SCHEMA = "array<struct<turn: long, role: string, text: string>>"


def _turn_struct(
    role: Column, text: Column, turn_number: Column | None = None
) -> Column:
    return F.struct(
        F.lit(turn_number).cast("long").alias("turn"),
        role.cast("string").alias("role"),
        text.cast("string").alias("text"),
    )


@dataclass(frozen=True)
class FieldsSource:
    """Builds one fixed-role turn from text fields joined by a blank line. Empty optional turns are omitted."""

    role: str
    names: tuple[str, ...]
    optional: bool = False

    def turns(self, paths: set[str]) -> Column:
        text_cols = (F.col(name).cast("string") for name in self.names if name in paths)
        text = F.concat_ws("\n\n", *(F.when(value != "", value) for value in text_cols))
        return F.filter(
            F.array(_turn_struct(F.lit(self.role), text)),
            lambda turn: (turn.text != "") | (not self.optional),
        )


@dataclass(frozen=True)
class MessagesSource:
    """Builds one turn per element of a message array. Text stored as an array of parts is concatenated."""

    array: str
    role: str
    text: str
    role_names: Mapping[str, str] = field(default_factory=dict)

    def turns(self, paths: set[str]) -> Column:
        def convert_message(message: Column) -> Column:
            mapped_roles = (
                F.when(message[self.role] == old, new)
                for old, new in self.role_names.items()
            )
            text = message
            for name in self.text.split("."):
                text = text[name]
            return _turn_struct(
                F.coalesce(*mapped_roles, message[self.role]), F.concat_ws("", text)
            )

        return F.transform(F.array_compact(self.array), convert_message)


@dataclass(frozen=True)
class RowSource:
    """Builds one turn per record, using the record's turn number."""

    number: str
    role: str
    text: str

    def turns(self, paths: set[str]) -> Column:
        return F.array(
            _turn_struct(F.col(self.role), F.col(self.text), F.col(self.number))
        )


@dataclass(frozen=True)
class Layout:
    """A record layout, defined by its identifying field paths and its ordered turn sources."""

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...]
    sources: tuple[FieldsSource | MessagesSource | RowSource, ...]

    def fingerprints(self) -> list[str]:
        """Return the fingerprints of the required paths combined with each subset of the optional paths."""
        subsets = (
            subset
            for size in range(len(self.optional) + 1)
            for subset in combinations(self.optional, size)
        )
        return [schema_fingerprint([*self.required, *subset]) for subset in subsets]


def _prompt_response_layout(
    name: str, prompt_col: str, response_col: str, *context_cols: str
) -> Layout:
    sources = (
        _SYSTEM_SOURCE,
        FieldsSource("user", (prompt_col, *context_cols)),
        FieldsSource("assistant", (response_col,)),
    )
    return Layout(name, (prompt_col, response_col), ("system", *context_cols), sources)


_SYSTEM_SOURCE = FieldsSource("system", ("system",), optional=True)

LAYOUTS = (
    Layout(
        "turn_rows", ("turn", "role", "text"), (), (RowSource("turn", "role", "text"),)
    ),
    _prompt_response_layout("prompt_completion", "prompt", "completion"),
    _prompt_response_layout("prompt_response", "prompt", "response"),
    _prompt_response_layout("question_answer", "question", "answer", "context"),
    _prompt_response_layout("instruction_output", "instruction", "output", "input"),
    _prompt_response_layout(
        "instruction_response", "instruction", "response", "context"
    ),
    Layout(
        "messages",
        ("messages[].role", "messages[].content"),
        ("system",),
        (_SYSTEM_SOURCE, MessagesSource("messages", "role", "content")),
    ),
    Layout(
        "message_parts",
        ("messages[].role", "messages[].content[].text"),
        ("system",),
        (_SYSTEM_SOURCE, MessagesSource("messages", "role", "content.text")),
    ),
    Layout(
        "speaker_values",
        ("conversations[].from", "conversations[].value"),
        ("system",),
        (
            _SYSTEM_SOURCE,
            MessagesSource(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ),
    ),
)


def field_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the path of every leaf field in a data type, such as ``messages[].role``."""
    if isinstance(data_type, StructType):
        for subfield in data_type:
            yield from field_paths(
                subfield.dataType,
                f"{prefix}.{subfield.name}" if prefix else subfield.name,
            )
    elif isinstance(data_type, ArrayType):
        yield from field_paths(data_type.elementType, f"{prefix}[]")
    else:
        yield prefix


def schema_fingerprint(paths: Iterable[str]) -> str:
    """Return an order-independent hash of a set of field paths."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def map_layouts(
    df: DataFrame, id_col: str = "conv_id", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return ``conv_id``, ``fingerprint``, ``layout`` and ``turns`` per record; the last two are null if unmatched.

    A table whose schema matches a single layout is fingerprinted as a whole, so null fields are just missing values.
    In a table with mixed layouts, each record is fingerprinted by the field paths of its non-null columns.
    """
    paths = set(field_paths(df.schema))
    candidates = [layout for layout in layouts if paths.issuperset(layout.required)]
    layout_paths = sorted(
        paths.intersection(
            path for layout in candidates for path in layout.required + layout.optional
        )
    )
    if any(
        schema_fingerprint(layout_paths) in layout.fingerprints()
        for layout in candidates
    ):
        fingerprint = F.lit(schema_fingerprint(layout_paths))
    else:
        non_null_paths = (
            F.when(F.col(path.partition("[")[0]).isNotNull(), path)
            for path in layout_paths
        )
        fingerprint = F.sha2(F.concat_ws("\n", *non_null_paths), 256)
    name = F.lit(None).cast("string")
    turns = F.lit(None).cast(_TURNS_SCHEMA)
    for layout in reversed(candidates):
        is_match = fingerprint.isin(layout.fingerprints())
        layout_turns = F.flatten(
            F.array_compact(
                F.array(*(source.turns(paths) for source in layout.sources))
            )
        )
        name = F.when(is_match, layout.name).otherwise(name)
        turns = F.when(is_match, layout_turns).otherwise(turns)
    return df.select(df[id_col], fingerprint, name, turns).toDF(
        "conv_id", "fingerprint", "layout", "turns"
    )


def to_canonical_turns(
    df: DataFrame, id_col: str = "conv_id", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode records into one row per turn, with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Unnumbered turns get their 0-based position in the record, except in single-turn records, where the number stays
    null. A null role or text becomes empty. Duplicate records produce duplicate turns, and null is a valid
    conversation ID. Records with an unknown layout produce no turns; use ``map_layouts`` to find them. Other columns
    are ignored.
    """
    mapped_df = map_layouts(df, id_col, layouts).withColumn(
        "several", F.size("turns") > 1
    )
    turns_df = mapped_df.select(
        "conv_id", "several", F.posexplode("turns").alias("index", "said")
    )
    return turns_df.select(
        "conv_id",
        F.coalesce("said.turn", F.when(F.col("several"), F.col("index"))).alias("turn"),
        F.coalesce("said.role", F.lit("")).alias("role"),
        F.coalesce("said.text", F.lit("")).alias("text"),
    )
