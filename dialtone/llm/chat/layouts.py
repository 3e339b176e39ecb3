"""Normalise prompt, instruction and message records into canonical turns by schema fingerprint.

A record's fingerprint is the hash of its nested field paths, such as ``messages[].role``. It
selects one of the declared layouts, whose rules define how to extract the turns. To support another
record format, declare a new layout.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from dialtone.llm.frames import text_or_empty
from dialtone.llm.workers import ship_library

_TURNS_TYPE = pa.list_(pa.struct({"role": pa.string(), "text": pa.string()}))
_CONVERTED_TYPE = pa.struct(
    {"fingerprint": pa.string(), "layout": pa.string(), "turns": _TURNS_TYPE}
)


@dataclass(frozen=True)
class SingleTurnRule:
    """Extracts one fixed-role turn from the text at ``paths``. Empty optional turns are skipped."""

    role: str
    paths: Sequence[str]
    optional: bool = False

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        """Yield the role and text, unless the turn is optional and empty."""
        if (text := _text_at(record, self.paths)) or not self.optional:
            yield self.role, text


@dataclass(frozen=True)
class MessageListRule:
    """Extracts one turn per element at ``path``. The other paths are relative to the element."""

    path: str
    role_path: str
    text_paths: Sequence[str]
    role_names: Mapping[str, str] = field(default_factory=dict)

    def turns(self, record: dict) -> Iterator[tuple[str, str]]:
        """Yield the role and text of each message, in order."""
        for message in _values_at(record, self.path):
            role = _text_at(message, [self.role_path])
            yield self.role_names.get(role, role), _text_at(message, self.text_paths)


@dataclass(frozen=True)
class Layout:
    """A record format that matches any schema with the ``required`` paths, ignoring extra ones."""

    name: str
    required: Sequence[str]
    rules: Sequence[SingleTurnRule | MessageListRule]


_SYSTEM_TURN_RULE = SingleTurnRule("system", ["system", "system_prompt"], optional=True)
_SPEAKER_ROLES = {"human": "user", "gpt": "assistant"}

LAYOUTS = (
    Layout(
        "messages",
        ["messages[].role", "messages[].content"],
        [
            _SYSTEM_TURN_RULE,
            MessageListRule("messages[]", "role", ["content", "content[].text"]),
        ],
    ),
    Layout(
        "from_value",
        ["conversations[].from", "conversations[].value"],
        [
            _SYSTEM_TURN_RULE,
            MessageListRule("conversations[]", "from", ["value"], _SPEAKER_ROLES),
        ],
    ),
    Layout(
        "message_parts",
        ["contents[].role", "contents[].parts[].text"],
        [
            _SYSTEM_TURN_RULE,
            MessageListRule(
                "contents[]", "role", ["parts[].text"], {"model": "assistant"}
            ),
        ],
    ),
    Layout(
        "instruction_output",
        ["instruction", "output"],
        [
            _SYSTEM_TURN_RULE,
            SingleTurnRule("user", ["instruction", "input"]),
            SingleTurnRule("assistant", ["output"]),
        ],
    ),
    Layout(
        "instruction_response",
        ["instruction", "response"],
        [
            _SYSTEM_TURN_RULE,
            SingleTurnRule("user", ["instruction", "context"]),
            SingleTurnRule("assistant", ["response"]),
        ],
    ),
    Layout(
        "prompt_completion",
        ["prompt", "completion"],
        [
            _SYSTEM_TURN_RULE,
            SingleTurnRule("user", ["prompt"]),
            SingleTurnRule("assistant", ["completion"]),
        ],
    ),
    Layout(
        "prompt_completion_messages",
        [
            "prompt[].role",
            "prompt[].content",
            "completion[].role",
            "completion[].content",
        ],
        [
            MessageListRule("prompt[]", "role", ["content", "content[].text"]),
            MessageListRule("completion[]", "role", ["content", "content[].text"]),
        ],
    ),
)


def normalise_turns(
    records: DataFrame, column: str = "record", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Parse a JSON string column and add ``fingerprint``, ``layout`` and ``turns`` (role and text).

    Uses the matching layout with the most required paths, breaking ties by declaration order. Null
    roles and texts become empty strings. No rows are dropped: a record with no matching layout gets
    only a fingerprint, and one that is null or not a JSON object gets null in all three columns.
    Duplicate rows are preserved, and empty input produces empty output.
    """
    ship_library(records.sparkSession)

    @F.arrow_udf(from_arrow_type(_CONVERTED_TYPE))
    def convert(texts: pa.Array) -> pa.Array:
        layout_cache: dict[str, Layout | None] = {}
        return pa.array(
            [_convert_record(text.as_py(), layouts, layout_cache) for text in texts],
            _CONVERTED_TYPE,
        )

    converted = convert(text_or_empty(column))
    return records.withColumns(
        {name: converted[name] for name in _CONVERTED_TYPE.names}
    )


def _convert_record(
    text: str, layouts: Sequence[Layout], layout_cache: dict[str, Layout | None]
) -> tuple:
    try:
        record = json.loads(text)
        paths = set(_field_paths(record))
    except (ValueError, RecursionError):
        record = None
    if not isinstance(record, dict):
        return None, None, None
    fingerprint = xxhash.xxh64_hexdigest(json.dumps(sorted(paths)).encode())
    if fingerprint not in layout_cache:
        matches = [layout for layout in layouts if paths.issuperset(layout.required)]
        layout_cache[fingerprint] = max(
            matches, key=lambda layout: len(layout.required), default=None
        )
    if (layout := layout_cache[fingerprint]) is None:
        return fingerprint, None, None
    return (
        fingerprint,
        layout.name,
        [turn for rule in layout.rules for turn in rule.turns(record)],
    )


def _field_paths(value: Any, path: str = "") -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield (child_path := f"{path}.{name}" if path else name)
            yield from _field_paths(child, child_path)
    elif isinstance(value, list):
        for element in value:
            yield from _field_paths(element, f"{path}[]")


def _values_at(record: Any, path: str) -> list:
    values = [record]
    for segment in path.split("."):
        values = [
            value.get(segment.removesuffix("[]"))
            for value in values
            if isinstance(value, dict)
        ]
        if segment.endswith("[]"):
            values = [
                element
                for value in values
                if isinstance(value, list)
                for element in value
            ]
    return values


def _text_at(record: Any, paths: Sequence[str]) -> str:
    """Join the scalar values at ``paths`` with blank lines, replacing lone surrogates with "?"."""
    texts = [
        value if isinstance(value, str) else json.dumps(value)
        for path in paths
        for value in _values_at(record, path)
        if isinstance(value, str | int | float) and value != ""
    ]
    return "\n\n".join(texts).encode(errors="replace").decode()


def collect_turns(df: DataFrame, part_turns: int = 64) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into ``turns`` by ``conv_id`` and ``part``.

    Long conversations are split into parts of at most ``part_turns`` turns, which sort in
    conversation order and are distributed across tasks. Null roles and texts become empty strings.
    Null turn numbers sort last, ties are broken by role and text, duplicate rows are preserved, and
    rows with a null ``conv_id`` form a single conversation.
    """
    turn = F.col("turn")
    turn_bucket = F.coalesce(
        F.call_function("div", turn, F.lit(part_turns)), F.lit(2**63 - 1)
    )
    entry = F.struct(
        turn.isNull().alias("unnumbered"),
        turn,
        F.struct(
            text_or_empty("role").alias("role"), text_or_empty().alias("text")
        ).alias("said"),
    )
    bucketed = df.select("conv_id", turn_bucket.alias("page"), entry.alias("entry"))
    # A bucket ("page") only overflows into a second sub-bucket ("sheet") if turn numbers repeat.
    row_index = (
        F.row_number().over(Window.partitionBy("conv_id", "page").orderBy("entry")) - 1
    )
    return (
        bucketed.withColumn("sheet", F.floor(row_index / part_turns))
        .groupBy("conv_id", "page", "sheet")
        .agg(F.sort_array(F.collect_list("entry")).said.alias("turns"))
        .select("conv_id", F.struct("page", "sheet").alias("part"), "turns")
    )
