r"""ChatML formatting with a loss mask and escaping to prevent control token injection.

A turn is ``<|im_start|>role\ntext<|im_end|>\n``. Within the text, every ``<`` followed by any
number of backslashes and a ``|`` gets one more backslash. As a result, ``<|`` occurs only in real
control tokens, and removing one backslash restores the text. Roles are URL-encoded, which leaves
standard role names unchanged.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.llm.expressions import running

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"


def escaped(text: Column) -> Column:
    """Escape any control tokens in ``text``."""
    return F.regexp_replace(text, r"<(\\*+\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by :func:`escaped`."""
    return F.regexp_replace(text, r"<\\(\\*+\|)", "<$1")


def format_turns(
    conversations: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Render the ``turns`` column as ChatML, adding ``formatted`` and ``loss_spans``.

    Each turn whose role is in ``trained_roles`` gets a span over its text, with a ``start`` and an
    exclusive ``end`` in code points. A conversation's formatted parts can be concatenated directly.
    Null roles and texts become empty strings. Empty ``turns`` produce an empty string, and null
    ``turns`` produce null. Duplicate rows are preserved, and empty input produces empty output.
    """

    def build_segment(turn: Column) -> Column:
        role, text = (F.coalesce(value, F.lit("")) for value in (turn.role, turn.text))
        return F.struct(
            F.concat(F.lit(TURN_START), F.url_encode(role), F.lit("\n")).alias("head"),
            escaped(text).alias("body"),
            role.isin(*trained_roles).alias("trained"),
        )

    def build_loss_span(segment: Column, end_offset: Column) -> Column:
        end = end_offset - len(TURN_END)
        bounds = F.struct(
            (end - F.length(segment.body)).alias("start"), end.alias("end")
        )
        return F.when(segment.trained, bounds)

    segments = F.transform("turns", build_segment)
    texts = F.transform(
        segments, lambda segment: F.concat(segment.head, segment.body, F.lit(TURN_END))
    )
    end_offsets = running(
        F.transform(texts, lambda text: F.length(text)), lambda a, b: a + b
    )
    spans = F.array_compact(F.zip_with(segments, end_offsets, build_loss_span))
    return conversations.withColumns(
        {"formatted": F.array_join(texts, ""), "loss_spans": spans}
    )


def parse_turns(formatted: Column) -> Column:
    """Parse ChatML text back into an array of turns."""

    def parse_turn(content: Column) -> Column:
        header_and_body = F.split(content, "\n", 2)
        role = F.url_decode(header_and_body[0])
        text = unescape(header_and_body[1])
        return F.struct(role.alias("role"), text.alias("text"))

    pattern = f"(?s){re.escape(TURN_START)}(.*?){re.escape(TURN_END)}"
    return F.transform(F.regexp_extract_all(formatted, F.lit(pattern)), parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without separators."""

    def extract_span_text(span: Column) -> Column:
        return unescape(F.substring(formatted, span.start + 1, span.end - span.start))

    return F.array_join(F.transform(loss_spans, extract_span_text), "")
