"""Detect and redact PII. Applying a model takes a single pass over the texts, with no shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dialtone.llm.expressions import let, literal_array, running
from dialtone.llm.frames import text_or_empty
from dialtone.llm.pii.kinds import BASE_KINDS, KINDS
from dialtone.llm.pii.labelers import extract_candidates
from dialtone.llm.pii.model import SpanModel, fit_span_model

_UTF32_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def detect_pii(
    docs: DataFrame, model: SpanModel | None = None, threshold: float = 0.7
) -> DataFrame:
    """Add a ``spans`` column with the PII found in ``text``, sorted by start offset, then kind.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, ``is_base`` and
    the classifier's ``probability``. Base spans are emails, IP addresses, card numbers and
    international phone numbers that pass validation; they are always included. Other candidates
    need a probability of at least ``threshold``. Those that failed base validation are labelled
    ``possible_<kind>``. Spans of different kinds may overlap.

    If ``model`` is omitted, one is fitted on ``docs``. Null and empty texts have no spans,
    duplicate rows are preserved, and empty input produces empty output.
    """
    model = model or fit_span_model(docs)

    def to_span(candidate: Column) -> Column:
        name = literal_array([kind.name for kind in KINDS], "string")[candidate.kind]
        failed_check = ~candidate.is_base & (candidate.kind < len(BASE_KINDS))
        return F.struct(
            F.when(failed_check, F.concat(F.lit("possible_"), name))
            .otherwise(name)
            .alias("kind"),
            candidate.start.alias("start"),
            candidate.end.alias("end"),
            candidate.is_base.alias("is_base"),
            model.probability(candidate).alias("probability"),
        )

    spans = F.filter(
        F.transform(extract_candidates(text_or_empty()), to_span),
        lambda span: span.is_base | (span.probability >= threshold),
    )
    return docs.withColumn("spans", spans)


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with ``<kind>``, merging overlaps. Null text stays null."""

    # UTF-32 is fixed-width, so slicing by offset avoids scanning the text from the start.
    def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
        chunk = F.substring(encoded, 4 * start + 1, 4 * (end - start))
        return F.decode(F.concat(F.lit(_UTF32_BYTE_ORDER_MARK), chunk), "UTF-32")

    def build_redacted_text(context: Column) -> Column:
        def render_gap_and_placeholder(span: Column, index: Column) -> Column:
            gap = slice_utf32(context.wide, context.covered[index], span.start)
            overlaps = span.start < context.covered[index]
            return F.when(~overlaps, F.format_string("%s<%s>", gap, span.kind))

        tail = slice_utf32(
            context.wide, F.element_at(context.covered, -1), F.length(text)
        )
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_placeholder), ""), tail
        )

    max_ends = running(F.array_prepend(spans.end, 0), F.greatest)
    return let(
        F.struct(F.encode(text, "UTF-32").alias("wide"), max_ends.alias("covered")),
        build_redacted_text,
    )
