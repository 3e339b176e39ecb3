"""Candidate span extraction, and the regex, gazetteer and context labelers that vote on each span.

A vote is 1 for PII, -1 for non-PII, and 0 to abstain.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialtone.llm.expressions import let, running
from dialtone.llm.pii.kinds import (
    BASE_KINDS,
    KINDS,
    EntityKind,
    any_word_pattern,
    extract_digits,
)

_CONTEXT_CHARACTERS = 24
_DIGIT = "[0-9]"

# Match delimiter. Any occurrence in the input is first replaced with another control character.
_MARK, _MARK_STAND_IN = "\x00", "\x01"

# Context keywords indicating that the following number or title does not refer to a person.
_NEGATIVE_CUES = (
    "build chapter copyright invoice isbn order release serial sku tracking version"
)


@dataclass(frozen=True)
class Candidate:
    """Labeler input: a match, its surrounding context and its validation result."""

    kind: EntityKind
    match: Column
    before: Column
    after: Column
    passes_check: Column


@dataclass(frozen=True)
class Labeler:
    """A heuristic labeling function and a prior estimate of its accuracy."""

    name: str
    prior_reliability: float
    vote: Callable[[Candidate], Column]


def _vote_on_pattern(text: Column, pattern: str | None) -> Column:
    return text.rlike(pattern).cast("int") if pattern else F.lit(0)


def _vote_on_check(candidate: Candidate) -> Column:
    return (
        candidate.passes_check.cast("int") * 2 - 1 if candidate.kind.check else F.lit(0)
    )


def _vote_on_placeholder(candidate: Candidate) -> Column:
    return -_vote_on_pattern(
        extract_digits(candidate.match), r"^(?:([0-9])\1{6,}+$|0?1234567)"
    )


def _vote_on_partial_token(candidate: Candidate) -> Column:
    is_partial_token = candidate.before.rlike(
        r"[\p{L}\p{N}_]\z"
    ) | candidate.after.rlike(r"^[\p{L}\p{N}_]")
    return -is_partial_token.cast("int")


LABELERS = (
    Labeler("regex_check", 0.99, _vote_on_check),
    Labeler(
        "regex_usual_spelling", 0.85, lambda c: _vote_on_pattern(c.match, c.kind.usual)
    ),
    Labeler("regex_placeholder", 0.9, _vote_on_placeholder),
    Labeler("gazetteer_known", 0.85, lambda c: _vote_on_pattern(c.match, c.kind.known)),
    Labeler(
        "gazetteer_public", 0.9, lambda c: -_vote_on_pattern(c.match, c.kind.public)
    ),
    Labeler(
        "context_cue",
        0.85,
        lambda c: _vote_on_pattern(c.before, "(?iu)" + any_word_pattern(c.kind.cues)),
    ),
    Labeler(
        "context_thing",
        0.9,
        lambda c: -_vote_on_pattern(
            c.before, "(?i)" + any_word_pattern(_NEGATIVE_CUES)
        ),
    ),
    Labeler("context_inside_token", 0.9, _vote_on_partial_token),
)

# Shape features used only by the classifier, not by the labelers: whether a match is long,
# contains a digit, or contains a space.
SHAPE_PATTERNS = ("^.{16}", "[0-9]", " ")


def extract_candidates(text: Column) -> Column:
    """Extract all candidate spans from non-null text, sorted by start offset and then by kind.

    Each is a struct of ``start``, ``kind`` (an index into ``KINDS``), ``end``, ``is_base``,
    ``votes`` and ``shapes``. Offsets are in code points, and the end is exclusive.
    """

    def extract_all_kinds(sanitized_text: Column) -> Column:
        numeric_spans, other_spans = [], []
        for kind_index, kind in enumerate(KINDS):
            spans = _extract_candidates_of_kind(sanitized_text, kind_index, kind)
            (numeric_spans if _DIGIT in kind.hint else other_spans).append(spans)
        # A single scan prefilters all the kinds that require a digit.
        prefiltered_spans = F.when(
            sanitized_text.rlike(_DIGIT), F.concat(*numeric_spans)
        ).otherwise(F.array())
        return F.sort_array(F.concat(prefiltered_spans, *other_spans))

    return let(F.replace(text, F.lit(_MARK), F.lit(_MARK_STAND_IN)), extract_all_kinds)


def _extract_candidates_of_kind(
    text: Column, kind_index: int, kind: EntityKind
) -> Column:
    """Extract one kind's candidates by splitting the text into alternating gaps and matches.

    The cumulative segment lengths give the offsets.
    """

    def build_span(segments: Column, end_offsets: Column, i: Column) -> Column:
        def apply_labelers(context: Column) -> Column:
            candidate = Candidate(
                kind, segments[i], context.before, context.after, context.passes_check
            )
            return F.struct(
                end_offsets[i - 1].alias("start"),
                F.lit(kind_index).alias("kind"),
                end_offsets[i].alias("end"),
                (context.passes_check & F.lit(kind in BASE_KINDS)).alias("is_base"),
                F.array(*[labeler.vote(candidate) for labeler in LABELERS]).alias(
                    "votes"
                ),
                F.array(
                    *[_vote_on_pattern(segments[i], shape) for shape in SHAPE_PATTERNS]
                ).alias("shapes"),
            )

        match_context = F.struct(
            F.right(segments[i - 1], F.lit(_CONTEXT_CHARACTERS)).alias("before"),
            F.left(segments[i + 1], F.lit(1)).alias("after"),
            (kind.check(segments[i]) if kind.check else F.lit(False)).alias(
                "passes_check"
            ),
        )
        return let(match_context, apply_labelers)

    def build_spans(segments: Column) -> Column:
        end_offsets = running(
            F.transform(segments, lambda segment: F.length(segment)), lambda a, b: a + b
        )
        match_indices = F.filter(
            F.sequence(F.lit(0), F.size(segments) - 1), lambda i: i % 2 == 1
        )
        return let(
            end_offsets,
            lambda offsets: F.transform(
                match_indices, lambda i: build_span(segments, offsets, i)
            ),
        )

    segments = F.split(F.regexp_replace(text, kind.pattern, f"{_MARK}$0{_MARK}"), _MARK)
    return F.when(text.rlike(kind.hint), let(segments, build_spans)).otherwise(
        F.array()
    )
