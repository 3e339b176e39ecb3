"""All names, addresses and numbers in these tests are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from dialtone.llm.pii.model import estimate_reliabilities, fit_span_model
from dialtone.llm.pii.spans import detect_pii, redact
from dialtone.llm.queries import personal_data
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    read_table_rows,
    with_clashing_columns,
)
from tests.support import collect_by_key, get_physical_plan


def digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(match: str) -> bool:
    doubled = [
        sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits(match)))
    ]
    return 12 <= len(doubled) <= 19 and sum(doubled) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
}


def reference_spans(text: str | None) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def generate_random_texts(count: int) -> list[str]:
    rng = random.Random(1)
    parts = [
        *"a@.+- ()0159é😀\x00\n_",
        "255",
        "256",
        "1.2.",
        "x@y.z",
        "4111111111111111",
        "+44 20 79",
    ]
    return ["".join(rng.choices(parts, k=rng.randint(1, 40))) for _ in range(count)]


EXTRA_PII_CASES = {
    "Please call (415) 555-0134 today": ["local_phone"],
    "Ask Priya Raman about it": ["name"],
    "It was signed by Mr. Quillon Vantrease": ["name"],
    "She lives at 12 Baker Street now": ["address"],
    "born 1984-03-09, SSN 219-09-9999": ["birth_date", "national_id"],
    "write to jo.b [at] example [dot] com": ["spelled_email"],
    "IBAN GB82WEST12345698765432": ["iban"],
    "The Apache License and the Free Software Foundation": [],
    "order 415-555-0134 shipped on 2024-03-09": [],
    "a total of 4111111111111112 and 999.1.1.1": [],
}
LONG_TEXTS = [
    "a" * 200_000,
    "1 " * 100_000,
    "x@" + "b." * 50_000 + "c",
    "😀 a@b.co " * 3000,
]
TEXTS = [
    None,
    "",
    "😀 a@b.co, +1 4111111111111111 ﻿end",
    *EXTRA_PII_CASES,
    *generate_random_texts(600),
    *LONG_TEXTS,
]


@pytest.fixture(scope="module")
def found(spark):
    rows = [*enumerate(TEXTS), (None, "a@b.co"), (None, "a@b.co")]
    docs = with_clashing_columns(documents(spark, rows)).withColumn(
        "spans", F.lit("stale")
    )
    result = detect_pii(docs)
    return result.withColumn("clean", redact(F.col("text"), F.col("spans"))).collect()


def test_base_spans_match_reference_rules(found):
    for row in found:
        if row.text not in LONG_TEXTS[:2]:
            assert [span[:3] for span in row.spans if span.is_base] == reference_spans(
                row.text
            )
    assert {span.kind for row in found for span in row.spans} >= set(REFERENCE_RULES)


def test_preserves_input_rows_and_columns(found):
    assert len(found) == len(TEXTS) + 2
    assert_clashing_columns_preserved(found)
    assert all(
        row.spans == [] for row in found if not row.text or row.text in LONG_TEXTS[:2]
    )


def test_classifier_detects_extra_pii_without_false_positives(found):
    kinds = {row.text: [span.kind for span in row.spans] for row in found}
    assert {text: kinds[text] for text in EXTRA_PII_CASES} == EXTRA_PII_CASES


def test_redaction_replaces_spans_and_merges_overlaps(found):
    for row in found:
        expected, cursor = "", 0
        for span in row.spans:
            if span.start >= cursor:
                expected += f"{row.text[cursor : span.start]}<{span.kind}>"
            cursor = max(cursor, span.end)
        assert row.clean == (row.text and expected + row.text[cursor:])


def test_expectation_maximisation_recovers_true_reliabilities():
    rng = np.random.default_rng(0)
    expected = np.array([0.95, 0.8, 0.6, 0.75])
    labels = rng.choice([-1, 1], (40_000, 1))
    votes = labels * np.where(rng.random((40_000, 4)) < expected, 1, -1)
    patterns, counts = np.unique(
        votes * (rng.random(votes.shape) < 0.7), axis=0, return_counts=True
    )
    assert estimate_reliabilities(patterns, counts, np.full(4, 0.8)) == pytest.approx(
        expected, abs=0.02
    )


def test_labeler_contradicted_by_corpus_gets_low_reliability(spark):
    docs = documents(
        spark, [(n, f"order by mail jo{n}@example.com") for n in range(400)]
    )
    reliabilities = fit_span_model(docs).reliabilities["email"]
    assert reliabilities["context_thing"] < 0.3 < 0.95 < reliabilities["context_cue"]


def test_empty_input_returns_no_rows(spark):
    assert detect_pii(documents(spark, [])).collect() == []


def test_query_summarises_pii_per_document_without_python_udfs(spark, small_data):
    result = personal_data(spark, small_data)
    rows = collect_by_key(result, "doc_id")
    docs = read_table_rows(small_data, "documents")
    assert len(rows) == len(docs)
    for doc in docs:
        spans, row = reference_spans(doc["text"]), rows[doc["doc_id"]]
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        assert row["spans"] == serialized
        assert row["base_sha256"] == hashlib.sha256(serialized.encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == serialized.count(kind) for kind in REFERENCE_RULES
        )
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", get_physical_plan(result))
