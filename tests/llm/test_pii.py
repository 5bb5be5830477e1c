"""Tests for PII detection: base spans against reference regexes, and model-added spans on held-out sentences.

All addresses and numbers are synthetic test data.
"""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from stopwise.llm import queries
from stopwise.llm.pii.detector import PiiDetector
from stopwise.llm.pii.examples import generate_synthetic_annotations
from stopwise.runtime.scratch import materialize
from tests.compare import rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    if kind == "ip":
        return all(int(octet) <= 255 for octet in value.split("."))
    return kind == "email" or 10 <= len(digits) <= 15


def base_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    valid_spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(valid_spans, key=lambda span: span[1])


def extract_span_tuples(spans, base_only=False):
    return [
        (span["kind"], span["start"], span["end"])
        for span in spans
        if not base_only or span["base"]
    ]


def spans_by_id(df):
    return {row["doc_id"]: row["spans"] for row in df.toArrow().to_pylist()}


@pytest.fixture(scope="module")
def detector(spark):
    return PiiDetector.fit(
        materialize(generate_synthetic_annotations(spark), "annotations")
    )


def test_query_includes_base_spans_and_flags_no_other_documents(spark, export):
    texts = dict(rows(queries.read_table(spark, export, "documents"), "doc_id", "text"))
    actual = rows(queries.personal_data(spark, export))
    assert [row[0] for row in actual] == list(texts)
    for doc_id, *counts, digest, spans in actual:
        expected = [":".join(map(str, span)) for span in base_spans(texts[doc_id])]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(spans.split(",")) and bool(spans) == bool(expected)


def test_base_spans_match_reference_regexes_on_fuzzed_text(spark, detector):
    rng = random.Random(0)
    parts = [
        *"a_@..- +(\n😀",
        "b@c.d",
        "1",
        "25",
        "256",
        "007",
        "1.2.3",
        "4111111111111111",
        "+49 30 1234567",
        "0" * 14,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        *("".join(rng.choices(parts, k=25)) for _ in range(600)),
    ]
    actual = spans_by_id(detector.find(documents(spark, enumerate(texts))))
    assert [
        extract_span_tuples(actual[doc_id], base_only=True)
        for doc_id in range(len(texts))
    ] == list(map(base_spans, texts))


def test_added_spans_have_high_precision_and_recall_on_held_out_sentences(
    spark, detector
):
    held_out_df = materialize(
        generate_synthetic_annotations(spark, 2000, seed=1), "annotations"
    )
    annotated, predicted = (
        spans_by_id(df) for df in (held_out_df, detector.find(held_out_df))
    )
    expected = {
        (doc_id, span)
        for doc_id, spans in annotated.items()
        for span in extract_span_tuples(spans)
    }
    base = {
        (doc_id, span)
        for doc_id, spans in predicted.items()
        for span in extract_span_tuples(spans, base_only=True)
    }
    added = {
        (doc_id, span)
        for doc_id, spans in predicted.items()
        for span in extract_span_tuples(spans)
    } - base
    assert len(added & expected) > 0.95 * len(added)
    assert len(added & expected) > 0.9 * len(expected - base)


def test_redaction_uses_format_and_context(spark, detector):
    cases = {
        "😀 ann@mail.test, or bob [at] mail [dot] test": "😀 [EMAIL], or [EMAIL]",
        "call 2025550143, order 2025550143": "call [PHONE], order 2025550143",
        "from 10.0.0.17 4111111111111111 on 2024-01-15.": "from [IP] [CARD] on 2024-01-15.",
        "+1 (202) 555-0143 4111111111111111": "[PHONE] [CARD]",
        "host 2001:db8::7334 at 12:30:45\n": "host [IP] at 12:30:45\n",
        "Version 2.0 costs 19.99": "Version 2.0 costs 19.99",
    } | {text: text for text in EDGE_CASE_TEXTS}
    records = [*enumerate(cases), *((None, text) for text in cases), *enumerate(cases)]
    input_df = corpus.with_clashing_columns(documents(spark, records))
    redacted_df = detector.redact(input_df)
    corpus.assert_passes_columns_through(redacted_df, input_df)
    assert rows(redacted_df, "doc_id", "text") == corpus.sort_rows(
        (doc_id, cases[text]) for doc_id, text in records
    )


def test_long_runs_and_many_spans_take_linear_time(spark, detector):
    texts = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + " @",
        "x@" + "a." * 100_000 + "b",
        "a@b.cc " * 20_000,
    ]
    actual = spans_by_id(detector.find(documents(spark, enumerate(texts))))
    assert [len(actual[doc_id]) for doc_id in range(len(texts))] == [0, 0, 0, 1, 20_000]


def test_handles_empty_input_and_empty_training_data(spark, detector):
    assert detector.find(documents(spark, [])).isEmpty()
    untrained = PiiDetector.fit(generate_synthetic_annotations(spark, 0))
    assert rows(untrained.redact(documents(spark, [(1, "a@b.cc (202) 555-0143")]))) == [
        (1, "[EMAIL] (202) 555-0143")
    ]
