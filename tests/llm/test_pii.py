"""Tests for PII detection and redaction. All addresses, numbers and their obfuscated forms are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gaugeworks.llm import pii, queries
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_documents_df,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def reference_pii_spans(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            luhn_sum = sum(
                sum(map(int, str(digit * (1 + i % 2))))
                for i, digit in enumerate(reversed(digits))
            )
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (kind == "card" and 14 <= len(digits) <= 19 and luhn_sum % 10 == 0)
                or (kind == "phone" and 10 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span()))
    return sorted(spans, key=lambda span: span[1])


TEXT_FRAGMENTS = [
    *"a_@.+- ()0",
    "b.c",
    "x@y.z",
    "25.",
    "256",
    "4111 1111 ",
    "+1 555 ",
    " [at] ",
    " dot ",
    " one",
    "\u200b",
    "５",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join))
def test_unobfuscated_spans_match_reference_patterns(text):
    spans = pii.find_spans(text)
    assert [span[:3] for span in spans if not span.disguised] == reference_pii_spans(
        text
    )
    assert all(0 <= span.start < span.end <= len(text) for span in spans)


@pytest.mark.parametrize(
    ("kind", "disguise"),
    [
        ("email", "jo [at] example [dot] org"),
        ("email", "jo(AT)example[.]org"),
        ("email", "jo dot doe at mail dot example dot org"),
        ("email", "jo @ example.org"),
        ("email", "jо＠ex\u200bаmple．org"),
        ("email", "ｊo {аt} example DOT org"),
        ("ip", "192[.]0[.]2[.]7"),
        ("ip", "192 dot 0 dot 2 dot 7"),
        ("ip", "one nine two dot zero dot two dot seven"),
        ("card", "４１１１ 1111 one one one one 𝟏𝟏𝟏𝟏"),
        ("phone", "plus one five five five, zero one zero, Nine Nine Nine Nine"),
        ("phone", "+٤٩ drei null 1234 fünf sechs sieben"),
    ],
)
def test_detects_obfuscated_pii_at_original_offsets(kind, disguise):
    prefix = "😀 two three\xad (at) x; write to: "
    assert pii.find_spans(f"{prefix}{disguise}; thanks") == [
        (kind, len(prefix), len(prefix + disguise), True)
    ]
    assert (
        pii.redact_text(f"{prefix}{disguise}; thanks")
        == f"{prefix}[{kind.upper()}]; thanks"
    )


def test_redacts_adjacent_numbers_separately():
    text = "192.0.2.61 4111111111111111 +1 (555) 010-9999 4111111111111111 16.0.2.7"
    assert pii.redact_text(text) == "[IP] [CARD] [PHONE] [CARD] [IP]"


@pytest.mark.parametrize(
    "text",
    [
        "Look at example.org at one.",
        "One, two, three, go!",
        "At five on the dot.",
        "Привет, мир 1.2.3",
    ],
)
def test_text_without_pii_is_unchanged(text):
    assert pii.redact_text(text) == text


@pytest.mark.parametrize(
    "unit",
    ["a", "1", "1.", "+1", "a@", "one ", " dot a", " at a dot ", "( ", "[at]", "+1 ("],
)
def test_scans_long_repetitive_input_in_linear_time(unit):
    start_time = time.process_time()
    pii.find_spans(unit * 100_000 + " one @ b dot ")
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    clean_rows = list(enumerate(EDGE_CASE_TEXTS))
    pii_rows = [(20, "to a@b.c"), (20, "to a@b.c"), (None, "to a@b.c")]
    docs_df = make_documents_df(spark, clean_rows + pii_rows)
    span_counts_df = pii.find_pii(docs_df).selectExpr("doc_id", "size(spans)")
    assert_rows(
        span_counts_df,
        [(doc_id, 0) for doc_id, _ in clean_rows]
        + [(doc_id, 1) for doc_id, _ in pii_rows],
    )
    assert pii.redact_documents(docs_df).dtypes == docs_df.dtypes
    assert_rows(
        pii.redact_documents(docs_df).select("doc_id", "text"),
        clean_rows + [(doc_id, "to [EMAIL]") for doc_id, _ in pii_rows],
    )
    assert pii.find_pii(documents(spark, [])).isEmpty()


def test_spans_match_reference_patterns_on_sample_data(spark, medium_data):
    result_df = queries.personal_data_spans(spark, medium_data)
    expected = []
    spans_by_doc = collect_by_doc_id(result_df, "spans")
    for doc_id, text in collect_by_doc_id(
        queries.read_table(spark, medium_data), "text"
    ).items():
        spans = reference_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest())
        )
        assert set(serialized_spans.split(",")) - {""} <= set(
            spans_by_doc[doc_id].split(",")
        )
        assert re.search("[0-9@]", text) or not spans_by_doc[doc_id]
    assert any(spans_by_doc.values())
    assert_rows(result_df.drop("spans"), expected)
