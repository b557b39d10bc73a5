"""Detect and redact PII: email addresses, IP addresses, card numbers and phone numbers, including obfuscated ones.

Detection runs on the original text, and again after the `transducers` have normalised it. Spans in the
normalised text are mapped back, so all offsets are code points in the source text, end exclusive.
Processing is a single pass with no shuffle, and is linear in the length of each text.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from gaugeworks.llm.batches import map_column_batches, prepare_workers, select_doc_texts
from gaugeworks.llm.transducers import DeobfuscatedText

PII_TYPES = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = (
    "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
)
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# The lookbehind anchors matches to the start of a digit run, which keeps the search linear on long runs.
_IP_PATTERN = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Prefilter: every IP address, card number and phone number falls within a match, so only those are searched.
_NUMERIC_PATTERN = re.compile(r"[+0-9][ ().+0-9-]{6,}")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool = False


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_ip_address(text: str) -> bool:
    octets = (octet.lstrip("0") for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone(text: str) -> bool:
    return 10 <= len(_extract_digits(text)) <= 15


_NUMERIC_DETECTORS = (
    ("ip", _IP_PATTERN, _is_ip_address),
    ("card", _CARD_PATTERN, _is_card),
    ("phone", _PHONE_PATTERN, _is_phone),
)


def _detect_spans(text: str) -> Iterator[Span]:
    """Yield the leftmost non-overlapping matches of each PII type. A match that fails validation is skipped entirely."""
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART_CHARS))
        cursor = domain.end() if start < domain.start() else domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
    for candidate in _NUMERIC_PATTERN.finditer(text):
        for kind, pattern, is_valid in _NUMERIC_DETECTORS:
            for match in pattern.finditer(text, *candidate.span()):
                if is_valid(match[0]):
                    yield Span(kind, *match.span())


def find_spans(text: str) -> list[Span]:
    """Return all PII spans, sorted by start offset and then type.

    Deobfuscation only adds spans: those not already covered by an unobfuscated span of the same type.
    """
    spans = list(_detect_spans(text))
    deobfuscated = DeobfuscatedText(text)
    if deobfuscated.rewrites:
        spans += [
            Span(span.kind, *deobfuscated.to_source(span.start, span.end), True)
            for span in _detect_spans(deobfuscated.text)
        ]
    deduplicated = []
    covered_until = dict.fromkeys(PII_TYPES, 0)
    for span in sorted(
        spans, key=lambda span: (span.start, PII_TYPES.index(span.kind), span.disguised)
    ):
        if not span.disguised:
            covered_until[span.kind] = span.end
        if not span.disguised or span.end > covered_until[span.kind]:
            deduplicated.append(span)
    return deduplicated


def redact_text(text: str) -> str:
    """Replace each PII span with `[EMAIL]`, `[IP]`, `[CARD]` or `[PHONE]`. Overlapping spans merge under the first tag."""
    parts, cursor = [], 0
    for span in find_spans(text):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]


def find_pii(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the PII `spans` (kind, start, end, disguised) per row. Null or empty text has no spans."""
    schema = (
        "spans array<struct<kind: string, start: long, end: long, disguised: boolean>>"
    )
    return map_column_batches(
        select_doc_texts(docs),
        "text",
        lambda texts: [[find_spans(text) for text in texts.to_pylist()]],
        schema,
    )


def redact_documents(docs: DataFrame) -> DataFrame:
    """Redact PII in the `text` column, preserving all rows and other columns. Null text stays null."""
    prepare_workers(docs.sparkSession)

    @arrow_udf("string")
    def redact_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            (redact_text(text.as_py()) if text.is_valid else None for text in texts),
            pa.string(),
        )

    return docs.withColumn("text", redact_texts("text"))
