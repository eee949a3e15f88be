"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import random
import re

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.brute_force import load
from walkmatch.llm.pii import find_pii, redact_pii
from walkmatch.llm.queries import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+){3}",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def holds(kind: str, candidate: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", candidate)][::-1]
    if kind == "ip":
        return max(map(int, candidate.split("."))) <= 255
    if kind == "card":
        doubled = "".join(str(2 * digit) for digit in digits[1::2])
        return (
            13 <= len(digits) <= 19
            and (sum(digits[::2]) + sum(map(int, doubled))) % 10 == 0
        )
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str | None) -> list[str]:
    matches = (
        (k, match) for k, p in PATTERNS.items() for match in re.finditer(p, text or "")
    )
    return [f"{kind}:{m.start()}:{m.end()}" for kind, m in matches if holds(kind, m[0])]


def test_base_pii_spans_are_valid_leftmost_regex_matches(spark, tiny_dir, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"a@.+- (😀٣",
        "b.c",
        "@x.y",
        "1.",
        "25",
        "0256.",
        "4111 1111 ",
        "1111",
        "+1 555 0100",
    ]
    texts = [
        "".join(rng.choices(fragments, k=40)) for _ in range(1500)
    ] + EDGE_CASE_TEXTS[:6]
    texts += [row["text"] for row in load(tiny_dir, "documents")]
    rows = (
        personal_data(spark, write_corpus(tmp_path, texts)).toArrow().sort_by("doc_id")
    )
    for text, row in zip(texts, rows.to_pylist(), strict=True):
        spans = ",".join(find_reference_spans(text))
        assert row["spans"].startswith(spans)
        assert row["base_sha256"] == hashlib.sha256(spans.encode()).hexdigest()
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [
            spans.count(kind) for kind in PATTERNS
        ]
    assert all(sum(rows[f"n_{kind}"].to_pylist()) > 3 for kind in PATTERNS)


def test_redaction_uses_checksums_and_context(spark):
    cases = {
        "pay DE89 3704 0044 0532 0130 00 now": "pay [IBAN] now",
        "pay BE68 5390 0754 7034 EUR": "pay [IBAN] EUR",
        "pay GB83WEST12345698765432 now": None,
        "my ssn is 219-09-9999": "my ssn is [SSN]",
        "part 219-09-9999": None,
        "call (415) 555-0100": "call [LOCAL_PHONE]",
        "call about order 415-555-0100": None,
        "call +1 (415) 555-0100.": "call [PHONE].",
        'api_key = "made1up2key3"': 'api_key = "[SECRET]"',
        'build = "made1up2key3"': None,
        f"use AKIA{'MADEUPXX' * 2} here": "use [ACCESS_KEY] here",
        "from 2001:db8::1 at 12:30:45": "from [IPV6] at 12:30:45",
        "😀 me@1.2.3.4, 4111-1111-1111-1111": "😀 [EMAIL], [CARD]",
    }
    redacted = collect_ordered_by_id(redact_pii(documents(spark, list(cases))), "text")
    assert redacted == [expected or original for original, expected in cases.items()]


def test_context_adjusts_base_pii_score_without_dropping_match(spark):
    texts = ["server 10.0.0.1", "10.0.0.1", "version 10.0.0.1"]
    spans_per_doc = collect_ordered_by_id(find_pii(documents(spark, texts)), "pii")
    assert [span["score"] for (span,) in spans_per_doc] == [0.95, 0.6, 0.25]


def test_edge_case_long_and_duplicate_rows_are_unchanged(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "9" * 300_000 + ".1.1.1",
        "a" * 300_000 + "@",
        "a@" * 100_000,
    ]
    docs = with_conflicting_columns(documents(spark, texts), "pii")
    assert collect_ordered_by_id(find_pii(docs), "pii") == [[]] * len(texts)
    redacted = redact_pii(docs.union(docs))
    assert redacted.columns == docs.columns
    assert collect_ordered_by_id(redacted, "text") == [
        text for text in texts for _ in range(2)
    ]
    assert redact_pii(docs.limit(0)).isEmpty()


def test_invalid_utf8_does_not_fail_the_job(spark):
    # The first byte is intentionally invalid UTF-8.
    docs = spark.sql(
        "SELECT 1 AS doc_id, concat(CAST(X'FF' AS STRING), ' a@b.c') AS text"
    )
    assert collect_ordered_by_id(redact_pii(docs), "text") == ["\ufffd [EMAIL]"]
