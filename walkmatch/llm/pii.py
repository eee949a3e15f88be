"""Detection and redaction of personally identifiable information (PII).

A pattern finds candidate spans, a validator checks each one (using a checksum where the format has
one), and nearby context words raise or lower its score.
"""

import ipaddress
import re
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walkmatch.llm.columns import map_texts, named, sanitize_text

Span = tuple[str, int, int, float]
CandidateFinder = Callable[[str], Iterator[tuple[int, int]]]

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, score: double>>"

_CHARS_BEFORE, _CHARS_AFTER = 40, 20
_CONTEXT_WEIGHT = 0.35

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++")
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")


def make_regex_finder(pattern: str) -> CandidateFinder:
    """Build a finder for the leftmost non-overlapping matches of ``pattern``, or its only group."""
    compiled = re.compile(pattern, re.ASCII)
    return lambda text: (
        match.span(compiled.groups) for match in compiled.finditer(text)
    )


def _find_email_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate email spans. Scanning outwards from each @ keeps the runtime linear."""
    search_start = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield start, domain.end()
        search_start = domain.end() if start < domain.start() else domain.start()


def _extract_digits(candidate: str) -> str:
    return re.sub("[^0-9]", "", candidate)


def passes_luhn(digits: str) -> bool:
    """Return whether the last digit is a valid Luhn check digit."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value // 10 + value % 10 for value in weighted) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Return whether an IBAN has a valid length and check digits (ISO 7064)."""
    compact = account.replace(" ", "")
    number = "".join(str(int(character, 36)) for character in compact[4:] + compact[:4])
    return 15 <= len(compact) <= 34 and int(number) % 97 == 1


def _find_account_candidates(text: str) -> Iterator[tuple[int, int]]:
    """Yield candidate IBAN spans, longest first, as trailing groups may be unrelated text."""
    pattern = r"\b[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    for start, end in make_regex_finder(pattern)(text):
        while end > start:
            yield start, end
            end = text.rfind(" ", start, end)


def _is_card(candidate: str) -> bool:
    digits = _extract_digits(candidate)
    return 13 <= len(digits) <= 19 and passes_luhn(digits)


def _is_ipv4(candidate: str) -> bool:
    octets = (octet.lstrip("0") for octet in candidate.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_ipv6(candidate: str) -> bool:
    try:
        return int(ipaddress.IPv6Address(candidate)) >= 1 << 124
    except ValueError:
        return False


def _has_letters_and_digits(candidate: str) -> bool:
    return any(map(str.isdigit, candidate)) and any(map(str.isalpha, candidate))


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    Attributes:
        propose: yields the start and end offsets of each candidate in a text, in order.
        confirm: returns whether a candidate is well formed.
        score: the base score of a valid candidate, before adjusting for context.
        supporting, opposing: space-separated lowercase context words that raise or lower the score
            when they appear near the candidate.
        always: whether to report valid candidates regardless of their score.
        needs: prefilter substrings, at least one of which occurs in every candidate. Texts that
            contain none of them are skipped.
    """

    kind: str
    propose: CandidateFinder
    confirm: Callable[[str], bool] = bool
    score: float = 0.3
    supporting: str = ""
    opposing: str = ""
    always: bool = False
    needs: Sequence[str] = string.digits


_PHONE_CONTEXT_WORDS = (
    "call cell fax mobile phone tel telephone telefon téléphone teléfono"
)
_REFERENCE_NUMBER_WORDS = "invoice isbn order serial sku tracking"
# Access key and token prefixes used by some well-known services.
_API_KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

RECOGNIZERS = (
    Recognizer(
        "email",
        _find_email_candidates,
        score=0.8,
        supporting="contact email mail",
        always=True,
        needs="@",
    ),
    Recognizer(
        "ip",
        make_regex_finder(r"(?<!\d)\d+\.\d+\.\d+\.\d+"),
        _is_ipv4,
        score=0.6,
        supporting="address client host ip server",
        opposing="build release section version",
        always=True,
    ),
    Recognizer(
        "card",
        make_regex_finder(r"\d(?:[ -]?\d)++"),
        _is_card,
        score=0.65,
        supporting="amex card carte credit debit kreditkarte mastercard tarjeta visa",
        opposing=_REFERENCE_NUMBER_WORDS,
        always=True,
    ),
    Recognizer(
        "phone",
        make_regex_finder(r"\+\d[ ().\d-]+\d"),
        lambda candidate: 9 <= len(_extract_digits(candidate)) <= 15,
        score=0.6,
        supporting=_PHONE_CONTEXT_WORDS,
        always=True,
    ),
    Recognizer(
        "iban",
        _find_account_candidates,
        passes_mod_97,
        0.8,
        "account bank compte cuenta iban konto",
    ),
    Recognizer(
        "ipv6",
        make_regex_finder(
            r"(?<![\w:])[0-9A-Fa-f]{4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])"
        ),
        _is_ipv6,
        score=0.6,
        supporting="address client host ip ipv server",
        needs=":",
    ),
    Recognizer(
        "local_phone",
        make_regex_finder(r"(?<![\w+])(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}\b"),
        supporting=_PHONE_CONTEXT_WORDS,
        opposing=_REFERENCE_NUMBER_WORDS,
    ),
    Recognizer(
        "access_key",
        make_regex_finder(rf"\b(?:{'|'.join(_API_KEY_PREFIXES)})[\w-]{{16,}}"),
        score=0.7,
        supporting="access key secret token",
        needs=_API_KEY_PREFIXES,
    ),
    Recognizer(
        "secret",
        make_regex_finder(r"""[=:] ?["']?([\w+/-]{8,})"""),
        _has_letters_and_digits,
        supporting="apikey credential key passwd password passwort pwd secret token",
        opposing="checksum commit http https public",
    ),
    Recognizer(
        "ssn",
        make_regex_finder(
            r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\w-])"
        ),
        supporting="security social ssn taxpayer",
        opposing=_REFERENCE_NUMBER_WORDS,
    ),
)


def _score_candidate(text: str, start: int, end: int, recognizer: Recognizer) -> float:
    context = f"{text[max(start - _CHARS_BEFORE, 0) : start]} {text[end : end + _CHARS_AFTER]}"
    words = set(_LETTERS_PATTERN.findall(context.lower()))
    supported = not words.isdisjoint(recognizer.supporting.split())
    opposed = not words.isdisjoint(recognizer.opposing.split())
    return round(
        min(max(recognizer.score + _CONTEXT_WEIGHT * (supported - opposed), 0.0), 1.0),
        6,
    )


def _find_spans(
    text: str, recognizers: Sequence[Recognizer], min_score: float
) -> list[Span]:
    prefilters = {recognizer.needs for recognizer in recognizers}
    matched_prefilters = {
        prefilter
        for prefilter in prefilters
        if any(substring in text for substring in prefilter)
    }
    spans: list[Span] = []
    covered = bytearray(len(text) if matched_prefilters else 0)
    for recognizer in recognizers:
        for start, end in (
            recognizer.propose(text) if recognizer.needs in matched_prefilters else ()
        ):
            if not recognizer.confirm(text[start:end]):
                continue
            score = _score_candidate(text, start, end, recognizer)
            if recognizer.always or (
                score >= min_score and not all(covered[start:end])
            ):
                spans.append((recognizer.kind, start, end, score))
                covered[start:end] = b"\1" * (end - start)
    return spans


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, offset = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= offset:
            parts += [text[offset:start], f"[{kind.upper()}]"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])


def find_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Add a ``pii`` column of ``kind, start, end, score`` spans, ordered by recognizer, then start.

    Offsets are zero-based code point positions, and ends are exclusive. A span fully covered by
    earlier spans is omitted unless its recognizer sets ``always``. Null or empty texts have no
    spans. Texts are scanned without truncation, in linear time and without a shuffle. Duplicate
    rows are preserved, and empty input gives empty output. An existing ``pii`` column is replaced.
    """

    def detect_batch(texts: pa.Array) -> list[list[Span]]:
        return [
            _find_spans(doc_text, recognizers, min_score)
            for doc_text in texts.to_pylist()
        ]

    return docs.withColumn(
        "pii", map_texts(sanitize_text(text), detect_batch, _SPANS_TYPE)
    )


def redact_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
    text: str = "text",
) -> DataFrame:
    """Replace the spans detected by :func:`find_pii` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. All rows are preserved. Other
    columns and texts without PII, including nulls, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> list[str | None]:
        detections = (
            (doc_text, _find_spans(doc_text, recognizers, min_score))
            for doc_text in texts.to_pylist()
        )
        return [
            _mask_spans(doc_text, spans) if spans else None
            for doc_text, spans in detections
        ]

    return docs.withColumn(
        text,
        F.coalesce(map_texts(sanitize_text(text), redact_batch, "string"), named(text)),
    )
