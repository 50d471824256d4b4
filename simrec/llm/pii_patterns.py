"""Regex PII matching: strict patterns for base spans, and loose ones for labeler candidates."""

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "birth_date", "address", "name", "secret")

_EMAIL_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_EMAIL_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IPV4_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_NUMBER_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_NUMBER_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT_PATTERN = re.compile("[0-9]")

# Loose patterns of bounded length. The classifier decides whether a match is PII.
_NUMERIC_CANDIDATES = {
    "card": r"[0-9](?<![0-9]{2})[0-9]{3}([ .-]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})"
    r"(?![0-9])",
    "phone": r"(?<![0-9])(?:\(?[0-9]{3}\)?[ .-]?[0-9]{3}[ .-]?[0-9]{4}"
    r"|0[0-9](?:[ ./-]?[0-9]){7,10})(?![0-9])",
    "national_id": r"[0-9](?<![0-9]{2})[0-9]{2}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])",
    "iban": r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3}\b)?",
    "birth_date": r"\b(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4})\b",
    "address": r"[0-9](?<![0-9]{2})[0-9]{0,4}(?: [A-Z][a-z]{1,20}\b){2,3}",
    "ip": r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}\b",
    "secret": r"(?<![\w-])(?=[A-Za-z_-]{0,99}[0-9])(?=[0-9_-]{0,99}[A-Za-z])[\w-]{8,200}+(?![\w-])",
}
_NUMERIC_PATTERNS = {
    kind: re.compile(pattern) for kind, pattern in _NUMERIC_CANDIDATES.items()
}
_FULL_NAME_PATTERN = re.compile("[A-ZÀ-Þ][a-zß-ÿ]{1,20}+(?=( [A-ZÀ-Þ][a-zß-ÿ]{1,30}+))")


class Span(NamedTuple):
    """A text span with code point offsets and an exclusive end."""

    kind: str
    start: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Find well-formed email and IPv4 addresses, card numbers and international phone numbers."""
    spans = list(_find_email_spans(text))
    if _DIGIT_PATTERN.search(text):
        for kind, pattern, is_valid in (
            ("ip", _IPV4_PATTERN, _is_ip),
            ("card", _CARD_NUMBER_PATTERN, is_card),
            (
                "phone",
                _PHONE_NUMBER_PATTERN,
                lambda value: 9 <= len(extract_digits(value)) <= 15,
            ),
        ):
            valid_matches = (
                match for match in pattern.finditer(text) if is_valid(match[0])
            )
            spans += (Span(kind, *match.span()) for match in valid_matches)
    return spans


def find_candidate_spans(text: str, base_spans: list[Span]) -> list[Span]:
    """Find possible PII spans that do not overlap any of ``base_spans``."""
    spans = [
        Span("name", match.start(), match.end(1))
        for match in _FULL_NAME_PATTERN.finditer(text)
    ]
    for start, end in _find_digit_regions(text):
        for kind, pattern in _NUMERIC_PATTERNS.items():
            spans += (
                Span(kind, *match.span())
                for match in pattern.finditer(text, start, end)
            )
    base_mask = bytearray(len(text) if base_spans else 0)
    for _, start, end in base_spans:
        base_mask[start:end] = b"\1" * (end - start)
    return [span for span in spans if not any(base_mask[span.start : span.end])]


def extract_digits(value: str) -> str:
    """Return only the decimal digits of ``value``."""
    return "".join(_DIGIT_PATTERN.findall(value))


def is_card(value: str) -> bool:
    """Return whether ``value`` has 13 to 19 digits that pass the Luhn check."""
    digits = extract_digits(value)
    terms = (
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    )
    return (
        13 <= len(digits) <= 19
        and sum(sum(divmod(term, 10)) for term in terms) % 10 == 0
    )


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") for octet in value.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _find_email_spans(text: str) -> Iterator[Span]:
    """Find emails by expanding from each @; a left-to-right search is quadratic in word length."""
    cursor = 0
    for domain in _EMAIL_DOMAIN_PATTERN.finditer(text):
        start = cursor + len(
            text[cursor : domain.start()].rstrip(_EMAIL_LOCAL_PART_CHARS)
        )
        cursor = domain.start()
        if start < domain.start():
            yield Span("email", start, domain.end())
            cursor = domain.end()


def _find_digit_regions(text: str, margin: int = 202) -> list[list[int]]:
    """Return the disjoint regions close enough to a digit to contain a numeric candidate."""
    regions: list[list[int]] = []
    for digit in _DIGIT_PATTERN.finditer(text):
        if not regions or digit.start() - margin > regions[-1][1]:
            regions.append([digit.start() - margin, 0])
        regions[-1][1] = digit.end() + margin
    return regions
