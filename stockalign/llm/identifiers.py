"""Detect email addresses, IP addresses, card numbers and phone numbers in text, in linear time."""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column


class Span(NamedTuple):
    """A text span with code point offsets; ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in text.split(".")
    )


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    luhn_terms = (
        sum(divmod(int(digit) * (1 + index % 2), 10))
        for index, digit in enumerate(reversed(digits))
    )
    return 16 <= len(digits) <= 19 and sum(luhn_terms) % 10 == 0


# Regex and validator for each identifier kind. To avoid rescanning long runs from every offset, the email pattern
# also consumes local parts without a domain, and the IP pattern only matches from the start of a number.
_DETECTORS: dict[str, tuple[re.Pattern[str], Callable[[str], bool]]] = {
    "email": (
        re.compile(r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+)?"),
        lambda text: "@" in text,
    ),
    "ip": (re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+"), _is_ip),
    "card": (re.compile(r"[0-9](?:[ -]?[0-9])+"), _is_card),
    "phone": (
        re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        lambda text: 8 <= len(_extract_digits(text)) <= 15,
    ),
}

IDENTIFIER_KINDS = tuple(_DETECTORS)


def find_identifiers(text: str) -> list[Span]:
    """Return each kind's leftmost, non-overlapping matches that pass validation, ordered by kind and start offset."""
    return [
        Span(kind, *match.span())
        for kind, (pattern, is_valid) in _DETECTORS.items()
        for match in pattern.finditer(text)
        if is_valid(match[0])
    ]


def normalize_identifier(text: str, span: Span) -> str:
    """Return the canonical ``kind:value`` key for an identifier."""
    raw_value = text[span.start : span.end]
    return f"{span.kind}:{_extract_digits(raw_value) if span.kind in ('card', 'phone') else raw_value.lower()}"


def may_contain_identifier(text: Column) -> Column:
    """Check for an @, four dotted numbers or eight nearby digits, as a cheap prefilter with no false negatives."""
    return text.contains("@") | text.rlike(
        r"[0-9](?:\.[0-9]++\.[0-9]++\.[0-9]|(?:[ ().-]*+[0-9]){7})"
    )
