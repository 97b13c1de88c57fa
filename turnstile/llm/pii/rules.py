"""Rule-based detection of emails, IPv4 addresses, payment cards and international phone numbers.

Matches are leftmost and non-overlapping within a kind, and those that fail validation are dropped.
All patterns run in linear time, even on long runs of letters or digits.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import regex

PII_KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_PART_BACKWARDS = regex.compile(r"(?r)[A-Za-z0-9._%+-]+")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT = re.compile("[^0-9]")


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points and end-exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(value: str) -> str:
    """Return only the ASCII digits of ``value``."""
    return _NON_DIGIT.sub("", value)


def passes_luhn(digits: str) -> bool:
    """Return whether ``digits`` passes the Luhn checksum used by payment cards."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _is_ip(value: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in value.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def is_card(value: str) -> bool:
    """Return whether ``value`` has 13 to 19 digits and a valid Luhn check digit."""
    return 13 <= len(digits := extract_digits(value)) <= 19 and passes_luhn(digits)


def _is_phone(value: str) -> bool:
    return 9 <= len(extract_digits(value)) <= 15


def _find_email_spans(text: str) -> Iterator[Span]:
    """Yield email spans, matching outwards from each @ to avoid trying every start position."""
    prev_end = 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _LOCAL_PART_BACKWARDS.match(text, prev_end, domain.start()):
            yield Span("email", local_part.start(), domain.end())
            prev_end = domain.end()


def find_rule_based_spans(text: str) -> list[Span]:
    """Return all rule matches, sorted by kind in ``PII_KINDS`` order and then by start."""
    spans = list(_find_email_spans(text))
    for kind, pattern, is_valid in zip(
        PII_KINDS[1:], (_IP, _CARD, _PHONE), (_is_ip, is_card, _is_phone)
    ):
        spans += (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )
    return spans
