"""PII detection by regex and validation rules: emails, IPv4 addresses, card numbers and phone numbers.

Within each kind, matches are leftmost and non-overlapping. A match that fails validation is dropped without a retry.
Every search runs in linear time on any input.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A PII span of one kind. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> list[Span]:
    """Return all valid matches, grouped by kind. Spans of different kinds may overlap."""
    spans = list(_find_emails(text))
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, _is_phone),
    ):
        spans += [
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
    return spans


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part, no further than the previous match."""
    min_start = 0
    for domain in _DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            yield Span("email", start, domain.end())
        min_start = domain.end() if start < domain.start() else domain.start()


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(match: str) -> bool:
    digits = _NOT_DIGIT.sub("", match)
    if not 14 <= len(digits) <= 19:
        return False
    luhn_doubled_sum = sum(sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (luhn_doubled_sum + sum(map(int, digits[::-2]))) % 10 == 0


def _is_phone(match: str) -> bool:
    return 10 <= len(_NOT_DIGIT.sub("", match)) <= 15
