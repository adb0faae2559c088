"""Regex-based PII detection for emails, IPv4 addresses, card numbers and phone numbers.

Matches of each kind are leftmost and non-overlapping. A match that fails validation is dropped, and
its substrings are not retried. All searches run in linear time, even on long runs of one character.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_MAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A text span given by code point offsets, with an exclusive end."""

    kind: str
    start: int
    end: int


def find_pattern_spans(text: str) -> Iterator[Span]:
    """Yield the matches for every PII kind. Spans of different kinds may overlap."""
    yield from _find_emails(text)
    for kind, pattern, is_valid in (
        ("ip", _IP, _is_ip),
        ("card", _CARD, _is_card),
        ("phone", _PHONE, lambda found: 10 <= len(extract_digits(found)) <= 15),
    ):
        yield from (
            Span(kind, *match.span())
            for match in pattern.finditer(text)
            if is_valid(match[0])
        )


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in ``text``."""
    return _NON_DIGITS.sub("", text)


def luhn_sum(digits: str) -> int:
    """Compute the Luhn checksum, which is a multiple of ten for a valid card number."""
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return sum(map(int, digits[::-2])) + sum(
        value - 9 * (value > 9) for value in doubled
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan back over the local part without crossing the previous match."""
    min_start = 0
    for domain in _MAIL_DOMAIN.finditer(text):
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        min_start = domain.start() + 1
        if start < domain.start():
            min_start = domain.end()
            yield Span("email", start, domain.end())


def _is_ip(found: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in found.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(found: str) -> bool:
    digits = extract_digits(found)
    return 14 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0
