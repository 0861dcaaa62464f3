"""Regex detection of PII that is identifiable by format alone. Every search runs in linear time on any input."""

import re
import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

PATTERN_KINDS = ("email", "ip", "card", "phone")
KINDS = (*PATTERN_KINDS, "name", "secret")

_MAILBOX_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP_PATTERN = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
_CARD_PATTERN = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE_PATTERN = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NON_DIGIT_PATTERN = re.compile(r"[^0-9]")


class Span(NamedTuple):
    """A PII span covering code points ``start`` to ``end`` (exclusive) of a text."""

    start: int
    end: int
    kind: str
    by_pattern: bool = False


def sort_spans(spans: Iterable[Span]) -> list[Span]:
    """Sort spans by start offset, then by the order of ``KINDS``."""
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def find_patterns(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches of each kind. Matches that fail validation are dropped, not retried.

    IP octets must be at most 255, cards need 12 to 19 digits that pass the Luhn check, and phones need 9 to 15 digits.
    """
    spans_by_kind = {
        "email": _find_emails(text),
        "ip": (
            match.span()
            for match in _IP_PATTERN.finditer(text)
            if _is_valid_ip_address(match[0])
        ),
        "card": (
            match.span()
            for match in _CARD_PATTERN.finditer(text)
            if is_valid_card_number(extract_digits(match[0]))
        ),
        "phone": (
            match.span()
            for match in _PHONE_PATTERN.finditer(text)
            if 9 <= len(extract_digits(match[0])) <= 15
        ),
    }
    return sort_spans(
        Span(*span, kind, by_pattern=True)
        for kind, spans in spans_by_kind.items()
        for span in spans
    )


def extract_digits(text: str) -> str:
    """Return only the ASCII digits of a text."""
    return _NON_DIGIT_PATTERN.sub("", text)


def is_valid_card_number(digits: str) -> bool:
    """Return whether the digits have a valid payment card length and Luhn checksum."""
    weighted = (
        int(digit) * (1 + position % 2)
        for position, digit in enumerate(reversed(digits))
    )
    return (
        12 <= len(digits) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _is_valid_ip_address(address: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in address.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield the offsets of email addresses.

    Match the domain first and scan backwards, because a search for the local part would restart at every character.
    """
    last_end = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        min_start = max(last_end, text.rfind("@", last_end, domain.start()) + 1)
        start = min_start + len(
            text[min_start : domain.start()].rstrip(_MAILBOX_CHARACTERS)
        )
        if start < domain.start():
            yield start, domain.end()
            last_end = domain.end()
