"""Find candidate PII spans, and base spans that count as PII regardless of the model.

Every pattern runs in time linear in the text length, even on long runs of digits or letters.
"""

import re
import string
from collections.abc import Iterator
from ipaddress import ip_address
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national_id", "iban", "secret")

_LOCAL_PART_CHARS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_BASE_PATTERNS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}

_AT = r"(?: ?[\[(]at[\])] ?| @ )"
_DOT = r"(?: ?[\[(]dot[\])] ?| dot |\.)"
_CANDIDATE_PATTERNS = (
    (
        "email",
        re.compile(
            rf"(?i)(?<![\w.%+-])([\w.%+-]++{_AT}[\w-]++(?:{_DOT}[\w-]++){{1,4}})"
        ),
    ),
    (
        "ip",
        re.compile(r"(?i)(?<![\w:])((?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4})(?![\w:])"),
    ),
    (
        "iban",
        re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    ),
    ("iban", re.compile(r"\b([A-Z]{2}[0-9]{2}(?: [0-9]{4}){2,7})\b")),
    (
        "secret",
        re.compile(r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])([A-Za-z0-9_+/-]{16,}+={0,2})"),
    ),
    (
        "secret",
        re.compile(
            r"(?<!\S)(?=[^\s0-9]*+[0-9])(?=[^\sA-Z]*+[A-Z])([\w!#$%&*?@^]{8,}+)"
        ),
    ),
    ("secret", re.compile(r"[=:] ?[\"']?([^\s\"',;]{7,}[^\s\"',;.])")),
)
# Any run of up to eight adjacent digit groups is a candidate for each kind its digit count fits.
_DIGIT_COUNTS_BY_KIND = {
    "card": range(13, 20),
    "phone": range(7, 16),
    "national_id": range(9, 10),
}
_MAX_DIGIT_GROUPS = 8
_DIGIT_GROUP = re.compile(r"\([0-9]{1,5}\)|\+?[0-9]+")
_NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """A range of code points from ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int


def reading_order(span: Span) -> tuple[int, int, int]:
    return span.start, KINDS.index(span.kind), span.end


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the ISO 13616 mod-97 remainder, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4])) % 97


def is_valid(kind: str, value: str) -> bool:
    """Return whether a value passes the checksum and range checks for its kind, if any."""
    digits = _NOT_DIGITS.sub("", value)
    if kind == "card":
        return 14 <= len(digits) <= 19 and passes_luhn(digits)
    if kind == "phone":
        return 10 <= len(digits) <= 15
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "ip" and ":" in value:
        try:
            return ip_address(value).version == 6
        except ValueError:
            return False
    if kind == "ip":
        octets = [octet.lstrip("0").zfill(3) for octet in value.split(".")]
        return all(len(octet) == 3 and octet <= "255" for octet in octets)
    return True


def find_base_spans(text: str) -> list[Span]:
    """Find plain email addresses, IPv4 addresses, card numbers and international phone numbers.

    Each kind is matched left to right without overlap, and invalid matches are dropped.
    """
    spans = list(_find_plain_emails(text))
    for kind, pattern in _BASE_PATTERNS.items():
        valid_matches = (
            match for match in pattern.finditer(text) if is_valid(kind, match[0])
        )
        spans += (Span(kind, *match.span()) for match in valid_matches)
    return sorted(spans, key=reading_order)


def generate_candidates(text: str) -> Iterator[Span]:
    """Yield candidate spans for all ``KINDS``. Most are false positives, and many overlap.

    Spans are generated lazily because a numeric table can have more candidates than characters.
    """
    yield from _find_numeric_candidates(text)
    for kind, pattern in _CANDIDATE_PATTERNS:
        yield from (Span(kind, *match.span(1)) for match in pattern.finditer(text))


def _find_plain_emails(text: str) -> Iterator[Span]:
    """Match each domain, then scan backwards for the local part, to avoid rescanning words."""
    last_email_end = search_start = 0
    for domain in _DOMAIN.finditer(text):
        search_start = max(search_start, last_email_end)
        start = search_start + len(
            text[search_start : domain.start()].rstrip(_LOCAL_PART_CHARS)
        )
        if start < domain.start():
            last_email_end = domain.end()
            yield Span("email", start, last_email_end)
        search_start = domain.start()


def _find_numeric_candidates(text: str) -> Iterator[Span]:
    window: list[tuple[int, int]] = []
    end = 0
    for group in _DIGIT_GROUP.finditer(text):
        is_adjacent = group.start() - end <= 1 and text[end : group.start()] in " .-/"
        window = window[1 - _MAX_DIGIT_GROUPS :] if is_adjacent else []
        group_size, end = len(group[0].strip("+()")), group.end()
        window = [
            (start, num_digits + group_size)
            for start, num_digits in [*window, (group.start(), 0)]
        ]
        for start, num_digits in window:
            kinds = (
                kind
                for kind, valid_counts in _DIGIT_COUNTS_BY_KIND.items()
                if num_digits in valid_counts
            )
            yield from (Span(kind, start, end) for kind in kinds)
