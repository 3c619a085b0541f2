"""Extract small integer features describing the format and context of a candidate span."""

import re

from meterline.llm.pii.candidates import KINDS, Span, is_valid

# Cue words that precede each kind of PII, in English, German, French and Spanish.
CUES = {
    "email": "email mail mailto contact write courriel correo".split(),
    "ip": "ip ipv6 address host client server adresse dirección".split(),
    "card": "card visa mastercard amex credit debit kreditkarte carte tarjeta".split(),
    "phone": "phone tel call mobile cell fax whatsapp telefon handy téléphone teléfono".split(),
    "national_id": "ssn social security passport taxpayer ausweis passeport pasaporte".split(),
    "iban": "iban account bank transfer konto compte cuenta".split(),
    "secret": "token key secret password passwd pwd bearer apikey passwort contraseña".split(),
}
# Cue words that precede non-personal numbers and codes.
NON_PII_CUES = (
    "order invoice tracking serial isbn sku ticket reference version build commit checksum sha "
    "hash uuid timestamp total price population part bestellung commande pedido"
).split()
# Access key prefixes of widely used services.
KEY_PREFIXES = ("AKIA", "AIza", "ghp_", "glpat-", "sk-", "sk_live_", "xoxb-")

_CONTEXT_CHARS = 48
_MAX_CUE_DISTANCE = 9
_WORD = re.compile(r"[^\W_]+")
_DIGITS = re.compile(r"[0-9]+")
_DATE = re.compile(
    r"\b(?:(?:19|20)\d\d[-./]\d\d?[-./]\d\d?|\d\d?[-./]\d\d?[-./](?:19|20)\d\d)\b"
)
_NUMBER_RUN = re.compile(r"(?:[ ()-]{0,2}[0-9]+)*")
_HEX = re.compile(r"[0-9a-fA-F-]+")


def extract_features(text: str, span: Span) -> list[int]:
    return [
        *_extract_format_features(span.kind, text[span.start : span.end]),
        *_extract_context_features(text, span),
    ]


def _extract_format_features(kind: str, value: str) -> list[int]:
    digit_groups = _DIGITS.findall(value)
    group_sizes = [len(group) for group in digit_groups] or [0]
    return [
        *(kind == other for other in KINDS),
        is_valid(kind, value),
        len(value),
        sum(group_sizes),
        len(digit_groups),
        *[*group_sizes, 0, 0][:3],
        group_sizes[-1],
        min(group_sizes),
        max(group_sizes),
        value.lstrip("(").startswith("0"),
        *map(value.count, " -./:(+"),
        len({*value} & {*" -./"}),
        sum(map(str.isupper, value)),
        sum(map(str.islower, value)),
        bool(_DATE.search(value)),
        bool(_HEX.fullmatch(value)),
        value.startswith(KEY_PREFIXES),
    ]


def _extract_context_features(text: str, span: Span) -> list[int]:
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    right_context = text[span.end : span.end + _CONTEXT_CHARS]
    left_words = _WORD.findall(left_context.lower())[::-1]
    pii_distance = _cue_distance(left_words, CUES[span.kind])
    non_pii_distance = _cue_distance(left_words, NON_PII_CUES)
    return [
        pii_distance,
        non_pii_distance,
        pii_distance < non_pii_distance,
        left_context.rstrip(" \"'").endswith(("=", ":")),
        _boundary_attachment_score(left_context[:-3:-1]),
        _boundary_attachment_score(right_context[:2]),
        _count_adjacent_digits(left_context[::-1]),
        _count_adjacent_digits(right_context),
    ]


def _cue_distance(words: list[str], cues: list[str]) -> int:
    return next(
        (index for index, word in enumerate(words[:_MAX_CUE_DISTANCE]) if word in cues),
        _MAX_CUE_DISTANCE,
    )


def _count_adjacent_digits(context: str) -> int:
    """Count the digits that continue a span's digit run in ``context``, ordered nearest first."""
    return sum(map(str.isdigit, _NUMBER_RUN.match(context)[0]))


def _boundary_attachment_score(adjacent_chars: str) -> int:
    """Score a span boundary from 0 (cleanly delimited) to 3 (mid-token).

    ``adjacent_chars`` holds up to two characters from one side of the span, nearest first.
    """
    first_char, second_char = adjacent_chars.ljust(2)
    if first_char.isalnum():
        return 3
    if first_char in ".-/:,_" and second_char.isalnum():
        return 2
    return int(first_char == " " and (second_char.isdigit() or second_char in "()"))
