"""Generate synthetic annotated sentences for training the default detector.

Every value is generated randomly from a mask, so no real personal data is used. Some values are PII
in any context, some only after a cue word, and the rest are hard negatives that resemble PII.
"""

import string
from collections.abc import Iterator
from random import Random

from meterline.llm.pii.candidates import Span, iban_remainder, is_valid, passes_luhn
from meterline.llm.pii.features import CUES, NON_PII_CUES, KEY_PREFIXES

# Each mask symbol is replaced with a random character from its alphabet.
_ALPHABETS = {
    "#": string.digits,
    "%": "23456789",
    "~": string.ascii_lowercase,
    "^": string.digits + "abcdef",
    "*": string.digits + string.ascii_letters,
}
_PII_MASKS = {
    "email": [
        "~~~~~ [at] ~~~~~~ [dot] com",
        "~~~.~~~~~~(at)~~~~.org",
        "~~~~##[at]~~~~~[dot]co[dot]uk",
        "~~~~~~~ @ ~~~~~.net",
    ],
    "ip": [
        "2001:^^^:^^^^:^^^^:^^^:^^^^:^^:^^^^",
        "2a0#:^^^^:^^::^^^^",
        "fe80::^^^^:^^^:^^^^:^^^^",
    ],
    "card": [
        "#" * 16,
        "#### #### #### ####",
        "####.####.####.####",
        "3###-######-#####",
    ],
    "phone": [
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "1-8##-###-####",
        "+1 (###) ###-####",
        "+%# ## #### ####",
        "0%# #### ####",
        "0%## #######",
        "0%#/########",
        "0% ## ## ## ##",
    ],
    "national_id": ["%##-##-####"],
    "iban": ["DE" + "#" * 20, "ES##" + " ####" * 5, "FR##" + " ####" * 5 + " ###"],
    "secret": [
        f"{prefix}#{'*' * size}" for prefix in KEY_PREFIXES for size in (15, 35)
    ],
}
_CUE_DEPENDENT_PII_MASKS = {
    "card": ["#" * 16, "#### #### #### ####", "4" + "#" * 12],
    "phone": ["%#########", "%##-####", "%## ### ###", "%## ### ####"],
    "national_id": ["%########", "%## ## ####"],
    "secret": [
        "^" * 32,
        "^" * 40,
        "^" * 64,
        "#" + "*" * 23,
        "#" + "*" * 43,
        "~~~~~**##!",
    ],
}
_HARD_NEGATIVE_MASKS = [
    "20##-0%-1#",
    "1#.0%.19##",
    "0%/2#/20##",
    "20##-1#-0% 1#:3#:0#",
    "1#:2#:4#",
    "19##-20##",
    "978-#-###-#####-#",
    "%.###.###",
    "%# ### ###",
    "%#.######",
    "%.#.####.###",
    "#####-####",
    "%######",
    "%###########",
    "## # ### ## ## #",
    "19## 19## 20## 20##",
    "^^:^^:^^:^^:^^:^^",
    "^^^^^^^^-^^^^-4^^^-^^^^-^^^^^^^^^^^^",
    "https://~~~~~.org/~~~~/20##/~~~~~-~~~~-~~~~~~",
    "~~~~~_~~~~~~_20##_~~~~~",
    "~~~~~~~~~~",
]
_CUE_TEMPLATES = (
    "{cue} {value}",
    "{cue}: {value}",
    '{cue} = "{value}"',
    "{cue} ~~~ ~~ {value}",
)


def generate_synthetic_examples(
    num_examples: int, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield texts and their PII spans. Each text has three values among random filler words."""
    rng = Random(seed)
    for _ in range(num_examples):
        text, spans, mention = "", [], None
        for _ in range(3):
            is_repeated = mention and rng.random() < 0.25
            kind, cue, value = mention = (
                mention if is_repeated else _generate_mention(rng)
            )
            # Values are often adjacent, in which case the base patterns match them as one.
            filler_mask = "".join(
                "~" * rng.randint(2, 8) + " " for _ in range(rng.randint(-3, 7))
            )
            template = _fill_mask(
                filler_mask + (rng.choice(_CUE_TEMPLATES) if cue else "{value}"), rng
            )
            prefix, suffix = template.replace("{cue}", cue).split("{value}")
            text += prefix
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += value + suffix + rng.choice([" ", " ", " ", ", ", ". ", ".\n"])
        yield text, spans


def _generate_mention(rng: Random) -> tuple[str | None, str, str]:
    """Return a random (kind, cue, value). The kind is None for non-PII; the cue may be empty."""
    draw = rng.random()
    if draw < 0.35:
        kind = rng.choice([*_PII_MASKS, "card", "phone", "phone"])
        value = _with_check_digits(kind, _fill_mask(rng.choice(_PII_MASKS[kind]), rng))
        return kind, rng.choice(["", "", rng.choice(CUES[kind])]), value
    non_pii_cue = rng.choice(["", _fill_mask("~~~~~", rng), rng.choice(NON_PII_CUES)])
    if draw < 0.7:
        kind = rng.choice([*_CUE_DEPENDENT_PII_MASKS])
        value = _fill_mask(rng.choice(_CUE_DEPENDENT_PII_MASKS[kind]), rng)
        if draw < 0.52 or (kind == "card" and is_valid(kind, value)):
            return kind, rng.choice(CUES[kind]), value
        return None, non_pii_cue, value
    return None, non_pii_cue, _fill_mask(rng.choice(_HARD_NEGATIVE_MASKS), rng)


def _fill_mask(mask: str, rng: Random) -> str:
    return "".join(rng.choice(_ALPHABETS.get(symbol, symbol)) for symbol in mask)


def _with_check_digits(kind: str, value: str) -> str:
    if kind == "iban":
        return f"{value[:2]}{98 - iban_remainder(value[:2] + '00' + value[4:]):02}{value[4:]}"
    if kind == "card":
        digits = "".join(filter(str.isdigit, value[:-1]))
        return value[:-1] + next(
            check_digit
            for check_digit in string.digits
            if passes_luhn(digits + check_digit)
        )
    return value
