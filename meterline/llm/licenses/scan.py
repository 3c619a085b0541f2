"""Full-text scanning for license templates.

Alignment relies on unique words, which are only unique within a span of about one template length.
A sliding window therefore first finds candidate spans containing enough of the template's words in
any order, and only those spans are aligned.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get, zeroifnull

from meterline.llm.batches import apply_text_udf
from meterline.llm.licenses.patience import align
from meterline.llm.licenses.templates import TEMPLATES, Template

MIN_COVERAGE = 0.75

_WORD = re.compile(r"[^\W_]+")
_MATCHES_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "coverage": pa.float64(),
            "words": pa.int32(),
            "start": pa.int32(),
            "end": pa.int32(),
        }
    )
)


class Match(NamedTuple):
    """A license match with its template coverage, number of aligned ``words`` and text span."""

    license: str
    coverage: float
    words: int
    start: int
    end: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Add ``matches`` (longest first) and the best match's ``license`` and ``coverage``.

    A match aligns at least ``min_coverage`` of a template's words, ignoring case, punctuation and
    line breaks. ``start`` and ``end`` are code point offsets. Overlapping matches are resolved by
    most words, then highest coverage, then earliest position, then license name. No shuffle occurs.

    Null, empty and unlicensed texts get no matches, a null license and coverage 0. Duplicate rows
    are preserved, and empty input gives empty output. Existing columns with these three names are
    overwritten.
    """
    scanner = Scanner(templates, min_coverage)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(scanner.matches, texts.to_pylist()), _MATCHES_TYPE, size=len(texts)
        )

    best_match = get("matches", 0)
    return docs.withColumn(
        "matches", apply_text_udf(scan_batch, _MATCHES_TYPE)
    ).withColumns(
        {
            "license": best_match["license"],
            "coverage": zeroifnull(best_match["coverage"]),
        }
    )


def tokenize_normalized(text: str) -> list[str]:
    """Split text into lowercase alphanumeric tokens, normalizing "licence" to "license"."""
    return " ".join(_WORD.findall(text)).lower().replace("licenc", "licens").split()


class Scanner:
    def __init__(self, templates: Sequence[Template], min_coverage: float):
        self._patterns = [_Pattern(template, min_coverage) for template in templates]
        self._vocabulary = {
            word for pattern in self._patterns for word in pattern.words
        }

    def matches(self, text: str) -> list[Match]:
        words = tokenize_normalized(text)
        present_words = self._vocabulary.intersection(words)
        patterns = (
            pattern for pattern in self._patterns if pattern.could_match(present_words)
        )
        candidates = [match for pattern in patterns for match in pattern.matches(words)]
        if not candidates:
            return []

        candidates.sort(
            key=lambda match: (
                -match.words,
                -match.coverage,
                match.start,
                match.license,
            )
        )
        char_spans = [word.span() for word in _WORD.finditer(text)]
        selected, covered_positions = [], set()
        for match in candidates:
            if covered_positions.isdisjoint(word_span := range(match.start, match.end)):
                covered_positions.update(word_span)
                (start, _), (_, end) = (
                    char_spans[word_span[0]],
                    char_spans[word_span[-1]],
                )
                selected.append(match._replace(start=start, end=end))
        return selected


class _Pattern:
    """A compiled template. Its matches use word offsets rather than code point offsets."""

    def __init__(self, template: Template, min_coverage: float):
        self.words = tokenize_normalized(template.wording)
        self._license = template.license
        self._counts = Counter(self.words)
        self._required = frozenset(tokenize_normalized(template.required))
        self._needed = max(math.ceil(min_coverage * len(self.words)), 1)
        # Allow a match to be 50% longer than the template, for names, numbering and insertions.
        self._width = len(self.words) + max(len(self.words) // 2, 3)

    def could_match(self, present_words: set[str]) -> bool:
        shared_counts = (self._counts[word] for word in present_words)
        return self._required <= present_words and sum(shared_counts) >= self._needed

    def matches(self, words: list[str]) -> Iterator[Match]:
        for start, stop in self._stretches(words):
            pairs = align(words[start:stop], self.words)
            if len(pairs) >= self._needed and self._required <= {
                self.words[j] for _, j in pairs
            }:
                first = start + pairs[0][0]
                end = start + pairs[-1][0] + 1
                yield Match(
                    self._license, len(pairs) / len(self.words), len(pairs), first, end
                )

    def _stretches(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Yield windows that begin with a valid start word and contain enough template words.

        Each window ends at the last word it needs. This excludes an immediately following copy of
        the license, which would leave no unique words to anchor on.
        """
        hits = [pos for pos, word in enumerate(words) if word in self._counts]
        start_words = set(self.words[: len(self.words) - self._needed + 1])
        window_counts, overlap, right = Counter(), 0, 0
        for left, start in enumerate(hits):
            while right < len(hits) and hits[right] < start + self._width:
                word = words[hits[right]]
                window_counts[word] += 1
                overlap += window_counts[word] <= self._counts[word]
                right += 1
            if overlap >= self._needed and words[start] in start_words:
                yield start, self._last_needed(words, hits[left:right]) + 1
            overlap -= window_counts[words[start]] <= self._counts[words[start]]
            window_counts[words[start]] -= 1

    def _last_needed(self, words: list[str], hits: list[int]) -> int:
        remaining, last_pos = dict(self._counts), hits[0]
        for pos in hits:
            if remaining[words[pos]]:
                remaining[words[pos]] -= 1
                last_pos = pos
        return last_pos
