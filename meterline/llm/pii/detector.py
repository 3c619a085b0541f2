"""Train the PII detector and apply it to documents."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cache
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from meterline.llm.batches import apply_text_udf
from meterline.llm.corpus import deterministic_sample
from meterline.llm.pii.boosting import BoostedTrees, fit_calibration, fit_trees, sigmoid
from meterline.llm.pii.candidates import (
    KINDS,
    Span,
    find_base_spans,
    generate_candidates,
    reading_order,
)
from meterline.llm.pii.examples import generate_synthetic_examples
from meterline.llm.pii.features import extract_features

MAX_EXAMPLES = 5_000
# Cost of a false negative (missed PII) relative to a false positive (unnecessary redaction).
MISS_COST = 2.0

_SYNTHETIC_EXAMPLES = 2_500
_HELD_OUT_EVERY = 4
_CANDIDATES_PER_CALL = 2**14
# Every PII pattern requires at least one of these characters.
_PREFILTER_PATTERN = r"[0-9@=:(\[]"
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "is_base": pa.bool_(),
            "probability": pa.float64(),
        }
    )
)

Example = tuple[str, Sequence[Span]]


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    is_base: bool
    probability: float


@dataclass(frozen=True)
class Detector:
    """PII detector with boosted ``trees``, Platt scaling coefficients and per-kind thresholds."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: dict[str, float]

    def find(self, texts: Sequence[str]) -> list[list[Finding]]:
        """Return the base spans and selected candidates for each text, in reading order."""
        findings_by_row = [
            [Finding(*span, True, 1.0) for span in find_base_spans(text)]
            for text in texts
        ]
        candidates = (
            (row, span)
            for row, text in enumerate(texts)
            for span in generate_candidates(text)
        )
        slope, intercept = self.calibration
        while batch := list(islice(candidates, _CANDIDATES_PER_CALL)):
            features = np.array(
                [extract_features(texts[row], span) for row, span in batch]
            )
            probs = sigmoid(slope * self.trees.margins(features) + intercept)
            for (row, span), prob in zip(batch, probs.tolist()):
                if prob >= self.thresholds[span.kind]:
                    findings_by_row[row].append(Finding(*span, False, prob))
        return [
            _resolve_overlaps(findings, len(text))
            for findings, text in zip(findings_by_row, texts)
        ]


def fit_detector(examples: Iterable[Example]) -> Detector:
    """Fit the trees to three quarters of the examples, and calibrate them on the rest."""
    rows, labels, kinds, held_out = [], [], [], []
    for index, (text, spans) in enumerate(examples):
        for span in sorted({*generate_candidates(text)} - {*find_base_spans(text)}):
            rows.append(extract_features(text, span))
            labels.append(span in spans)
            kinds.append(span.kind)
            held_out.append(index % _HELD_OUT_EVERY == 0)
    if not any(labels):
        raise ValueError("the examples mark no candidate beyond the base patterns")
    rows, labels, kinds, held_out = map(np.array, (rows, labels, kinds, held_out))
    trees = fit_trees(rows[~held_out], labels[~held_out])

    margins, labels, kinds = (
        trees.margins(rows[held_out]),
        labels[held_out],
        kinds[held_out],
    )
    slope, intercept = fit_calibration(margins, labels)
    probs = sigmoid(slope * margins + intercept)
    thresholds = {
        kind: _select_threshold(probs[kinds == kind], labels[kinds == kind])
        for kind in KINDS
    }
    return Detector(trees, (slope, intercept), thresholds)


def train_detector(
    annotated_docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> Detector:
    """Train on at most ``max_examples`` rows of ``text`` and its ``spans`` (kind, start, end)."""
    sample = deterministic_sample(
        annotated_docs.select("text", "spans").dropna(), max_examples
    ).collect()
    return fit_detector(
        (text, [Span(span.kind, span.start, span.end) for span in spans])
        for text, spans in sample
    )


@cache
def default_detector() -> Detector:
    """Return a detector trained on synthetic data. Annotated corpus text gives better results."""
    return fit_detector(generate_synthetic_examples(_SYNTHETIC_EXAMPLES))


def detect_pii(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """Add a ``spans`` column with the PII found in each document's full text, without a shuffle.

    A span has a ``kind``, a ``start`` and an ``end`` in code points, and a ``probability``. Base
    pattern matches are flagged with ``is_base`` and are always retained, even if they overlap.

    Null and empty texts have no spans. Duplicate rows are preserved, empty input produces empty
    output, and an existing ``spans`` column is replaced.
    """
    detector = detector or default_detector()

    def detect_batch(texts: pa.Array) -> pa.Array:
        return pa.array(detector.find(_prefilter_texts(texts)), _FINDINGS_TYPE)

    return docs.withColumn("spans", apply_text_udf(detect_batch, _FINDINGS_TYPE))


def redact_pii(docs: DataFrame, detector: Detector | None = None) -> DataFrame:
    """Replace each ``detect_pii`` span in ``text`` with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, and no base pattern matches the result.
    Texts without PII, null texts and all other columns are unchanged.
    """
    detector = detector or default_detector()

    def redact_batch(texts: pa.Array) -> pa.Array:
        prefiltered_texts = _prefilter_texts(texts)
        pairs = zip(prefiltered_texts, detector.find(prefiltered_texts))
        return pa.array(
            [redact(text, spans) if spans else None for text, spans in pairs]
        )

    return docs.withColumn(
        "text", coalesce(apply_text_udf(redact_batch, pa.string()), "text")
    )


def redact(text: str, findings: Sequence[Finding | Span]) -> str:
    """Replace findings with placeholders, repeating until no base spans remain.

    Redacting part of a long digit run can leave a valid number that also needs redacting.
    """
    while findings:
        parts, cursor = [], 0
        for finding in findings:
            if finding.start >= cursor:
                parts += [text[cursor : finding.start], f"<{finding.kind.upper()}>"]
            cursor = max(cursor, finding.end)
        text = "".join([*parts, text[cursor:]])
        findings = find_base_spans(text)
    return text


def _prefilter_texts(texts: pa.Array) -> list[str]:
    """Replace texts that cannot match any PII pattern with empty strings."""
    return pc.if_else(
        pc.match_substring_regex(texts, _PREFILTER_PATTERN), texts, ""
    ).to_pylist()


def _select_threshold(probs: np.ndarray, labels: np.ndarray) -> float:
    """Among thresholds with near-minimal held-out cost, return the closest to the Bayes optimum."""
    thresholds = np.linspace(0.1, 0.9, 33)
    predictions = probs >= thresholds[:, None]
    costs = (predictions & ~labels).sum(axis=1) + MISS_COST * (
        ~predictions & labels
    ).sum(axis=1)
    near_optimal = thresholds[costs <= costs.min() + np.sqrt(MISS_COST * costs.min())]
    return float(near_optimal[np.abs(near_optimal - 1 / (1 + MISS_COST)).argmin()])


def _resolve_overlaps(findings: list[Finding], text_length: int) -> list[Finding]:
    """Keep all base spans and greedily select non-overlapping candidates by highest probability.

    Candidates that are fully covered by base spans are dropped.
    """
    selected = [finding for finding in findings if finding.is_base]
    if len(selected) == len(findings):
        return selected
    uncovered = 0
    base_covered = 1
    candidate_covered = 2
    coverage = np.full(text_length, uncovered, np.uint8)
    for finding in selected:
        coverage[finding.start : finding.end] = base_covered
    for finding in sorted(
        findings[len(selected) :], key=lambda finding: -finding.probability
    ):
        span_coverage = coverage[finding.start : finding.end]
        if uncovered in span_coverage and candidate_covered not in span_coverage:
            span_coverage[:] = candidate_covered
            selected.append(finding)
    return sorted(selected, key=reading_order)
