"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import re
import time
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm.pii.boosting import fit_calibration, fit_trees, sigmoid
from meterline.llm.pii.candidates import Span, find_base_spans, generate_candidates
from meterline.llm.pii.detector import (
    default_detector,
    detect_pii,
    redact,
    redact_pii,
    train_detector,
)
from meterline.llm.pii.examples import generate_synthetic_examples
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    get_physical_plan,
    generate_prose,
    add_conflicting_columns,
)


def reference_base_spans(text):
    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        reversed_digits = extract_digits(value)[::-1]
        luhn_sum = sum(
            d if i % 2 == 0 else 2 * d - 9 * (d > 4)
            for i, d in enumerate(reversed_digits)
        )
        return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def found_in(text):
    return [
        (span.kind, text[span.start : span.end])
        for span in default_detector().find([text])[0]
    ]


FRAGMENTS = [
    *"a@.-_ +(0é",
    "b.c",
    "@x.y",
    "1.2",
    "256",
    "0007",
    "4111 1111",
    "11111111",
    "+1 555",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=24).map("".join))
def test_base_spans_match_reference_patterns(text):
    assert find_base_spans(text) == reference_base_spans(text)


@pytest.mark.parametrize(
    "before, kind, value",
    [
        ("Ask", "email", "ann.lee@mail.example.com"),
        ("Ask", "email", "ann.lee [at] example [dot] com"),
        ("Seen from", "ip", "192.0.2.17"),
        ("Seen from", "ip", "2001:db8:85a3::8a2e:370:7334"),
        ("Paid with", "card", "4111 1111 1111 1111"),
        ("My credit card:", "card", "4111 1111 1111 1112"),
        ("Try", "phone", "(212) 555-0147"),
        ("Phone:", "phone", "2125550147"),
        ("Filed as", "national_id", "219-09-9999"),
        ("Pay to", "iban", "DE89370400440532013000"),
        ("password =", "secret", "9f14a7029c8514dfe98aba92898d3231"),
    ],
)
def test_detects_pii_values(before, kind, value):
    assert found_in(f"{before} {value} today.") == [(kind, value)]


@pytest.mark.parametrize(
    "text",
    [
        "It opened on 2024-03-15 at 14:30:00 and ran 1998-2004.",
        "Your order 2125550147 has shipped.",
        "See commit 9f14a7029c8514dfe98aba92898d323168e199da for that.",
        "The tracking number is 4111111111111112 as before.",
        "Licensed under the Apache License, Version 2.0.",
        "The city has 3 645 000 people, see ISBN 978-3-161-48410-0.",
    ],
)
def test_ignores_non_pii_lookalikes(text):
    assert found_in(text) == []


def test_detects_adjacent_phone_and_card_missed_by_base_patterns():
    text = "so +1 (208) 555-1177 4111111111111111 then"
    assert find_base_spans(text) == []
    assert found_in(text) == [
        ("phone", "+1 (208) 555-1177"),
        ("card", "4111111111111111"),
    ]


def test_redacts_all_adjacent_values():
    values = [
        "4111111111111111",
        "5500 0055 5555 5559",
        "+1 (208) 555-1177",
        "198.51.100.7",
    ]
    texts = [
        f"so {' '.join(combination)} then"
        for n in (2, 3)
        for combination in product(values, repeat=n)
    ]
    for text, findings in zip(texts, default_detector().find(texts)):
        assert not re.search("[0-9]", redact(text, findings)), text


def test_redacts_valid_number_exposed_by_earlier_redaction():
    assert redact("1234567 4111111111111111", [Span("phone", 0, 7)]) == "<PHONE> <CARD>"


def test_precision_and_recall_on_held_out_examples():
    texts, spans = zip(*generate_synthetic_examples(400, seed=99))
    expected = {
        (row, span) for row, labeled_spans in enumerate(spans) for span in labeled_spans
    }
    base_spans = {
        (row, span) for row, text in enumerate(texts) for span in find_base_spans(text)
    }
    candidates = {
        (row, span)
        for row, text in enumerate(texts)
        for span in generate_candidates(text)
    }
    findings = enumerate(default_detector().find(texts))
    model_spans = {
        (row, Span(*finding[:3]))
        for row, row_findings in findings
        for finding in row_findings
    } - base_spans
    assert len(expected - candidates - base_spans) <= 0.01 * len(expected)
    assert len(model_spans & expected) >= 0.96 * max(
        len(model_spans), len(expected - base_spans)
    )


def test_trees_learn_xor_and_calibration_recovers_coefficients():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 10, (4000, 3))
    labels = (features[:, 0] > 3) ^ (features[:, 1] > 6)
    assert (
        (fit_trees(features, labels, trees=10, depth=3).margins(features) > 0) == labels
    ).all()
    margins = rng.normal(0, 4, 20_000)
    outcomes = rng.random(len(margins)) < sigmoid(0.5 * margins - 1)
    assert fit_calibration(margins, outcomes) == pytest.approx((0.5, -1), abs=0.06)


@pytest.mark.parametrize("unit", ["a", "7", "a@", "a.", "+1 ", "=", "a:", "@a.b"])
def test_detection_runs_in_linear_time_on_repetitive_input(unit):
    detector = default_detector()
    start = time.process_time()
    detector.find([unit * (60_000 // len(unit)) + " 1"])
    assert time.process_time() - start < 5


def test_trains_detector_from_annotated_rows(spark):
    rows = []
    for i in range(200):
        digits = str(5_000_000 + 7919 * i)
        rows += [
            (f"call {digits}", [("phone", 5, 12)]),
            (f"order {digits}", []),
            (None, None),
        ]
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    detector = train_detector(spark.createDataFrame(rows, schema))
    assert [
        len(spans) for spans in detector.find(["call 6543210", "order 6543210"])
    ] == [1, 0]


def test_detection_handles_edge_case_rows_without_shuffle_and_uses_code_point_offsets(
    spark,
):
    long_text = generate_prose(1, 40_000)
    texts = [*EDGE_CASE_TEXTS, "😀 a@b.co", "😀 a@b.co", f"{long_text} 10.0.0.1"]
    docs = add_conflicting_columns(
        make_documents(spark, texts, [*range(len(texts) - 1), None])
    )
    findings_df = detect_pii(docs)
    assert "Exchange" not in get_physical_plan(findings_df)
    assert [
        [span[:3] for span in row.spans] for row in collect_sorted_by_id(findings_df)
    ] == [
        *([] for _ in EDGE_CASE_TEXTS),
        [("email", 2, 8)],
        [("email", 2, 8)],
        [("ip", len(long_text) + 1, len(long_text) + 9)],
    ]
    assert detect_pii(docs.limit(0)).count() == 0


def test_redaction_merges_overlapping_spans_and_preserves_texts_without_pii(spark):
    texts = [*EDGE_CASE_TEXTS, "Mail me@10.0.0.1 or (212) 555-0147."]
    redacted_df = redact_pii(make_documents(spark, texts))
    assert [row.text for row in collect_sorted_by_id(redacted_df)] == [
        *EDGE_CASE_TEXTS,
        "Mail <EMAIL> or <PHONE>.",
    ]
