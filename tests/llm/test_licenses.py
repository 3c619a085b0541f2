"""Tests for license scanning. The notices and the edits to their wording are synthetic."""

from itertools import pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.llm.licenses.patience import align
from meterline.llm.licenses.scan import MIN_COVERAGE, Scanner, scan_licenses
from meterline.llm.licenses.templates import ALL_RIGHTS_RESERVED, TEMPLATES, Template
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    get_physical_plan,
    generate_prose,
    add_conflicting_columns,
)

SCANNER = Scanner(TEMPLATES, MIN_COVERAGE)
MIT = TEMPLATES[0].wording


def detect_licenses(text):
    return [match.license for match in SCANNER.matches(text)]


def longest_common_length(a, b):
    row = [0] * (len(b) + 1)
    for word_a in a:
        prev_row, row = row, [0]
        for j, word_b in enumerate(b):
            row.append(
                prev_row[j] + 1 if word_a == word_b else max(prev_row[j + 1], row[j])
            )
    return row[-1]


@settings(max_examples=300, deadline=None)
@given(st.text("abcdefgh", max_size=20), st.text("abcdefgh", max_size=20))
def test_alignment_is_common_subsequence_and_longest_for_unique_words(a, b):
    pairs = align(a, b)
    assert all(a[i] == b[j] for i, j in pairs)
    assert all(i < k and j < m for (i, j), (k, m) in pairwise(pairs))
    assert len(align(a, a)) == len(a)
    a, b = list(dict.fromkeys(a)), list(dict.fromkeys(b))
    assert len(align(a, b)) == longest_common_length(a, b)


def test_aligns_repeated_words_between_anchors():
    text = "the big cat the dog of the end".split()
    template = "the cat the dog the end".split()
    assert align(text, template) == [(0, 0), (2, 1), (3, 2), (4, 3), (6, 4), (7, 5)]


def test_distinguishes_similar_templates_even_when_repeated():
    for template in TEMPLATES:
        text = f"{generate_prose(1, 30)} {template.wording}\n{template.wording.upper()} {generate_prose(2, 30)}"
        matches = [(match.license, match.coverage) for match in SCANNER.matches(text)]
        assert matches == [(template.license, 1)] * 2


def test_coverage_decreases_with_edits_and_ignores_out_of_order_words():
    edited = MIT.replace("free of charge", "at no cost, by Example Ltd").replace(
        "merge, ", ""
    )
    (match,) = SCANNER.matches(f"# {edited}".replace("\n", "\n# "))
    assert match.license == "MIT" and 0.9 < match.coverage < 1
    assert detect_licenses(MIT[: len(MIT) * 2 // 3]) == []
    assert detect_licenses(" ".join(reversed(MIT.split()))) == []


@pytest.mark.parametrize(
    "text, wanted",
    [
        ("Released under the terms of the MIT licence.", ["MIT"]),
        (
            "This work is licensed under the GNU General Public License, version 3.",
            ["GPL-3.0"],
        ),
        (
            "Licensed under CC BY-NC 4.0. All rights reserved.",
            ["CC-BY-NC-4.0", ALL_RIGHTS_RESERVED],
        ),
        ("Released under the Example License.", []),
        ("She studied under the dean at MIT.", []),
    ],
)
def test_detects_short_notices(text, wanted):
    assert detect_licenses(text) == wanted


def test_scans_edge_case_rows_without_truncation_or_shuffle(spark):
    long_text = "😀 " + generate_prose(3, 50_000)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{long_text} All rights reserved.",
        f"{long_text} All rights reserved.",
    ]
    docs = add_conflicting_columns(
        make_documents(spark, texts, [*range(len(EDGE_CASE_TEXTS)), None, None])
    )
    scanned_df = scan_licenses(docs)
    *unmatched_rows, first, second = collect_sorted_by_id(scanned_df)
    assert all(
        (row.license, row.coverage, row.matches) == (None, 0, [])
        for row in unmatched_rows
    )
    assert first == second and first.matches == [
        (ALL_RIGHTS_RESERVED, 1, 3, len(long_text) + 1, len(long_text) + 20)
    ]
    assert (
        "Exchange" not in get_physical_plan(scanned_df)
        and scan_licenses(docs.limit(0)).count() == 0
    )
    custom_scan_df = scan_licenses(docs, [Template("Own", "two words")])
    assert custom_scan_df.filter("license = 'Own'").first().text == "Two Words"
