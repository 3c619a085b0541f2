"""Tests for line-level document cleaning. The low-quality lines are synthetic."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col

from meterline.llm.line_rules import clean_documents, failed_rule
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    is_native_plan,
    get_physical_plan,
    generate_prose,
    add_conflicting_columns,
    split_words,
)

LINE_CASES = {
    "The ferry leaves at noon.": None,
    'He asked, "Is it late?" and went on without an answer': None,
    "Tickets cost $5 | children ride for free on every weekday of the year.": None,
    "これは文です。": None,
    "  ": None,
    "Our privacy policy was the subject of the hearing. " * 5: None,
    "© 2025 Example Ltd. All Rights Reserved.": "boilerplate",
    "Diese Seite verwendet Cookies.": "boilerplate",
    "Home | About us | Prices | Contact.": "navigation",
    "Shop > Garden > Tools": "navigation",
    "  Log in »": "navigation",
    "buy$$$ now### cheap***.": "symbols",
    "WIN!! BIG!! NOW!!": "exclamations",
    "Posted in news by admin": "unpunctuated",
}


def reference_statistics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + j for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for j in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_reports_first_failed_rule_per_line(spark):
    result_df = make_documents(spark, list(LINE_CASES)).select(
        "text", failed_rule(col("text"))
    )
    assert dict(result_df.collect()) == LINE_CASES


def test_statistics_match_reference_on_edge_case_rows(spark):
    rng = random.Random(0)
    random_texts = [
        "".join(rng.choices("ab#😀  \n", k=rng.randrange(200))) for _ in range(150)
    ]
    text_at_threshold = "a b c d e " * 2 + " ".join(f"w{n}." for n in range(40))
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        text_at_threshold,
        text_at_threshold[:-5],
        generate_prose(1, 50_000, 30),
        "x " * 50_000,
    ]
    docs = add_conflicting_columns(
        make_documents(spark, texts, [*range(len(texts) - 1), None])
    )
    result_df = clean_documents(docs)
    assert is_native_plan(result_df) and "Exchange" not in get_physical_plan(result_df)
    rows = collect_sorted_by_id(result_df)
    for text, row in zip(texts, rows):
        expected = reference_statistics(text)
        assert {name: row[name] for name in expected} == expected
        assert row.kept is not None and not (row.kept and row.base_failed)
    assert [row.kept for row in rows[-4:-2]] == [True, False]
    assert clean_documents(docs.limit(0)).count() == 0


def test_removes_bad_lines_and_rejects_only_documents_with_high_removed_share(spark):
    body = generate_prose(2, 60)
    menu = "Home | News | Sport | Weather"
    menus = "\n".join(f"a{n} | b{n} | c{n} | d{n}" for n in range(40))
    texts = [f"{menu}\n{body}\n\nAll rights reserved.", f"{menus}\n{body}"]
    accepted, duplicate, rejected = collect_sorted_by_id(
        clean_documents(make_documents(spark, [texts[0], *texts], [0, 0, 1]))
    )
    assert (
        accepted == duplicate and accepted.kept and accepted.cleaned_text == f"{body}\n"
    )
    assert tuple(accepted.removed_lines) == (1, 1, 0, 0, 0)
    assert (
        not rejected.kept and not rejected.base_failed and rejected.cleaned_text == body
    )
    assert rejected.removed_share == pytest.approx(1 - len(body) / len(texts[1]))
