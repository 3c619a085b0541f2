"""Tests for the sharded n-gram models (against reference models) and the perplexity filter."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis.extra.numpy import array_shapes, arrays

from meterline.llm.katz import good_turing_ratios, train_katz
from meterline.llm.kneser_ney import (
    classify_by_perplexity,
    modified_discounts,
    train_kneser_ney,
)
from meterline.llm.ngrams import blocks, lanes, routes
from meterline.llm.ngrams.scoring import score_documents
from meterline.llm.ngrams.storage import load_model, save_model
from meterline.llm.queries import language_model_scores
from tests.llm.plain_models import (
    BOUNDARY_TOKEN,
    ReferenceKatz,
    ReferenceKneserNey,
    extract_ngrams,
)
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)
from tests.shuffles import peak_shuffle_bytes

# Simulate a hot key: a single bigram accounts for a third of all bigrams.
SKEWED_TEXT = " ".join(
    f"of the {word}" for word in generate_prose(0, 3000, 400).split()
)
TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    SKEWED_TEXT,
    *(generate_prose(seed, 150, 400) for seed in [*range(1, 60), 1, 1]),
]
SCORING_TEXTS = [
    *TRAINING_TEXTS,
    *(generate_prose(seed, 100, 900) for seed in range(60, 300)),
    "of the " * 30_000,
]


@settings(max_examples=200, deadline=None)
@given(arrays(np.int64, array_shapes(min_dims=2, max_dims=2, max_side=9)))
def test_block_encoding_round_trips(table):
    for variant in (table, np.sort(table), np.tile(table, 200)):
        assert (blocks.decode_block(blocks.encode_block(variant)) == variant).all()


def test_sums_long_count_stream_incrementally(monkeypatch):
    monkeypatch.setattr(blocks, "_MERGE_ROWS", 50)
    tables = np.random.default_rng(0).integers(0, 9, (40, 3, 30))
    expected = Counter()
    for a, b, count in np.concatenate(tables, axis=1).T.tolist():
        expected[a, b] += count
    assert {
        (a, b): n for a, b, n in blocks.sum_tables_by_key(tables, 2, 3).T.tolist()
    } == dict(expected)


@pytest.mark.parametrize(
    "shards, hops", [(1, 1), (512, 1), (513, 2), (200_000, 2), (10**7, 3)]
)
def test_route_hops_respect_fan_out_limit(shards, hops):
    spans = routes.plan_route(shards).spans
    assert len(spans) == hops and spans[-1] == 1
    assert all(
        span <= routes.FAN_OUT * next_span
        for span, next_span in zip((shards, *spans), spans)
    )


def test_discounts_match_formulas():
    count_of_counts = np.array([0, 1000, 300, 150, 90, 60, 40, 500])
    ratios = good_turing_ratios(count_of_counts)
    assert ratios[[1, 2, 6, 7]] == pytest.approx([0.36 / 0.76, 0.51 / 0.76, 1, 1])
    assert modified_discounts(count_of_counts) == pytest.approx([0, 0.625, 1.0625, 1.5])


@pytest.mark.parametrize(
    "plain",
    [
        ReferenceKatz(TRAINING_TEXTS, 3, 1),
        ReferenceKatz(TRAINING_TEXTS, 3, 2),
        ReferenceKneserNey(TRAINING_TEXTS, 3),
    ],
)
def test_reference_probabilities_sum_to_one_per_context(plain):
    words = [*plain.after[()], "never seen"]
    for context in [
        (BOUNDARY_TOKEN, BOUNDARY_TOKEN),
        ("of", "the"),
        ("same", "same"),
        ("unknown", "de"),
        ("x", "y"),
    ]:
        assert sum(plain.probability(context, word) for word in words) == pytest.approx(
            1, abs=1e-9
        )


@pytest.mark.parametrize("order, min_count, short_codes", [(3, 2, 2**21), (4, 1, 20)])
def test_katz_scores_match_reference(large, monkeypatch, order, min_count, short_codes):
    monkeypatch.setattr(lanes, "_LOAD_SAMPLE", 1.0)
    large.conf.set("spark.sql.shuffle.partitions", 16)
    model = train_katz(
        add_conflicting_columns(make_documents(large, TRAINING_TEXTS)),
        order,
        min_count,
        short_codes,
    )
    assert model.layout.splits.max() > 1
    assert (
        lanes.plan_replicas(
            make_documents(large, [SKEWED_TEXT]), model.layout
        ).route.shards
        > 16
    )
    reference = ReferenceKatz(TRAINING_TEXTS, order, min_count)
    unigram_counts = reference.after[()]
    smoothed_total = sum(unigram_counts.values()) + 0.5 * (len(unigram_counts) + 1)
    assert model.spectrum.total[1] == sum(unigram_counts.values())

    docs = add_conflicting_columns(
        make_documents(
            large, SCORING_TEXTS, [*range(-9, len(SCORING_TEXTS) - 10), None]
        )
    )
    rows = collect_sorted_by_id(score_documents(model, docs, base_pseudocount=0.5))
    assert rows[-1].doc_id is None
    for text, row in zip(SCORING_TEXTS, rows, strict=True):
        token_counts = [
            unigram_counts.get(word, 0) for (word,) in extract_ngrams(text, 1)
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-9)
        assert row.score == pytest.approx(
            reference.score(text), abs=2e-7 * len(token_counts)
        )


def test_corpus_scores_include_singleton_trigrams(spark, tmp_path):
    texts = [generate_prose(seed, 60, 40) for seed in range(30)]
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_sorted_by_id(language_model_scores(spark, str(tmp_path)))
    training_texts = [
        text for text, row in zip(texts, rows, strict=True) if not row.held_out
    ]
    assert 0 < len(training_texts) < len(texts)
    reference = ReferenceKatz(training_texts, 3, min_count=1)
    for text, row in zip(texts, rows):
        assert row.score == pytest.approx(
            reference.score(text), abs=2e-7 * row.n_tokens
        )


@pytest.mark.parametrize("order, fan_out", [(2, routes.FAN_OUT), (3, 2)])
def test_reloaded_kneser_ney_model_matches_reference(
    large, monkeypatch, tmp_path, order, fan_out
):
    monkeypatch.setattr(routes, "FAN_OUT", fan_out)
    save_model(
        train_kneser_ney(make_documents(large, TRAINING_TEXTS), order),
        f"{tmp_path}/model",
    )
    model = load_model(large, f"{tmp_path}/model")
    reference = ReferenceKneserNey(TRAINING_TEXTS, order)
    docs = make_documents(
        large,
        [*SCORING_TEXTS, "de fi", "de fi"],
        [*range(len(SCORING_TEXTS)), 999, 999],
    )
    *rows, duplicate_id_row = collect_sorted_by_id(score_documents(model, docs))
    for text, row in zip(SCORING_TEXTS, rows, strict=True):
        assert row.score == pytest.approx(
            reference.score(text), abs=2e-7 * row.n_tokens
        )
    assert duplicate_id_row.score == pytest.approx(2 * reference.score("de fi"))


def test_models_trained_on_empty_input_assign_probability_one(spark):
    docs = make_documents(spark, ["some words", None])
    model = train_katz(docs.limit(0))
    assert list(map(tuple, collect_sorted_by_id(score_documents(model, docs)))) == [
        (0, 3, 0, 0),
        (1, 1, 0, 0),
    ]
    assert score_documents(model, docs.limit(0)).count() == 0
    classified_df = classify_by_perplexity(docs, docs.limit(0))
    assert [(row.perplexity, row.kept) for row in classified_df.collect()] == [
        (1, True)
    ] * 2


def test_perplexity_filter_returns_no_rows_for_empty_input(spark):
    docs = make_documents(spark, ["unused"]).limit(0)
    assert classify_by_perplexity(docs, docs).count() == 0


def test_perplexity_filter_uses_trigram_model(spark):
    texts = [generate_prose(seed, 60, 40) for seed in range(30)]
    docs = make_documents(spark, texts)
    rows = collect_sorted_by_id(classify_by_perplexity(docs, docs))
    training_texts = [
        text for text, row in zip(texts, rows, strict=True) if row.trained_on
    ]
    assert 0 < len(training_texts) < len(texts)
    reference = ReferenceKneserNey(training_texts, 3)
    for text, row in zip(texts, rows):
        assert row.perplexity == pytest.approx(
            10 ** (-reference.score(text) / row.n_tokens)
        )


def test_perplexity_filter_trains_on_all_trusted_texts_except_held_out(large):
    texts = [generate_prose(seed, 3, 400) for seed in range(33_000)]
    docs = make_documents(large, texts)
    rows = collect_sorted_by_id(classify_by_perplexity(docs, docs))
    expected_ids = [i for i in range(len(texts)) if zlib.crc32(str(i).encode()) % 5]
    assert [row.doc_id for row in rows if row.trained_on] == expected_ids
    reference = ReferenceKneserNey([texts[i] for i in expected_ids], 3)
    for text, row in zip(texts, rows, strict=True):
        assert row.perplexity == pytest.approx(
            10 ** (-reference.score(text) / row.n_tokens)
        )


def test_perplexity_filter_limits_peak_shuffle_disk_usage(spark):
    docs = make_documents(spark, [generate_prose(seed, 1000) for seed in range(200)])
    trusted_df = docs.filter("doc_id < 5")
    single_pass_df = score_documents(train_kneser_ney(trusted_df), docs)
    single_pass_peak = peak_shuffle_bytes(spark, single_pass_df.collect)
    filter_peak = peak_shuffle_bytes(
        spark, lambda: classify_by_perplexity(docs, trusted_df).collect()
    )
    assert 0 < filter_peak < 0.7 * single_pass_peak


def test_save_disk_does_not_change_scores(spark, monkeypatch):
    model = train_kneser_ney(make_documents(spark, TRAINING_TEXTS))
    docs = make_documents(
        spark, SCORING_TEXTS, [i % 200 or None for i in range(len(SCORING_TEXTS))]
    )
    expected = collect_sorted_by_id(score_documents(model, docs))
    monkeypatch.setattr(routes, "FAN_OUT", 4)
    assert (
        collect_sorted_by_id(score_documents(model, docs, save_disk=True)) == expected
    )


def test_perplexity_filter_uses_per_language_thresholds(spark):
    small_vocab_texts = [generate_prose(seed, 200, 50) for seed in range(100)]
    large_vocab_texts = [
        generate_prose(seed, 200, 3000).replace("a", "ä") for seed in range(100, 200)
    ]
    # Synthetic low-quality text: prose with symbols appended to every word.
    junk_texts = [generate_prose(seed, 100).replace(" ", "## ") for seed in range(10)]
    langs = ["en"] * 100 + [None] * 100 + ["en", None] * 5
    docs = add_conflicting_columns(
        make_documents(
            spark, small_vocab_texts + large_vocab_texts + junk_texts, lang=langs
        )
    )
    trusted_df = make_documents(spark, [None] * 102, [*range(0, 200, 2), None, 777])
    rows = collect_sorted_by_id(
        classify_by_perplexity(docs, trusted_df, max_training_documents=50)
    )

    assert len(rows) == 210 and sum(row.trained_on for row in rows) in (49, 50)
    assert (
        not any(row.kept for row in rows[200:]) and sum(row.kept for row in rows) >= 185
    )
    for lang in ("en", None):
        lang_rows = [row for row in rows if row.lang == lang]
        held_out = [
            row for row in lang_rows[:100] if row.doc_id % 2 == 0 and not row.trained_on
        ]
        expected_threshold = max(
            np.quantile([row.perplexity for row in lang_rows], 0.75),
            np.quantile([row.perplexity for row in held_out], 0.99),
        )
        assert [row.threshold for row in lang_rows] == pytest.approx(
            [expected_threshold] * len(lang_rows)
        )
    assert rows[100].threshold > 3 * rows[0].threshold
