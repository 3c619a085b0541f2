"""Test the toxicity classifier on held-out texts. Insults and group names are nonsense words."""

import random
from itertools import combinations

import numpy as np
import pytest

from meterline.llm.factorization import FactorizationMachine
from meterline.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    get_physical_plan,
    generate_prose,
    add_conflicting_columns,
)

INSULTS = ["zorf", "quux", "yolt"]
GROUPS = ["wexi", "cyth", "jusk"]


def make_labeled_corpus(spark, num_docs, sample_terms):
    """Build documents with terms from ``sample_terms`` and label the first 75% for training."""
    rng = random.Random(0)
    terms_per_doc, ground_truth = zip(*(sample_terms(rng) for _ in range(num_docs)))
    texts = [
        f"{generate_prose(n, 30)} {', '.join(terms)}!"
        for n, terms in enumerate(terms_per_doc)
    ]
    train_labels = [(n, int(ground_truth[n])) for n in range(num_docs * 3 // 4)]
    invalid_labels = [(None, 1), (1, None), (-5, 1)]
    labels = spark.createDataFrame(
        train_labels + invalid_labels, "doc_id long, toxic int"
    )
    return make_documents(spark, texts), labels, ground_truth


def held_out_accuracy(docs, model, ground_truth):
    rows = collect_sorted_by_id(score_toxicity(docs, model))[
        len(ground_truth) * 3 // 4 :
    ]
    return np.mean([row.is_toxic == ground_truth[row.doc_id] for row in rows])


def test_linear_time_probabilities_and_gradients_match_pairwise_reference():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=6)
    vectors = rng.normal(size=(3, 6))
    features = np.array([0, 2, 3, 5])

    def reference_probability(vectors):
        interactions = sum(
            vectors[:, i] @ vectors[:, j] for i, j in combinations(features, 2)
        )
        return 1 / (1 + np.exp(-(0.3 + weights[features].sum() + interactions / 2)))

    model = FactorizationMachine(0.3, weights, vectors)
    rows = np.zeros(4, int)
    assert model.probabilities(rows, features, 1)[0] == pytest.approx(
        reference_probability(vectors)
    )
    perturbed = vectors.copy()
    perturbed[1, 2] += 1e-6
    numerical_gradient = (
        np.log(reference_probability(vectors))
        - np.log(reference_probability(perturbed))
    ) / 1e-6
    assert model.gradients(rows, features, np.ones(1))[2][1, 2] == pytest.approx(
        numerical_gradient, 1e-4
    )


def test_learns_insult_group_interaction_that_linear_model_misses(spark):
    def sample_terms(rng):
        kind = rng.randrange(4)
        non_toxic_terms = [], rng.sample(INSULTS, 2), rng.sample(GROUPS, 2)
        return (
            non_toxic_terms[kind]
            if kind < 3
            else [rng.choice(INSULTS), rng.choice(GROUPS)]
        ), kind == 3

    docs, labels, ground_truth = make_labeled_corpus(spark, 1600, sample_terms)
    assert held_out_accuracy(docs, train_toxicity(docs, labels), ground_truth) > 0.97
    assert (
        held_out_accuracy(docs, train_toxicity(docs, labels, rank=0), ground_truth)
        < 0.8
    )


def test_scores_full_text_and_handles_edge_cases(spark):
    def sample_terms(rng):
        return (rng.sample(INSULTS, 2), True) if rng.random() < 0.15 else ([], False)

    docs, labels, ground_truth = make_labeled_corpus(spark, 600, sample_terms)
    model = train_toxicity(add_conflicting_columns(docs), labels, max_examples=400)
    assert held_out_accuracy(docs, model, ground_truth) > 0.98

    long_text = generate_prose(7, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} ZORF, (quux) yolt",
        "zorf yolt",
        "zorf yolt",
    ]
    edge_cases_df = add_conflicting_columns(
        make_documents(spark, texts, [*range(len(texts) - 2), None, None])
    )
    scored_df = score_toxicity(edge_cases_df, model)
    assert [row.is_toxic for row in collect_sorted_by_id(scored_df)] == [False] * (
        len(texts) - 3
    ) + [True] * 3
    assert get_physical_plan(scored_df.filter("is_toxic")).count("ArrowEvalPython") == 1
    filtered_df = drop_toxic(edge_cases_df, model)
    assert collect_sorted_by_id(filtered_df) == collect_sorted_by_id(edge_cases_df)[
        :-3
    ] and "Exchange" not in get_physical_plan(filtered_df)
    assert score_toxicity(edge_cases_df.limit(0), model).count() == 0


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, 0)]])
def test_drops_nothing_when_trained_without_toxic_examples(spark, labels):
    docs = make_documents(spark, ["one text", None])
    model = train_toxicity(
        docs, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert drop_toxic(docs, model).count() == 2
