"""Tests for the queries and pipeline, validated against the sample corpus labels."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import expr

import corpus_pipeline
from meterline.llm import queries
from meterline.llm.corpus import DOCUMENT_COLUMNS, read_documents, read_labels
from meterline.llm.pii.candidates import find_base_spans
from tests.llm.test_simhash import reference_components, plain_fingerprint
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_prose,
    add_conflicting_columns,
)


def run_query_with_labels(query, spark, sample_dir):
    return query(spark, sample_dir).join(read_labels(spark, sample_dir), "doc_id")


def run_stages(spark, docs, sample_dir, output_dir):
    """Run the pipeline and return the rows written by each stage, in file order."""
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sample_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
        assert name == "packing" or tuple(docs.columns) == DOCUMENT_COLUMNS
        outputs[name] = docs.orderBy(
            "_metadata.file_name", "_metadata.row_index"
        ).collect()
    return outputs


@pytest.mark.parametrize(
    "query, good_kept, junk_kept",
    [
        (queries.line_rule_verdicts, 0.93, 0.02),
        (queries.perplexity_verdicts, 0.95, 0.4),
    ],
)
def test_quality_filters_agree_with_labels(
    spark, sample_dir, query, good_kept, junk_kept
):
    keep_rates_df = (
        run_query_with_labels(query, spark, sample_dir)
        .groupBy("quality")
        .agg(expr("avg(INT(kept))"))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[1] >= good_kept and keep_rates[0] <= junk_kept


def test_predicts_held_out_toxicity_labels(spark, sample_dir):
    # Only the largest sample has more than a handful of toxic examples in every language.
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    rows = (
        run_query_with_labels(queries.toxicity_scores, spark, data_dir)
        .filter("held_out")
        .collect()
    )
    confusion = Counter((row.toxic, row.predicted) for row in rows)
    assert (
        confusion[1, 1] >= 4 * confusion[1, 0]
        and confusion[0, 1] <= 0.02 * confusion[0, 0]
    )


def test_backoff_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    scores = queries.language_model_scores(spark, sample_dir).collect()
    assert scores[0].train_tokens == sum(
        row.n_tokens for row in scores if not row.held_out
    )
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_detects_license_notices_without_false_positives(spark, sample_dir):
    findings_df = queries.license_findings(spark, sample_dir)
    rows = findings_df.join(read_documents(spark, sample_dir), "doc_id").collect()
    assert {row.license for row in rows if "under the MIT License." in row.text} == {
        "MIT"
    }
    assert all(
        "licens" in row.text.lower() or "rights" in row.text
        for row in rows
        if row.license
    )


def test_pipeline_applies_every_stage(large, sample_dir, tmp_path):
    skewed_source = expr("IF(doc_id % 3 = 0, 'hot', source)")
    docs = read_documents(large, sample_dir).withColumn("source", skewed_source)
    non_toxic, deduplicated, redacted, mixed, pieces = run_stages(
        large, docs, sample_dir, tmp_path
    ).values()

    retained_ids = {row.doc_id for row in non_toxic}
    labels = read_labels(large, sample_dir).collect()
    outcomes = Counter((row.toxic, row.doc_id in retained_ids) for row in labels)
    assert outcomes[1, True] <= 0.1 * outcomes[1, False] and outcomes[0, False] <= 3
    non_toxic.sort(key=lambda row: row.doc_id)
    representatives = set(
        reference_components([plain_fingerprint(row.text) for row in non_toxic])
    )
    assert sorted(deduplicated) == [
        non_toxic[index] for index in sorted(representatives)
    ] and len(representatives) < len(non_toxic)
    assert any(find_base_spans(row.text) for row in deduplicated) and len(
        redacted
    ) == len(deduplicated)
    assert not any(
        find_base_spans(row.text) or row.n_chars != len(row.text) for row in redacted
    )
    assert sum(row.source == "hot" for row in mixed) < 0.2 * len(mixed)
    pieces.sort(key=lambda piece: (piece.sequence_id, piece.offset))
    assert [piece.doc_id for piece in pieces if not piece.start] == [
        row.doc_id for row in mixed
    ]


def test_pipeline_handles_edge_case_rows(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 30_000),
        "said twice",
        "said twice",
        "no id",
    ]
    docs = add_conflicting_columns(
        make_documents(spark, texts, [*range(len(texts) - 3), 50, 50, None])
    )
    pieces = run_stages(spark, docs, sample_dir, tmp_path)["packing"]
    packed_id_counts = Counter(piece.doc_id for piece in pieces if not piece.start)
    assert packed_id_counts == Counter([0, *range(3, 9), 50, None])


def test_empty_corpus_produces_no_sequences(spark, sample_dir, tmp_path):
    for name, reader in (("documents", read_documents), ("labels", read_labels)):
        reader(spark, sample_dir).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
