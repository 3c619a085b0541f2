"""Queries that run each operator with default parameters on all ``documents`` in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from meterline.llm.corpus import assign_fold, read_documents, read_labels
from meterline.llm.katz import train_katz
from meterline.llm.kneser_ney import classify_by_perplexity
from meterline.llm.licenses.scan import scan_licenses
from meterline.llm.line_rules import clean_documents
from meterline.llm.mixing import build_schedule
from meterline.llm.ngrams.scoring import score_documents
from meterline.llm.packing import pack_documents
from meterline.llm.pii.candidates import BASE_KINDS
from meterline.llm.pii.detector import detect_pii
from meterline.llm.simhash import group_near_duplicates
from meterline.llm.toxicity import score_toxicity, train_toxicity


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a SHA-256 digest of its base spans."""
    base_spans = F.filter("spans", lambda span: span["is_base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        return _format_structs(spans, "kind", "start", "end")

    return detect_pii(read_documents(spark, data_dir)).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_KINDS),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token id checksum."""
    return pack_documents(read_documents(spark, data_dir)).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity and filter result, training on those labelled high quality."""
    high_quality_labels = read_labels(spark, data_dir).filter("quality = 1")
    classified_docs = classify_by_perplexity(
        read_documents(spark, data_dir), high_quality_labels
    )
    return classified_docs.select(
        "doc_id", "kept", "lang", "n_tokens", "perplexity", "threshold"
    )


def source_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's slot in a mixing schedule that downweights large sources."""
    return build_schedule(read_documents(spark, data_dir))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's Katz log probability and unigram baseline, training on an 80% split."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(5).eqNullSafe(1)
    model = train_katz(docs.filter(~held_out))
    return score_documents(model, docs, base_pseudocount=0.5).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(int(model.spectrum.total[1])).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, holding out 25% of the labels from training."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(4).eqNullSafe(2)
    model = train_toxicity(docs, read_labels(spark, data_dir).filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        col("is_toxic").cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    groups = group_near_duplicates(read_documents(spark, data_dir))
    return groups.select("doc_id", fingerprint_hex, "component_id")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary license, if any, and the spans of all license matches."""
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "license",
        "coverage",
        _format_structs(col("matches"), "license", "start", "end").alias("matches"),
    )


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, fraction removed by line rules, and filter result."""
    return clean_documents(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "removed_share",
    )


def _format_structs(structs: Column, *fields: str) -> Column:
    """Format an array of structs as a string with colons between fields and commas between structs."""
    formatted_items = transform(
        structs, lambda item: concat_ws(":", *(item[name] for name in fields))
    )
    return array_join(formatted_items, ",")
