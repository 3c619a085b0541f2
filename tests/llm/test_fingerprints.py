"""Tests for bottom-k sketches, validated against exact shingle sets."""

import pytest
from pyspark.sql.functions import col, lit

from meterline.llm import fingerprints as fp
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


def extract_shingles(text):
    words = split_words((text or "").lower())
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def compare_sketches(spark, pairs, sketch_size):
    pairs_df = spark.createDataFrame(pairs, "a string, b string")
    sketches_df = pairs_df.select(
        *(fp.compute_sketch(col(name), sketch_size).alias(name) for name in "ab")
    )
    a, b = col("a"), col("b")
    return sketches_df.select(
        fp.estimate_jaccard(a, b, sketch_size),
        fp.estimate_containment(a, b, sketch_size),
        fp.estimate_distinct_shingles(a, sketch_size),
    ).collect()


def test_estimates_are_exact_for_small_sets(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 40),
        generate_prose(1, 40).upper() + " " + generate_prose(2, 20),
    ]
    pairs = [(a, b) for a in texts for b in texts]
    for (a, b), row in zip(pairs, compare_sketches(spark, pairs, 128)):
        a, b = extract_shingles(a), extract_shingles(b)
        expected = (
            len(a & b) / len(a | b) if a | b else 1,
            len(a & b) / len(a) if a else 1,
            len(a),
        )
        assert tuple(row) == pytest.approx(expected)


def test_estimates_are_within_tolerance_for_large_sets(spark):
    pairs = [
        (
            generate_prose(0, 4000),
            f"{generate_prose(0, overlap)} {generate_prose(overlap, 3000)}",
        )
        for overlap in (9, 2000, 4000)
    ]
    for (a, b), (jaccard, containment, cardinality) in zip(
        pairs, compare_sketches(spark, pairs, 512)
    ):
        a, b = extract_shingles(a), extract_shingles(b)
        assert jaccard == pytest.approx(len(a & b) / len(a | b), abs=0.06)
        assert containment == pytest.approx(len(a & b) / len(a), abs=0.08)
        assert cardinality == pytest.approx(len(a), rel=0.15)


def test_merged_sketches_of_overlapping_chunks_match_full_text_sketch(large):
    words = split_words(generate_prose(3, 3000))
    chunks = [" ".join(words[start : start + 104]) for start in range(0, 3000, 100)]
    sources = [None] * len(chunks) + ["whole", "empty"]
    sketches_df = fp.fingerprint_documents(
        make_documents(large, [*chunks, " ".join(words), None], source=sources)
    )
    merged = dict(fp.merge_by_key(sketches_df, ["source"]).collect())
    assert (
        merged[None] == merged["whole"]
        and len(merged[None]) == 128
        and merged["empty"] == []
    )
    half_sketches = (
        fp.compute_sketch(lit(" ".join(half))) for half in (words[:1504], words[1500:])
    )
    assert (
        large.range(1).select(fp.merge_sketches(*half_sketches)).first()[0]
        == merged["whole"]
    )


def test_fingerprints_edge_case_rows_natively_without_shuffle(spark):
    long_text = generate_prose(4, 60_000)
    texts = [*EDGE_CASE_TEXTS, long_text, long_text]
    docs = add_conflicting_columns(
        make_documents(spark, texts, [*range(len(texts) - 1), None])
    )
    result_df = fp.fingerprint_documents(docs).withColumn(
        "hex", fp.sketch_to_hex(col("sketch"))
    )
    assert is_native_plan(result_df) and "Exchange" not in get_physical_plan(result_df)
    rows = collect_sorted_by_id(result_df)
    assert [len(row.hex) for row in rows] == [
        16 * min(len(extract_shingles(t)), 128) for t in texts
    ]
    assert rows[-1].sketch == rows[-2].sketch
    assert fp.fingerprint_documents(docs.limit(0)).count() == 0
