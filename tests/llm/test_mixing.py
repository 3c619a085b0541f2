"""Tests for Pfair source mixing, validated against a slot-by-slot reference schedule."""

import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import length

from meterline.llm.mixing import (
    earliest_deadline_first,
    interleave,
    build_schedule,
    tempered_weights,
)
from tests.llm.texts import make_documents, add_conflicting_columns


def reference_schedule(shares, num_slots):
    allocated, schedule = Counter(), []
    for slot in range(num_slots):
        released = [
            source
            for source in shares
            if math.floor(allocated[source] / shares[source]) <= slot
        ]
        schedule.append(
            min(
                released,
                key=lambda source: math.ceil((allocated[source] + 1) / shares[source]),
            )
        )
        allocated[schedule[-1]] += 1
    return schedule


def make_documents_by_source(spark, sizes):
    sources = list(Counter(sizes).elements())
    return make_documents(
        spark, ["x" * (n % 7) for n in range(len(sources))], source=sources
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=7))
def test_source_lag_stays_below_one_block(quotas):
    slots_by_source = earliest_deadline_first(quotas)
    period = sum(quotas)
    assert sorted(sum(slots_by_source, [])) == list(range(period))
    for quota, slots in zip(quotas, slots_by_source):
        for time in range(period + 1):
            assert (
                abs(sum(slot < time for slot in slots) - Fraction(quota * time, period))
                < 1
            )


def test_slots_match_reference_schedule_over_many_periods(large):
    docs = make_documents_by_source(
        large, {"a": 900, "b": 120, "c": 300, "unlisted": 5}
    )
    weights = {"a": 0.5, "b": 0.3, "c": 0.2, "absent": 0}
    rows = build_schedule(docs, weights, block_size=3).collect()
    shares = {source: Fraction(str(weights[source])) for source in "abc"}
    expected = reference_schedule(shares, 600)
    for row in rows:
        if row.source == "unlisted":
            assert (row.weight, row.slot, row.in_mix) == (0, None, False)
        else:
            assert expected[row.slot] == row.source
            assert expected[: row.slot].count(row.source) == row.block
            assert (
                row.release <= row.slot < row.deadline
                and row.weight == weights[row.source]
            )
    assert len({(row.source, row.offset) for row in rows}) == len(rows) == 1325
    assert Counter(row.source for row in rows if row.in_mix) == {
        "a": 200,
        "b": 120,
        "c": 80,
    }


def test_default_weights_downsample_only_sources_above_median(spark):
    sizes = {"hot": 400, "b": 25, "c": 25, None: 9, "tiny": 1}
    assert tempered_weights(sizes) == sizes | {"hot": 100}
    docs = add_conflicting_columns(make_documents_by_source(spark, sizes))
    schedule_df = build_schedule(docs)
    mixed_df = interleave(docs, schedule_df)
    expected = schedule_df.filter("in_mix").orderBy("slot", "offset").collect()
    assert mixed_df.columns == docs.columns
    assert [row.doc_id for row in mixed_df.collect()] == [
        row.doc_id for row in expected
    ]
    assert Counter(row.source for row in expected) == sizes | {"hot": 100}


def test_handles_custom_sizes_nulls_and_duplicate_rows(spark):
    docs = make_documents(
        spark, ["x" * 50, "x" * 50, None, "", "x" * 9], [1, 1, 2, 3, None]
    )
    schedule_df = build_schedule(docs, block_size=10, size=length("text"))
    rows = schedule_df.orderBy("offset").collect()
    sizes = [{1: 100, 2: 1, 3: 1, None: 9}[row.doc_id] for row in rows]
    assert [row.offset for row in rows] == [sum(sizes[:n]) for n in range(4)]
    assert all(row.slot == row.offset // 10 for row in rows)
    assert interleave(docs, schedule_df).count() == 5
    assert build_schedule(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        build_schedule(docs, {None: -1})
