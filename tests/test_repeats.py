"""Tests for classifying duplicate trip IDs when none, some or all of them are hot keys."""

import pytest

from meterline.plans.profiling.repeats import HOT_KEY_ROWS, classify_duplicates
from meterline.schemas import RAW_TRIP_COLUMNS, RAW_SCHEMA
from tests.rows import NAN, make_timestamp, make_df, make_raw_row, collect_sorted_tuples


@pytest.mark.parametrize(
    ("size", "hot_rows"), [("spark", HOT_KEY_ROWS), ("large", 2), ("spark", 1)]
)
def test_duplicate_edge_cases_are_classified_identically_for_hot_and_regular_keys(
    request, size, hot_rows
):
    rows = [
        *[make_raw_row(None, 0)] * 3,
        *[make_raw_row(-(2**63), 1)] * 3,
        *[{"trip_id": -1}] * 2,
        make_raw_row(1, 2, extra=NAN, tip_amount=0.0),
        make_raw_row(
            1, 2, extra=None, tip_amount=-0.0, ingestion_time=make_timestamp(days=1)
        ),
        make_raw_row(2, 3),
        make_raw_row(2, 3, kafka_partition=None),
        make_raw_row(3, 4),
        make_raw_row(3, 5, store_and_fwd_flag="n", extra=None),
        make_raw_row(3, 6),
        make_raw_row(4, 7),
        {"trip_id": 4},
        # These IDs are unique, but the last two collide with a duplicate ID after the modulo.
        *(make_raw_row(trip_id, 8) for trip_id in (5, 0, 2**40 + 1)),
    ]
    classified_df = classify_duplicates(
        make_df(request.getfixturevalue(size), rows, RAW_SCHEMA), hot_rows
    )
    assert [dtype for _, dtype in classified_df.dtypes] == ["bigint"] * 4 + [
        "string"
    ] * 2
    assert collect_sorted_tuples(classified_df) == [
        (-(2**63), 3, 1, 1, "copied", None),
        (-1, 2, 1, 1, "copied", None),
        (1, 2, 1, 1, "reloaded", None),
        (2, 2, 2, 1, "resent", None),
        (3, 3, 3, 2, "conflict", "extra,store_and_fwd_flag"),
        (4, 2, 2, 2, "conflict", ",".join(sorted(RAW_TRIP_COLUMNS))),
    ]
