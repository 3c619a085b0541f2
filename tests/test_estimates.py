"""Test sketch estimates against exact results, and check that stratified sampling is unbiased."""

import random
from collections import Counter

import numpy as np
import pytest

from meterline.plans.profiling import queries as profiling
from meterline.plans.quality.queries import review_sample
from meterline.plans.quality.sampling import ROW_KEY, sample_by_outcome
from meterline.schemas import RAW_SCHEMA
from tests.compare import compute_expected_table, run_sql
from tests.rows import make_df, make_raw_row, collect_sorted_tuples


def approx_count(true_count):
    return pytest.approx(true_count, rel=0.05, abs=1)


def test_column_cardinalities_are_within_five_percent(spark, data_dir):
    raw_table = compute_expected_table(data_dir, "raw_values")
    non_null_values = {
        name: raw_table[name].drop_null().to_pylist() for name in RAW_SCHEMA.names
    }
    expected = [
        (name, len(values), approx_count(len(set(values))))
        for name, values in non_null_values.items()
    ]
    assert collect_sorted_tuples(
        profiling.approx_column_cardinality(spark, data_dir)
    ) == sorted(expected)


def test_daily_and_weekly_distinct_trips_are_within_five_percent(spark, data_dir):
    query = "SELECT ingestion_time::DATE AS day, trip_id FROM raw_trips WHERE trip_id IS NOT NULL"
    rows = run_sql(data_dir, query).to_pylist()
    expected = []
    for day in sorted({row["day"] for row in rows}):
        daily_ids = [row["trip_id"] for row in rows if row["day"] == day]
        weekly_ids = {
            row["trip_id"] for row in rows if 0 <= (day - row["day"]).days < 7
        }
        expected.append(
            (
                day,
                len(daily_ids),
                approx_count(len(set(daily_ids))),
                approx_count(len(weekly_ids)),
            )
        )
    assert (
        collect_sorted_tuples(profiling.approx_distinct_trips(spark, data_dir))
        == expected
    )


def test_quantiles_are_observed_values_within_half_percent_rank_error(spark, data_dir):
    groups = {}
    for row in compute_expected_table(data_dir, "payload_round_trip").to_pylist():
        for metric in ("trip_distance", "fare_amount", "total_amount"):
            if row[metric] is not None:
                groups.setdefault((row["pulocationid"], metric), []).append(row[metric])

    actual = collect_sorted_tuples(profiling.approx_metric_quantiles(spark, data_dir))
    assert len(actual) == len(groups)
    for zone, metric, count, *estimates in actual:
        values = np.array(groups[zone, metric])
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.005) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * count - 1


def test_finds_all_heavy_hitter_routes_within_error_bound(spark, data_dir):
    trips = run_sql(
        data_dir, "SELECT pulocationid, dolocationid FROM trip_history"
    ).to_pylist()
    exact_counts = Counter(
        tuple(trip.values()) for trip in trips if None not in trip.values()
    )
    total = exact_counts.total()
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_tuples(profiling.approx_heavy_routes(spark, data_dir))
    }
    assert {
        route for route, count in exact_counts.items() if count >= 0.002 * total
    } <= set(estimates)
    for route, estimate in estimates.items():
        assert exact_counts[route] >= 0.001 * total
        assert abs(estimate - exact_counts[route]) <= 0.0005 * total


def test_sample_has_up_to_twenty_input_rows_per_outcome(spark, data_dir):
    row_counts = Counter(
        (row["rule_name"] or "accepted", *(row[name] for name in ROW_KEY))
        for row in compute_expected_table(data_dir, "judged_rows").to_pylist()
    )
    stratum_sizes = Counter(outcome for outcome, *_ in row_counts.elements())
    sample = collect_sorted_tuples(review_sample(spark, data_dir))
    assert [row[:3] for row in sample] == [
        (outcome, draw_index + 1, size)
        for outcome, size in sorted(stratum_sizes.items())
        for draw_index in range(min(size, 20))
    ]
    assert Counter((row[0], *row[3:]) for row in sample) <= row_counts


def test_sampling_ignores_row_order_and_samples_duplicates_independently(spark):
    rows = [make_raw_row(None, 0)] * 1000 + [
        make_raw_row(None, offset) for offset in range(1, 3001)
    ]

    def shuffle_and_sample():
        random.Random(0).shuffle(rows)
        return collect_sorted_tuples(
            sample_by_outcome(make_df(spark, rows, RAW_SCHEMA), 800),
            "draw_no",
            "kafka_offset",
        )

    sample = shuffle_and_sample()
    assert sample == shuffle_and_sample()
    # A quarter of the rows are duplicates, so expect 200 of 800 (standard deviation about 11).
    assert 160 < sum(offset == 0 for _, offset in sample) < 240
