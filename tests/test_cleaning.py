"""Test the cleaning rules' boundary cases, their fallbacks and the cleaning job."""

import json
import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from meterline.errors import JobError
from meterline.plans.cleaning import inspection, job, queries, rules
from meterline.plans.cleaning.job import (
    AllRowsRejectedError,
    run_cleaning,
    write_rejects,
)
from meterline.plans.cleaning.rules import RuleFallbacks
from meterline.plans.cleaning.tables import cleaned_trips
from meterline.schemas import CLEANED_SCHEMA, FEE_COLUMNS, RAW_SCHEMA
from meterline.sources.tables import read_parquet, read_table, table_path
from tests.compare import assert_same_table, compute_expected_table
from tests.hostile import LEGACY_LOADER_SCHEMA, write_tables
from tests.rows import (
    NAN,
    make_timestamp,
    make_df,
    make_raw_row,
    collect_sorted_tuples,
    write,
)

# Case name -> (overrides to a valid trip, rule expected to reject the row).
REJECTED_CASES = {
    "equal times": ({"dropoff_ts": make_timestamp()}, "duration"),
    "no dropoff": ({"dropoff_ts": None}, "duration"),
    "within one second": (
        {"pickup_ts": make_timestamp(0.1), "dropoff_ts": make_timestamp(0.9)},
        "duration",
    ),
    "zero distance": ({"trip_distance": 0.0}, "distance"),
    "no distance": ({"trip_distance": None}, "distance"),
    "NaN distance": ({"trip_distance": NAN}, "distance"),
    "zero fare": ({"fare_amount": 0.0}, "fare"),
    "NaN fare": ({"fare_amount": NAN}, "fare"),
    "just too fast": ({"trip_distance": 50.1}, "speed"),
    "a day and a second": ({"dropoff_ts": make_timestamp(1, days=1)}, "too_long"),
    "zone 1000": ({"dolocationid": 1000}, "location"),
    "zone 0": ({"pulocationid": 0}, "location"),
    "no payment": ({"payment_type": None}, "payment"),
    "several faults": (
        {"fare_amount": 0.0, "pulocationid": None, "payment_type": None},
        "fare",
    ),
}
# Case name -> (overrides to a valid trip, subset of the expected values after cleaning).
ACCEPTED_CASES = {
    "valid": (
        {},
        {"trip_duration_minutes": 20, "avg_speed_mph": 15, "total_amount": 28.75},
    ),
    "reversed times": (
        {"pickup_ts": make_timestamp(minutes=20), "dropoff_ts": make_timestamp()},
        {
            "pickup_ts": make_timestamp(),
            "dropoff_ts": make_timestamp(minutes=20),
            "trip_duration_minutes": 20,
        },
    ),
    "fractions of seconds": (
        {"pickup_ts": make_timestamp(0.9), "dropoff_ts": make_timestamp(1200.1)},
        {"pickup_ts": make_timestamp(0.9), "trip_duration_minutes": 20},
    ),
    "negative fare": (
        {"fare_amount": -20.0},
        {"fare_amount": 20, "total_amount": 28.75},
    ),
    "at the speed limit": ({"trip_distance": 50.0}, {"avg_speed_mph": 150}),
    "exactly a day": (
        {"dropoff_ts": make_timestamp(days=1)},
        {"trip_duration_minutes": 1440},
    ),
    "unofficial zones": (
        {"pulocationid": 264, "dolocationid": 999},
        {"dolocationid": 999},
    ),
    "negative riders": ({"passenger_count": -2.0}, {"passenger_count": 2}),
    "no riders": ({"passenger_count": 0.0}, {"passenger_count": 1}),
    "unknown riders": ({"passenger_count": NAN}, {"passenger_count": None}),
    "negative congestion surcharge": (
        {"congestion_surcharge": -2.5},
        {"congestion_surcharge": 2.5, "total_amount": 23.75},
    ),
    "negative district fee": (
        {"cbd_congestion_fee": -0.75},
        {"cbd_congestion_fee": -0.75, "total_amount": 27.25},
    ),
    "negative and missing fees": (
        {"extra": -1.0, "airport_fee": None, "total_amount": 1.0},
        {"extra": 1, "airport_fee": 0, "total_amount": 28.75},
    ),
    "shortest of high quality": ({"trip_distance": 0.1}, {"is_high_quality": True}),
    "shorter": ({"trip_distance": 0.09}, {"is_high_quality": False}),
    "cheapest of high quality": ({"fare_amount": -0.01}, {"is_high_quality": True}),
    "over 200 miles": (
        {"trip_distance": 200.5, "dropoff_ts": make_timestamp(hours=6)},
        {"is_high_quality": False},
    ),
}
UNTIMED = {"dropoff_ts": None}
UNPAID = {"payment_type": None}


def make_raw_cases_df(spark, cases):
    rows = [
        make_raw_row(n, n, **overrides)
        for n, (overrides, _) in enumerate(cases.values())
    ]
    return make_df(spark, rows, RAW_SCHEMA)


def test_rows_are_rejected_by_first_failed_rule(spark):
    failed_rules = dict(
        collect_sorted_tuples(
            rules.apply_row_rules(make_raw_cases_df(spark, REJECTED_CASES)),
            "trip_id",
            "failed_rule",
        )
    )
    assert dict(zip(REJECTED_CASES, failed_rules.values())) == {
        case: rule for case, (_, rule) in REJECTED_CASES.items()
    }


def test_boundary_rows_are_accepted_and_repaired(spark):
    cleaned_by_id = {
        row.trip_id: row
        for row in rules.clean_trips(make_raw_cases_df(spark, ACCEPTED_CASES)).collect()
    }
    for trip_id, (case, (_, expected)) in enumerate(ACCEPTED_CASES.items()):
        assert {
            name: cleaned_by_id[trip_id][name] for name in expected
        } == expected, case


def test_consistent_totals_equal_sum_of_stored_amounts(spark):
    for row in rules.clean_trips(
        make_raw_cases_df(spark, ACCEPTED_CASES), consistent_totals=True
    ).collect():
        assert min(row[fee] for fee in FEE_COLUMNS) >= 0
        assert row.total_amount == pytest.approx(
            row.fare_amount + sum(row[fee] for fee in FEE_COLUMNS)
        )


def test_cleaning_with_consistent_totals_is_idempotent(spark, hostile_dir):
    cleaned_df = rules.clean_trips(
        read_table(spark, hostile_dir, "raw_trips"), consistent_totals=True
    )
    recleaned_df = rules.clean_trips(
        cleaned_df.select(*RAW_SCHEMA.names), consistent_totals=True
    )
    assert_same_table(recleaned_df.toArrow(), cleaned_df.toArrow())


def test_dedup_uses_earliest_row_per_id_regardless_of_input_order(spark):
    rows = [
        make_raw_row(1, 5, fare_amount=1.0),
        make_raw_row(1, 5, fare_amount=2.0, ingestion_time=make_timestamp(days=9)),
        make_raw_row(1, 4, fare_amount=3.0, kafka_timestamp=make_timestamp(days=1)),
        make_raw_row(1, 5, fare_amount=4.0, kafka_partition=1),
        make_raw_row(2, 6, fare_amount=0.0),
        make_raw_row(2, 7),
    ]
    for seed in range(3):
        shuffled_df = make_df(
            spark, random.Random(seed).sample(rows, len(rows)), RAW_SCHEMA
        )
        assert collect_sorted_tuples(
            rules.clean_trips(shuffled_df), "trip_id", "fare_amount"
        ) == [(1, 1.0)]


@pytest.mark.parametrize(
    ("first", "resent", "fallbacks"),
    [
        ({}, UNTIMED, RuleFallbacks()),
        (UNTIMED, {}, RuleFallbacks(no_times=True)),
        (UNPAID, {}, RuleFallbacks(no_payment=True)),
        (UNTIMED | UNPAID, {}, RuleFallbacks(no_times=True, no_payment=True)),
        ({"pulocationid": 0}, {}, RuleFallbacks(no_payment=True)),
    ],
)
def test_fallbacks_depend_only_on_earliest_row_per_id(spark, first, resent, fallbacks):
    rows = [
        make_raw_row(None, 0),
        make_raw_row(1, 2, **resent),
        make_raw_row(1, 1, **first),
    ]
    assert rules.detect_fallbacks(make_df(spark, rows, RAW_SCHEMA)) == fallbacks


def test_single_valid_original_after_many_valid_resends_enables_all_rules(
    spark, tmp_path
):
    resends = [make_raw_row(n, 100 + n) for n in range(40)]
    originals = [make_raw_row(n, n, **UNTIMED) for n in range(40)]
    path = write(
        tmp_path / "raw.parquet",
        [*resends, *originals, make_raw_row(99, 99)],
        RAW_SCHEMA,
    )
    assert collect_sorted_tuples(
        rules.clean_trips(read_parquet(spark, RAW_SCHEMA, path)), "trip_id"
    ) == [(99,)]


def test_trip_lookup_uses_table_wide_fallbacks(spark):
    raw_df = make_df(
        spark, [make_raw_row(1, 1, **UNPAID), make_raw_row(2, 2)], RAW_SCHEMA
    )
    assert inspection.find_cleaned_trip(raw_df, 1).isEmpty()
    assert collect_sorted_tuples(
        inspection.find_cleaned_trip(raw_df.filter("trip_id = 1"), 1), "trip_id"
    ) == [(1,)]


def test_job_output_is_sorted_by_id_and_report_matches_queries(
    large, hostile_dir, tmp_path
):
    report = run_cleaning(
        large, [table_path(hostile_dir, "raw_trips")], str(tmp_path / "out")
    )

    part_files = sorted((tmp_path / "out").glob("*.parquet"))
    ids = [
        trip_id
        for part_file in part_files
        for trip_id in pq.read_table(part_file)["trip_id"].to_pylist()
    ]
    assert (
        len(part_files) > 1 and ids == sorted(set(ids)) and len(ids) == report.rows_out
    )
    output_table = pq.read_table(tmp_path / "out")
    assert output_table.schema.names == [*CLEANED_SCHEMA.names, "processed_at"]
    assert len(output_table["processed_at"].unique()) == 1

    for section, query in {
        "missing": "raw_null_profile",
        "ranges": "raw_range_profile",
        "funnel": "clean_funnel",
        "warnings": "clean_step_warnings",
        "summary": "clean_summary",
        "metrics": "clean_metric_stats",
    }.items():
        expected = compute_expected_table(hostile_dir, query)
        rows = [row.asDict() for row in getattr(report, section)]
        assert_same_table(expected.from_pylist(rows, expected.schema), expected)


def test_existing_table_is_preserved_when_all_rows_are_rejected(spark, tmp_path):
    cleaned_path = str(tmp_path / "cleaned")
    for trip_id in (1, 2):
        valid_path = write(
            tmp_path / f"good-{trip_id}.parquet", [make_raw_row(trip_id, 0)], RAW_SCHEMA
        )
        run_cleaning(spark, [valid_path], cleaned_path)
    invalid_path = write(
        tmp_path / "bad.parquet", [make_raw_row(3, 0, fare_amount=0.0)], RAW_SCHEMA
    )
    with pytest.raises(AllRowsRejectedError, match="all 1 raw rows"):
        run_cleaning(spark, [invalid_path], cleaned_path)
    assert collect_sorted_tuples(spark.read.parquet(cleaned_path), "trip_id") == [(2,)]


@pytest.mark.parametrize("output", ["raw", "raw/cleaned", "."])
def test_job_refuses_to_overwrite_input(spark, tmp_path, output):
    raw_file = write(
        tmp_path / "raw" / "part.parquet", [make_raw_row(1, 0)], RAW_SCHEMA
    )
    with pytest.raises(JobError, match="overlaps"):
        run_cleaning(spark, [str(tmp_path / "raw")], f"file:{tmp_path / output}")
    assert Path(raw_file).exists()


def test_job_refuses_to_overwrite_directory_with_unrelated_data(spark, tmp_path):
    raw_file = write(tmp_path / "raw.parquet", [make_raw_row(1, 0)], RAW_SCHEMA)
    unrelated_file = write(
        tmp_path / "tables" / "archive" / "part-0.parquet", [], RAW_SCHEMA
    )
    with pytest.raises(JobError, match="it holds archive"):
        run_cleaning(spark, [raw_file], str(tmp_path / "tables"))
    assert Path(unrelated_file).exists()


def test_legacy_schema_is_widened_and_skipped_rules_are_logged(spark, tmp_path, caplog):
    timestamp_strings = {
        "tpep_pickup_datetime": "2025-01-06 10:00:00",
        "tpep_dropoff_datetime": "NaT",
    }
    row = make_raw_row(1, 0, fare_amount=0.01, **UNTIMED, **UNPAID) | timestamp_strings
    run_cleaning(
        spark,
        [write(tmp_path / "old.parquet", [row], LEGACY_LOADER_SCHEMA)],
        str(tmp_path / "out"),
    )

    (trip,) = spark.read.parquet(str(tmp_path / "out")).collect()
    assert (trip.trip_duration_minutes, trip.avg_speed_mph) == (10, 15)
    assert (trip.airport_fee, trip.cbd_congestion_fee) == (0, None)
    assert trip.fare_amount < 0.01 and not trip.is_high_quality
    assert "skipping the duration and speed rules" in caplog.text
    assert "skipping the payment rule" in caplog.text


def test_job_accepts_timezone_aware_timestamps_and_narrower_types(spark, tmp_path):
    make_df(spark, [make_raw_row(1, 0), make_raw_row(1, 1)], RAW_SCHEMA).selectExpr(
        "INT(trip_id) AS trip_id",
        "INT(pulocationid) AS PULocationID",
        "FLOAT(airport_fee) AS Airport_fee",
        "TIMESTAMP(pickup_ts) AS pickup_ts",
        "* EXCEPT (trip_id, pulocationid, airport_fee, pickup_ts, kafka_partition)",
    ).write.parquet(str(tmp_path / "raw"))
    run_cleaning(spark, [str(tmp_path / "raw")], str(tmp_path / "out"))
    cleaned_df = spark.read.parquet(str(tmp_path / "out"))
    assert collect_sorted_tuples(
        cleaned_df, "kafka_offset", "pulocationid", "pickup_ts"
    ) == [(0, 100, make_timestamp())]


def test_each_run_writes_unmodified_rejects_to_separate_directory(spark, tmp_path):
    rows = [make_raw_row(1, 0, extra=-1.0)] * 3
    raw_paths = [write(tmp_path / "raw.parquet", rows, RAW_SCHEMA)]
    quarantine_path = str(tmp_path / "rejects")
    run_dirs = {write_rejects(spark, raw_paths, quarantine_path) for _ in range(2)}
    assert len(run_dirs) == 2
    for rejects_df in map(spark.read.parquet, run_dirs):
        assert rejects_df.columns == [*RAW_SCHEMA.names, "rule_name"]
        assert (
            collect_sorted_tuples(rejects_df, "extra", "rule_name")
            == [(-1.0, "duplicate")] * 2
        )


def test_existing_table_is_preserved_when_write_fails(spark, tmp_path, monkeypatch):
    cleaned_path = str(tmp_path / "cleaned")
    run_cleaning(
        spark,
        [write(tmp_path / "old.parquet", [make_raw_row(1, 0)], RAW_SCHEMA)],
        cleaned_path,
    )
    monkeypatch.setattr(
        job, "utc_now", lambda: raise_error("simulated crash").cast("int")
    )
    with pytest.raises(Exception, match="simulated crash"):
        run_cleaning(
            spark,
            [write(tmp_path / "new.parquet", [make_raw_row(2, 0)], RAW_SCHEMA)],
            cleaned_path,
        )
    assert collect_sorted_tuples(spark.read.parquet(cleaned_path), "trip_id") == [(1,)]


def test_detect_fallbacks_skips_scan_for_known_all_null_columns():
    assert rules.detect_fallbacks(
        None, ["dropoff_ts", "payment_type"]
    ) == RuleFallbacks(True, True)


@pytest.mark.parametrize("survivors", [0, 7])
def test_report_includes_schema_and_full_sample_rows(spark, tmp_path, survivors):
    rows = [
        make_raw_row(None, 0, extra=NAN),
        *(make_raw_row(n, n, extra=-1.0) for n in range(survivors)),
    ]
    entries = collect_sorted_tuples(
        queries.clean_run_report(spark, write_tables(tmp_path, raw_trips=rows))
    )

    def get_section_rows(name):
        return [
            json.loads(row_json)
            for section, _, _, row_json in entries
            if section == name
        ]

    schema = {
        column: data_type
        for section, column, data_type, _ in entries
        if section == "raw_schema"
    }
    assert schema == {field.name: field.dataType.simpleString() for field in RAW_SCHEMA}
    assert [row["extra"] for row in get_section_rows("raw_sample")] == [
        None,
        -1,
        -1,
        -1,
        -1,
    ][: len(rows)]
    assert [row["extra"] for row in get_section_rows("cleaned_sample")] == [1] * min(
        survivors, 5
    )
    assert all(
        list(row) == CLEANED_SCHEMA.names for row in get_section_rows("cleaned_sample")
    )
    assert get_section_rows("raw_sample")[0]["pickup_ts"] == "2025-01-06 10:00:00"


def test_preview_cleans_only_as_many_ids_as_needed(spark):
    rows = [make_raw_row(n, 1000 + n) for n in range(500)]
    rows += [make_raw_row(n, n, fare_amount=0.0) for n in range(30)]
    preview_rows = collect_sorted_tuples(
        inspection.clean_lowest_ids(make_df(spark, rows, RAW_SCHEMA), count=3),
        "trip_id",
    )
    assert preview_rows[:3] == [(30,), (31,), (32,)] and len(preview_rows) < 100


@pytest.mark.parametrize("ids", [[1, 1], [1, None]])
def test_audit_fails_on_duplicate_or_null_cleaned_ids(spark, ids):
    trips = make_df(spark, [make_raw_row(trip_id, 0) for trip_id in ids], RAW_SCHEMA)
    with pytest.raises(JobError, match="the cleaned table has"):
        inspection.audit_ids(trips, trips)


def test_load_cleaned_trips_ignores_stale_cleaned_table(spark, tmp_path):
    data_dir = write_tables(tmp_path, raw_trips=[make_raw_row(1, 0)])
    run_cleaning(
        spark,
        [table_path(data_dir, "raw_trips")],
        table_path(data_dir, "cleaned_trips"),
    )
    write(
        tmp_path / "raw_trips.parquet" / "later.parquet",
        [make_raw_row(2, 1)],
        RAW_SCHEMA,
    )
    assert collect_sorted_tuples(cleaned_trips(spark, data_dir), "trip_id") == [
        (1,),
        (2,),
    ]
