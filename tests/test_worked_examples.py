"""Tests that run each report on a few synthetic rows and compare with hand-computed results.

Unless overridden, each row is a trip from zone 100 to zone 200 on Monday 2025-01-06 at 10:00: 5
miles in 20 minutes, with a fare of 20, a tip of 3 and a total of 28.75. Its message was sent at
11:00 plus its offset in seconds, and ingested an hour later.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from meterline.catalog import QUERIES
from tests.hostile import write_tables
from tests.rows import (
    NAN,
    make_timestamp,
    make_message,
    make_raw_row,
    report,
    make_trip,
    collect_sorted_tuples,
)
from tests.sessions import new_session

ZONES = [
    {"locationid": 100, "district": "West", "zone_name": "Mill"},
    {"locationid": 200, "district": "East", "zone_name": "Dock"},
    {"locationid": 264, "district": None, "zone_name": "Unknown"},
]
CASES = {}


def case(function):
    """Register the input tables and expected rows for the query with the function's name."""
    CASES[function.__name__] = function()
    return function


def make_date(days_after_monday=0):
    return date(2025, 1, 6) + timedelta(days_after_monday)


def make_timed_trip(start_minute=0, duration_minutes=20, days=0, **overrides):
    """Return overrides for a trip starting `days` days and `start_minute` minutes after Monday 10:00."""
    pickup_ts = make_timestamp(minutes=start_minute, days=days)
    return {
        "pickup_ts": pickup_ts,
        "dropoff_ts": pickup_ts + timedelta(minutes=duration_minutes),
        **overrides,
    }


def route(origin, destination, **overrides):
    return {"pulocationid": origin, "dolocationid": destination, **overrides}


def raw(*row_overrides):
    """Build the raw trips table, with IDs and offsets starting at 1, and the zone lookup table."""
    rows = [
        make_raw_row(n, n) | overrides for n, overrides in enumerate(row_overrides, 1)
    ]
    return {"raw_trips": rows, "taxi_zones": ZONES}


def make_file_trips(file_name, *row_overrides):
    return [
        make_trip(source_file=file_name, source_row=3 * n, **overrides)
        for n, overrides in enumerate(row_overrides)
    ]


def make_stored_trip(trip_id, **overrides):
    return make_trip(trip_id=trip_id, passenger_count=1, ratecodeid=1, **overrides)


@case
def revenue_rollup():
    tables = raw(
        {},
        {"vendorid": None},
        make_timed_trip(days=1, fare_amount=-10.0),
        {"trip_distance": 0.0},
    )
    return tables, [
        ("all", None, None, 3, 15, 50, 9, 76.25),
        ("day", make_date(), None, 2, 10, 40, 6, 57.5),
        ("day", make_date(1), None, 1, 5, 10, 3, 18.75),
        ("day_vendor", make_date(), None, 1, 5, 20, 3, 28.75),
        ("day_vendor", make_date(), 1, 1, 5, 20, 3, 28.75),
        ("day_vendor", make_date(1), 1, 1, 5, 10, 3, 18.75),
        ("vendor", None, None, 1, 5, 20, 3, 28.75),
        ("vendor", None, 1, 2, 10, 30, 6, 47.5),
    ]


@case
def payment_tip_mix():
    no_district_trips = route(264, 1, payment_type=0), route(
        777, 1, payment_type=5, tip_amount=-1.0
    )
    return raw(
        {},
        {"tip_amount": None},
        {"payment_type": 2, "tip_amount": 0.0},
        *no_district_trips,
    ), [
        (None, "other", 2, 1, 2, 0.1),
        ("West", "cash", 1, 1 / 3, 0, 0),
        ("West", "credit", 2, 2 / 3, 1, 0.075),
    ]


@case
def district_flows():
    sunday_night = make_timed_trip(839, days=6)
    next_monday = make_timed_trip(840, days=6)
    return raw(
        {}, sunday_night, next_monday, route(100, 264), route(100, 777), route(5, 200)
    ), [
        (make_date(), None, "East", 1, 28.75, 1),
        (make_date(), "West", None, 2, 57.5, 0.5),
        (make_date(), "West", "East", 2, 57.5, 0.5),
        (make_date(7), "West", "East", 1, 28.75, 1),
    ]


@case
def zone_hourly_demand():
    ends_on_the_hour = make_timed_trip(40)
    reversed_times = route(200, 100, **make_timed_trip(70, -20))
    return raw({}, ends_on_the_hour, reversed_times), [
        (100, make_timestamp(), 2, 0, -2),
        (100, make_timestamp(hours=1), 0, 1, 1),
        (200, make_timestamp(), 1, 1, 0),
        (200, make_timestamp(hours=1), 0, 1, 1),
    ]


@case
def zone_car_turnaround():
    # There is one dropoff in zone 200, at minute 20.
    pickups = (
        route(200, 7, **make_timed_trip(start)) for start in (19, 20, 25, 26, 80, 81)
    )
    return raw({}, *pickups), [(100, 1, 0, 0, 0), (200, 6, 2, 3, 4)]


@case
def daily_zone_trend():
    trips_per_day = {0: 28, 7: 12, 8: 10, 16: 9}
    return raw(
        *(
            make_timed_trip(days=days)
            for days, count in trips_per_day.items()
            for _ in range(count)
        )
    ), [
        (100, make_date(), 28, 0, 0, True),
        (100, make_date(7), 12, 28, 28, False),
        (100, make_date(8), 10, 0, 12, True),
        (100, make_date(16), 9, 0, 0, False),
    ]


@case
def trips_in_progress():
    spans_midnight = make_timed_trip(830)
    ends_at_midnight = make_timed_trip(820, days=3)
    return raw(
        {},
        make_timed_trip(20),
        make_timed_trip(30),
        make_timed_trip(40),
        spans_midnight,
        ends_at_midnight,
    ), [
        (make_date(), 2, make_timestamp(minutes=30)),
        (make_date(1), 1, make_timestamp(hours=14)),
        (make_date(3), 1, make_timestamp(minutes=820, days=3)),
    ]


@case
def top_routes():
    tied_routes = (route(100, zone) for zone in (9, 8, 7, 6, 5))
    return raw({}, make_timed_trip(0, 30, fare_amount=30.0), *tied_routes), [
        (100, 1, 200, "Dock", 2, 25, 25),
        *(
            (100, rank, zone, None, 1, 20, 20)
            for rank, zone in ((2, 5), (3, 6), (4, 7), (5, 8))
        ),
    ]


@case
def speed_by_hour_of_week():
    below_min_distance = {"trip_distance": 0.05}
    return raw(
        {},
        make_timed_trip(59, 10, days=7),
        below_min_distance,
        make_timed_trip(839, days=6),
    ), [
        (1, 10, 2, 20, 22.5),
        (7, 23, 1, 15, 15),
    ]


@case
def zone_flow_rank():
    # Only PageRank random jumps reach zone 100: x = (0.15 x + (1 - x)) / 2, so x = 20 / 57.
    return raw({}, {}), [(100, 20 / 57), (200, 37 / 57)]


@case
def fastest_zone_paths():
    edge_durations = {
        (1, 2): (8, 10, 30),
        (2, 3): (4, 5, 6, 50),
        (1, 3): (20, 20, 20),
        (3, 1): (9, 9),
    }
    trips = (
        route(*edge, **make_timed_trip(0, minutes))
        for edge, durations in edge_durations.items()
        for minutes in durations
    )
    return raw(*trips), [(1, 2, 10, 10), (1, 3, 15.5, 20), (2, 3, 5.5, 5.5)]


@case
def reconcile_store_raw():
    matching = {"passenger_count": 1.9, "extra": NAN}
    mismatched = {"store_and_fwd_flag": "n", "dropoff_ts": None}
    tables = raw(
        matching, mismatched, {}, {"trip_id": 1, "fare_amount": 9.0}, {"trip_id": None}
    )
    return tables | {
        "trip_store": [
            make_stored_trip(1, extra=None),
            make_stored_trip(2),
            make_stored_trip(9),
        ]
    }, [
        (2, "different", "dropoff_ts,store_and_fwd_flag"),
        (3, "raw_only", None),
        (9, "store_only", None),
    ]


@case
def reconcile_history_raw():
    history = make_file_trips("b", {}, {}) + make_file_trips("a", {"extra": NAN}, {})
    later_correction = {"trip_id": 2, "extra": 7.0}
    tables = raw(
        {"extra": None}, {}, {"vendorid": None, "extra": 2.0}, later_correction
    )
    return tables | {"trip_history": history}, [(3, "b", 0, "extra,vendorid")]


@case
def source_file_completeness():
    tables = raw({}, {"trip_id": 1}, {}, {"trip_id": None}, {"trip_id": 99})
    history = make_file_trips("a", {}, {}, {}) + make_file_trips("B", {}, {})
    return tables | {
        "trip_history": history,
        "trip_store": [make_stored_trip(3), make_stored_trip(4)],
    }, [
        ("B", 2, 1, 2, 1, 0, 1),
        ("a", 3, 3, 5, 1, 2, 1),
    ]


@case
def source_file_fates():
    tables = raw({}, {"pulocationid": 0}, {"trip_id": 2}) | {
        "trip_history": make_file_trips("a", *[{}] * 8),
        "trip_messages": [
            make_message(1, 0),
            make_message(3, 1),
            make_message(3, 2, fare_amount=0.0),
            make_message(4, 3, fare_amount=0.0),
            make_message(5, 4, msg_value=b"{"),
        ],
        "delivery_reports": [
            report(1, 1, 6, error_text="timed out"),
            report(2, 1, 6),
            report(1, 1, 7, error_text=""),
        ],
    }
    return tables, [("a", 8, 1, 1, 1, 2, 1, 1, 1)]


@case
def missing_id_ranges():
    tables = raw(
        *({"trip_id": trip_id} for trip_id in (None, -2, 1, 1, 2, 63, 65, 10**12))
    )
    return tables, [(-1, 0, 2), (3, 62, 60), (64, 64, 1), (66, 10**12 - 1, 10**12 - 66)]


@case
def consumer_lag():
    messages = [
        make_message(1, 2),
        make_message(1, 5),
        make_message(1, 9, kafka_timestamp=make_timestamp()),
    ]
    messages.append(make_message(1, 7, kafka_partition=1, msg_value=None))
    return raw({}, {}, {"kafka_partition": 2}) | {"trip_messages": messages}, [
        (0, 3, 2, 9, 2, 2, make_timestamp()),
        (1, 1, 7, 7, None, 1, make_timestamp(7, hours=1)),
        (2, 0, None, None, 3, 0, None),
    ]


@case
def ingest_latency():
    delayed_rows = (
        {"kafka_timestamp": make_timestamp(), "ingestion_time": make_timestamp(delay)}
        for delay in (-1, 0.5, 10.5)
    )
    reloaded = {
        "kafka_timestamp": make_timestamp(),
        "kafka_offset": 1,
        "ingestion_time": make_timestamp(900),
    }
    return raw(*delayed_rows, reloaded), [(make_date(), 3, 0.5, 9.5, 10.5)]


@case
def message_disorder():
    seconds = (100, 100, 40, 39.5, 200, -7000)
    messages = [
        make_message(1, n, kafka_timestamp=make_timestamp(second))
        for n, second in enumerate(seconds)
    ]
    return {"trip_messages": [*messages, make_message(1, 0, kafka_partition=1)]}, [
        (0, 6, 3, 2, 1, 0, 0, 7200),
        (1, 1, 0, 0, 0, 0, 0, 0),
    ]


@case
def resend_delay_profile():
    sends = (
        {"trip_id": 1, "kafka_timestamp": make_timestamp(s)}
        for s in (0, 60, 61, 8 * 86_400)
    )
    reloaded = {"trip_id": 1, "kafka_timestamp": make_timestamp(), "kafka_offset": 1}
    return raw(*sends, reloaded, {"trip_id": None}, {"trip_id": None}, {}), [
        (make_date(), 2, 1, 0, 0, 0, 61),
        (make_date(8), 1, 1, 1, 1, 1, 8 * 86_400),
    ]


@case
def repair_audit():
    tables = raw(
        make_timed_trip(
            20, -20, passenger_count=-2.0, fare_amount=-20.0, extra=-1.0, mta_tax=-0.5
        ),
        {"passenger_count": 0.0, "congestion_surcharge": -2.5, "tip_amount": NAN},
        {"vendorid": None, "cbd_congestion_fee": -1.0, "passenger_count": None},
        {"trip_distance": 0.0, "fare_amount": -1.0},
    )
    return tables, [(None, 1, 0, 0, 0, 0, 0, 0, 0), (1, 2, 1, 1, 1, 1, 2, 1, 1)]


@case
def total_mismatch():
    totals = (28.75, 28.754, 28.0, 30.0, None, NAN)
    return raw(*({"total_amount": total} for total in totals), {"vendorid": None}), [
        (make_date(), None, 1, 0, 0, 0, 0),
        (make_date(), 1, 6, 2, 1, 1, 2),
    ]


@case
def rule_overlap():
    multiple_violations = {
        "trip_distance": NAN,
        "pulocationid": 1000,
        "payment_type": None,
    }
    duplicate = {"trip_id": 1, "fare_amount": 0.0}
    return raw(
        {},
        {},
        {"dropoff_ts": None},
        make_timed_trip(0, 0),
        multiple_violations,
        duplicate,
    ), [
        ("distance,speed,location,payment", 1),
        ("duration,speed", 1),
        ("duration,speed,too_long", 1),
        ("none", 2),
    ]


@case
def limit_sensitivity():
    trip_at_80_mph = make_timed_trip(0, 60, trip_distance=80.0)
    two_day_trip = make_timed_trip(0, 2880)
    valid_counts = {
        (speed, minutes): 1 + (speed >= 80) + (minutes == 2880)
        for speed in (60, 80, 100, 150, 200)
        for minutes in (120, 360, 720, 1440, 2880)
    }
    tables = raw({}, trip_at_80_mph, two_day_trip, {"payment_type": None})
    return tables, [
        (*limits, count, 28.75 * count) for limits, count in valid_counts.items()
    ]


@case
def daily_quality_scorecard():
    tied_violations = {"pulocationid": 0}, {"fare_amount": 0.0}
    resent_next_day = {"trip_id": 1, "ingestion_time": make_timestamp(days=1)}
    return raw(
        {},
        {"trip_distance": 0.05},
        *tied_violations,
        resent_next_day,
        {"vendorid": None},
    ), [
        (make_date(), None, 1, 1, 1, 0, None),
        (make_date(), 1, 4, 2, 1, 0.5, "fare"),
        (make_date(1), 1, 1, 0, 0, 1, "duplicate"),
    ]


@case
def unlisted_zone_usage():
    return raw(route(263, 1), route(264, 999), route(264, 1), route(1000, 264)), [
        ("dropoff", 999, 1, 28.75, False),
        ("pickup", 264, 2, 57.5, True),
    ]


@case
def fare_reversal_pairs():
    refund = {"fare_amount": -20.0}
    null_vendor = {"vendorid": None}
    history = make_file_trips("a", refund, {}, refund, refund) + make_file_trips(
        "B", {}, null_vendor, null_vendor | refund
    )
    return {"trip_history": history}, [
        ("B", 6, 20, None, None),
        ("a", 0, 20, "B", 0),
        ("a", 6, 20, "a", 3),
        ("a", 9, 20, None, None),
    ]


@case
def route_fare_outliers():
    # The quartiles of these thirteen fares are 20 and 22, so the IQR fences are 14 and 28.
    fares = (13.9, 14, 20, 20, 20, 21, 21, 21, 22, 22, 22, 28.00005, 28.01)
    low_volume_route_trips = (
        route(1, 2, fare_amount=fare) for fare in (*[20.0] * 8, 900.0)
    )
    return raw(
        *({"fare_amount": float(fare)} for fare in fares), *low_volume_route_trips
    ), [
        (1, 100, 200, 13.9, 20, 22),
        (13, 100, 200, 28.01, 20, 22),
    ]


@case
def weekly_distribution_drift():
    second_week = (
        make_timed_trip(0, 30, days=7, fare_amount=fare)
        for fare in (10.0, 20.0, 20.0, 20.0)
    )
    return raw({"fare_amount": 10.0}, {}, *second_week, make_timed_trip(days=21)), [
        (make_date(7), "fare_amount", 4, 2, 0.25),
        (make_date(7), "trip_distance", 4, 2, 0),
        (make_date(7), "trip_duration_minutes", 4, 2, 1),
    ]


@case
def zone_speed_limits():
    # The 120 mph trip is removed first. Only then is 18 mph an outlier against the eleven trips at 15 mph.
    tables = raw(
        *[{}] * 11, {"trip_distance": 6.0}, {"trip_distance": 40.0}, route(1, 2)
    )
    return tables, [(1, 1, 1, 15, 15, 15), (100, 13, 11, 15, 15, 15)]


@case
def near_duplicate_groups():
    just_outside_tolerance = {
        "pickup_ts": make_timestamp(180.5),
        "dropoff_ts": make_timestamp(1380),
    }
    null_vendor = {"vendorid": None}
    tables = raw(
        make_timed_trip(2),
        make_timed_trip(1),
        {},
        just_outside_tolerance,
        make_timed_trip(0, 24),
        null_vendor,
        null_vendor,
    )
    return tables, [(1, 1, 3), (2, 1, 3), (3, 1, 3)]


@case
def recover_lost_trips():
    failures = (
        report(1, 1, trip_id, error_text="timed out") for trip_id in (1, 2, 3, 4, 6)
    )
    tables = raw({"pulocationid": 0}) | {
        "trip_history": make_file_trips(
            "a", {}, {"fare_amount": -1.0}, route(0, 1), {"extra": -2.0}, {}, {}
        ),
        "trip_messages": [
            make_message(5, 40, kafka_timestamp=make_timestamp(days=40_000))
        ],
        "delivery_reports": [*failures, report(1, 1, 5)],
    }
    return tables, [
        (1, 0, 41, "duplicate", None),
        (2, 1, 41, "dropped", None),
        (3, 2, 41, "rejected", None),
        (4, 0, 42, "recovered", 29.75),
    ]


@pytest.fixture(scope="module")
def answers(request, spark, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently, as each uses only one core on small tables."""

    def run_query(name, data_dir):
        return collect_sorted_tuples(QUERIES[name](new_session(spark, {}), data_dir))

    pool = ThreadPoolExecutor(max_workers=6)
    futures = {}
    for item in request.session.items:
        if item.module is request.module:
            name = item.callspec.params["name"]
            data_dir = write_tables(tmp_path_factory.mktemp(name), **CASES[name][0])
            futures[name] = pool.submit(run_query, name, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_computed_result(answers, name):
    expected = [
        tuple(
            pytest.approx(value, abs=1e-9) if type(value) in (int, float) else value
            for value in row
        )
        for row in CASES[name][1]
    ]
    assert answers[name].result() == expected
