"""A small adversarial dataset with frequent defects and a hot key on a third of the rows.

All data is synthetic, including the deliberately corrupted payloads and replay states.
"""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql.types import FloatType, StructField, StructType

from meterline import schemas
from meterline.plans.maintenance.backfill import LEGACY_SCHEMA
from meterline.sources.tables import TABLE_SCHEMAS
from tests.rows import (
    NAN,
    make_timestamp,
    make_message,
    payload,
    make_raw_row,
    report,
    make_trip,
    write,
)

HOT_ID = 7
FILES_PER_TABLE = 3
DISTRICTS = {1: "Øst", 2: "Øst", 3: "øst", 4: "", 5: None, 264: None, 1000: "Far"}
EDGE_CASE_KEYS = [None, b"", b" 7", b"7\n", b"7.0", b"007", b"9" * 19, b"\xff"]
LEGACY_LOADER_SCHEMA = StructType(
    [
        StructField(
            field.name,
            FloatType() if field.dataType == schemas.DOUBLE else field.dataType,
        )
        for field in LEGACY_SCHEMA
        if field.name not in ("airport_fee", "cbd_congestion_fee")
    ]
)
FILE_SCHEMAS = dict(TABLE_SCHEMAS)
FILE_SCHEMAS["legacy_trips"] = LEGACY_LOADER_SCHEMA

LONG_FLAGS = ["Infinity", "🚕" * 10, "x" * 11]
EDGE_CASE_VALUES = {
    "vendorid": [None, 0, 2**40],
    "passenger_count": [None, NAN, 0.0, -0.0, -2.0, 1.5, -0.5, 3e10],
    "trip_distance": [None, NAN, 0.0, -1.5, 0.09, 0.1, 200.0, 200.5, 50.0],
    "ratecodeid": [None, NAN, 99.0, 2.5],
    "store_and_fwd_flag": [None, "", " N", "true", "Não", 'a"b\\}', *LONG_FLAGS],
    "pulocationid": [None, 0, -1, 264, 265, 999, 1000],
    "dolocationid": [None, 0, 263, 264, 500, 4096],
    "payment_type": [None, None, 0, 3, 4, 9],
    "fare_amount": [None, NAN, 0.0, -20.0, -20.0, 0.005, 0.01, 7350.5, 1e15],
    "total_amount": [None, NAN, 28.754, 28.76, -3.0],
    **dict.fromkeys(schemas.FEE_COLUMNS, [None, NAN, -2.5, -0.0]),
}
# Late evening, a New York DST transition, the Unix epoch boundary and an outlier year.
EDGE_CASE_PICKUP_TIMES = [
    make_timestamp(hours=13, minutes=40),
    datetime(2025, 3, 9, 1, 50),
    datetime(1969, 12, 31, 23, 50, 0, 500_000),
    datetime(2009, 1, 1),
]
EDGE_CASE_DURATION_SECONDS = [0, 0.4, -1200, 59, 86_400, 86_400.9, 86_401, 1200.000001]
PAYLOAD_CORRUPTIONS = [
    lambda text: None,
    lambda text: b"",
    lambda text: text[:-1],
    lambda text: text[:90],
    lambda text: text + b" x",
    lambda text: text + text,
    lambda text: b"[" + text + b"]",
    lambda text: b"\x80\x04" + text,
    lambda text: text.replace(b'"N"', b'"\xff"'),
    lambda text: text.replace(b'"', b"'"),
    lambda text: b" " + text.replace(b", ", b",\n ") + b"\n",
    lambda text: text.replace(b"VendorID", b"vendorid"),
    lambda text: text.replace(b" 10:", b"T10:"),
    lambda text: text.replace(b"2025-01-06", b"2025-02-30"),
    *(
        lambda text, extra_fields=extra_fields: text[:-1] + b", " + extra_fields + b"}"
        for extra_fields in (
            b'"trip_id": "7"',
            b'"trip_id": 8.0',
            b'"trip_id": 3000000000',
            b'"trip_id": 99999999999999999999',
            b'"payment_type": 3000000000',
            b'"fare_amount": 12',
            b'"fare_amount": 1.5e1',
            b'"fare_amount": "12.5"',
            b'"store_and_fwd_flag": 1',
            b'"tpep_dropoff_datetime": "NaT"',
            b'"tpep_pickup_datetime": "2025-01-06"',
            b'"tpep_pickup_datetime": "01/06/2025 09:59:00", "VendorID": 2.0',
            b'"meter": {"trip_id": 0}, "tags": [1, "a"], "shared": true',
        )
    ),
]
STATES = [
    None,
    "",
    '{"last_trip_id": 12',
    '{"last_updated": "2025-01-06 10:00:00"}',
    '{"Last_Trip_Id": 3}',
    '{"last_trip_id": "3"}',
    '{"last_trip_id": 3.0}',
    '[{"last_trip_id": 3}]',
    '{"last_trip_id": 3} x',
    '{"old": {"last_trip_id": 3}}',
    *(
        json.dumps({"last_trip_id": n}, indent=2)
        for n in (-(2**63), -5, 0, 2**63 - 1, 2**63)
    ),
    *(json.dumps({"last_trip_id": n}, indent=2) for n in (600, 599, 560, 37, 475)),
]


def write_adversarial_tables(folder: Path, seed: int = 0) -> str:
    rng = random.Random(seed)
    raw_rows = _raw_rows(rng, range(1500))
    return write_tables(
        folder,
        parts=FILES_PER_TABLE,
        trip_history=_history(rng),
        trip_messages=_generate_messages(rng),
        raw_trips=raw_rows,
        legacy_trips=[_to_legacy_row(row) for row in _raw_rows(rng, range(1450, 1600))],
        trip_store=_generate_stored_trips(rng, raw_rows),
        delivery_reports=_generate_delivery_reports(rng),
        replay_states=[
            {"run_id": run_id, "state_json": state_json}
            for run_id, state_json in enumerate(STATES, 2)
        ],
        taxi_zones=[
            {
                "locationid": zone_id,
                "district": district,
                "zone_name": district and f"{district} Yards",
            }
            for zone_id, district in DISTRICTS.items()
        ],
    )


def write_tables(folder: Path, parts: int = 1, **rows: list[dict]) -> str:
    """Write each table to ``folder`` as ``parts`` Parquet files. Omitted tables are written empty."""
    for name, schema in FILE_SCHEMAS.items():
        for part in range(parts):
            path = folder / f"{name}.parquet" / f"{part}.parquet"
            write(path, rows.get(name, [])[part::parts], schema, arrival=part)
    return str(folder)


def _random_trip(rng: random.Random) -> dict:
    base_pickup = make_timestamp(
        days=rng.choice([0, 0, 1, 7, 8, 14, 28]), seconds=30 * rng.randrange(8)
    )
    pickup = rng.choice(EDGE_CASE_PICKUP_TIMES) if rng.random() < 0.1 else base_pickup
    duration_seconds = (
        rng.choice(EDGE_CASE_DURATION_SECONDS)
        if rng.random() < 0.1
        else 1200 + 30 * rng.randrange(8)
    )
    values = {
        "vendorid": rng.choice([1, 1, 2]),
        "pickup_ts": pickup if rng.random() > 0.03 else None,
        "dropoff_ts": (
            pickup + timedelta(seconds=duration_seconds)
            if rng.random() > 0.03
            else None
        ),
        "trip_distance": rng.choice([5.0, 5.0, round(rng.uniform(1, 9), 2)]),
        "fare_amount": rng.choice([20.0, 20.0, round(rng.uniform(15, 30), 1)]),
        "pulocationid": rng.choice([1, 1, 1, 2, 3, 4, 5]),
        "payment_type": rng.choice([1, 2]),
    }
    values["dolocationid"] = values["pulocationid"] + rng.choice([0, 1, 1, 1, 2])
    edge_cases = {
        name: rng.choice(choices)
        for name, choices in EDGE_CASE_VALUES.items()
        if rng.random() < 0.08
    }
    return make_trip(**values | edge_cases)


def _random_trip_id(rng: random.Random, upper_bound: int) -> int | None:
    return rng.choices([HOT_ID, None, rng.randrange(-70, upper_bound)], [33, 4, 63])[0]


def _make_position(offset: int) -> dict:
    """Return deterministic Kafka metadata whose timestamps tie, go backwards and cross midnight."""
    timestamp = make_timestamp(
        hours=13, minutes=50, days=offset % 2, seconds=20 * (offset * 7919 % 211)
    )
    return {
        "kafka_timestamp": timestamp,
        "kafka_partition": offset % 3,
        "kafka_offset": offset // 3,
    }


def _raw_rows(rng: random.Random, offsets: range) -> list[dict]:
    rows = []
    for offset in offsets:
        row = make_raw_row(
            _random_trip_id(rng, 1500),
            offset,
            **_random_trip(rng),
            **_make_position(offset),
        )
        row["ingestion_time"] = row["kafka_timestamp"] + timedelta(
            seconds=rng.uniform(-5, 90)
        )
        reingested_row = {
            **row,
            "ingestion_time": row["ingestion_time"] + timedelta(days=3),
        }
        rows += rng.choices([[row], [row] * 3, [row, reingested_row]], [90, 5, 5])[0]
    rows.append(make_raw_row(430, 9000, kafka_partition=8))
    rng.shuffle(rows)
    return rows


def _to_legacy_row(row: dict) -> dict:
    template = ["{}", " {} ", "{}Z", "NaT"][row["kafka_offset"] % 4]
    time_strings = {
        source_col: template.format(row[raw_col])
        for source_col, raw_col in schemas.SOURCE_TO_RAW_TIME_NAMES.items()
    }
    pickup = row["pickup_ts"] if row["kafka_partition"] == 0 else None
    return {
        **row,
        **time_strings,
        "pickup_ts": pickup,
        "dropoff_ts": None,
        "payment_type": None,
    }


def _history(rng: random.Random) -> list[dict]:
    source_files = rng.choices(
        ["a", "B", "a/b", "", "é", "Ｎ", "🚕"], [6, 1, 1, 1, 1, 1, 1], k=600
    )
    row_numbers = rng.sample([*range(-50, 700), *range(2**40, 2**40 + 50)], 600)
    return [
        {"source_file": source_file, "source_row": row_number, **_random_trip(rng)}
        for source_file, row_number in zip(source_files, row_numbers)
    ]


def _generate_messages(rng: random.Random) -> list[dict]:
    rows = []
    for offset in rng.sample(range(1300, 2200), 750):
        trip_id = _random_trip_id(rng, 1800)
        value = payload({"trip_id": trip_id, **_random_trip(rng)})
        row = make_message(trip_id, offset, **_make_position(offset))
        row["msg_value"] = (
            rng.choice(PAYLOAD_CORRUPTIONS)(value) if rng.random() < 0.25 else value
        )
        if rng.random() < 0.15:
            row["msg_key"] = rng.choice(EDGE_CASE_KEYS)
        rows.append(row)
    return [*rows, make_message(1, 5, kafka_partition=9)]


def _generate_stored_trips(rng: random.Random, raw_rows: list[dict]) -> list[dict]:
    def to_int_or_none(value: float | None) -> int | None:
        return int(value) if value is not None and abs(value) < 1e9 else None

    rows_by_trip_id = {
        row["trip_id"]: row
        for row in rng.sample(raw_rows, 700)
        if row["trip_id"] is not None
    }
    rows_by_trip_id[5000] = make_trip(trip_id=5000)
    return [
        {
            **row,
            **{
                name: to_int_or_none(row[name])
                for name in ("passenger_count", "ratecodeid")
            },
        }
        for row in rows_by_trip_id.values()
    ]


def _generate_delivery_reports(rng: random.Random) -> list[dict]:
    reports_by_key = {}
    for _ in range(700):
        key = (
            rng.choice([1, rng.randrange(25)]),
            rng.randrange(1, 5),
            _random_trip_id(rng, 700),
        )
        sent_at = _make_position(rng.randrange(2000))["kafka_timestamp"]
        sent_at += timedelta(microseconds=rng.choice([0, 0, 1, -1]))
        error = rng.choices([None, "", "timed out"], [70, 10, 20])[0]
        reports_by_key[key] = report(
            *key, sent_at=sent_at, reported_at=sent_at, error_text=error
        )
    return [*reports_by_key.values(), *rng.sample(list(reports_by_key.values()), 80)]
