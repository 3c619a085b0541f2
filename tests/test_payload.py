"""Test the wire format against Python's JSON parser. All corrupted payloads are synthetic."""

import json
import math
import random
import re
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterline.functions.payload import FIELD_TYPES, decode_payloads, encode_payload
from meterline.plans.messages.audits import profile_payload_fields
from meterline.plans.messages.salvage import salvage_messages
from meterline.plans.replay.round_trip import check_round_trip, compute_round_trip
from meterline.schemas import (
    BIGINT,
    DOUBLE,
    HISTORY_SCHEMA,
    INT,
    SOURCE_TO_RAW_TIME_NAMES,
    MESSAGE_SCHEMA,
    TEXT,
    TIME,
    TRIP_TYPES,
    layout,
)
from tests.hostile import PAYLOAD_CORRUPTIONS
from tests.rows import (
    NAN,
    make_timestamp,
    make_df,
    make_message,
    payload,
    make_trip,
    collect_sorted_tuples,
)

JSON_VALUE_LITERALS = r"""
    0 -0 7 007 +7 2.0 2. .5 -0.0 1e2 1E+2 1e 1e999 -1e999 0x10 1_000 2147483648 9223372036854775807
    9223372036854775808 -9223372036854775808 0.1234567890123456789 null NaN nan -NaN Infinity
    -Infinity INF -INF +INF true True false "" "7" "2.5" "NaN" "Infinity" "-INF" "\u0049NF" "null"
    "true" "\u00e9\n\"\\" "\x" "}" "{" "[" "'" 'N' [] [1,NaN] [1,] {} {"trip_id":5} {"end":""} ":7,"
    "2025-01-06T10:00:00" "2025-01-06T10:00:00.5" "2025-01-06T10:00:00.1234567" "2025-1-6T10:00:00"
    "2025-01-06T24:00:00" "2025-01-06T10:00:60" "2025-01-06T10:00:00Z" "2025-01-06T10:00:00\n"
    "2024-02-29T00:00:00" "2025-02-29T00:00:00" "0000-01-01T00:00:00" "1582-10-10T00:00:00"
""".split()
NOISE_CHARS = [
    '"',
    "\\",
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    " ",
    "\n",
    "0",
    ".",
    "e",
    "-",
    "I",
    "\x00",
]
TIMESTAMP_PATTERN = re.compile(
    r"\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?"
)


def read_object(value: bytes | None) -> dict | None:
    def allow_only_nan(constant: str) -> None:
        if constant != "NaN":
            raise ValueError(constant)

    try:
        parsed = json.loads((value or b"").decode(), parse_constant=allow_only_nan)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def coerce_value(value: object, data_type: object) -> object:
    if data_type in (BIGINT, INT):
        limit = 2**63 if data_type == BIGINT else 2**31
        return value if type(value) is int and -limit <= value < limit else None
    if data_type == DOUBLE:
        return float(value) if type(value) in (int, float) else None
    if type(value) is not str or data_type == TEXT:
        return value if type(value) is str else None
    try:
        return (
            datetime.fromisoformat(value)
            if TIMESTAMP_PATTERN.fullmatch(value)
            else None
        )
    except ValueError:
        return None


@pytest.fixture(scope="module")
def payloads() -> list[bytes | None]:
    valid_payload = payload(make_trip(trip_id=1))
    texts = [
        "{}",
        "[]",
        "null",
        "7",
        " ",
        '{},{"end":""}',
        '{}],"parts":[{}',
        "\ufeff{}",
    ]
    field_names = (
        "trip_id",
        "payment_type",
        "extra",
        "store_and_fwd_flag",
        "tpep_pickup_datetime",
        "x",
    )
    for name in field_names:
        for value in JSON_VALUE_LITERALS:
            texts.append(f'{{"{name}": {value}, "VendorID": 2}}')
            texts.append(f'{valid_payload.decode()[:-1]}, "{name}":{value}}}')
    rng = random.Random(0)
    for text in rng.choices(texts, k=4000):
        start = rng.randrange(len(text) + 1)
        texts.append(
            text[:start] + rng.choice(NOISE_CHARS) + text[start + rng.randrange(3) :]
        )
    return [
        *(text.encode() for text in texts),
        *(corrupt(valid_payload) for corrupt in PAYLOAD_CORRUPTIONS),
    ]


def make_messages_df(spark, payloads):
    rows = [
        make_message(1, offset, msg_value=value)
        for offset, value in enumerate(payloads)
    ]
    return make_df(spark, rows, MESSAGE_SCHEMA)


@pytest.mark.parametrize("columns", [None, ["trip_id"]])
def test_decode_payloads_matches_strict_json_parser(spark, payloads, columns):
    for row in (
        decode_payloads(make_messages_df(spark, payloads), columns)
        .toArrow()
        .to_pylist()
    ):
        fields = read_object(row["msg_value"])
        assert row["well_formed"] == (fields is not None), row["msg_value"]
        for name, data_type in FIELD_TYPES.items():
            column = SOURCE_TO_RAW_TIME_NAMES.get(name, name.lower())
            if columns is None or column in columns:
                assert row[column] == coerce_value(
                    (fields or {}).get(name), data_type
                ), row["msg_value"]


def test_field_profile_matches_strict_json_parser(spark, payloads):
    json_type_names = {
        str: "string",
        int: "integer",
        float: "decimal",
        bool: "boolean",
        list: "array",
    }
    expected = Counter(
        (name, "null" if value is None else json_type_names.get(type(value), "object"))
        for fields in map(read_object, payloads)
        for name, value in (fields or {}).items()
    )
    profile_rows = profile_payload_fields(make_messages_df(spark, payloads)).collect()
    assert {
        (row.field_name, row.json_type): row.messages for row in profile_rows
    } == expected


def test_payload_with_very_long_number_is_well_formed(spark):
    digits = "3" * 1200
    text = f'{{"x": {digits}, "trip_id": 7, "extra": 0.{digits}, "store_and_fwd_flag": "{digits}"}}'
    messages_df = make_messages_df(spark, [text.encode()])
    columns = ("well_formed", "trip_id", "extra", "store_and_fwd_flag")
    assert collect_sorted_tuples(decode_payloads(messages_df), *columns) == [
        (True, 7, 1 / 3, digits)
    ]
    assert ("x", "integer") in collect_sorted_tuples(
        profile_payload_fields(messages_df), "field_name", "json_type"
    )


def test_salvage_recovers_only_misformatted_values(spark):
    row_overrides = [
        {"fare_amount": "12.5", "vendorid": 2.0},
        {"tpep_pickup_datetime": "01/06/2025 09:59:00"},
        {"trip_id": None},
        {"fare_amount": "-12.5"},
        {"tpep_pickup_datetime": "13/06/2025 09:59:00"},
        {"vendorid": 2.0},
    ]
    messages_df = make_messages_df(
        spark,
        [payload(make_trip(trip_id=9) | overrides) for overrides in row_overrides],
    )
    columns = (
        "kafka_offset",
        "salvaged_columns",
        "trip_id",
        "fare_amount",
        "pickup_ts",
    )
    assert collect_sorted_tuples(salvage_messages(messages_df), *columns) == [
        (0, "fare_amount,vendorid", 9, 12.5, make_timestamp()),
        (1, "pickup_ts", 9, 20, make_timestamp(-60)),
        (2, "trip_id", 1, 20, make_timestamp()),
    ]


def test_encode_payload_writes_all_fields_in_canonical_format(spark):
    row = make_trip(
        trip_id=3, passenger_count=NAN, airport_fee=None, pickup_ts=make_timestamp(0.25)
    )
    trips_df = make_df(spark, [row], layout(trip_id=BIGINT, **TRIP_TYPES))
    fields = json.loads(trips_df.select(encode_payload()).first()[0])
    assert list(fields) == list(FIELD_TYPES)
    assert fields["passenger_count"] is None and fields["Airport_fee"] is None
    assert type(fields["trip_id"]) is int and type(fields["VendorID"]) is int
    assert fields["tpep_pickup_datetime"] == "2025-01-06 10:00:00.250000"
    assert fields["tpep_dropoff_datetime"] == "2025-01-06 10:20:00"


VALUE_STRATEGIES = {
    BIGINT: st.integers(-(2**63), 2**63 - 1),
    INT: st.integers(-(2**31), 2**31 - 1),
    DOUBLE: st.floats() | st.sampled_from([math.inf, -math.inf]),
    TEXT: st.text() | st.sampled_from(["Infinity", '":"Infinity"', "NaN", "7", "null"]),
    TIME: st.datetimes(),
}
TRIP_STRATEGY = st.fixed_dictionaries(
    {
        name: st.none() | VALUE_STRATEGIES[data_type]
        for name, data_type in TRIP_TYPES.items()
    }
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(st.lists(TRIP_STRATEGY, min_size=10, max_size=20))
def test_round_trip_preserves_arbitrary_trips(spark, trips):
    assert (
        compute_round_trip(make_df(spark, trips, HISTORY_SCHEMA))
        .filter("changed")
        .toArrow()
        .to_pylist()
        == []
    )


def test_round_trip_counts_out_of_range_timestamp_as_mismatch(spark, tmp_path):
    history_df = make_df(
        spark,
        [make_trip(), make_trip(pickup_ts=datetime(9999, 12, 31))],
        HISTORY_SCHEMA,
    )
    shifted_df = history_df.selectExpr(
        "* EXCEPT (tpep_pickup_datetime)",
        "tpep_pickup_datetime + INTERVAL 1 DAY AS tpep_pickup_datetime",
    )
    assert check_round_trip(shifted_df, str(tmp_path / "out")) == 1
