"""Schemas for every table the jobs read or write.

All timestamps are ``timestamp_ntz`` in UTC, so results do not depend on the session time zone.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
INT = IntegerType()
DOUBLE = DoubleType()
TEXT = StringType()
BYTES = BinaryType()
BOOLEAN = BooleanType()
DATE, TIME = DateType(), TimestampNTZType()


def layout(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _omit_columns(columns: dict[str, DataType], *names: str) -> dict[str, DataType]:
    return {name: data_type for name, data_type in columns.items() if name not in names}


# Fields recorded by the taxi meter for each trip.
TRIP_TYPES = {
    "vendorid": BIGINT,
    "tpep_pickup_datetime": TIME,
    "tpep_dropoff_datetime": TIME,
    "passenger_count": DOUBLE,
    "trip_distance": DOUBLE,
    "ratecodeid": DOUBLE,
    "store_and_fwd_flag": TEXT,
    "pulocationid": BIGINT,
    "dolocationid": BIGINT,
    "payment_type": INT,
    "fare_amount": DOUBLE,
    "extra": DOUBLE,
    "mta_tax": DOUBLE,
    "tip_amount": DOUBLE,
    "tolls_amount": DOUBLE,
    "improvement_surcharge": DOUBLE,
    "total_amount": DOUBLE,
    "congestion_surcharge": DOUBLE,
    "airport_fee": DOUBLE,
    "cbd_congestion_fee": DOUBLE,
}

# Charges on top of the fare, in the order they are summed into the total.
FEE_COLUMNS = (
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "cbd_congestion_fee",
)

# Maps the source timestamp column names to the names used from ingestion onwards.
SOURCE_TO_RAW_TIME_NAMES = {
    "tpep_pickup_datetime": "pickup_ts",
    "tpep_dropoff_datetime": "dropoff_ts",
}
RAW_TO_SOURCE_TIME_NAMES = {
    raw: source for source, raw in SOURCE_TO_RAW_TIME_NAMES.items()
}
RAW_TRIP_COLUMNS = tuple(
    SOURCE_TO_RAW_TIME_NAMES.get(name, name) for name in TRIP_TYPES
)

# A message's position in the topic. Sorting by these columns, left to right, gives a total order.
KAFKA_METADATA_TYPES = {
    "kafka_timestamp": TIME,
    "kafka_partition": INT,
    "kafka_offset": BIGINT,
}
SEND_ORDER = tuple(KAFKA_METADATA_TYPES)
INGESTION_ORDER = (*SEND_ORDER, "ingestion_time")
MESSAGE_KEY = ("kafka_partition", "kafka_offset")

ROUTE_KEY = ("pulocationid", "dolocationid")

_NON_TIMESTAMP_TYPES = _omit_columns(TRIP_TYPES, *SOURCE_TO_RAW_TIME_NAMES)

TRIP_SCHEMA = layout(**TRIP_TYPES)
HISTORY_SCHEMA = layout(source_file=TEXT, source_row=BIGINT, **TRIP_TYPES)
MESSAGE_SCHEMA = layout(
    msg_key=BYTES,
    msg_value=BYTES,
    topic=TEXT,
    kafka_partition=INT,
    kafka_offset=BIGINT,
    kafka_timestamp=TIME,
    timestamp_type=INT,
)
DECODED_SCHEMA = layout(
    trip_id=BIGINT,
    **_NON_TIMESTAMP_TYPES,
    **KAFKA_METADATA_TYPES,
    pickup_ts=TIME,
    dropoff_ts=TIME,
)
RAW_SCHEMA = StructType([*DECODED_SCHEMA, *layout(ingestion_time=TIME)])
CLEANED_SCHEMA = layout(
    trip_id=BIGINT,
    **_omit_columns(_NON_TIMESTAMP_TYPES, "total_amount"),
    **KAFKA_METADATA_TYPES,
    ingestion_time=TIME,
    pickup_ts=TIME,
    dropoff_ts=TIME,
    trip_duration_minutes=DOUBLE,
    total_amount=DOUBLE,
    avg_speed_mph=DOUBLE,
    is_high_quality=BOOLEAN,
)
STORE_SCHEMA = layout(
    trip_id=BIGINT, **TRIP_TYPES | {"passenger_count": INT, "ratecodeid": INT}
)
DELIVERY_REPORT_SCHEMA = layout(
    run_id=BIGINT,
    batch_no=BIGINT,
    msg_key=BYTES,
    sent_at=TIME,
    reported_at=TIME,
    error_text=TEXT,
    kafka_partition=INT,
    kafka_offset=BIGINT,
)
REPLAY_STATE_SCHEMA = layout(run_id=BIGINT, state_json=TEXT)
ZONE_SCHEMA = layout(locationid=BIGINT, district=TEXT, zone_name=TEXT)
