"""Message validation for each topic consumer. All functions support batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from meterline.functions.payload import decode_payloads
from meterline.functions.times import utc_now
from meterline.functions.values import build_failure_conditions, first_matching_name
from meterline.schemas import (
    DECODED_SCHEMA,
    RAW_TO_SOURCE_TIME_NAMES,
    SEND_ORDER,
    STORE_SCHEMA,
)

# Conditions a message must meet to enter the raw table, keyed by the drop reason used on failure.
INGEST_RULES = {
    "no_trip_id": "trip_id IS NOT NULL",
    "no_pickup": "pickup_ts IS NOT NULL",
    "no_dropoff": "dropoff_ts IS NOT NULL",
    "distance": "trip_distance > 0",
    "fare": "fare_amount > 0",
}
INGEST_RULE_COLUMNS = (
    "trip_id",
    "pickup_ts",
    "dropoff_ts",
    "trip_distance",
    "fare_amount",
)
PASSES_INGEST_RULES = " AND ".join(INGEST_RULES.values())

# The trip store has no data quality rules; it only rejects rows that violate its column constraints.
MAX_FLAG_LENGTH = 10
STORE_REJECTION_RULES = {
    "no_trip_id": "trip_id IS NULL",
    "flag_too_long": f"length(store_and_fwd_flag) > {MAX_FLAG_LENGTH}",
}


def kept_messages(
    messages: DataFrame, columns: Sequence[str] = tuple(DECODED_SCHEMA.names)
) -> DataFrame:
    """Return the decoded ``columns`` of messages that pass the ingest rules, without repairs."""
    decoded = decode_payloads(messages, {*INGEST_RULE_COLUMNS, *columns})
    return decoded.filter(PASSES_INGEST_RULES).selectExpr(*columns)


def drop_reason() -> Column:
    """Return the reason the ingest job drops a decoded message, or null if it is accepted."""
    payload_rules = {"empty": "length(msg_value) > 0", "malformed": "well_formed"}
    return first_matching_name(build_failure_conditions(payload_rules | INGEST_RULES))


def with_ingestion_time(accepted: DataFrame) -> DataFrame:
    """Convert accepted messages to the raw table schema by adding ``ingestion_time``."""
    return accepted.selectExpr(*DECODED_SCHEMA.names).withColumn(
        "ingestion_time", utc_now()
    )


def store_rejection_reason() -> Column:
    """Return the reason the trip store rejects a decoded message, or null if it is accepted."""
    return first_matching_name(STORE_REJECTION_RULES)


def to_store_rows(decoded: DataFrame) -> DataFrame:
    """Convert accepted messages to the trip store schema, followed by the ``SEND_ORDER`` columns.

    Passenger count and rate code are stored as integers: truncated toward zero, or null on overflow.
    """
    int_columns = {
        name: col(name).try_cast("int") for name in ("passenger_count", "ratecodeid")
    }
    return (
        decoded.filter(store_rejection_reason().isNull())
        .withColumns(int_columns)
        .withColumnsRenamed(RAW_TO_SOURCE_TIME_NAMES)
        .selectExpr(*STORE_SCHEMA.names, *SEND_ORDER)
    )
