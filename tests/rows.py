"""Builders for test rows and tables. All trips, messages and error texts are synthetic."""

import json
import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from meterline.functions.payload import FIELD_TYPES
from meterline.schemas import RAW_TO_SOURCE_TIME_NAMES

NAN = float("nan")
BASE_TIME = datetime(2025, 1, 6, 10)
_AN_HOUR_AGO = time.time() - 3600


def make_timestamp(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return a timestamp relative to Monday 2025-01-06 10:00."""
    return BASE_TIME + timedelta(seconds=seconds, **timedelta_kwargs)


def make_trip(**overrides: object) -> dict:
    """Build a trip that defaults to a valid 5-mile, 20-minute ride with amounts totalling 28.75."""
    values = {
        "vendorid": 1,
        "pickup_ts": make_timestamp(),
        "dropoff_ts": make_timestamp(minutes=20),
        "passenger_count": 1.0,
        "trip_distance": 5.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 100,
        "dolocationid": 200,
        "payment_type": 1,
        "fare_amount": 20.0,
        "extra": 1.0,
        "mta_tax": 0.5,
        "tip_amount": 3.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 28.75,
        "congestion_surcharge": 2.5,
        "airport_fee": 0.0,
        "cbd_congestion_fee": 0.75,
        **overrides,
    }
    return {
        source_name: values[raw_name]
        for raw_name, source_name in RAW_TO_SOURCE_TIME_NAMES.items()
    } | values


def make_position(offset: int) -> dict:
    """Build Kafka metadata for an offset in partition 0, with one second between offsets."""
    return {
        "kafka_timestamp": make_timestamp(offset, hours=1),
        "kafka_partition": 0,
        "kafka_offset": offset,
    }


def make_raw_row(trip_id: int | None, offset: int, **overrides: object) -> dict:
    ingestion_metadata = {
        "ingestion_time": make_timestamp(offset, hours=2),
        **make_position(offset),
    }
    return make_trip(trip_id=trip_id, **ingestion_metadata | overrides)


def payload(trip: dict) -> bytes:
    """Serialize a trip to JSON bytes the way a Python producer does."""
    return json.dumps(
        {name: trip[name.lower()] for name in FIELD_TYPES}, default=str
    ).encode()


def make_message(trip_id: int | None, offset: int, **overrides: object) -> dict:
    """Build a message. ``overrides`` can set both trip columns and envelope columns."""
    envelope = {
        "msg_key": str(trip_id).encode(),
        "msg_value": payload(make_trip(trip_id=trip_id, **overrides)),
        "topic": "trips",
        "timestamp_type": 0,
        **make_position(offset),
    }
    return envelope | overrides


def report(run_id: int, batch_no: int, key: object, **overrides: object) -> dict:
    defaults = {
        "sent_at": make_timestamp(hours=1),
        "reported_at": make_timestamp(1, hours=1),
        "error_text": None,
    }
    return {
        "run_id": run_id,
        "batch_no": batch_no,
        "msg_key": str(key).encode(),
        **defaults,
        **overrides,
    }


def table(rows: list[dict], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, rows: list[dict], schema: StructType) -> DataFrame:
    return spark.createDataFrame(table(rows, schema), schema)


def make_df_from_tuples(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    return make_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def write(
    path: Path,
    rows: list[dict],
    schema: StructType,
    arrival: int | None = None,
    **options: str
) -> str:
    """Write one Parquet file and return its path.

    ``arrival`` sets the modification time, which determines the order a stream reads files in.
    """
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table(rows, schema), path, **options)
    if arrival is not None:
        mtime = _AN_HOUR_AGO + arrival
        os.utime(path, (mtime, mtime))
    return str(path)


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as tuples, sorted ascending with nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
