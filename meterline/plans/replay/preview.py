"""Dry-run previews of the batches and messages that a replay would publish."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.functions.values import nan_as_null
from meterline.plans.replay.job import BATCH_SIZE, batch_number
from meterline.plans.replay.numbering import TripNumbering
from meterline.plans.replay.sending import trip_messages

# The columns that producers most often leave empty.
PREVIEW_COLUMNS = ("passenger_count", "ratecodeid", "payment_type")


def plan_batches(history: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return the id range, pickup time range and remaining trips for each batch of a full replay."""
    numbering = TripNumbering(history)
    batches = numbering.rows().groupBy(batch_number(0, batch_size).alias("batch_no"))
    return batches.agg(
        F.count("*").alias("records"),
        F.min("trip_id").alias("first_trip_id"),
        F.max("trip_id").alias("last_trip_id"),
        F.min("tpep_pickup_datetime").alias("earliest_pickup"),
        F.max("tpep_pickup_datetime").alias("latest_pickup"),
        (numbering.trips - F.max("trip_id")).alias("remaining"),
    )


def preview_messages(history: DataFrame, count: int = 10) -> DataFrame:
    """Return the first ``count`` messages with their source values for ``PREVIEW_COLUMNS``."""
    trips = nan_as_null(TripNumbering(history).rows(1, count))
    return trip_messages(trips, *PREVIEW_COLUMNS)
