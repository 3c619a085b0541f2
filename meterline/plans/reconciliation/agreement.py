"""Column-level comparison of trips across tables. Equality is null-safe and treats NaN as null."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, when

from meterline.functions.values import (
    all_matching_names,
    truncate_toward_zero,
    first_matching_name,
    nan_as_null,
)
from meterline.plans.cleaning.rules import deduplicate_trips
from meterline.plans.replay.numbering import TripNumbering
from meterline.schemas import SOURCE_TO_RAW_TIME_NAMES, RAW_TRIP_COLUMNS

_JOIN_CONDITION = "landed.trip_id = other.trip_id"
_MISMATCH_CONDITIONS = {
    name: f"NOT landed.{name} <=> other.{name}" for name in sorted(RAW_TRIP_COLUMNS)
}


def diff_store_and_raw(stored: DataFrame, raw: DataFrame) -> DataFrame:
    """Return trips whose deduplicated raw row and stored row differ, or where either is missing.

    Passenger count and rate code are truncated to integers to match the trip store.
    """
    truncated_columns = {
        name: truncate_toward_zero(name) for name in ("passenger_count", "ratecodeid")
    }
    status_conditions = {
        "raw_only": "other.trip_id IS NULL",
        "store_only": "landed.trip_id IS NULL",
        "different": " OR ".join(_MISMATCH_CONDITIONS.values()),
    }
    compared = _join_on_trip_id(
        deduplicate_trips(raw).withColumns(truncated_columns), stored, "full"
    ).select(
        expr("coalesce(landed.trip_id, other.trip_id) AS trip_id"),
        first_matching_name(status_conditions).alias("status"),
        when(expr(_JOIN_CONDITION), all_matching_names(_MISMATCH_CONDITIONS)).alias(
            "differing_columns"
        ),
    )
    return compared.filter("status IS NOT NULL")


def diff_history_and_raw(history: DataFrame, raw: DataFrame) -> DataFrame:
    """Return trips whose deduplicated raw row (the one cleaning uses) differs from the history."""
    compared = _join_on_trip_id(
        deduplicate_trips(raw), TripNumbering(history).rows(), "inner"
    ).select(
        "landed.trip_id",
        "source_file",
        "source_row",
        all_matching_names(_MISMATCH_CONDITIONS).alias("differing_columns"),
    )
    return compared.filter("differing_columns IS NOT NULL")


def _join_on_trip_id(landed: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join on ``trip_id``. The key is unique on both sides, so the join cannot be skewed."""
    other = (
        nan_as_null(other).withColumnsRenamed(SOURCE_TO_RAW_TIME_NAMES).alias("other")
    )
    return nan_as_null(landed).alias("landed").join(other, expr(_JOIN_CONDITION), how)
