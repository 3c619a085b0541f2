"""Profiling queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterline.plans.profiling import columns, repeats, sketches
from meterline.sources.tables import read_table


def raw_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and NaNs in every column of the raw table."""
    profile_df = columns.profile_columns(read_table(spark, data_dir, "raw_trips"))
    return profile_df.selectExpr("inline(missing)")


def raw_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and non-positive count of the raw zone, distance and fare columns."""
    profile_df = columns.profile_columns(read_table(spark, data_dir, "raw_trips"))
    return profile_df.selectExpr("inline(ranges)")


def code_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value frequencies for the raw code columns."""
    return columns.count_code_values(read_table(spark, data_dir, "raw_trips"))


def source_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing passenger counts and rate codes per historical file, as a pre-replay check."""
    return columns.count_missing_by_file(read_table(spark, data_dir, "trip_history"))


def duplicate_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip IDs that appear in more than one raw row."""
    return repeats.repeated_ids(read_table(spark, data_dir, "raw_trips"))


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each duplicate trip ID as a copy, a reload, a resend or a conflict."""
    return repeats.classify_duplicates(read_table(spark, data_dir, "raw_trips"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in each raw column."""
    return sketches.estimate_column_cardinality(
        read_table(spark, data_dir, "raw_trips")
    )


def approx_distinct_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct trips ingested per day and week, to monitor the duplicate rate."""
    return sketches.estimate_distinct_trips_by_day(
        read_table(spark, data_dir, "raw_trips")
    )


def approx_metric_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 of distance, fare and total per zone, to help set thresholds."""
    return sketches.estimate_metric_quantiles(
        read_table(spark, data_dir, "trip_history")
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter routes in the trip history, with estimated trip counts."""
    return sketches.estimate_heavy_routes(read_table(spark, data_dir, "trip_history"))
