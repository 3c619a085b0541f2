"""Data quality queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterline.plans.cleaning.tables import cleaned_trips
from meterline.plans.quality import (
    drift,
    fares,
    near_duplicates,
    rule_effects,
    sampling,
    speed_limits,
)
from meterline.sources.tables import read_table


def repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned trips that needed each repair, per vendor."""
    return rule_effects.count_repairs_by_vendor(
        read_table(spark, data_dir, "raw_trips")
    )


def total_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported and recomputed totals per day and vendor."""
    return rule_effects.summarize_total_mismatches(
        read_table(spark, data_dir, "raw_trips")
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count combinations of failed rules, to show how many rows relaxing a rule would recover."""
    return rule_effects.count_failed_rule_combinations(
        read_table(spark, data_dir, "raw_trips")
    )


def limit_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips and revenue retained under stricter or looser speed and duration limits."""
    return rule_effects.compute_limit_sensitivity(
        read_table(spark, data_dir, "raw_trips")
    )


def daily_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected raw rows and the top rejection reason per day and vendor."""
    return rule_effects.build_daily_scorecard(read_table(spark, data_dir, "raw_trips"))


def unlisted_zone_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report zone IDs in the cleaned trips that fall outside the official range."""
    zones_df = read_table(spark, data_dir, "taxi_zones")
    return rule_effects.summarize_unofficial_zones(
        cleaned_trips(spark, data_dir), zones_df
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 20 random raw rows per cleaning outcome for manual review."""
    return sampling.sample_by_outcome(read_table(spark, data_dir, "raw_trips"))


def fare_reversal_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each historical refund to its charge, which would otherwise still count as revenue."""
    return fares.match_refunds(read_table(spark, data_dir, "trip_history"))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned trips whose fare is an outlier for their route."""
    return fares.find_fare_outliers(cleaned_trips(spark, data_dir))


def weekly_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure week-over-week drift in the distance, fare and duration distributions."""
    return drift.compute_weekly_drift(cleaned_trips(spark, data_dir))


def zone_speed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a plausible speed range per pickup zone, more granular than the global limit."""
    return speed_limits.compute_trimmed_speed_ranges(cleaned_trips(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cleaned trips that record the same ride under different trip IDs."""
    return near_duplicates.group_near_duplicates(cleaned_trips(spark, data_dir))
