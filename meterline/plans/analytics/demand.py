"""Demand metrics by zone and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, unix_date

from meterline.functions.times import hour_start
from meterline.operators.ordered import running_totals, with_previous
from meterline.plans.cleaning.rules import HAS_BOTH_TIMES

# A surge day has at least SURGE_MIN_TRIPS pickups and exceeds SURGE_FACTOR times the prior week's mean.
SURGE_MIN_TRIPS = 10
SURGE_FACTOR = 3
IDLE_MINUTES = (5, 15, 60)


def _explode_trip_events(cleaned_df: DataFrame) -> DataFrame:
    """Unpivot each trip with both timestamps into pickup and dropoff events with a zone and ``moment``."""
    return cleaned_df.filter(HAS_BOTH_TIMES).selectExpr(
        """stack(2, pulocationid, pickup_ts, true, dolocationid, dropoff_ts, false)
            AS (locationid, moment, is_pickup)"""
    )


def compute_hourly_net_flow(cleaned_df: DataFrame) -> DataFrame:
    """Compute pickups, dropoffs and net vehicle inflow per zone and hour."""
    events_df = _explode_trip_events(cleaned_df)
    hourly_df = events_df.groupBy(
        "locationid", hour_start("moment").alias("hour_start")
    ).agg(
        expr("count_if(is_pickup) AS pickups"),
        expr("count_if(NOT is_pickup) AS dropoffs"),
    )
    return hourly_df.withColumn("net_inflow", expr("dropoffs - pickups"))


def count_pickups_after_dropoffs(cleaned_df: DataFrame) -> DataFrame:
    """Count pickups per zone within each ``IDLE_MINUTES`` threshold after a dropoff in that zone.

    The remaining pickups need a vehicle that arrives empty or has idled longer. This implements an
    as-of join without generating row pairs: both event types are sorted together, and each event
    looks back to the latest dropoff.
    """
    event_counts_df = (
        _explode_trip_events(cleaned_df)
        .groupBy("locationid", "moment")
        .agg(
            expr("count_if(is_pickup) AS pickups"),
            expr("max(IF(is_pickup, NULL, moment)) AS dropoff"),
        )
    )
    idle_time = "moment - coalesce(dropoff, previous_dropoff)"
    threshold_aggs = (
        expr(
            f"sum(IF({idle_time} <= INTERVAL {limit} MINUTES, pickups, 0)) AS within_{limit}_minutes"
        )
        for limit in IDLE_MINUTES
    )
    return (
        with_previous(event_counts_df, ["locationid"], ["moment"], ["dropoff"])
        .filter("pickups > 0")
        .groupBy("locationid")
        .agg(F.sum("pickups").alias("pickups"), *threshold_aggs)
    )


def compute_daily_trend(cleaned_df: DataFrame) -> DataFrame:
    """Compare each zone's daily pickups with the previous seven days; days without trips count as 0."""
    daily_df = (
        cleaned_df.filter(HAS_BOTH_TIMES)
        .groupBy("pulocationid", expr("DATE(pickup_ts) AS pickup_date"))
        .agg(count("*").alias("trips"))
    )
    window = Window.partitionBy("pulocationid").orderBy(unix_date("pickup_date"))
    lookback_cols = {
        name: coalesce(F.sum("trips").over(window.rangeBetween(-7, end_offset)), lit(0))
        for name, end_offset in (("week_ago_trips", -7), ("prior_week_trips", -1))
    }
    is_surge = (
        f"trips >= {SURGE_MIN_TRIPS} AND 7 * trips > {SURGE_FACTOR} * prior_week_trips"
    )
    return daily_df.withColumns(lookback_cols).withColumn("is_surge", expr(is_surge))


def compute_daily_peak_concurrency(cleaned_df: DataFrame) -> DataFrame:
    """Compute each day's peak number of concurrent trips and the time it is first reached.

    A trip is active from pickup (inclusive) to dropoff (exclusive). A cleaned trip crosses at most
    one midnight, where an extra start event is emitted, so each day has an independent running total.
    """
    events_df = cleaned_df.filter(HAS_BOTH_TIMES).selectExpr("""stack(3,
            pickup_ts, 1,
            dropoff_ts, -1,
            CAST(DATE(dropoff_ts) AS TIMESTAMP_NTZ), INT(DATE(dropoff_ts) > DATE(pickup_ts))
        ) AS (instant, change)""")
    deltas_df = (
        events_df.filter("change != 0")
        .groupBy("instant")
        .agg(F.sum("change").alias("change"))
    )
    dated_df = deltas_df.withColumn("service_date", expr("DATE(instant)"))
    return (
        running_totals(dated_df, ["service_date"], ["instant"], ["change"])
        .filter("change > 0")
        .groupBy("service_date")
        .agg(
            expr("max(running_change) AS peak_trips"),
            expr("min_by(instant, struct(-running_change, instant)) AS peak_at"),
        )
    )
