"""Trip duration and speed statistics by route and by hour of the week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, expr

from meterline.operators.percentiles import interpolate_percentile, rank_values
from meterline.operators.ranking import top_n_per_key
from meterline.plans.analytics.zones import with_zone_attribute
from meterline.plans.cleaning.rules import HAS_BOTH_TIMES
from meterline.schemas import ROUTE_KEY


def compute_route_statistics(cleaned_df: DataFrame) -> DataFrame:
    """Compute ``trips``, ``mean_fare`` and the exact ``median_minutes`` per route.

    A cleaned duration is a whole number of seconds up to one day. Pre-aggregating by duration
    therefore limits the median's input to 86,400 rows, even for the busiest route.
    """
    by_duration_df = cleaned_df.groupBy(*ROUTE_KEY, "trip_duration_minutes").agg(
        count("*").alias("rows"), F.sum("fare_amount").alias("fares")
    )
    return by_duration_df.groupBy(*ROUTE_KEY).agg(
        expr("sum(rows) AS trips"),
        expr("sum(fares) / sum(rows) AS mean_fare"),
        expr("percentile(trip_duration_minutes, 0.5D, rows) AS median_minutes"),
    )


def get_busiest_routes(
    cleaned_df: DataFrame, zones_df: DataFrame, n: int = 5
) -> DataFrame:
    """Return the ``n`` most frequent destinations per pickup zone, breaking ties by lowest zone id."""
    order_by = [desc("trips"), "dolocationid"]
    ranked_df = top_n_per_key(
        compute_route_statistics(cleaned_df),
        ["pulocationid"],
        order_by,
        n,
        "route_rank",
    )
    enriched_df = with_zone_attribute(
        ranked_df, zones_df, "dolocationid", "zone_name", "dropoff_zone_name"
    )
    return enriched_df.select(
        "pulocationid",
        "route_rank",
        "dolocationid",
        "dropoff_zone_name",
        "trips",
        "mean_fare",
        "median_minutes",
    )


def compute_weekly_speed_profile(cleaned_df: DataFrame) -> DataFrame:
    """Compute overall and exact median speed of high-quality trips per weekday (Monday is 1) and hour."""
    keys = ["day_of_week", "hour_of_day"]
    trips_df = cleaned_df.filter(f"{HAS_BOTH_TIMES} AND is_high_quality").selectExpr(
        "*", "weekday(pickup_ts) + 1 AS day_of_week", "hour(pickup_ts) AS hour_of_day"
    )
    sums = (
        F.sum("trip_distance").alias("miles"),
        F.sum("trip_duration_minutes").alias("minutes"),
    )
    speeds_df = rank_values(trips_df, keys, "avg_speed_mph", *sums)
    return speeds_df.groupBy(*keys).agg(
        expr("sum(rows) AS trips"),
        expr("60 * sum(miles) / sum(minutes) AS overall_mph"),
        interpolate_percentile("avg_speed_mph", 0.5).alias("median_mph"),
    )
