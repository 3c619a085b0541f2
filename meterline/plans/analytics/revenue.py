"""Revenue and payment method aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from meterline.functions.times import week_start
from meterline.functions.values import first_matching_name
from meterline.plans.analytics.zones import with_zone_attribute
from meterline.plans.cleaning.rules import HAS_BOTH_TIMES

# Payment method name for each payment type code.
PAYMENT_NAMES = {1: "credit", 2: "cash", 3: "no_charge", 4: "dispute"}


def aggregate_revenue_by_day_and_vendor(cleaned_df: DataFrame) -> DataFrame:
    """Aggregate trips, miles and revenue per day and vendor, with both subtotals and a grand total.

    ``grain`` distinguishes a null vendor from a subtotal. The cube runs on totals pre-aggregated
    at the finest grain, so each trip is aggregated once rather than four times.
    """
    day_vendor_df = (
        cleaned_df.filter(HAS_BOTH_TIMES)
        .groupBy(expr("DATE(pickup_ts) AS pickup_date"), "vendorid")
        .agg(
            count("*").alias("trips"),
            F.sum("trip_distance").alias("miles"),
            F.sum("fare_amount").alias("fares"),
            F.sum("tip_amount").alias("tips"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    grain = expr(
        "elt(INT(grouping_id()) + 1, 'day_vendor', 'day', 'vendor', 'all') AS grain"
    )
    sums = (
        F.sum(name).alias(name)
        for name in ("trips", "miles", "fares", "tips", "revenue")
    )
    return (
        day_vendor_df.cube("pickup_date", "vendorid")
        .agg(grain, *sums)
        .select("grain", *day_vendor_df.columns)
    )


def compute_payment_mix(cleaned_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Compute the trip share and tip rate of each payment method per pickup district."""
    conditions = {
        name: f"payment_type = {code}" for code, name in PAYMENT_NAMES.items()
    }
    totals_df = (
        with_zone_attribute(
            cleaned_df, zones_df, "pulocationid", "district", "district"
        )
        .groupBy(
            "district",
            first_matching_name({**conditions, "other": "true"}).alias("payment"),
        )
        .agg(
            expr("count(*) AS trips"),
            expr("count_if(tip_amount > 0) AS tipped_trips"),
            expr("sum(tip_amount) / sum(fare_amount) AS tip_rate"),
        )
    )
    share = "trips / sum(trips) OVER (PARTITION BY district) AS trip_share"
    return totals_df.selectExpr(
        "district", "payment", "trips", share, "tipped_trips", "tip_rate"
    )


def aggregate_weekly_district_flows(
    cleaned_df: DataFrame, zones_df: DataFrame
) -> DataFrame:
    """Aggregate weekly trips and revenue per district pair, with its share of the origin's trips."""
    trips_df = cleaned_df.filter(HAS_BOTH_TIMES)
    trips_df = with_zone_attribute(
        trips_df, zones_df, "pulocationid", "district", "from_district"
    )
    trips_df = with_zone_attribute(
        trips_df, zones_df, "dolocationid", "district", "to_district"
    )
    flows_df = trips_df.groupBy(
        week_start("pickup_ts").alias("week_start"), "from_district", "to_district"
    ).agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    share = expr("trips / sum(trips) OVER (PARTITION BY week_start, from_district)")
    return flows_df.withColumn("origin_share", share)
