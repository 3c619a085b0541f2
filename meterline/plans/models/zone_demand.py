"""Hourly demand clustering and weekly pickup forecasts for the zones in the lookup table."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    date_diff,
    explode,
    expr,
    lit,
    sequence,
)

from meterline.operators.kmeans import kmeans
from meterline.sources.scratch import materialize

HOURS_PER_DAY = 24
MIN_PICKUPS = 20

# Half-life of the exponential decay applied to the weights of older days.
HALF_LIFE_DAYS = 56
# Valid daily volume relative to the median day of the busiest week. Lower volume indicates an
# outage or an incorrect date; higher volume indicates data that was loaded many times.
_IN_SERVICE_RANGE = "BETWEEN 0.02D * level AND 5 * level"
# Each count is compared with the same weekday up to four weeks before and after it.
_NEIGHBOUR_WINDOW = (
    "ORDER BY unix_date(day) RANGE BETWEEN 28 PRECEDING AND 28 FOLLOWING"
)
# Maximum deviation from the weekday median: 10%, plus an allowance for Poisson noise.
_OUTLIER_TOLERANCE = "(0.1D * usual + 4 * sqrt(usual + 1))"
# Pickup count at which a zone's own weekly seasonality has the same weight as the citywide prior.
PRIOR_PICKUPS = 200


def _count_pickups(
    history_df: DataFrame, zones_df: DataFrame, period_sql: str
) -> DataFrame:
    """Count ``pickups`` per known zone and period, aggregating before the join to avoid skew."""
    timestamped_df = history_df.filter("tpep_pickup_datetime IS NOT NULL")
    counts_df = timestamped_df.groupBy(
        col("pulocationid").alias("locationid"), expr(period_sql)
    ).agg(count("*").alias("pickups"))
    return counts_df.join(zones_df.select("locationid"), "locationid")


def cluster_zones(
    history_df: DataFrame, zones_df: DataFrame, num_clusters: int = 4
) -> DataFrame:
    """Cluster zones with at least ``MIN_PICKUPS`` pickups by their hourly pickup distribution.

    Each cluster is labelled with its lowest zone ID. ``centre_distance`` is the zone's distance
    from the centroid; smaller values are more typical of the cluster.
    """
    hourly_df = _count_pickups(
        history_df, zones_df, "hour(tpep_pickup_datetime) AS hour"
    )
    share_exprs = (
        f"sum(IF(hour = {hour}, pickups, 0)) / sum(pickups)"
        for hour in range(HOURS_PER_DAY)
    )
    profiles_df = hourly_df.groupBy("locationid").agg(
        expr("sum(pickups) AS pickups"),
        expr(f"array({', '.join(share_exprs)}) AS profile"),
    )
    eligible_df = materialize(profiles_df.filter(f"pickups >= {MIN_PICKUPS}"))
    clustered_df = kmeans(eligible_df, "profile", HOURS_PER_DAY, num_clusters)
    labels_df = clustered_df.groupBy("cluster").agg(
        F.min("locationid").alias("cluster_id")
    )
    return clustered_df.join(broadcast(labels_df), "cluster").select(
        "locationid", "pickups", "cluster_id", "centre_distance"
    )


def forecast_week(
    history_df: DataFrame, zones_df: DataFrame, start_date: date
) -> DataFrame:
    """Forecast seven days of pickups for each known zone, alongside actuals where available.

    Trains on all days before ``start_date``, weighting recent days more heavily. Citywide outlier
    days, such as storms, are excluded, and spikes in individual zones are dampened. Each zone's
    pickups are then distributed across weekdays by its own weekly seasonality, shrunk toward the
    citywide pattern for low-volume zones. The forecast is the median of a Poisson distribution
    with that mean, which minimizes absolute error.
    """
    end_date = start_date + timedelta(7)
    trips_df = history_df.filter(f"tpep_pickup_datetime < TIMESTAMP_NTZ '{end_date}'")
    daily_df = materialize(
        _count_pickups(trips_df, zones_df, "DATE(tpep_pickup_datetime) AS day")
    )
    means_df = _compute_weekday_means(daily_df.filter(col("day") < start_date))

    forecast_dates = explode(sequence(lit(start_date), lit(end_date - timedelta(1))))
    grid_df = zones_df.select("locationid", forecast_dates.alias("day")).withColumn(
        "weekday", F.weekday("day")
    )
    return (
        grid_df.join(means_df, ["locationid", "weekday"], "left")
        .join(daily_df, ["locationid", "day"], "left")
        .selectExpr(
            "locationid",
            "day AS forecast_date",
            "coalesce(pickups, 0) AS actual_pickups",
            "DOUBLE(greatest(floor(mean + 1 / 3 - 0.02D / mean), 0)) AS forecast_pickups",
        )
    )


def _filter_outlier_days(daily_df: DataFrame) -> DataFrame:
    """Return the non-outlier days with their citywide ``pickups``.

    ``neighbours`` counts the retained days in each day's same-weekday window, including itself.
    """
    citywide_df = daily_df.groupBy("day").agg(F.sum("pickups").alias("pickups"))
    # A week's median is its fourth-highest count, which is robust to a spike or isolated bad dates.
    rolling_weeks_df = citywide_df.selectExpr(
        "pickups", "day", "explode(sequence(0, 6)) AS ahead"
    )
    medians_df = rolling_weeks_df.groupBy(expr("unix_date(day) + ahead")).agg(
        expr("get(sort_array(collect_list(pickups), false), 3) AS median")
    )
    weekday_window = f"OVER (PARTITION BY weekday(day) {_NEIGHBOUR_WINDOW})"
    return (
        citywide_df.withColumn("level", medians_df.agg(F.max("median")).scalar())
        .filter(f"(pickups {_IN_SERVICE_RANGE}) IS NOT FALSE")
        .selectExpr(
            "*", f"sort_array(collect_list(pickups) {weekday_window}) AS counts"
        )
        .withColumn("usual", expr("counts[INT(size(counts) DIV 2)]"))
        .filter(f"abs(pickups - usual) <= {_OUTLIER_TOLERANCE}")
        .selectExpr(
            "day",
            "weekday(day) AS weekday",
            "pickups",
            f"count(*) {weekday_window} AS neighbours",
        )
    )


def _compute_weekday_means(daily_df: DataFrame) -> DataFrame:
    """Return the expected pickups (``mean``) per weekday for each zone that has history."""
    valid_days_df = materialize(_filter_outlier_days(daily_df))
    age_days = date_diff(valid_days_df.agg(F.max("day")).scalar(), "day")
    valid_days_df = valid_days_df.withColumn(
        "weight", F.pow(0.5, age_days / HALF_LIFE_DAYS)
    )
    sum_exprs = "sum(weight) AS days", "sum(weight * pickups) AS pickups"
    seasonality_df = valid_days_df.groupBy("weekday").agg(*map(expr, sum_exprs))
    overall_totals = valid_days_df.selectExpr(
        f"struct({', '.join(sum_exprs)})"
    ).scalar()

    # Each window has at most nine counts. Sort descending so days without pickups are implicit
    # trailing zeros.
    counts_sql = f"collect_list(pickups) OVER (PARTITION BY locationid, weekday {_NEIGHBOUR_WINDOW})"
    median_sql = f"coalesce(get(sort_array({counts_sql}, false), INT((neighbours - 1) DIV 2)), 0) AS usual"
    dampened_sql = f"IF(pickups > usual + {_OUTLIER_TOLERANCE}, usual + {_OUTLIER_TOLERANCE} / 2, pickups)"
    weekday_sums_sql = ", ".join(
        f"sum(IF(weekday = {weekday}, calm, 0))" for weekday in range(7)
    )
    zone_totals_df = (
        daily_df.join(valid_days_df.drop("pickups"), "day")
        .selectExpr("*", median_sql)
        .withColumn("calm", expr(f"weight * {dampened_sql}"))
        .groupBy("locationid")
        .agg(
            expr("sum(calm) AS total"), expr(f"array({weekday_sums_sql}) AS by_weekday")
        )
        .selectExpr("locationid", "total", "posexplode(by_weekday) AS (weekday, own)")
    )
    share_sql = f"(own + {PRIOR_PICKUPS} * pickups / overall.pickups) / (total + {PRIOR_PICKUPS})"
    # Fall back to the zone's daily average for weekdays with no observations.
    mean_sql = (
        f"coalesce(try_divide(total * {share_sql}, days), total / overall.days) AS mean"
    )
    joined_df = zone_totals_df.join(seasonality_df, "weekday", "left").withColumn(
        "overall", overall_totals
    )
    return joined_df.selectExpr("locationid", "weekday", mean_sql).filter("mean > 0")
