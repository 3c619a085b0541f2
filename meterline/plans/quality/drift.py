"""Week-over-week distribution drift in the cleaned trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterline.functions.times import week_start
from meterline.operators.ordered import running_totals
from meterline.plans.cleaning.rules import HAS_BOTH_TIMES

DRIFT_METRICS = ("trip_distance", "fare_amount", "trip_duration_minutes")


def compute_weekly_drift(cleaned_df: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance from the previous week, per week and metric.

    ``max_share_gap`` is the largest difference between the two weeks' empirical CDFs: 0 for
    identical distributions and 1 for non-overlapping ones. Weeks with no data for the previous week
    are omitted. Trips are pre-aggregated by value, so only distinct values are sorted.
    """
    counts_df = (
        cleaned_df.filter(HAS_BOTH_TIMES)
        .withColumn("week", week_start("pickup_ts"))
        .unpivot("week", list(DRIFT_METRICS), "metric", "value")
        .groupBy("week", "metric", "value")
        .count()
    )
    # Emit each count twice: once for its own week and once as the next week's baseline.
    stack_sql = "stack(2, week, count, 0L, date_add(week, 7), 0L, count) AS (week_start, now, before)"
    paired_df = (
        counts_df.selectExpr("metric", "value", stack_sql)
        .groupBy("week_start", "metric", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
    )
    cdf_diff_sql = "abs(running_now / total_now - running_before / total_before)"
    return (
        running_totals(
            paired_df, ["week_start", "metric"], ["value"], ["now", "before"]
        )
        .filter("total_now > 0 AND total_before > 0")
        .groupBy("week_start", "metric")
        .agg(
            F.sum("now").alias("trips"),
            F.sum("before").alias("previous_trips"),
            expr(f"max({cdf_diff_sql}) AS max_share_gap"),
        )
    )
