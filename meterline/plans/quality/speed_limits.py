"""Plausible speed ranges per pickup zone, estimated by iterative sigma clipping."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, expr

from meterline.sources.scratch import materialize
from meterline.sources.tables import union_all

SIGMA_THRESHOLD = 3
# Prevents floating-point error from trimming a zone whose speeds are all equal.
TOLERANCE_MPH = 0.000001
MAX_ITERATIONS = 10


def compute_trimmed_speed_ranges(
    cleaned: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Compute each pickup zone's speed range after trimming three-sigma outliers.

    Trimming repeats until no outliers remain or ``max_iterations`` is reached. Trips are scanned
    once and counted by speed. The retained speeds always form an interval, so an iteration needs
    only one row of state per unconverged zone. The location rule allows at most 999 zones, so that
    state is broadcast.
    """
    speed_counts = materialize(
        cleaned.groupBy("pulocationid", col("avg_speed_mph").alias("mph")).agg(
            count("*").alias("weight")
        )
    )
    initial_stats = speed_counts.groupBy("pulocationid").agg(
        expr("sum(weight) AS trips"),
        expr("sum(weight * mph) / sum(weight) AS mean_mph"),
    )
    zone_stats = _compute_speed_stats(
        speed_counts.join(broadcast(initial_stats), "pulocationid")
    )

    has_outliers = expr("greatest(max_mph - mean_mph, mean_mph - min_mph) > reach")
    converged = []
    for _ in range(max_iterations):
        unconverged = zone_stats.filter(has_outliers)
        if unconverged.isEmpty():
            break
        converged.append(zone_stats.filter(~has_outliers))
        inliers = speed_counts.join(broadcast(unconverged), "pulocationid").filter(
            "mph BETWEEN min_mph AND max_mph AND abs(mph - mean_mph) <= reach"
        )
        zone_stats = _compute_speed_stats(inliers)
    return union_all([zone_stats, *converged]).drop("reach")


def _compute_speed_stats(speed_counts: DataFrame) -> DataFrame:
    """Compute speed statistics per zone, centering on the previous mean for numerical stability."""
    centered_sum = "sum(weight * (mph - mean_mph))"
    sum_of_squares = (
        f"sum(weight * pow(mph - mean_mph, 2)) - pow({centered_sum}, 2) / sum(weight)"
    )
    stddev = f"sqrt(greatest({sum_of_squares}, 0D) / greatest(sum(weight) - 1, 1))"
    return materialize(
        speed_counts.groupBy("pulocationid", "trips").agg(
            expr("sum(weight) AS kept_trips"),
            expr(f"max(mean_mph) + {centered_sum} / sum(weight) AS mean_mph"),
            expr("min(mph) AS min_mph"),
            expr("max(mph) AS max_mph"),
            expr(f"{SIGMA_THRESHOLD} * {stddev} + {TOLERANCE_MPH}D AS reach"),
        )
    )
