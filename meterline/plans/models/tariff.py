"""Tariff estimation per rate code from the fares charged."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, covar_pop, expr

# Exclude outliers from meters left running, which would dominate a least-squares fit.
MAX_PLAUSIBLE_MINUTES = 180
MAX_PLAUSIBLE_FARE = 500
MIN_TRIPS = 30
MAX_SQUARED_CORRELATION = 0.9999
MIN_PRICE = 0.000001


def fit_tariffs(cleaned_df: DataFrame) -> DataFrame:
    """Fit fare = base + per_mile * miles + per_minute * minutes per rate code by least squares.

    Means and covariances are computed in a single pass, then the normal equations are solved in
    closed form. The coefficients are null if miles and minutes are collinear or either is constant.
    """
    valid_df = cleaned_df.filter(
        f"""is_high_quality AND ratecodeid IS NOT NULL
            AND trip_duration_minutes <= {MAX_PLAUSIBLE_MINUTES} AND fare_amount <= {MAX_PLAUSIBLE_FARE}"""
    )
    trips_df = valid_df.selectExpr(
        "ratecodeid",
        "trip_distance AS x",
        "trip_duration_minutes AS t",
        "fare_amount AS y",
    )
    moments_df = trips_df.groupBy("ratecodeid").agg(
        count("*").alias("trips"),
        expr("min(x) < max(x) AND min(t) < max(t) AS both_vary"),
        *(avg(name).alias(f"mean_{name}") for name in "xty"),
        *(covar_pop(*pair).alias(pair) for pair in ("xx", "tt", "xt", "xy", "ty")),
    )
    is_solvable = f"both_vary AND xt * xt <= {MAX_SQUARED_CORRELATION}D * xx * tt"
    coefficients_df = moments_df.filter(f"trips >= {MIN_TRIPS}").selectExpr(
        "*",
        f"IF({is_solvable}, xx * tt - xt * xt, NULL) AS determinant",
        "try_divide(xy * tt - ty * xt, determinant) AS per_mile",
        "try_divide(ty * xx - xy * xt, determinant) AS per_minute",
        "mean_y - per_mile * mean_x - per_minute * mean_t AS base_fare",
    )
    price_cols = ("base_fare", "per_mile", "per_minute")
    return coefficients_df.selectExpr(
        "ratecodeid",
        "trips",
        *(
            f"IF(abs({name}) < {MIN_PRICE}D, 0D, {name}) AS {name}"
            for name in price_cols
        ),
    )
