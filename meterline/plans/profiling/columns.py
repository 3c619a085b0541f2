"""Exact column profiles. Each needs a single scan and shuffles only partial aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterline.functions.values import struct_array_sql, floating_columns, nan_as_null

RANGE_COLUMNS = ("pulocationid", "dolocationid", "trip_distance", "fare_amount")
NUMERIC_CODE_COLUMNS = ("vendorid", "passenger_count", "ratecodeid", "payment_type")
TEXT_CODE_COLUMNS = ("store_and_fwd_flag",)


def profile_columns(trips_df: DataFrame) -> DataFrame:
    """Evaluate ``profile_aggregates`` and return the result as a single row."""
    return trips_df.select(*profile_aggregates(trips_df))


def profile_aggregates(trips_df: DataFrame) -> list[Column]:
    """Return two aggregate expressions, each producing an array of per-column structs.

    ``missing`` has separate null and NaN counts for every column. ``ranges`` has the minimum,
    maximum and non-positive count for the zone, distance and fare columns.
    """
    float_cols = floating_columns(trips_df)

    def missing_stats_sql(name: str) -> str:
        nan_count_sql = f"count_if(isnan({name}))" if name in float_cols else "0L"
        return f"""'{name}' AS column_name, count(*) AS total_rows,
            count(*) - count({name}) AS null_rows, {nan_count_sql} AS nan_rows"""

    def range_stats_sql(name: str) -> str:
        value_sql = f"nanvl(DOUBLE({name}), NULL)"
        return f"""'{name}' AS column_name, min({value_sql}) AS min_value, max({value_sql}) AS max_value,
            count_if({value_sql} <= 0) AS nonpositive_rows"""

    return [
        expr(
            f"{struct_array_sql(map(missing_stats_sql, trips_df.columns))} AS missing"
        ),
        expr(f"{struct_array_sql(map(range_stats_sql, RANGE_COLUMNS))} AS ranges"),
    ]


def count_code_values(trips_df: DataFrame) -> DataFrame:
    """Count the occurrences of each value in the code columns, which no rule validates.

    Null and NaN are grouped together. Strings are compared exactly, so inconsistent case and
    whitespace appear as separate values.
    """
    numeric_exprs = (
        f"'{name}' AS column_name, DOUBLE({name}) AS number_value, STRING(NULL) AS text_value"
        for name in NUMERIC_CODE_COLUMNS
    )
    text_exprs = (
        f"'{name}' AS column_name, DOUBLE(NULL) AS number_value, {name} AS text_value"
        for name in TEXT_CODE_COLUMNS
    )
    # Code combinations have low cardinality, so pre-aggregate them to avoid exploding every row.
    combinations_df = (
        nan_as_null(trips_df).groupBy(*NUMERIC_CODE_COLUMNS, *TEXT_CODE_COLUMNS).count()
    )
    return (
        combinations_df.selectExpr(
            f"inline({struct_array_sql([*numeric_exprs, *text_exprs])})", "count"
        )
        .groupBy("column_name", "number_value", "text_value")
        .agg(F.sum("count").alias("row_count"))
    )


def count_missing_by_file(history_df: DataFrame) -> DataFrame:
    """Count total rows, missing passenger counts and missing rate codes per source file."""
    return (
        nan_as_null(history_df)
        .groupBy("source_file")
        .agg(
            expr("count(*) AS total_rows"),
            expr("count_if(passenger_count IS NULL) AS missing_passenger_count"),
            expr("count_if(ratecodeid IS NULL) AS missing_ratecodeid"),
        )
    )
