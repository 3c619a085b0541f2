"""Audits and previews that compare the cleaned table with the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
)

from meterline.errors import JobError
from meterline.functions.values import struct_array_sql, nan_as_null
from meterline.plans.cleaning.rules import (
    IS_ACCEPTED,
    clean_trips,
    detect_fallbacks,
    apply_row_rules,
)
from meterline.schemas import INGESTION_ORDER
from meterline.sources.scratch import materialize

PREVIEW_COLUMNS = (
    "trip_id",
    "kafka_partition",
    "kafka_offset",
    "pickup_ts",
    "dropoff_ts",
    "trip_distance",
    "fare_amount",
    "total_amount",
)
_MAX_SCAN_STEP = 100_000


def summarize_ids(trips_df: DataFrame, table_name: str) -> DataFrame:
    """Return a one-row summary of a table's row count and the range and uniqueness of its trip ids."""
    id_counts_df = trips_df.groupBy("trip_id").agg(F.count("*").alias("copies"))
    return id_counts_df.select(
        lit(table_name).alias("table_name"),
        expr("coalesce(sum(copies), 0) AS row_count"),
        expr("coalesce(sum(IF(trip_id IS NULL, copies, 0)), 0) AS null_ids"),
        expr("count(trip_id) AS distinct_ids"),
        expr("count_if(trip_id IS NOT NULL AND copies > 1) AS repeated_ids"),
        expr("min(trip_id) AS min_trip_id"),
        expr("max(trip_id) AS max_trip_id"),
    )


def audit_ids(raw_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Return the id summaries of both tables. Raise ``JobError`` on null or duplicate cleaned ids."""
    audit_df = materialize(
        summarize_ids(raw_df, "raw").union(summarize_ids(cleaned_df, "cleaned"))
    )
    (summary,) = audit_df.filter("table_name = 'cleaned'").collect()
    if summary.null_ids or summary.repeated_ids:
        raise JobError(
            f"the cleaned table has {summary.null_ids} null and {summary.repeated_ids} repeated ids"
        )
    return audit_df


def compare_non_null_counts(raw_df: DataFrame, cleaned_df: DataFrame) -> DataFrame:
    """Count the non-null values of each cleaned column before and after cleaning.

    NaN counts as null. ``raw_filled`` is null for columns derived during cleaning.
    """

    def count_non_null(trips_df: DataFrame, alias: str) -> DataFrame:
        counts = (
            f"'{name}' AS column_name, count({name}) AS {alias}"
            for name in trips_df.columns
        )
        return nan_as_null(trips_df).selectExpr(f"inline({struct_array_sql(counts)})")

    return count_non_null(raw_df, "raw_filled").join(
        count_non_null(cleaned_df, "cleaned_filled"), "column_name", "right"
    )


def preview_trips(trips_df: DataFrame, table_name: str, count: int = 20) -> DataFrame:
    """Return the ``count`` rows with the lowest ids, nulls first, numbered from 1."""
    order_by = ("trip_id", *INGESTION_ORDER)
    preview_struct = struct(*PREVIEW_COLUMNS).alias("shown")
    head_df = nan_as_null(trips_df).orderBy(*order_by).limit(count)
    sorted_df = head_df.select(
        sort_array(collect_list(struct(*order_by, preview_struct))).alias("head")
    )
    return sorted_df.select(posexplode("head.shown")).select(
        lit(table_name).alias("table_name"), expr("pos + 1 AS row_no"), "col.*"
    )


def clean_lowest_ids(raw_df: DataFrame, count: int = 20) -> DataFrame:
    """Return at least the ``count`` lowest-id trips of a full cleaning, or all if there are fewer.

    An id can only be accepted if one of its rows passes the rules. Rows are therefore cleaned up to
    the lowest few such ids, and the bound is raised only if too many have an invalid first row.
    """
    fallbacks = detect_fallbacks(raw_df)
    candidates_df = (
        apply_row_rules(raw_df, fallbacks)
        .filter(IS_ACCEPTED)
        .select("trip_id")
        .dropna()
    )
    batch_size = 4 * count
    while (
        len(lowest_ids := candidates_df.orderBy("trip_id").take(batch_size))
        == batch_size
    ):
        in_range = col("trip_id") <= lowest_ids[-1].trip_id
        cleaned_df = clean_trips(raw_df.filter(in_range), fallbacks)
        if cleaned_df.count() >= count:
            return cleaned_df
        candidates_df = candidates_df.filter(~in_range)
        batch_size = min(8 * batch_size, _MAX_SCAN_STEP)
    return clean_trips(raw_df, fallbacks)


def find_cleaned_trip(raw_df: DataFrame, trip_id: int) -> DataFrame:
    """Return one trip as a full cleaning would produce it, cleaning only the rows with that id."""
    return clean_trips(
        raw_df.filter(col("trip_id") == trip_id), detect_fallbacks(raw_df)
    )
