"""Approximate profiles that scan once and shuffle fixed-size sketches instead of raw values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    spark_partition_id,
)

from meterline.functions.values import struct_array_sql, nan_as_null
from meterline.session import get_shuffle_partitions

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14
# A KLL sketch of this size has a rank error within 0.15% of the group's rows.
QUANTILE_SKETCH_SIZE = 2000
QUANTILE_METRICS = ("trip_distance", "fare_amount", "total_amount")
# A frequent-items sketch of this size has a count error below 0.035% of all rows.
MAX_TRACKED_ROUTES = 10_000


def _merge_salt(df: DataFrame) -> Column:
    """Return a salt for two-stage merging, so no task receives every input partition's sketch."""
    return (spark_partition_id() % get_shuffle_partitions(df.sparkSession)).alias(
        "lane"
    )


def estimate_column_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of each column."""
    column_names = df.columns
    # Hash first so that one sketch type handles every column type, including empty strings.
    hashed_df = nan_as_null(df).selectExpr(
        *(
            f"IF({name} IS NULL, NULL, xxhash64({name})) AS {name}"
            for name in column_names
        )
    )
    summaries_sql = struct_array_sql(
        f"""'{name}' AS column_name, count({name}) AS filled_rows,
            hll_sketch_agg({name}, {HLL_BITS}) AS sketch""" for name in column_names
    )
    partial_sketches_df = hashed_df.groupBy(_merge_salt(df)).agg(
        expr(summaries_sql).alias("summaries")
    )
    all_columns_df = df.sparkSession.tvf.explode(lit(column_names)).toDF("column_name")
    return (
        partial_sketches_df.select(inline("summaries"))
        .groupBy("column_name")
        .agg(
            F.sum("filled_rows").alias("filled_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
        .join(all_columns_df, "column_name", "right")
        .fillna(0)
    )


def estimate_distinct_trips_by_day(raw_df: DataFrame) -> DataFrame:
    """Estimate distinct trip IDs for each ingestion date and its trailing seven-day window.

    Also returns each date's exact count of rows with a non-null ID. Rows are sketched once per
    day, and each daily sketch is merged into the seven rolling windows that contain it.
    """
    daily_sketches_df = (
        raw_df.filter("trip_id IS NOT NULL")
        .select("trip_id", expr("DATE(ingestion_time) AS day"), _merge_salt(raw_df))
        .groupBy("day", "lane")
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("trip_id", HLL_BITS).alias("sketch"),
        )
        .groupBy("day")
        .agg(F.sum("rows").alias("rows"), hll_union_agg("sketch").alias("sketch"))
    )
    return (
        daily_sketches_df.withColumn("age", expr("explode(sequence(0, 6))"))
        .groupBy(expr("date_add(day, age) AS ingestion_date"))
        .agg(
            expr("max(IF(age = 0, rows, NULL)) AS id_rows"),
            expr("max(IF(age = 0, hll_sketch_estimate(sketch), NULL)) AS day_estimate"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS week_estimate"),
        )
        .filter("id_rows IS NOT NULL")
    )


def estimate_metric_quantiles(trips_df: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 of the raw ``QUANTILE_METRICS`` per pickup zone."""
    summaries_sql = struct_array_sql(
        f"""'{name}' AS metric, count({name}) AS value_count,
            kll_sketch_agg_double({name}, {QUANTILE_SKETCH_SIZE}) AS sketch"""
        for name in QUANTILE_METRICS
    )
    merged_sketch_sql = f"kll_merge_agg_double(sketch, {QUANTILE_SKETCH_SIZE})"
    return (
        nan_as_null(trips_df)
        .select("pulocationid", *QUANTILE_METRICS, _merge_salt(trips_df))
        .groupBy("pulocationid", "lane")
        .agg(expr(summaries_sql).alias("summaries"))
        .select("pulocationid", inline("summaries"))
        .filter("value_count > 0")
        .groupBy("pulocationid", "metric")
        .agg(
            expr("sum(value_count) AS value_count"),
            expr(
                f"kll_sketch_get_quantile_double({merged_sketch_sql}, array(0.5D, 0.95D, 0.99D)) AS q"
            ),
        )
        .selectExpr("* EXCEPT (q)", "q[0] AS p50", "q[1] AS p95", "q[2] AS p99")
    )


def estimate_heavy_routes(trips_df: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return routes estimated to carry at least ``min_share`` of the trips with non-null zones."""
    routes_df = trips_df.filter("pulocationid IS NOT NULL AND dolocationid IS NOT NULL")
    route_key_sql = "concat_ws(' ', pulocationid, dolocationid)"
    partial_sketches_df = routes_df.groupBy(_merge_salt(trips_df)).agg(
        count("*").alias("trips"),
        expr(
            f"approx_top_k_accumulate({route_key_sql}, {MAX_TRACKED_ROUTES}) AS sketch"
        ),
    )
    merged_sketch_sql = f"approx_top_k_combine(sketch, {MAX_TRACKED_ROUTES})"
    # Group by a constant so that empty input yields no rows; the sketch merge cannot handle it.
    top_routes_df = partial_sketches_df.groupBy(lit(True)).agg(
        F.sum("trips").alias("trips"),
        expr(
            f"approx_top_k_estimate({merged_sketch_sql}, {MAX_TRACKED_ROUTES}) AS items"
        ),
    )
    return (
        top_routes_df.select("trips", inline("items"))
        .filter(col("count") >= min_share * col("trips"))
        .selectExpr(
            "BIGINT(split_part(item, ' ', 1)) AS pulocationid",
            "BIGINT(split_part(item, ' ', 2)) AS dolocationid",
            "count AS trips_estimate",
        )
    )
