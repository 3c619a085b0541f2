"""Fare quality checks: refund matching and per-route outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from meterline.operators.joins import lookup_join
from meterline.operators.ordered import running_totals
from meterline.operators.percentiles import interpolate_percentile, rank_values
from meterline.schemas import ROUTE_KEY
from meterline.sources.scratch import materialize

# Columns that a refund shares with its original charge. Null values never match.
TRIP_MATCH_KEY = (
    "tpep_pickup_datetime",
    "tpep_dropoff_datetime",
    "vendorid",
    *ROUTE_KEY,
)
REFUND_JOIN_KEY = (*TRIP_MATCH_KEY, "amount")

MIN_ROUTE_TRIPS = 10
IQR_MULTIPLIER = 3
FENCE_TOLERANCE = 0.0001


def match_refunds(history_df: DataFrame) -> DataFrame:
    """Each negative fare with the charge that it refunds, or with nulls if it has none.

    Among rows equal in ``REFUND_MATCH``, the k-th refund in filing order pairs with the k-th
    charge, so no charge is used twice. Only rides with a refund are ranked, and the rank is part of
    the join key, so even a ride recorded a million times yields no more pairs than refunds.
    """
    order_cols = ["source_file", "source_row"]
    transactions_df = history_df.filter(
        "fare_amount != 0 AND NOT isnan(fare_amount)"
    ).selectExpr(
        *order_cols,
        *TRIP_MATCH_KEY,
        "abs(fare_amount) AS amount",
        "fare_amount < 0 AS is_refund",
        "1 AS entries",
    )
    refunds_df = materialize(transactions_df.filter("is_refund"))
    refund_keys_df = refunds_df.select(*REFUND_JOIN_KEY).distinct()
    charges_df = lookup_join(
        transactions_df.filter("NOT is_refund"),
        refund_keys_df,
        REFUND_JOIN_KEY,
        "left_semi",
    )
    candidates_df = refunds_df.unionByName(materialize(charges_df))
    ranked_df = running_totals(
        candidates_df, [*REFUND_JOIN_KEY, "is_refund"], order_cols, ["entries"]
    )
    pairs_df = ranked_df.groupBy(*REFUND_JOIN_KEY, "running_entries").agg(
        expr("max(IF(is_refund, source_file, NULL)) AS refund_file"),
        expr("max(IF(is_refund, source_row, NULL)) AS refund_row"),
        expr("max(IF(is_refund, NULL, source_file)) AS charge_file"),
        expr("max(IF(is_refund, NULL, source_row)) AS charge_row"),
    )
    return pairs_df.filter("refund_file IS NOT NULL").select(
        "refund_file", "refund_row", "amount", "charge_file", "charge_row"
    )


def find_fare_outliers(cleaned_df: DataFrame) -> DataFrame:
    """Return trips whose fare is more than ``IQR_MULTIPLIER`` IQRs outside the route's quartiles.

    Quartiles are exact. Routes with fewer than ``MIN_ROUTE_TRIPS`` trips are skipped because the
    sample is too small.
    """
    fares_df = materialize(cleaned_df.select("trip_id", *ROUTE_KEY, "fare_amount"))
    quartiles_df = (
        rank_values(fares_df, ROUTE_KEY, "fare_amount")
        .filter(f"total_rows >= {MIN_ROUTE_TRIPS}")
        .groupBy(*ROUTE_KEY)
        .agg(
            interpolate_percentile("fare_amount", 0.25).alias("q1"),
            interpolate_percentile("fare_amount", 0.75).alias("q3"),
        )
    )
    margin_sql = f"{IQR_MULTIPLIER} * (q3 - q1)"
    excess_sql = (
        f"greatest(q1 - {margin_sql} - fare_amount, fare_amount - (q3 + {margin_sql}))"
    )
    return (
        lookup_join(fares_df, quartiles_df, ROUTE_KEY)
        .filter(f"nanvl({excess_sql}, 0D) > {FENCE_TOLERANCE}D")
        .select(*fares_df.columns, "q1", "q3")
    )
