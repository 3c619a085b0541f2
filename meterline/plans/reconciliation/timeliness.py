"""Timeliness metrics: consumer lag, ingestion latency, out-of-order messages and resend delays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, lit, struct

from meterline.functions.times import MICROS_PER_SECOND, microseconds_between
from meterline.operators.joins import lookup_join, lookup_join_with_count
from meterline.operators.ordered import with_previous
from meterline.operators.percentiles import interpolate_percentile, rank_values
from meterline.operators.ranking import first_row_per_key
from meterline.schemas import MESSAGE_KEY, SEND_ORDER
from meterline.sources.scratch import materialize

# Candidate watermark delay thresholds.
DELAY_THRESHOLDS = {
    "minute": "1 MINUTE",
    "hour": "1 HOUR",
    "day": "1 DAY",
    "week": "7 DAYS",
}


def compute_partition_lag(messages: DataFrame, raw: DataFrame) -> DataFrame:
    """Count the messages above the highest ingested offset for each partition in either table."""
    ingested_offsets = materialize(
        raw.groupBy("kafka_partition").agg(F.max("kafka_offset").alias("landed_offset"))
    )
    is_pending = "landed_offset IS NULL OR kafka_offset > landed_offset"
    message_offsets = messages.select(*SEND_ORDER)
    return (
        lookup_join_with_count(
            message_offsets,
            ingested_offsets,
            ingested_offsets.count(),
            ["kafka_partition"],
            "left",
        )
        # Keep a row for partitions whose messages have all expired.
        .unionByName(ingested_offsets, allowMissingColumns=True)
        .groupBy("kafka_partition")
        .agg(
            expr("count(kafka_offset) AS messages"),
            expr("min(kafka_offset) AS first_offset"),
            expr("max(kafka_offset) AS last_offset"),
            expr("max(landed_offset) AS landed_offset"),
            expr(f"count_if({is_pending}) AS waiting"),
            expr(f"min(IF({is_pending}, kafka_timestamp, NULL)) AS oldest_waiting"),
        )
    )


def compute_daily_latency(raw: DataFrame) -> DataFrame:
    """Compute exact percentiles of the seconds to a message's first ingestion, per message date."""
    latency_seconds = (
        microseconds_between("kafka_timestamp", "ingestion_time") / MICROS_PER_SECOND
    )
    latencies = first_row_per_key(raw, MESSAGE_KEY, ["ingestion_time"]).select(
        expr("DATE(kafka_timestamp) AS message_date"), latency_seconds.alias("delay")
    )
    return (
        rank_values(latencies, ["message_date"], "delay")
        .groupBy("message_date")
        .agg(
            F.sum("rows").alias("messages"),
            interpolate_percentile("delay", 0.5).alias("p50_seconds"),
            interpolate_percentile("delay", 0.95).alias("p95_seconds"),
            F.max("delay").alias("max_seconds"),
        )
    )


def count_out_of_order_messages(messages: DataFrame) -> DataFrame:
    """Count messages timestamped before one at a lower offset, with their lateness, per partition.

    ``over_<threshold>`` counts the messages that a watermark with that delay could drop as late.
    """
    message_offsets = messages.select(*SEND_ORDER)
    ordered = with_previous(
        message_offsets, ["kafka_partition"], ["kafka_offset"], ["kafka_timestamp"]
    )
    return ordered.groupBy("kafka_partition").agg(
        count("*").alias("messages"),
        expr("count_if(kafka_timestamp < previous_kafka_timestamp) AS out_of_order"),
        *_delay_aggregates("kafka_timestamp", "previous_kafka_timestamp"),
    )


def compute_resend_delays(raw: DataFrame) -> DataFrame:
    """Count resends per message date by the time elapsed since the trip's first message.

    ``over_<threshold>`` counts the resends that a deduplication window of that length would miss.
    """
    sends = materialize(
        raw.filter("trip_id IS NOT NULL").select("trip_id", *SEND_ORDER).distinct()
    )
    send_order = struct(*SEND_ORDER)
    resent_trips = (
        sends.groupBy("trip_id")
        .agg(F.min(send_order).alias("first_send"), count("*").alias("sends"))
        .filter("sends > 1")
    )
    resends = lookup_join(sends, resent_trips, ["trip_id"]).filter(
        send_order > col("first_send")
    )
    return resends.groupBy(expr("DATE(kafka_timestamp) AS message_date")).agg(
        count("*").alias("resends"),
        *_delay_aggregates("first_send.kafka_timestamp", "kafka_timestamp"),
    )


def _delay_aggregates(start_col: str, end_col: str) -> list[Column]:
    """Build aggregates for the count of delays over each of ``DELAY_THRESHOLDS`` and the maximum."""
    max_delay = (
        F.max(greatest(microseconds_between(start_col, end_col), lit(0)))
        / MICROS_PER_SECOND
    )
    counts = (
        expr(f"count_if({end_col} - {start_col} > INTERVAL {threshold}) AS over_{name}")
        for name, threshold in DELAY_THRESHOLDS.items()
    )
    return [*counts, max_delay.alias("max_seconds")]
