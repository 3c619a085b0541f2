"""Reconciliation queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterline.plans.reconciliation import agreement, completeness, timeliness
from meterline.sources.tables import read_table
from meterline.sources.topics import open_message_topic
from meterline.sources.trip_store import read_stored_trips


def reconcile_store_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that differ between the trip store and raw table, with the differing columns."""
    raw = read_table(spark, data_dir, "raw_trips")
    return agreement.diff_store_and_raw(read_stored_trips(spark, data_dir), raw)


def reconcile_history_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ingested trips that differ from the history, with the differing columns."""
    history = read_table(spark, data_dir, "trip_history")
    return agreement.diff_history_and_raw(
        history, read_table(spark, data_dir, "raw_trips")
    )


def source_file_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each history file's trips that reached the raw table and the trip store."""
    history = read_table(spark, data_dir, "trip_history")
    raw = read_table(spark, data_dir, "raw_trips")
    return completeness.compute_file_completeness(
        history, raw, read_stored_trips(spark, data_dir)
    )


def source_file_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each history file's trips by the last stage reached, from publishing to cleaning."""
    return completeness.count_trip_statuses_by_file(
        read_table(spark, data_dir, "trip_history"),
        read_table(spark, data_dir, "delivery_reports"),
        open_message_topic(data_dir).read(spark),
        read_table(spark, data_dir, "raw_trips"),
    )


def missing_id_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of trip ids missing from the raw table."""
    return completeness.missing_ids(read_table(spark, data_dir, "raw_trips"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and oldest timestamp of messages awaiting ingestion in each partition."""
    messages = read_table(spark, data_dir, "trip_messages")
    return timeliness.compute_partition_lag(
        messages, read_table(spark, data_dir, "raw_trips")
    )


def ingest_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily ingestion latency from the topic to the raw table."""
    return timeliness.compute_daily_latency(read_table(spark, data_dir, "raw_trips"))


def message_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure out-of-order timestamps per partition to show what a watermark would drop."""
    return timeliness.count_out_of_order_messages(
        read_table(spark, data_dir, "trip_messages")
    )


def resend_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delays from a trip's first message to its resends to size the deduplication window."""
    return timeliness.compute_resend_delays(read_table(spark, data_dir, "raw_trips"))
