"""Streaming jobs that process all messages in a data directory and return their final table."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from meterline.functions.payload import parse_message_key
from meterline.plans.cleaning.job import AllRowsRejectedError, run_cleaning
from meterline.plans.replay.numbering import TripNumbering
from meterline.plans.replay.resend import resend_lost_trips
from meterline.schemas import (
    CLEANED_SCHEMA,
    DECODED_SCHEMA,
    INGESTION_ORDER,
    RAW_SCHEMA,
    SEND_ORDER,
)
from meterline.sources.delivery_log import DeliveryLog
from meterline.sources.scratch import materialize, new_scratch_path
from meterline.sources.tables import (
    empty_dataframe,
    read_parquet,
    read_table,
    table_path,
)
from meterline.sources.topics import (
    FolderTopic,
    create_continuation_topic,
    open_message_topic,
)
from meterline.sources.trip_store import FolderTripStore, read_stored_trips
from meterline.streaming import end_to_end, ingest, recovery, refine
from meterline.streaming.delivery_match import DeliveryMatch
from meterline.streaming.district_totals import DistrictTotals
from meterline.streaming.offset_gaps import OffsetGaps
from meterline.streaming.runner import LiveTable
from meterline.streaming.versions import TripVersions
from meterline.streaming.windows import RejectAlerts, SendSessions, ZoneWindows

log = logging.getLogger(__name__)


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the messages that pass validation and return the resulting raw table."""
    raw_path, checkpoint = _new_scratch_paths(spark, "raw", "checkpoint")
    ingest.run_ingest(spark, open_message_topic(data_dir), raw_path, checkpoint)
    return read_parquet(spark, DECODED_SCHEMA, raw_path)


def stream_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ingested rows per partition and day after stopping and restarting ingestion."""
    messages = read_table(spark, data_dir, "trip_messages")
    raw_df = recovery.run_ingest_with_restart(
        spark, messages, new_scratch_path(spark, "restart")
    )
    return recovery.summarize_ingested_rows(raw_df)


def ingest_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages quarantined during ingestion, with their rejection reasons."""
    raw_path, quarantine_path, checkpoint = _new_scratch_paths(
        spark, "raw", "quarantine", "checkpoint"
    )
    ingest.run_ingest(
        spark,
        open_message_topic(data_dir),
        raw_path,
        checkpoint,
        quarantine_path=quarantine_path,
    )
    return _read_quarantine(spark, quarantine_path)


def stream_progress_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the ingest progress log of rows read, written and dropped per batch."""
    raw_path, progress_path, checkpoint = _new_scratch_paths(
        spark, "raw", "progress", "checkpoint"
    )
    ingest.run_ingest(
        spark,
        open_message_topic(data_dir),
        raw_path,
        checkpoint,
        progress_path=progress_path,
    )
    return ingest.summarize_progress(
        read_parquet(spark, ingest.PROGRESS_LOG_SCHEMA, progress_path)
    )


def store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert each new trip from the topic once into a copy of the trip store and return it."""
    store_path, quarantine_path, checkpoint = _new_scratch_paths(
        spark, "store", "refused", "checkpoint"
    )
    store = FolderTripStore(spark, store_path)
    store.put(read_stored_trips(spark, data_dir))
    ingest.run_store_load(
        spark, open_message_topic(data_dir), store, quarantine_path, checkpoint
    )
    return store.read()


def store_refusals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages quarantined while loading the trip store, with their rejection reasons."""
    store_path, quarantine_path, checkpoint = _new_scratch_paths(
        spark, "store", "refused", "checkpoint"
    )
    store = FolderTripStore(spark, store_path)
    ingest.run_store_load(
        spark, open_message_topic(data_dir), store, quarantine_path, checkpoint
    )
    return _read_quarantine(spark, quarantine_path)


def topic_to_both_sinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one stream to both the raw table and the trip store, then reconcile them by trip."""
    raw_path, store_path, checkpoint = _new_scratch_paths(
        spark, "raw", "store", "checkpoint"
    )
    store = FolderTripStore(spark, store_path)
    ingest.run_ingest(
        spark, open_message_topic(data_dir), raw_path, checkpoint, store=store
    )
    return ingest.reconcile_sinks(
        read_parquet(spark, RAW_SCHEMA, raw_path), store.read()
    )


def history_to_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the trip history through replay, ingestion and cleaning, and return the cleaned trips."""
    work_path, cleaned_path = _new_scratch_paths(spark, "stages", "cleaned")
    history = read_table(spark, data_dir, "trip_history")
    job = partial(end_to_end.run_all_stages, history, work_path)
    return _run_cleaning_job(spark, job, cleaned_path).drop(*INGESTION_ORDER)


def replay_start_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages, rerun them from scratch, and count rows per run, source file and output."""
    work_path, cleaned_path = _new_scratch_paths(spark, "stages", "cleaned")
    history = read_table(spark, data_dir, "trip_history")
    numbering = TripNumbering(history)
    run_stages = partial(
        end_to_end.run_all_stages, history, work_path, numbering=numbering
    )

    def run_replay(replay_no: int) -> DataFrame:
        cleaned_df = _run_cleaning_job(
            spark, partial(run_stages, start_over=replay_no > 1), cleaned_path
        )
        messages = FolderTopic(f"{work_path}/topic").read(spark)
        counts = end_to_end.count_rows_by_file(
            numbering,
            topic_messages=messages.withColumn("trip_id", parse_message_key("msg_key")),
            raw_rows=read_parquet(spark, RAW_SCHEMA, f"{work_path}/raw"),
            cleaned_rows=cleaned_df,
        )
        return materialize(counts.select(lit(replay_no).alias("replay_no"), "*"))

    return run_replay(1).union(run_replay(2))


def recover_lost_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend and ingest lost trips, clean the full raw table, and return each resend's outcome."""
    topic_path, reports_path, raw_path, checkpoint, cleaned_path = _new_scratch_paths(
        spark, "topic", "reports", "raw", "checkpoint", "cleaned"
    )
    load_table = partial(read_table, spark, data_dir)
    used_offsets = (
        load_table("trip_messages")
        .select(*SEND_ORDER)
        .union(load_table("raw_trips").select(*SEND_ORDER))
    )
    topic = create_continuation_topic(topic_path, used_offsets)
    delivery_log = DeliveryLog(spark, reports_path)
    resend_lost_trips(
        load_table("delivery_reports"), load_table("trip_history"), topic, delivery_log
    )
    ingest.run_ingest(spark, topic, raw_path, checkpoint)
    job = partial(run_cleaning, spark, [table_path(data_dir, "raw_trips"), raw_path])
    cleaned_df = _run_cleaning_job(spark, job, cleaned_path)
    return end_to_end.classify_resend_outcomes(
        topic.read(spark),
        read_parquet(spark, RAW_SCHEMA, raw_path),
        load_table("raw_trips"),
        cleaned_df,
    )


def stream_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, repair and enrich trips as they arrive, without waiting for the batch job."""
    cleaned_path, checkpoint = _new_scratch_paths(spark, "cleaned", "checkpoint")
    refine.run_stream_cleaning(
        spark, open_message_topic(data_dir), cleaned_path, checkpoint
    )
    return read_parquet(spark, refine.STREAM_CLEANED_SCHEMA, cleaned_path)


def stream_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic by trip ID, since replays can resend a trip."""
    trips_path, checkpoint = _new_scratch_paths(spark, "trips", "checkpoint")
    refine.run_dedup(spark, open_message_topic(data_dir), trips_path, checkpoint)
    return read_parquet(spark, DECODED_SCHEMA, trips_path)


def stream_zone_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate demand and fares per pickup zone over one-hour sliding windows."""
    return _build_live_table(spark, data_dir, partial(ZoneWindows, spark))


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected messages per ten-minute window and flag high rejection rates."""
    return _build_live_table(spark, data_dir, partial(RejectAlerts, spark))


def stream_send_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each partition's messages into sessions separated by inactivity gaps."""
    return _build_live_table(spark, data_dir, partial(SendSessions, spark))


def stream_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges in each partition."""
    return _build_live_table(spark, data_dir, partial(OffsetGaps, spark))


def stream_district_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running trip and fare totals per day and district, applying resent corrections."""
    zones = read_table(spark, data_dir, "taxi_zones")
    return _build_live_table(spark, data_dir, partial(DistrictTotals, zones))


def stream_delivery_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per replay batch, confirmed sends that are missing and failed sends that arrived."""
    reports_path = table_path(data_dir, "delivery_reports")
    return _build_live_table(
        spark, data_dir, partial(DeliveryMatch, spark, reports_path)
    )


def trip_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each trip with its validity interval, for auditing corrections."""
    return _build_live_table(spark, data_dir, partial(TripVersions, spark))


def _run_cleaning_job(
    spark: SparkSession, job: Callable[[str], object], cleaned_path: str
) -> DataFrame:
    """Run ``job`` and read ``cleaned_path``; return an empty DataFrame if all rows are rejected."""
    try:
        job(cleaned_path)
    except AllRowsRejectedError as error:
        log.error("%s", error)
        return empty_dataframe(spark, CLEANED_SCHEMA)
    return read_parquet(spark, CLEANED_SCHEMA, cleaned_path)


def _build_live_table(
    spark: SparkSession, data_dir: str, open_at: Callable[[str], LiveTable]
) -> DataFrame:
    """Stream all messages in the data directory into a new live table and return its contents."""
    path, checkpoint = _new_scratch_paths(spark, "table", "checkpoint")
    table = open_at(path)
    table.follow(open_message_topic(data_dir), checkpoint)
    return table.read()


def _new_scratch_paths(spark: SparkSession, *names: str) -> list[str]:
    work_path = new_scratch_path(spark, "stream")
    return [f"{work_path}/{name}" for name in names]


def _read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, ingest.QUARANTINE_SCHEMA, path).selectExpr(
        "kafka_partition",
        "kafka_offset",
        "kafka_timestamp",
        "reason",
        "trip_id",
        "length(msg_value) AS payload_bytes",
    )
