"""Entry points that run the replay jobs and reports on the tables in a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc
from pyspark.sql.types import StructType

from meterline.functions.payload import parse_message_key
from meterline.plans.replay import deliveries, preview
from meterline.plans.replay.job import BatchRejectedError, run_replay
from meterline.plans.replay.resend import resend_lost_trips
from meterline.plans.replay.round_trip import check_round_trip
from meterline.schemas import (
    BIGINT,
    BYTES,
    DELIVERY_REPORT_SCHEMA,
    HISTORY_SCHEMA,
    INT,
    TEXT,
    layout,
)
from meterline.sources import files
from meterline.sources.delivery_log import DeliveryLog
from meterline.sources.progress import load_progress
from meterline.sources.scratch import new_scratch_path
from meterline.sources.tables import read_parquet, read_table, repartition_for_json
from meterline.sources.topics import FolderTopic

log = logging.getLogger(__name__)

_PUBLISHED_SCHEMA = layout(
    trip_id=BIGINT,
    batch_no=BIGINT,
    source_file=TEXT,
    source_row=BIGINT,
    msg_key=BYTES,
    msg_value=BYTES,
)
_RESENT_SCHEMA = layout(
    trip_id=BIGINT,
    source_file=TEXT,
    source_row=BIGINT,
    failed_attempts=BIGINT,
    msg_key=BYTES,
    msg_value=BYTES,
)


def replay_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full history to a ``FolderTopic`` and return the published messages."""
    return _replay_to_folder_topic(spark, data_dir, saved_state=None)


def replay_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the replay from the latest saved state and return the newly published messages."""
    latest_state = (
        read_table(spark, data_dir, "replay_states").orderBy(desc("run_id")).first()
    )
    return _replay_to_folder_topic(
        spark, data_dir, latest_state.state_json if latest_state else None
    )


def replay_batch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the batches a full replay would send, with their id ranges and remaining counts."""
    return preview.plan_batches(read_table(spark, data_dir, "trip_history"))


def replay_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten replay messages with their source values, for manual inspection."""
    return preview.preview_messages(read_table(spark, data_dir, "trip_history"))


def replay_next_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next batch to send and the remaining count for each saved state."""
    states_df = read_table(spark, data_dir, "replay_states")
    return deliveries.plan_next_batches(
        states_df, read_table(spark, data_dir, "trip_history")
    )


def replay_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count confirmed and failed sends per batch, with the progress that skips no failed trip."""
    return deliveries.summarize_batches(read_table(spark, data_dir, "delivery_reports"))


def replay_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals per run, including the number of confirmed trips a restart would resend."""
    reports_df = read_table(spark, data_dir, "delivery_reports")
    return deliveries.summarize_runs(
        reports_df, read_table(spark, data_dir, "replay_states")
    )


def replay_send_outcomes(
    spark: SparkSession, data_dir: str, max_message_bytes: int = 1000
) -> DataFrame:
    """Replay the history to a topic with a message size limit and return each send's outcome."""
    work_dir = new_scratch_path(spark, "replay")
    topic = FolderTopic(f"{work_dir}/topic", max_message_bytes=max_message_bytes)
    progress_path = f"{work_dir}/progress.json"
    delivery_log = DeliveryLog(spark, f"{work_dir}/reports")
    history_df = read_table(spark, data_dir, "trip_history")
    try:
        run_replay(history_df, topic, progress_path, deliveries=delivery_log)
    except BatchRejectedError as error:
        log.error("%s", error)
    log_schema = StructType([*DELIVERY_REPORT_SCHEMA, *layout(payload_bytes=INT)])
    reports_df = read_parquet(spark, log_schema, delivery_log.path).withColumn(
        "trip_id", parse_message_key("msg_key")
    )
    # Only the last batch can have no confirmed sends, in which case the saved progress is unchanged.
    max_confirmed_id_expr = (
        "max(IF(error_text IS NULL, trip_id, NULL)) OVER (PARTITION BY batch_no)"
    )
    return reports_df.selectExpr(
        "trip_id",
        "batch_no",
        "payload_bytes",
        "error_text IS NULL AS confirmed",
        "error_text",
        "kafka_partition",
        "kafka_offset",
        f"coalesce({max_confirmed_id_expr}, {load_progress(spark, progress_path).trip_id}) AS saved_id",
    )


def replay_resend_lost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resend failed trips skipped by the saved progress to a new topic and return the messages."""
    topic = FolderTopic(new_scratch_path(spark, "resend"))
    reports_df = read_table(spark, data_dir, "delivery_reports")
    resend_lost_trips(reports_df, read_table(spark, data_dir, "trip_history"), topic)
    return _cast_messages_to_string(read_parquet(spark, _RESENT_SCHEMA, topic.path))


def payload_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every historical trip after an encode/decode round trip."""
    output_path = new_scratch_path(spark, "round-trip")
    history_df = repartition_for_json(
        read_table(spark, data_dir, "trip_history"), "source_row"
    )
    check_round_trip(history_df, output_path)
    return read_parquet(spark, HISTORY_SCHEMA, output_path)


def _replay_to_folder_topic(
    spark: SparkSession, data_dir: str, saved_state: str | None
) -> DataFrame:
    work_dir = new_scratch_path(spark, "replay")
    topic = FolderTopic(f"{work_dir}/topic")
    progress_path = f"{work_dir}/progress.json"
    if saved_state is not None:
        files.write_text(spark, progress_path, saved_state)
    run_replay(read_table(spark, data_dir, "trip_history"), topic, progress_path)
    return _cast_messages_to_string(read_parquet(spark, _PUBLISHED_SCHEMA, topic.path))


def _cast_messages_to_string(messages: DataFrame) -> DataFrame:
    string_columns = {
        name: col(name).cast("string") for name in ("msg_key", "msg_value")
    }
    return messages.withColumns(string_columns)
