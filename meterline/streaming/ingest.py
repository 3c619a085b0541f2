"""Streaming consumers that load the topic into the raw directory and the trip store."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StructType

from meterline.functions.payload import decode_payloads
from meterline.functions.times import utc_now
from meterline.operators.ranking import first_row_per_key
from meterline.plans.messages import gate
from meterline.schemas import BIGINT, MESSAGE_SCHEMA, SEND_ORDER, TEXT, TIME, layout
from meterline.sources import files
from meterline.sources.topics import Topic
from meterline.sources.trip_store import TripStore
from meterline.streaming.runner import (
    Sink,
    append_batch,
    wrap_sinks_with_decoder,
    folder_sink,
    run_stream,
)

log = logging.getLogger(__name__)

# Quarantined messages retain all Kafka columns, so the directory can be read back as a topic.
QUARANTINE_SCHEMA = StructType([*MESSAGE_SCHEMA, *layout(reason=TEXT, trip_id=BIGINT)])
PROGRESS_LOG_SCHEMA = layout(
    batch_id=BIGINT,
    logged_at=TIME,
    input_rows=BIGINT,
    written_rows=BIGINT,
    dropped_rows=BIGINT,
)
PREVIEW_ROWS = 3
PREVIEW_COLUMNS = ("trip_id", "passenger_count", "ratecodeid", "payment_type")


def run_ingest(
    spark: SparkSession,
    topic: Topic,
    raw_path: str,
    checkpoint: str,
    interval: str | None = None,
    quarantine_path: str | None = None,
    progress_path: str | None = None,
    store: TripStore | None = None,
    preview: bool = False,
) -> None:
    """Append valid messages to ``raw_path`` as typed rows in Snappy-compressed Parquet.

    Each decoded batch can also feed a quarantine directory of dropped messages and their reasons, a
    progress log with one record per batch, and the trip store. ``preview`` logs three messages per
    batch.
    """
    sinks = [folder_sink(spark, raw_path, _select_valid_rows)]
    if quarantine_path:
        sinks.append(folder_sink(spark, quarantine_path, _select_quarantined_rows))
    if progress_path:
        sinks.append(_progress_sink(spark, progress_path))
    if store:
        sinks.append(_store_sink(store))
    if preview:
        sinks.append(_log_preview)

    def decode_and_validate(messages: DataFrame) -> DataFrame:
        validated_df = decode_payloads(messages).withColumn(
            "reason", gate.drop_reason()
        )
        return validated_df if preview else _drop_valid_payloads(validated_df)

    run_stream(
        topic.stream(spark),
        wrap_sinks_with_decoder(topic, decode_and_validate, *sinks),
        checkpoint,
        "ingest",
        interval,
    )


def run_store_load(
    spark: SparkSession,
    topic: Topic,
    store: TripStore,
    refused_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Insert new trips from the topic into the trip store, creating the store if needed.

    Each trip takes the values of its earliest message, regardless of which batch contains it.
    Messages that fail the store's validation go to ``refused_path`` without blocking the stream.
    """

    def decode_and_validate(messages: DataFrame) -> DataFrame:
        return _drop_valid_payloads(
            decode_payloads(messages).withColumn(
                "reason", gate.store_rejection_reason()
            )
        )

    sinks = wrap_sinks_with_decoder(
        topic,
        decode_and_validate,
        _store_sink(store),
        folder_sink(spark, refused_path, _select_quarantined_rows),
    )
    run_stream(topic.stream(spark), sinks, checkpoint, "store load", interval)


def summarize_progress(progress_log: DataFrame) -> DataFrame:
    """Aggregate the ingest progress log into a single row of totals."""
    count_columns = ("input_rows", "written_rows", "dropped_rows")
    return progress_log.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in count_columns),
        "count_if(input_rows > 0) AS batches",
    )


def reconcile_sinks(raw: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the raw row count and the stored fare for each trip in either sink."""
    raw_counts = raw.groupBy("trip_id").agg(count("*").alias("raw_rows"))
    store_fares = stored.selectExpr(
        "trip_id", "true AS in_store", "fare_amount AS store_fare"
    )
    return raw_counts.join(store_fares, "trip_id", "full").fillna(
        {"raw_rows": 0, "in_store": False}
    )


def _drop_valid_payloads(judged: DataFrame) -> DataFrame:
    """Null out valid messages' bytes to shrink the cached batch; only the quarantine needs them."""
    return judged.withColumns(
        {
            name: expr(f"IF(reason IS NULL, NULL, {name})")
            for name in ("msg_key", "msg_value")
        }
    )


def _select_valid_rows(judged: DataFrame) -> DataFrame:
    return gate.with_ingestion_time(judged.filter("reason IS NULL"))


def _select_quarantined_rows(judged: DataFrame) -> DataFrame:
    return judged.filter("reason IS NOT NULL").selectExpr(*QUARANTINE_SCHEMA.names)


def _store_sink(store: TripStore) -> Sink:
    store.create_if_missing()

    def insert_batch(decoded: DataFrame, _batch_id: int) -> None:
        store.insert_first(
            first_row_per_key(gate.to_store_rows(decoded), ["trip_id"], SEND_ORDER)
        )

    return insert_batch


def _progress_sink(spark: SparkSession, folder: str) -> Sink:
    """Build a sink that records row counts exactly once per batch, which a listener cannot do."""
    files.make_directory(spark, folder)

    def write_progress(judged: DataFrame, batch_id: int) -> None:
        counts = judged.selectExpr(
            f"{batch_id}L AS batch_id",
            "count(*) AS input_rows",
            "count_if(reason IS NULL) AS written_rows",
            "count(reason) AS dropped_rows",
        )
        append_batch(counts.withColumn("logged_at", utc_now()), folder, batch_id)

    return write_progress


def _log_preview(decoded: DataFrame, batch_id: int) -> None:
    preview_df = decoded.selectExpr(
        *PREVIEW_COLUMNS, "CAST(msg_value AS STRING) AS payload"
    )
    for row in preview_df.take(PREVIEW_ROWS):
        log.info("Batch %d: %s", batch_id, row.asDict())
