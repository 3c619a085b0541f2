"""Publish numbered trips to a topic and record the delivery status of each message."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, format_string, lit, octet_length, when

from meterline.functions.payload import encode_payload
from meterline.sources.delivery_log import DeliveryLog
from meterline.sources.topics import PublishBatch, Topic

log = logging.getLogger(__name__)


def trip_messages(trips_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Encode numbered trips as ``msg_key`` and ``msg_value``, keeping their source file and row."""
    return trips_df.select(
        "trip_id",
        "source_file",
        "source_row",
        *extra_columns,
        col("trip_id").cast("string").alias("msg_key"),
        encode_payload().alias("msg_value"),
    )


def with_rejection_reason(messages_df: DataFrame, topic: Topic) -> DataFrame:
    """Add ``payload_bytes`` and ``refusal``, the reason the topic would reject a message, or null.

    Size is checked up front because one oversized message would otherwise fail the whole write.
    """
    size = octet_length("msg_value")
    limit = lit(topic.max_message_bytes).cast("int")
    reason = format_string("Message too large: %d bytes, the limit is %d", size, limit)
    return messages_df.withColumns(
        {"payload_bytes": size, "refusal": when(size > limit, reason)}
    )


def publish_messages(
    messages_df: DataFrame,
    batch: PublishBatch,
    topic: Topic,
    delivery_log: DeliveryLog | None,
) -> PublishBatch:
    """Publish the messages whose ``refusal`` is null and return the confirmed part of ``batch``.

    Every message's outcome is recorded in ``delivery_log``, if given, even when the write fails.
    """
    accepted_batch = batch
    accepted_df = messages_df.filter("refusal IS NULL").drop("refusal", "payload_bytes")
    if topic.max_message_bytes is not None:
        accepted_count, last_id = accepted_df.agg(count("*"), F.max("trip_id")).first()
        accepted_batch = replace(
            batch, count=accepted_count, last_id=last_id or batch.first_id - 1
        )
    if rejected_count := batch.count - accepted_batch.count:
        log.warning(
            "%d of %d sends failed: the messages are too large",
            rejected_count,
            batch.count,
        )

    error_text = "The message did not arrive"
    try:
        if accepted_batch.count:
            topic.publish(accepted_df, accepted_batch)
    except Exception as error:
        error_text = f"{type(error).__name__}: {error}".splitlines()[0]
        raise
    finally:
        if delivery_log:
            delivered_df = topic.arrivals(messages_df.sparkSession, accepted_batch)
            delivery_log.record(messages_df, accepted_batch, delivered_df, error_text)
    return accepted_batch
