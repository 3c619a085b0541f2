"""Delivery log for a replay run, in the schema that the delivery report and matching jobs read."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    greatest,
    lit,
    timestamp_millis,
    when,
)

from meterline.functions.times import to_utc_ntz, utc_now
from meterline.operators.ranking import first_row_per_key
from meterline.schemas import MESSAGE_KEY, SEND_ORDER
from meterline.sources import files
from meterline.sources.topics import PublishBatch


class DeliveryLog:
    """Appends one report per send to ``path``. The run id is its start time in epoch microseconds."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.run_id = time.time_ns() // 1000
        files.make_directory(spark, path)

    def record(
        self,
        messages_df: DataFrame,
        batch: PublishBatch,
        delivered_df: DataFrame,
        default_error: str,
    ) -> None:
        """Append a delivery report for each message, confirming those found in ``delivered_df``.

        Confirmed messages get the timestamp, partition and offset of their latest delivery. Failed
        messages get their ``refusal`` as the error text, falling back to ``default_error``. Every
        report includes ``payload_bytes``.
        """
        latest_df = first_row_per_key(
            delivered_df, ["msg_key"], [desc(name) for name in SEND_ORDER]
        )
        keyed_df = messages_df.withColumn("msg_key", col("msg_key").cast("binary"))
        batch_started_at = to_utc_ntz(timestamp_millis(lit(batch.begun_at_ms)))
        has_failed = col("kafka_offset").isNull()
        reports_df = keyed_df.join(
            latest_df.select("msg_key", *SEND_ORDER), "msg_key", "left"
        ).select(
            lit(self.run_id).alias("run_id"),
            "batch_no",
            "msg_key",
            coalesce("kafka_timestamp", batch_started_at).alias("sent_at"),
            greatest("kafka_timestamp", utc_now()).alias("reported_at"),
            when(has_failed, coalesce("refusal", lit(default_error))).alias(
                "error_text"
            ),
            *MESSAGE_KEY,
            "payload_bytes",
        )
        files.append_idempotent(reports_df, self.path, f"{self.run_id}-{batch.label}")
