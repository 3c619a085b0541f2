"""Resend lost trips: failed sends that the replay's saved progress has already moved past."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from meterline.operators.joins import lookup_join_with_count
from meterline.operators.ordered import running_totals
from meterline.plans.replay.deliveries import find_lost_trips
from meterline.plans.replay.job import BATCH_SIZE
from meterline.plans.replay.numbering import TripNumbering
from meterline.plans.replay.sending import (
    publish_messages,
    trip_messages,
    with_rejection_reason,
)
from meterline.sources.delivery_log import DeliveryLog
from meterline.sources.scratch import cached, materialize
from meterline.sources.topics import PublishBatch, Topic


def resend_lost_trips(
    reports_df: DataFrame,
    history_df: DataFrame,
    topic: Topic,
    delivery_log: DeliveryLog | None = None,
) -> int:
    """Publish the lost trips and return the confirmed count, leaving the saved progress unchanged.

    If ``delivery_log`` appends to the directory behind ``reports_df``, a rerun finds no lost trips.
    Ids are assigned using only ``source_file`` and ``source_row``; the trip columns are then joined
    in for just the lost rows.
    """
    topic.create(history_df.sparkSession)
    join_keys = ["source_file", "source_row"]
    numbered_df = TripNumbering(history_df.select(*join_keys)).rows()
    lost_df = materialize(
        numbered_df.join(find_lost_trips(reports_df), "trip_id").withColumn(
            "sends", lit(1)
        )
    )
    first_id, last_id, lost_count = lost_df.agg(
        F.min("trip_id"), F.max("trip_id"), count("*")
    ).first()
    if not lost_count:
        return 0
    batched_df = running_totals(lost_df, [], ["trip_id"], ["sends"]).withColumn(
        "batch_no", expr(f"(running_sends - 1) DIV {BATCH_SIZE} + 1")
    )
    trips_df = lookup_join_with_count(history_df, batched_df, lost_count, join_keys)
    with cached(
        with_rejection_reason(
            trip_messages(trips_df, "failed_attempts", "batch_no"), topic
        )
    ) as messages_df:
        batch = PublishBatch(first_id, last_id, lost_count, is_resend=True)
        return publish_messages(messages_df, batch, topic, delivery_log).count
