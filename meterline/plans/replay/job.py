"""Resumable replay job that publishes the trip history as keyed JSON messages."""

import logging
from contextlib import nullcontext
from dataclasses import dataclass
from time import sleep

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterline.errors import JobError
from meterline.interrupts import deferred_interrupt
from meterline.plans.replay.numbering import TripNumbering
from meterline.plans.replay.sending import (
    publish_messages,
    trip_messages,
    with_rejection_reason,
)
from meterline.sources.delivery_log import DeliveryLog
from meterline.sources.progress import ReplayProgress, load_progress, save_progress
from meterline.sources.scratch import cached
from meterline.sources.topics import PublishBatch, Topic

log = logging.getLogger(__name__)

BATCH_SIZE = 50
# Default checkpoint interval, in trips per core.
TRIPS_PER_CORE = 2_000_000


class BatchRejectedError(JobError):
    """The topic rejected an entire batch, which aborts the run. Earlier progress is saved."""


@dataclass(frozen=True)
class ReplayReport:
    """Send counts for one run and the overall replay progress after it."""

    records_sent: int
    batches: int
    last_trip_id: int
    remaining: int


def run_replay(
    history: DataFrame,
    topic: Topic,
    progress_path: str,
    batch_size: int = BATCH_SIZE,
    batches_per_commit: int | None = None,
    stop_after_batches: int | None = None,
    pause_seconds: float = 0,
    deliveries: DeliveryLog | None = None,
    start_over: bool = False,
    numbering: TripNumbering | None = None,
) -> ReplayReport:
    """Publish the trips after the checkpointed id. A completed replay sends nothing.

    Each run numbers its batches from 1. Multiple batches are published in one parallel write, and
    progress is checkpointed only after every message in that write is confirmed. A failed write
    raises an error, and an interrupt stops the run once the in-flight write is checkpointed.
    An oversized message fails individually, unless every message in its batch is oversized.

    Rows may be appended to the history between runs. If the checkpointed id now maps to a different
    source row, the run fails. ``start_over`` resets the checkpoint and resends every trip.

    By default the replay is unthrottled. To feed a live topic at a steady rate, publish one batch
    per commit and pause between commits. The result of each send is logged to ``deliveries``.
    Pass a precomputed ``numbering`` for this history to avoid an extra scan.
    """
    spark = history.sparkSession
    if batch_size < 1 or (batches_per_commit is not None and batches_per_commit < 1):
        raise ValueError("batch_size and batches_per_commit must be positive")
    default_commit_size = TRIPS_PER_CORE * spark.sparkContext.defaultParallelism
    trips_per_commit = batch_size * (
        batches_per_commit or max(default_commit_size // batch_size, 1)
    )

    topic.create(spark)
    numbering = numbering or TripNumbering(history)
    if start_over:
        save_progress(spark, progress_path, ReplayProgress())
        topic.start_over(spark)
    start_id = _find_resume_id(spark, numbering, topic, progress_path)
    end_id = numbering.trips
    if stop_after_batches is not None:
        end_id = min(end_id, start_id + stop_after_batches * batch_size)
    batch_no = batch_number(start_id, batch_size)
    should_cache = deliveries is not None or topic.max_message_bytes is not None

    last_id = start_id
    saved_id = start_id
    confirmed_count = 0
    with deferred_interrupt() as is_interrupted:
        while last_id < end_id and not is_interrupted():
            first_id, last_id = last_id + 1, min(last_id + trips_per_commit, end_id)
            trips = numbering.rows(first_id, last_id).withColumn("batch_no", batch_no)
            messages = with_rejection_reason(trip_messages(trips, "batch_no"), topic)
            with cached(messages) if should_cache else nullcontext():
                if rejected_batch := _find_first_rejected_batch(messages, topic):
                    last_id = min(last_id, start_id + rejected_batch * batch_size)
                attempted = PublishBatch(first_id, last_id, last_id - first_id + 1)
                published = publish_messages(
                    messages.filter(f"trip_id <= {last_id}"),
                    attempted,
                    topic,
                    deliveries,
                )
            if published.count:
                saved_id, confirmed_count = (
                    published.last_id,
                    confirmed_count + published.count,
                )
                progress = ReplayProgress(saved_id, numbering.source_of(saved_id))
                save_progress(spark, progress_path, progress)
                log.info(
                    "Confirmed trips %d to %d of %d",
                    first_id,
                    saved_id,
                    numbering.trips,
                )
            if rejected_batch:
                raise BatchRejectedError(
                    f"no send of batch {rejected_batch} was confirmed"
                )
            if last_id < end_id:
                sleep(pause_seconds)

        report = ReplayReport(
            records_sent=confirmed_count,
            batches=(last_id - start_id + batch_size - 1) // batch_size,
            last_trip_id=saved_id,
            remaining=max(numbering.trips - saved_id, 0),
        )
        log.info("%s", report)
    return report


def _find_resume_id(
    spark: SparkSession, numbering: TripNumbering, topic: Topic, progress_path: str
) -> int:
    """Return the checkpointed id, advanced past any later trips already published to the topic."""
    saved_progress = progress = load_progress(spark, progress_path)
    saved_id = max(saved_progress.trip_id, 0)
    if (published_id := topic.published_through(spark, saved_id)) > saved_id:
        log.warning(
            "Trips %d to %d are already in the topic", saved_id + 1, published_id
        )
        progress = ReplayProgress(published_id, topic.source_of(spark, published_id))
    if progress.source and progress.source != (
        current_source := numbering.source_of(published_id)
    ):
        raise JobError(
            f"trip {published_id} was sent from {progress.source} but is now {current_source}: the history has"
            " changed before that row. Restore it, or add new files under names that sort last"
        )
    if progress != saved_progress:
        save_progress(spark, progress_path, progress)
    if not published_id:
        log.info("The replay starts from the first trip")
    return published_id


def _find_first_rejected_batch(messages: DataFrame, topic: Topic) -> int | None:
    if topic.max_message_bytes is None:
        return None
    batches = messages.groupBy("batch_no").agg(
        expr("bool_and(refusal IS NOT NULL) AS is_refused")
    )
    return batches.filter("is_refused").agg(F.min("batch_no")).first()[0]


def batch_number(after_id: int, batch_size: int) -> Column:
    """Return a trip's 1-based batch number in a run that starts after ``after_id``."""
    return expr(f"(trip_id - {after_id} - 1) DIV {batch_size} + 1")
