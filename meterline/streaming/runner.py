"""Run streaming queries with idempotent ``foreachBatch`` sinks.

After a failure, Spark retries the unfinished micro-batch with the same ID and the same messages.
Every sink here is idempotent, which gives exactly-once semantics.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meterline.interrupts import deferred_interrupt
from meterline.session import session_defaults
from meterline.sources import files
from meterline.sources.scratch import cached
from meterline.sources.topics import Topic

log = logging.getLogger(__name__)

Sink = Callable[[DataFrame, int], None]

TRIGGER_INTERVAL = "10 seconds"
_POLL_SECONDS = 5

_STREAM_SETTINGS = {
    # Late messages are never dropped, so state is unbounded. Keep it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Without this, a small cached batch is written as one file per shuffle partition.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


class LiveTable(Protocol):
    """A table that is maintained by a streaming query and can be read at any time."""

    def follow(
        self, topic: Topic, checkpoint: str, interval: str | None = None
    ) -> None:
        """Consume the topic and update the table. See ``run_stream`` for ``interval``."""

    def read(self) -> DataFrame:
        """Return the table as of the last completed batch."""


def run_stream(
    stream_df: DataFrame,
    sinks: Sequence[Sink],
    checkpoint: str,
    name: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> None:
    """Compute each micro-batch of ``stream_df`` once and write it to all ``sinks``.

    With a trigger ``interval`` such as ``"10 seconds"``, the query runs until interrupted. Without
    one, it processes all available data in batches of the usual size and returns.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(_combine_sinks(sinks)).trigger(
        **trigger
    )
    writer = writer.outputMode(output_mode).queryName(f"{name} at {checkpoint}")
    with session_defaults(stream_df.sparkSession, _STREAM_SETTINGS):
        query = writer.start(checkpointLocation=checkpoint)
    monitor_query(query)


def wrap_sinks_with_decoder(
    topic: Topic, decode: Callable[[DataFrame], DataFrame], *sinks: Sink
) -> list[Sink]:
    """Wrap ``sinks`` so that each batch of raw topic messages goes through ``decode`` first.

    Decoding happens inside the sink because its parallelism depends on the batch size, which is
    only known once the batch arrives.
    """
    write_batch = _combine_sinks(sinks)
    return [
        lambda messages, batch_id: write_batch(decode(topic.spread(messages)), batch_id)
    ]


def _combine_sinks(sinks: Sequence[Sink]) -> Sink:
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df) if len(sinks) > 1 else nullcontext():
            for sink in sinks:
                sink(batch_df, batch_id)

    return write_batch


def monitor_query(query: StreamingQuery) -> None:
    """Wait for a query and log its progress. On an interrupt or error, stop it and re-raise."""
    last_logged_id, finished = -1, False
    with deferred_interrupt() as is_interrupted:
        try:
            while not (finished or is_interrupted()):
                finished = query.awaitTermination(_POLL_SECONDS)
                last_logged_id = _log_batches(query, after=last_logged_id)
        finally:
            query.stop()


def _log_batches(query: StreamingQuery, after: int) -> int:
    """Log non-empty batches with an ID above ``after`` and return the highest ID logged so far."""
    batches = [
        batch
        for batch in query.recentProgress
        if batch.batchId > after and batch.numInputRows
    ]
    for batch in batches:
        log.info(
            "%s: batch %d read %d rows at %s in %d ms",
            query.name,
            batch.batchId,
            batch.numInputRows,
            batch.timestamp,
            batch.batchDuration,
        )
    return max((batch.batchId for batch in batches), default=after)


def append_batch(batch_df: DataFrame, output_path: str, batch_id: int) -> str:
    """From inside a sink, append a batch to ``output_path`` exactly once and return the load path.

    The load name includes the query ID, which is stored in the checkpoint. This lets several
    queries share a directory, and a query with a fresh checkpoint is not mistaken for a retry.
    """
    query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
        "sql.streaming.queryId"
    )
    return files.append_idempotent(batch_df, output_path, f"{query_id}-{batch_id:012}")


def folder_sink(
    spark: SparkSession, output_path: str, transform: Callable[[DataFrame], DataFrame]
) -> Sink:
    """Create ``output_path`` and return a sink that transforms each batch and appends it there."""
    files.make_directory(spark, output_path)
    return lambda batch_df, batch_id: append_batch(
        transform(batch_df), output_path, batch_id
    )
