"""Detect offsets missing from the topic, which the ingest job silently skips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or

from meterline.operators.ordered import with_previous
from meterline.schemas import (
    BIGINT,
    BOOLEAN,
    INT,
    MESSAGE_KEY,
    SEND_ORDER,
    TIME,
    layout,
)
from meterline.sources.keyed_table import IDS_PER_BUCKET, KeyedTable
from meterline.sources.scratch import cached
from meterline.sources.topics import Topic
from meterline.streaming.runner import LiveTable, run_stream

# Per offset: its message timestamp (null if not seen) and whether the previous offset was seen.
_BOUNDARIES_SCHEMA = layout(
    kafka_partition=INT, kafka_offset=BIGINT, sent_at=TIME, follows_one=BOOLEAN
)
_IS_OPEN_BOUNDARY = "(sent_at IS NOT NULL) != follows_one"


class OffsetGaps(LiveTable):
    """Track ranges of missing offsets between each partition's lowest and highest seen offset.

    Only range boundaries are stored. Each message emits a marker for its own offset and one for the
    next; a boundary is closed once its offset has both markers. A late message therefore shrinks,
    splits or closes a gap, and the result is independent of arrival order.
    """

    def __init__(self, spark: SparkSession, path: str):
        bucket_expr = f"kafka_offset DIV {IDS_PER_BUCKET}"
        self.borders = KeyedTable(
            spark, path, _BOUNDARIES_SCHEMA, MESSAGE_KEY, bucket_expr
        )

    def follow(
        self, topic: Topic, checkpoint: str, interval: str | None = None
    ) -> None:
        positions = topic.stream(self.borders.spark).select(*SEND_ORDER)
        run_stream(positions, [self._apply_batch], checkpoint, "offset gaps", interval)

    def read(self) -> DataFrame:
        """Return one row per gap; ``resumed_at`` is the timestamp of the first message after it."""
        boundaries = self.borders.read().filter(_IS_OPEN_BOUNDARY)
        return (
            with_previous(
                boundaries, ["kafka_partition"], ["kafka_offset"], ["kafka_offset"]
            )
            .filter("sent_at IS NOT NULL AND previous_kafka_offset IS NOT NULL")
            .selectExpr(
                "kafka_partition",
                "previous_kafka_offset AS gap_start",
                "kafka_offset - 1 AS gap_end",
                "kafka_offset - previous_kafka_offset AS lost_messages",
                "sent_at AS resumed_at",
            )
        )

    def _apply_batch(self, positions: DataFrame, batch_id: int) -> None:
        markers = positions.selectExpr(
            "kafka_partition",
            """stack(2, kafka_offset, kafka_timestamp, false, try_add(kafka_offset, 1), NULL, true)
                AS (kafka_offset, sent_at, follows_one)""",
        ).filter("kafka_offset IS NOT NULL")
        markers_by_offset = markers.groupBy(*MESSAGE_KEY).agg(
            F.max("sent_at").alias("sent_at"),
            bool_or("follows_one").alias("follows_one"),
        )
        with cached(markers_by_offset.filter(_IS_OPEN_BOUNDARY)) as new_boundaries:
            stored_boundaries = self.borders.read_near(new_boundaries, before=batch_id)
            merged = new_boundaries.alias("fresh").join(
                stored_boundaries.alias("stored"), list(MESSAGE_KEY), "left"
            )
            self.borders.upsert(
                merged.selectExpr(
                    *MESSAGE_KEY,
                    "coalesce(fresh.sent_at, stored.sent_at) AS sent_at",
                    "fresh.follows_one OR stored.follows_one IS TRUE AS follows_one",
                ),
                batch_id,
            )
