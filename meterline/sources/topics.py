"""The trip topic, backed by Kafka or by a Parquet directory that emulates it.

Both return messages with ``schemas.MESSAGE_SCHEMA``, so jobs are independent of the backend.
"""

import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from meterline.errors import JobError
from meterline.functions.times import to_utc_ntz, utc_now
from meterline.operators.places import with_row_index
from meterline.schemas import MESSAGE_SCHEMA
from meterline.sources import files
from meterline.sources.tables import (
    empty_dataframe,
    read_parquet,
    repartition_for_json,
    stream_parquet,
    table_path,
)

KAFKA_SCHEME = "kafka://"
KAFKA_FORMAT = "kafka"
MESSAGES_PER_BATCH = 1000
# Fewer messages than this do not justify the overhead of a separate task and output file.
MESSAGES_PER_TASK = 1000

# Message timestamps are set on the executors, whose clocks may lag by this much.
_CLOCK_SKEW_MS = 5000


@dataclass(frozen=True)
class PublishBatch:
    """A single write to a topic: ``count`` messages for trip ids ``first_id`` to ``last_id``.

    A resend backfills gaps in already replayed trips, so it does not indicate replay progress.
    """

    first_id: int
    last_id: int
    count: int
    is_resend: bool = False
    begun_at_ms: int = field(default_factory=lambda: time.time_ns() // 10**6)

    @property
    def label(self) -> str:
        kind = "resend" if self.is_resend else "replay"
        return f"{kind}-{self.first_id}-{self.last_id}-{self.begun_at_ms}"


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet file or directory. Each publish appends one segment.

    Every message gets a global sequence number that determines its partition and offset. Segments
    are named ``turns=<start>-<end>-<batch label>``, so the last name gives the next number.

    To continue a topic stored elsewhere, offsets start at ``first_offset`` and timestamps are no
    earlier than ``not_before``. Values larger than ``max_message_bytes`` are rejected.
    """

    path: str
    files_per_batch: int | None = None
    name: str = "trips"
    partitions: int = 3
    max_message_bytes: int | None = None
    first_offset: int = 0
    not_before: datetime = datetime.min

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic."""
        return self.spread(read_parquet(spark, MESSAGE_SCHEMA, self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream the topic in bounded micro-batches, oldest file first."""
        return stream_parquet(spark, MESSAGE_SCHEMA, self.path, self.files_per_batch)

    def spread(self, messages: DataFrame) -> DataFrame:
        """Repartition ``messages`` if needed to decode them in parallel."""
        return repartition_for_json(messages, "kafka_offset")

    def create(self, spark: SparkSession) -> None:
        files.make_directory(spark, self.path)

    def start_over(self, spark: SparkSession) -> None:
        """Reset the replay so that every trip is sent again. Existing messages are retained."""
        files.write_text(
            spark, f"{self.path}/_replay-start", str(self._next_turn(spark))
        )

    def published_through(self, spark: SparkSession, trip_id: int) -> int:
        """Return the last id published by the current replay, or ``trip_id`` if that is higher.

        This lets a producer recover if it stopped between publishing and saving its progress.
        """
        replay_start_seq = int(
            files.read_text(spark, f"{self.path}/_replay-start") or 0
        )
        if segment_name := files.get_last_entry_name(
            spark, self.path, "turns=*-replay-*"
        ):
            _, end_seq, _, _, last_id, _ = segment_name.split("-")
            if int(end_seq) > replay_start_seq:
                return max(trip_id, int(last_id))
        return trip_id

    def source_of(self, spark: SparkSession, trip_id: int) -> tuple[str, int]:
        """Return the source file and row of ``trip_id``, which must be a segment's last trip."""
        segment_name = files.get_last_entry_name(
            spark, self.path, f"turns=*-replay-*-{trip_id}-*"
        )
        trip_df = spark.read.parquet(f"{self.path}/{segment_name}").filter(
            col("trip_id") == trip_id
        )
        return tuple(trip_df.select("source_file", "source_row").first())

    def publish(self, messages: DataFrame, shipment: PublishBatch) -> None:
        """Append messages atomically, assigning partitions round-robin. Extra columns are kept."""
        spark = messages.sparkSession
        columns = messages.columns
        start_seq = self._next_turn(spark)
        if shipment.count == shipment.last_id - shipment.first_id + 1:
            seq_expr = f"({start_seq} + trip_id - {shipment.first_id})"
        else:
            messages = with_row_index(messages, "trip_id", shipment.count)
            seq_expr = f"({start_seq} + _place)"
        kafka_columns = {
            "msg_key": col("msg_key").cast("binary"),
            "msg_value": col("msg_value").cast("binary"),
            "topic": lit(self.name),
            "kafka_partition": expr(f"INT({seq_expr} % {self.partitions})"),
            "kafka_offset": expr(f"{seq_expr} DIV {self.partitions}"),
            "kafka_timestamp": greatest(
                utc_now(), expr(f"TIMESTAMP_NTZ '{self.not_before}'")
            ),
            "timestamp_type": lit(0),
        }
        records = messages.withColumns(kafka_columns).select(
            *dict.fromkeys([*columns, *kafka_columns])
        )
        segment_path = f"{self.path}/turns={start_seq:020}-{start_seq + shipment.count:020}-{shipment.label}"
        with files.staged_folder(spark, segment_path) as staging_path, _confirmed(
            records, shipment
        ) as observed_df:
            observed_df.write.parquet(staging_path)

    def arrivals(self, spark: SparkSession, shipment: PublishBatch) -> DataFrame:
        """Read the messages that the given batch wrote to the topic."""
        if segment_name := files.get_last_entry_name(
            spark, self.path, f"turns=*-{shipment.label}"
        ):
            return read_parquet(spark, MESSAGE_SCHEMA, f"{self.path}/{segment_name}")
        return empty_dataframe(spark, MESSAGE_SCHEMA)

    def _next_turn(self, spark: SparkSession) -> int:
        if segment_name := files.get_last_entry_name(spark, self.path, "turns=*"):
            return int(segment_name.split("-")[1])
        if files.get_last_entry_name(spark, self.path, "[!_.]*"):
            raise JobError(
                f"{self.path} holds messages of another writer; publish to a new folder"
            )
        return self.first_offset * self.partitions


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. The session needs the ``spark-sql-kafka-0-10`` package."""

    servers: str
    name: str
    messages_per_batch: int = MESSAGES_PER_BATCH
    options: Mapping[str, str] = field(default_factory=dict)
    max_message_bytes: int | None = None

    def read_options(self) -> dict[str, str]:
        """Return source options that start at the earliest offset and tolerate data loss."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            **self.options,
        }

    def stream_options(self) -> dict[str, str]:
        return {
            "maxOffsetsPerTrigger": str(self.messages_per_batch),
            **self.read_options(),
        }

    def write_options(self) -> dict[str, str]:
        """Return sink options that wait for all in-sync replicas to acknowledge every message."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def read(self, spark: SparkSession, **options: str) -> DataFrame:
        """Read the topic, splitting its few partitions so that decoding uses every core."""
        partition_options = {"minPartitions": spark.sparkContext.defaultParallelism}
        options = partition_options | self.read_options() | options
        return kafka_records_to_messages(
            spark.read.load(format=KAFKA_FORMAT, **options)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        target_partitions = max(self.messages_per_batch // MESSAGES_PER_TASK, 1)
        partition_options = {
            "minPartitions": min(
                spark.sparkContext.defaultParallelism, target_partitions
            )
        }
        options = partition_options | self.stream_options()
        return kafka_records_to_messages(
            spark.readStream.load(format=KAFKA_FORMAT, **options)
        )

    def spread(self, messages: DataFrame) -> DataFrame:
        """No-op: the connector already splits the input via ``minPartitions``, with no shuffle."""
        return messages

    def create(self, spark: SparkSession) -> None:
        """No-op: topics are created on the broker."""

    def start_over(self, spark: SparkSession) -> None:
        """No-op: replay progress is tracked only in the progress file."""

    def published_through(self, spark: SparkSession, trip_id: int) -> int:
        """Return ``trip_id``: Kafka has no lookup by trip id, so unsaved work is resent."""
        return trip_id

    def publish(self, messages: DataFrame, shipment: PublishBatch) -> None:
        records = messages.selectExpr("msg_key AS key", "msg_value AS value")
        with _confirmed(records, shipment) as observed_df:
            observed_df.write.save(
                format=KAFKA_FORMAT, mode="append", **self.write_options()
            )

    def arrivals(self, spark: SparkSession, shipment: PublishBatch) -> DataFrame:
        """Read the topic from the batch's start time, as Spark does not expose broker acks."""
        return self.read(
            spark,
            startingTimestamp=str(shipment.begun_at_ms - _CLOCK_SKEW_MS),
            startingOffsetsByTimestampStrategy="latest",
        )


Topic = FolderTopic | KafkaTopic


def open_topic(
    location: str,
    intake_limit: int | None = None,
    options: Mapping[str, str] | None = None,
    max_message_bytes: int | None = None,
) -> Topic:
    """Open the topic at ``location``: ``kafka://host:port[,host:port]/name`` or a directory.

    ``intake_limit`` caps the micro-batch size: in messages for Kafka, in files for a directory.
    """
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(location, intake_limit, max_message_bytes=max_message_bytes)
    servers, _, name = location.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not name:
        raise JobError(f"expected {KAFKA_SCHEME}host:port/topic, got {location}")
    messages_per_batch = intake_limit or MESSAGES_PER_BATCH
    return KafkaTopic(
        servers, name, messages_per_batch, options or {}, max_message_bytes
    )


def open_message_topic(data_dir: str) -> FolderTopic:
    """Open a data directory's ``trip_messages`` table as a topic."""
    return FolderTopic(table_path(data_dir, "trip_messages"))


def create_continuation_topic(path: str, existing_df: DataFrame) -> FolderTopic:
    """Return a new topic whose offsets and timestamps start after all those in ``existing_df``."""
    next_offset, next_timestamp = existing_df.selectExpr(
        "greatest(max(kafka_offset) + 1, 0)",
        "max(kafka_timestamp) + INTERVAL 1 MICROSECOND",
    ).first()
    return FolderTopic(
        path, first_offset=next_offset, not_before=next_timestamp or datetime.min
    )


def kafka_records_to_messages(records: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``schemas.MESSAGE_SCHEMA``."""
    return records.select(
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
        "topic",
        col("partition").alias("kafka_partition"),
        col("offset").alias("kafka_offset"),
        to_utc_ntz(col("timestamp")).alias("kafka_timestamp"),
        col("timestampType").alias("timestamp_type"),
    )


@contextmanager
def _confirmed(messages: DataFrame, shipment: PublishBatch) -> Iterator[DataFrame]:
    """Yield ``messages`` for writing, then raise if the written count is not ``shipment.count``."""
    observation = Observation()
    yield messages.observe(observation, F.count("*").alias("messages"))
    written_count = observation.get.get("messages", 0)
    if written_count != shipment.count:
        trip_range = f"trips {shipment.first_id} to {shipment.last_id}"
        raise JobError(
            f"{written_count} of {shipment.count} messages were confirmed for {trip_range}"
        )
