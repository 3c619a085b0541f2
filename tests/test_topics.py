"""Tests for Kafka and folder-backed topics that run without a broker."""

from datetime import datetime, timezone
from unittest.mock import MagicMock

import pytest

from meterline.errors import JobError
from meterline.plans.replay.job import run_replay
from meterline.schemas import DELIVERY_REPORT_SCHEMA, HISTORY_SCHEMA, MESSAGE_SCHEMA
from meterline.sources import topics
from meterline.sources.delivery_log import DeliveryLog
from meterline.sources.tables import read_parquet
from meterline.sources.topics import FolderTopic, kafka_records_to_messages, open_topic
from meterline.streaming.ingest import run_ingest
from meterline.streaming.runner import wrap_sinks_with_decoder, run_stream
from tests.kafka_double import RECORD_SCHEMA, make_fake_kafka_connector
from tests.rows import make_df, make_message, make_trip, collect_sorted_tuples, write
from tests.sessions import new_session

# The host names are placeholders.
KAFKA_URL = "kafka://one.invalid:9092,two.invalid:9092/trips"


def test_stream_starts_at_earliest_offset_and_tolerates_data_loss():
    assert open_topic(KAFKA_URL, options={"minPartitions": "24"}).stream_options() == {
        "kafka.bootstrap.servers": "one.invalid:9092,two.invalid:9092",
        "subscribe": "trips",
        "startingOffsets": "earliest",
        "failOnDataLoss": "false",
        "maxOffsetsPerTrigger": "1000",
        "minPartitions": "24",
    }


def test_rate_limit_counts_messages_for_kafka_and_files_for_folders():
    assert open_topic(KAFKA_URL, 7).stream_options()["maxOffsetsPerTrigger"] == "7"
    assert open_topic("/topics/trips", 7) == FolderTopic(
        "/topics/trips", files_per_batch=7
    )


def test_write_requires_acks_from_all_replicas():
    options = open_topic(KAFKA_URL).write_options()
    assert (options["topic"], options["kafka.acks"]) == ("trips", "all")


def test_kafka_url_requires_topic_name():
    with pytest.raises(JobError, match="host:port/topic"):
        open_topic("kafka://one.invalid:9092")


def test_kafka_records_convert_to_message_schema_with_utc_timestamps(spark):
    tokyo_session = new_session(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    sent_at = datetime(2025, 1, 6, 23, 30, 0, 1000)
    records_df = tokyo_session.createDataFrame(
        [(b"1", b"{}", "trips", 2, 5, sent_at.replace(tzinfo=timezone.utc), 0)],
        RECORD_SCHEMA,
    )
    messages_df = kafka_records_to_messages(records_df)
    assert messages_df.schema == MESSAGE_SCHEMA
    assert tuple(messages_df.first()) == (b"1", b"{}", "trips", 2, 5, sent_at, 0)


def test_replay_and_ingest_work_through_kafka_connector(spark, tmp_path, monkeypatch):
    fake_connector = make_fake_kafka_connector()
    spark.dataSource.register(fake_connector)
    monkeypatch.setattr(topics, "KAFKA_FORMAT", fake_connector.name())
    topic = open_topic(KAFKA_URL, options={"folder": str(tmp_path)})
    history_df = make_df(
        spark,
        [make_trip(source_file="a", source_row=n) for n in range(3)],
        HISTORY_SCHEMA,
    )

    delivery_log = DeliveryLog(spark, str(tmp_path / "reports"))
    assert (
        run_replay(
            history_df, topic, str(tmp_path / "progress"), deliveries=delivery_log
        ).records_sent
        == 3
    )
    assert collect_sorted_tuples(topic.read(spark), "msg_key") == [
        (b"1",),
        (b"2",),
        (b"3",),
    ]
    reported = collect_sorted_tuples(
        read_parquet(spark, DELIVERY_REPORT_SCHEMA, delivery_log.path),
        "msg_key",
        "kafka_offset",
    )
    assert reported == collect_sorted_tuples(
        topic.read(spark), "msg_key", "kafka_offset"
    )
    run_ingest(spark, topic, str(tmp_path / "raw"), str(tmp_path / "state"))
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "raw")), "trip_id"
    ) == [(1,), (2,), (3,)]


@pytest.mark.parametrize(
    ("intake_limit", "tasks"), [(None, 1), (20_000, 20), (10**6, 64)]
)
def test_min_partitions_scales_with_batch_size(spark, intake_limit, tasks):
    cluster_session = MagicMock()
    cluster_session.sparkContext.defaultParallelism = 64
    open_topic(KAFKA_URL, intake_limit).stream(cluster_session)
    assert cluster_session.readStream.load.call_args.kwargs["minPartitions"] == tasks


def test_offsets_from_another_writer_are_never_reused(spark, tmp_path):
    write(tmp_path / "topic" / "export.parquet", [make_message(1, 0)], MESSAGE_SCHEMA)
    history_df = make_df(
        spark, [make_trip(source_file="a", source_row=0)], HISTORY_SCHEMA
    )
    with pytest.raises(JobError, match="another writer"):
        run_replay(
            history_df, FolderTopic(str(tmp_path / "topic")), str(tmp_path / "progress")
        )


@pytest.mark.parametrize("count", [5, 3000])
def test_file_folder_and_micro_batch_reads_have_same_partition_count(
    spark, tmp_path, count
):
    rows = [make_message(n, n) for n in range(count)]
    file_topic = FolderTopic(
        write(
            tmp_path / "topic" / "0.parquet", rows, MESSAGE_SCHEMA, compression="none"
        )
    )
    folder_topic = FolderTopic(str(tmp_path / "topic"))
    partition_counts = [
        topic.read(spark).rdd.getNumPartitions() for topic in (file_topic, folder_topic)
    ]

    def record_partition_count(batch_df, _batch_id):
        partition_counts.append(batch_df.rdd.getNumPartitions())

    sinks = wrap_sinks_with_decoder(folder_topic, lambda df: df, record_partition_count)
    run_stream(folder_topic.stream(spark), sinks, str(tmp_path / "state"), "tasks")
    assert partition_counts == [partition_counts[0]] * 3
    assert (partition_counts[0] > 1) == (
        count > 5 and spark.sparkContext.defaultParallelism > 2
    )
