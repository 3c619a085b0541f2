"""Tests for streaming ingestion across micro-batches, interruptions and failures."""

import _thread
import logging
import threading
import time

import pyarrow.parquet as pq
import pytest

from meterline.schemas import HISTORY_SCHEMA, MESSAGE_SCHEMA, RAW_SCHEMA
from meterline.sources.tables import read_parquet
from meterline.sources.topics import FolderTopic
from meterline.sources.trip_store import FolderTripStore
from meterline.streaming import ingest
from meterline.streaming.end_to_end import StageCount, run_all_stages
from tests.faults import crash_after_write
from tests.rows import make_df, make_message, make_trip, collect_sorted_tuples, write

# Deliberately corrupted bytes, made up for the tests.
MALFORMED_PAYLOAD = b"\xff\x00{"


@pytest.fixture
def topic(tmp_path):
    """Return a two-batch topic: three valid messages for two trips, plus one invalid per batch."""
    batches = [
        [make_message(1, 0), make_message(2, 1, msg_value=MALFORMED_PAYLOAD)],
        [make_message(1, 2), make_message(3, 3), make_message(4, 9, fare_amount=-5.0)],
    ]
    for batch_id, messages in enumerate(batches):
        write(
            tmp_path / "topic" / f"{batch_id}.parquet",
            messages,
            MESSAGE_SCHEMA,
            arrival=batch_id,
        )
    return FolderTopic(str(tmp_path / "topic"), files_per_batch=1)


@pytest.mark.parametrize("writes", [1, 4, 7])
def test_ingest_is_exactly_once_after_crash_between_sinks(
    spark, topic, tmp_path, writes
):
    raw_path, quarantine_path, progress_path, store_path, checkpoint_path = (
        str(tmp_path / name) for name in "abcde"
    )
    store = FolderTripStore(spark, store_path)

    def start_ingest():
        sink_options = {
            "quarantine_path": quarantine_path,
            "progress_path": progress_path,
            "store": store,
        }
        ingest.run_ingest(spark, topic, raw_path, checkpoint_path, **sink_options)

    with crash_after_write(writes):
        start_ingest()
    assert not spark.streams.active
    start_ingest()

    assert collect_sorted_tuples(
        spark.read.parquet(raw_path), "kafka_offset", "trip_id"
    ) == [(0, 1), (2, 1), (3, 3)]
    assert collect_sorted_tuples(
        spark.read.parquet(quarantine_path), "reason", "msg_key", "msg_value"
    ) == [
        ("fare", b"4", make_message(4, 9, fare_amount=-5.0)["msg_value"]),
        ("malformed", b"2", MALFORMED_PAYLOAD),
    ]
    counts = collect_sorted_tuples(
        spark.read.parquet(progress_path), "batch_id", "input_rows", "written_rows"
    )
    assert counts == [(0, 2, 1), (1, 3, 2)]
    assert collect_sorted_tuples(store.read(), "trip_id") == [(1,), (3,), (4,)]


def test_ingest_writes_snappy_parquet_with_ingestion_time_and_logs_batches(
    spark, topic, tmp_path, caplog
):
    caplog.set_level(logging.INFO, "meterline")
    ingest.run_ingest(
        spark, topic, str(tmp_path / "raw"), str(tmp_path / "state"), preview=True
    )

    for path in (tmp_path / "raw").rglob("*.parquet"):
        parquet_file = pq.ParquetFile(path)
        assert parquet_file.schema_arrow.names == RAW_SCHEMA.names
        assert parquet_file.metadata.row_group(0).column(0).compression == "SNAPPY"
        assert parquet_file.read()["ingestion_time"].null_count == 0
    assert "batch 0 read 2 rows" in caplog.text and "batch 1 read 3 rows" in caplog.text
    assert "Batch 1: {'trip_id': 3, 'passenger_count': 1.0" in caplog.text


def test_live_ingest_processes_new_files_until_interrupted(spark, topic, tmp_path):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 120
        while (
            not (tmp_path / f"state/commits/{batch_id}").exists()
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    def add_file_then_interrupt():
        wait_for_batch(1)
        write(tmp_path / "late.parquet", [make_message(5, 10)], MESSAGE_SCHEMA)
        (tmp_path / "late.parquet").rename(tmp_path / "topic" / "late.parquet")
        wait_for_batch(2)
        _thread.interrupt_main()

    threading.Thread(target=add_file_then_interrupt, daemon=True).start()
    raw_path = str(tmp_path / "raw")
    with pytest.raises(KeyboardInterrupt):
        ingest.run_ingest(
            spark, topic, raw_path, str(tmp_path / "state"), interval="200 milliseconds"
        )
    assert not spark.streams.active
    assert collect_sorted_tuples(
        read_parquet(spark, RAW_SCHEMA, raw_path), "trip_id"
    ) == [(1,), (1,), (3,), (5,)]


def test_run_all_stages_reports_row_counts_and_is_idempotent(spark, tmp_path):
    row_overrides = [{}, {}, {"fare_amount": -20.0}, {"pulocationid": 0}]
    rows = [
        make_trip(source_file="a", source_row=n, **overrides)
        for n, overrides in enumerate(row_overrides)
    ]
    cleaned_path = str(tmp_path / "cleaned")
    for _ in range(2):
        assert run_all_stages(
            make_df(spark, rows, HISTORY_SCHEMA), str(tmp_path / "work"), cleaned_path
        ) == [
            StageCount("replay", 4, 4),
            StageCount("ingest", 4, 3),
            StageCount("cleaning", 3, 2),
        ]
        assert collect_sorted_tuples(spark.read.parquet(cleaned_path), "trip_id") == [
            (1,),
            (2,),
        ]
