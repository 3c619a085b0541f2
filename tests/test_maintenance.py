"""Tests for backfill, compaction and incremental cleaning, including reruns and crash recovery."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from meterline.errors import JobError
from meterline.plans.cleaning.incremental import IncrementalCleanedTable
from meterline.plans.maintenance.backfill import run_backfill, run_salvage
from meterline.plans.maintenance.compaction import (
    RAW_BY_DAY_SCHEMA,
    compact_daily_loads,
    run_compaction,
)
from meterline.schemas import MESSAGE_SCHEMA, RAW_SCHEMA
from meterline.sources import files
from meterline.sources.tables import read_parquet
from meterline.sources.topics import FolderTopic
from meterline.streaming.ingest import run_ingest
from tests.faults import crash_after_write
from tests.hostile import LEGACY_LOADER_SCHEMA
from tests.rows import (
    make_timestamp,
    make_df,
    make_message,
    make_raw_row,
    collect_sorted_tuples,
    write,
)


def test_backfill_into_raw_folder_is_idempotent(spark, tmp_path):
    timestamp_strings = {
        "tpep_pickup_datetime": "NaT",
        "tpep_dropoff_datetime": " 2025-01-06T10:30:00.5 ",
    }
    legacy_rows = [
        make_raw_row(n, n, dropoff_ts=None) | timestamp_strings for n in (1, 2, 2)
    ]
    legacy_path = write(tmp_path / "legacy.parquet", legacy_rows, LEGACY_LOADER_SCHEMA)
    raw_path = str(tmp_path / "raw")
    write(
        tmp_path / "raw" / "load=0" / "part.parquet", [make_raw_row(1, 1)], RAW_SCHEMA
    )
    for _ in range(2):
        run_backfill(spark, legacy_path, [raw_path], raw_path)
        actual = collect_sorted_tuples(
            read_parquet(spark, RAW_SCHEMA, raw_path),
            "trip_id",
            "pickup_ts",
            "dropoff_ts",
        )
        assert actual == [
            (1, make_timestamp(), make_timestamp(minutes=20)),
            (2, make_timestamp(), make_timestamp(0.5, minutes=30)),
        ]


def test_salvage_appends_quarantined_messages_to_raw_folder_once(spark, tmp_path):
    messages = [
        make_message(1, 0),
        make_message(2, 1, fare_amount="7.5"),
        make_message(3, 2, fare_amount=0.0),
    ]
    topic = FolderTopic(write(tmp_path / "topic.parquet", messages, MESSAGE_SCHEMA))
    raw_path = str(tmp_path / "raw")
    quarantine_path = str(tmp_path / "dropped")
    run_ingest(
        spark, topic, raw_path, str(tmp_path / "state"), quarantine_path=quarantine_path
    )
    for _ in range(2):
        run_salvage(FolderTopic(quarantine_path).read(spark), [raw_path], raw_path)
    assert collect_sorted_tuples(
        read_parquet(spark, RAW_SCHEMA, raw_path), "trip_id", "fare_amount"
    ) == [(1, 20), (2, 7.5)]


def test_compacting_one_date_leaves_other_partitions_unchanged(spark, tmp_path):
    def list_partition_files(day):
        return sorted((tmp_path / "by-day" / f"pickup_date={day}").glob("*.parquet"))

    pickup_times = [make_timestamp(), make_timestamp(days=1), None]
    rows = [make_raw_row(30 - n, n, pickup_ts=pickup_times[n % 3]) for n in range(30)]
    target_path = str(tmp_path / "by-day")
    run_compaction(
        spark, [write(tmp_path / "half.parquet", rows[:15], RAW_SCHEMA)], target_path
    )
    monday_files = list_partition_files("2025-01-06")
    run_compaction(
        spark,
        [write(tmp_path / "all.parquet", rows, RAW_SCHEMA)],
        target_path,
        [date(2025, 1, 7)],
    )

    assert list_partition_files("2025-01-06") == monday_files
    (tuesday_file,) = list_partition_files("2025-01-07")
    assert pq.ParquetFile(tuesday_file).read()["trip_id"].to_pylist() == list(
        range(2, 30, 3)
    )
    counts_df = (
        read_parquet(spark, RAW_BY_DAY_SCHEMA, target_path)
        .groupBy("pickup_date")
        .count()
    )
    assert collect_sorted_tuples(counts_df) == [
        (None, 5),
        (date(2025, 1, 6), 5),
        (date(2025, 1, 7), 10),
    ]


def test_compaction_rejects_overlapping_source_and_target(spark, tmp_path):
    with pytest.raises(JobError, match="overlaps"):
        run_compaction(spark, [str(tmp_path)], f"{tmp_path}/")


def test_only_past_days_with_multiple_loads_are_compacted(spark, tmp_path, monkeypatch):
    def append_load(day, trip_id):
        monkeypatch.setattr(files, "today", lambda: date(2025, 1, day))
        files.append_idempotent(
            make_df(spark, [make_raw_row(trip_id, 0)], RAW_SCHEMA),
            str(tmp_path),
            f"n{trip_id}",
        )

    for trip_id, day in enumerate([6, 6, 7, 8, 8]):
        append_load(day, trip_id)
    assert compact_daily_loads(spark, str(tmp_path)) == [date(2025, 1, 6)]
    assert compact_daily_loads(spark, str(tmp_path)) == []
    for retried_trip_id in (0, 2):
        append_load(9, retried_trip_id)
    assert len(files.list_names(spark, str(tmp_path), "landed=*/load=*")) == 4
    assert collect_sorted_tuples(
        read_parquet(spark, RAW_SCHEMA, str(tmp_path)), "trip_id"
    ) == [(n,) for n in range(5)]


def make_cleaned_table(spark, tmp_path, raw_rows):
    write(tmp_path / "raw folder" / "0.parquet", raw_rows, RAW_SCHEMA)
    table = IncrementalCleanedTable(
        spark, [f"{tmp_path}/raw folder"], str(tmp_path / "cleaned")
    )
    table.create_if_missing()
    return table


def test_merge_updates_trip_only_for_earlier_offset(spark, tmp_path):
    invalid_fields = {"pulocationid": 0}
    raw_rows = [
        make_raw_row(1, 10),
        make_raw_row(2, 11),
        make_raw_row(3, 12),
        make_raw_row(4, 13, **invalid_fields),
    ]
    table = make_cleaned_table(spark, tmp_path, raw_rows)
    messages = [
        make_message(1, 10, fare_amount=1.0),
        make_message(2, 1, fare_amount=2.0),
        make_message(3, 2, **invalid_fields),
        make_message(4, 20),
        make_message(5, 21, fare_amount=5.0),
        make_message(6, 22, **invalid_fields),
    ]
    with crash_after_write(1):
        table.merge(make_df(spark, messages, MESSAGE_SCHEMA))
    table.merge(make_df(spark, messages, MESSAGE_SCHEMA))
    version = table.trips.version()
    table.merge(make_df(spark, messages, MESSAGE_SCHEMA))
    assert table.trips.version() == version
    table.merge(make_df(spark, [make_message(6, 30)], MESSAGE_SCHEMA))
    trips = collect_sorted_tuples(table.read(), "trip_id", "fare_amount", "is_new")
    assert trips == [(1, 20, False), (2, 2, True), (5, 5, True)]


def test_merge_can_reenable_skipped_cleaning_rule(spark, tmp_path):
    table = make_cleaned_table(spark, tmp_path, [make_raw_row(1, 1, payment_type=None)])
    assert collect_sorted_tuples(table.read(), "trip_id") == [(1,)]
    table.merge(make_df(spark, [make_message(2, 2)], MESSAGE_SCHEMA))
    assert collect_sorted_tuples(table.read(), "trip_id") == [(2,)]


def test_raw_rows_written_between_merges_are_cleaned(spark, tmp_path):
    table = make_cleaned_table(spark, tmp_path, [make_raw_row(1, 5)])
    table.merge(
        make_df(spark, [make_message(1, 5), make_message(4, 6)], MESSAGE_SCHEMA)
    )
    new_raw_rows = [
        make_raw_row(2, 7),
        make_raw_row(4, 6),
        make_raw_row(1, 0, fare_amount=1.0),
    ]
    write(tmp_path / "raw folder" / "1.parquet", new_raw_rows, RAW_SCHEMA)
    for _ in range(2):
        table.merge(
            make_df(spark, [make_message(2, 7), make_message(3, 8)], MESSAGE_SCHEMA)
        )
    assert collect_sorted_tuples(table.read(), "trip_id", "fare_amount") == [
        (1, 1),
        (2, 20),
        (3, 20),
        (4, 20),
    ]
    assert table.trips.version() == 2
