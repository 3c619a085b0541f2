"""Tests for numbering and publishing the trip history, including restarts and failures."""

import json
import signal
from unittest.mock import create_autospec

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterline.errors import JobError
from meterline.plans.replay import job, queries
from meterline.plans.replay.deliveries import summarize_batches
from meterline.plans.replay.job import BatchRejectedError, ReplayReport, run_replay
from meterline.plans.replay.numbering import TripNumbering
from meterline.plans.replay.resend import resend_lost_trips
from meterline.schemas import (
    DELIVERY_REPORT_SCHEMA,
    HISTORY_SCHEMA,
    MESSAGE_KEY,
    RAW_SCHEMA,
    SEND_ORDER,
)
from meterline.sources.delivery_log import DeliveryLog
from meterline.sources.progress import ReplayProgress, load_progress, save_progress
from meterline.sources.tables import read_parquet, read_table, read_trip_files
from meterline.sources.topics import FolderTopic
from meterline.streaming.end_to_end import count_rows_by_file
from meterline.streaming.ingest import run_ingest
from meterline.streaming.queries import replay_start_over
from tests.hostile import write_tables
from tests.rows import (
    NAN,
    make_df,
    make_df_from_tuples,
    make_trip,
    collect_sorted_tuples,
    write,
)
from tests.sessions import new_session

TRIP_COUNT = 23


@pytest.fixture
def history(spark, tmp_path):
    rows = [
        make_trip(source_file=f"day-{n % 3}", source_row=2 * n)
        for n in range(TRIP_COUNT)
    ]
    return read_parquet(
        spark, HISTORY_SCHEMA, write(tmp_path / "history.parquet", rows, HISTORY_SCHEMA)
    )


@pytest.fixture
def topic(tmp_path):
    return FolderTopic(str(tmp_path / "topic"))


@pytest.fixture
def progress(tmp_path):
    return tmp_path / "progress.json"


def read_published_ids(spark, topic):
    return sorted(int(row.msg_key) for row in topic.read(spark).collect())


@pytest.mark.parametrize(
    ("first_id", "last_id"), [(1, 600), (37, 38), (150, 590), (700, 800)]
)
def test_ids_are_ordered_by_file_name_code_points_and_row_position(
    large, hostile_dir, first_id, last_id
):
    history_df = read_table(large, hostile_dir, "trip_history")
    positions = collect_sorted_tuples(history_df, "source_file", "source_row")
    expected = [
        (n, *position)
        for n, position in enumerate(positions, 1)
        if first_id <= n <= last_id
    ]
    numbered_df = TripNumbering(history_df, positions_per_block=16).rows(
        first_id, last_id
    )
    assert (
        collect_sorted_tuples(numbered_df, "trip_id", "source_file", "source_row")
        == expected
    )


def test_trip_files_with_different_schemas_are_numbered_in_row_order(spark, tmp_path):
    monthly_files = {
        tmp_path / "02.parquet": {"VendorID": [1, 2], "passenger_count": [4, 3]},
        tmp_path
        / "01.parquet": {"passenger_count": [9.0, 7.0], "payment_type": [1.0, NAN]},
    }
    for path, columns in monthly_files.items():
        pq.write_table(pa.table(columns), path)
    history_df = read_trip_files(spark, *map(str, monthly_files))
    assert history_df.dtypes == make_df(spark, [], HISTORY_SCHEMA).dtypes
    numbered_df = TripNumbering(history_df).rows()
    assert collect_sorted_tuples(
        numbered_df, "trip_id", "passenger_count", "vendorid", "payment_type"
    ) == [
        (1, 9, None, 1),
        (2, 7, None, None),
        (3, 4, 1, None),
        (4, 3, 2, None),
    ]


def test_rows_without_source_position_are_rejected(spark):
    with pytest.raises(JobError, match="no source_file"):
        TripNumbering(
            make_df(
                spark,
                [make_trip(source_file="a", source_row=1), make_trip()],
                HISTORY_SCHEMA,
            )
        )


def test_stopped_replay_resumes_and_completed_replay_sends_nothing(
    spark, history, topic, progress
):
    def run(**options):
        return run_replay(history, topic, str(progress), batch_size=5, **options)

    assert run(stop_after_batches=2) == ReplayReport(
        10, 2, last_trip_id=10, remaining=13
    )
    assert load_progress(spark, str(progress)) == ReplayProgress(10, ("day-1", 8))
    assert {"last_trip_id", "last_updated"} < set(json.loads(progress.read_text()))
    assert run(batches_per_commit=2) == ReplayReport(
        13, 3, last_trip_id=23, remaining=0
    )
    assert run() == ReplayReport(0, 0, last_trip_id=23, remaining=0)
    assert read_published_ids(spark, topic) == list(range(1, TRIP_COUNT + 1))
    assert (
        topic.read(spark).select("kafka_partition", "kafka_offset").distinct().count()
        == TRIP_COUNT
    )


def test_interrupt_before_saving_progress_sends_no_duplicates(
    spark, history, topic, progress, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(job, "save_progress", raise_interrupt)
        run_replay(history, topic, str(progress), batch_size=5, batches_per_commit=1)
    assert (
        run_replay(history, topic, str(progress), batch_size=7).records_sent
        == TRIP_COUNT - 5
    )
    assert read_published_ids(spark, topic) == list(range(1, TRIP_COUNT + 1))


def test_interrupt_lets_in_flight_write_finish(spark, history, topic, progress):
    class InterruptedTopic(FolderTopic):
        def publish(self, messages, batch):
            signal.raise_signal(signal.SIGINT)
            super().publish(messages, batch)

    with pytest.raises(KeyboardInterrupt):
        run_replay(
            history,
            InterruptedTopic(topic.path),
            str(progress),
            4,
            batches_per_commit=1,
        )
    assert load_progress(spark, str(progress)).trip_id == 4
    assert read_published_ids(spark, topic) == [1, 2, 3, 4]


@pytest.mark.parametrize("arrives", ["trip_id != 12", "trip_id <= 10"])
def test_progress_does_not_advance_past_unconfirmed_trip(
    spark, history, topic, progress, arrives
):
    class LossyTopic(FolderTopic):
        def publish(self, messages, batch):
            super().publish(messages.filter(arrives), batch)

    delivery_log = DeliveryLog(spark, str(progress.parent / "reports"))
    options = {"batch_size": 10, "batches_per_commit": 1, "deliveries": delivery_log}
    with pytest.raises(JobError, match="confirmed for trips 11 to 20"):
        run_replay(history, LossyTopic(topic.path), str(progress), **options)
    assert load_progress(spark, str(progress)).trip_id == 10
    assert read_published_ids(spark, topic) == list(range(1, 11))
    summary_df = summarize_batches(
        read_parquet(spark, DELIVERY_REPORT_SCHEMA, delivery_log.path)
    )
    assert collect_sorted_tuples(
        summary_df, "batch_no", "confirmed", "failed", "safe_id"
    ) == [
        (1, 10, 0, 10),
        (2, 0, 10, None),
    ]


def test_corrupt_progress_file_restarts_replay_from_beginning(
    history, topic, progress, caplog
):
    # Simulate a progress file that was truncated mid-write.
    progress.write_text('{"last_trip_id": 20')
    assert run_replay(history, topic, str(progress)).records_sent == TRIP_COUNT
    assert "is corrupt" in caplog.text
    assert json.loads(progress.read_text())["last_trip_id"] == TRIP_COUNT


@pytest.mark.parametrize("settings", [{}, {"fs.AbstractFileSystem.file.impl": ""}])
def test_progress_file_can_be_overwritten_and_edited_manually(
    spark, progress, settings
):
    session = new_session(spark, settings)
    for trip_id in (5, 1500):
        save_progress(session, str(progress), ReplayProgress(trip_id))
    progress.write_text(progress.read_text().replace(": 1500", ": 7"))
    assert load_progress(session, str(progress)).trip_id == 7
    assert list(progress.parent.iterdir()) == [progress]


def test_throttled_replay_pauses_only_between_commits(
    history, topic, progress, monkeypatch
):
    pauses = []
    monkeypatch.setattr(job, "sleep", pauses.append)
    run_replay(history, topic, str(progress), 12, batches_per_commit=1, pause_seconds=5)
    assert pauses == [5]


def make_history_df(spark, *file_names):
    rows = [
        make_trip(source_file=name, source_row=row)
        for name in file_names
        for row in range(2)
    ]
    return make_df(spark, rows, HISTORY_SCHEMA)


@pytest.mark.parametrize("progress_is_lost", [False, True])
def test_history_must_be_append_only(spark, topic, progress, progress_is_lost):
    run_replay(make_history_df(spark, "b"), topic, str(progress))
    if progress_is_lost:
        progress.write_text("")
    with pytest.raises(JobError, match="the history has changed"):
        run_replay(make_history_df(spark, "a", "b"), topic, str(progress))
    assert (
        run_replay(make_history_df(spark, "b", "c"), topic, str(progress)).records_sent
        == 2
    )
    assert read_published_ids(spark, topic) == [1, 2, 3, 4]


def test_start_over_resends_all_trips_at_next_offsets(spark, topic, progress):
    for start_over, expected_sent in ((False, 4), (True, 4), (False, 0)):
        report = run_replay(
            make_history_df(spark, "a", "b"),
            topic,
            str(progress),
            start_over=start_over,
        )
        assert report.records_sent == expected_sent
    assert read_published_ids(spark, topic) == [1, 1, 2, 2, 3, 3, 4, 4]
    assert collect_sorted_tuples(topic.read(spark), *MESSAGE_KEY) == sorted(
        (n % 3, n // 3) for n in range(8)
    )


def test_start_over_builds_numbering_once_and_reads_trips_only_to_publish(
    spark, tmp_path, monkeypatch
):
    for name in ("__init__", "rows"):
        method = getattr(TripNumbering, name)
        monkeypatch.setattr(
            TripNumbering, name, create_autospec(method, side_effect=method)
        )
    zero_fare_trip = make_trip(source_file="b", source_row=0, fare_amount=0.0)
    data_dir = write_tables(
        tmp_path,
        trip_history=[make_trip(source_file="a", source_row=4), zero_fare_trip],
    )
    assert collect_sorted_tuples(replay_start_over(spark, data_dir)) == [
        (1, "a", 1, 1, 1),
        (1, "b", 1, 0, 0),
        (2, "a", 2, 2, 1),
        (2, "b", 2, 0, 0),
    ]
    assert (TripNumbering.__init__.call_count, TripNumbering.rows.call_count) == (1, 2)


@pytest.mark.parametrize("size", ["spark", "large"])
def test_file_counts_include_duplicates_and_exclude_null_or_unknown_ids(request, size):
    session = request.getfixturevalue(size)
    positions = [
        ("", 3),
        *(("a", row) for row in (0, 1, 1, 2, 7, 8, 30)),
        ("b", 0),
        ("c", 5),
    ]
    history_df = make_df_from_tuples(
        session, positions, "source_file string, source_row long"
    )
    ids = [None, -1, 0, *range(1, 9), 2, 8, 10, 11, 2**63 - 1]
    ingested_df = make_df_from_tuples(
        session, [(trip_id,) for trip_id in ids], "trip_id long"
    )
    counts_df = count_rows_by_file(
        TripNumbering(history_df, 4), landed=ingested_df, kept=ingested_df.limit(0)
    )
    assert collect_sorted_tuples(counts_df) == [
        ("", 1, 0),
        ("a", 9, 0),
        ("b", 0, 0),
        ("c", 1, 0),
    ]


def make_trips_with_oversized(count, *oversized_ids):
    flags = ("Y" * 600 if row + 1 in oversized_ids else "N" for row in range(count))
    return [
        make_trip(source_file="a", source_row=n, store_and_fwd_flag=f)
        for n, f in enumerate(flags)
    ]


def test_failed_send_is_logged_resent_and_ingested(spark, tmp_path, progress, caplog):
    history_df = make_df(spark, make_trips_with_oversized(5, 2), HISTORY_SCHEMA)
    topic = FolderTopic(f"{tmp_path}/topic")
    reports_path = f"{tmp_path}/reports"
    size_limited_topic = FolderTopic(topic.path, max_message_bytes=1000)
    report = run_replay(
        history_df,
        size_limited_topic,
        str(progress),
        deliveries=DeliveryLog(spark, reports_path),
    )
    assert report == ReplayReport(4, 1, 5, 0) and "1 of 5 sends failed" in caplog.text

    saved_progress = progress.read_text()
    for expected_resent in (1, 0):
        reports_df = read_parquet(spark, DELIVERY_REPORT_SCHEMA, reports_path)
        assert (
            resend_lost_trips(
                reports_df, history_df, topic, DeliveryLog(spark, reports_path)
            )
            == expected_resent
        )
    assert progress.read_text() == saved_progress

    run_ingest(spark, topic, f"{tmp_path}/raw", f"{tmp_path}/state")
    ingested_rows = collect_sorted_tuples(
        read_parquet(spark, RAW_SCHEMA, f"{tmp_path}/raw"), "trip_id", *SEND_ORDER
    )
    assert [row[2:] for row in ingested_rows] == [
        (0, 0),
        (1, 1),
        (1, 0),
        (2, 0),
        (0, 1),
    ]
    confirmed_df = reports_df.filter("error_text IS NULL")
    assert (
        collect_sorted_tuples(
            confirmed_df.selectExpr("INT(STRING(msg_key))", "sent_at", *MESSAGE_KEY)
        )
        == ingested_rows
    )


def test_batch_with_no_confirmed_sends_aborts_replay(spark, tmp_path, progress, caplog):
    rows = make_trips_with_oversized(160, 50, *range(100, 151))
    sends_df = queries.replay_send_outcomes(
        spark, write_tables(tmp_path, trip_history=rows)
    )
    assert collect_sorted_tuples(
        sends_df, "trip_id", "batch_no", "confirmed", "saved_id"
    ) == [
        (n, (n + 49) // 50, n != 50 and n < 100, 49 if n <= 50 else 99)
        for n in range(1, 151)
    ]
    for send in sends_df.collect():
        success_flags = (
            send.payload_bytes <= 1000,
            not send.error_text,
            send.kafka_offset is not None,
        )
        assert success_flags == (send.confirmed,) * 3
    assert "no send of batch 3 was confirmed" in caplog.text

    rejecting_topic = FolderTopic(f"{tmp_path}/topic", max_message_bytes=1)
    with pytest.raises(BatchRejectedError):
        run_replay(make_history_df(spark, "a"), rejecting_topic, str(progress))
    assert not progress.exists()
