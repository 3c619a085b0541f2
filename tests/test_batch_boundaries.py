"""Test that streaming results do not depend on micro-batch boundaries, input order or restarts."""

from concurrent.futures import ThreadPoolExecutor
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from meterline.catalog import QUERIES
from meterline.schemas import DELIVERY_REPORT_SCHEMA, MESSAGE_SCHEMA
from meterline.sources import tables
from meterline.sources.topics import FolderTopic
from meterline.streaming import (
    delivery_match,
    district_totals,
    ingest,
    offset_gaps,
    refine,
    versions,
    windows,
)
from meterline.streaming.runner import run_stream
from tests.compare import assert_same_table, compute_expected_table
from tests.hostile import FILES_PER_TABLE
from tests.rows import (
    make_df_from_tuples,
    make_message,
    report,
    collect_sorted_tuples,
    write,
)
from tests.sessions import new_session

EXACT_MATCH_QUERIES = (
    "stream_delivery_match",
    "stream_district_totals",
    "store_load",
    "topic_to_both_sinks",
    "stream_clean",
    "stream_zone_windows",
    "stream_reject_alerts",
    "stream_send_sessions",
    "stream_offset_gaps",
    "trip_version_history",
)


def run_with_one_failure(stream, sinks, *arguments):
    """Fail the second micro-batch after all sinks have written, then restart to replay it."""
    batch_counter = count()

    def fail_once(_batch, _batch_id):
        if next(batch_counter) == 1:
            raise OSError("simulated crash")

    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run_stream(stream, [*sinks, fail_once], *arguments)
    run_stream(stream, [*sinks, fail_once], *arguments)
    assert next(batch_counter) == FILES_PER_TABLE + 1


@pytest.fixture(scope="module")
def results(spark, hostile_dir):
    """Run the queries with one micro-batch per file of the hostile dataset, whose rows are shuffled."""

    def run_query(name):
        return QUERIES[name](new_session(spark, {}), hostile_dir).toArrow()

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        patch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
        modules = (
            delivery_match,
            district_totals,
            ingest,
            offset_gaps,
            refine,
            versions,
            windows,
        )
        for module in modules:
            patch.setattr(module, "run_stream", run_with_one_failure)
        names = (*EXACT_MATCH_QUERIES, "stream_dedup", "stream_progress_log")
        return {name: pool.submit(run_query, name) for name in names}


@pytest.mark.parametrize("name", EXACT_MATCH_QUERIES)
def test_final_table_matches_single_batch_result(results, hostile_dir, name):
    assert_same_table(results[name].result(), compute_expected_table(hostile_dir, name))


def test_dedup_emits_one_ingested_row_per_trip(results, hostile_dir):
    ingested_rows = compute_expected_table(hostile_dir, "stream_ingest").to_pylist()
    deduplicated_rows = results["stream_dedup"].result().to_pylist()
    assert sorted(row["trip_id"] for row in deduplicated_rows) == sorted(
        {row["trip_id"] for row in ingested_rows}
    )
    assert all(row in ingested_rows for row in deduplicated_rows)


def test_progress_log_does_not_double_count_replayed_batch(results, hostile_dir):
    (expected_totals,) = compute_expected_table(
        hostile_dir, "stream_progress_log"
    ).to_pylist()
    expected_totals["batches"] = FILES_PER_TABLE
    assert results["stream_progress_log"].result().to_pylist() == [expected_totals]


def test_corrections_retract_huge_fare_exactly_and_drop_empty_group(spark, tmp_path):
    batches = [
        [make_message(1, 0, fare_amount=10.01), make_message(2, 1, fare_amount=1e18)],
        [make_message(3, 2, pulocationid=1)],
        [make_message(2, 3, fare_amount=0.01), make_message(3, 4, fare_amount=0.01)],
    ]
    for batch_id, messages in enumerate(batches):
        write(
            tmp_path / f"topic/{batch_id}.parquet",
            messages,
            MESSAGE_SCHEMA,
            arrival=batch_id,
        )
    zones = make_df_from_tuples(
        spark, [(1, "East"), (100, "West")], "locationid bigint, district string"
    )
    totals = district_totals.DistrictTotals(zones, str(tmp_path / "totals"))
    totals.follow(
        FolderTopic(str(tmp_path / "topic"), files_per_batch=1), str(tmp_path / "state")
    )
    assert collect_sorted_tuples(totals.read(), "district", "trips", "fare_sum") == [
        ("West", 3, pytest.approx(10.03, abs=1e-9))
    ]


def test_pending_send_is_rewritten_only_when_matched(spark, tmp_path):
    write(
        tmp_path / "reports/0.parquet",
        [report(1, 1, 1), report(1, 1, 2)],
        DELIVERY_REPORT_SCHEMA,
    )
    for batch_id, trip_id in enumerate((8, 2)):
        write(
            tmp_path / f"topic/{batch_id}.parquet",
            [make_message(trip_id, batch_id)],
            MESSAGE_SCHEMA,
            batch_id,
        )
    matcher = delivery_match.DeliveryMatch(
        spark, str(tmp_path / "reports"), str(tmp_path / "match")
    )
    matcher.follow(
        FolderTopic(str(tmp_path / "topic"), files_per_batch=1), str(tmp_path / "state")
    )
    assert collect_sorted_tuples(matcher.read()) == [(1, 1, 1, 1, 0, 0)]
    second_batch_df = spark.read.parquet(f"{matcher.sends.path}/{1:012}-{1:012}")
    assert collect_sorted_tuples(second_batch_df, "msg_key", "seen") == [(b"2", True)]


def test_late_message_splits_existing_version(spark, tmp_path):
    batches = [make_message(1, 0), make_message(1, 5), make_message(1, 6)], [
        make_message(1, 3, fare_amount=9.0)
    ]
    for batch_id, messages in enumerate(batches):
        write(
            tmp_path / f"topic/{batch_id}.parquet",
            messages,
            MESSAGE_SCHEMA,
            arrival=batch_id,
        )
    trip_versions = versions.TripVersions(spark, str(tmp_path / "versions"))
    trip_versions.follow(
        FolderTopic(str(tmp_path / "topic"), files_per_batch=1), str(tmp_path / "state")
    )
    validity_exprs = "second(valid_from)", "second(valid_to)"
    assert collect_sorted_tuples(
        trip_versions.read().selectExpr(
            "version_no", *validity_exprs, "messages", "fare_amount"
        )
    ) == [
        (1, 0, 3, 1, 20),
        (2, 3, 5, 1, 9),
        (3, 5, None, 2, 20),
    ]
