"""Tests for the folder and JDBC trip stores. JDBC tests use Derby, embedded in the Spark JVM."""

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from meterline.errors import JobError
from meterline.functions.payload import decode_payloads
from meterline.plans.maintenance.corrections import upsert_latest
from meterline.plans.messages.gate import to_store_rows
from meterline.schemas import MESSAGE_SCHEMA, STORE_SCHEMA
from meterline.sources.topics import FolderTopic
from meterline.sources.trip_store import open_store
from meterline.streaming.ingest import run_store_load
from tests.rows import (
    make_timestamp,
    make_df,
    make_message,
    make_trip,
    collect_sorted_tuples,
    write,
)
from tests.sessions import new_session


def new_database_url() -> str:
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


@pytest.fixture(params=["folder", "database"])
def store(request, spark, tmp_path):
    location = (
        str(tmp_path / "store") if request.param == "folder" else new_database_url()
    )
    store = open_store(spark, location, batch_size=2)
    store.create_if_missing()
    return store


def make_stored_trip_df(spark, trip_id, **overrides):
    return make_df(
        spark,
        [make_trip(trip_id=trip_id, passenger_count=1, ratecodeid=1, **overrides)],
        STORE_SCHEMA,
    )


def make_store_batch(spark, *messages):
    return to_store_rows(
        decode_payloads(make_df(spark, list(messages), MESSAGE_SCHEMA))
    )


def test_load_keeps_earliest_message_across_batches(spark, store, tmp_path):
    store.put(make_stored_trip_df(spark, 1, fare_amount=99.0))
    batches = [
        [
            make_message(2, 20, fare_amount=2.0),
            make_message(3, 30, fare_amount=3.0),
            make_message(None, 31),
        ],
        [
            make_message(1, 1),
            make_message(2, 10, fare_amount=-1.0),
            make_message(3, 40),
        ],
        [
            make_message(3, 2, store_and_fwd_flag="eleven long"),
            make_message(4, 50, fare_amount=None),
        ],
    ]
    for index, messages in enumerate(batches):
        write(
            tmp_path / "topic" / f"{index}.parquet",
            messages,
            MESSAGE_SCHEMA,
            arrival=index,
        )

    # The second load starts without a checkpoint, so it reprocesses all messages in one batch.
    for files_per_batch in (1, 3):
        topic = FolderTopic(str(tmp_path / "topic"), files_per_batch)
        rejected_path, checkpoint_path = (
            str(tmp_path / f"{name}-{files_per_batch}") for name in "rc"
        )
        run_store_load(spark, topic, store, rejected_path, checkpoint_path)
        fares = collect_sorted_tuples(store.read(), "trip_id", "fare_amount")
        assert fares == [(1, 99), (2, -1), (3, 3), (4, None)]
        reasons = collect_sorted_tuples(
            spark.read.parquet(rejected_path), "kafka_offset", "reason"
        )
        assert reasons == [(2, "flag_too_long"), (31, "no_trip_id")]


def test_values_round_trip_and_final_partial_batch_is_written(spark, store):
    row_overrides = [
        {"store_and_fwd_flag": "🚕" * 10, "pickup_ts": make_timestamp(0.000001)},
        {"store_and_fwd_flag": "N ", "passenger_count": -1.9, "ratecodeid": 3e10},
        {
            "store_and_fwd_flag": None,
            "dropoff_ts": None,
            "extra": 0.1 + 0.2,
            "vendorid": 2**40,
        },
    ]
    batch_df = make_store_batch(
        spark,
        *(make_message(n, n, **overrides) for n, overrides in enumerate(row_overrides)),
    )
    store.insert_first(batch_df.coalesce(1))
    assert store.read().dtypes == batch_df.select(*STORE_SCHEMA.names).dtypes
    assert collect_sorted_tuples(store.read()) == collect_sorted_tuples(
        batch_df, *STORE_SCHEMA.names
    )
    assert collect_sorted_tuples(store.read(), "passenger_count", "ratecodeid")[0] == (
        -1,
        None,
    )


def test_failed_batch_writes_no_rows_and_can_be_retried(spark, store):
    batch_df = make_store_batch(
        spark, *(make_message(n, n) for n in range(6))
    ).repartition(6, "trip_id")
    failing_df = batch_df.withColumn(
        "extra", expr("IF(trip_id = 5, raise_error('task lost'), extra)")
    )
    with pytest.raises(Exception, match="task lost"):
        store.insert_first(failing_df)
    assert store.read().isEmpty()
    for _ in range(2):
        store.insert_first(batch_df)
        assert collect_sorted_tuples(store.read(), "trip_id") == [
            (n,) for n in range(6)
        ]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, store):
    store.put(
        make_stored_trip_df(spark, 1)
        .union(make_stored_trip_df(spark, 2))
        .union(make_stored_trip_df(spark, 9))
    )
    rows = [
        make_message(1, 0),
        make_message(2, 1),
        make_message(2, 2, tip_amount=None),
        make_message(3, 3),
    ]
    messages_df = make_df(spark, rows, MESSAGE_SCHEMA)
    assert collect_sorted_tuples(upsert_latest(store, messages_df)) == [
        (2, "updated"),
        (3, "inserted"),
    ]
    assert upsert_latest(store, messages_df).isEmpty()
    assert collect_sorted_tuples(store.read(), "trip_id", "tip_amount") == [
        (1, 3),
        (2, None),
        (3, 3),
        (9, 3),
    ]


def test_failed_statement_rolls_back_transaction(spark, monkeypatch):
    store = open_store(spark, new_database_url())
    store.create_if_missing()
    store.put(make_stored_trip_df(spark, 1))
    monkeypatch.setattr(
        store, "_insert_unstored", lambda *_: "INSERT INTO nowhere VALUES (1)"
    )
    with pytest.raises(Exception, match="NOWHERE"):
        store.put(make_stored_trip_df(spark, 1, fare_amount=5.0))
    assert collect_sorted_tuples(store.read(), "trip_id", "fare_amount") == [(1, 20)]


def test_folder_store_batch_size_limits_rows_per_file(spark, tmp_path):
    batch_df = make_store_batch(
        spark, *(make_message(n, n) for n in range(5))
    ).coalesce(1)
    open_store(spark, str(tmp_path), batch_size=2).insert_first(batch_df)
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ]
    assert sorted(row_counts) == [1, 2, 2]


def test_small_batch_writes_one_file_despite_many_shuffle_partitions(spark, tmp_path):
    session = new_session(spark, {"spark.sql.shuffle.partitions": "500"})
    store = open_store(session, str(tmp_path / "store"))
    store.put(make_stored_trip_df(session, 0))
    topic_path = write(
        tmp_path / "topic.parquet",
        [make_message(n, n) for n in range(50)],
        MESSAGE_SCHEMA,
    )
    run_store_load(
        session,
        FolderTopic(topic_path),
        store,
        str(tmp_path / "r"),
        str(tmp_path / "c"),
    )
    assert len(store.read().inputFiles()) == 2 and store.read().count() == 50


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(JobError, match="not a plain table name"):
        open_store(spark, new_database_url(), table="trips; DROP TABLE trips")
