"""End-to-end tests for the CLI commands."""

import shlex

import pytest

from meterline.catalog import QUERIES
from meterline.cli import main
from meterline.schemas import TRIP_SCHEMA
from meterline.sources.trip_store import FolderTripStore
from tests.hostile import write_tables
from tests.rows import (
    make_message,
    make_raw_row,
    report,
    make_trip,
    collect_sorted_tuples,
    write,
)

STREAM_ARGS = (
    "--topic {0}/trip_messages.parquet --output {0}/out --checkpoint {0}/state --once"
)


def run(command, base_dir):
    return main(shlex.split(command.format(base_dir)))


def test_pipeline_from_plain_trip_files_to_audited_cleaned_table(
    spark, tmp_path, capsys, caplog
):
    trips = [
        make_trip(),
        make_trip(fare_amount=-1.0),
        make_trip(pulocationid=0),
        make_trip(passenger_count=0.0),
    ]
    write(tmp_path / "january.parquet", trips, TRIP_SCHEMA)
    write_tables(tmp_path)
    for command in (
        "replay --history {0}/january.parquet --plain-files --topic {0}/topic --progress {0}/sent",
        "ingest --topic {0}/topic --output {0}/raw --checkpoint {0}/one --once",
        "load-store --topic {0}/topic --store {0}/store --set-aside {0}/refused"
        " --checkpoint {0}/two --once",
        "clean --raw {0}/raw --cleaned {0}/cleaned --set-aside {0}/rejects",
        "clean --raw {0}/raw --cleaned {0}/cleaned --set-aside {0}/rejects",
        "merge-loads --raw {0}/raw",
        "publish-mart --cleaned {0}/cleaned --zones {0}/taxi_zones.parquet --output {0}/mart",
        "audit --raw {0}/raw --cleaned {0}/cleaned --trip-id 4",
    ):
        assert run(command, tmp_path) == 0

    assert FolderTripStore(spark, f"{tmp_path}/store").read().count() == 4
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/rejects"), "trip_id"
    ) == [(3,), (3,)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/mart/zones"), "locationid"
    ) == [(100,), (200,)]
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/cleaned"), "trip_id"
    ) == [(1,), (4,)]
    assert "rows_removed" in caplog.text and "distinct_ids" in capsys.readouterr().out


RAW_ARGS = "--raw {0}/raw_trips.parquet"
TOPIC_ARGS = "--topic {0}/trip_messages.parquet"
HISTORY_ARGS = "--history {0}/trip_history.parquet"
REPORTS_ARGS = "--reports {0}/delivery_reports.parquet"
OUTPUT_PATH = "{0}/out"


@pytest.mark.parametrize(
    ("command", "column", "values"),
    [
        (
            f"query --name clean_summary --data {{0}} --output {OUTPUT_PATH}",
            "cleaned_rows",
            [1],
        ),
        (
            f"run-all {HISTORY_ARGS} --work {{0}}/work --cleaned {OUTPUT_PATH} --start-over",
            "trip_id",
            [1],
        ),
        (
            f"resend {HISTORY_ARGS} {REPORTS_ARGS} --topic {OUTPUT_PATH}",
            "kafka_offset",
            [0],
        ),
        (
            f"correct-store {TOPIC_ARGS} --store {OUTPUT_PATH}",
            "fare_amount",
            [None, 20],
        ),
        (
            f"update-cleaned {RAW_ARGS} {TOPIC_ARGS} --output {OUTPUT_PATH}",
            "total_amount",
            [28.75],
        ),
        (
            f"backfill --legacy {{0}}/legacy_trips.parquet {RAW_ARGS} --output {OUTPUT_PATH}",
            "trip_id",
            [2],
        ),
        (
            f"salvage {TOPIC_ARGS} {RAW_ARGS} --output {OUTPUT_PATH}",
            "fare_amount",
            [7.5],
        ),
        (
            f"compact {RAW_ARGS} --output {OUTPUT_PATH} --dates 2025-01-06",
            "trip_id",
            [1],
        ),
        (f"stream-clean {STREAM_ARGS}", "avg_speed_mph", [15]),
        (f"stream-dedup {STREAM_ARGS}", "trip_id", [1]),
        (f"watch-zones {STREAM_ARGS}", "fare_sum", [20]),
        (f"watch-rejects {STREAM_ARGS}", "dropped", [1]),
        (f"watch-bursts {STREAM_ARGS}", "messages", [2]),
        (f"watch-gaps {STREAM_ARGS}", "kafka_offset", [0, 2]),
        (f"watch-versions {STREAM_ARGS}", "version_no", [None, 1]),
        (
            f"watch-districts {STREAM_ARGS} --zones {{0}}/taxi_zones.parquet",
            "usual_fares",
            [None, 20],
        ),
        (
            f"watch-deliveries {STREAM_ARGS} {REPORTS_ARGS}",
            "seen",
            [*[None] * 4, True, True],
        ),
    ],
    ids=lambda value: value.split()[0] if isinstance(value, str) else "",
)
def test_command_writes_expected_output(spark, tmp_path, command, column, values):
    timestamp_strings = {"tpep_pickup_datetime": "NaT", "tpep_dropoff_datetime": "NaT"}
    write_tables(
        tmp_path,
        trip_history=[make_trip(source_file="a", source_row=0)],
        trip_messages=[make_message(1, 0), make_message(2, 1, fare_amount="7.5")],
        raw_trips=[make_raw_row(1, 0)],
        legacy_trips=[make_raw_row(2, 1) | timestamp_strings],
        delivery_reports=[report(1, 1, 1, error_text="timed out"), report(1, 1, 2)],
    )
    assert run(command, tmp_path) == 0
    read_options = {
        "recursiveFileLookup": True,
        "mergeSchema": True,
        "pathGlobFilter": "*.parquet",
    }
    output_df = spark.read.parquet(f"{tmp_path}/out", **read_options)
    assert [value for (value,) in collect_sorted_tuples(output_df, column)] == values


def test_job_error_returns_exit_code_one(spark, tmp_path, caplog):
    write_tables(tmp_path)
    assert run("clean --raw {0}/raw_trips.parquet --cleaned {0}/cleaned", tmp_path) == 1
    assert "nothing was written" in caplog.text and not (tmp_path / "cleaned").exists()


def test_list_prints_one_line_per_query(capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
