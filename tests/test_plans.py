"""Tests for the physical plan properties that determine job cost at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO
from unittest.mock import Mock

import pytest

from meterline.catalog import QUERIES
from meterline.errors import JobError
from meterline.operators.joins import BROADCAST_ROWS_SETTING, lookup_join
from meterline.plans.cleaning import rules
from meterline.plans.messages.gate import kept_messages
from meterline.plans.replay.numbering import TripNumbering
from meterline.schemas import MESSAGE_KEY, RAW_SCHEMA
from meterline.sources import topics
from meterline.sources.scratch import new_scratch_path, get_scratch_root
from meterline.sources.tables import (
    read_parquet,
    read_table,
    read_trip_files,
    table_path,
)
from meterline.sources.topics import FolderTopic, PublishBatch
from tests.rows import collect_sorted_tuples
from tests.sessions import new_session


@pytest.fixture(scope="module")
def spark(spark):
    """Return a session that prints plans without truncation."""
    limit_keys = (
        "spark.sql.maxMetadataStringLength",
        "spark.sql.debug.maxToStringFields",
    )
    return new_session(spark, dict.fromkeys(limit_keys, "10000"))


def get_physical_plan(df):
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def find_shuffles(df):
    return re.findall(r"\bExchange (\w+)", get_physical_plan(df))


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return set(re.findall(r"(\w+):", " ".join(schemas)))


def test_cleaning_partially_deduplicates_before_single_shuffle(spark, sample_dir):
    cleaned_df = rules.clean_trips(read_table(spark, sample_dir, "raw_trips"))
    assert find_shuffles(cleaned_df) == ["hashpartitioning"]
    before_shuffle = get_physical_plan(cleaned_df).split("Exchange")[1]
    assert re.search(r"WindowGroupLimit .* Partial", before_shuffle)
    assert "PushedFilters: [IsNotNull(trip_id)]" in before_shuffle


def test_report_shuffles_rule_results_instead_of_input_columns(spark, sample_dir):
    revenue_df = rules.clean_trips(read_table(spark, sample_dir, "raw_trips")).select(
        "total_amount"
    )
    after_shuffle = get_physical_plan(revenue_df).split("Exchange")[0]
    assert not re.search("mta_tax|pickup_ts|pulocationid", after_shuffle)
    assert "store_and_fwd_flag" not in get_scanned_columns(revenue_df)


def test_sorted_deduplication_uses_one_shuffle_without_sampling(spark, sample_dir):
    raw_df = read_parquet(
        spark, RAW_SCHEMA, table_path(sample_dir, "raw_trips"), addressed=True
    )
    uniform_df, skewed_df = (
        rules.deduplicate_trips_sorted(raw_df, [*ids, *range(9, 40)])
        for ids in ([7, 8], [7, 7])
    )
    assert find_shuffles(uniform_df) == ["shufflepartitionidpassthrough"]
    assert (
        get_physical_plan(uniform_df).count("FileScan") == 1
        and get_physical_plan(uniform_df).count("Sort ") == 1
    )
    assert find_shuffles(skewed_df) == [
        "shufflepartitionidpassthrough",
        "hashpartitioning",
    ]
    _, lookup_scan = re.findall("FileScan.*", get_physical_plan(skewed_df))
    assert "EqualTo(trip_id,7)" in lookup_scan and "fare_amount" not in lookup_scan


def test_preview_pushes_upper_bound_down_to_parquet(spark, sample_dir):
    assert "LessThanOrEqual(trip_id," in get_physical_plan(
        QUERIES["first_trips_preview"](spark, sample_dir)
    )


@pytest.mark.parametrize("name", ["approx_metric_quantiles", "approx_distinct_trips"])
def test_sketches_of_skewed_groups_are_merged_in_two_stages(spark, sample_dir, name):
    *_, second_shuffle, first_shuffle = re.findall(
        r"Exchange (.*)", get_physical_plan(QUERIES[name](spark, sample_dir))
    )
    assert "lane" in first_shuffle and "lane" not in second_shuffle


def test_lookup_filter_is_pushed_down_to_parquet(spark, sample_dir):
    assert "EqualTo(trip_id,430)" in get_physical_plan(
        QUERIES["trip_lookup"](spark, sample_dir)
    )


def test_files_without_gaps_are_numbered_without_shuffle(spark, sample_dir):
    history_df = read_trip_files(spark, table_path(sample_dir, "trip_history"))
    assert find_shuffles(TripNumbering(history_df).rows()) == []


def test_resumed_replay_skips_already_sent_files_and_rows(spark, sample_dir):
    numbering = TripNumbering(read_table(spark, sample_dir, "trip_history"))
    plan = get_physical_plan(numbering.rows(first_id=numbering.trips - 5))
    assert (
        "GreaterThanOrEqual(source_file" in plan
        and "GreaterThanOrEqual(source_row" in plan
    )


@pytest.mark.parametrize(
    ("size", "join"), [("spark", "BroadcastHash"), ("large", "ShuffledHash")]
)
def test_messages_with_id_gaps_are_published_without_sort(
    request, tmp_path, monkeypatch, size, join
):
    session = request.getfixturevalue(size)
    topic = FolderTopic(str(tmp_path))
    columns = ("id AS trip_id", "STRING(id) AS msg_key", "repeat(id, 99) AS msg_value")
    messages_df = session.range(1, 10).filter("id != 4").selectExpr(*columns)
    monkeypatch.setattr(
        topics, "_confirmed", write_spy := Mock(wraps=topics._confirmed)
    )
    topic.publish(messages_df, PublishBatch(1, 9, 8))

    downstream_plan, _ = get_physical_plan(write_spy.call_args.args[0]).split(
        "Range (1, 10"
    )
    assert f"{join}Join" in downstream_plan and not re.search(
        "Sort|Window", downstream_plan
    )
    assert collect_sorted_tuples(
        topic.read(session).selectExpr("INT(STRING(msg_key))", *MESSAGE_KEY)
    ) == [
        (trip_id, index % 3, index // 3)
        for index, trip_id in enumerate([1, 2, 3, 5, 6, 7, 8, 9])
    ]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        (
            "raw_range_profile",
            {"pulocationid", "dolocationid", "trip_distance", "fare_amount"},
        ),
        ("duplicate_trip_ids", {"trip_id"}),
        ("source_missing_profile", {"source_file", "passenger_count", "ratecodeid"}),
        ("consumer_lag", {"kafka_partition", "kafka_offset", "kafka_timestamp"}),
    ],
)
def test_profile_prunes_columns_and_shuffles_once(spark, sample_dir, name, columns):
    result_df = QUERIES[name](spark, sample_dir)
    assert (
        get_scanned_columns(result_df) == columns and len(find_shuffles(result_df)) == 1
    )


def test_duplicates_are_selected_before_single_shuffle(spark, sample_dir):
    session = new_session(spark, {BROADCAST_ROWS_SETTING: "300"})
    duplicates_df = QUERIES["duplicate_conflicts"](session, sample_dir)
    assert find_shuffles(duplicates_df) == ["hashpartitioning"]
    assert (
        "BroadcastHashJoin"
        in get_physical_plan(duplicates_df).split("Exchange hashpartitioning")[1]
    )
    assert duplicates_df.count() > 300, "more ids repeat than could be broadcast"


def test_message_validation_avoids_redundant_parsing_shuffles_and_python_udfs(
    spark, sample_dir
):
    plan = get_physical_plan(
        kept_messages(read_table(spark, sample_dir, "trip_messages"))
    )
    assert (
        plan.count("from_json(") == 2
    ), "the typed parse, and the strict one for doubtful rows"
    assert not re.search("Exchange|Python", plan)


def test_lookup_over_row_limit_is_not_broadcast(spark, large):
    def get_join_plan(session):
        return get_physical_plan(
            lookup_join(session.range(100), session.range(10), ["id"])
        )

    assert "Broadcast" in get_join_plan(spark) and "Broadcast" not in get_join_plan(
        large
    )


def test_zone_paths_over_row_limit_are_not_broadcast(large, hostile_dir, monkeypatch):
    monkeypatch.setattr(
        "pyspark.sql.functions.broadcast", Mock(side_effect=AssertionError)
    )
    assert not QUERIES["fastest_zone_paths"](large, hostile_dir).isEmpty()


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert new_scratch_path(spark, "any").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        get_scratch_root(cluster_session)
