"""Query entry points for the maintenance jobs, run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterline.functions.values import nan_as_null
from meterline.plans.maintenance import backfill, compaction, corrections
from meterline.schemas import RAW_SCHEMA
from meterline.sources.scratch import new_scratch_path
from meterline.sources.tables import read_parquet, table_path
from meterline.sources.topics import open_message_topic
from meterline.sources.trip_store import FolderTripStore, read_stored_trips


def legacy_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill legacy messages missing from the raw table into a scratch path and return them."""
    target_path = new_scratch_path(spark, "backfill")
    raw_paths = [table_path(data_dir, "raw_trips")]
    backfill.run_backfill(
        spark, table_path(data_dir, "legacy_trips"), raw_paths, target_path
    )
    return read_parquet(spark, RAW_SCHEMA, target_path)


def compact_raw_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the raw table partitioned by pickup date and summarize each partition."""
    target_path = new_scratch_path(spark, "raw-by-day")
    compaction.run_compaction(spark, [table_path(data_dir, "raw_trips")], target_path)
    return compaction.summarize_by_day(
        read_parquet(spark, compaction.RAW_BY_DAY_SCHEMA, target_path)
    )


def store_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each trip's latest message into a copy of the store; return it with ``merge_action``."""
    store = FolderTripStore(spark, new_scratch_path(spark, "store"))
    store.put(nan_as_null(read_stored_trips(spark, data_dir)))
    actions = corrections.upsert_latest(store, open_message_topic(data_dir).read(spark))
    return (
        store.read()
        .join(actions, "trip_id", "left")
        .fillna({"merge_action": "unchanged"})
    )
