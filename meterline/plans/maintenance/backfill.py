"""Backfill the raw table with records that were never ingested: legacy rows and salvaged messages.

Both jobs are atomic and idempotent. They append only messages missing from both the raw paths and
the target, so a rerun adds no rows. The target may be the ingest job's own raw directory.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, trim
from pyspark.sql.types import StructType

from meterline.functions.times import parse_time
from meterline.functions.values import nan_as_null
from meterline.operators.joins import build_range_filter
from meterline.operators.ranking import first_row_per_key
from meterline.plans.messages.gate import with_ingestion_time
from meterline.plans.messages.salvage import salvage_messages
from meterline.schemas import (
    SOURCE_TO_RAW_TIME_NAMES,
    MESSAGE_KEY,
    RAW_SCHEMA,
    TEXT,
    layout,
)
from meterline.sources import files
from meterline.sources.tables import read_parquet

# The legacy loader often left the timestamp columns null, but it kept the original strings.
LEGACY_SCHEMA = StructType(
    [*RAW_SCHEMA, *layout(**dict.fromkeys(SOURCE_TO_RAW_TIME_NAMES, TEXT))]
)


def get_ingested_offsets(ingested: DataFrame, near: DataFrame) -> DataFrame:
    """Return distinct ingested (partition, offset) pairs, pruned to the offset range of ``near``."""
    return (
        ingested.filter(build_range_filter(near, "kafka_offset"))
        .select(*MESSAGE_KEY)
        .distinct()
    )


def convert_legacy_to_raw(legacy: DataFrame) -> DataFrame:
    """Convert legacy rows to the raw schema, keeping the earliest load of each message.

    Null timestamps are parsed from their string columns. No data quality rules are applied.
    """
    timestamps = {
        timestamp_col: coalesce(timestamp_col, parse_time(trim(string_col)))
        for string_col, timestamp_col in SOURCE_TO_RAW_TIME_NAMES.items()
    }
    converted = nan_as_null(
        legacy.withColumns(timestamps).selectExpr(*RAW_SCHEMA.names)
    )
    return first_row_per_key(converted, MESSAGE_KEY, ["ingestion_time"])


def run_backfill(
    spark: SparkSession, legacy_path: str, raw_paths: Sequence[str], target_path: str
) -> None:
    """Append the legacy messages that have not been ingested to ``target_path``."""
    legacy = read_parquet(spark, LEGACY_SCHEMA, legacy_path)
    _append_missing_rows(convert_legacy_to_raw(legacy), legacy, raw_paths, target_path)


def run_salvage(
    messages: DataFrame, raw_paths: Sequence[str], target_path: str
) -> None:
    """Append the dropped ``messages`` that lenient parsing recovers to ``target_path``."""
    salvaged = with_ingestion_time(salvage_messages(messages))
    _append_missing_rows(salvaged, messages, raw_paths, target_path)


def _append_missing_rows(
    df: DataFrame, source: DataFrame, raw_paths: Sequence[str], target_path: str
) -> None:
    spark = df.sparkSession
    files.make_directory(spark, target_path)
    ingested = read_parquet(
        spark, RAW_SCHEMA, *dict.fromkeys([*raw_paths, target_path])
    )
    missing = df.join(
        get_ingested_offsets(ingested, near=source), list(MESSAGE_KEY), "left_anti"
    )
    files.append_idempotent(
        missing.selectExpr(*RAW_SCHEMA.names),
        target_path,
        f"backfill-{uuid.uuid4().hex}",
    )
