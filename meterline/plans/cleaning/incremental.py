"""Incremental updates to the cleaned table from new raw rows and messages."""

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct
from pyspark.sql.types import StructType

from meterline.operators.joins import build_range_filter
from meterline.plans.cleaning import rules
from meterline.plans.maintenance.backfill import get_ingested_offsets
from meterline.plans.messages.gate import kept_messages, with_ingestion_time
from meterline.schemas import (
    BOOLEAN,
    CLEANED_SCHEMA,
    MESSAGE_KEY,
    RAW_SCHEMA,
    SEND_ORDER,
    layout,
)
from meterline.sources import files
from meterline.sources.keyed_table import TRIP_ID_BUCKET_EXPR, KeyedTable
from meterline.sources.scratch import materialize
from meterline.sources.tables import empty_dataframe, read_parquet


class IncrementalCleanedTable:
    """A table under ``path`` equivalent to a full cleaning of the raw data and all merged messages.

    ``trips`` stores the cleaned rows. ``arrivals`` stores the merged messages in raw form, because
    even a rejected first row must suppress later duplicates of its trip. ``merged.json`` is a
    checkpoint of the processed raw files, so ingestion can keep writing concurrently.
    """

    def __init__(self, spark: SparkSession, raw_paths: Sequence[str], path: str):
        self.spark, self.raw_paths = spark, raw_paths
        self.arrivals_path = f"{path}/arrivals"
        self.record_path = f"{path}/merged.json"
        schema = StructType(
            [*CLEANED_SCHEMA, *layout(is_new=BOOLEAN, is_removed=BOOLEAN)]
        )
        self.trips = KeyedTable(
            spark, f"{path}/trips", schema, ["trip_id"], TRIP_ID_BUCKET_EXPR
        )

    def create_if_missing(self) -> None:
        """Initialize the table from the raw directories unless a checkpoint already exists."""
        files.make_directory(self.spark, self.arrivals_path)
        if not files.exists(self.spark, self.record_path):
            raw_files = self._raw_files()
            existing_df = self._known_rows(raw_files)
            fallbacks = rules.detect_fallbacks(existing_df)
            self._rebuild(existing_df, fallbacks)
            self._record(raw_files, fallbacks)

    def read(self) -> DataFrame:
        """Return the cleaned trips; ``is_new`` flags those that come from a merged message."""
        return self.trips.read().filter("NOT is_removed").drop("is_removed")

    def merge(self, messages_df: DataFrame) -> None:
        """Merge new raw files and any valid messages that have not been ingested yet.

        Only trips whose first row changes are upserted. The checkpoint is written last, so a failed
        merge can be retried safely, and repeating a completed merge is a no-op.
        """
        checkpoint = json.loads(files.read_text(self.spark, self.record_path))
        raw_files = self._raw_files()
        existing_df = self._known_rows(raw_files.intersection(checkpoint["files"]))
        new_raw_df = self._raw_rows(raw_files.difference(checkpoint["files"]))
        new_df = materialize(
            new_raw_df.union(
                _decode_new_messages(messages_df, existing_df.union(new_raw_df))
            )
        )
        if new_df.isEmpty():
            return
        fallbacks = rules.detect_fallbacks(existing_df.union(new_df))
        if asdict(fallbacks) == checkpoint["fallbacks"]:
            self.trips.upsert(
                _build_upsert_rows(
                    _select_new_first_rows(new_df, existing_df), fallbacks
                )
            )
        else:
            # The new rows enable or disable a rule for the whole table, which requires a full rebuild.
            self._rebuild(existing_df.union(new_df), fallbacks)
        arrivals_df = new_df.filter("is_new").drop("is_new")
        files.append_idempotent(
            arrivals_df, self.arrivals_path, str(self.trips.version())
        )
        self._record(raw_files, fallbacks)

    def _raw_files(self) -> set[str]:
        return set(read_parquet(self.spark, RAW_SCHEMA, *self.raw_paths).inputFiles())

    def _raw_rows(self, raw_files: Collection[str]) -> DataFrame:
        reader = self.spark.read.schema(RAW_SCHEMA)
        df = (
            reader.parquet(*map(unquote, raw_files))
            if raw_files
            else empty_dataframe(self.spark, RAW_SCHEMA)
        )
        return df.withColumn("is_new", lit(False))

    def _known_rows(self, raw_files: Collection[str]) -> DataFrame:
        arrivals_df = read_parquet(self.spark, RAW_SCHEMA, self.arrivals_path)
        return self._raw_rows(raw_files).union(
            arrivals_df.withColumn("is_new", lit(True))
        )

    def _rebuild(self, df: DataFrame, fallbacks: rules.RuleFallbacks) -> None:
        self.trips.replace(
            _build_upsert_rows(rules.deduplicate_trips(df), fallbacks).filter(
                "NOT is_removed"
            )
        )

    def _record(
        self, raw_files: Collection[str], fallbacks: rules.RuleFallbacks
    ) -> None:
        checkpoint = {"fallbacks": asdict(fallbacks), "files": sorted(raw_files)}
        files.write_text(self.spark, self.record_path, json.dumps(checkpoint, indent=2))


def _decode_new_messages(messages_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Decode the valid messages not yet ingested. Ingested ones are filtered out before decoding."""
    ingested_offsets_df = get_ingested_offsets(existing_df, near=messages_df)
    new_messages_df = messages_df.join(
        ingested_offsets_df, list(MESSAGE_KEY), "left_anti"
    )
    return with_ingestion_time(kept_messages(new_messages_df)).withColumn(
        "is_new", lit(True)
    )


def _select_new_first_rows(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the new rows that precede every other row of their trip in send order."""
    send_order = struct(*SEND_ORDER)
    candidates_df = existing_df.filter(build_range_filter(new_df, "trip_id"))
    earliest_df = rules.deduplicate_trips(candidates_df).select(
        "trip_id", send_order.alias("earliest_known")
    )
    return (
        rules.deduplicate_trips(new_df)
        .join(earliest_df, "trip_id", "left")
        .filter(col("earliest_known").isNull() | (send_order < col("earliest_known")))
    )


def _build_upsert_rows(
    deduplicated_df: DataFrame, fallbacks: rules.RuleFallbacks
) -> DataFrame:
    """Apply rules and repairs to deduplicated rows, keeping rejected rows as tombstones."""
    repaired_df = rules.apply_repairs(rules.apply_row_rules(deduplicated_df, fallbacks))
    return repaired_df.withColumn("is_removed", expr(f"NOT {rules.IS_ACCEPTED}"))
