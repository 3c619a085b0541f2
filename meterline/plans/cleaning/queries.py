"""Query entry points for the cleaning jobs and reports, run against a data directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import ArrayType, StructType

from meterline.functions.values import array_literal
from meterline.plans.cleaning import inspection, job, report
from meterline.plans.cleaning.incremental import IncrementalCleanedTable
from meterline.plans.cleaning.tables import cleaned_trips
from meterline.schemas import CLEANED_SCHEMA, RAW_SCHEMA, TEXT, layout
from meterline.sources.scratch import new_scratch_path
from meterline.sources.tables import (
    empty_dataframe,
    read_parquet,
    read_table,
    table_path,
)
from meterline.sources.topics import open_message_topic

log = logging.getLogger(__name__)


def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the raw trips and return the output table."""
    return _run_cleaning(spark, table_path(data_dir, "raw_trips"))


def clean_trips_consistent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the trips, repairing all eight fees first so each total equals the sum of its parts."""
    return _run_cleaning(
        spark, table_path(data_dir, "raw_trips"), consistent_totals=True
    )


def clean_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job and return the schema and sample rows from its report."""
    raw_paths = [table_path(data_dir, "raw_trips")]
    try:
        run_report = job.run_cleaning(
            spark, raw_paths, new_scratch_path(spark, "cleaned")
        )
    except job.AllRowsRejectedError as error:
        log.error("%s", error)
        run_report = error.report
    entries = [
        ("raw_schema", name, data_type, None)
        for name, data_type in run_report.raw_schema
    ]
    for section in ("raw_sample", "cleaned_sample"):
        rows = enumerate(getattr(run_report, section), 1)
        entries += [
            (section, str(row_number), None, row.row_json) for row_number, row in rows
        ]
    schema = layout(section=TEXT, item=TEXT, data_type=TEXT, row_json=TEXT)
    entries_array = array_literal(
        [dict(zip(schema.names, entry)) for entry in entries], ArrayType(schema)
    )
    return spark.range(1).select(inline(entries_array))


def clean_legacy_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job on the legacy trips, whose missing values trigger the rule fallbacks."""
    return _run_cleaning(spark, table_path(data_dir, "legacy_trips"))


def cleaned_table_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table, read it back and reconcile its row count and ids with the raw table."""
    raw = read_table(spark, data_dir, "raw_trips")
    return inspection.audit_ids(raw, clean_trips(spark, data_dir))


def clean_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the removed and remaining row counts for each rule, in rule order."""
    return _get_report_section(spark, data_dir, "funnel")


def clean_step_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suspicious values between cleaning steps, such as zones outside the official range."""
    return _get_report_section(spark, data_dir, "warnings")


def clean_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input and output row counts, the removal rate and cleaned counts by quality flag."""
    return _get_report_section(spark, data_dir, "summary")


def clean_metric_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, sample stddev, min and max of the cleaned distance, fare and total."""
    return _get_report_section(spark, data_dir, "metrics")


def clean_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected rows and return each with its failed rule and the validated columns."""
    quarantine_path = new_scratch_path(spark, "rejects")
    job.write_rejects(spark, [table_path(data_dir, "raw_trips")], quarantine_path)
    return read_parquet(
        spark, StructType([*RAW_SCHEMA, *layout(rule_name=TEXT)]), quarantine_path
    ).select(
        "trip_id",
        "kafka_partition",
        "kafka_offset",
        "ingestion_time",
        "rule_name",
        "pickup_ts",
        "dropoff_ts",
        "trip_distance",
        "fare_amount",
        "pulocationid",
        "dolocationid",
        "payment_type",
    )


def raw_vs_clean_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's non-null count before and after cleaning."""
    raw = read_table(spark, data_dir, "raw_trips")
    return inspection.compare_non_null_counts(raw, cleaned_trips(spark, data_dir))


def trip_lookup(spark: SparkSession, data_dir: str, trip_id: int = 430) -> DataFrame:
    """Look up a cleaned trip by id. The result is empty if the trip is unknown or was rejected."""
    return inspection.find_cleaned_trip(
        read_table(spark, data_dir, "raw_trips"), trip_id
    )


def first_trips_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 trips by id from the raw and cleaned tables, for manual inspection."""
    raw = read_table(spark, data_dir, "raw_trips")
    cleaned = inspection.preview_trips(inspection.clean_lowest_ids(raw), "cleaned")
    return inspection.preview_trips(raw, "raw").union(cleaned)


def incremental_clean_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned table, merge in the messages not yet ingested, and return the result."""
    raw_paths = [table_path(data_dir, "raw_trips")]
    table = IncrementalCleanedTable(
        spark, raw_paths, new_scratch_path(spark, "incremental")
    )
    table.create_if_missing()
    table.merge(open_message_topic(data_dir).read(spark))
    return table.read().drop("ingestion_time")


def _run_cleaning(
    spark: SparkSession, raw_path: str, consistent_totals: bool = False
) -> DataFrame:
    cleaned_path = new_scratch_path(spark, "cleaned")
    try:
        job.run_cleaning(spark, [raw_path], cleaned_path, consistent_totals)
    except job.AllRowsRejectedError as error:
        log.error("%s", error)
        return empty_dataframe(spark, CLEANED_SCHEMA)
    return read_parquet(spark, CLEANED_SCHEMA, cleaned_path)


def _get_report_section(spark: SparkSession, data_dir: str, section: str) -> DataFrame:
    raw = read_table(spark, data_dir, "raw_trips")
    return report.build_cleaning_report(raw).selectExpr(f"inline({section})")
