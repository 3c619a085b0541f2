"""Batch cleaning job that reads raw directories, writes the cleaned table and returns a report."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, fields
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, Row, SparkSession

from meterline.errors import JobError
from meterline.functions.payload import encode_payload
from meterline.functions.times import utc_now
from meterline.operators.key_ranges import key_quantiles
from meterline.plans.cleaning import report, rules
from meterline.plans.cleaning.rejects import get_rejected_rows
from meterline.plans.profiling.columns import profile_aggregates
from meterline.schemas import CLEANED_SCHEMA, RAW_SCHEMA
from meterline.sources import files
from meterline.sources.tables import read_parquet

log = logging.getLogger(__name__)

SAMPLE_ROWS = 5


@dataclass(frozen=True)
class CleaningReport:
    """Summary tables for one run: four profile the input and five describe the results."""

    raw_schema: list[Row]
    raw_sample: list[Row]
    missing: list[Row]
    ranges: list[Row]
    funnel: list[Row]
    warnings: list[Row]
    summary: list[Row]
    metrics: list[Row]
    cleaned_sample: list[Row]

    @property
    def rows_in(self) -> int:
        return self.summary[0].original_rows

    @property
    def rows_out(self) -> int:
        return self.summary[0].cleaned_rows

    def __str__(self) -> str:
        return _format_sections(
            {section.name: getattr(self, section.name) for section in fields(self)}
        )


class AllRowsRejectedError(JobError):
    """Raised when the rules reject every row. The existing cleaned table is left unchanged."""

    def __init__(self, cleaning_report: CleaningReport):
        super().__init__(
            f"all {cleaning_report.rows_in} raw rows were removed; nothing was written"
        )
        self.report = cleaning_report


def run_cleaning(
    spark: SparkSession,
    raw_paths: Sequence[str],
    cleaned_path: str,
    consistent_totals: bool = False,
) -> CleaningReport:
    """Clean the raw directories as one table and overwrite ``cleaned_path``, sorted by ``trip_id``.

    Raw files with older schemas are accepted. The output is staged and swapped in once complete, so
    a failure leaves the existing table intact. Raises ``AllRowsRejectedError`` if no row is accepted.

    The input is fully scanned twice: once for profiling, which also yields the sort's range bounds,
    and once for the single shuffle. Nothing is cached, as report metrics are observed during the write.
    """
    files.require_no_path_overlap(spark, cleaned_path, raw_paths)
    files.require_only_part_files(spark, cleaned_path)
    raw_with_address_df = read_parquet(spark, RAW_SCHEMA, *raw_paths, addressed=True)
    raw_df = raw_with_address_df.drop("row_address")
    input_preview = {
        "raw_schema": [
            Row(column_name=name, data_type=dtype) for name, dtype in raw_df.dtypes
        ],
        "raw_sample": _sample_json_rows(raw_df),
    }
    log.info("Cleaning this input\n%s", _format_sections(input_preview))

    quantiles_agg = key_quantiles(raw_with_address_df, "trip_id", "row_address").alias(
        "id_quantiles"
    )
    profile = (
        input_preview
        | raw_with_address_df.select(*profile_aggregates(raw_df), quantiles_agg)
        .first()
        .asDict()
    )
    id_quantiles = profile.pop("id_quantiles")
    all_null_columns = [
        row.column_name for row in profile["missing"] if row.null_rows == row.total_rows
    ]
    fallbacks = rules.detect_fallbacks(raw_df, all_null_columns)
    if fallbacks != rules.NO_FALLBACKS and not rules.has_accepted_rows(
        raw_df, fallbacks
    ):
        result_sections = (
            report.build_cleaning_report(raw_df, fallbacks).first().asDict()
        )
        cleaning_report = CleaningReport(
            **profile, **result_sections, cleaned_sample=[]
        )
        log.info("Cleaning report\n%s", cleaning_report)
        raise AllRowsRejectedError(cleaning_report)
    if fallbacks.no_times:
        log.warning("No trip has both times; skipping the duration and speed rules")
    if fallbacks.no_payment:
        log.warning("No trip has a payment type; skipping the payment rule")

    observation = Observation()
    flagged_df = rules.apply_row_rules(
        rules.deduplicate_trips_sorted(raw_with_address_df, id_quantiles), fallbacks
    )
    flagged_df = report.with_report_columns(flagged_df, consistent_totals).observe(
        observation, *report.report_aggregates()
    )
    cleaned_df = rules.select_accepted_rows(
        rules.apply_repairs(flagged_df, consistent_totals)
    )
    with files.replacing_folder(spark, cleaned_path) as staging_path:
        cleaned_df.withColumn("processed_at", utc_now()).write.parquet(
            staging_path, compression="snappy"
        )

    profile["cleaned_sample"] = _sample_json_rows(
        read_parquet(spark, CLEANED_SCHEMA, cleaned_path)
    )
    cleaning_report = _build_report(spark, profile, observation.get)
    log.info("Cleaning report\n%s", cleaning_report)
    return cleaning_report


def write_rejects(
    spark: SparkSession, raw_paths: Sequence[str], quarantine_path: str
) -> str:
    """Write the rejected rows with the rules they failed, and return the output path.

    Each run writes to its own ``run=<time>`` subdirectory of ``quarantine_path``.
    """
    path = f"{quarantine_path}/run={datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    files.publish_parquet(
        get_rejected_rows(read_parquet(spark, RAW_SCHEMA, *raw_paths, addressed=True)),
        path,
    )
    return path


def _sample_json_rows(rows: DataFrame) -> list[Row]:
    """Return a few complete rows as JSON. They come from the first row group, avoiding a full scan."""
    json_col = encode_payload({field.name: field.dataType for field in rows.schema})
    return rows.select(json_col.alias("row_json")).take(SAMPLE_ROWS)


def _build_report(spark: SparkSession, profile: dict, tally: dict) -> CleaningReport:
    """Build the report, deriving the funnel and summary from the input profile and observed metrics."""
    id_stats = next(
        column for column in profile["missing"] if column.column_name == "trip_id"
    )
    tables = {name: tally[name] for name in ("warnings", "metrics")}
    counts = {name: count for name, count in tally.items() if name not in tables}
    counts |= {
        "after_start": id_stats.total_rows,
        "after_null_trip_id": id_stats.total_rows - id_stats.null_rows,
    }
    values = ", ".join(f"{count}L" for count in counts.values())
    counts_df = spark.sql(f"VALUES ({values}) AS counted ({', '.join(counts)})")
    derived_tables = (
        counts_df.select(report.funnel(), report.summary()).first().asDict()
    )
    return CleaningReport(**profile, **tables, **derived_tables)


def _format_sections(sections: dict[str, list[Row]]) -> str:
    return "\n\n".join(
        f"{name}\n{_format_table(rows)}" for name, rows in sections.items() if rows
    )


def _format_table(rows: list[Row]) -> str:
    cells = [list(rows[0].asDict()), *([str(value) for value in row] for row in rows)]
    widths = [max(map(len, column)) for column in zip(*cells)]
    return "\n".join("  ".join(map(str.rjust, line, widths)) for line in cells)
