"""Summaries of past replay runs, built from delivery reports and saved progress states."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr

from meterline.functions.payload import parse_message_key
from meterline.operators.joins import lookup_join
from meterline.plans.replay.job import BATCH_SIZE
from meterline.plans.replay.numbering import TripNumbering
from meterline.sources.progress import parse_saved_trip_id
from meterline.sources.scratch import materialize

BATCH_KEY = ("run_id", "batch_no")
REPORT_KEY = (*BATCH_KEY, "msg_key")


def deduplicate_sends(reports: DataFrame) -> DataFrame:
    """Deduplicate reports to one row per send. Any non-null error text, even empty, is a failure."""
    return reports.selectExpr(
        *REPORT_KEY, "sent_at", "reported_at", "error_text IS NULL AS confirmed"
    ).dropDuplicates(list(REPORT_KEY))


def _get_sends_with_trip_id(reports: DataFrame) -> DataFrame:
    return (
        deduplicate_sends(reports)
        .withColumn("trip_id", parse_message_key("msg_key"))
        .drop("msg_key")
    )


def summarize_batches(reports: DataFrame) -> DataFrame:
    """Summarize each batch's confirmed and failed sends, with two candidate checkpoint ids.

    ``progress_id`` is the highest confirmed id; checkpointing it skips any failed trips below it.
    ``safe_id`` is the highest confirmed id below the first failure, so it skips none.
    """
    sends = materialize(
        _get_sends_with_trip_id(reports).select(*BATCH_KEY, "trip_id", "confirmed")
    )
    first_failures = (
        sends.filter("NOT confirmed")
        .groupBy(*BATCH_KEY)
        .agg(F.min("trip_id").alias("failed_id"))
    )
    is_safe = "confirmed AND (failed_id IS NULL OR trip_id < failed_id)"
    return (
        lookup_join(sends, first_failures, BATCH_KEY, "left")
        .groupBy(*BATCH_KEY)
        .agg(
            expr("count(*) AS sent"),
            expr("count_if(confirmed) AS confirmed"),
            expr("count_if(NOT confirmed) AS failed"),
            expr("min(trip_id) AS first_id"),
            expr("max(trip_id) AS last_id"),
            expr("max(IF(confirmed, trip_id, NULL)) AS progress_id"),
            expr(f"max(IF({is_safe}, trip_id, NULL)) AS safe_id"),
            expr("NOT bool_or(confirmed) AS aborted"),
        )
    )


def summarize_runs(reports: DataFrame, states: DataFrame) -> DataFrame:
    """Compute totals per run. ``unsaved`` counts confirmed sends above the run's checkpoint id."""
    checkpoints = states.select(
        "run_id", parse_saved_trip_id(col("state_json")).alias("saved_id")
    )
    joined = lookup_join(
        _get_sends_with_trip_id(reports), checkpoints, ["run_id"], "left"
    )
    sends = joined.fillna({"saved_id": 0})
    return sends.groupBy("run_id").agg(
        expr("count(DISTINCT batch_no) AS batches"),
        expr("count(*) AS sent"),
        expr("count_if(NOT confirmed) AS failed"),
        expr("min(sent_at) AS started_at"),
        expr("max(reported_at) AS ended_at"),
        expr("max(saved_id) AS saved_id"),
        expr("count_if(confirmed AND trip_id > saved_id) AS unsaved"),
    )


def plan_next_batches(
    states: DataFrame, history: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Compute the resume position and the number of remaining trips for each saved state.

    A state that is not ``readable`` restarts from the first trip.
    """
    numbering = TripNumbering(history.select("source_file", "source_row"))
    trip_count_sql = f"{numbering.trips}L"
    checkpoints = materialize(
        states.select("run_id", parse_saved_trip_id(col("state_json")).alias("saved"))
    )
    resume_positions = checkpoints.selectExpr(
        "run_id",
        "saved IS NOT NULL AS readable",
        "coalesce(saved, 0) AS last_trip_id",
        f"{trip_count_sql} - least(greatest(last_trip_id, 0), {trip_count_sql}) AS remaining",
        f"IF(remaining > 0, {trip_count_sql} - remaining + 1, NULL) AS next_first_id",
        f"next_first_id + least(remaining, {batch_size}) - 1 AS next_last_id",
    )
    source_positions = numbering.rows().selectExpr(
        "trip_id AS next_first_id",
        "source_file AS next_source_file",
        "source_row AS next_source_row",
    )
    next_sources = source_positions.join(
        resume_positions.select("next_first_id").distinct(),
        "next_first_id",
        "left_semi",
    )
    return lookup_join(
        resume_positions, next_sources, ["next_first_id"], "left"
    ).select(*resume_positions.columns, "next_source_file", "next_source_row")


def find_lost_trips(reports: DataFrame) -> DataFrame:
    """Find ids below the highest confirmed id whose sends all failed. Resuming never retries them."""
    max_confirmed_id = reports.filter("error_text IS NULL").agg(
        F.max(parse_message_key("msg_key"))
    )
    return (
        _get_sends_with_trip_id(reports)
        .groupBy("trip_id")
        .agg(count("*").alias("failed_attempts"), bool_or("confirmed").alias("arrived"))
        .filter(~col("arrived") & (col("trip_id") < max_confirmed_id.scalar()))
        .drop("arrived")
    )
