"""End-to-end pipeline: replay the history, ingest the messages and clean the raw data."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, lit

from meterline.functions.payload import parse_message_key
from meterline.functions.values import first_matching_name
from meterline.plans.cleaning.job import run_cleaning
from meterline.plans.replay.job import run_replay
from meterline.plans.replay.numbering import TripNumbering
from meterline.schemas import MESSAGE_KEY
from meterline.sources.tables import union_all
from meterline.sources.topics import FolderTopic
from meterline.streaming.ingest import run_ingest

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StageCount:
    """Cumulative input and output row counts for a stage across all runs."""

    stage: str
    rows_in: int
    rows_out: int


def run_all_stages(
    history: DataFrame,
    work_path: str,
    cleaned_path: str,
    start_over: bool = False,
    numbering: TripNumbering | None = None,
) -> list[StageCount]:
    """Bring ``cleaned_path`` up to date with ``history``.

    The ``topic`` and ``raw`` directories and their checkpoints are stored under ``work_path``, so a
    rerun resumes where the previous run stopped and adds no rows if that run completed. With
    ``start_over``, every trip is sent and ingested again, and cleaning removes the duplicates.
    Runs over the same history can share its ``numbering``.
    """
    spark = history.sparkSession
    topic = FolderTopic(f"{work_path}/topic")
    raw_path = f"{work_path}/raw"
    progress_path = f"{work_path}/progress.json"
    replay_result = run_replay(
        history, topic, progress_path, start_over=start_over, numbering=numbering
    )
    run_ingest(spark, topic, raw_path, f"{work_path}/checkpoint")
    cleaning_result = run_cleaning(spark, [raw_path], cleaned_path)
    counts = [
        StageCount(
            "replay",
            replay_result.last_trip_id + replay_result.remaining,
            replay_result.last_trip_id,
        ),
        StageCount("ingest", topic.read(spark).count(), cleaning_result.rows_in),
        StageCount("cleaning", cleaning_result.rows_in, cleaning_result.rows_out),
    ]
    for count in counts:
        log.info("%s", count)
    return counts


def count_rows_by_file(numbering: TripNumbering, **tables: DataFrame) -> DataFrame:
    """Count each table's rows per ``source_file``, mapping rows to files by ``trip_id``."""
    tagged_dfs = (
        df.select("trip_id", lit(name).alias("table")) for name, df in tables.items()
    )
    count_exprs = (count_if(col("table") == name).alias(name) for name in tables)
    with_file_df = numbering.with_source_file(union_all(tagged_dfs))
    # Include files that have no rows in any table.
    all_files_df = with_file_df.unionByName(
        numbering.blocks.select("source_file"), allowMissingColumns=True
    )
    return all_files_df.groupBy("source_file").agg(*count_exprs)


def classify_resend_outcomes(
    resent_df: DataFrame,
    ingested_df: DataFrame,
    previous_raw_df: DataFrame,
    cleaned_df: DataFrame,
) -> DataFrame:
    """Classify each resent message as dropped, duplicate, rejected or recovered."""
    outcome_conditions = {
        "dropped": "has_landed IS NULL",
        "duplicate": "was_known",
        "rejected": "is_kept IS NULL",
        "recovered": "true",
    }
    return (
        resent_df.select(parse_message_key("msg_key").alias("trip_id"), *MESSAGE_KEY)
        .join(
            ingested_df.selectExpr("trip_id", "true AS has_landed"), "trip_id", "left"
        )
        .join(
            previous_raw_df.selectExpr("trip_id", "true AS was_known").distinct(),
            "trip_id",
            "left",
        )
        .join(
            cleaned_df.selectExpr("trip_id", "true AS is_kept", "total_amount"),
            "trip_id",
            "left",
        )
        .select(
            "trip_id",
            *MESSAGE_KEY,
            first_matching_name(outcome_conditions).alias("outcome"),
            "total_amount",
        )
        .withColumn(
            "total_amount", expr("IF(outcome = 'recovered', total_amount, NULL)")
        )
    )
