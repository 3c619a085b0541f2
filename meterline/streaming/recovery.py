"""Verify that ingestion recovers from its checkpoint after a restart on a given topic and storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from meterline.errors import JobError
from meterline.schemas import RAW_SCHEMA
from meterline.sources import files
from meterline.sources.tables import read_parquet
from meterline.sources.topics import FolderTopic
from meterline.streaming.ingest import run_ingest


def run_ingest_with_restart(
    spark: SparkSession, messages: DataFrame, work_path: str
) -> DataFrame:
    """Ingest ``messages`` with a restart halfway through and return the resulting raw table.

    Ingestion runs three times on the same checkpoint: after the first half of the time range has
    arrived, after the rest has arrived, and once more with no new data, which must write nothing.
    """
    topic = FolderTopic(f"{work_path}/topic")
    raw_path = f"{work_path}/raw"

    def ingest_and_list_loads() -> list[str]:
        run_ingest(spark, topic, raw_path, f"{work_path}/checkpoint")
        return files.list_names(spark, raw_path, "*/load=*")

    midpoint_expr = (
        "min(kafka_timestamp) + (max(kafka_timestamp) - min(kafka_timestamp)) / 2"
    )
    is_first_half = (
        col("kafka_timestamp") <= messages.selectExpr(midpoint_expr).scalar()
    )
    files.append_idempotent(messages.filter(is_first_half), topic.path, "before-stop")
    ingest_and_list_loads()
    files.append_idempotent(messages.filter(~is_first_half), topic.path, "after-stop")
    loads = ingest_and_list_loads()
    if ingest_and_list_loads() != loads:
        raise JobError(f"a start with nothing new has written to {raw_path}")
    return read_parquet(spark, RAW_SCHEMA, raw_path)


def summarize_ingested_rows(raw_df: DataFrame) -> DataFrame:
    """Summarize the ingested rows, offsets and trips per Kafka partition and message date.

    ``rows_written`` equals ``distinct_offsets`` if and only if no message was ingested twice.
    """
    return raw_df.groupBy(
        "kafka_partition", expr("DATE(kafka_timestamp) AS message_date")
    ).agg(
        count("*").alias("rows_written"),
        count_distinct("kafka_offset").alias("distinct_offsets"),
        count_distinct("trip_id").alias("distinct_trips"),
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
    )
