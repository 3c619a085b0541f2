"""Streaming jobs that clean and deduplicate trips."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterline.functions.times import utc_now
from meterline.operators.ranking import first_row_per_key
from meterline.plans.cleaning import rules
from meterline.plans.messages.gate import kept_messages
from meterline.schemas import BIGINT, CLEANED_SCHEMA, SEND_ORDER, layout
from meterline.sources import files
from meterline.sources.keyed_table import TRIP_ID_BUCKET_EXPR, KeyedTable
from meterline.sources.scratch import cached
from meterline.sources.tables import read_parquet
from meterline.sources.topics import Topic
from meterline.streaming.runner import (
    append_batch,
    wrap_sinks_with_decoder,
    folder_sink,
    run_stream,
)

STREAM_CLEANED_SCHEMA = StructType(
    [field for field in CLEANED_SCHEMA if field.name != "ingestion_time"]
)


def run_stream_cleaning(
    spark: SparkSession,
    topic: Topic,
    output_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Append valid messages that pass the row rules, with repairs and a ``processed_at`` timestamp.

    Each message is validated independently, so duplicates are kept and no rule is ever skipped.
    """

    def clean_messages(messages: DataFrame) -> DataFrame:
        return rules.select_accepted_rows(
            rules.apply_repairs(rules.apply_row_rules(kept_messages(messages)))
        )

    sink = folder_sink(
        spark, output_path, lambda df: df.withColumn("processed_at", utc_now())
    )
    run_stream(
        topic.stream(spark),
        wrap_sinks_with_decoder(topic, clean_messages, sink),
        checkpoint,
        "cleaning",
        interval,
    )


def run_dedup(
    spark: SparkSession,
    topic: Topic,
    output_path: str,
    checkpoint: str,
    interval: str | None = None,
) -> None:
    """Append each trip's first valid message to ``output_path``, however late duplicates arrive.

    Seen trip IDs are stored in a keyed table in the checkpoint directory. Unlike with
    ``dropDuplicates``, each batch is partially deduplicated before the shuffle, so a trip that is
    resent in a loop cannot skew a single task.
    """
    files.make_directory(spark, output_path)
    id_schema = layout(trip_id=BIGINT)
    seen_ids_table = KeyedTable(
        spark, f"{checkpoint}/seen-ids", id_schema, ["trip_id"], TRIP_ID_BUCKET_EXPR
    )

    def append_new_trips(batch_df: DataFrame, batch_id: int) -> None:
        deduped_df = first_row_per_key(batch_df, ["trip_id"], SEND_ORDER)
        with cached(deduped_df) if batch_id > 0 else nullcontext():
            seen_ids_df = seen_ids_table.read_near(deduped_df, before=batch_id)
            load_path = append_batch(
                deduped_df.join(seen_ids_df, "trip_id", "left_anti"),
                output_path,
                batch_id,
            )
        seen_ids_table.upsert(
            read_parquet(spark, seen_ids_table.schema, load_path), batch_id
        )

    sinks = wrap_sinks_with_decoder(topic, kept_messages, append_new_trips)
    run_stream(topic.stream(spark), sinks, checkpoint, "dedup", interval)
