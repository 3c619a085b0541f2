"""Completeness checks that track which trips have reached each pipeline stage.

Trip ids are consecutive within a history file, so its rows can be traced without assigning ids to
them: the file's id ranges are intersected with the ids in the other tables using 64-bit bitmaps.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from meterline.functions.payload import decode_payloads, parse_message_key
from meterline.operators.id_sets import (
    find_id_gaps,
    build_id_bitmaps,
    build_range_bitmaps,
)
from meterline.plans.cleaning.rules import IS_ACCEPTED, deduplicate_and_validate
from meterline.plans.messages.gate import INGEST_RULE_COLUMNS, PASSES_INGEST_RULES
from meterline.plans.replay.numbering import TripNumbering
from meterline.sources.tables import union_all

# Trip statuses, latest stage first: the deduplicated raw row was accepted or rejected; the message
# is in the topic and passes or fails the ingest rules; a send was confirmed or failed.
TRIP_STATUSES = ("cleaned", "rejected", "waiting", "dropped", "vanished", "send_failed")


def compute_file_completeness(
    history: DataFrame, raw: DataFrame, stored: DataFrame
) -> DataFrame:
    """Count each history file's trips found in the raw table, the trip store or neither."""
    observed_ids = raw.selectExpr("trip_id", "true AS is_raw").union(
        stored.selectExpr("trip_id", "false")
    )
    id_bitmaps = build_id_bitmaps(
        observed_ids, "trip_id", raw_bits="is_raw", store_bits="NOT is_raw"
    )
    return (
        _build_file_bitmaps(history, id_bitmaps)
        .groupBy("source_file")
        .agg(
            expr("sum(bit_count(bits)) AS source_rows"),
            expr("min(first_id) AS first_trip_id"),
            expr("max(last_id) AS last_trip_id"),
            expr("sum(bit_count(bits & raw_bits)) AS in_raw"),
            expr("sum(bit_count(bits & store_bits)) AS in_store"),
            expr("sum(bit_count(bits & ~(raw_bits | store_bits))) AS in_neither"),
        )
    )


def count_trip_statuses_by_file(
    history: DataFrame, reports: DataFrame, messages: DataFrame, raw: DataFrame
) -> DataFrame:
    """Count each history file's trips by their first match in ``TRIP_STATUSES``, else ``untraced``.

    A message's trip id comes from its payload, falling back to its key if that is unreadable.
    """
    stage_statuses = (
        deduplicate_and_validate(raw).select(
            "trip_id", expr(f"IF({IS_ACCEPTED}, 'cleaned', 'rejected')")
        ),
        decode_payloads(messages, INGEST_RULE_COLUMNS).select(
            coalesce("trip_id", parse_message_key("msg_key")),
            expr(f"IF({PASSES_INGEST_RULES}, 'waiting', 'dropped')"),
        ),
        reports.select(
            parse_message_key("msg_key"),
            expr("IF(error_text IS NULL, 'vanished', 'send_failed')"),
        ),
    )
    status_conditions = {status: f"fate = '{status}'" for status in TRIP_STATUSES}
    id_bitmaps = build_id_bitmaps(
        union_all(stage_statuses).toDF("trip_id", "fate"),
        "trip_id",
        **status_conditions,
    )
    bitmap_exprs = {"source_rows": "bits"}
    unmatched_bits = "bits"
    for status in TRIP_STATUSES:
        bitmap_exprs[status] = f"{unmatched_bits} & {status}"
        unmatched_bits += f" & ~{status}"
    bitmap_exprs["untraced"] = unmatched_bits
    counts = (
        expr(f"sum(bit_count({bits})) AS {name}") for name, bits in bitmap_exprs.items()
    )
    return _build_file_bitmaps(history, id_bitmaps).groupBy("source_file").agg(*counts)


def missing_ids(trips: DataFrame) -> DataFrame:
    """Return missing id ranges between the minimum and maximum id. Ids are issued without gaps."""
    gap_size = expr("try_add(try_subtract(gap_end, gap_start), 1)")
    return find_id_gaps(trips, "trip_id").withColumn("missing_ids", gap_size)


def _build_file_bitmaps(history: DataFrame, id_bitmaps: DataFrame) -> DataFrame:
    """Encode each file's ids as a ``bits`` bitmap and left-join ``id_bitmaps`` on ``word``."""
    blocks = TripNumbering(history.select("source_file", "source_row")).blocks
    file_bitmaps = build_range_bitmaps(blocks, "first_id", "last_id")
    return file_bitmaps.join(id_bitmaps, "word", "left").fillna(0, id_bitmaps.columns)
