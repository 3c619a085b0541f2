"""Audits that check whether producers conform to the wire format."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, inline, try_validate_utf8

from meterline.functions import strict_json
from meterline.functions.payload import FIELD_TYPES, decode_payloads, parse_message_key
from meterline.functions.values import first_matching_name

KEY_STATUSES = {
    "no_key": "msg_key IS NULL",
    "bad_key": "key_id IS NULL",
    "no_trip_id": "trip_id IS NULL",
    "mismatch": "key_id != trip_id",
    "match": "true",
}


def audit_keys(messages: DataFrame) -> DataFrame:
    """Count messages by partition and by the first matching status in ``KEY_STATUSES``.

    A trip's messages are only guaranteed to share a partition, and so stay ordered, when they are
    keyed by trip id.
    """
    return (
        decode_payloads(messages, ["trip_id"])
        .withColumn("key_id", parse_message_key("msg_key"))
        .groupBy("kafka_partition", first_matching_name(KEY_STATUSES).alias("status"))
        .agg(count("*").alias("messages"), F.min("kafka_offset").alias("first_offset"))
    )


def profile_payload_fields(messages: DataFrame) -> DataFrame:
    """Profile top-level field names and JSON types in well-formed payloads, with first/last seen times.

    The decoder ignores unknown fields and nulls out values of the wrong type, so schema drift is
    only visible here. ``declared`` indicates whether the field is part of the wire format.

    There are few distinct payload shapes, so messages are grouped by shape first and each shape is
    parsed once.
    """
    payload = try_validate_utf8(col("msg_value").cast("string"))
    shapes = messages.groupBy(strict_json.shape(payload).alias("shape")).agg(
        count("*").alias("messages"),
        F.min("kafka_timestamp").alias("first_seen"),
        F.max("kafka_timestamp").alias("last_seen"),
    )
    fields = shapes.select(
        "*", inline(strict_json.extract_entries(col("shape"), allow_nan=True))
    )
    return (
        fields.groupBy(
            col("name").alias("field_name"),
            strict_json.token_type(col("token")).alias("json_type"),
        )
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("declared", col("field_name").isin(*FIELD_TYPES))
    )
