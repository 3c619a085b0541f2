"""Query entry points for the message reports, run against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from meterline.functions.payload import decode_payloads
from meterline.plans.messages import audits, salvage
from meterline.schemas import DECODED_SCHEMA
from meterline.sources.topics import open_message_topic


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message into typed trip columns plus its topic position, without filtering."""
    decoded = decode_payloads(open_message_topic(data_dir).read(spark))
    return decoded.selectExpr(*DECODED_SCHEMA.names, "well_formed")


def message_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages in each partition by whether their key matches their trip id."""
    return audits.audit_keys(open_message_topic(data_dir).read(spark))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the observed payload fields and types, and whether each field is declared."""
    return audits.profile_payload_fields(open_message_topic(data_dir).read(spark))


def salvage_dropped_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dropped messages that lenient parsing recovers, as rows for the raw table."""
    return salvage.salvage_messages(open_message_topic(data_dir).read(spark))
