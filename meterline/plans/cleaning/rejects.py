"""Rows rejected by the cleaning rules."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from meterline.functions.values import first_matching_name
from meterline.operators.ranking import mark_first_per_key
from meterline.plans.cleaning.rules import detect_fallbacks, apply_row_rules
from meterline.schemas import INGESTION_ORDER, RAW_SCHEMA


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return each rejected row with its original values and its first failed rule as ``rule_name``.

    ``raw`` must include ``row_address``, which breaks ties between exact duplicates.
    """
    flagged = mark_first_per_key(raw, "trip_id", INGESTION_ORDER, "row_address")
    failed_id_rule = first_matching_name(
        {"null_trip_id": "trip_id IS NULL", "duplicate": "NOT is_first"}
    )
    return (
        apply_row_rules(flagged, detect_fallbacks(raw))
        .select(
            *RAW_SCHEMA.names,
            coalesce(failed_id_rule, col("failed_rule")).alias("rule_name")
        )
        .filter("rule_name IS NOT NULL")
    )
