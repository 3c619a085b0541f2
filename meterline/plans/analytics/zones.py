"""Enrichment of cleaned trips with zone attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from meterline.plans.cleaning.rules import MAX_ZONE_ID


def with_zone_attribute(
    df: DataFrame, zones_df: DataFrame, zone_col: str, attribute: str, alias: str
) -> DataFrame:
    """Look up ``attribute`` for the zone in ``zone_col`` and add it as ``alias``; null if unmatched.

    Cleaned trips only use the ids that the location rule allows, so at most 999 rows of the lookup
    table can match, and only those are broadcast.
    """
    valid_zones_df = zones_df.filter(f"locationid BETWEEN 1 AND {MAX_ZONE_ID}")
    lookup_df = valid_zones_df.selectExpr(
        f"locationid AS {zone_col}", f"{attribute} AS {alias}"
    )
    return df.join(broadcast(lookup_df), zone_col, "left")
