"""Load the cleaned trips of a data directory for use in reports."""

from pyspark.sql import DataFrame, SparkSession

from meterline.plans.cleaning.rules import clean_trips
from meterline.sources.tables import read_table


def cleaned_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current ``raw_trips`` table and clean it on the fly.

    Report functions accept any DataFrame, so callers with an up-to-date materialized table can pass
    that instead and avoid the deduplication shuffle.
    """
    return clean_trips(read_table(spark, data_dir, "raw_trips"))
