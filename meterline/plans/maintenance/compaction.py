"""Compact small ingest files, either into a table partitioned by pickup date or in place."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr
from pyspark.sql.types import StructType

from meterline.errors import JobError
from meterline.schemas import DATE, RAW_SCHEMA, layout
from meterline.sources import files
from meterline.sources.tables import read_parquet

RAW_BY_DAY_SCHEMA = StructType([*RAW_SCHEMA, *layout(pickup_date=DATE)])
ROWS_PER_FILE = 10_000_000


def run_compaction(
    spark: SparkSession,
    raw_paths: Sequence[str],
    target_path: str,
    dates: Collection[date] | None = None,
) -> None:
    """Write the raw rows unchanged, partitioned by ``pickup_date`` and sorted by id in each file.

    Uses dynamic partition overwrite, so ``dates`` can reprocess some days without affecting the
    rest. Raises ``JobError`` if a partition's output row count differs from its input.
    """
    files.require_no_path_overlap(spark, target_path, raw_paths)
    raw = read_parquet(spark, RAW_SCHEMA, *raw_paths, addressed=True)
    source = raw.withColumn("pickup_date", expr("DATE(pickup_ts)"))
    if dates is not None:
        source = source.filter(col("pickup_date").isin(*dates))

    files.make_directory(spark, target_path)
    (
        # Range partitioning spreads a large day across tasks; the row index also splits a skewed id.
        source.repartitionByRange("pickup_date", "trip_id", "row_address.row_index")
        .drop("row_address")
        .sortWithinPartitions("pickup_date", "trip_id")
        .write.options(
            partitionOverwriteMode="dynamic", maxRecordsPerFile=ROWS_PER_FILE
        )
        .parquet(target_path, mode="overwrite", partitionBy="pickup_date")
    )

    written = read_parquet(spark, RAW_BY_DAY_SCHEMA, target_path)
    mismatches = (
        source.groupBy("pickup_date")
        .count()
        .subtract(written.groupBy("pickup_date").count())
    )
    if mismatch := mismatches.first():
        pickup_date, row_count = mismatch
        raise JobError(f"{pickup_date} should have {row_count} rows in {target_path}")


def compact_daily_loads(spark: SparkSession, raw_path: str) -> list[date]:
    """Compact each past ingestion date into one load sorted by id, and return the compacted dates.

    The ingest job adds thousands of loads a day, and every reader has to list them all. Only
    partitions with multiple loads are read, so a daily run processes one day of data regardless of
    how much history the table holds.
    """
    compacted_dates = []
    for name in files.list_names(spark, raw_path, "landed=*"):
        day = date.fromisoformat(name.removeprefix("landed="))
        partition_path = f"{raw_path}/{name}"
        if (
            day >= files.today()
            or len(loads := files.list_names(spark, partition_path, "load=*")) < 2
        ):
            continue
        df = read_parquet(spark, RAW_SCHEMA, partition_path, addressed=True)
        sorted_df = df.orderBy("trip_id", "row_address.row_index").drop("row_address")
        with files.replacing_folder(spark, partition_path) as staging_path:
            sorted_df.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(
                f"{staging_path}/load=merged"
            )
            if files.list_names(spark, partition_path, "load=*") != loads:
                raise JobError(
                    f"{partition_path} gained a load while it was merged; run this again"
                )
        compacted_dates.append(day)
    return compacted_dates


def summarize_by_day(df: DataFrame) -> DataFrame:
    """Return the row count, distinct trip count and trip id range for each pickup date."""
    return df.groupBy("pickup_date").agg(
        count("*").alias("row_count"),
        count_distinct("trip_id").alias("distinct_trips"),
        F.min("trip_id").alias("min_trip_id"),
        F.max("trip_id").alias("max_trip_id"),
    )
