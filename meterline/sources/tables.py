"""Parquet readers that enforce each table's declared schema."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from meterline import schemas

# Tables in a data directory; each is stored as the Parquet file or directory ``<name>.parquet``.
TABLE_SCHEMAS = {
    "trip_history": schemas.HISTORY_SCHEMA,
    "trip_messages": schemas.MESSAGE_SCHEMA,
    "raw_trips": schemas.RAW_SCHEMA,
    "legacy_trips": schemas.RAW_SCHEMA,
    "trip_store": schemas.STORE_SCHEMA,
    "delivery_reports": schemas.DELIVERY_REPORT_SCHEMA,
    "replay_states": schemas.REPLAY_STATE_SCHEMA,
    "taxi_zones": schemas.ZONE_SCHEMA,
}

# Bytes of Parquet per core in each micro-batch when no file limit is set.
BATCH_BYTES_PER_CORE = 256 * 2**20
# Spark packs up to 128 MB of Parquet into a task, but JSON processing justifies a task per 200 kB.
_JSON_TASK_BYTES = 200_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table from a data directory."""
    return read_parquet(spark, TABLE_SCHEMAS[name], table_path(data_dir, name))


def read_parquet(
    spark: SparkSession, schema: StructType, *paths: str, addressed: bool = False
) -> DataFrame:
    """Read Parquet files or directories with exactly the given ``schema``.

    This supports schema evolution, even when old and new files are mixed: missing columns are read
    as null, undeclared columns are skipped, and 32-bit numbers are widened losslessly.

    ``addressed`` adds ``row_address``, the row's file path and row index. It distinguishes exact
    duplicates and, unlike a generated id, is stable across task retries.
    """
    columns = schema.fieldNames()
    if addressed:
        columns.append(
            "struct(_metadata.row_index, _metadata.file_path) AS row_address"
        )
    return union_all(
        spark.read.schema(schema).parquet(path).selectExpr(*columns) for path in paths
    )


def stream_parquet(
    spark: SparkSession,
    schema: StructType,
    path: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a Parquet directory in bounded micro-batches, oldest file first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(path)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``; for a scan, roughly the input size."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_for_json(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` if ``rows`` has under half the target partitions for JSON work."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    target_partitions = min(estimate_size_bytes(rows) // _JSON_TASK_BYTES, cores)
    needs_repartition = (
        target_partitions > 2 and target_partitions > 2 * rows.rdd.getNumPartitions()
    )
    return rows.repartition(target_partitions, key) if needs_repartition else rows


def read_trip_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Read plain 20-column trip files as trip history, adding each row's source file and index.

    Column casing, types and the set of columns drift over the years, so each of ``paths`` is read
    with its own schema and then cast to the trip schema.
    """

    def read_and_cast(path: str) -> DataFrame:
        lineage_exprs = (
            "_metadata.file_path AS source_file",
            "_metadata.row_index AS source_row",
        )
        trips = spark.read.parquet(path)
        return trips.selectExpr(
            *lineage_exprs, *build_cast_exprs(trips, schemas.TRIP_SCHEMA)
        )

    return union_all(map(read_and_cast, paths))


def build_cast_exprs(rows: DataFrame, schema: StructType) -> list[str]:
    """Build SQL expressions that cast ``rows`` to ``schema`` by name; missing columns are null."""
    source_columns = {name.lower(): f"`{name}`" for name in rows.columns}
    return [
        f"try_cast({source_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()})"
        f" AS {field.name}"
        for field in schema
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by position; their columns must be in the same order."""
    return reduce(lambda left, right: left.union(right), dfs)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
