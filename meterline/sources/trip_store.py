"""The trip store: 21 columns, one row per ``trip_id``, in a database or a Parquet directory.

Both backends provide ``insert_first``, which stores the values from each trip's earliest message.
Messages can arrive out of order across batches, so each row records the Kafka position of its
source message. Rows without a position were written externally and are never updated.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from meterline.schemas import KAFKA_METADATA_TYPES, SEND_ORDER, STORE_SCHEMA, layout
from meterline.sources import files
from meterline.sources.jdbc_store import ROWS_PER_INSERT, JdbcTripStore
from meterline.sources.keyed_table import TRIP_ID_BUCKET_EXPR, KeyedTable
from meterline.sources.scratch import cached
from meterline.sources.tables import read_table, table_path


class FolderTripStore:
    """A Parquet-backed trip store for volumes too large for a single database."""

    def __init__(self, spark: SparkSession, path: str, batch_size: int | None = None):
        schema = StructType([*STORE_SCHEMA, *layout(**KAFKA_METADATA_TYPES)])
        self.table = KeyedTable(
            spark, path, schema, ["trip_id"], TRIP_ID_BUCKET_EXPR, batch_size
        )

    def create_if_missing(self) -> None:
        files.make_directory(self.table.spark, self.table.path)

    def read(self) -> DataFrame:
        return self.table.read().drop(*SEND_ORDER)

    def put(self, trips: DataFrame) -> None:
        """Upsert ``trips``, which must be unique by id; ``insert_first`` never overwrites them."""
        null_metadata = {
            name: lit(None).cast(data_type)
            for name, data_type in KAFKA_METADATA_TYPES.items()
        }
        self.table.upsert(trips.withColumns(null_metadata))

    def insert_first(self, trips: DataFrame) -> None:
        """Atomically upsert the ``trips`` that are new or were sent before the stored row."""
        if self.table.version() is None:
            self.table.upsert(trips)
            return
        with cached(trips):
            existing_df = self.table.read_near(trips)
            existing_df = existing_df.select(
                "trip_id", struct(*SEND_ORDER).alias("stored")
            )
            # Nulls sort first, so a stored row without a Kafka position is never replaced.
            is_new_or_earlier = col("stored").isNull() | (
                struct(*SEND_ORDER) < col("stored")
            )
            self.table.upsert(
                trips.join(existing_df, "trip_id", "left").filter(is_new_or_earlier)
            )


TripStore = FolderTripStore | JdbcTripStore


def open_store(
    spark: SparkSession,
    location: str,
    table: str = "trips",
    batch_size: int | None = None,
    options: Mapping[str, str] | None = None,
) -> TripStore:
    """Open ``table`` if ``location`` is a ``jdbc:`` URL, otherwise the store in that directory.

    ``batch_size`` is the number of rows per JDBC insert or per Parquet file.
    """
    if location.startswith("jdbc:"):
        return JdbcTripStore(
            spark, location, table, batch_size or ROWS_PER_INSERT, options or {}
        )
    return FolderTripStore(spark, location, batch_size)


def read_stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a data directory's trip store: a ``FolderTripStore`` or a plain Parquet export."""
    store = FolderTripStore(spark, table_path(data_dir, "trip_store"))
    if store.table.version() is None:
        return read_table(spark, data_dir, "trip_store")
    return store.read()
