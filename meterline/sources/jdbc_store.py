"""JDBC-backed trip store, keyed by ``trip_id``."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from meterline.errors import JobError
from meterline.functions.values import floating_columns
from meterline.schemas import (
    BIGINT,
    DOUBLE,
    INT,
    KAFKA_METADATA_TYPES,
    STORE_SCHEMA,
    TEXT,
    TIME,
    layout,
)
from meterline.sources.tables import build_cast_exprs

ROWS_PER_INSERT = 1000
# One connection per core would overload the database. Override with the numPartitions option.
MAX_CONNECTIONS = 16

_ORIGIN_SCHEMA = layout(trip_id=BIGINT, **KAFKA_METADATA_TYPES)
_STAGING_SCHEMA = StructType([*STORE_SCHEMA, *layout(**KAFKA_METADATA_TYPES)])

# Standard SQL column types, followed by per-dialect overrides. A ten-character store_and_fwd_flag
# can take up to twenty UTF-16 code units.
_SQL_TYPES = {
    BIGINT: "BIGINT",
    INT: "INTEGER",
    DOUBLE: "DOUBLE PRECISION",
    TEXT: "VARCHAR(20)",
    TIME: "TIMESTAMP",
}
_DIALECT_TYPES = {
    "sqlserver": {TEXT: "NVARCHAR(20)", TIME: "DATETIME2"},
    "mysql": {TIME: "DATETIME(6)"},
    "mariadb": {TIME: "DATETIME(6)"},
}
# On Derby, Spark binds null strings as CLOB, which no other column type accepts.
_DIALECT_STAGING_TYPES = {"derby": {TEXT: "CLOB"}}

_STAGED_IS_EARLIER = """
    s.kafka_timestamp < o.kafka_timestamp OR s.kafka_timestamp = o.kafka_timestamp AND (
    s.kafka_partition < o.kafka_partition OR s.kafka_partition = o.kafka_partition AND
    s.kafka_offset < o.kafka_offset)"""


class JdbcTripStore:
    """A database table with primary key ``trip_id``, plus its staging and origin tables.

    Spark tasks commit independently, so they cannot write a batch to ``table`` atomically. Instead
    they load ``<table>_staging`` in parallel, and a single transaction merges in the new trips.
    ``<table>_origin`` stores the Kafka position of each trip written by ``insert_first``.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str = "trips",
        batch_size: int = ROWS_PER_INSERT,
        options: Mapping[str, str] | None = None,
    ):
        if not re.fullmatch(r"\w+(\.\w+)*", table):
            raise JobError(f"not a plain table name: {table!r}")
        self.spark = spark
        self.url = url
        self.batch_size = batch_size
        self.table = table
        self.staging = f"{table}_staging"
        self.origin = f"{table}_origin"
        self.options = {"numPartitions": str(MAX_CONNECTIONS), **(options or {})}
        dialect = url.split(":")[1]
        self._types = _SQL_TYPES | _DIALECT_TYPES.get(dialect, {})
        self._staging_types = self._types | _DIALECT_STAGING_TYPES.get(dialect, {})

    def create_if_missing(self) -> None:
        for table, schema, sql_types, key_constraint in (
            (self.table, STORE_SCHEMA, self._types, "PRIMARY KEY"),
            (self.origin, _ORIGIN_SCHEMA, self._types, "PRIMARY KEY"),
            # A retried task may stage duplicate rows, so the staging table has no primary key.
            (self.staging, _STAGING_SCHEMA, self._staging_types, ""),
        ):
            columns_ddl = ", ".join(
                f"{field.name} {sql_types[field.dataType]}" for field in schema[1:]
            )
            if not self._has_table(table):
                self._execute(
                    f"CREATE TABLE {table} (trip_id BIGINT NOT NULL {key_constraint}, {columns_ddl})"
                )

    def read(self) -> DataFrame:
        """Read the table in parallel, range-partitioned by ``trip_id``."""
        with self._transaction() as statement:
            result_set = statement.executeQuery(
                f"SELECT MIN(trip_id), MAX(trip_id) FROM {self.table}"
            )
            result_set.next()
            lower_bound = result_set.getLong(1)
            upper_bound = result_set.getLong(2)
        num_partitions = int(self.options["numPartitions"])
        options = {**self.options, "preferTimestampNTZ": "true"}
        df = self.spark.read.jdbc(
            self.url,
            self.table,
            "trip_id",
            lower_bound,
            upper_bound,
            num_partitions,
            properties=options,
        )
        return df.selectExpr(*build_cast_exprs(df, STORE_SCHEMA))

    def put(self, trips_df: DataFrame) -> None:
        """Upsert trips, which must be unique by id. ``insert_first`` will not overwrite them."""
        self._stage(trips_df)
        self._execute(
            f"DELETE FROM {self.table} WHERE trip_id IN (SELECT trip_id FROM {self.staging})",
            f"DELETE FROM {self.origin} WHERE trip_id IN (SELECT trip_id FROM {self.staging})",
            self._insert_unstored(self.table, STORE_SCHEMA),
        )

    def insert_first(self, trips_df: DataFrame) -> None:
        """Atomically upsert the trips that are new or were sent earlier than the stored row."""
        self._stage(trips_df)
        superseded_ids_sql = f"""
            SELECT trip_id FROM (
                SELECT DISTINCT s.trip_id FROM {self.staging} s
                JOIN {self.origin} o ON o.trip_id = s.trip_id WHERE {_STAGED_IS_EARLIER}) overtaken"""
        self._execute(
            f"DELETE FROM {self.table} WHERE trip_id IN ({superseded_ids_sql})",
            f"DELETE FROM {self.origin} WHERE trip_id IN ({superseded_ids_sql})",
            self._insert_unstored(self.origin, _ORIGIN_SCHEMA),
            self._insert_unstored(self.table, STORE_SCHEMA),
        )

    def _stage(self, trips_df: DataFrame) -> None:
        # Null out non-finite values: SQL has no infinity, and one rejected value would fail the
        # batch on every retry.
        finite_columns = {
            name: expr(f"IF(abs({name}) < double('inf'), {name}, NULL)")
            for name in floating_columns(trips_df)
        }
        self._execute(f"DELETE FROM {self.staging}")
        trips_df.withColumns(finite_columns).write.jdbc(
            self.url,
            self.staging,
            "append",
            {**self.options, "batchsize": str(self.batch_size)},
        )

    def _insert_unstored(self, target_table: str, schema: StructType) -> str:
        def build_select_expr(field: StructField) -> str:
            target_type = self._types[field.dataType]
            is_same_type = self._staging_types[field.dataType] == target_type
            return (
                field.name if is_same_type else f"CAST({field.name} AS {target_type})"
            )

        return f"""
            INSERT INTO {target_table} ({", ".join(schema.names)})
            SELECT DISTINCT {", ".join(map(build_select_expr, schema))} FROM {self.staging} s
            WHERE NOT EXISTS (SELECT 1 FROM {self.table} t WHERE t.trip_id = s.trip_id)"""

    def _has_table(self, table: str) -> bool:
        with self._transaction() as statement:
            try:
                return statement.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
            except Py4JJavaError:
                statement.getConnection().rollback()
                return False

    def _execute(self, *sql_statements: str) -> None:
        with self._transaction() as statement:
            for sql in sql_statements:
                statement.executeUpdate(sql)

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a JDBC statement in a transaction that commits on success and rolls back on error."""
        jvm = self.spark._jvm
        # Use Spark's connection factory so the same driver JARs and options apply.
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self.url, self.table, jvm.PythonUtils.toScalaMap(self.options)
        )
        dialect = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        connection = dialect.createConnectionFactory(options).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection.createStatement()
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()
