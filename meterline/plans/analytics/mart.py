"""Star schema of the cleaned trips for reporting tools: one fact table and three dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, lit

from meterline.errors import JobError
from meterline.operators.joins import lookup_join_with_count
from meterline.schemas import ROUTE_KEY
from meterline.sources import files

# Indexed by payment type code. Key 0 covers all other codes and nulls.
PAYMENT_TYPES = ("other", "credit", "cash", "no_charge", "dispute")
MEASURES = (
    "trip_distance",
    "trip_duration_minutes",
    "fare_amount",
    "tip_amount",
    "total_amount",
)
# Each dimension's primary key and the fact table foreign keys that reference it.
DIMENSION_KEYS = {
    "zones": ("locationid", ROUTE_KEY),
    "dates": ("date", ("pickup_date",)),
    "payments": ("payment_key", ("payment_key",)),
}


def publish_mart(cleaned_df: DataFrame, zones_df: DataFrame, path: str) -> None:
    """Write the tables ``trips``, ``zones``, ``dates`` and ``payments`` under ``path``.

    A zone referenced by trips but missing from ``zones_df`` gets a dimension row with null names.
    The four tables replace the existing ones together, and only after ``validate_mart`` passes.
    """
    spark = cleaned_df.sparkSession
    if unexpected := set(files.list_names(spark, path, "[!_.]*")) - {
        "trips",
        *DIMENSION_KEYS,
    }:
        raise JobError(
            f"{path} is not a mart that may be replaced: it holds {min(unexpected)}"
        )
    with files.replacing_folder(spark, path) as staging_path:
        cleaned_df.selectExpr(
            "trip_id",
            "DATE(pickup_ts) AS pickup_date",
            *ROUTE_KEY,
            f"IF(payment_type BETWEEN 1 AND {len(PAYMENT_TYPES) - 1}, payment_type, 0) AS payment_key",
            *MEASURES,
        ).write.parquet(f"{staging_path}/trips")
        fact_df = spark.read.parquet(f"{staging_path}/trips")
        dimensions = {
            "zones": zones_df.join(
                _distinct_dimension_keys(fact_df, "zones"), "locationid", "full"
            ),
            "dates": _distinct_dimension_keys(fact_df, "dates").selectExpr(
                "date", "weekday(date) + 1 AS weekday"
            ),
            "payments": spark.tvf.posexplode(lit([*PAYMENT_TYPES])).toDF(
                "payment_key", "payment"
            ),
        }
        for name, dim_df in dimensions.items():
            dim_df.write.parquet(f"{staging_path}/{name}")
        validate_mart(spark, staging_path)


def validate_mart(spark: SparkSession, path: str) -> None:
    """Raise ``JobError`` if a dimension has duplicate keys or a fact references a missing key."""
    fact_df = spark.read.parquet(f"{path}/trips")
    for name, (key, _) in DIMENSION_KEYS.items():
        key_counts_df = spark.read.parquet(f"{path}/{name}").groupBy(key).count()
        violations_df = key_counts_df.join(
            _distinct_dimension_keys(fact_df, name), key, "full"
        ).filter("NOT count <=> 1")
        if violation := violations_df.first():
            raise JobError(
                f"{name} has {violation['count'] or 'no'} members with the key {violation[key]}"
            )


def read_mart(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table joined to its dimensions. Trips without a pickup time have a null date."""
    trips_df = spark.read.parquet(f"{path}/trips")
    for name, columns in (
        ("dates", ("pickup_date", "pickup_weekday")),
        ("zones", ("pulocationid", "pickup_district", "pickup_zone_name")),
        ("zones", ("dolocationid", "dropoff_district", "dropoff_zone_name")),
        ("payments", ("payment_key", "payment")),
    ):
        dim_df = spark.read.parquet(f"{path}/{name}").toDF(*columns)
        key_index = trips_df.columns.index(columns[0])
        column_order = [
            *trips_df.columns[:key_index],
            *columns,
            *trips_df.columns[key_index + 1 :],
        ]
        trips_df = lookup_join_with_count(
            trips_df, dim_df, dim_df.count(), columns[:1], "left"
        ).select(*column_order)
    return trips_df.drop("payment_key")


def _distinct_dimension_keys(fact_df: DataFrame, dimension: str) -> DataFrame:
    key, foreign_keys = DIMENSION_KEYS[dimension]
    return fact_df.select(explode(array(*foreign_keys)).alias(key)).dropna().distinct()
