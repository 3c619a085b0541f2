"""Incremental daily totals per district, where a resend replaces the trip's previous values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit, struct

from meterline.operators.ranking import first_row_per_key
from meterline.plans.messages.gate import kept_messages
from meterline.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    KAFKA_METADATA_TYPES,
    SEND_ORDER,
    TEXT,
    layout,
)
from meterline.sources.keyed_table import TRIP_ID_BUCKET_EXPR, KeyedTable
from meterline.sources.scratch import cached
from meterline.sources.topics import Topic
from meterline.streaming.runner import LiveTable, wrap_sinks_with_decoder, run_stream

# Adding and then retracting a huge fare would lose floating-point precision, so fares at or above
# this threshold are summed separately. That sum is reset once the last outlier is corrected.
OUTLIER_FARE_THRESHOLD = 1e6

_COUNTED_TRIPS_SCHEMA = layout(
    trip_id=BIGINT,
    **KAFKA_METADATA_TYPES,
    pickup_date=DATE,
    pulocationid=BIGINT,
    fare_amount=DOUBLE,
)
_GROUP_KEY = ("pickup_date", "district")
_TOTALS_SCHEMA = layout(
    pickup_date=DATE,
    district=TEXT,
    trips=BIGINT,
    usual_fares=DOUBLE,
    outsized_trips=BIGINT,
    outsized_fares=DOUBLE,
)


class DistrictTotals(LiveTable):
    """Trip counts and fares per pickup date and district, using each trip's latest valid message.

    ``counted`` stores each trip's current contribution to the totals. A batch adds its newer
    messages and retracts the values they replace, so the totals are never fully recomputed. Both
    tables are versioned by batch id and each batch reads the preceding versions, so retries are
    idempotent regardless of which of the two writes succeeded.
    """

    def __init__(self, zones: DataFrame, path: str):
        self.spark = zones.sparkSession
        self.districts = zones.selectExpr("locationid AS pulocationid", "district")
        self.counted = KeyedTable(
            self.spark,
            f"{path}/counted",
            _COUNTED_TRIPS_SCHEMA,
            ["trip_id"],
            TRIP_ID_BUCKET_EXPR,
        )
        self.totals = KeyedTable(
            self.spark, f"{path}/totals", _TOTALS_SCHEMA, _GROUP_KEY
        )

    def follow(
        self, topic: Topic, checkpoint: str, interval: str | None = None
    ) -> None:
        sinks = wrap_sinks_with_decoder(
            topic, _select_aggregation_inputs, self._apply_batch
        )
        run_stream(
            topic.stream(self.spark), sinks, checkpoint, "district totals", interval
        )

    def read(self) -> DataFrame:
        non_empty_totals = self.totals.read().filter("trips > 0")
        return non_empty_totals.selectExpr(
            *_GROUP_KEY, "trips", "usual_fares + outsized_fares AS fare_sum"
        )

    def _apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        newest_first = [desc(name) for name in SEND_ORDER]
        with (
            cached(
                first_row_per_key(batch_df, ["trip_id"], newest_first)
            ) as latest_trips,
            cached(self._newer_than_counted(latest_trips, batch_id)) as changes,
        ):
            self.counted.upsert(changes, batch_id)
            self.totals.upsert(self._changed_totals(changes, batch_id), batch_id)

    def _newer_than_counted(self, latest_trips: DataFrame, batch_id: int) -> DataFrame:
        position = struct(*SEND_ORDER)
        stored_trips = self.counted.read_near(latest_trips, before=batch_id).select(
            "trip_id",
            position.alias("old_position"),
            struct("pickup_date", "pulocationid", "fare_amount").alias("old"),
        )
        is_newer = col("old").isNull() | (position > col("old_position"))
        return latest_trips.join(stored_trips, "trip_id", "left").filter(is_newer)

    def _changed_totals(self, changes: DataFrame, batch_id: int) -> DataFrame:
        deltas = changes.selectExpr("""stack(2,
                1, pickup_date, pulocationid, fare_amount,
                -1, old.pickup_date, old.pulocationid, old.fare_amount
            ) AS (sign, pickup_date, pulocationid, fare)""").filter(
            "pickup_date IS NOT NULL"
        )
        is_outlier = f"fare >= {OUTLIER_FARE_THRESHOLD}D"
        zone_deltas = deltas.groupBy("pickup_date", "pulocationid").agg(
            expr("sum(sign) AS trips"),
            expr(f"sum(IF({is_outlier}, 0D, sign * fare)) AS usual_fares"),
            expr(f"sum(IF({is_outlier}, sign, 0)) AS outsized_trips"),
            expr(f"sum(IF({is_outlier}, sign * fare, 0D)) AS outsized_fares"),
        )
        return (
            zone_deltas.join(self.districts, "pulocationid", "left")
            .withColumn("moved", lit(True))
            .unionByName(self.totals.read(before=batch_id), allowMissingColumns=True)
            .groupBy(*_GROUP_KEY)
            .agg(
                expr("sum(trips) AS trips"),
                expr("sum(usual_fares) AS usual_fares"),
                expr("sum(outsized_trips) AS outsized_trips"),
                expr(
                    "IF(sum(outsized_trips) = 0, 0D, sum(outsized_fares)) AS outsized_fares"
                ),
                expr("bool_or(moved) AS moved"),
            )
            .filter("moved")
        )


def _select_aggregation_inputs(messages: DataFrame) -> DataFrame:
    columns = ["trip_id", *SEND_ORDER, "pickup_ts", "pulocationid", "fare_amount"]
    valid_df = kept_messages(messages, columns)
    return valid_df.withColumn("pickup_date", expr("DATE(pickup_ts)")).select(
        *_COUNTED_TRIPS_SCHEMA.names
    )
