"""Trip version history with validity intervals (SCD Type 2), for auditing corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, count, struct
from pyspark.sql.types import StructType

from meterline.operators.joins import lookup_join
from meterline.operators.ordered import running_totals, with_previous
from meterline.plans.messages.gate import kept_messages
from meterline.schemas import (
    BIGINT,
    DECODED_SCHEMA,
    MESSAGE_KEY,
    SEND_ORDER,
    TIME,
    layout,
)
from meterline.sources.keyed_table import TRIP_ID_BUCKET_EXPR, KeyedTable
from meterline.sources.scratch import cached
from meterline.sources.topics import Topic
from meterline.streaming.runner import LiveTable, wrap_sinks_with_decoder, run_stream

_VALUES_SCHEMA = StructType(
    [field for field in DECODED_SCHEMA if field.name not in ("trip_id", *SEND_ORDER)]
)
_VALIDITY_SCHEMA = layout(
    trip_id=BIGINT, version_no=BIGINT, valid_from=TIME, valid_to=TIME, messages=BIGINT
)
_VERSION_KEY = ("trip_id", "version_no")


class TripVersions(LiveTable):
    """Version history in which a trip's first valid message and each change start a new version.

    A late message can fall between two identical ones and split their version, so all ``messages``
    are stored and each batch recomputes the ``versions`` of the affected trips. A trip's version
    count never decreases, so upserting by version number leaves no stale rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = StructType([*_VALIDITY_SCHEMA, *_VALUES_SCHEMA])
        self.messages = KeyedTable(
            spark, f"{path}/messages", DECODED_SCHEMA, MESSAGE_KEY, TRIP_ID_BUCKET_EXPR
        )
        self.versions = KeyedTable(
            spark, f"{path}/versions", schema, _VERSION_KEY, TRIP_ID_BUCKET_EXPR
        )

    def follow(
        self, topic: Topic, checkpoint: str, interval: str | None = None
    ) -> None:
        sinks = wrap_sinks_with_decoder(topic, kept_messages, self._apply_batch)
        run_stream(
            topic.stream(self.versions.spark),
            sinks,
            checkpoint,
            "trip versions",
            interval,
        )

    def read(self) -> DataFrame:
        """Return each version with its message count. Current versions have a null ``valid_to``."""
        return self.versions.read()

    def _apply_batch(self, kept: DataFrame, batch_id: int) -> None:
        with cached(kept):
            self.messages.upsert(kept, batch_id)
            affected_trip_ids = kept.select("trip_id").distinct()
            stored_messages = self.messages.read_near(kept, before=batch_id)
            prior_messages = lookup_join(
                stored_messages, affected_trip_ids, ["trip_id"], "left_semi"
            )
            self.versions.upsert(
                build_versions(prior_messages.unionByName(kept)), batch_id
            )


def build_versions(kept: DataFrame) -> DataFrame:
    """Build version history from all valid messages of the given trips, however many a trip has."""
    window_args = ["trip_id"], SEND_ORDER
    message_struct = struct(
        *SEND_ORDER, struct(*_VALUES_SCHEMA.names).alias("trip")
    ).alias("sent")
    lagged_df = with_previous(
        kept.select("trip_id", *SEND_ORDER, message_struct), *window_args, ["sent"]
    )
    flagged_df = lagged_df.selectExpr(
        "trip_id",
        *SEND_ORDER,
        "INT(NOT sent.trip <=> previous_sent.trip) AS opens",
        "IF(opens = 1, sent.trip, NULL) AS trip",
    )
    # Each message counts toward its own version. One that starts a version also closes the previous.
    version_events = running_totals(flagged_df, *window_args, ["opens"]).selectExpr(
        "trip_id",
        """stack(2,
            running_opens, kafka_timestamp, NULL, trip,
            (running_opens - 1) * opens, NULL, kafka_timestamp, NULL
        ) AS (version_no, sent_at, ended_at, trip)""",
    )
    return (
        version_events.filter("version_no > 0")
        .groupBy(*_VERSION_KEY)
        .agg(
            F.min("sent_at").alias("valid_from"),
            F.min("ended_at").alias("valid_to"),
            count("sent_at").alias("messages"),
            any_value("trip", True).alias("trip"),
        )
        .select(*_VALIDITY_SCHEMA.names, "trip.*")
    )
