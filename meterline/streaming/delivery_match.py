"""Reconcile the replay's delivery reports with the messages in the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from meterline.functions.times import MICROS_PER_SECOND, to_microseconds
from meterline.operators.joins import salted_join
from meterline.plans.replay.deliveries import BATCH_KEY, REPORT_KEY
from meterline.schemas import BIGINT, BOOLEAN, BYTES, DELIVERY_REPORT_SCHEMA, layout
from meterline.sources.keyed_table import KeyedTable
from meterline.sources.scratch import cached
from meterline.sources.tables import stream_parquet
from meterline.sources.topics import Topic
from meterline.streaming.runner import LiveTable, run_stream

TOLERANCE_SECONDS = 60

_TOLERANCE_MICROS = TOLERANCE_SECONDS * MICROS_PER_SECOND
_SLOT_WIDTH_MICROS = 2 * _TOLERANCE_MICROS
_HOUR_PARTITION_EXPR = f"slot DIV {3600 * MICROS_PER_SECOND // _SLOT_WIDTH_MICROS}"
_SENDS_SCHEMA = layout(
    run_id=BIGINT,
    batch_no=BIGINT,
    msg_key=BYTES,
    moment=BIGINT,
    slot=BIGINT,
    confirmed=BOOLEAN,
    seen=BOOLEAN,
)
_COVERAGE_SCHEMA = layout(
    msg_key=BYTES, slot=BIGINT, covered_from=BIGINT, covered_until=BIGINT
)
_COVERAGE_KEY = ["slot", "msg_key"]


class DeliveryMatch(LiveTable):
    """Match each reported send to messages with the same key within one minute of it.

    A stream-stream join would pair every report with every message of the same key, and could not
    emit unmatched sends without a watermark. Instead, time is bucketed into two-minute slots. A
    message's tolerance window covers the end of one slot and the start of the next, so all messages
    for a key and slot aggregate to two bounds, stored in ``cover``, and each send needs one lookup.
    An unmatched send is rechecked whenever messages arrive for its hour partition, but is only
    rewritten once it matches.
    """

    def __init__(self, spark: SparkSession, reports_path: str, path: str):
        self.spark = spark
        self.reports_path = reports_path
        self.cover = KeyedTable(
            spark,
            f"{path}/cover",
            _COVERAGE_SCHEMA,
            _COVERAGE_KEY,
            _HOUR_PARTITION_EXPR,
        )
        self.sends = KeyedTable(
            spark, f"{path}/sends", _SENDS_SCHEMA, REPORT_KEY, _HOUR_PARTITION_EXPR
        )

    def follow(
        self, topic: Topic, checkpoint: str, interval: str | None = None
    ) -> None:
        reports = stream_parquet(self.spark, DELIVERY_REPORT_SCHEMA, self.reports_path)
        send_events = reports.select(
            *REPORT_KEY,
            to_microseconds("sent_at").alias("moment"),
            col("error_text").isNull().alias("confirmed"),
        )
        messages = topic.stream(self.spark).filter("msg_key IS NOT NULL")
        message_events = messages.select(
            "msg_key", to_microseconds("kafka_timestamp").alias("moment")
        )
        events = send_events.unionByName(message_events, allowMissingColumns=True)
        run_stream(events, [self._apply_batch], checkpoint, "delivery match", interval)

    def read(self) -> DataFrame:
        """Count confirmed and failed sends per replay batch, split by presence in the topic."""
        return (
            self.sends.read()
            .groupBy(*BATCH_KEY)
            .agg(
                expr("count_if(confirmed AND seen) AS confirmed_seen"),
                expr("count_if(confirmed AND NOT seen) AS confirmed_missing"),
                expr("count_if(NOT confirmed AND seen) AS failed_seen"),
                expr("count_if(NOT confirmed AND NOT seen) AS failed_missing"),
            )
        )

    def _apply_batch(self, events: DataFrame, batch_id: int) -> None:
        with cached(events):
            intervals = _build_coverage_intervals(events.filter("run_id IS NULL"))
            self.cover.upsert(self._widened_cover(intervals, batch_id), batch_id)

            send_events = events.filter("run_id IS NOT NULL")
            send_events = send_events.withColumn(
                "slot", expr(f"moment DIV {_SLOT_WIDTH_MICROS}")
            )
            unmatched_sends = (
                self.sends.read_near(intervals, before=batch_id)
                .filter("NOT seen")
                .drop("seen")
            )
            new_sends = send_events.distinct().withColumn("is_new", lit(True))
            with cached(
                new_sends.unionByName(unmatched_sends, allowMissingColumns=True)
            ) as pending_sends:
                changed_sends = self._look_up(pending_sends).filter("is_new OR seen")
                self.sends.upsert(
                    changed_sends.select(*_SENDS_SCHEMA.names).distinct(), batch_id
                )

    def _widened_cover(self, intervals: DataFrame, batch_id: int) -> DataFrame:
        batch_coverage = intervals.groupBy(*_COVERAGE_KEY).agg(
            F.min("vouched_from").alias("vouched_from"),
            F.max("vouched_until").alias("vouched_until"),
        )
        stored_coverage = self.cover.read_near(intervals, before=batch_id)
        return batch_coverage.join(stored_coverage, _COVERAGE_KEY, "left").selectExpr(
            *_COVERAGE_KEY,
            "least(covered_from, vouched_from) AS covered_from",
            "greatest(covered_until, vouched_until) AS covered_until",
        )

    def _look_up(self, sends: DataFrame) -> DataFrame:
        coverage = self.cover.read_near(sends)
        is_matched = expr("(moment >= covered_from OR moment <= covered_until) IS TRUE")
        return salted_join(sends, coverage, _COVERAGE_KEY, "left").withColumn(
            "seen", is_matched
        )


def _build_coverage_intervals(message_events: DataFrame) -> DataFrame:
    """Split the two-minute window around each message across the two slots that it overlaps."""
    end_slot_expr = f"(moment + {_TOLERANCE_MICROS}) DIV {_SLOT_WIDTH_MICROS}"
    return message_events.selectExpr(
        "msg_key",
        f"""stack(2,
            {end_slot_expr} - 1, moment - {_TOLERANCE_MICROS}, NULL,
            {end_slot_expr}, NULL, moment + {_TOLERANCE_MICROS}
        ) AS (slot, vouched_from, vouched_until)""",
    )
