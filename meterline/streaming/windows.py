"""Streaming aggregations over time windows.

Each job upserts its changed rows into a keyed table. There is no watermark: resends arrive weeks
late, meters report incorrect years, and every message must be counted. State grows with the time
range covered, not with the number of messages.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lag, window

from meterline.functions.payload import decode_payloads
from meterline.plans.messages.gate import (
    INGEST_RULE_COLUMNS,
    PASSES_INGEST_RULES,
    kept_messages,
)
from meterline.schemas import BIGINT, BOOLEAN, DOUBLE, INT, TIME, layout
from meterline.sources.keyed_table import KeyedTable
from meterline.sources.topics import Topic
from meterline.streaming.runner import LiveTable, Sink, run_stream

log = logging.getLogger(__name__)

# Raise an alert when the rejection rate exceeds 1 / ALERT_ONE_IN.
ALERT_ONE_IN = 10
SESSION_GAP = "60 seconds"


def _upsert_sink(table: KeyedTable) -> Sink:
    return lambda changed, _batch_id: table.upsert(changed)


class ZoneWindows(LiveTable):
    """Valid message counts and fares per pickup zone, in one-hour windows sliding every 15 minutes.

    The stream aggregates 15-minute tumbling windows, so each message is counted once. Each sliding
    window is the sum of four of them, computed at read time.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = layout(
            quarter=TIME, pulocationid=BIGINT, messages=BIGINT, fare_sum=DOUBLE
        )
        self.table = KeyedTable(spark, path, schema, ["quarter", "pulocationid"])

    def follow(
        self, topic: Topic, checkpoint: str, interval: str | None = None
    ) -> None:
        messages = topic.stream(self.table.spark)
        totals = (
            kept_messages(messages, ["pickup_ts", "pulocationid", "fare_amount"])
            .groupBy(window("pickup_ts", "15 minutes"), "pulocationid")
            .agg(count("*").alias("messages"), F.sum("fare_amount").alias("fare_sum"))
            .withColumn("quarter", col("window.start"))
        )
        run_stream(
            totals, [_upsert_sink(self.table)], checkpoint, "zones", interval, "update"
        )

    def read(self) -> DataFrame:
        return (
            self.table.read()
            .groupBy(window("quarter", "60 minutes", "15 minutes"), "pulocationid")
            .agg(
                F.sum("messages").alias("messages"), F.sum("fare_sum").alias("fare_sum")
            )
            .selectExpr("window.start AS window_start", "* EXCEPT (window)")
        )


class RejectAlerts(LiveTable):
    """Ingest rejection counts per ten-minute window of send time, flagged when the rate is high."""

    def __init__(self, spark: SparkSession, path: str):
        schema = layout(
            window_start=TIME,
            messages=BIGINT,
            dropped=BIGINT,
            malformed=BIGINT,
            alert=BOOLEAN,
        )
        self.table = KeyedTable(spark, path, schema, ["window_start"])

    def follow(
        self, topic: Topic, checkpoint: str, interval: str | None = None
    ) -> None:
        counts = (
            decode_payloads(topic.stream(self.table.spark), INGEST_RULE_COLUMNS)
            .groupBy(window("kafka_timestamp", "10 minutes"))
            .agg(
                expr("count(*) AS messages"),
                expr(f"count_if(({PASSES_INGEST_RULES}) IS NOT TRUE) AS dropped"),
                expr("count_if(NOT well_formed) AS malformed"),
            )
            .selectExpr(
                "*",
                "window.start AS window_start",
                f"{ALERT_ONE_IN} * dropped > messages AS alert",
            )
        )
        sinks = [_upsert_sink(self.table), _log_alerts]
        run_stream(counts, sinks, checkpoint, "reject alerts", interval, "update")

    def read(self) -> DataFrame:
        return self.table.read()


def _log_alerts(changed: DataFrame, _batch_id: int) -> None:
    alert_count, latest_window_start = (
        changed.filter("alert").agg(count("*"), F.max("window_start")).first()
    )
    if alert_count:
        log.warning(
            "Too many messages were dropped in %d windows, last from %s",
            alert_count,
            latest_window_start,
        )


class SendSessions(LiveTable):
    """Message sessions per Kafka partition. A gap of more than one minute ends a session.

    ``session_window`` would send all of a partition's messages to a single task. Instead, the
    stream tracks the first and last timestamp of each one-minute tumbling window. No session can
    end between the two, so these intervals are merged into sessions at read time.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = layout(
            kafka_partition=INT,
            minute=TIME,
            session_start=TIME,
            session_end=TIME,
            messages=BIGINT,
        )
        self.table = KeyedTable(spark, path, schema, ["minute", "kafka_partition"])

    def follow(
        self, topic: Topic, checkpoint: str, interval: str | None = None
    ) -> None:
        minute_intervals = (
            topic.stream(self.table.spark)
            .groupBy("kafka_partition", window("kafka_timestamp", SESSION_GAP))
            .agg(
                F.min("kafka_timestamp").alias("session_start"),
                F.max("kafka_timestamp").alias("session_end"),
                count("*").alias("messages"),
            )
            .withColumn("minute", col("window.start"))
        )
        run_stream(
            minute_intervals,
            [_upsert_sink(self.table)],
            checkpoint,
            "sessions",
            interval,
            "update",
        )

    def read(self) -> DataFrame:
        """Merge each day's intervals (at most 1,440), then the sessions near midnight (two per day)."""
        minute_intervals = self.table.read().withColumn("day", expr("DATE(minute)"))
        daily_sessions = _merge_intervals(
            minute_intervals, ["kafka_partition", "day"]
        ).drop("day")
        gap = f"INTERVAL {SESSION_GAP}"
        is_near_midnight = expr(
            f"DATE(session_start - {gap}) < DATE(session_end + {gap})"
        )
        overnight_sessions = _merge_intervals(
            daily_sessions.filter(is_near_midnight), ["kafka_partition"]
        )
        return daily_sessions.filter(~is_near_midnight).unionByName(overnight_sessions)


def _merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    window_spec = Window.partitionBy(*keys).orderBy("session_start")
    gap = col("session_start") - lag("session_end").over(window_spec)
    flagged_df = intervals.withColumn("opens", gap > expr(f"INTERVAL {SESSION_GAP}"))
    return (
        flagged_df.withColumn("session", count_if("opens").over(window_spec))
        .groupBy(*keys, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("messages").alias("messages"),
        )
        .drop("session")
    )
