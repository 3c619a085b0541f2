"""Spark sessions with isolated configuration that share the test suite's SparkContext."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from meterline.operators.joins import BROADCAST_ROWS_SETTING

# Simulate large inputs by disabling broadcast joins and shuffle partition coalescing.
LARGE_DATA_SETTINGS = {
    BROADCAST_ROWS_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def new_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, value)
    return session
