"""Pre-replay check that the wire format is lossless."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from meterline.functions.payload import decode_payloads, encode_payload
from meterline.functions.values import nan_as_null
from meterline.schemas import (
    BOOLEAN,
    HISTORY_SCHEMA,
    RAW_TO_SOURCE_TIME_NAMES,
    TRIP_TYPES,
    layout,
)
from meterline.sources import files
from meterline.sources.tables import read_parquet

log = logging.getLogger(__name__)


def compute_round_trip(history_df: DataFrame) -> DataFrame:
    """Encode and decode each row, flagging any difference other than NaN to null as ``changed``."""
    trip_struct = struct(*TRIP_TYPES)
    # trip_id is not compared, so a null placeholder avoids assigning ids to the history.
    encoded_df = history_df.withColumn("trip_id", lit(None).cast("bigint")).withColumn(
        "msg_value", encode_payload().cast("binary")
    )
    messages_df = nan_as_null(encoded_df).select(
        "source_file", "source_row", "msg_value", trip_struct.alias("original")
    )
    decoded_df = decode_payloads(messages_df).withColumnsRenamed(
        RAW_TO_SOURCE_TIME_NAMES
    )
    return decoded_df.select(
        *HISTORY_SCHEMA.names, (trip_struct != col("original")).alias("changed")
    )


def check_round_trip(history_df: DataFrame, output_path: str) -> int:
    """Write the decoded rows to a new directory, then log and return the number of changed rows."""
    files.publish_parquet(compute_round_trip(history_df), output_path)
    written_df = read_parquet(
        history_df.sparkSession, layout(changed=BOOLEAN), output_path
    )
    changed_count = written_df.filter("changed").count()
    log.log(
        logging.ERROR if changed_count else logging.INFO,
        "%d trips came back different",
        changed_count,
    )
    return changed_count
