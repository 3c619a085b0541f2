"""Upsert corrected, resent messages into the trip store."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, struct

from meterline.functions.payload import decode_payloads
from meterline.functions.values import nan_as_null
from meterline.operators.ranking import first_row_per_key
from meterline.plans.messages.gate import to_store_rows
from meterline.schemas import SEND_ORDER, STORE_SCHEMA
from meterline.sources.scratch import materialize
from meterline.sources.trip_store import TripStore


def get_pending_changes(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Return the latest accepted message for each trip, if it would change the store.

    ``merge_action`` is ``inserted`` for a new trip and ``updated`` if any column differs.
    """
    newest_first = [desc(name) for name in SEND_ORDER]
    latest = first_row_per_key(
        to_store_rows(decode_payloads(messages)), ["trip_id"], newest_first
    )
    row_struct = struct(*STORE_SCHEMA.names)
    existing = nan_as_null(stored).select("trip_id", row_struct.alias("former"))
    return (
        latest.join(existing, "trip_id", "left")
        .filter(~row_struct.eqNullSafe(col("former")))
        .selectExpr(
            *STORE_SCHEMA.names,
            "IF(former IS NULL, 'inserted', 'updated') AS merge_action"
        )
    )


def upsert_latest(store: TripStore, messages: DataFrame) -> DataFrame:
    """Atomically upsert the pending changes and return their trip ids and merge actions.

    A failed upsert leaves the existing table intact, and repeating a successful one is a no-op.
    """
    changes = materialize(get_pending_changes(store.read(), messages))
    store.put(changes.drop("merge_action"))
    return changes.select("trip_id", "merge_action")
