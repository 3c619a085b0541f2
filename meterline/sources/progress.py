"""The replay's progress file: ``{"last_trip_id": 1500, "last_updated": "2025-01-15 14:30:00"}``.

It may also include that trip's ``source_file`` and ``source_row``, which let a restart verify that
the id still refers to the same row.
"""

import json
import logging
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit

from meterline.functions import strict_json
from meterline.sources import files

log = logging.getLogger(__name__)


class ReplayProgress(NamedTuple):
    """The last confirmed trip id and, if known, its source file and row."""

    trip_id: int = 0
    source: tuple[str, int] | None = None


def parse_saved_trip_id(state_json: Column) -> Column:
    """Parse ``last_trip_id``; null unless the input is a single JSON object with an integer id."""
    tokens = strict_json.extract_field_tokens(state_json, ["last_trip_id"])
    return strict_json.as_integer(tokens["last_trip_id"])


def load_progress(spark: SparkSession, path: str) -> ReplayProgress:
    """Load the saved progress. A missing or corrupt file is treated as no trips sent."""
    text = files.read_text(spark, path)
    if text is None:
        return ReplayProgress()
    tokens = strict_json.extract_field_tokens(
        lit(text), ["last_trip_id", "source_file", "source_row"]
    )
    fields_df = (
        spark.sql("VALUES (0)").select(tokens.alias("tokens")).select("tokens.*")
    )
    trip_id, *source = fields_df.select(
        strict_json.as_integer(col("last_trip_id")),
        strict_json.as_text(col("source_file")),
        strict_json.as_integer(col("source_row")),
    ).first()
    if trip_id is None:
        log.warning("The progress file %s is corrupt and is ignored", path)
        return ReplayProgress()
    return ReplayProgress(trip_id, None if None in source else tuple(source))


def save_progress(spark: SparkSession, path: str, progress: ReplayProgress) -> None:
    now = datetime.now(timezone.utc).replace(tzinfo=None).isoformat(" ", "seconds")
    record = {"last_trip_id": progress.trip_id, "last_updated": now}
    record |= zip(("source_file", "source_row"), progress.source or ())
    files.write_text(spark, path, json.dumps(record, indent=2))
