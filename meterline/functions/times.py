"""Arithmetic, parsing and formatting for ``timestamp_ntz`` values.

``unix_timestamp``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone and
shift timestamps that fall in a daylight-saving transition. These helpers avoid that conversion.
"""

from pyspark.sql import Column
from pyspark.sql.functions import current_timestamp, expr, unix_micros, when

MICROS_PER_SECOND = 1_000_000

# Using year 1 as the epoch keeps offsets non-negative, so integer division always rounds down.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"


def to_seconds(column: str) -> Column:
    """Return whole seconds since year 1, discarding fractional seconds."""
    return expr(f"({column} - {_ORIGIN}) DIV INTERVAL '1' SECOND")


def to_microseconds(column: str) -> Column:
    """Return microseconds since year 1."""
    return microseconds_between(_ORIGIN, column)


def microseconds_between(start: str, end: str) -> Column:
    """Return the signed difference ``end - start`` in microseconds."""
    return expr(f"({end} - {start}) DIV {_MICROSECOND}")


def hour_start(column: str) -> Column:
    """Truncate a timestamp to the hour."""
    return expr(
        f"CAST(DATE({column}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({column}))"
    )


def week_start(column: str) -> Column:
    """Return the date of the Monday on or before the timestamp."""
    return expr(f"date_sub(DATE({column}), weekday({column}))")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    epoch = expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return epoch + expr(_MICROSECOND) * unix_micros(timestamp)


def utc_now() -> Column:
    """Return the query start time in UTC, which is the same for all rows."""
    return to_utc_ntz(current_timestamp())


def parse_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.ffffff]``, also accepting ``T`` as the separator.

    Other formats and invalid dates return null. A plain cast would also accept date-only strings
    and silently discard zone offsets.
    """
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_time(column: str) -> Column:
    """Format as ``yyyy-MM-dd HH:mm:ss``, plus six fractional digits if the fraction is non-zero."""
    cast_sql = f"CAST({column} AS STRING)"
    return expr(f"IF(contains({cast_sql}, '.'), rpad({cast_sql}, 26, '0'), {cast_sql})")
