"""The wire format of a trip: one flat JSON object of 21 fields, keyed by the trip id."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    regexp_replace,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DataType

from meterline.functions import strict_json
from meterline.functions.times import format_time, parse_time
from meterline.schemas import (
    BIGINT,
    DOUBLE,
    SOURCE_TO_RAW_TIME_NAMES,
    TEXT,
    TIME,
    TRIP_TYPES,
)

# JSON field names that differ from their column names.
_JSON_FIELD_NAMES = {
    "vendorid": "VendorID",
    "ratecodeid": "RatecodeID",
    "pulocationid": "PULocationID",
    "dolocationid": "DOLocationID",
    "airport_fee": "Airport_fee",
}
FIELD_TYPES = {
    _JSON_FIELD_NAMES.get(name, name): dtype
    for name, dtype in {"trip_id": BIGINT, **TRIP_TYPES}.items()
}


def column_name(field: str) -> str:
    """Return the name of the column that a payload field is decoded into."""
    return SOURCE_TO_RAW_TIME_NAMES.get(field, field.lower())


def parse_message_key(key_col: str) -> Column:
    """Parse a binary message key as a bigint; null unless it is exactly 1 to 18 ASCII digits."""
    key_str = col(key_col).cast("string")
    return when(key_str.rlike(r"^[0-9]{1,18}\z"), key_str.try_cast("bigint"))


def encode_payload(fields: Mapping[str, DataType] = FIELD_TYPES) -> Column:
    """Serialize ``fields`` to JSON, by default ``trip_id`` and the 20 trip columns.

    Null and NaN are written as null. Timestamps keep their microseconds and doubles keep full
    precision.
    """

    def encode_field(name: str, dtype: DataType) -> Column:
        if dtype == TIME:
            return format_time(name).alias(name)
        value_sql = f"nanvl({name.lower()}, NULL)" if dtype == DOUBLE else name.lower()
        return expr(f"{value_sql} AS {name}")

    record = struct(*(encode_field(name, dtype) for name, dtype in fields.items()))
    json_text = to_json(record, {"ignoreNullFields": "false"})
    # Spark writes infinity as a string. Emit a number that overflows a double instead, since it
    # parses back as infinity.
    has_infinity = " OR ".join(
        f"abs({name.lower()}) = double('inf')"
        for name, dtype in fields.items()
        if dtype == DOUBLE
    )
    unquoted = regexp_replace(
        json_text, r'(?<!_flag)":"(?<sign>-?)Infinity"', '":${sign}1e999'
    )
    return when(expr(has_infinity), unquoted).otherwise(json_text)


def decode_payloads(
    messages_df: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Parse ``msg_value`` and add the typed trip columns and a ``well_formed`` flag.

    Accepts batch and streaming DataFrames and drops no rows. A payload is well formed if it is
    valid UTF-8 containing exactly one JSON object (unquoted NaN is allowed); otherwise all its
    decoded columns are null. A field that is missing, NaN or of the wrong type becomes null without
    affecting other fields. The two timestamps are returned as ``pickup_ts`` and ``dropoff_ts``.

    Nearly all payloads take the fast path of a single typed parse. The strict parser is a fallback
    for those where it may have been too lenient. Pass ``columns`` to decode only those columns.
    """
    fields = {
        name: dtype
        for name, dtype in FIELD_TYPES.items()
        if columns is None or column_name(name) in columns
    }
    json_text = col("_text")
    typed_sql = ", ".join(f"_typed.{name}" for name in fields)
    record = when(
        _can_skip_strict_parse(fields),
        expr(f"struct({typed_sql}, true AS well_formed)"),
    )
    parsed_df = (
        messages_df.withColumn(
            "_text", expr("try_validate_utf8(CAST(msg_value AS STRING))")
        )
        .withColumn("_typed", _typed_parse(json_text, fields))
        .withColumn("_record", record.otherwise(_strict_parse(json_text, fields)))
        # The generator blocks predicate pushdown, which would repeat the parse for each filter.
        .selectExpr(*messages_df.columns, "explode(array(_record)) AS _fields")
    )
    return parsed_df.select(
        *messages_df.columns,
        *(_build_output_column(name, dtype) for name, dtype in fields.items()),
        "_fields.well_formed",
    )


def _build_output_column(field: str, dtype: DataType) -> Column:
    if dtype == TIME:
        return parse_time(col(f"_fields.{field}")).alias(column_name(field))
    value_sql = (
        f"nanvl(_fields.{field}, NULL)" if dtype == DOUBLE else f"_fields.{field}"
    )
    return expr(f"{value_sql} AS {column_name(field)}")


def _typed_parse(json_text: Column, fields: dict[str, DataType]) -> Column:
    schema = ", ".join(
        f"{name} {(TEXT if dtype == TIME else dtype).simpleString()}"
        for name, dtype in fields.items()
    )
    options = {"columnNameOfCorruptRecord": "unparsed", "allowSingleQuotes": "false"}
    return from_json(json_text, f"{schema}, unparsed string", options)


def _can_skip_strict_parse(fields: dict[str, DataType]) -> Column:
    """Return whether the typed parse is guaranteed to match the strict parse."""
    conditions = [
        "_typed.unparsed IS NULL",
        # The first closing brace is the last byte, so there is no trailing content.
        "octet_length(substring_index(_text, '}', 1)) = octet_length(_text) - 1",
        # The typed parse accepts infinity as a number, whether unquoted, quoted or escaped.
        "NOT (contains(_text, 'Inf') OR contains(_text, 'INF') OR contains(_text, chr(92)))",
    ]
    # It also coerces values of any other type to strings for string fields.
    conditions += [
        f"""(_typed.{name} RLIKE '^(true|false|NaN|[-0-9"{{]|\\\\[)') IS NOT TRUE"""
        for name, dtype in fields.items()
        if dtype == TEXT
    ]
    return expr(" AND ".join(conditions))


def _strict_parse(json_text: Column, fields: dict[str, DataType]) -> Column:
    def convert_token(token: Column, dtype: DataType) -> Column:
        if dtype in (TEXT, TIME):
            return strict_json.as_text(token)
        if dtype == DOUBLE:
            return strict_json.as_double(token)
        return strict_json.as_integer(token, dtype.simpleString())

    def build_record(tokens: Column) -> Column:
        values = (
            convert_token(tokens[name], dtype).alias(name)
            for name, dtype in fields.items()
        )
        return struct(*values, tokens.isNotNull().alias("well_formed"))

    return transform(
        array(strict_json.extract_field_tokens(json_text, fields, allow_nan=True)),
        build_record,
    )[0]
