"""Recover messages that were dropped only because of how a value is formatted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    expr,
    regexp_replace,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType

from meterline.functions import strict_json
from meterline.functions.payload import (
    FIELD_TYPES,
    column_name,
    decode_payloads,
    parse_message_key,
)
from meterline.functions.times import parse_time
from meterline.functions.values import all_matching_names
from meterline.plans.messages.gate import PASSES_INGEST_RULES, drop_reason
from meterline.schemas import DECODED_SCHEMA, DOUBLE, TEXT, TIME

_DECIMAL_PATTERN = r"^-?\d+(\.\d+)?\z"
_MONTH_FIRST_PATTERN = r"^(\d\d)/(\d\d)/(\d{4}) "
# At or above this magnitude, a double cannot distinguish consecutive integers.
_EXACT_INTEGER_LIMIT = 2**53


def salvage_messages(messages: DataFrame) -> DataFrame:
    """Return the dropped messages that pass the ingest rules after lenient parsing, as typed rows.

    Four variations are tolerated: a quoted number, an integer written as ``7.0``, a month-first
    date, and a trip id present only in the message key. Values that already parsed are preserved.
    ``reason`` is the original drop reason, and ``salvaged_columns`` lists the recovered columns.

    The input can be the topic or the ingest job's dead-letter directory.
    """
    decoded = decode_payloads(messages).withColumn("reason", drop_reason())
    tokens = strict_json.extract_field_tokens(
        expr("STRING(msg_value)"), FIELD_TYPES, allow_nan=True
    )
    # The explode blocks pushdown of the final filter, which would repeat the parse for each predicate.
    reparsed = decoded.filter("well_formed AND reason IS NOT NULL").withColumn(
        "lenient", explode(transform(array(tokens), _parse_record_leniently))
    )
    names = sorted(reparsed.schema["lenient"].dataType.names)
    salvaged_conditions = {
        name: f"{name} IS NULL AND lenient.{name} IS NOT NULL" for name in names
    }
    return (
        reparsed.withColumn("salvaged_columns", all_matching_names(salvaged_conditions))
        .withColumns({name: coalesce(name, f"lenient.{name}") for name in names})
        .filter(PASSES_INGEST_RULES)
        .selectExpr(*DECODED_SCHEMA.names, "reason", "salvaged_columns")
    )


def _parse_record_leniently(tokens: Column) -> Column:
    values = {
        column_name(field): _parse_value_leniently(tokens[field], data_type)
        for field, data_type in FIELD_TYPES.items()
        if data_type != TEXT
    }
    values["trip_id"] = coalesce(values["trip_id"], parse_message_key("msg_key"))
    return struct(*(value.alias(name) for name, value in values.items()))


def _parse_value_leniently(token: Column, data_type: DataType) -> Column:
    text = strict_json.as_text(token)
    if data_type == TIME:
        return parse_time(regexp_replace(text, _MONTH_FIRST_PATTERN, "$3-$1-$2 "))
    quoted_number = when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))
    if data_type == DOUBLE:
        return quoted_number
    number = coalesce(quoted_number, strict_json.as_double(token))
    is_exact_integer = (number % 1 == 0) & (F.abs(number) < _EXACT_INTEGER_LIMIT)
    return when(is_exact_integer, number.try_cast(data_type))
