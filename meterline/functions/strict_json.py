"""Strict parsing of JSON objects with Spark's built-in parser.

``from_json`` is lenient enough to accept malformed messages: it ignores trailing content after the
object and does not report whether a value was quoted. Two rewrites of the input address this.

* Every quoted string is prefixed with a marker. Parsed as a string, each value is then a *token*
  that encodes its JSON type: ``'7`` was the string "7", and ``7`` was the number.
* The input is wrapped in an array, followed by a sentinel object with an unmarked key. The input
  cannot produce such a key, so finding it in the second element proves that the input was exactly
  one value.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    btrim,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    octet_length,
    regexp_replace,
    size,
    struct,
    substr,
    transform,
    when,
)

_STRING_MARKER = "'"
_STRING_TAIL = r'(?:[^"\\]++|\\.)*+"?'
# Outside strings, only infinity literals contain a capital I.
_BARE_INFINITY = rf'^(?:[^"I]++|"{_STRING_TAIL})*+I'
# Lookahead for the end of a value outside any string: the next key, or the end of the input.
_VALUE_END = r'(?=, ?"[A-Za-z]|\}\z)'
# The parser rejects longer numbers, although JSON allows them. Digit runs outside strings are
# therefore truncated to a third of this limit, which still exceeds a double's range and precision.
_MAX_NUMBER_LENGTH = 1000
_LONG_DIGITS = rf'("{_STRING_TAIL})|(\d{{1,{_MAX_NUMBER_LENGTH // 3}}}+)\d*+'


def _parse(json_text: Column, object_type: str, allow_nan: bool) -> Column:
    is_long = octet_length(json_text) > _MAX_NUMBER_LENGTH
    truncated = when(
        is_long, regexp_replace(json_text, _LONG_DIGITS, "$1$2")
    ).otherwise(json_text)
    marked = regexp_replace(truncated, f'"({_STRING_TAIL})', f'"{_STRING_MARKER}$1')
    wrapped = concat(lit('{"parts":['), marked, lit(',{"end":""}]}'))
    parsed = from_json(
        when(~json_text.rlike(_BARE_INFINITY), wrapped),
        f"parts array<{object_type}>, unparsed string",
        {
            "columnNameOfCorruptRecord": "unparsed",
            "allowSingleQuotes": "false",
            "allowNonNumericNumbers": str(allow_nan).lower(),
        },
    )

    def unwrap_object(result: Column) -> Column:
        has_sentinel = get(result["parts"], 1)["end"].isNotNull()
        return when(result["unparsed"].isNull() & has_sentinel, get(result["parts"], 0))

    # The single-element array makes Spark parse once, however often the result is referenced.
    return transform(array(parsed), unwrap_object)[0]


def extract_field_tokens(
    json_text: Column, field_names: Iterable[str], allow_nan: bool = False
) -> Column:
    """Return a struct with the token of each named top-level field.

    The result is null unless ``json_text`` is exactly one object. Keys are matched exactly, and a
    duplicate key takes its last value.
    """
    field_names = list(field_names)
    marked_schema = ", ".join(
        f"`{_STRING_MARKER}{name}`: string" for name in field_names
    )
    output_schema = ", ".join(f"`{name}`: string" for name in field_names)
    tokens = _parse(json_text, f"struct<{marked_schema}, end: string>", allow_nan)
    return tokens.cast(f"struct<{output_schema}, _end: string>")


def extract_entries(json_text: Column, allow_nan: bool = False) -> Column:
    """Return all top-level fields as an array of (name, token) structs.

    The result is null unless ``json_text`` is exactly one object. A duplicate key appears once,
    with its last value.
    """

    def deduplicate_keys(entries: Column) -> Column:
        keys, count = entries["key"], size(entries)
        deduplicated = F.filter(
            entries,
            lambda entry, i: ~array_contains(F.slice(keys, i + 2, count), entry["key"]),
        )
        return when(size(array_distinct(keys)) == count, entries).otherwise(
            deduplicated
        )

    entries = map_entries(_parse(json_text, "map<string, string>", allow_nan))
    return transform(
        transform(array(entries), deduplicate_keys)[0],
        lambda entry: struct(
            as_text(entry["key"]).alias("name"), entry["value"].alias("token")
        ),
    )


def shape(json_text: Column) -> Column:
    """Replace simple values with placeholders, so payloads from one producer compare equal.

    Keys and value types are preserved, and the result is well formed if and only if the input is.
    """
    number_pattern = (
        rf": ?-?(?:0|[1-9]\d{{0,30}}+)(?:(?<point>\.)\d{{1,30}}+)?{_VALUE_END}"
    )
    string_pattern = rf': ?"[-\w:. ]*+"{_VALUE_END}'
    # Decimals become 1.0 and integers become 10.
    return regexp_replace(
        regexp_replace(json_text, number_pattern, ":1${point}0"), string_pattern, ':""'
    )


def as_text(token: Column) -> Column:
    """Return the value of a string token, or null for any other token."""
    return when(token.startswith(_STRING_MARKER), substr(token, lit(2)))


def as_integer(token: Column, integer_type: str = "bigint") -> Column:
    """Cast an integer literal to ``integer_type``; null on overflow or for ``2.0``, ``"7"``, etc."""
    return token.try_cast(integer_type)


def as_double(token: Column) -> Column:
    """Cast any unquoted number to double, stripping the quotes the parser adds on NaN or overflow."""
    return btrim(token, lit('"')).try_cast("double")


def token_type(token: Column) -> Column:
    """Classify a token as string, integer, decimal, boolean, array, object or null (includes NaN)."""
    return (
        when(token.isNull() | token.isin("NaN", '"NaN"'), "null")
        .when(token.startswith(_STRING_MARKER), "string")
        .when(token.startswith("{"), "object")
        .when(token.startswith("["), "array")
        .when(token.isin("true", "false"), "boolean")
        .when(token.rlike(r"^-?\d+$"), "integer")
        .otherwise("decimal")
    )
