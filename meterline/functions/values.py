"""Helpers for NaN handling, literals and named SQL conditions."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, from_json, lit
from pyspark.sql.types import ArrayType


def floating_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can hold NaN."""
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns.

    Meters write NaN for missing values, but Spark orders NaN above all numbers, so it would
    pass a predicate such as ``fare_amount > 0``.
    """
    exprs = {
        name: f"nanvl(`{name}`, NULL) AS `{name}`" for name in floating_columns(df)
    }
    return df.selectExpr(*(exprs.get(name, f"`{name}`") for name in df.columns))


def truncate_toward_zero(column: str) -> Column:
    """Drop the fractional part of a double. The result stays a double, so it cannot overflow."""
    return expr(f"nanvl({column} - {column} % 1, {column})")


def array_literal(values: list, sql_type: str | ArrayType) -> Column:
    """Build an array from a single literal. ``F.lit`` would make one JVM call per element."""
    return from_json(lit(json.dumps(values)), sql_type)


def first_matching_name(conditions: Mapping[str, str]) -> Column:
    """Return the first name whose SQL condition is true, or null if none match."""
    branches = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in conditions.items()
    )
    return expr(f"CASE {branches} END")


def all_matching_names(conditions: Mapping[str, str]) -> Column:
    """Return the names whose SQL condition is true, comma-separated in input order, or null."""
    names_sql = ", ".join(
        f"IF({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return expr(f"nullif(concat_ws(',', {names_sql}), '')")


def build_failure_conditions(constraints: Mapping[str, str]) -> dict[str, str]:
    """Negate named SQL constraints. A constraint that evaluates to null counts as failed."""
    return {
        name: f"({condition}) IS NOT TRUE" for name, condition in constraints.items()
    }


def struct_array_sql(select_lists: Iterable[str]) -> str:
    """Build SQL for an array of structs, which ``inline`` expands into rows.

    This lets a single aggregation produce a report with one row per column or rule.
    """
    structs = ", ".join(f"struct({select_list})" for select_list in select_lists)
    return f"array({structs})"


def exponential_variate_sql(seeds: str) -> str:
    """Build SQL for an exponentially distributed value that is deterministic given ``seeds``."""
    return f"-ln((shiftrightunsigned(xxhash64({seeds}), 11) + 1) / {2**53}D)"
