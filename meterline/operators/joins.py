"""Joins between a large table and a smaller lookup table that may grow too large to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)

from meterline.operators.skew import salt_bucket_count
from meterline.sources.scratch import materialize

BROADCAST_ROWS_SETTING = "spark.meterline.broadcastRows"
BROADCAST_ROWS = 500_000

_RANGE_BITS = range(20, 64, 2)
_FILTER_RANGES = 256


def _broadcast_limit(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(BROADCAST_ROWS)))


def broadcast_if_small(df: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if ``row_count`` is within the broadcast limit."""
    return broadcast(df) if row_count <= _broadcast_limit(df) else df


def lookup_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, with a narrow ``lookup`` that is unique by key.

    The lookup is materialized and counted. Up to ``spark.meterline.broadcastRows`` rows it is
    broadcast; beyond that both sides are shuffled, with the hot keys salted. ``how`` must be a join
    type that is evaluated independently per left row: inner, left, left_semi or left_anti.
    """
    lookup = materialize(lookup)
    return lookup_join_with_count(df, lookup, lookup.count(), keys, how)


def lookup_join_with_count(
    df: DataFrame,
    lookup: DataFrame,
    lookup_count: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Like ``lookup_join``, for a lookup that is already materialized and counted."""
    if lookup_count <= _broadcast_limit(df):
        return df.join(broadcast(lookup), list(keys), how)
    return salted_join(df, lookup, keys, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts each hot key of ``df`` to spread it across several tasks.

    Only the lookup rows of hot keys are replicated, once per salt bucket.
    """
    num_buckets = salt_bucket_count(df, keys)
    # The partition id spreads out identical rows. Unlike a random salt, this is stable on retry.
    salt = pmod(F.hash(spark_partition_id(), *df.columns), num_buckets)
    left = df.withColumn("_salt", when(num_buckets > 1, salt).otherwise(0))
    right = lookup.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    return left.join(right.hint("merge"), [*keys, "_salt"], how).drop("_salt")


def build_range_filter(df: DataFrame, column: str) -> Column:
    """Build a predicate that matches a superset of the values in the integer ``column`` of ``df``.

    Ids and offsets increase over time, so a batch covers a few narrow ranges. Applied to the
    stored side of a join, the predicate lets Parquet skip the rest of the table using its min/max
    statistics. If there are too many ranges, adjacent ones are progressively merged until they fit.
    """
    non_null = df.filter(col(column).isNotNull())
    for bits in _RANGE_BITS:
        by_range = non_null.groupBy(shiftright(column, bits).alias("_range"))
        bounds = by_range.agg(F.min(column), F.max(column)).drop("_range")
        if len(ranges := bounds.take(_FILTER_RANGES + 1)) <= _FILTER_RANGES:
            break
    return expr(_in_ranges_sql(column, sorted(ranges)) if ranges else "false")


def _in_ranges_sql(column: str, ranges: Sequence[tuple[int, int]]) -> str:
    """Build a SQL predicate that binary-searches the sorted ``ranges`` for the column's value."""
    in_bounds = f"{column} BETWEEN {ranges[0][0]} AND {ranges[-1][1]}"
    if mid := len(ranges) // 2:
        return f"{in_bounds} AND ({_in_ranges_sql(column, ranges[:mid])} OR {_in_ranges_sql(column, ranges[mid:])})"
    return in_bounds
