"""Exact percentiles for groups too large for one task.

Spark's ``percentile`` buffers all distinct values of a group in one task's memory. Here the values
are ranked and stay distributed, so a percentile is an ordinary partial aggregate::

    ranked = rank_values(trips, ["zone"], "fare")
    ranked.groupBy("zone").agg(F.sum("rows"), interpolate_percentile("fare", 0.95))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from meterline.operators.ordered import running_totals


def rank_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per group and distinct non-null value, with its count (``rows``) and rank.

    ``extra_aggs`` are computed in the same aggregation, which avoids a second scan of the input.
    """
    non_null = df.filter(col(value_col).isNotNull())
    counts = non_null.groupBy(*keys, value_col).agg(
        count("*").alias("rows"), *extra_aggs
    )
    return running_totals(counts, keys, [value_col], ["rows"])


def interpolate_percentile(value_col: str, fraction: float) -> Column:
    """Linearly interpolate ranked values at the zero-based position ``fraction * (n - 1)``."""
    position = f"({fraction}D * (total_rows - 1))"
    lower = f"min(IF(running_rows > floor({position}), {value_col}, NULL))"
    upper = f"min(IF(running_rows > ceil({position}), {value_col}, NULL))"
    interpolated = f"{lower} + max({position} % 1) * ({upper} - {lower})"
    return expr(f"IF({lower} = {upper}, {lower}, {interpolated})")
