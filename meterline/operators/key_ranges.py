"""Range partitioning and sorting by an integer key without extra scans.

``repartitionByRange`` scans its input twice, once just to sample it, and detecting hot keys takes a
third scan. Here both come from one aggregate, which a job can add to a scan it already performs.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    get,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from meterline.functions.values import array_literal
from meterline.operators.ranking import first_row_per_key
from meterline.session import get_shuffle_partitions
from meterline.sources.tables import estimate_size_bytes

# A key is hot if it spans two quantiles, as it may then hold 1/_QUANTILES_PER_TASK of a task's rows.
_QUANTILES_PER_TASK = 8
_TASK_BYTES = 16 * 2**20
# Approximate sample size per task: a few hundred rows.
_SAMPLE_BYTES = 2**14


def key_quantiles(df: DataFrame, key: str, row_id_col: str) -> Column:
    """Build an aggregate for evenly spaced quantiles of ``key``, sampling by ``row_id_col`` hash."""
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    num_tasks = max(size_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism)
    num_tasks = min(num_tasks, get_shuffle_partitions(spark))
    num_quantiles = num_tasks * _QUANTILES_PER_TASK
    is_sampled = (
        xxhash64(row_id_col) % max(size_bytes // (num_tasks * _SAMPLE_BYTES), 1) == 0
    )
    fractions = expr(
        f"array({', '.join(f'{i / num_quantiles}D' for i in range(1, num_quantiles + 1))})"
    )
    return percentile_approx(when(is_sampled, col(key)), fractions, 4 * num_quantiles)


def deduplicate_and_sort(
    df: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    row_id_col: str,
    quantiles: Sequence[int] | None,
) -> DataFrame:
    """Apply ``first_row_per_key``, sort by ``key`` and drop ``row_id_col``, in a single shuffle.

    Range partitioning on the ``key_quantiles`` both co-locates a key's rows and sorts the table,
    which saves a second shuffle but allows no map-side deduplication. So the id of each hot key's
    first row is looked up beforehand, reading a few columns of the row groups that contain the key,
    and only that row is shuffled.
    """
    quantiles = quantiles or []
    if hot_keys := [value for value, count in Counter(quantiles).items() if count > 1]:
        hot_rows = df.filter(f"{key} IN ({', '.join(map(str, hot_keys))})")
        first_row_ids = first_row_per_key(hot_rows, [key], order_by).select(
            key, col(row_id_col).alias("_first")
        )
        keep_condition = f"_first IS NULL OR _first = {row_id_col}"
        df = (
            df.join(broadcast(first_row_ids), key, "left")
            .filter(keep_condition)
            .select(*df.columns)
        )
    bounds = sorted(set(quantiles))[_QUANTILES_PER_TASK - 1 : -1 : _QUANTILES_PER_TASK]
    with_range = df.drop(row_id_col).withColumn(
        "_range", _count_bounds_below(bounds, key)
    )
    partitioned = with_range.repartitionById(len(bounds) + 1, "_range")
    deduplicated = first_row_per_key(partitioned, ["_range", key], order_by)
    return deduplicated.sortWithinPartitions("_range", key).drop("_range")


def _count_bounds_below(bounds: list[int], key: str) -> Column:
    """Count the sorted ``bounds`` that are less than ``key``, using binary search."""
    bounds_array = array_literal(bounds, "array<bigint>")
    steps = array_literal(
        [2**power for power in range(len(bounds).bit_length())][::-1], "array<int>"
    )

    def advance(count: Column, step: Column) -> Column:
        return count + when(
            get(bounds_array, count + step - 1) < col(key), step
        ).otherwise(0)

    return aggregate(steps, lit(0), advance)
