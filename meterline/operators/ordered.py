"""Running totals and previous-value lookups over groups of any size.

A window function processes a whole group in one task. Here the rows are instead range-partitioned
along the sort order into slices of roughly equal size, so a large group spans many slices. Windows
are evaluated within a slice, and values from the rest of the group come from a carry table with at
most two rows per slice, since only a slice's first and last groups can extend into other slices.

Null keys are grouped like any other value. With no keys, all rows form one group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from meterline.sources.scratch import materialize

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add a running total and a group total for each integer column in ``sum_cols``, by ``keys``.

    ``running_<name>`` sums up to and including the current row in ``order_by`` order, and
    ``total_<name>`` sums the whole group. Rows must be unique by ``keys`` and ``order_by``.
    """
    windows = _SlicedWindows(rows, keys, order_by)
    carry_exprs, output_cols = {}, []
    for name in sum_cols:
        for output_name, frame in (
            (f"running_{name}", _CUMULATIVE_FRAME),
            (f"total_{name}", _UNBOUNDED_FRAME),
        ):
            carry_exprs[output_name] = F.sum(name).over(
                windows.across.rowsBetween(*frame)
            ) - col(name)
            local_sum = F.sum(name).over(windows.within.rowsBetween(*frame))
            output_cols.append((local_sum + zeroifnull(output_name)).alias(output_name))
    return windows.with_carry(F.sum, sum_cols, carry_exprs).select(
        *rows.columns, *output_cols
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Add ``previous_<name>`` for each column: its maximum over the group's preceding rows, or null.

    For a column that increases along ``order_by``, this is its last value before the current row.
    Rows that tie on ``order_by`` are ordered nondeterministically.
    """
    windows = _SlicedWindows(rows, keys, order_by)
    carry_exprs, output_cols = {}, []
    for name in columns:
        output_name = f"previous_{name}"
        carry_exprs[output_name] = F.max(name).over(
            windows.across.rowsBetween(*_PRECEDING_FRAME)
        )
        local_max = F.max(name).over(windows.within.rowsBetween(*_PRECEDING_FRAME))
        output_cols.append(greatest(local_max, output_name).alias(output_name))
    return windows.with_carry(F.max, columns, carry_exprs).select(
        *rows.columns, *output_cols
    )


class _SlicedWindows:
    """Range-partitioned rows, with window specs ``within`` and ``across`` a group's slices."""

    def __init__(self, rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]):
        # Range boundaries are resampled on every execution, so materialize the slices before use.
        partitioned = rows.repartitionByRange(*keys, *order_by)
        if not keys:
            partitioned = partitioned.withColumn("_group", lit(0))
            keys = ["_group"]
        self._rows = materialize(partitioned.withColumn("_slice", spark_partition_id()))
        self._keys = keys
        self.within = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
        self.across = Window.partitionBy(*keys).orderBy("_slice")

    def with_carry(
        self,
        agg_func: Callable[[str], Column],
        columns: Sequence[str],
        carry_exprs: Mapping[str, Column],
    ) -> DataFrame:
        """Partition the rows by slice and add ``carry_exprs``, evaluated over per-slice aggregates.

        The carry columns are null for a group that lies within a single slice.
        """
        slice_keys = [*self._keys, "_slice"]
        num_slices = max(self._rows.rdd.getNumPartitions(), 1)
        carry = (
            self._rows.groupBy(*slice_keys)
            .agg(*(agg_func(name).alias(name) for name in columns))
            .withColumns(
                {
                    **carry_exprs,
                    "_slices": count("*").over(
                        self.across.rowsBetween(*_UNBOUNDED_FRAME)
                    ),
                }
            )
            # With a single slice there is nothing to carry, and the optimizer eliminates the join.
            .filter("_slices > 1" if num_slices > 1 else "false")
            .select(struct(*slice_keys).alias("_part"), *carry_exprs)
        )
        partitioned = self._rows.repartitionById(num_slices, "_slice").withColumn(
            "_part", struct(*slice_keys)
        )
        return partitioned.join(broadcast(carry), "_part", "left")
