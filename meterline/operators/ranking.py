"""Top-N and first-row selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterline.operators.joins import lookup_join
from meterline.operators.skew import salt_bucket_count


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, with a 1-based rank in ``rank_col``.

    Spark plans a filter placed directly on a row number as a window group limit that also runs
    before the shuffle. Each map task therefore emits at most ``n`` rows per key, regardless of skew.
    Unlike an aggregate over a struct of the row, this lets unused columns be pruned from the scan.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(f"{rank_col} <= {n}")


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key by ``order_by``. Nondeterministic unless tied rows are identical."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def mark_first_per_key(
    df: DataFrame, key: str, order_by: Sequence[str], row_id_col: str
) -> DataFrame:
    """Flag each key's first row with ``is_first`` and drop ``row_id_col``, the unique row identifier.

    Non-skewed keys are ranked with a window. A hot key would overload its task, so only the id of
    its first row is computed and joined back without repartitioning its rows by key. The flag is
    undefined for null keys.
    """
    is_hot = salt_bucket_count(df, [key]) > 1
    hot_df = df.filter(is_hot)
    columns = df.drop(row_id_col).columns
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    non_hot_df = df.filter(~is_hot).select(
        *columns, (row_number == 1).alias("is_first")
    )
    first_ids_df = first_row_per_key(hot_df, [key], order_by).selectExpr(
        key, f"{row_id_col} AS _first"
    )
    joined_df = lookup_join(hot_df, first_ids_df, [key], "left")
    return non_hot_df.union(joined_df.selectExpr(*columns, f"{row_id_col} = _first"))
