"""Detection of skewed (hot) keys ahead of a shuffle."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, lit, pmod, xxhash64

from meterline.functions.values import array_literal
from meterline.session import get_shuffle_partitions

_BUCKETS_PER_TASK = 16
# A key is hot if its row count exceeds this fraction of the average shuffle partition size.
_HOT_KEY_THRESHOLD = 0.25


def salt_bucket_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return an expression for the number of salt buckets for a row's key: 1 unless the key is hot.

    Rows are counted by hash bucket of their key. This scans the key columns but shuffles very little,
    and the driver collects at most one count per bucket, regardless of table size. Without hot keys
    the expression is the literal 1, so the optimizer prunes the skew-handling branches.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_buckets = num_partitions * _BUCKETS_PER_TASK
    bucket = pmod(xxhash64(*keys), lit(num_buckets)).cast("int")
    bucket_sizes = dict(df.groupBy(bucket).count().collect())
    rows_per_salt = max(
        sum(bucket_sizes.values()) * _HOT_KEY_THRESHOLD / num_partitions, 1
    )
    salt_counts = [
        math.ceil(bucket_sizes.get(i, 1) / rows_per_salt) for i in range(num_buckets)
    ]
    return (
        get(array_literal(salt_counts, "array<int>"), bucket)
        if max(salt_counts) > 1
        else lit(1)
    )
