"""Near-duplicate detection for rides recorded under multiple trip IDs.

Two trips match if they share a ``BLOCKING_KEY`` and both their pickup and dropoff times are within
the tolerance of each other. The algorithm avoids generating trip pairs:

1. Drop trips with no other trip of the same blocking key in their own or an adjacent pickup time
   bucket. This removes nearly all trips.
2. Assign the rest to square grid cells over (pickup, dropoff), one tolerance wide. All trips in a
   cell match each other, so later steps operate on cells.
3. Run one sorted sweep per cell to find the neighbouring cells that contain a match.
4. Take the connected components of the linked cells as the duplicate groups.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from meterline.functions.times import MICROS_PER_SECOND, to_microseconds
from meterline.functions.values import struct_array_sql
from meterline.operators.components import connected_components
from meterline.operators.joins import lookup_join
from meterline.operators.ordered import with_previous
from meterline.plans.cleaning.rules import HAS_BOTH_TIMES
from meterline.sources.scratch import cached, materialize

BLOCKING_KEY = (
    "vendorid",
    "pulocationid",
    "dolocationid",
    "trip_distance",
    "fare_amount",
)

# (dx, dy) offsets for the cell itself, the cell above it and the three cells to its right.
_NEIGHBOUR_OFFSETS = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))


def group_near_duplicates(
    cleaned_df: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Group matching trips transitively and return each with its group's lowest ID and size."""
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    trips_df = cleaned_df.filter(f"{HAS_BOTH_TIMES} AND vendorid IS NOT NULL").select(
        "trip_id",
        *BLOCKING_KEY,
        to_microseconds("pickup_ts").alias("x"),
        to_microseconds("dropoff_ts").alias("y"),
    )
    with cached(trips_df):
        points_df = materialize(
            _filter_match_candidates(trips_df, tolerance_micros).selectExpr(
                "trip_id",
                "x",
                "y",
                f"concat_ws(' ', {', '.join(BLOCKING_KEY)}) AS ride",
                f"{_cell_key_sql(tolerance_micros)} AS cell",
            )
        )

    components_df = connected_components(
        _find_linked_cells(points_df, tolerance_micros)
    ).withColumnRenamed("node", "cell")
    members_df = lookup_join(points_df, components_df, ["cell"], "left").selectExpr(
        "trip_id", "coalesce(component, cell) AS component"
    )
    groups_df = (
        members_df.groupBy("component")
        .agg(F.min("trip_id").alias("group_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return lookup_join(members_df, groups_df, ["component"]).drop("component")


def _cell_key_sql(tolerance_micros: int, dx: str = "0", dy: str = "0") -> str:
    """Return SQL for the key of a point's grid cell, optionally offset by ``dx`` and ``dy``.

    The key is a string because strings sort faster than structs.
    """
    return f"concat_ws(' ', x DIV {tolerance_micros} + {dx}, y DIV {tolerance_micros} + {dy}, ride)"


def _filter_match_candidates(trips_df: DataFrame, tolerance_micros: int) -> DataFrame:
    """Keep trips that share a blocking key with another in the same or an adjacent time bucket.

    Hash collisions can only add false positives.
    """
    bucket_sql = (
        f"(xxhash64({', '.join(BLOCKING_KEY)}) >> 1) + x DIV {tolerance_micros}"
    )
    bucketed_df = trips_df.withColumn("strip", expr(bucket_sql))
    bucket_pair_counts_df = (
        bucketed_df.selectExpr("explode(array(strip, strip + 1)) AS upper")
        .groupBy("upper")
        .count()
    )
    candidate_buckets_df = bucket_pair_counts_df.filter("count > 1").selectExpr(
        "explode(array(upper - 1, upper)) AS strip"
    )
    return lookup_join(
        bucketed_df, candidate_buckets_df.distinct(), ["strip"], "left_semi"
    )


def _find_linked_cells(points_df: DataFrame, tolerance_micros: int) -> DataFrame:
    """Return the edges (a, b) between neighbouring cells that contain a pair of matching trips.

    Each point is emitted to its own cell and replicated to four neighbours (``is_visitor``). Within
    a target cell (``host``), a replica sorts after the local points whose pickup time is within
    tolerance, and forms an edge if their range of dropoff times is also within tolerance.
    """
    ranges_df = points_df.groupBy("cell", "ride", "x").agg(
        F.min("y").alias("y"), F.max("y").alias("high")
    )
    offsets_sql = struct_array_sql(
        f"{dx} AS dx, {dy} AS dy" for dx, dy in _NEIGHBOUR_OFFSETS
    )
    replicated_df = ranges_df.selectExpr("*", f"inline({offsets_sql})").selectExpr(
        "cell",
        "y AS low",
        "high",
        f"{_cell_key_sql(tolerance_micros, 'dx', 'dy')} AS host",
        "dx != 0 OR dy != 0 AS is_visitor",
        f"IF(is_visitor, x + {tolerance_micros}, x) AS reach",
        "IF(is_visitor, NULL, -low) AS negated_low",
        "IF(is_visitor, NULL, high) AS host_high",
    )
    running_bounds_df = with_previous(
        replicated_df, ["host"], ["reach", "is_visitor"], ["negated_low", "host_high"]
    )
    matches_df = running_bounds_df.filter(
        f"""is_visitor AND -previous_negated_low <= high + {tolerance_micros}
            AND previous_host_high >= low - {tolerance_micros}"""
    )
    return matches_df.selectExpr("cell AS a", "host AS b").distinct()
