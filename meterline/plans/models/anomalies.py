"""Anomaly detection for trips that pass validation but are outliers within their peer groups."""

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, greatest, lit

from meterline.functions.values import (
    struct_array_sql,
    array_literal,
    first_matching_name,
)
from meterline.operators.joins import lookup_join_with_count
from meterline.plans.cleaning.rules import MAX_ZONE_ID
from meterline.plans.models.duration import time_slot_sql
from meterline.sources.scratch import materialize

_DISTANCE_BUCKET = "floor(4 * log2(trip_distance))"

# Feature name -> (log-scale value, grouping keys that define successively finer peer groups).
ANOMALY_FEATURES = {
    "distance": ("ln(trip_distance)", ("pulocationid", "dolocationid")),
    "duration": (
        "ln(trip_duration_minutes) - ln(trip_distance)",
        (_DISTANCE_BUCKET, time_slot_sql()),
    ),
    "fare": ("ln(fare_amount) - ln(trip_distance)", (_DISTANCE_BUCKET, "ratecodeid")),
    "tip": ("log1p(tip_amount / fare_amount)", ("payment_type",)),
    "fees": ("log1p(abs(total_amount - fare_amount - tip_amount))", ("pulocationid",)),
}
ANOMALY_REASONS = (*ANOMALY_FEATURES, "rarity")
# Prior weight, in trips, for shrinking a small peer group's variance toward the typical variance.
PRIOR_TRIPS = 10
# Variance floor: even among identical peers, a difference of about 2% is only one standard deviation.
MIN_VARIANCE = 0.02**2

# Infinite values are excluded from peer statistics and scored as the largest finite float.
_MAX_LOG_VALUE = math.log(sys.float_info.max)


def score_trips(cleaned: DataFrame) -> DataFrame:
    """Compute each trip's z-score against its peer groups for every feature in ``ANOMALY_FEATURES``.

    The expected value uses hierarchical shrinkage: it starts at the global mean and moves toward
    each finer group's mean with a weight that grows with group size, so a trip without close peers
    falls back to coarser groups. Peer statistics are leave-one-out, so an outlier cannot mask itself
    in a small group. ``rarity_z`` grows as the trip's less frequent zone falls below the average
    zone frequency.

    ``anomaly_score`` is the L2 norm of the ``<reason>_z`` columns, about 2 for a typical trip, and
    ``main_reason`` names the one with the largest absolute value.
    """
    trips = materialize(
        cleaned.selectExpr(
            "trip_id",
            "array(pulocationid, dolocationid) AS zones",
            *_feature_expressions(),
        )
    )
    group_stats = materialize(_compute_peer_group_stats(trips))
    rarity_z = _rarity_score(trips)
    level_stats = group_stats.groupBy("aspect", "level").agg(
        expr("count(*) AS groups"),
        expr("avg(mean) AS mean"),
        expr(
            f"greatest(sum(squares) / greatest(sum(n - 1), 1), {MIN_VARIANCE}D) AS variance"
        ),
    )
    stats_by_level = {(row.aspect, row.level): row[2:] for row in level_stats.collect()}

    for feature, (_, keys) in ANOMALY_FEATURES.items():
        (_, mean, variance), *finer_levels = (
            stats_by_level.get((feature, level), (0, 0.0, MIN_VARIANCE))
            for level in range(len(keys) + 1)
        )
        trips = trips.withColumns({"expected": lit(mean), "variance": lit(variance)})
        for level, (group_count, _, within_variance) in enumerate(finer_levels, 1):
            peer_stats = group_stats.filter(
                f"aspect = '{feature}' AND level = {level}"
            ).drop("aspect", "level")
            keyed_trips = trips.withColumn("peers", col(f"{feature}.peers")[level])
            trips = (
                lookup_join_with_count(
                    keyed_trips, peer_stats, group_count, ["peers"], "left"
                )
                .withColumns(_update_estimate(f"{feature}.value", within_variance))
                .drop(*peer_stats.columns)
            )
        residual = f"coalesce({feature}.value, {_MAX_LOG_VALUE}D) - expected"
        trips = trips.withColumn(f"{feature}_z", expr(f"({residual}) / sqrt(variance)"))

    z_columns = [f"{reason}_z" for reason in ANOMALY_REASONS]
    max_abs_z = f"greatest({', '.join(f'abs({z})' for z in z_columns)})"
    main_reason = first_matching_name(
        {name: f"abs({name}_z) = {max_abs_z}" for name in ANOMALY_REASONS}
    )
    return trips.withColumn("rarity_z", rarity_z).select(
        "trip_id",
        expr(f"sqrt({' + '.join(f'{z} * {z}' for z in z_columns)}) AS anomaly_score"),
        main_reason.alias("main_reason"),
        *z_columns,
    )


def _feature_expressions() -> list[str]:
    """Build a struct per feature: its value (null unless finite) and its group key per level from 0."""
    expressions = []
    for feature, (value, keys) in ANOMALY_FEATURES.items():
        group_keys = (
            f"xxhash64({', '.join(['0', *keys[:level]])})"
            for level in range(len(keys) + 1)
        )
        finite_value = f"IF({value} < double('inf'), {value}, NULL)"
        group_key_array = f"array({', '.join(group_keys)})"
        expressions.append(
            f"struct({finite_value} AS value, {group_key_array} AS peers) AS {feature}"
        )
    return expressions


def _compute_peer_group_stats(trips: DataFrame) -> DataFrame:
    feature_rows = struct_array_sql(
        f"""'{name}' AS aspect, {level} AS level,
            {name}.peers[{level}] AS peers, {name}.value AS value"""
        for name, (_, keys) in ANOMALY_FEATURES.items()
        for level in range(len(keys) + 1)
    )
    return (
        trips.selectExpr(f"inline({feature_rows})")
        .filter("value IS NOT NULL")
        .groupBy("aspect", "level", "peers")
        .agg(
            expr("count(*) AS n"),
            expr("avg(value) AS mean"),
            expr("var_pop(value) * count(*) AS squares"),
        )
    )


def _update_estimate(value_col: str, within_variance: float) -> dict[str, Column]:
    """Return ``expected`` and ``variance`` updated with a peer group's leave-one-out statistics.

    The current variance is split into this level's ``within_variance``, which remains, and a
    between-group component, which shrinks as the weight given to the group mean grows.
    """
    peer_count = f"(coalesce(n, 0) - INT({value_col} IS NOT NULL))"
    residual = f"coalesce({value_col} - mean, 0D)"
    peer_mean = f"coalesce(mean - {residual} / greatest({peer_count}, 1), 0D)"
    peer_sum_squares = f"greatest(squares - {residual} * {residual} * n / greatest({peer_count}, 1), 0D)"
    between_variance = f"greatest(variance - {within_variance}D, variance / 10)"
    weight = f"({peer_count} * {between_variance} / ({peer_count} * {between_variance} + {within_variance}D))"
    prior_sum_squares = f"{PRIOR_TRIPS} * (variance - {between_variance})"
    group_variance = f"({peer_sum_squares} + {prior_sum_squares}) / (greatest({peer_count} - 1, 0) + {PRIOR_TRIPS})"
    return {
        "expected": expr(f"expected + {weight} * ({peer_mean} - expected)"),
        "variance": expr(
            f"greatest({group_variance} + (1 - {weight}) * {between_variance}, {MIN_VARIANCE}D)"
        ),
    }


def _rarity_score(trips: DataFrame) -> Column:
    """Express the frequency of a trip's rarer zone as a z-score.

    This is the z at which the normal density, relative to its peak, equals the zone's count relative
    to the average zone count. Zones at or above the average score 0.
    """
    zone_counts = dict(
        trips.select(explode("zones").alias("zone")).groupBy("zone").count().collect()
    )
    mean_count = sum(zone_counts.values()) / len(zone_counts) if zone_counts else 1
    log_ratios = (
        math.log(mean_count / zone_counts.get(zone, 1))
        for zone in range(MAX_ZONE_ID + 1)
    )
    z_by_zone = array_literal(
        [math.sqrt(2 * max(log_ratio, 0)) for log_ratio in log_ratios], "array<double>"
    )
    return greatest(*(z_by_zone[col("zones")[i]] for i in range(2)))
