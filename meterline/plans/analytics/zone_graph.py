"""Graph algorithms with zones as vertices and observed routes as edges.

Trips are scanned once and aggregated into routes. The location rule allows at most 999 zones, so
the cost of the subsequent iterations is independent of the number of trips.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, sort_array

from meterline.functions.values import array_literal
from meterline.operators.joins import broadcast_if_small
from meterline.plans.analytics.traffic import compute_route_statistics
from meterline.plans.cleaning.rules import MAX_ZONE_ID
from meterline.schemas import ROUTE_KEY
from meterline.session import get_shuffle_partitions
from meterline.sources.scratch import materialize

DAMPING_FACTOR = 0.85
# PageRank has converged when the L1 change in scores between iterations falls below this value.
CONVERGENCE_TOLERANCE = 1e-12

MIN_EDGE_TRIPS = 3
# A path's cost is packed into one integer: duration * _EDGE_RADIX + edge count. The duration is in
# half seconds, which represents medians of whole seconds exactly.
_HALF_SECONDS_PER_MINUTE = 120
_EDGE_RADIX = 2048


def compute_zone_pagerank(cleaned_df: DataFrame) -> DataFrame:
    """Compute each zone's PageRank: the stationary distribution of a random walk along observed trips.

    With probability ``DAMPING_FACTOR`` the walk follows an outbound trip; otherwise, and always from
    a zone without departures, it teleports to a random zone. Routes stay grouped by destination, so
    an iteration needs no shuffle. Only the scores, one per zone, move between driver and executors.
    """
    zones_df = materialize(_compute_inbound_transitions(cleaned_df))
    inbound_score = expr(
        "aggregate(arrivals, 0D, (sum, a) -> sum + a.chance * scores[a.source])"
    )
    scores: dict[int, float] = {}
    delta = 1.0
    while delta >= CONVERGENCE_TOLERANCE:
        inbound_df = zones_df.withColumn("scores", _zone_score_array(scores)).select(
            "locationid", inbound_score
        )
        inbound = dict(inbound_df.collect())
        teleport_mass = 1 - sum(inbound.values())
        prev_scores, scores = scores, {
            zone: inbound[zone] + teleport_mass / len(inbound) for zone in inbound
        }
        delta = sum(
            abs(score - prev_scores.get(zone, 0.0)) for zone, score in scores.items()
        )
    return zones_df.select(
        "locationid", _zone_score_array(scores)[col("locationid")].alias("score")
    )


def _compute_inbound_transitions(cleaned_df: DataFrame) -> DataFrame:
    """Return each zone's ``arrivals``: the damped transition probability (``chance``) per ``source``."""
    probability = f"{DAMPING_FACTOR}D * count / sum(count) OVER (PARTITION BY pulocationid) AS chance"
    routes_df = (
        cleaned_df.groupBy(*ROUTE_KEY).count().selectExpr(*ROUTE_KEY, probability)
    )
    endpoints_df = routes_df.selectExpr(
        """stack(2, dolocationid, struct(pulocationid AS source, chance), pulocationid, NULL)
            AS (locationid, arrival)"""
    )
    return endpoints_df.groupBy("locationid").agg(
        sort_array(collect_list("arrival")).alias("arrivals")
    )


def _zone_score_array(scores: dict[int, float]) -> Column:
    return array_literal(
        [scores.get(zone, 0.0) for zone in range(MAX_ZONE_ID + 1)], "array<double>"
    )


def compute_shortest_paths(cleaned_df: DataFrame) -> DataFrame:
    """Compute the shortest and the direct travel time for all pairs of connected zones.

    An edge is a route with at least three high-quality trips, weighted by their median duration.
    Each iteration doubles the maximum path length. A shortest path of more than ``n`` edges starts
    with a shortest path of exactly ``n``, so only those are extended, and ten iterations always suffice.
    """
    routes_df = compute_route_statistics(
        cleaned_df.filter("is_high_quality AND pulocationid != dolocationid")
    )
    edge_cost = (
        f"BIGINT(rint(median_minutes * {_HALF_SECONDS_PER_MINUTE})) * {_EDGE_RADIX} + 1"
    )
    paths_df = materialize(
        routes_df.filter(f"trips >= {MIN_EDGE_TRIPS}").selectExpr(
            "pulocationid AS from_zone",
            "dolocationid AS to_zone",
            f"{edge_cost} AS cost",
            f"{edge_cost} AS direct_cost",
        )
    )
    max_edges = 1
    while not (
        frontier_df := paths_df.filter(f"cost % {_EDGE_RADIX} = {max_edges}")
    ).isEmpty():
        prefixes_df = frontier_df.selectExpr(
            "from_zone", "to_zone AS via", "cost AS head_cost"
        )
        suffixes_df = paths_df.selectExpr(
            "from_zone AS via", "to_zone", "cost AS tail_cost"
        )
        extended_df = (
            prefixes_df.repartition(
                get_shuffle_partitions(cleaned_df.sparkSession), "from_zone"
            )
            .join(broadcast_if_small(suffixes_df, paths_df.count()), "via")
            .filter("from_zone != to_zone")
            .selectExpr("from_zone", "to_zone", "head_cost + tail_cost", "NULL")
        )
        paths_df = materialize(
            paths_df.union(extended_df)
            .groupBy("from_zone", "to_zone")
            .agg(F.min("cost").alias("cost"), F.min("direct_cost").alias("direct_cost"))
        )
        max_edges *= 2
    return paths_df.selectExpr(
        "from_zone",
        "to_zone",
        f"cost DIV {_EDGE_RADIX} / {_HALF_SECONDS_PER_MINUTE} AS best_minutes",
        f"direct_cost DIV {_EDGE_RADIX} / {_HALF_SECONDS_PER_MINUTE} AS direct_minutes",
    )
