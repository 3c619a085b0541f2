"""k-means with several random initializations that share each pass over the data.

A single run often converges to a poor local optimum, and MLlib does one run per fit and may return
fewer clusters than requested. Here each iteration is one aggregation that updates all runs. Only
the centres are collected to the driver: ``num_runs * k`` rows, regardless of the number of points.
"""

import math

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, posexplode

from meterline.functions.values import array_literal, exponential_variate_sql

Centres = list[list[float]]

# Stop when an iteration reduces the total cost of all runs by less than this fraction.
MIN_GAIN = 0.005

_CENTRES_TYPE = "array<array<double>>"


def kmeans(
    points: DataFrame,
    vector_col: str,
    size: int,
    k: int,
    num_runs: int = 8,
    max_iter: int = 30,
) -> DataFrame:
    """Add each point's ``cluster`` and its Euclidean ``centre_distance`` to that cluster's mean.

    ``vector_col`` is an array of ``size`` doubles. There are ``k`` non-empty clusters, fewer only
    if there are fewer distinct vectors. Materialize ``points`` first, as each iteration scans it.
    """
    next_centres: list[Centres] = [[[0.0] * size] for _ in range(num_runs)]
    previous_cost = math.inf
    for iteration in range(k + max_iter):
        centres = next_centres
        clusters = _compute_cluster_stats(points, vector_col, size, centres, iteration)
        next_centres = [_next_centres(run_clusters, k) for run_clusters in clusters]
        cost = sum(map(_total_cost, clusters))
        has_new_centres = sum(map(len, next_centres)) > sum(map(len, clusters))
        if not has_new_centres and cost >= (1 - MIN_GAIN) * previous_cost:
            break
        previous_cost = cost

    best_run = max(
        range(num_runs),
        key=lambda run: (len(clusters[run]), -_total_cost(clusters[run])),
    )
    means = {cluster.cluster: cluster.mean for cluster in clusters[best_run]}
    model_cols = {
        "centres": array_literal(centres[best_run], _CENTRES_TYPE),
        "means": array_literal(
            [means.get(cluster_id) for cluster_id in range(k)], _CENTRES_TYPE
        ),
    }
    assigned = points.withColumns(model_cols).selectExpr(
        "*", f"{_nearest_centre_sql(vector_col)}.cluster AS cluster"
    )
    distance = f"sqrt({_squared_distance_sql(vector_col, 'means[cluster]')}) AS centre_distance"
    return assigned.selectExpr(*points.columns, "cluster", distance)


def _compute_cluster_stats(
    points: DataFrame,
    vector_col: str,
    size: int,
    centres: list[Centres],
    iteration: int,
) -> list[list[Row]]:
    """Compute the ``mean``, ``cost`` and a ``candidate`` centre for each cluster of each run."""
    exploded_runs = posexplode(array_literal(centres, f"array<{_CENTRES_TYPE}>"))
    assigned = points.select(
        vector_col, exploded_runs.alias("start", "centres")
    ).selectExpr(
        vector_col, "start", f"inline(array({_nearest_centre_sql(vector_col)}))"
    )
    means = ", ".join(f"avg({vector_col}[{index}])" for index in range(size))
    sampling_key = (
        f"{exponential_variate_sql(f'{iteration}, start, {vector_col}')} / cost"
    )
    cluster_stats = assigned.groupBy("start", "cluster").agg(
        # Use the exact value as the mean of identical points, so rounding error adds no distance.
        expr(
            f"IF(min({vector_col}) = max({vector_col}), min({vector_col}), array({means})) AS mean"
        ),
        expr("sum(cost) AS cost"),
        expr(
            f"min(IF(cost > 0, struct({sampling_key} AS lot, {vector_col} AS point), NULL)) AS candidate"
        ),
    )
    rows = sorted(cluster_stats.collect(), key=lambda row: row.cluster)
    return [[row for row in rows if row.start == run] for run in range(len(centres))]


def _next_centres(clusters: list[Row], k: int) -> Centres:
    """Return the cluster means, plus one point sampled as in k-means++ if there are under ``k``."""
    centres = [cluster.mean for cluster in clusters]
    candidates = [cluster.candidate for cluster in clusters if cluster.candidate]
    return (
        [*centres, min(candidates).point]
        if candidates and len(centres) < k
        else centres
    )


def _total_cost(clusters: list[Row]) -> float:
    """Sum the cluster costs, rounded so that task completion order cannot break ties between runs."""
    return round(sum(cluster.cost for cluster in clusters), 9)


def _nearest_centre_sql(vector_col: str) -> str:
    """Build SQL for the index of the nearest of ``centres`` and the squared distance to it."""
    assignment = f"struct({_squared_distance_sql(vector_col, 'centre')} AS cost, number AS cluster)"
    return f"array_min(transform(centres, (centre, number) -> {assignment}))"


def _squared_distance_sql(left: str, right: str) -> str:
    squares = f"zip_with({left}, {right}, (a, b) -> (a - b) * (a - b))"
    return f"aggregate({squares}, 0D, (total, square) -> total + square)"
