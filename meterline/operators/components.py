"""Distributed connected components for graphs of any size.

Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each node picks the lowest-hash node among itself and its neighbours as its
leader, and the contracted graph is processed the same way until no edges remain. Reseeding the hash
in each iteration shrinks the graph by a constant factor, so even a long chain takes O(log n)
iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from meterline.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (a, b) with one node of its ``component``."""
    symmetric_edges_sql = "inline(array(struct(a, b), named_struct('a', b, 'b', a)))"
    edges = materialize(edges.selectExpr(symmetric_edges_sql))
    labels = edges.selectExpr("a AS node", "a AS component").filter("false")

    leaders_by_iteration: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = materialize(_select_leaders(edges, seed=len(leaders_by_iteration)))
        leaders_by_iteration.append(leaders)
        edges = materialize(_contract_edges(edges, leaders))

    # Propagate labels in reverse, so the tables start small and only the last join is full size.
    for leaders in reversed(leaders_by_iteration):
        joined = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = joined.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    def rank_sql(endpoint: str) -> str:
        return f"named_struct('rank', xxhash64({seed}, {endpoint}), 'node', {endpoint})"

    leader_sql = f"min(least({rank_sql('a')}, {rank_sql('b')})).node AS leader"
    return edges.groupBy(col("a").alias("node")).agg(expr(leader_sql))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    return (
        edges.join(leaders.toDF("a", "leader_a"), "a")
        .join(leaders.toDF("b", "leader_b"), "b")
        .selectExpr("leader_a AS a", "leader_b AS b")
        .filter("a != b")
        .distinct()
    )
