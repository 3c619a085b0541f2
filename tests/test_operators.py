"""Test the generic operators against plain Python, with groups that span many partitions."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, count, desc, spark_partition_id

from meterline.operators.components import connected_components
from meterline.operators.id_sets import find_id_gaps
from meterline.operators.joins import lookup_join, salted_join, build_range_filter
from meterline.operators.key_ranges import key_quantiles, deduplicate_and_sort
from meterline.operators.kmeans import kmeans
from meterline.operators.ordered import running_totals, with_previous
from meterline.operators.percentiles import interpolate_percentile, rank_values
from meterline.operators.places import with_row_index
from meterline.operators.skew import salt_bucket_count
from meterline.sources.scratch import materialize
from tests.rows import make_df_from_tuples, collect_sorted_tuples

SKEWED_KEYS = [None, "hot", "hot", "hot", "hot", "a", "b"]


@pytest.fixture(params=["spark", "large"])
def session(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def rng():
    return random.Random(0)


def make_skewed_df(spark, num_rows=60_000):
    return spark.range(num_rows, numPartitions=32).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def test_running_totals_and_lag_are_correct_across_partitions(session, rng):
    rows = [
        (rng.choice(SKEWED_KEYS), n, rng.randint(-5, 9))
        for n in rng.sample(range(999), 400)
    ]
    df = make_df_from_tuples(
        session, [*rows, ("lone", 1, 1)], "key string, at int, amount int"
    )
    expected_totals, expected_previous = [], []
    for key, group in groupby(collect_sorted_tuples(df), lambda row: row[0]):
        _, positions, amounts = zip(*group)
        expected_totals += [
            (key, *pair, sum(amounts)) for pair in zip(positions, accumulate(amounts))
        ]
        expected_previous += [
            (key, *pair) for pair in zip(positions, (None, *positions))
        ]

    totals_df = running_totals(df, ["key"], ["at"], ["amount"])
    assert (
        collect_sorted_tuples(totals_df, "key", "at", "running_amount", "total_amount")
        == expected_totals
    )
    lagged_df = with_previous(df, ["key"], ["at"], ["at"])
    assert (
        collect_sorted_tuples(lagged_df, "key", "at", "previous_at")
        == expected_previous
    )


def test_running_totals_distribute_large_group_evenly_across_partitions(large):
    totals_df = running_totals(make_skewed_df(large), [], ["id"], ["key"])
    partition_sizes = collect_sorted_tuples(
        totals_df.groupBy(spark_partition_id()).agg(count("running_key"))
    )
    assert (
        len(partition_sizes) == 8 and max(size for _, size in partition_sizes) < 10_000
    )


@pytest.mark.parametrize(
    "ids",
    [
        [*range(-2100, 5, 3), *(n for n in range(5, 5000) if n % 701), 2**62],
        [1, 1, 3],
        [None, None, 2, 4],
        [],
    ],
    ids=["gaps", "repeats", "nulls", "empty"],
)
def test_with_row_index_numbers_rows_in_id_order(session, rng, ids):
    rows = [(n, f"row {n}") for n in rng.sample(ids, len(ids))]
    indexed_df = with_row_index(
        make_df_from_tuples(session, rows, "id long, t string"), "id", len(ids)
    )
    assert collect_sorted_tuples(indexed_df, "_place", "id", "t") == [
        (index, n, f"row {n}") for index, n in enumerate(ids)
    ]


def test_percentiles_match_numpy(session, rng):
    rows = [
        (rng.choice(SKEWED_KEYS), round(rng.expovariate(0.1), 1)) for _ in range(700)
    ]
    rows.append(("lone", 2.0))
    df = make_df_from_tuples(
        session, [*rows, ("hot", None)], "key string, value double"
    )
    quantiles = (0, 0.25, 0.5, 0.95, 1)
    ranked_by_key = rank_values(df, ["key"], "value").groupBy("key")
    for key, *actual in collect_sorted_tuples(
        ranked_by_key.agg(*(interpolate_percentile("value", q) for q in quantiles))
    ):
        values = [value for row_key, value in rows if row_key == key]
        assert actual == pytest.approx(list(np.quantile(values, quantiles)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(session, rng, how):
    skewed_rows = [(rng.choice(SKEWED_KEYS), n) for n in range(200)]
    df = make_df_from_tuples(session, skewed_rows, "key string, n int")
    lookup_df = make_df_from_tuples(
        session, [("hot", 1), ("a", 2), (None, 3), ("z", 4)], "key string, v int"
    )
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_only_hot_keys_are_salted(spark):
    df = make_skewed_df(spark)
    assert collect_sorted_tuples(
        df.select(salt_bucket_count(df, ["id"])).distinct()
    ) == [(1,)]
    bucket_counts = dict(
        collect_sorted_tuples(
            df.select("key", salt_bucket_count(df, ["key"])).distinct()
        )
    )
    assert bucket_counts[0] > 8 and Counter(bucket_counts.values())[1] > 0.98 * len(
        bucket_counts
    )


def test_salted_join_distributes_hot_key_across_partitions(large):
    lookup_df = large.range(60_000).toDF("key")
    joined_df = salted_join(make_skewed_df(large), lookup_df, ["key"], "inner")
    partition_sizes = [
        size
        for _, size in collect_sorted_tuples(
            joined_df.groupBy(spark_partition_id()).count()
        )
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 15_000


def test_deduplicate_and_sort_orders_by_key_with_balanced_partitions(session):
    df = make_skewed_df(session, 3000).withColumn("address", col("id"))
    (quantiles,) = df.select(key_quantiles(df, "key", "address")).first()
    deduplicated_df = deduplicate_and_sort(
        df, "key", [desc("id")], "address", quantiles
    )
    rows = deduplicated_df.withColumn("task", spark_partition_id()).collect()
    assert [row[:2] for row in rows] == [
        (2997, 0),
        *((n, n) for n in range(3000) if n % 3),
    ]
    assert max(Counter(row.task for row in rows).values()) < 1.2 * 3000 * 8 / len(
        quantiles
    )


def test_range_filter_prunes_gaps_in_sparse_batch(spark):
    batch_df = spark.range(2000).selectExpr(
        "(id DIV 10) * 10000000000 + id % 10 * 2000000 AS id"
    )
    gap_ids_df = spark.range(200).selectExpr("id * 10000000000 + 5000000000 AS id")
    assert collect_sorted_tuples(
        batch_df.union(gap_ids_df).where(build_range_filter(batch_df, "id"))
    ) == collect_sorted_tuples(batch_df)


@pytest.mark.parametrize("step", [1, 2**21])
def test_range_filter_keeps_all_batch_values(spark, step):
    batch_df = spark.range(-100, 100).select((col("id") * step).alias("id"))
    stored_df = batch_df.union(spark.range(2**40, 2**40 + 5))
    assert collect_sorted_tuples(
        stored_df.where(build_range_filter(batch_df, "id"))
    ) == collect_sorted_tuples(batch_df)
    assert stored_df.where(build_range_filter(batch_df.limit(0), "id")).isEmpty()


def test_find_id_gaps_handles_bitmap_word_boundaries_and_int64_limits(session, rng):
    ids = [
        -(2**63),
        *rng.sample(range(-300, 300), 450),
        *range(640, 768),
        831,
        2**63 - 1,
    ]
    df = make_df_from_tuples(session, [(None,), *((n,) for n in ids * 2)], "id bigint")
    expected = [
        (low + 1, high - 1) for low, high in pairwise(sorted(ids)) if high - low > 1
    ]
    assert collect_sorted_tuples(find_id_gaps(df, "id")) == expected


def test_connected_components_handles_long_chains_stars_and_cycles(spark, rng):
    chain = rng.sample(range(300), 300)
    star = range(300, 340)
    cycle = [400, 401, 402]
    edges = [
        *pairwise(chain),
        *((300, n) for n in star[1:]),
        *pairwise([*cycle, 400, 401]),
    ]
    labels = collect_sorted_tuples(
        connected_components(make_df_from_tuples(spark, edges, "a int, b int"))
    )
    components = {
        label: [node for node, node_label in labels if node_label == label]
        for _, label in labels
    }
    assert list(components.values()) == [sorted(chain), list(star), cycle]


@pytest.mark.parametrize("places", [1, 3, 4, 9])
def test_kmeans_cluster_count_is_min_of_k_and_distinct_points(spark, places):
    rows = [([0.1 * position**2, 0.3],) for position in [*range(places), *[0] * 20]]
    points_df = materialize(make_df_from_tuples(spark, rows, "point array<double>"))
    assignments = kmeans(points_df, "point", size=2, k=4).toPandas()
    assert assignments["cluster"].nunique() == min(places, 4)
    for _, members in assignments.groupby("cluster"):
        vectors = np.stack(members["point"])
        distances = np.linalg.norm(vectors - vectors.mean(axis=0), axis=1)
        assert list(members["centre_distance"]) == pytest.approx(list(distances))
