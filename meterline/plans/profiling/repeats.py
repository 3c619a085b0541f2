"""Detection and classification of duplicate trip IDs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, dense_rank, expr, getbit, lit, pmod, shiftright

from meterline.functions.values import (
    all_matching_names,
    first_matching_name,
    nan_as_null,
)
from meterline.operators.id_sets import build_id_bitmaps
from meterline.operators.joins import lookup_join, lookup_join_with_count
from meterline.schemas import RAW_TRIP_COLUMNS, MESSAGE_KEY
from meterline.session import session_defaults, get_shuffle_partitions
from meterline.sources.scratch import materialize

DUPLICATE_CAUSES = {
    "conflict": "versions > 1",
    "resent": "messages > 1",
    "reloaded": "landed_again",
    "copied": "true",
}

# An ID with more rows than this is a hot key, whose rows are never shuffled to a single task.
HOT_KEY_ROWS = 1000
_ROWS_PER_TASK = 50_000
# Duplicate IDs are looked up modulo this value, which caps the bitmap table at 2**18 rows.
_ID_MODULUS = 2**24
# An ID-only shuffle is so small that AQE would coalesce it into a few memory-heavy tasks.
_NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def repeated_ids(trips_df: DataFrame) -> DataFrame:
    """Return each duplicate trip ID with its row count (``counter``). Null IDs form one group."""
    return (
        trips_df.groupBy("trip_id")
        .agg(count("*").alias("counter"))
        .filter("counter > 1")
    )


def classify_duplicates(
    raw_df: DataFrame, hot_key_threshold: int = HOT_KEY_ROWS
) -> DataFrame:
    """Return row, message and version counts per duplicate ID, with its most severe cause.

    Causes are defined in ``DUPLICATE_CAUSES``. A version is a distinct combination of the 20 trip
    columns, treating NaN as null; ``differing_columns`` lists the columns that vary. Duplicates are
    found using only the ID column, then only their rows are shuffled, once, for a full comparison.
    IDs with more than ``hot_key_threshold`` rows stay distributed across tasks to avoid skew.
    """
    with session_defaults(raw_df.sparkSession, _NO_COALESCE_SETTINGS):
        duplicate_ids_df = materialize(
            repeated_ids(raw_df.filter("trip_id IS NOT NULL"))
        )
    is_hot = f"counter > {hot_key_threshold}"
    hot_key_count, non_hot_row_count = duplicate_ids_df.selectExpr(
        f"count_if({is_hot})", f"zeroifnull(sum(IF({is_hot}, 0, counter)))"
    ).first()
    num_partitions = max(
        non_hot_row_count // _ROWS_PER_TASK, get_shuffle_partitions(raw_df.sparkSession)
    )
    candidates_df = _filter_duplicate_candidates(raw_df, duplicate_ids_df)
    if hot_key_count:
        hot_keys_df = duplicate_ids_df.filter(is_hot)
        non_hot_df = lookup_join_with_count(
            candidates_df, hot_keys_df, hot_key_count, ["trip_id"], "left_anti"
        )
        hot_df = lookup_join_with_count(
            raw_df, hot_keys_df, hot_key_count, ["trip_id"], "left_semi"
        )
        summary_df = _summarize_single_stage(non_hot_df, num_partitions).unionByName(
            _summarize_multi_stage(hot_df)
        )
    else:
        summary_df = _summarize_single_stage(candidates_df, num_partitions)
    return (
        summary_df.filter("row_count > 1")
        .withColumn("cause", first_matching_name(DUPLICATE_CAUSES))
        .select(
            "trip_id", "row_count", "messages", "versions", "cause", "differing_columns"
        )
    )


def _filter_duplicate_candidates(
    raw_df: DataFrame, duplicate_ids_df: DataFrame
) -> DataFrame:
    """Return rows matching a duplicate ID modulo ``_ID_MODULUS``. May include false positives."""
    remainder = pmod("trip_id", lit(_ID_MODULUS))
    bitmaps_df = build_id_bitmaps(
        duplicate_ids_df.select(remainder.alias("remainder")), "remainder", bits="true"
    )
    joined_df = lookup_join(
        raw_df.withColumn("word", shiftright(remainder, 6)), bitmaps_df, ["word"]
    )
    return joined_df.filter(getbit("bits", remainder % 64) == 1).select(*raw_df.columns)


def _summarize_single_stage(df: DataFrame, num_partitions: int) -> DataFrame:
    """Aggregate each ID in a single task, using the maximum dense rank as a distinct count."""
    id_window = Window.partitionBy("trip_id")
    ranked_df = (
        nan_as_null(df)
        .repartition(num_partitions, "trip_id")
        .withColumn("message_no", dense_rank().over(id_window.orderBy(*MESSAGE_KEY)))
        .withColumn(
            "version_no", dense_rank().over(id_window.orderBy(*RAW_TRIP_COLUMNS))
        )
    )
    return ranked_df.groupBy("trip_id").agg(
        expr("count(*) AS row_count"),
        expr("BIGINT(max(message_no)) AS messages"),
        expr("min(ingestion_time) < max(ingestion_time) AS landed_again"),
        expr("BIGINT(max(version_no)) AS versions"),
        _differing_columns(),
    )


def _summarize_multi_stage(df: DataFrame) -> DataFrame:
    """Build the same summary for hot keys, using more shuffles but pre-aggregating before each."""
    per_message_df = df.groupBy("trip_id", *MESSAGE_KEY).agg(
        count("*").alias("copies"),
        F.min("ingestion_time").alias("first_landed"),
        F.max("ingestion_time").alias("last_landed"),
    )
    per_id_df = per_message_df.groupBy("trip_id").agg(
        expr("sum(copies) AS row_count"),
        expr("count(*) AS messages"),
        expr("min(first_landed) < max(last_landed) AS landed_again"),
    )
    values_df = nan_as_null(df.select("trip_id", *RAW_TRIP_COLUMNS))
    versions_df = lookup_join(values_df, per_id_df, ["trip_id"]).distinct()
    return versions_df.groupBy(*per_id_df.columns).agg(
        count("*").alias("versions"), _differing_columns()
    )


def _differing_columns() -> Column:
    diff_conditions = {
        name: f"min({name}) < max({name}) OR count({name}) NOT IN (0, count(*))"
        for name in sorted(RAW_TRIP_COLUMNS)
    }
    return all_matching_names(diff_conditions).alias("differing_columns")
