"""Data quality reports on the impact of the cleaning rules and repairs."""

from itertools import product, starmap

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, greatest, lit

from meterline.functions.values import (
    all_matching_names,
    struct_array_sql,
    build_failure_conditions,
    first_matching_name,
)
from meterline.plans.cleaning import rules

# Totals within half a cent of each other are considered equal.
TOTAL_TOLERANCE = 0.005

# Candidate thresholds for the sensitivity analysis, including the current cleaning limits.
CANDIDATE_MAX_SPEEDS_MPH = (60, 80, 100, 150, 200)
CANDIDATE_MAX_MINUTES = (120, 360, 720, 1440, 2880)

REPAIR_CONDITIONS = {
    "times_swapped": "dropoff_ts < pickup_ts",
    "passengers_negative": "passenger_count < 0",
    "passengers_zero": "passenger_count = 0",
    "fare_negative": "fare_amount < 0",
    "fee_negative": " OR ".join(f"{fee} < 0" for fee in rules.REPAIRED_FEES),
    "fee_missing": " OR ".join(f"{fee} IS NULL" for fee in rules.REPAIRED_FEES),
    "congestion_negative": "congestion_surcharge < 0",
}


def _get_unrepaired_accepted_rows(raw: DataFrame) -> DataFrame:
    """Return the rows that pass the cleaning rules, before repairs are applied."""
    return rules.deduplicate_and_validate(raw).filter(rules.IS_ACCEPTED)


def count_repairs_by_vendor(raw: DataFrame) -> DataFrame:
    """Count accepted trips per vendor, in total and for each of ``REPAIR_CONDITIONS``."""
    repair_counts = (
        expr(f"count_if({condition}) AS {name}")
        for name, condition in REPAIR_CONDITIONS.items()
    )
    return (
        _get_unrepaired_accepted_rows(raw)
        .groupBy("vendorid")
        .agg(count("*").alias("trips"), *repair_counts)
    )


def summarize_total_mismatches(raw: DataFrame) -> DataFrame:
    """Summarize mismatches between reported and recomputed totals per pickup date and vendor."""
    repair_exprs = rules.repair_expressions()
    total_diffs = (
        _get_unrepaired_accepted_rows(raw)
        .filter(rules.HAS_BOTH_TIMES)
        .selectExpr(
            f"DATE({repair_exprs['pickup_ts']}) AS pickup_date",
            "vendorid",
            "total_amount IS NULL AS unreported",
            f"nanvl(total_amount - ({repair_exprs['total_amount']}), NULL) AS gap",
        )
    )
    return total_diffs.groupBy("pickup_date", "vendorid").agg(
        expr("count(*) AS trips"),
        expr("count_if(unreported) AS unreported"),
        expr(f"count_if(gap < -{TOTAL_TOLERANCE}D) AS too_low"),
        expr(f"count_if(gap > {TOTAL_TOLERANCE}D) AS too_high"),
        expr(f"sum(IF(abs(gap) > {TOTAL_TOLERANCE}D, abs(gap), 0D)) AS gap_amount"),
    )


def count_failed_rule_combinations(raw: DataFrame) -> DataFrame:
    """Count deduplicated trips by the full set of row rules they fail, with no rule skipped.

    The count for a single-rule combination is the number of trips recovered by relaxing that rule.
    """
    failed_rules = coalesce(
        all_matching_names(build_failure_conditions(rules.ROW_RULES)), lit("none")
    )
    validated = rules.with_trip_metrics(raw).withColumn("failed_rules", failed_rules)
    return (
        rules.deduplicate_trips(validated)
        .groupBy("failed_rules")
        .agg(count("*").alias("trips"))
    )


def compute_limit_sensitivity(raw: DataFrame) -> DataFrame:
    """Compute the trips and revenue retained under each candidate speed and duration limit pair.

    All pairs are aggregated in a single pass. The other rules apply as usual, with none skipped.
    """
    fixed_conditions = (
        condition
        for rule, condition in rules.ROW_RULES.items()
        if rule not in ("speed", "too_long")
    )
    with_metrics = rules.with_trip_metrics(raw).withColumn(
        "passes_fixed", expr(" AND ".join(fixed_conditions))
    )
    candidates = rules.deduplicate_trips(rules.apply_repairs(with_metrics)).filter(
        "passes_fixed"
    )

    def build_scenario_sql(max_speed: int, max_minutes: int) -> str:
        within_limits = (
            f"avg_speed_mph <= {max_speed} AND trip_duration_minutes <= {max_minutes}"
        )
        return f"""{max_speed} AS max_speed_mph, {max_minutes} AS max_minutes, count_if({within_limits}) AS trips,
            coalesce(sum(IF({within_limits}, total_amount, NULL)), 0D) AS revenue"""

    scenarios = starmap(
        build_scenario_sql, product(CANDIDATE_MAX_SPEEDS_MPH, CANDIDATE_MAX_MINUTES)
    )
    return candidates.selectExpr(f"inline({struct_array_sql(scenarios)})")


def build_daily_scorecard(raw: DataFrame) -> DataFrame:
    """Compute the reject rate and the rule rejecting the most rows per ingestion date and vendor.

    A group's duplicate count is its rows with a non-null id minus its rows left after
    deduplication, so duplicates do not need to be flagged individually.
    """
    group_keys = (expr("DATE(ingestion_time) AS ingestion_date"), "vendorid")
    raw_counts = raw.groupBy(*group_keys).agg(
        expr("count(*) AS raw_rows"),
        expr("count_if(trip_id IS NULL) AS by_null_trip_id"),
        expr("count(trip_id) AS by_duplicate"),
    )
    validation_counts = (
        rules.deduplicate_and_validate(raw)
        .groupBy(*group_keys)
        .agg(
            expr("-count(*) AS by_duplicate"),
            *(
                expr(f"count_if(failed_rule = '{rule}') AS by_{rule}")
                for rule in rules.ROW_RULES
            ),
            expr(f"count_if({rules.IS_ACCEPTED}) AS accepted_rows"),
            expr(
                f"count_if({rules.IS_ACCEPTED} AND {rules.IS_HIGH_QUALITY}) AS high_quality_rows"
            ),
        )
    )
    partial_counts = raw_counts.unionByName(validation_counts, allowMissingColumns=True)
    totals = partial_counts.groupBy("ingestion_date", "vendorid").agg(
        *(
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in partial_counts.columns[len(group_keys) :]
        )
    )
    max_rejections = greatest(lit(1), *(f"by_{rule}" for rule in rules.RULE_NAMES))
    top_rule = first_matching_name(
        {rule: f"by_{rule} = most" for rule in rules.RULE_NAMES}
    )
    return totals.withColumn("most", max_rejections).select(
        "ingestion_date",
        "vendorid",
        "raw_rows",
        "accepted_rows",
        "high_quality_rows",
        expr("(raw_rows - accepted_rows) / raw_rows AS reject_rate"),
        top_rule.alias("top_rule"),
    )


def summarize_unofficial_zones(cleaned: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate trips and revenue for unofficial zone ids that pass the location rule."""
    trip_ends = cleaned.selectExpr(
        "stack(2, 'pickup', pulocationid, 'dropoff', dolocationid) AS (trip_end, locationid)",
        "total_amount",
    )
    zone_totals = (
        trip_ends.filter(f"locationid NOT BETWEEN 1 AND {rules.LAST_OFFICIAL_ZONE}")
        .groupBy("trip_end", "locationid")
        .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    joined = zone_totals.join(
        zones.selectExpr("locationid", "true AS listed"), "locationid", "left"
    )
    return joined.selectExpr(*zone_totals.columns, "listed IS NOT NULL AS in_lookup")
