"""Data quality report for a cleaning run, computed in a single aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from meterline.functions.values import struct_array_sql
from meterline.plans.cleaning.rules import (
    IS_ACCEPTED,
    LAST_OFFICIAL_ZONE,
    MAX_MINUTES,
    MAX_SPEED_MPH,
    RULE_NAMES,
    RuleFallbacks,
    detect_fallbacks,
    deduplicate_trips,
    apply_row_rules,
    passes_rules_through,
    repair_expressions,
)

# Warning name -> (rule, condition). Counts the rows remaining after the rule that match the condition.
WARNINGS = {
    "null_pickup": ("duplicate", "pickup_ts IS NULL"),
    "null_dropoff": ("duplicate", "dropoff_ts IS NULL"),
    "distance_not_positive": ("duration", "trip_distance <= 0"),
    "fare_zero": ("distance", "fare_amount = 0"),
    "speed_over_limit": ("fare", f"avg_speed_mph > {MAX_SPEED_MPH}"),
    "duration_over_limit": ("speed", f"trip_duration_minutes > {MAX_MINUTES}"),
    "pickup_zone_outside": (
        "too_long",
        f"pulocationid NOT BETWEEN 1 AND {LAST_OFFICIAL_ZONE}",
    ),
    "dropoff_zone_outside": (
        "too_long",
        f"dolocationid NOT BETWEEN 1 AND {LAST_OFFICIAL_ZONE}",
    ),
    "payment_present": ("location", "payment_type IS NOT NULL"),
}
DESCRIBED_METRICS = ("trip_distance", "fare_amount", "total_amount")


def build_cleaning_report(
    raw: DataFrame, fallbacks: RuleFallbacks | None = None
) -> DataFrame:
    """Return one row of struct arrays: ``funnel``, ``warnings``, ``summary`` and ``metrics``.

    Selecting a single section, e.g. with ``inline(funnel)``, computes only that section.
    """
    validated = with_report_columns(
        apply_row_rules(raw, fallbacks or detect_fallbacks(raw))
    )
    counts = {
        "after_start": raw.selectExpr("count(*)").scalar(),
        "after_null_trip_id": raw.selectExpr("count(trip_id)").scalar(),
    }
    aggregated = (
        deduplicate_trips(validated).select(report_aggregates()).withColumns(counts)
    )
    return aggregated.select(funnel(), "warnings", summary(), "metrics")


def with_report_columns(
    validated: DataFrame, consistent_totals: bool = False
) -> DataFrame:
    """Add the ``kept_*`` columns for ``report_aggregates``: cleaned values, null for rejected rows."""
    repairs = repair_expressions(consistent_totals)
    accepted_value_exprs = (
        f"IF({IS_ACCEPTED}, {repairs.get(name, name)}, NULL) AS kept_{name}"
        for name in (*DESCRIBED_METRICS, "is_high_quality")
    )
    return validated.selectExpr("*", *accepted_value_exprs)


def report_aggregates() -> list[Column]:
    """Return the ``warnings``, ``metrics`` and count aggregates for validated, deduplicated rows.

    Rows removed by the two id rules are not needed as input. Their counts are derived from the raw
    row count (``after_start``) and the non-null id count (``after_null_trip_id``).
    """
    warnings = (
        f"'{name}' AS check_name, count_if({condition} AND {passes_rules_through(rule)}) AS row_count"
        for name, (rule, condition) in WARNINGS.items()
    )
    metrics = (
        f"""'{name}' AS metric, count(kept_{name}) AS value_count, avg(kept_{name}) AS mean_value,
            stddev_samp(kept_{name}) AS stddev_value,
            min(kept_{name}) AS min_value, max(kept_{name}) AS max_value"""
        for name in DESCRIBED_METRICS
    )
    return [
        *(
            expr(f"count_if({passes_rules_through(rule)}) AS after_{rule}")
            for rule in RULE_NAMES[1:]
        ),
        expr("count_if(kept_is_high_quality) AS high_quality"),
        expr(f"{struct_array_sql(warnings)} AS warnings"),
        expr(f"{struct_array_sql(metrics)} AS metrics"),
    ]


def funnel() -> Column:
    """Build the removed and remaining row counts per step from the ``report_aggregates`` counts."""
    steps = ("start", *RULE_NAMES)
    rows = (f"""{step} AS step, '{rule}' AS rule_name,
            after_{steps[max(step - 1, 0)]} - after_{rule} AS rows_removed,
            after_{rule} AS rows_left""" for step, rule in enumerate(steps))
    return expr(struct_array_sql(rows)).alias("funnel")


def summary() -> Column:
    """Build the input, output and quality totals from the ``report_aggregates`` counts."""
    cleaned_count = f"after_{RULE_NAMES[-1]}"
    row = f"""after_start AS original_rows, {cleaned_count} AS cleaned_rows,
        after_start - {cleaned_count} AS removed_rows,
        try_divide(100D * (after_start - {cleaned_count}), after_start) AS removal_pct,
        high_quality AS high_quality_rows, {cleaned_count} - high_quality AS low_quality_rows"""
    return expr(struct_array_sql([row])).alias("summary")
