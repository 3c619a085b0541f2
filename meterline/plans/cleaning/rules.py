"""Validation rules and repairs shared by every job and report that uses cleaned trips.

A raw row is rejected by the first rule it fails:

1. ``null_trip_id``: its id is null.
2. ``duplicate``: it is not the first row for its id in ``INGESTION_ORDER``.
3. to 9. the conditions in ``ROW_RULES``, which null and NaN always fail.

A source with no timestamps or no payment types would have all its rows rejected, so the rules that
depend on those columns are skipped for such a table; see ``RuleFallbacks``.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, try_divide

from meterline.functions.times import to_seconds
from meterline.functions.values import (
    build_failure_conditions,
    first_matching_name,
    nan_as_null,
)
from meterline.operators.key_ranges import deduplicate_and_sort
from meterline.operators.ranking import first_row_per_key
from meterline.schemas import CLEANED_SCHEMA, FEE_COLUMNS, INGESTION_ORDER

# Thresholds for a plausible trip.
MAX_SPEED_MPH = 150
MAX_MINUTES = 1440
MAX_ZONE_ID = 999
LAST_OFFICIAL_ZONE = 263
IS_HIGH_QUALITY = "trip_distance BETWEEN 0.1D AND 200D AND abs(fare_amount) >= 0.01D"

# Default duration and speed for a table without timestamps.
FALLBACK_MINUTES = 10.0
FALLBACK_SPEED_MPH = 15.0

ROW_RULES = {
    "duration": "trip_duration_minutes > 0",
    "distance": "trip_distance > 0",
    "fare": "abs(fare_amount) > 0",
    "speed": f"avg_speed_mph <= {MAX_SPEED_MPH}",
    "too_long": f"trip_duration_minutes <= {MAX_MINUTES}",
    "location": f"pulocationid BETWEEN 1 AND {MAX_ZONE_ID}"
    f" AND dolocationid BETWEEN 1 AND {MAX_ZONE_ID}",
    "payment": "payment_type IS NOT NULL",
}
RULE_NAMES = ("null_trip_id", "duplicate", *ROW_RULES)
TIME_RULES = ("duration", "speed", "too_long")
HAS_BOTH_TIMES = "pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL"
IS_ACCEPTED = "failed_rule IS NULL"
REPAIRED_FEES = tuple(fee for fee in FEE_COLUMNS if fee != "cbd_congestion_fee")

_PROBE_ROWS = 8


@dataclass(frozen=True)
class RuleFallbacks:
    """Flags that determine which rules are skipped for a table.

    ``no_times``: no deduplicated row has both timestamps. ``no_payment``: no row that reaches the
    payment rule has a payment type.
    """

    no_times: bool = False
    no_payment: bool = False

    @property
    def skipped_rules(self) -> tuple[str, ...]:
        return TIME_RULES * self.no_times + ("payment",) * self.no_payment

    @property
    def row_rules(self) -> dict[str, str]:
        return {
            name: condition
            for name, condition in ROW_RULES.items()
            if name not in self.skipped_rules
        }


NO_FALLBACKS = RuleFallbacks()


def clean_trips(
    raw: DataFrame,
    fallbacks: RuleFallbacks | None = None,
    consistent_totals: bool = False,
) -> DataFrame:
    """Validate, repair and deduplicate the raw trips with a single shuffle on ``trip_id``.

    Validation and repair run before the shuffle, so it carries only ``failed_rule`` and the columns
    used downstream rather than every input to the rules and the total.
    """
    repaired = apply_repairs(
        apply_row_rules(raw, fallbacks or detect_fallbacks(raw)), consistent_totals
    )
    return select_accepted_rows(deduplicate_trips(repaired))


def deduplicate_trips(raw: DataFrame) -> DataFrame:
    """Apply the two id rules: drop null ids and keep the first row for each trip id."""
    return first_row_per_key(
        raw.filter("trip_id IS NOT NULL"), ["trip_id"], INGESTION_ORDER
    )


def deduplicate_trips_sorted(
    raw: DataFrame, id_quantiles: Sequence[int] | None
) -> DataFrame:
    """Like ``deduplicate_trips``, but sorted by id. ``raw`` must include ``row_address``."""
    rows_with_id = raw.filter("trip_id IS NOT NULL")
    return deduplicate_and_sort(
        rows_with_id, "trip_id", INGESTION_ORDER, "row_address", id_quantiles
    )


def with_trip_metrics(
    df: DataFrame, fallbacks: RuleFallbacks = NO_FALLBACKS
) -> DataFrame:
    """Replace NaN with null and add the duration and speed columns used by the row rules."""
    df = nan_as_null(df)
    if fallbacks.no_times:
        minutes = lit(FALLBACK_MINUTES)
        speed = lit(FALLBACK_SPEED_MPH)
    else:
        minutes = F.abs(to_seconds("dropoff_ts") - to_seconds("pickup_ts")) / 60
        speed = try_divide("trip_distance", minutes) * 60
    return df.withColumns({"trip_duration_minutes": minutes, "avg_speed_mph": speed})


def apply_row_rules(
    df: DataFrame, fallbacks: RuleFallbacks = NO_FALLBACKS
) -> DataFrame:
    """Add the trip metrics and ``failed_rule``: the first row rule that fails, or null.

    Each row is validated independently, so this also works on streaming DataFrames.
    """
    failed_rule = first_matching_name(build_failure_conditions(fallbacks.row_rules))
    return with_trip_metrics(df, fallbacks).withColumn("failed_rule", failed_rule)


def deduplicate_and_validate(raw: DataFrame) -> DataFrame:
    """Return the first row for each trip id, unrepaired, with its ``failed_rule``."""
    return deduplicate_trips(apply_row_rules(raw, detect_fallbacks(raw)))


def passes_rules_through(rule: str) -> str:
    """Return a SQL predicate: a validated, deduplicated row passes ``rule`` and all earlier rules."""
    applied_rules = ", ".join(
        f"'{name}'" for name in RULE_NAMES[: RULE_NAMES.index(rule) + 1]
    )
    return f"(failed_rule IN ({applied_rules})) IS NOT TRUE"


def repair_expressions(consistent_totals: bool = False) -> dict[str, str]:
    """Map each repaired or derived column to its SQL expression over the raw values.

    Reversed timestamps are swapped. Passenger count, fare and fees become absolute values. A
    passenger count of 0 becomes 1, a null fee becomes 0, and the total is recomputed.

    By default, to match existing cleaned tables, the total still subtracts a negative congestion
    surcharge and ``cbd_congestion_fee`` is left unchanged. With ``consistent_totals`` all eight fees
    are repaired first, so the total equals the sum of the stored amounts.
    """
    abs_fees = {fee: f"coalesce(abs({fee}), 0D)" for fee in FEE_COLUMNS}
    signed_fees = (
        () if consistent_totals else ("congestion_surcharge", "cbd_congestion_fee")
    )
    fee_terms = (
        f"coalesce({fee}, 0D)" if fee in signed_fees else abs_fees[fee]
        for fee in FEE_COLUMNS
    )
    return {
        "pickup_ts": "IF(dropoff_ts < pickup_ts, dropoff_ts, pickup_ts)",
        "dropoff_ts": "IF(dropoff_ts < pickup_ts, pickup_ts, dropoff_ts)",
        "passenger_count": "IF(passenger_count = 0, 1D, abs(passenger_count))",
        "fare_amount": "abs(fare_amount)",
        **{
            fee: abs_fees[fee]
            for fee in (FEE_COLUMNS if consistent_totals else REPAIRED_FEES)
        },
        "total_amount": " + ".join(["abs(fare_amount)", *fee_terms]),
        "is_high_quality": f"({IS_HIGH_QUALITY}) IS TRUE",
    }


def apply_repairs(df: DataFrame, consistent_totals: bool = False) -> DataFrame:
    """Apply ``repair_expressions`` to rows with trip metrics, leaving other columns unchanged."""
    column_exprs = {name: name for name in df.columns} | repair_expressions(
        consistent_totals
    )
    return df.selectExpr(*(f"{expr} AS {name}" for name, expr in column_exprs.items()))


def select_accepted_rows(repaired: DataFrame) -> DataFrame:
    """Keep the validated, repaired rows that pass every rule, projected to the cleaned schema."""
    columns = set(repaired.columns)
    return repaired.filter(IS_ACCEPTED).selectExpr(
        *(name for name in CLEANED_SCHEMA.names if name in columns)
    )


def detect_fallbacks(
    raw: DataFrame, all_null_columns: Collection[str] = ()
) -> RuleFallbacks:
    """Determine which rules to skip for the whole table. The result is exact, not an estimate.

    Passing known ``all_null_columns`` skips the searches for a non-null value in them, each of
    which would be a full table scan.
    """
    may_have_times = (
        "pickup_ts" not in all_null_columns and "dropoff_ts" not in all_null_columns
    )
    may_have_payment = "payment_type" not in all_null_columns
    if may_have_times and may_have_payment and has_accepted_rows(raw, NO_FALLBACKS):
        return NO_FALLBACKS
    if may_have_times and _any_first_row_matches(raw, HAS_BOTH_TIMES):
        return RuleFallbacks(no_payment=True)
    has_payment = may_have_payment and has_accepted_rows(
        raw, RuleFallbacks(no_times=True)
    )
    return RuleFallbacks(no_times=True, no_payment=not has_payment)


def has_accepted_rows(raw: DataFrame, fallbacks: RuleFallbacks) -> bool:
    """Return whether any row would pass cleaning. This rarely requires a shuffle."""
    return _any_first_row_matches(apply_row_rules(raw, fallbacks), IS_ACCEPTED)


def _any_first_row_matches(df: DataFrame, condition: str) -> bool:
    """Return whether the first row of any trip id satisfies the SQL ``condition``.

    One match is enough, so take a few matching rows and check whether any is the first for its id,
    which reads only a few Parquet row groups. The full table is deduplicated only if none is.
    """
    position_expr = f"STRING(struct({', '.join(INGESTION_ORDER)})) AS position"
    matching = df.filter(f"trip_id IS NOT NULL AND {condition}")
    candidates = matching.selectExpr("trip_id", position_expr).take(_PROBE_ROWS)
    for candidate in candidates:
        trip_rows = df.filter(f"trip_id = {candidate.trip_id}")
        if (
            trip_rows.orderBy(*INGESTION_ORDER)
            .selectExpr("trip_id", position_expr)
            .first()
            in candidates
        ):
            return True
    return bool(candidates) and not deduplicate_trips(df).filter(condition).isEmpty()
