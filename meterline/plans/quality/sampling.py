"""Deterministic sampling of raw rows, stratified by cleaning outcome."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from meterline.functions.values import exponential_variate_sql
from meterline.operators.ranking import top_n_per_key
from meterline.plans.cleaning.rules import deduplicate_and_validate

# Raw rows that match on these columns are exact duplicates.
ROW_KEY = ("trip_id", "kafka_partition", "kafka_offset", "ingestion_time")


def sample_by_outcome(raw: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Uniformly sample up to ``size`` rows per outcome (``accepted`` or a rule name).

    Each row gets an exponentially distributed sort key (``lot``) from a hash of its values, and the
    smallest keys are selected, so the sample is independent of input order. Exact duplicates count
    as separate rows. They are collapsed into one row with a count, and only their smallest keys are
    generated: each increment is an exponential variate divided by the number of remaining copies.
    """
    row_key_sql = ", ".join(ROW_KEY)

    def build_increment_sql(copy_index: str) -> str:
        variate = exponential_variate_sql(
            f"{seed}, {copy_index}, outcome, {row_key_sql}"
        )
        return f"{variate} / (copies - {copy_index} + 1)"

    cumulative_key_sql = f"aggregate(sequence(1, copy), 0D, (lot, number) -> lot + {build_increment_sql('number')})"
    outcomes = _count_row_outcomes(raw)
    candidates = outcomes.selectExpr(
        "*", f"explode(sequence(1, INT(least(copies, {size})))) AS copy"
    ).withColumn(
        "lot", expr(f"IF(copy = 1, {build_increment_sql('1')}, {cumulative_key_sql})")
    )
    sampled = top_n_per_key(candidates, ["outcome"], ["lot", *ROW_KEY], size, "draw_no")
    outcome_counts = outcomes.groupBy("outcome").agg(
        F.sum("copies").alias("outcome_rows")
    )
    return sampled.join(outcome_counts, "outcome").select(
        "outcome", "draw_no", "outcome_rows", *ROW_KEY
    )


def _count_row_outcomes(raw: DataFrame) -> DataFrame:
    """Count the ``copies`` of each distinct raw row per ``outcome``."""
    validation_results = deduplicate_and_validate(raw).selectExpr(
        *ROW_KEY, "coalesce(failed_rule, 'accepted') AS verdict"
    )
    row_counts = raw.groupBy(*ROW_KEY).count()
    unpivot_sql = """stack(2,
        verdict, nvl2(verdict, 1L, 0L),
        nvl2(trip_id, 'duplicate', 'null_trip_id'), count - nvl2(verdict, 1, 0)
    ) AS (outcome, copies)"""
    return (
        row_counts.join(validation_results.drop("trip_id"), list(ROW_KEY[1:]), "left")
        .selectExpr(*ROW_KEY, unpivot_sql)
        .filter("copies > 0")
    )
