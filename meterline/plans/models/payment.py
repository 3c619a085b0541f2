"""Model for imputing missing payment types."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, concat, expr

from meterline.sources.scratch import materialize

# Predictors of the payment type, most informative first. Each evaluates to true, false or null,
# and is computed from the values before any repair.
BINARY_FEATURES = (
    # Only card payments record a tip.
    "tip_amount != 0",
    # Pre-booked trips have no passenger count or rate code.
    "passenger_count IS NULL AND ratecodeid IS NULL",
    # A negative fare is a refund after a dispute.
    "fare_amount < 0",
    "ratecodeid = 1",
)
MIN_SUPPORT = 10


def with_payment_features(trips_df: DataFrame) -> DataFrame:
    """Add ``signals``, the model's only feature column, with one character per binary feature."""
    feature_chars = (
        expr(f"coalesce(STRING(INT({condition})), '?')")
        for condition in BINARY_FEATURES
    )
    return trips_df.withColumn("signals", concat(*feature_chars))


class PaymentModel:
    """Decision table that predicts the most frequent payment type for each feature pattern.

    If fewer than ``MIN_SUPPORT`` training trips match a pattern, the model backs off by dropping
    the least informative features one at a time, down to the overall majority class. Four
    three-valued features give at most 121 rows, so the table is broadcast. Inputs must be prepared
    by ``with_payment_features``.
    """

    def __init__(self, train_df: DataFrame):
        counts_df = train_df.groupBy("signals", "payment_type").count()
        pattern_counts_df = (
            counts_df.withColumn(
                "used", expr(f"explode(sequence(0, {len(BINARY_FEATURES)}))")
            )
            .groupBy(expr("left(signals, used) AS pattern"), "payment_type")
            .agg(F.sum("count").alias("trips"))
        )
        decisions_df = pattern_counts_df.groupBy("pattern").agg(
            expr("min_by(payment_type, struct(-trips, payment_type)) AS decision"),
            expr("sum(trips) AS support"),
        )
        supported_df = decisions_df.filter(f"support >= {MIN_SUPPORT} OR pattern = ''")
        self.decisions = materialize(supported_df.drop("support"))

    def predict(self, trips_df: DataFrame) -> DataFrame:
        """Add ``predicted_type``, which is null only if the training set was empty."""
        scored_df, decision_cols = trips_df, []
        for prefix_len in range(len(BINARY_FEATURES), -1, -1):
            lookup_df = broadcast(
                self.decisions.toDF(f"pattern_{prefix_len}", f"decision_{prefix_len}")
            )
            scored_df = scored_df.join(
                lookup_df,
                expr(f"pattern_{prefix_len} = left(signals, {prefix_len})"),
                "left",
            )
            decision_cols.append(f"decision_{prefix_len}")
        return scored_df.select(
            *trips_df.columns, coalesce(*decision_cols).alias("predicted_type")
        )
