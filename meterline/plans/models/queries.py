"""Queries that fit and apply the models to the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from meterline.plans.cleaning import rules
from meterline.plans.cleaning.tables import cleaned_trips
from meterline.plans.models import anomalies, tariff, zone_demand
from meterline.plans.models.duration import DurationModel
from meterline.plans.models.payment import PaymentModel, with_payment_features
from meterline.sources.scratch import materialize
from meterline.sources.tables import read_table

# Hold out every fifth trip to evaluate the models on unseen data.
IS_HOLDOUT = "trip_id % 5 = 0"
FORECAST_START = date(2025, 2, 24)


def fare_tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the base fare, per-mile rate and per-minute rate for each rate code."""
    return tariff.fit_tariffs(cleaned_trips(spark, data_dir))


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted durations in minutes for the high-quality holdout trips."""
    trips_df = cleaned_trips(spark, data_dir).filter("is_high_quality")
    predictions_df = DurationModel(trips_df.filter(f"NOT {IS_HOLDOUT}")).predict(
        trips_df.filter(IS_HOLDOUT)
    )
    return predictions_df.selectExpr(
        "trip_id", "trip_duration_minutes AS actual_minutes", "predicted_minutes"
    )


def impute_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the payment type for otherwise valid trips that lack one, and for holdout trips."""
    raw_df = read_table(spark, data_dir, "raw_trips")
    validated_df = rules.deduplicate_trips(
        with_payment_features(
            rules.apply_row_rules(raw_df, rules.detect_fallbacks(raw_df))
        )
    )
    valid_df = validated_df.filter(rules.passes_rules_through("location"))
    trips_df = materialize(valid_df.select("trip_id", "payment_type", "signals"))
    needs_prediction = f"(payment_type IS NULL OR {IS_HOLDOUT})"
    predictions_df = PaymentModel(trips_df.filter(f"NOT {needs_prediction}")).predict(
        trips_df.filter(needs_prediction)
    )
    return predictions_df.selectExpr(
        "trip_id", "payment_type AS actual_type", "predicted_type"
    )


def zone_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group zones into four clusters by their hourly demand profile."""
    history_df = read_table(spark, data_dir, "trip_history")
    return zone_demand.cluster_zones(
        history_df, read_table(spark, data_dir, "taxi_zones")
    )


def forecast_zone_demand(
    spark: SparkSession, data_dir: str, first_day: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual pickups per zone for the week starting on ``first_day``."""
    history_df = read_table(spark, data_dir, "trip_history")
    return zone_demand.forecast_week(
        history_df, read_table(spark, data_dir, "taxi_zones"), first_day
    )


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and classify anomalies in cleaned trips, given their route, time, length and tariff."""
    return anomalies.score_trips(cleaned_trips(spark, data_dir))
