"""Tests that the models beat naive baselines on held-out trips without target leakage."""

import math
import random
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from meterline.plans.cleaning.rules import clean_trips
from meterline.plans.models import queries as models
from meterline.plans.models.anomalies import score_trips
from meterline.plans.models.tariff import fit_tariffs
from meterline.plans.models.zone_demand import forecast_week
from meterline.schemas import RAW_SCHEMA
from meterline.sources.tables import read_table
from tests.compare import compute_expected_table, run_sql
from tests.hostile import write_tables
from tests.rows import (
    make_timestamp,
    make_df,
    make_df_from_tuples,
    make_raw_row,
    collect_sorted_tuples,
)

KNOWN_ZONE_PICKUPS_SQL = """
    SELECT locationid, tpep_pickup_datetime AS pickup FROM trip_history
    JOIN taxi_zones ON locationid = pulocationid WHERE tpep_pickup_datetime IS NOT NULL"""


def test_duration_model_covers_holdout_and_beats_median_baseline(spark, data_dir):
    trips = (
        compute_expected_table(data_dir, "clean_trips")
        .to_pandas()
        .query("is_high_quality")
    )
    holdout_trips = trips[trips.trip_id % 5 == 0]
    training_trips = trips[trips.trip_id % 5 != 0]
    predictions = (
        models.predict_trip_duration(spark, data_dir).toPandas().sort_values("trip_id")
    )
    assert list(predictions.trip_id) == sorted(holdout_trips.trip_id)
    assert predictions.predicted_minutes.between(1e-9, 1440).all()
    if len(training_trips) >= 1000:
        error = (
            (predictions.actual_minutes - predictions.predicted_minutes).abs().median()
        )
        baseline_error = (
            (predictions.actual_minutes - training_trips.trip_duration_minutes.median())
            .abs()
            .median()
        )
        assert error <= 0.4 * baseline_error


def test_payment_type_imputation_beats_majority_class_baseline(spark, data_dir):
    trips = (
        compute_expected_table(data_dir, "judged_rows").to_pandas().query("step >= 9")
    )
    is_training = trips.payment_type.notna() & (trips.trip_id % 5 != 0)
    training_labels = trips.payment_type[is_training]
    predictions = models.impute_payment_type(spark, data_dir).toPandas()
    assert sorted(predictions.trip_id) == sorted(trips.trip_id[~is_training])
    assert set(predictions.predicted_type) <= set(training_labels)
    if len(training_labels) >= 1000:
        labeled = predictions.dropna()
        baseline_accuracy = (labeled.actual_type == training_labels.mode()[0]).mean()
        assert (
            labeled.actual_type == labeled.predicted_type
        ).mean() >= baseline_accuracy + 0.05


def test_predictions_do_not_depend_on_holdout_labels(spark, tmp_path):
    def collect_predictions(dir_name, **holdout_overrides):
        rows = [
            make_raw_row(n, n, **(holdout_overrides if n % 5 == 0 else {}))
            for n in range(40)
        ]
        input_dir = write_tables(tmp_path / dir_name, raw_trips=rows)
        durations = collect_sorted_tuples(
            models.predict_trip_duration(spark, input_dir), "predicted_minutes"
        )
        payment_types = collect_sorted_tuples(
            models.impute_payment_type(spark, input_dir), "predicted_type"
        )
        return [value for (value,) in durations + payment_types]

    assert collect_predictions("a") == pytest.approx([20] * 8 + [1] * 8)
    relabeled_predictions = collect_predictions(
        "b", dropoff_ts=make_timestamp(hours=2), payment_type=4
    )
    assert relabeled_predictions == pytest.approx([20] * 8 + [1] * 8)


def test_models_fall_back_to_defaults_without_training_data(spark, tmp_path):
    input_dir = write_tables(tmp_path, raw_trips=[make_raw_row(5, 0)])
    assert collect_sorted_tuples(models.predict_trip_duration(spark, input_dir)) == [
        (5, 20, 10)
    ]
    assert collect_sorted_tuples(models.impute_payment_type(spark, input_dir)) == [
        (5, 1, None)
    ]


def test_fit_tariffs_recovers_coefficients_unless_features_are_collinear(spark):
    def make_priced_row(trip_id, rate_code, miles, minutes):
        overrides = {
            "trip_distance": miles,
            "fare_amount": 3 + 2.5 * miles + 0.5 * minutes,
        }
        return make_raw_row(
            trip_id,
            trip_id,
            ratecodeid=rate_code,
            dropoff_ts=make_timestamp(minutes=minutes),
            **overrides,
        )

    rows = [make_priced_row(n, 1.0, 1.0 + n % 7, 10 + n % 11) for n in range(30)]
    rows += [make_priced_row(n, 2.0, n / 10, n) for n in range(30, 60)]
    rows += [make_priced_row(n, 3.0, 1.0 + n % 7, n) for n in range(60, 89)]
    assert collect_sorted_tuples(
        fit_tariffs(clean_trips(make_df(spark, rows, RAW_SCHEMA)))
    ) == [
        pytest.approx((1, 30, 3, 2.5, 0.5)),
        (2, 30, None, None, None),
    ]


def test_zone_clusters_are_consistent_and_explain_variance(spark, data_dir):
    pickups = run_sql(data_dir, KNOWN_ZONE_PICKUPS_SQL).to_pandas()
    counts = pd.crosstab(pickups.locationid, pickups.pickup.dt.hour)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assignments = (
        models.zone_demand_clusters(spark, data_dir).toPandas().set_index("locationid")
    )

    assert assignments.pickups.to_dict() == counts.sum(axis=1).to_dict()
    assert assignments.cluster_id.nunique() == min(len(profiles.drop_duplicates()), 4)
    for cluster_id, members in assignments.groupby("cluster_id"):
        member_profiles = profiles.loc[members.index]
        distances = np.linalg.norm(member_profiles - member_profiles.mean(), axis=1)
        assert cluster_id == members.index.min()
        assert list(members.centre_distance) == pytest.approx(list(distances))
    if len(assignments) >= 100:
        total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
        assert (assignments.centre_distance**2).sum() <= 0.6 * total_sum_of_squares


def test_forecast_covers_every_zone_and_beats_seasonal_naive_baseline(spark, data_dir):
    pickups = run_sql(data_dir, KNOWN_ZONE_PICKUPS_SQL).to_pylist()
    counts = Counter((row["locationid"], row["pickup"].date()) for row in pickups)
    zone_ids = sorted(run_sql(data_dir, "FROM taxi_zones")["locationid"].to_pylist())
    days = [models.FORECAST_START + timedelta(days_ahead) for days_ahead in range(7)]
    forecasts = collect_sorted_tuples(models.forecast_zone_demand(spark, data_dir))

    assert [row[:3] for row in forecasts] == [
        (zone, day, counts[zone, day]) for zone in zone_ids for day in days
    ]
    assert all(0 <= row[3] < math.inf for row in forecasts)
    if len(pickups) >= 5000:
        error = sum(abs(actual - forecast) for _, _, actual, forecast in forecasts)
        baseline_error = sum(
            abs(actual - counts[zone, day - timedelta(7)])
            for zone, day, actual, _ in forecasts
        )
        assert error <= 0.95 * baseline_error


def test_forecast_does_not_use_data_from_forecast_week(spark, sample_dir):
    history_df = read_table(spark, sample_dir, "trip_history")
    training_df = history_df.where(
        f"DATE(tpep_pickup_datetime) < DATE '{models.FORECAST_START}'"
    )

    def collect_forecasts(trips_df):
        zones_df = read_table(spark, sample_dir, "taxi_zones")
        return collect_sorted_tuples(
            forecast_week(trips_df, zones_df, models.FORECAST_START).drop(
                "actual_pickups"
            )
        )

    assert collect_forecasts(history_df) == collect_forecasts(training_df)


@pytest.mark.parametrize("change", ["a third of the rows on one day", "an old history"])
def test_forecast_beats_baseline_with_skewed_or_stale_history(
    spark, sample_dir, change
):
    history_df = read_table(spark, sample_dir, "trip_history")
    zones_df = read_table(spark, sample_dir, "taxi_zones")
    pickup_col = "tpep_pickup_datetime"
    if change == "an old history":
        shift_days_expr = f"IF(DATE({pickup_col}) < '{models.FORECAST_START}', 364, 0)"
        modified_df = history_df.withColumn(
            pickup_col, expr(f"{pickup_col} - make_dt_interval({shift_days_expr})")
        )
    else:
        replicate_expr = (
            f"explode(sequence(1, IF(DATE({pickup_col}) = '2025-01-15', 30, 1)))"
        )
        modified_df = history_df.selectExpr("*", replicate_expr)

    counts = Counter(
        collect_sorted_tuples(
            history_df.selectExpr("pulocationid", f"DATE({pickup_col})")
        )
    )
    forecasts = collect_sorted_tuples(
        forecast_week(modified_df, zones_df, models.FORECAST_START)
    )
    error = sum(abs(actual - forecast) for _, _, actual, forecast in forecasts)
    assert error <= 0.95 * sum(
        abs(actual - counts[zone, day - timedelta(7)])
        for zone, day, actual, _ in forecasts
    )


def test_forecast_is_robust_to_outlier_days(spark):
    def get_pickup_count(zone, days_ago):
        base_count = 400 + 50 * (days_ago % 7)
        return (
            base_count // 3
            if days_ago == 10
            else base_count * (2 if (zone, days_ago) == (1, 4) else 1)
        )

    counts = [
        (zone, days_ago, get_pickup_count(zone, days_ago))
        for zone in range(1, 11)
        for days_ago in range(-6, 29)
    ]
    history_df = make_df_from_tuples(
        spark, counts, "pulocationid bigint, ago int, n int"
    ).selectExpr(
        "pulocationid",
        f"to_timestamp_ntz(DATE '{models.FORECAST_START}' - ago) AS tpep_pickup_datetime",
        "explode(sequence(1, n))",
    )
    forecast_df = forecast_week(
        history_df, spark.range(1, 11).toDF("locationid"), models.FORECAST_START
    )
    for _, _, actual, forecast in collect_sorted_tuples(forecast_df):
        assert forecast == pytest.approx(actual, rel=0.07)


def test_every_cleaned_trip_gets_a_finite_anomaly_score(large, data_dir):
    scores = collect_sorted_tuples(
        models.trip_anomaly_scores(large, data_dir), "trip_id", "anomaly_score"
    )
    trip_ids = compute_expected_table(data_dir, "clean_trips")["trip_id"].to_pylist()
    assert [trip_id for trip_id, _ in scores] == sorted(trip_ids)
    assert all(0 <= score < math.inf for _, score in scores)


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    rng = random.Random(0)
    anomalies = {
        0: {"fare_amount": 200.0, "tip_amount": 30.0},
        1: {"dropoff_ts": make_timestamp(hours=9)},
        2: {"tip_amount": 90.0},
        3: {"tolls_amount": 400.0},
    }

    def make_noisy_row(trip_id):
        normal_values = {
            "fare_amount": rng.uniform(18, 22),
            "dropoff_ts": make_timestamp(rng.randint(900, 1500)),
        }
        return make_raw_row(
            trip_id, trip_id, **normal_values | anomalies.get(trip_id, {})
        )

    scores_df = score_trips(
        clean_trips(make_df(spark, [make_noisy_row(n) for n in range(300)], RAW_SCHEMA))
    )
    top_scores_df = scores_df.orderBy(scores_df.anomaly_score.desc()).limit(
        len(anomalies)
    )
    reasons = collect_sorted_tuples(top_scores_df, "trip_id", "main_reason")
    assert reasons == list(enumerate(["fare", "duration", "tip", "fees"]))


def test_trip_on_rare_route_ranks_in_top_percentile_only_if_anomalous(
    spark, sample_dir
):
    outlier_values = {
        "trip_distance": 1400.0,
        "dropoff_ts": make_timestamp(hours=10),
        "fare_amount": 3.0,
    }
    injected_rows = [
        make_raw_row(-1, -1, dolocationid=777, **outlier_values),
        make_raw_row(-2, -2, dolocationid=263),
    ]
    cleaned_df = clean_trips(
        read_table(spark, sample_dir, "raw_trips").union(
            make_df(spark, injected_rows, RAW_SCHEMA)
        )
    )
    assert cleaned_df.where("pulocationid = 100 AND dolocationid = 263").count() == 1
    ranked_ids = [
        trip_id
        for _, trip_id in collect_sorted_tuples(
            score_trips(cleaned_df), "anomaly_score", "trip_id"
        )
    ]
    top_percentile_ids = ranked_ids[-len(ranked_ids) // 100 :]
    assert -1 in top_percentile_ids and -2 not in top_percentile_ids
