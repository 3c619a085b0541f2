"""Trip duration model that uses only features independent of the dropoff time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from meterline.plans.cleaning.rules import FALLBACK_MINUTES, MAX_MINUTES
from meterline.plans.models.tariff import MAX_PLAUSIBLE_MINUTES
from meterline.sources.scratch import materialize

# Each feature has at most 999 levels, so its effects table is small enough to broadcast.
CATEGORICAL_FEATURES = ("time_slot", "pulocationid", "dolocationid")
# Pseudo-count of zero-effect trips, which shrinks the effects of rare levels toward zero.
PRIOR_TRIPS = 10
# Sample weight for implausible trips, so they only matter where there is no other data.
OUTLIER_WEIGHT = 0.001
IS_PLAUSIBLE = f"trip_duration_minutes <= {MAX_PLAUSIBLE_MINUTES} AND avg_speed_mph BETWEEN 1 AND 70"


class DurationModel:
    """Log-linear regression of trip duration on distance and ``CATEGORICAL_FEATURES``.

    log(minutes) = intercept + slope * log(miles) + one effect per categorical feature.

    The training data is scanned once and aggregated to sufficient statistics per feature
    combination. The slope and intercept are fitted on those first, then each feature's effects are
    fitted in turn on the remaining residuals.
    """

    def __init__(self, train_df: DataFrame):
        features_df = _with_features(train_df).selectExpr(
            *CATEGORICAL_FEATURES,
            "log_miles AS x",
            "ln(trip_duration_minutes) AS y",
            f"IF({IS_PLAUSIBLE}, 1D, {OUTLIER_WEIGHT}D) AS w",
        )
        terms = {
            "n": "w",
            "x": "w * x",
            "y": "w * y",
            "xx": "w * x * x",
            "xy": "w * x * y",
        }
        sum_exprs = (expr(f"sum({term}) AS {name}") for name, term in terms.items())
        stats_df = materialize(
            features_df.groupBy(*CATEGORICAL_FEATURES).agg(*sum_exprs)
        )
        n, sum_x, sum_y, sum_xx, sum_xy = stats_df.agg(
            *(F.sum(name) for name in terms)
        ).first()
        self.is_trained = n is not None
        self.effects: dict[str, DataFrame] = {}
        if not self.is_trained:
            return
        variance = sum_xx / n - (sum_x / n) ** 2
        self.slope = (
            (sum_xy / n - sum_x * sum_y / n**2) / variance if variance > 1e-9 else 0.0
        )
        self.intercept = (sum_y - self.slope * sum_x) / n

        stats_df = stats_df.withColumn(
            "rest", expr(f"y - {self.intercept}D * n - {self.slope}D * x")
        )
        for feature in CATEGORICAL_FEATURES:
            effect = expr(f"sum(rest) / (sum(n) + {PRIOR_TRIPS}) AS {feature}_effect")
            self.effects[feature] = broadcast(
                materialize(stats_df.groupBy(feature).agg(effect))
            )
            stats_df = stats_df.join(self.effects[feature], feature)
            stats_df = stats_df.withColumn("rest", expr(f"rest - n * {feature}_effect"))

    def predict(self, trips_df: DataFrame) -> DataFrame:
        """Add ``predicted_minutes``. Zones and time slots unseen in training have zero effect."""
        if not self.is_trained:
            return trips_df.withColumn("predicted_minutes", lit(FALLBACK_MINUTES))
        scored_df = _with_features(trips_df)
        terms = [f"{self.intercept}D", f"{self.slope}D * log_miles"]
        for feature, effects_df in self.effects.items():
            scored_df = scored_df.join(effects_df, feature, "left")
            terms.append(f"coalesce({feature}_effect, 0D)")
        minutes_sql = (
            f"least(greatest(exp({' + '.join(terms)}), 1 / 60), {MAX_MINUTES})"
        )
        return scored_df.selectExpr(
            *trips_df.columns, f"{minutes_sql} AS predicted_minutes"
        )


def time_slot_sql() -> str:
    """Return SQL for the pickup hour, offset by 24 on weekends, or -1 if the time is null."""
    return "coalesce(hour(pickup_ts) + IF(weekday(pickup_ts) >= 5, 24, 0), -1)"


def _with_features(trips_df: DataFrame) -> DataFrame:
    return trips_df.selectExpr(
        "*", f"{time_slot_sql()} AS time_slot", "ln(trip_distance) AS log_miles"
    )
