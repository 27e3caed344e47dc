"""Named model queries over the fact table. Predictions cover a holdout of the latest days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill.functions.rules import is_tipped
from ridemill.models import anomalies, demand, duration, pay, tipping, zone_profiles
from ridemill.models.training import hold_out_latest
from ridemill.sources import dataset

PREDICTED_DAYS = 14
FORECAST_DAYS = 7


def predict_trip_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted minutes for each trip in the latest two weeks."""
    split = hold_out_latest(dataset.fact(spark, data_dir), PREDICTED_DAYS)
    actual = F.col("trip_duration_minutes").alias("actual_minutes")
    scored_df = duration.predict_duration(split.training, split.held_out)
    return scored_df.select("trip_key", actual, "predicted_minutes")


def predict_tipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tipped flag and tip probability for each trip in the latest two weeks."""
    split = hold_out_latest(dataset.fact(spark, data_dir), PREDICTED_DAYS)
    scored_df = tipping.predict_tipping(split.training, split.held_out)
    return scored_df.select("trip_key", is_tipped().alias("tipped"), "tip_probability")


def detect_tip_shortfalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual and expected tipped trips per operator and date over the full history."""
    return tipping.tip_shortfalls(dataset.load_fact_history(spark, data_dir))


def forecast_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast hourly pickups per zone for the latest week."""
    split = hold_out_latest(dataset.fact(spark, data_dir), FORECAST_DAYS)
    forecast_df = demand.forecast_demand(
        split.training, split.first_held_out_day, FORECAST_DAYS
    )
    return demand.with_actual_demand(forecast_df, split.held_out)


def cluster_zone_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by hourly demand profile."""
    profiles_df = zone_profiles.build_hourly_profiles(dataset.fact(spark, data_dir))
    return zone_profiles.cluster_profiles(profiles_df)


def fit_driver_pay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each operator's effective pay per trip, per mile and per minute."""
    return pay.fit_driver_pay(dataset.fact(spark, data_dir))


def score_unusual_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each trip for anomalies in distance, duration, pay and tip, with the main reason."""
    fact_df = dataset.fact(spark, data_dir)
    return anomalies.score_trips(fact_df, anomalies.fit_baselines(fact_df))
