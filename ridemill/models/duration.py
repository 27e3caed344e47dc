"""Predict trip duration from features available at pickup.

The model is a ridge regression of log duration on distance, pickup zone and weekday or weekend
hour. The log scale makes congestion delays proportional to trip length.
"""

import math

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.functions.clock import hour_bucket_by_day_type
from ridemill.functions.rules import MAX_MINUTES
from ridemill.models.training import Features, fit_linear_model, log_scale

RIDGE_PENALTY = 1e-3


def predict_duration(train_df: DataFrame, trips: DataFrame) -> DataFrame:
    """Fit a model and add `predicted_minutes` to `trips`. Return no rows if `train_df` is empty."""
    log_miles = log_scale("trip_miles")
    features = Features(
        categories={
            "zone": F.col("pu_location_id"),
            "time_slot": hour_bucket_by_day_type(),
        },
        numbers={"log_miles": log_miles, "log_miles_squared": log_miles * log_miles},
    )
    estimator = LinearRegression(regParam=RIDGE_PENALTY)
    model = fit_linear_model(
        estimator, train_df, features, log_scale("trip_duration_minutes")
    )
    if model is None:
        return trips.limit(0).withColumn("predicted_minutes", F.lit(0.0))
    non_negative = F.greatest("log_minutes", F.lit(0.0))
    clipped = F.least(non_negative, F.lit(math.log1p(MAX_MINUTES)))
    scored_df = model.add_score(trips, features, "log_minutes")
    return scored_df.withColumn("predicted_minutes", F.expm1(clipped)).drop(
        "log_minutes"
    )
