"""Predict tip probability per trip to detect unexpected runs of zero tips.

The model is a logistic regression on operator, pickup zone, time of day and distance.
"""

from functools import partial, reduce

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridemill.functions.rules import is_tipped
from ridemill.models.training import Features, fit_linear_model, log_scale
from ridemill.operators.layout import pickup_date_predicate, pickup_days
from ridemill.operators.lineage import checkpoint_and_aggregate
from ridemill.schemas import LICENSE
from ridemill.session import run_concurrently

HOURS_PER_PART_OF_DAY = 6
DISTANCE_BANDS_PER_LOG_MILE = 2
RIDGE_PENALTY = 1e-2
DATE_FOLDS = 4


def _features() -> Features:
    return Features(
        categories={
            "operator": F.col(LICENSE),
            "zone": F.col("pu_location_id"),
            "part_of_day": F.floor(F.col("pickup_hour") / HOURS_PER_PART_OF_DAY),
        },
        numbers={
            "distance_band": F.rint(
                log_scale("trip_miles") * DISTANCE_BANDS_PER_LOG_MILE
            )
        },
    )


def _with_probability(
    train_df: DataFrame, test_df: DataFrame, features: Features, label: Column
) -> DataFrame | None:
    estimator = LogisticRegression(family="binomial", regParam=RIDGE_PENALTY, tol=1e-4)
    model = fit_linear_model(estimator, train_df, features, label.cast("double"))
    if model is None:
        return None
    scored_df = model.add_score(test_df, features, "log_odds")
    probability = 1 / (1 + F.exp(-F.col("log_odds")))
    return scored_df.withColumn("tip_probability", probability).drop("log_odds")


def predict_tipping(train_df: DataFrame, trips: DataFrame) -> DataFrame:
    """Fit a model and add `tip_probability` to `trips`. Return no rows if `train_df` is empty."""
    scored_df = _with_probability(train_df, trips, _features(), is_tipped())
    return (
        trips.limit(0).withColumn("tip_probability", F.lit(0.0))
        if scored_df is None
        else scored_df
    )


def tip_shortfalls(trips: DataFrame, num_folds: int = DATE_FOLDS) -> DataFrame:
    """Compare actual and expected tipped trip counts for each operator and date.

    `z_score` is the difference in standard deviations. A large negative value suggests that a feed
    has stopped reporting tips, rather than that the day's trips were unlikely to be tipped.

    Each fold of consecutive dates is scored by a model trained on the other folds, so an outage
    cannot leak into its own baseline. Expected counts are null if the input has only one date.
    The trips are scanned once.
    """
    features, tipped = _features(), F.col("tipped")
    grouped = trips.groupBy(
        "pickup_date", is_tipped().alias("tipped"), *features.columns()
    )
    counts_df, (days,) = checkpoint_and_aggregate(
        grouped.agg(F.count("*").alias("trips")), pickup_days()
    )

    def score_fold(fold: list[int]) -> DataFrame:
        test_df = counts_df.filter(pickup_date_predicate(fold))
        train_df = counts_df.filter(~pickup_date_predicate(fold))
        scored_df = (
            _with_probability(train_df, test_df, features.precomputed(), tipped)
            if fold
            else None
        )
        null_prob = F.lit(None).cast("double")
        return (
            test_df.withColumn("tip_probability", null_prob)
            if scored_df is None
            else scored_df
        )

    jobs = [
        partial(score_fold, fold.tolist())
        for fold in np.array_split(sorted(days), num_folds)
    ]
    scored_df = reduce(
        DataFrame.unionByName, run_concurrently(trips.sparkSession, jobs)
    )
    count = F.col("trips")
    prob = F.col("tip_probability")
    actual = F.sum(count * tipped.cast("long"))
    expected = F.sum(count * prob)
    stddev = F.sqrt(F.sum(count * prob * (1 - prob)))
    # Counts are discrete: apply a continuity correction so one untipped trip isn't seen as an outage.
    residual = F.signum(actual - expected) * F.greatest(
        F.abs(actual - expected) - 0.5, F.lit(0)
    )
    return scored_df.groupBy(F.col("operator").alias(LICENSE), "pickup_date").agg(
        F.sum(count).alias("trips"),
        actual.alias("tipped_trips"),
        expected.alias("expected_tipped_trips"),
        F.try_divide(residual, stddev).alias("z_score"),
    )
