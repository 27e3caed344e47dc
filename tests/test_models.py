import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridemill.models import anomalies, queries
from ridemill.models.demand import forecast_demand
from ridemill.models.duration import predict_duration
from ridemill.models.pay import fit_driver_pay
from ridemill.models.tipping import predict_tipping, tip_shortfalls
from ridemill.models.training import hold_out_latest
from ridemill.models.zone_profiles import cluster_profiles, build_hourly_profiles
from ridemill.schemas import LICENSE
from ridemill.sources import dataset
from tests.rows import PICKUP_TIME, create_fact_df, fact_trip, values


@pytest.fixture(scope="module")
def split(spark, data_dir):
    return hold_out_latest(dataset.fact(spark, data_dir), 14)


@pytest.fixture
def strangers(spark):
    """Trips with feature values not seen in the training data."""
    return create_fact_df(
        spark,
        [
            fact_trip(route=(-32768, 1), hvfhs_license_num="new", trip_miles=999999.99),
            fact_trip(route=(32767, 1), trip_miles=-3, driver_pay=None, pickup_hour=99),
        ],
    )


def test_split_holds_out_whole_calendar_days(spark):
    trips = [
        fact_trip(PICKUP_TIME - timedelta(days_ago), trip_key=days_ago)
        for days_ago in (0, 13, 14)
    ]
    fact_df = create_fact_df(spark, trips)
    split = hold_out_latest(fact_df, 14)
    assert values(split.training, "trip_key") == [14]
    assert values(split.held_out, "trip_key") == [0, 13]


def test_duration_model_beats_median_baseline(spark, data_dir, split):
    predictions = (
        queries.predict_trip_duration(spark, data_dir).toPandas().astype(float)
    )
    median = float(np.median(values(split.training, "trip_duration_minutes")))
    mae = (predictions.predicted_minutes - predictions.actual_minutes).abs().mean()
    assert len(predictions) == split.held_out.count()
    assert mae <= 0.4 * (predictions.actual_minutes - median).abs().mean()


def test_tip_model_meets_auc_threshold_and_is_calibrated(spark, data_dir, split):
    predictions = queries.predict_tipping(spark, data_dir).toPandas()
    num_tipped = predictions.tipped.sum()
    num_untipped = (~predictions.tipped).sum()
    mean_rank = predictions.tip_probability.rank()[predictions.tipped].mean()
    assert len(predictions) == split.held_out.count()
    assert (mean_rank - (num_tipped + 1) / 2) / num_untipped >= 0.68
    assert predictions.tip_probability.mean() == pytest.approx(
        predictions.tipped.mean(), abs=0.02
    )


@pytest.mark.parametrize(
    "predict, unknown",
    [
        (
            predict_duration,
            ["trip_duration_minutes", "dropoff_datetime", "driver_pay", "tips"],
        ),
        (predict_tipping, ["tips"]),
    ],
)
def test_predictions_ignore_outcome_columns_and_row_order(split, predict, unknown):
    expected_df = predict(split.training, split.held_out).drop(*unknown)
    actual_df = predict(split.training.repartition(5), split.held_out.drop(*unknown))
    assert values(actual_df) == values(expected_df)


@pytest.mark.parametrize("tips", [0, 2])
def test_models_predict_from_single_training_row(spark, strangers, tips):
    train_df = create_fact_df(spark, [fact_trip(tips=tips)])
    minutes = values(predict_duration(train_df, strangers), "predicted_minutes")
    assert minutes == pytest.approx([30, 30], rel=1e-3)
    assert (
        values(predict_tipping(train_df, strangers), "tip_probability")
        == [tips > 0] * 2
    )


@pytest.mark.parametrize("predict", [predict_duration, predict_tipping])
def test_empty_training_set_returns_no_predictions(spark, strangers, predict):
    assert predict(create_fact_df(spark, []), strangers).isEmpty()


def test_predictions_for_unseen_values_are_in_range(split, strangers):
    minutes = values(predict_duration(split.training, strangers), "predicted_minutes")
    probabilities = values(
        predict_tipping(split.training, strangers), "tip_probability"
    )
    assert all(0 <= value <= 1440.001 for value in minutes) and len(minutes) == 2
    assert all(0 <= value <= 1 for value in probabilities) and len(probabilities) == 2


def test_known_categories_have_distinct_effects_and_unseen_have_none(spark):
    def make_trip(zone: int, license_num: str, **overrides) -> dict:
        return fact_trip(route=(zone, 1), hvfhs_license_num=license_num, **overrides)

    train_trips = [
        make_trip(77, "RH0117", minutes=10, tips=0),
        make_trip(1101, "RH0125", minutes=60, tips=1),
    ]
    train_df = create_fact_df(spark, train_trips * 50)
    by_zone_df = create_fact_df(spark, [*train_trips, make_trip(2125, "RH0146")])
    minutes = values(predict_duration(train_df, by_zone_df), "predicted_minutes")
    assert minutes == pytest.approx([10, 60, np.sqrt(11 * 61) - 1], rel=0.01)
    by_license_df = by_zone_df.withColumn("pu_location_id", F.lit(5))
    probabilities = values(predict_tipping(train_df, by_license_df), "tip_probability")
    assert (
        probabilities[0] < 0.2
        and probabilities[1] > 0.8
        and probabilities[2] == pytest.approx(0.5)
    )


def test_duration_fit_matches_row_level_least_squares(spark, monkeypatch):
    monkeypatch.setattr("ridemill.models.duration.RIDGE_PENALTY", 1e-9)
    rng = np.random.default_rng(0)
    miles = rng.integers(200, 260, 400) / 100
    zones = rng.integers(0, 3, 400)
    minutes = np.round(miles**4 + 3 * zones + rng.random(400), 2)
    trips = [
        fact_trip(minutes=duration, route=(zone, 1), trip_miles=distance)
        for duration, zone, distance in zip(
            minutes.tolist(), zones.tolist(), miles.tolist()
        )
    ]
    features = np.column_stack(
        [np.eye(3)[zones], np.log1p(miles), np.log1p(miles) ** 2]
    )
    expected = np.expm1(features @ np.linalg.lstsq(features, np.log1p(minutes))[0])
    fact_df = create_fact_df(spark, trips)
    predictions = values(predict_duration(fact_df, fact_df), "predicted_minutes")
    assert predictions == pytest.approx(expected, rel=1e-4)


def test_tip_shortfalls_detects_reporting_outages_on_any_date(spark, data_dir):
    outage_dates = [date(2025, 10, 3), date(2025, 10, 4), date(2025, 12, 19)]
    in_outage = (F.col(LICENSE) == "RH0101") & F.col("pickup_date").isin(outage_dates)
    fact_df = dataset.fact(spark, data_dir).withColumn(
        "tips", F.when(~in_outage, F.col("tips"))
    )
    shortfalls_df = tip_shortfalls(fact_df).orderBy(LICENSE, "pickup_date")
    daily_counts_df = (
        fact_df.groupBy(LICENSE, "pickup_date").count().orderBy(LICENSE, "pickup_date")
    )
    assert values(shortfalls_df, LICENSE, "pickup_date", "trips") == values(
        daily_counts_df
    )
    alerts = values(shortfalls_df.where("z_score < -4"), LICENSE, "pickup_date")
    assert alerts == [("RH0101", day) for day in outage_dates]


def test_tip_shortfalls_returns_null_z_score_for_single_date(spark):
    shortfalls_df = tip_shortfalls(create_fact_df(spark, [fact_trip()]))
    assert values(shortfalls_df, "tipped_trips", "z_score") == [(1, None)]


def test_demand_forecast_beats_zone_mean_baseline(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    split = hold_out_latest(dataset.fact(spark, data_dir), 7)
    epoch_day = F.unix_date("pickup_date").alias("day")
    train_pdf = split.training.select("pu_location_id", epoch_day).toPandas()
    train_hours = 24 * (split.first_held_out_day - train_pdf.day.min())
    zone_means = train_pdf.pu_location_id.value_counts() / train_hours

    forecast = queries.forecast_zone_demand(spark, data_dir).toPandas()
    assert forecast.pu_location_id.value_counts().to_dict() == dict.fromkeys(
        zone_means.index, 168
    )
    assert forecast.actual_trips.sum() == split.held_out.count()
    assert (forecast.forecast_trips >= 0).all()
    error = np.linalg.norm(forecast.forecast_trips - forecast.actual_trips)
    baseline = forecast.pu_location_id.map(zone_means)
    assert error <= 0.8 * np.linalg.norm(baseline - forecast.actual_trips)


def test_demand_forecast_is_robust_to_spikes_and_outages(spark):
    pickup_times = [PICKUP_TIME + timedelta(day) for day in range(35) if day != 9]
    trips = [
        fact_trip(pickup_time) for pickup_time in pickup_times * 2 + [PICKUP_TIME] * 500
    ]
    split = hold_out_latest(create_fact_df(spark, trips), 7)
    forecast_df = forecast_demand(split.training, split.first_held_out_day, 7)
    by_hour = set(values(forecast_df, "pickup_hour", "forecast_trips"))
    assert by_hour == {
        (hour, 2.0 if hour == PICKUP_TIME.hour else 0.0) for hour in range(24)
    }


def assert_stable_clusters(fact_df, expected_clusters: int) -> None:
    trips_pdf = fact_df.toPandas()
    profiles = pd.crosstab(
        trips_pdf.pu_location_id, trips_pdf.pickup_hour, normalize="index"
    )
    clusters_df = cluster_profiles(build_hourly_profiles(fact_df))
    assignments = clusters_df.toPandas().set_index("pu_location_id").sort_index()
    assert list(assignments.index) == list(profiles.index)
    assert list(assignments.cluster_id.unique()) == list(
        range(1, expected_clusters + 1)
    )
    centroids = profiles.groupby(assignments.cluster_id).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[
        np.arange(len(assignments)), assignments.cluster_id - 1
    ]
    assert assignments.distance.to_numpy() == pytest.approx(
        assigned_distances, abs=1e-9
    )
    assert assigned_distances == pytest.approx(distances.min(axis=1), abs=1e-9)


def test_zones_are_assigned_to_nearest_centroid(spark, either_dir):
    assert_stable_clusters(dataset.fact(spark, either_dir), 4)


@pytest.mark.parametrize("shapes", [1, 3, 4])
def test_cluster_count_is_capped_by_distinct_profiles(spark, shapes):
    trips = [
        fact_trip(datetime(2026, 1, 5, hour + zone % shapes), route=(zone, 1))
        for zone in range(23)
        for hour in (0, 5, 5, 9, 9, 9, 9)
    ]
    assert_stable_clusters(create_fact_df(spark, trips), shapes)


def test_pay_fit_is_exact_and_returns_nulls_for_collinear_features(spark):
    def make_trips(license_num: str, points) -> list[dict]:
        return [
            fact_trip(
                hvfhs_license_num=license_num,
                trip_miles=x,
                trip_duration_minutes=y,
                driver_pay=z,
            )
            for x, y, z in points
        ]

    grid = [(x, y) for x in range(-2, 4) for y in range(5)]
    trips = [
        *make_trips("exact", [(x, y, 3 + 1.25 * x + 0.5 * y) for x, y in grid]),
        *make_trips(
            "huge", [(999990 + x, 99999990 + y, 99999900 + x - y) for x, y in grid]
        ),
        *make_trips(
            "collinear", [(x / 100, 0.07 + 3 * x / 100, x % 7) for x in range(30)]
        ),
        *make_trips("too few", [(x, y, None if x == y == 0 else 1) for x, y in grid]),
    ]
    assert sorted(values(fit_driver_pay(create_fact_df(spark, trips)))) == [
        ("collinear", 30, None, None, None, None),
        ("exact", 30, 3.0, 1.25, 0.5, 0.0),
        ("huge", 30, 99999900 - 999990 + 99999990, 1.0, -1.0, 0.0),
    ]


def test_flags_multivariate_outliers_within_fixed_thresholds(spark):
    rng = random.Random(1)

    def make_trip(miles: float, **overrides) -> dict:
        minutes = (4 + 3 * miles) * rng.uniform(0.8, 1.2)
        pay = (2 + miles + minutes / 2) * rng.uniform(0.9, 1.1)
        tips = rng.choice([None, 0, pay * rng.uniform(0.1, 0.2)])
        defaults = {
            "minutes": minutes,
            "trip_miles": miles,
            "driver_pay": pay,
            "tips": tips,
        }
        return fact_trip(**defaults | overrides)

    trips = [
        *(make_trip(rng.uniform(1, 15)) for _ in range(500)),
        make_trip(2, trip_key=1, driver_pay=60),
        make_trip(20, trip_key=2, minutes=2, driver_pay=None, tips=0),
        make_trip(2, trip_key=3, tips=70),
        make_trip(2, trip_key=4, driver_pay=None, tips=None),
    ]
    fact_df = create_fact_df(spark, trips)
    scored_df = anomalies.score_trips(fact_df, anomalies.fit_baselines(fact_df))
    assert np.isfinite(values(scored_df, "score")).sum() == len(trips)
    outliers = values(scored_df.where("unusual"), "trip_key", "main_reason")
    assert outliers == [(1, "pay"), (2, "minutes"), (3, "tip")]
