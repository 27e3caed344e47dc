import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridemill.analytics import queries
from ridemill.analytics.earnings import find_incentive_zones
from ridemill.analytics.estimates import sample_per_license
from ridemill.analytics.fleet import peak_concurrent_trips
from ridemill.operators.cleaning import valid_trips
from ridemill.quality.queries import approx_distinct_trips
from ridemill.schemas import LICENSE, ROUTE, TRIP_VALUE_COLUMNS
from ridemill.sources import dataset
from tests.rows import create_fact_df, fact_trip, values


def is_count_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(3, 0.05 * exact)


@pytest.mark.parametrize("seed", range(4))
def test_peak_concurrency_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    start = datetime(1969, 12, 1)
    microsecond = timedelta(microseconds=1)
    intervals = []
    for _ in range(60):
        pickup = start + timedelta(hours=6 * rng.randrange(300))
        pickup += rng.choice([0, 0, 1]) * microsecond
        hours = rng.choice([-6, 0, 0.001, 6, 12, 24, 90])
        intervals.append((pickup, pickup + timedelta(hours=hours)))

    midnights = [start + timedelta(days) for days in range(90)]
    expected = {}
    for timestamp in sorted(
        {*midnights, *(time for interval in intervals for time in interval)}
    ):
        active_trips = sum(
            pickup <= timestamp < dropoff for pickup, dropoff in intervals
        )
        if active_trips > expected.get(timestamp.date(), (0,))[0]:
            expected[timestamp.date()] = (active_trips, timestamp)

    fact_df = create_fact_df(
        spark, [fact_trip(pickup, dropoff_datetime=end) for pickup, end in intervals]
    )
    actual = {
        day: (trips, peak_at)
        for day, trips, peak_at in values(peak_concurrent_trips(fact_df))
    }
    assert actual == expected


def test_no_incentive_zones_when_pay_per_mile_is_equal(spark):
    trips = [
        fact_trip(
            datetime(2026, 1, 5, hour),
            route=(zone, 1),
            trip_miles=3,
            driver_pay=hour + 0.1,
        )
        for hour in range(24)
        for zone in [1] * 37 + [2] * 11 + [3] * 5
    ]
    assert find_incentive_zones(create_fact_df(spark, trips)).isEmpty()


@pytest.mark.usefixtures("either_join")
def test_sample_selects_lowest_hashes_per_stratum(spark):
    sizes = {"hot": 3001, "even": 40, "one": 1}
    trips = [
        fact_trip(hvfhs_license_num=name)
        for name, size in sizes.items()
        for _ in range(size)
    ]
    fact_df = create_fact_df(spark, trips)
    sorted_rows = values(fact_df.orderBy(F.xxhash64("trip_key")))
    expected = [
        row
        for name, size in sizes.items()
        for row in [row for row in sorted_rows if row[1] == name][
            : math.ceil(size * Fraction(3, 10))
        ]
    ]
    sample = sample_per_license(fact_df.repartition(5), Fraction(3, 10))
    assert sorted(values(sample.rows)) == sorted(expected)
    assert dict(values(sample.strata)) == sizes


def test_sample_estimates_are_within_six_standard_errors(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    fact_pdf = dataset.fact(spark, data_dir).toPandas()
    for row in queries.approx_kpis_from_sample(spark, data_dir).collect():
        trips = fact_pdf[fact_pdf[LICENSE] == row[LICENSE]]
        assert (row.trips, row.sampled_trips) == (
            len(trips),
            math.ceil(len(trips) / 10),
        )
        measures = (
            trips.trip_miles,
            trips.trip_duration_minutes,
            trips.tips.astype(float) > 0,
        )
        for estimate, measure in zip(
            row[3:], (column.astype(float) for column in measures)
        ):
            tolerance = 6 * measure.std() / math.sqrt(row.sampled_trips)
            assert (
                row.sampled_trips < 100 or abs(estimate - measure.mean()) <= tolerance
            )


@pytest.mark.parametrize("awkward", [False, True])
def test_approx_percentiles_have_bounded_rank_error(
    spark, data_root, awkward_dir, awkward
):
    data_dir = awkward_dir if awkward else str(data_root / "sf0.1")
    trips_by_zone = dict(
        list(dataset.fact(spark, data_dir).toPandas().groupby("pu_location_id"))
    )
    rows = queries.approx_trip_percentiles(spark, data_dir).collect()
    assert {row.pu_location_id for row in rows} == set(trips_by_zone)
    for row in rows:
        sorted_values = np.sort(
            trips_by_zone[row.pu_location_id][row.measure].dropna().astype(float)
        )
        assert row.value_count == len(sorted_values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            lo = (sorted_values < float(estimate)).sum()
            hi = (sorted_values <= float(estimate)).sum()
            nearest_rank = np.clip(quantile * len(sorted_values), lo + 1, hi)
            assert (
                lo < hi
                and abs(nearest_rank - quantile * len(sorted_values))
                <= len(sorted_values) / 1000 + 1
            )


def test_approx_route_coverage_is_within_tolerance(spark, either_dir):
    routes, trip_counts = defaultdict(set), Counter()
    fact_df = dataset.fact(spark, either_dir)
    for license_num, day, *route in values(fact_df, LICENSE, "pickup_date", *ROUTE):
        for week in (None, day - timedelta(day.weekday())):
            routes[license_num, week].add(tuple(route))
            trip_counts[license_num, week] += 1
    rows = values(queries.approx_route_coverage(spark, either_dir))
    assert {
        (license_num, week): count for license_num, week, count, _ in rows
    } == trip_counts
    assert all(
        is_count_within_tolerance(estimate, len(routes[license_num, week]))
        for license_num, week, _, estimate in rows
    )


def test_approx_distinct_trips_are_within_tolerance(spark, either_dir):
    trips_by_date = defaultdict(list)
    for row in values(
        valid_trips(dataset.load_overlapping_deliveries(spark, either_dir)),
        *TRIP_VALUE_COLUMNS
    ):
        trips_by_date[row[1].date()].append(row)
    rows = values(approx_distinct_trips(spark, either_dir))
    assert {day: count for day, count, _ in rows} == {
        day: len(trips) for day, trips in trips_by_date.items()
    }
    assert all(
        is_count_within_tolerance(estimate, len(set(trips_by_date[day])))
        for day, _, estimate in rows
    )
