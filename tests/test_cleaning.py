from datetime import date, datetime, timezone
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridemill.errors import SourceError
from ridemill.functions.hundredths import (
    from_hundredths,
    round_to_hundredths,
    to_hundredths,
)
from ridemill.operators.cleaning import clean_trips, parse_delivery
from ridemill.plans.quarantine import rejection_reason
from tests.data_folders import INFINITY, NAN, DST_GAP_TIME
from tests.rows import PICKUP_TIME, TEXT_SCHEMA, create_df, raw_trip, text_trip, values


def get_trip_keys(raw_df) -> list[int]:
    return values(clean_trips(raw_df), "trip_key")


def test_derives_duration_pickup_date_and_hour(spark):
    cleaned_df = clean_trips(create_df(spark, [raw_trip()]))
    derived = values(cleaned_df, "trip_duration_minutes", "pickup_date", "pickup_hour")
    assert derived == [(30.0, date(2026, 1, 5), 8)]


def test_rejection_reason_is_first_failed_rule(spark):
    cases = [
        (raw_trip(hvfhs_license_num=""), None),
        (raw_trip(hvfhs_license_num="🚕" * 10), None),
        (raw_trip(trip_miles=200, minutes=1440), None),
        (raw_trip(tips=None, driver_pay=NAN), None),
        (raw_trip(driver_pay=99999999.994), None),
        (raw_trip(trip_miles=NAN), "missing_field"),
        (raw_trip(DOLocationID=None, trip_miles=0), "missing_field"),
        (raw_trip(trip_miles=0, minutes=0), "miles"),
        (raw_trip(trip_miles=200.004), "miles"),
        (raw_trip(minutes=0, tips=-1), "duration"),
        (raw_trip(minutes=1440.0000001), "duration"),
        (raw_trip(tips=-0.001, hvfhs_license_num="x" * 11), "negative_amount"),
        (raw_trip(hvfhs_license_num="x" * 11, PULocationID=32768), "license_length"),
        (raw_trip(PULocationID=-32769, tips=INFINITY), "zone_range"),
        (raw_trip(driver_pay=99999999.996), "amount_overflow"),
        (raw_trip(tips=INFINITY), "amount_overflow"),
    ]
    parsed_df = parse_delivery(create_df(spark, [row for row, _ in cases]))
    assert values(parsed_df.select(rejection_reason())) == [
        reason for _, reason in cases
    ]


def test_extreme_durations_are_dropped_without_error(spark):
    far_future = F.lit("+290000-01-01").cast("timestamp_ntz")
    far_past = F.lit("-290000-01-01").cast("timestamp_ntz")
    raw_df = create_df(spark, [raw_trip()]).withColumn("dropoff_datetime", far_future)
    assert (
        get_trip_keys(raw_df.union(raw_df.withColumn("pickup_datetime", far_past)))
        == []
    )


def test_rounding_matches_numpy_for_every_thousandth(spark):
    rounded = (
        spark.range(200_001).select(round_to_hundredths(F.col("id") / 1000)).toArrow()
    )
    assert np.array_equal(rounded[0].to_numpy(), np.round(np.arange(200_001) / 1000, 2))


def test_hundredths_round_trip_exactly(spark):
    amounts = [
        Decimal(text) for text in ("0.00", "0.07", "-0.29", "1.15", "99999999.99")
    ]
    df = spark.createDataFrame(
        [(amount,) for amount in amounts], "amount decimal(10,2)"
    )
    assert values(df.select(from_hundredths(to_hundredths("amount")))) == amounts


def test_range_checks_and_trip_key_use_unrounded_values(spark):
    df = clean_trips(
        create_df(spark, [raw_trip(trip_miles=m) for m in (0.004, 2.501, 2.504)])
    )
    assert values(df, "trip_miles") == [0.0, 2.5, 2.5]
    assert len(set(values(df, "trip_key"))) == 3


def test_distinct_trips_have_distinct_keys(spark):
    rows = [
        raw_trip(),
        raw_trip(hvfhs_license_num="RH0101 "),
        raw_trip(pickup_datetime=PICKUP_TIME.replace(microsecond=1)),
        raw_trip(minutes=31),
        raw_trip(PULocationID=20, DOLocationID=10),
        raw_trip(tips=None, driver_pay=5.0),
        raw_trip(tips=5.0, driver_pay=None),
        raw_trip(tips=0.0, driver_pay=5.0),
    ]
    assert len(set(get_trip_keys(create_df(spark, rows)))) == len(rows)


@pytest.mark.parametrize("equal_tips", [(None, NAN), (0.0, -0.0)])
def test_trip_key_normalizes_nan_and_negative_zero(spark, equal_tips):
    assert (
        len(
            set(
                get_trip_keys(
                    create_df(spark, [raw_trip(tips=tips) for tips in equal_tips])
                )
            )
        )
        == 1
    )


def test_trip_key_is_independent_of_source_schema(spark):
    typed_df = create_df(spark, [raw_trip(trip_miles=2.1)])
    variants = [
        typed_df.select(*reversed(typed_df.columns)),
        typed_df.toDF(*(name.upper() for name in typed_df.columns)),
        create_df(
            spark, [text_trip(trip_miles=" 21e-1", PULocationID="010")], TEXT_SCHEMA
        ),
        *(
            typed_df.withColumn(name, F.col(name).cast(data_type))
            for name, data_type in [
                ("PULocationID", "long"),
                ("PULocationID", "double"),
                ("trip_miles", "float"),
                ("trip_miles", "decimal(8,3)"),
                ("tips", "int"),
            ]
        ),
    ]
    assert [get_trip_keys(df) for df in variants] == [get_trip_keys(typed_df)] * len(
        variants
    )


def test_missing_amount_columns_default_to_null(spark):
    raw_df = create_df(spark, [raw_trip(tips=None, driver_pay=None)])
    assert values(clean_trips(raw_df.drop("tips", "driver_pay"))) == values(
        clean_trips(raw_df)
    )


def test_error_lists_missing_required_columns(spark):
    with pytest.raises(SourceError, match="PULocationID, trip_miles"):
        clean_trips(create_df(spark, [raw_trip()]).drop("trip_miles", "PULocationID"))


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu"])
def test_cleaning_is_independent_of_session_time_zone(spark, set_conf, zone):
    naive_df = create_df(spark, [raw_trip(DST_GAP_TIME, 40)])
    utc_rows = values(clean_trips(naive_df))
    set_conf("spark.sql.session.timeZone", zone)
    aware_df = naive_df.withColumn(
        "pickup_datetime", F.lit(DST_GAP_TIME.replace(tzinfo=timezone.utc))
    )
    assert values(clean_trips(naive_df)) == values(clean_trips(aware_df)) == utc_rows
    assert values(clean_trips(naive_df), "trip_duration_minutes", "pickup_hour") == [
        (40.0, 2)
    ]


# The malformed values below are synthetic test data.
@pytest.mark.parametrize(
    "delivered, stored, cases",
    [
        (
            "pickup_datetime",
            "pickup_datetime",
            {
                "  2026-01-05T08:00:00.5 ": PICKUP_TIME.replace(microsecond=500_000),
                "2026-01-05 08:00:00.1234567": PICKUP_TIME.replace(microsecond=123_456),
                "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
                "2026-02-30 08:00:00": None,
                "2026-01-05 24:00:00": None,
                "2026-01-05": None,
                "2026-1-5 8:00:00": None,
                "2026-01-05 08:00:00Z": None,
                "2026-01-05 08:00:00\n": None,
                "now": None,
            },
        ),
        (
            "PULocationID",
            "pu_location_id",
            {
                " +007 ": 7,
                "-3": -3,
                "0" * 40 + "9": 9,
                "9" * 30: 2**63 - 1,
                "7.0": None,
                "٧": None,
            },
        ),
        (
            "tips",
            "tips",
            {
                " 1.5E+1 ": 15.0,
                ".5": 0.5,
                "5.": 5.0,
                "1e999": INFINITY,
                "NaN": None,
                "inf": None,
                "2f": None,
                "3,75": None,
                "\t1": None,
                "1" * 100_000 + "x": None,
            },
        ),
    ],
)
def test_strings_are_parsed_strictly_without_raising(spark, delivered, stored, cases):
    raw_df = create_df(
        spark, [text_trip(**{delivered: text}) for text in cases], TEXT_SCHEMA
    )
    assert values(parse_delivery(raw_df), stored) == list(cases.values())
