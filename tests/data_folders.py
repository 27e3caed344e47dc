"""Builders for complete synthetic datasets: an empty one and one covering edge cases."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql.types import StructType

from ridemill.schemas import (
    AMOUNTS,
    DELIVERY_SCHEMA,
    FACT_SCHEMA,
    SAVED_FILTER_SCHEMA,
    STAGING_SCHEMA,
    STORED_TRIP_SCHEMA,
)
from ridemill.sources import dataset
from tests.rows import (
    RAW_SCHEMA,
    TEXT_SCHEMA,
    fact_trip,
    raw_trip,
    raw_trips,
    staged_trip,
    text_trip,
    write_file,
)

NAN, INFINITY = float("nan"), float("inf")
LICENSES = [
    "RH0101",
    "RH0103",
    "rh0101",
    "RH0101 ",
    "",
    'R,"H',
    "é",
    "é",
    "🚕" * 10,
    "￮",
]

# In New York, DST transitions skip the first of these times and repeat the second.
DST_GAP_TIME = datetime(2026, 3, 8, 2, 30)
DST_AMBIGUOUS_TIME = datetime(2025, 11, 2, 1, 30)

SCHEMAS = {
    dataset.FIRST_DELIVERY: RAW_SCHEMA,
    dataset.SECOND_DELIVERY: RAW_SCHEMA,
    dataset.TEXT_DELIVERY: TEXT_SCHEMA,
    dataset.BARE_DELIVERY: StructType(
        [f for f in DELIVERY_SCHEMA[::-1] if f.name not in AMOUNTS]
    ),
    dataset.FAULTY_DELIVERY: RAW_SCHEMA,
    dataset.FACT: FACT_SCHEMA,
    dataset.EARLIER_FACT: FACT_SCHEMA,
    dataset.STAGED: STAGING_SCHEMA,
    dataset.SAVED_FILTERS: SAVED_FILTER_SCHEMA,
}


def write_dataset(output_dir: Path, **tables: list[dict]) -> str:
    """Write a dataset with the given rows, leaving the other tables empty, and return its path."""
    for name, schema in SCHEMAS.items():
        write_file(output_dir / dataset.file_name(name), tables.get(name, []), schema)
    return str(output_dir)


def _first_delivery_rows() -> list[dict]:
    return [
        *raw_trips(6),
        *[raw_trip()] * 40,
        *(raw_trip(**{name: None}) for name in RAW_SCHEMA.names),
        *(raw_trip(hvfhs_license_num=license_num) for license_num in LICENSES),
        *(
            raw_trip(trip_miles=m)
            for m in (0, -1, 0.004, 0.575, 2.501, 2.504, 200, 200.004, NAN)
        ),
        *(raw_trip(minutes=m) for m in (-1, 0, 0.005, 1440, 1440.001)),
        *(
            raw_trip(tips=t)
            for t in (0.0, -0.0, 0.004, 0.125, -0.001, NAN, -INFINITY, 99999999.99)
        ),
        raw_trip(tips=None, driver_pay=5.0),
        raw_trip(tips=5.0, driver_pay=None),
        raw_trip(PULocationID=-32768, DOLocationID=32767),
        raw_trip(hvfhs_license_num="too long, but invalid anyway", trip_miles=0),
        *(
            raw_trip(time, 40)
            for time in (DST_GAP_TIME, DST_AMBIGUOUS_TIME, datetime(1969, 12, 31, 23))
        ),
    ]


def _fact_rows(rng: random.Random) -> list[dict]:
    def make_random_trip() -> dict:
        return fact_trip(
            datetime(2025, 10, 20) + timedelta(hours=3 * rng.randrange(360)),
            rng.choice([0, 10, 10, 10, 10, 10, 12.5, 90, 90.01, 180, 1440]),
            (rng.choice([-32768, 0, 7, 7, 7, 32767]), rng.choice([-5, 7, 9, 32767])),
            hvfhs_license_num=rng.choice(LICENSES[:2] * 8 + LICENSES),
            trip_miles=rng.choice([0, 1.37, 4.2, 30, 30.01]),
            tips=rng.choice([None, 0, 0.01, 3, -1]),
            driver_pay=rng.choice([None, 0, rng.randrange(500, 4000) / 100, 80, 80.01]),
        )

    return [
        *(make_random_trip() for _ in range(400)),
        *(fact_trip(tips=tips) for tips in (None, 1, 1, 4)),
        fact_trip(trip_key=-(2**63)),
        fact_trip(trip_key=1, minutes=-5),
        fact_trip(trip_key=2, minutes=5000),
        fact_trip(DST_GAP_TIME),
        fact_trip(DST_GAP_TIME - timedelta(hours=3)),
        fact_trip(DST_AMBIGUOUS_TIME),
        fact_trip(pickup_date=date(2025, 11, 3), pickup_hour=7),
        fact_trip(pickup_hour=25),
    ]


def _staging_rows() -> list[dict]:
    early = datetime(2026, 1, 2)
    late = datetime(2026, 1, 9)
    return [
        staged_trip("", early, trip_key=10, tips=3),
        staged_trip("", late, trip_key=10, tips=None),
        staged_trip("", late, trip_key=11, route=(1, 1)),
        staged_trip("", late, trip_key=1, pickup=datetime(2020, 1, 1)),
        staged_trip("../a b=%2F", early, trip_key=11, hvfhs_license_num="RH0999"),
        staged_trip("../a b=%2F", early, trip_key=12, pickup=datetime(2025, 11, 1)),
        staged_trip("known", trip_key=1),
        staged_trip("known", trip_key=2, trip_miles=None),
        *[staged_trip("KNOWN", trip_key=2, tips=9)] * 2,
        staged_trip("x" * 300, trip_key=13, tips=None),
        staged_trip("007", trip_key=14),
        *(
            staged_trip("broken", datetime(2026, 1, 1), **{name: None})
            for name in STORED_TRIP_SCHEMA.names
        ),
    ]


def _saved_filter_rows() -> list[dict]:
    november = date(2025, 11, 1), date(2025, 11, 30)
    filters = [
        (None, None, 0, 23, None),
        (november[0], None, -5, 99, []),
        (*november, 6, 6, ["RH0101", "RH0101", None]),
        (*november, 0, 23, [None]),
        (*november, 0, 23, ["", "é"]),
        (*november, 22, 3, []),
        (*november[::-1], 0, 23, []),
        (None, None, 24, 2**31 - 1, []),
    ]
    return [
        dict(zip(SAVED_FILTER_SCHEMA.names, (i, *row))) for i, row in enumerate(filters)
    ]


def write_edge_case_dataset(output_dir: Path) -> str:
    # The malformed values below are synthetic test data.
    malformed = [
        "",
        " ",
        "n/a",
        "3,75",
        "1e",
        "2d",
        "0x1p1",
        "Infinity",
        "2026",
        "2026-02-30 08:00:00",
    ]
    return write_dataset(
        output_dir,
        raw_trips=_first_delivery_rows(),
        raw_trips_resent=[
            *raw_trips(6, first=3),
            *(raw_trip(tips=tips) for tips in (7.0, NAN)),
            raw_trip(minutes=0),
        ],
        raw_trips_text=[
            text_trip(),
            text_trip(
                pickup_datetime=" 2026-01-05T08:00:00.0 ",
                PULocationID="+010",
                tips=".2E1",
            ),
            *(
                text_trip(**{name: text})
                for name in ("pickup_datetime", "tips")
                for text in malformed
            ),
            *(text_trip(DOLocationID=text) for text in malformed),
        ],
        raw_trips_bare=raw_trips(3),
        raw_trips_faulty=[
            *raw_trips(2, 50),
            raw_trip(hvfhs_license_num="é" * 11, DOLocationID=32768),
            raw_trip(PULocationID=-32769),
            *(
                raw_trip(driver_pay=pay)
                for pay in (99999999.994, 99999999.996, 1e308, INFINITY)
            ),
        ],
        fact_trips=_fact_rows(random.Random(7)),
        staged_trips=_staging_rows(),
        report_filters=_saved_filter_rows(),
    )
