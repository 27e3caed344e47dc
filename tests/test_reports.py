from datetime import date, datetime

import pytest

from ridemill.errors import SettingsError
from ridemill.operators.filters import TripFilter
from ridemill.reports import metrics, queries, rankings
from ridemill.reports.summaries import dashboard_summary
from ridemill.sources import dataset
from ridemill.sources.deliveries import preview, read_delivery
from tests.compare import assert_tables_equal
from tests.faults import fail
from tests.rows import (
    create_fact_df,
    fact_trip,
    raw_trip,
    raw_trips,
    values,
    write_file,
)

NO_MATCH_FILTER = TripFilter(hours=(22, 3))


@pytest.mark.parametrize(
    "selection, selected",
    [
        (TripFilter(), [1, 2, 3]),
        (TripFilter(date(2026, 1, 2), date(2026, 1, 3)), [2, 3]),
        (TripFilter(date(2026, 1, 3), date(2026, 1, 2)), []),
        (TripFilter(start_date=date(2026, 1, 3)), [1, 2, 3]),
        (TripFilter(hours=(0, 12)), [1, 2]),
        (NO_MATCH_FILTER, []),
        (TripFilter(licenses=["R'H", ""]), [1, 3]),
    ],
)
def test_trip_filter_selects_matching_trips(spark, selection, selected):
    trips = [
        fact_trip(datetime(2026, 1, 1, 0), trip_key=1, hvfhs_license_num="R'H"),
        fact_trip(datetime(2026, 1, 2, 12), trip_key=2, hvfhs_license_num="r'h"),
        fact_trip(datetime(2026, 1, 3, 23), trip_key=3, hvfhs_license_num=""),
    ]
    assert values(selection.apply(create_fact_df(spark, trips)), "trip_key") == selected


def test_kpis_handle_null_amounts_per_metric(spark):
    trips = [
        fact_trip(trip_miles=2, driver_pay=10, tips=3),
        fact_trip(trip_miles=10, driver_pay=20, tips=0),
        fact_trip(trip_miles=0, driver_pay=30, tips=None),
        fact_trip(trip_miles=4, driver_pay=None, tips=None),
    ]
    assert values(metrics.kpis(create_fact_df(spark, trips))) == [
        (4, 4, 30, 20, 1.5, 60, 3, 0.25, 3.5)
    ]


@pytest.mark.parametrize("selection", [queries.NOVEMBER_DAYTIME, NO_MATCH_FILTER])
def test_summary_and_fact_table_produce_same_reports(spark, data_dir, selection):
    fact_df = dataset.fact(spark, data_dir)
    summary_df = dashboard_summary(fact_df)
    reports = (
        metrics.kpis,
        metrics.daily_metrics,
        metrics.hourly_metrics,
        metrics.quality_flags,
    )
    for report in reports:
        assert_tables_equal(
            report(summary_df, selection).toArrow(),
            report(fact_df, selection).toArrow(),
        )


def test_revenue_zones_ranks_only_busiest_zones(spark):
    pay_by_zone = [(1, 5), (1, 5), (2, 9), (2, 9), (3, 500)]
    fact_df = create_fact_df(
        spark, [fact_trip(route=(zone, 1), driver_pay=pay) for zone, pay in pay_by_zone]
    )
    assert values(rankings.revenue_zones(fact_df, count=2), "pu_location_id") == [2, 1]
    assert values(rankings.top_earning_zones(fact_df, count=2), "pu_location_id") == [
        3,
        2,
    ]


def test_sampled_trips_are_subset_of_fact_table(spark, either_dir):
    sample = set(values(queries.sample_trips(spark, either_dir)))
    assert len(sample) == 20 and sample < set(values(dataset.fact(spark, either_dir)))


def test_preview_preserves_row_order_across_files(spark, tmp_path):
    row_counts = [0, 2, *[1] * 9, 30]
    trips = (raw_trip(PULocationID=row_number) for row_number in range(sum(row_counts)))
    for index, row_count in enumerate(row_counts):
        write_file(
            tmp_path / f"part {index:02}.parquet",
            [next(trips) for _ in range(row_count)],
        )
    delivery = read_delivery(spark, tmp_path)
    for limit in (5, 15, 50):
        assert (
            values(preview(delivery, limit), "PULocationID")
            == list(range(sum(row_counts)))[:limit]
        )
    for limit in (4, 51):
        with pytest.raises(SettingsError):
            preview(delivery, limit)


def test_preview_reads_only_required_files(spark, tmp_path):
    for name in ("a.parquet", "b.parquet"):
        write_file(tmp_path / name, raw_trips(15))
    delivery = read_delivery(spark, tmp_path)
    # Corrupt the second file with dummy text so that reading it would fail.
    (tmp_path / "b.parquet").write_text("no trips here")
    assert len(values(preview(delivery))) == 15
