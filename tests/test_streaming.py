import os
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from ridemill.errors import SourceError
from ridemill.schemas import DELIVERY_SCHEMA, FACT_SCHEMA
from ridemill.sources.catalog import Namespace, PublishedTable
from ridemill.sources.scratch import new_scratch_name
from ridemill.sources.warehouse import FactTable
from ridemill.streaming import live_reports
from ridemill.streaming.files import Schedule, land_delivery, watch_folder
from ridemill.streaming.load import stream_load
from ridemill.streaming.queries import stream_load_restart
from ridemill.streaming.sums import RunningSums
from tests.data_folders import write_dataset
from tests.faults import patch_read_counter, with_read_counter, fail
from tests.rows import (
    PICKUP_TIME,
    RAW_SCHEMA,
    TEXT_SCHEMA,
    create_fact_df,
    fact_trip,
    create_df,
    raw_trip,
    raw_trips,
    text_trip,
    values,
    write_file,
)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def schedule(tmp_path):
    return Schedule(str(tmp_path / "progress"))


def run_streaming_load(spark, inbox, warehouse, stream_config) -> list[tuple]:
    reports = []
    stream_df = watch_folder(spark, str(inbox), files_per_batch=1)
    stream_load(stream_df, warehouse, stream_config, reports.append).awaitTermination()
    return [
        (report.rows_read, report.rows_kept, report.rows_inserted) for report in reports
    ]


def test_restart_reads_only_unprocessed_files_regardless_of_age(
    spark, inbox, warehouse, schedule
):
    write_file(inbox / "a.parquet", [*raw_trips(3), raw_trip(minutes=0)])
    assert run_streaming_load(spark, inbox, warehouse, schedule) == [(4, 3, 3)]
    rows_before = set(values(warehouse.fact.read()))

    os.utime(write_file(inbox / "b.parquet", raw_trips(5)), (1e9, 1e9))
    text_df = create_df(spark, [text_trip(), text_trip(tips="9")], TEXT_SCHEMA)
    land_delivery(text_df.coalesce(1), str(inbox))
    assert run_streaming_load(spark, inbox, warehouse, schedule) == [
        (5, 5, 2),
        (2, 2, 1),
    ]
    assert rows_before < set(values(warehouse.fact.read()))
    assert warehouse.fact.read().count() == 6


def test_restart_comparison_scans_fact_table_once(spark, tmp_path, monkeypatch):
    days = [PICKUP_TIME + timedelta(days=day) for day in range(3)]
    initial_trips = [
        raw_trip(),
        raw_trip(days[1], driver_pay=None),
        raw_trip(hvfhs_license_num=None),
    ] * 2
    resent_trips = [
        raw_trip(),
        raw_trip(driver_pay=0.5),
        raw_trip(days[2]),
        raw_trip(days[2]),
    ]
    folder = write_dataset(
        tmp_path, raw_trips=initial_trips, raw_trips_resent=resent_trips
    )
    get_rows_read = patch_read_counter(monkeypatch, FactTable, "snapshot")
    assert sorted(values(stream_load_restart(spark, folder))) == [
        (days[0].date(), 1, 1, 20.5),
        (days[1].date(), 1, 0, 0),
        (days[2].date(), 0, 1, 20),
    ]
    assert get_rows_read() == 4


@pytest.mark.parametrize(
    "filled, before, added", [("raw_trips", 1, 0), ("raw_trips_resent", 0, 1)]
)
def test_restart_handles_empty_input_in_either_run(
    spark, tmp_path, filled, before, added
):
    folder = write_dataset(tmp_path, **{filled: [raw_trip()]})
    assert values(stream_load_restart(spark, folder)) == [
        (PICKUP_TIME.date(), before, added, 20)
    ]


def test_batch_replay_is_idempotent(spark, inbox, warehouse, schedule):
    write_file(inbox / "a.parquet", raw_trips(3))
    with pytest.raises(StreamingQueryException):
        stream_load(
            watch_folder(spark, str(inbox)), warehouse, schedule, fail
        ).awaitTermination()
    assert run_streaming_load(spark, inbox, warehouse, schedule) == [(3, 3, 0)]
    assert (warehouse.fact.read().count(), warehouse.staging.read().count()) == (3, 0)


def test_constraint_violation_fails_stream(spark, inbox, warehouse, schedule):
    write_file(inbox / "a.parquet", [raw_trip(), raw_trip(PULocationID=40000)])
    with pytest.raises(StreamingQueryException, match="zone_range"):
        run_streaming_load(spark, inbox, warehouse, schedule)
    assert warehouse.fact.read().isEmpty()


def test_stream_reads_only_specified_paths(spark, inbox, namespace, schedule):
    write_file(inbox / "a 1.parquet", raw_trips(1))
    write_file(inbox / "folder" / "part.parquet", raw_trips(2))
    write_file(inbox / "other.parquet", raw_trips(4))
    table = PublishedTable(namespace, "quality")
    stream_df = watch_folder(spark, str(inbox), only=["a 1.parquet", "folder"])
    live_reports.stream_quality_monitor(stream_df, table, schedule).awaitTermination()
    assert values(table.read(), "rows_read") == [3]
    with pytest.raises(SourceError, match="absent does not exist"):
        watch_folder(spark, str(inbox), only=["folder", "absent"])
    with pytest.raises(SourceError, match="special characters"):
        watch_folder(spark, str(inbox), only=["a,[1].parquet"])


def test_late_data_updates_its_pickup_date_even_after_failure(
    spark, inbox, namespace, schedule
):
    def run_stream(table):
        stream_df = watch_folder(spark, str(inbox))
        live_reports.stream_daily_metrics(stream_df, table, schedule).awaitTermination()
        return values(table.read().orderBy("pickup_date"), "trips", "avg_tip")

    write_file(
        inbox / "a.parquet", [raw_trip(), raw_trip(PICKUP_TIME + timedelta(days=400))]
    )
    assert run_stream(PublishedTable(namespace, "daily")) == [(1, 2.0), (1, 2.0)]

    write_file(inbox / "b.parquet", [raw_trip(), raw_trip(tips=1e12)])
    failing_table = PublishedTable(namespace, "daily")
    failing_table.publish = fail
    with pytest.raises(StreamingQueryException):
        run_stream(failing_table)
    assert run_stream(PublishedTable(namespace, "daily")) == [
        (2, 1e12 / 2 + 1),
        (1, 2.0),
    ]


def test_live_report_recovers_from_missing_catalog_entry(
    spark, inbox, namespace, schedule
):
    new_namespace = Namespace(spark, new_scratch_name(), namespace.location)
    new_namespace.create()
    for day, target_namespace in enumerate([namespace, new_namespace]):
        write_file(inbox / f"{day}.parquet", [raw_trip(PICKUP_TIME + timedelta(day))])
        table = PublishedTable(target_namespace, "daily")
        stream_df = watch_folder(spark, str(inbox))
        live_reports.stream_daily_metrics(stream_df, table, schedule).awaitTermination()
    assert values(table.read(), "trips") == [1, 1]


def test_running_stream_updates_counts_after_each_batch(
    spark, inbox, namespace, tmp_path
):
    table = PublishedTable(namespace, "demand")
    stream_config = Schedule(str(tmp_path / "progress"), poll_every="100 milliseconds")
    query = live_reports.stream_zone_demand(
        watch_folder(spark, str(inbox)), table, stream_config
    )
    future_time = datetime(2099, 1, 1)
    try:
        assert table.read().isEmpty()
        snapshots = []
        for rows in (
            [raw_trip(), raw_trip(future_time)],
            [raw_trip(), raw_trip(tips=None)],
        ):
            land_delivery(create_df(spark, rows).coalesce(1), str(inbox))
            query.processAllAvailable()
            snapshots.append(
                sorted(values(table.read(), "hour_start", "trips", "tipped_trips"))
            )
    finally:
        query.stop()
    assert snapshots == [
        [(PICKUP_TIME, 1, 1), (future_time, 1, 1)],
        [(PICKUP_TIME, 2, 1), (future_time, 1, 1)],
    ]


def test_routes_outside_top_n_retain_counts(spark, warehouse, schedule):
    table = PublishedTable(warehouse.namespace, "routes")

    def append_and_rank(routes):
        warehouse.fact.append(
            create_fact_df(spark, [fact_trip(route=route) for route in routes])
        )
        stream_df = watch_folder(spark, warehouse.fact.location, FACT_SCHEMA)
        live_reports.stream_top_routes(stream_df, table, schedule).awaitTermination()
        return values(table.read().orderBy("rank"), "pu_location_id", "trips")

    assert append_and_rank([(zone, 1) for zone in range(21)]) == [
        (zone, 1) for zone in range(20)
    ]
    assert append_and_rank([(20, 1)]) == [(20, 2), *((zone, 1) for zone in range(19))]


COUNTING_REPORTS = [
    (live_reports.stream_quality_monitor, raw_trip, DELIVERY_SCHEMA, "rows_read"),
    (live_reports.stream_top_routes, fact_trip, FACT_SCHEMA, "trips"),
]


@pytest.mark.parametrize("job, make_row, schema, counter", COUNTING_REPORTS)
def test_counts_rows_exactly_once_with_special_filenames_replay_and_new_catalog(
    spark, inbox, namespace, schedule, job, make_row, schema, counter
):
    def run_stream(table):
        job(watch_folder(spark, str(inbox), schema), table, schedule).awaitTermination()
        return values(table.read(), counter)

    write_file(inbox / "a.parquet", [make_row()] * 5, schema)
    write_file(inbox / "b[1].parquet", [make_row()] * 3, schema)
    failing_table = PublishedTable(namespace, "live")
    failing_table.publish = fail
    with pytest.raises(StreamingQueryException):
        run_stream(failing_table)
    assert run_stream(PublishedTable(namespace, "live")) == [8]

    new_namespace = Namespace(spark, new_scratch_name(), namespace.location)
    new_namespace.create()
    assert run_stream(PublishedTable(new_namespace, "live")) == [8]


def test_missing_required_column_blocks_load_until_file_is_replaced(
    spark, inbox, warehouse, schedule
):
    def run_stream() -> list[tuple]:
        reports = []
        stream_df = watch_folder(spark, str(inbox))
        stream_load(stream_df, warehouse, schedule, reports.append).awaitTermination()
        return [(report.rows_read, report.rows_kept) for report in reports]

    write_file(inbox / "a.parquet", [raw_trip(trip_miles=None), raw_trip()])
    write_file(inbox / "b [1]%.parquet", raw_trips(5), RAW_SCHEMA[:5])
    with pytest.raises(
        StreamingQueryException, match="lacks required columns: trip_miles"
    ):
        run_stream()
    assert warehouse.fact.read().isEmpty() and warehouse.staging.read().isEmpty()
    write_file(inbox / "b [1]%.parquet", raw_trips(5))
    assert run_stream() == [(7, 6)]


def test_batch_is_read_once_and_only_new_trips_are_aggregated(
    spark, inbox, namespace, schedule, monkeypatch
):
    table = PublishedTable(namespace, "daily")
    original_add = RunningSums.add
    added_counts = []
    stream_df, read_counter = with_read_counter(watch_folder(spark, str(inbox)))

    def record_and_add(running_sums, batch_id, batch_totals_df):
        added_counts.append(values(batch_totals_df, "trips"))
        return (
            fail()
            if len(added_counts) == 2
            else original_add(running_sums, batch_id, batch_totals_df)
        )

    monkeypatch.setattr(RunningSums, "add", record_and_add)
    write_file(inbox / "a.parquet", [raw_trip(tips=float(tips)) for tips in range(9)])
    live_reports.stream_daily_metrics(stream_df, table, schedule).awaitTermination()
    assert read_counter.value == 9

    write_file(inbox / "b.parquet", [raw_trip(tips=1.0), raw_trip(tips=14.0)])
    with pytest.raises(StreamingQueryException):
        live_reports.stream_daily_metrics(stream_df, table, schedule).awaitTermination()
    live_reports.stream_daily_metrics(stream_df, table, schedule).awaitTermination()
    assert added_counts == [[9], [1], [1]] and values(
        table.read(), "trips", "avg_tip"
    ) == [(10, 5.0)]


def test_empty_file_produces_empty_batch(spark, warehouse, tmp_path):
    folder, reports = tmp_path / "arrivals", []
    folder.mkdir()
    write_file(folder / "a.parquet", [])
    stream_df = watch_folder(spark, str(folder))
    stream_config = Schedule(str(tmp_path / "progress"))
    stream_load(stream_df, warehouse, stream_config, reports.append).awaitTermination()
    assert [(report.rows_read, report.rows_inserted) for report in reports] == [(0, 0)]
