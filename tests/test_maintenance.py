from datetime import date, datetime, timedelta

import pytest

from ridemill.errors import SettingsError
from ridemill.plans import maintenance
from ridemill.plans.current_rides import CurrentRidesTable, get_staged_versions
from ridemill.plans.maintenance import describe_layout, write_clustered
from ridemill.reports.summaries import DailySummary, build_dashboard_summary
from ridemill.schemas import FACT_SCHEMA
from ridemill.sources.catalog import Namespace, PublishedTable, ReplaceableTable
from ridemill.sources.scratch import new_scratch_name
from ridemill.sources.warehouse import Warehouse
from tests.faults import fail
from tests.rows import (
    create_fact_df,
    fact_trip,
    create_staging_df,
    staged_trip,
    values,
    write_file,
)

OTHER_DAY = datetime(2026, 1, 1, 9)


def test_describe_layout_counts_unsorted_rows(spark, namespace, tmp_path):
    routes = [(1, 2), (1, 1), (2, 1), (1, 1), (1, 1)]
    write_file(
        tmp_path / "a.parquet",
        [fact_trip(route=route) for route in routes],
        FACT_SCHEMA,
    )
    write_file(tmp_path / "b.parquet", [fact_trip(route=(0, 0))], FACT_SCHEMA)
    write_file(tmp_path / "c.parquet", [fact_trip(OTHER_DAY)], FACT_SCHEMA)
    unclustered_df = spark.read.parquet(str(tmp_path))

    def get_layout_stats(df) -> list[tuple]:
        layout_df = describe_layout(df).orderBy("pickup_date")
        return values(layout_df, "trips", "routes", "file_count", "unordered_rows")

    assert get_layout_stats(unclustered_df) == [(1, 1, 1, 0), (6, 4, 2, 2)]
    clustered_df = write_clustered(unclustered_df, namespace, "clustered").read()
    assert get_layout_stats(clustered_df) == [(1, 1, 1, 0), (6, 4, 1, 0)]
    assert sorted(values(clustered_df)) == sorted(values(unclustered_df))
    with pytest.raises(SettingsError, match="already has rows"):
        write_clustered(unclustered_df, namespace, "clustered")


@pytest.mark.usefixtures("either_join")
def test_upsert_keeps_latest_version_and_rewrites_only_changed_partitions(
    spark, namespace
):
    fact_df = create_fact_df(
        spark, [fact_trip(tips=1), fact_trip(tips=3), fact_trip(OTHER_DAY, tips=7)]
    )
    rides = CurrentRidesTable(namespace)
    rides.build(fact_df)
    files_before = set(rides.read().inputFiles())
    staged_rows = [
        staged_trip("a", datetime(2026, 1, 9), tips=None),
        staged_trip("a", datetime(2026, 1, 8), tips=9),
        staged_trip("a", route=(1, 1), tips=5),
        staged_trip("a", route=(2, 2), trip_miles=None),
        staged_trip("outdated", datetime(2026, 1, 2), pickup=OTHER_DAY, tips=8),
    ]
    versions_df = get_staged_versions(create_staging_df(spark, staged_rows), fact_df)
    assert [rides.upsert(versions_df) for _ in range(2)] == [2, 0]
    assert values(
        rides.read().orderBy("pickup_datetime", "pu_location_id"), "tips"
    ) == [7, 5, None]
    (unchanged_file,) = files_before & set(rides.read().inputFiles())
    assert "pickup_date=2026-01-01" in unchanged_file


def test_daily_summary_counts_each_added_trip_once(spark, namespace):
    initial = [fact_trip()]
    batch_1 = [fact_trip(), fact_trip(OTHER_DAY)]
    batch_2 = [fact_trip(tips=None)]
    summary = DailySummary(namespace)

    def read_metrics() -> list[tuple]:
        return sorted(
            values(summary.read(), "pickup_date", "trips", "added_trips", "total_tips")
        )

    summary.rebuild(create_fact_df(spark, initial))
    for batch in (batch_1, batch_1, [batch_1[0], *batch_2]):
        summary.add(create_fact_df(spark, batch))
    assert read_metrics() == [(date(2026, 1, 1), 1, 1, 2), (date(2026, 1, 5), 3, 2, 4)]

    summary.rebuild(create_fact_df(spark, initial + batch_1 + batch_2))
    summary.add(create_fact_df(spark, []))
    assert read_metrics() == [(date(2026, 1, 1), 1, 0, 2), (date(2026, 1, 5), 3, 0, 4)]


def test_rebuild_overwrites_dashboard_summary(spark, namespace):
    build_dashboard_summary(create_fact_df(spark, [fact_trip(OTHER_DAY)]), namespace)
    summary = build_dashboard_summary(
        create_fact_df(spark, [fact_trip(), fact_trip()]), namespace
    )
    assert values(summary, "pickup_date", "trips") == [(date(2026, 1, 5), 2)]


@pytest.mark.parametrize(
    "owner, step",
    [
        (PublishedTable, "write_draft"),
        (PublishedTable, "switch_to"),
        (ReplaceableTable, "drop_partitions"),
    ],
)
def test_failed_rebuild_does_not_lose_or_double_count_trips(
    spark, namespace, owner, step
):
    trips = [fact_trip() for _ in range(4)]
    summary = DailySummary(namespace)
    summary.rebuild(create_fact_df(spark, trips[:1]))
    summary.add(create_fact_df(spark, trips[1:3]))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made to fail"
    ):
        patch.setattr(owner, step, fail)
        summary.rebuild(create_fact_df(spark, trips[:3]))
    summary.add(create_fact_df(spark, trips[3:]))
    assert values(summary.read(), "trips") == [4]


def night(day: int) -> datetime:
    return datetime(2026, 2, day)


@pytest.fixture
def scattered(spark, warehouse):
    """Return a fact table with one partition from five nightly loads and one from just the second."""
    trips = [
        fact_trip(ingested_at=night(day), tips=None)
        for day in range(1, 6)
        for _ in range(40)
    ]
    trips.append(fact_trip(OTHER_DAY, ingested_at=night(2)))
    maintenance.append_by_ingest_date(warehouse.fact, create_fact_df(spark, trips))
    return warehouse.fact


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(scattered):
    snapshot_df = scattered.snapshot()
    files_before = set(scattered.read().inputFiles())
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        RuntimeError, match="made to fail"
    ):
        patch.setattr(scattered, "_point_at", fail)
        maintenance.compact_dates(scattered)
    assert set(scattered.read().inputFiles()) == files_before

    runs = [maintenance.compact_dates(scattered) for _ in range(2)]
    results = [sorted(values(run, "files_before", "compacted")) for run in runs]
    assert results == [[(1, False), (5, True)], [(1, False), (1, False)]]
    assert len(files_before & set(scattered.read().inputFiles())) == 1
    assert sorted(values(scattered.snapshot())) == sorted(values(snapshot_df))
    assert len(scattered.unused_folders(timedelta(0))) == 2


def test_large_partition_is_compacted_into_multiple_files(scattered):
    partition_bytes = max(values(maintenance.describe_files(scattered.read()), "bytes"))
    maintenance.compact_dates(scattered, file_bytes=partition_bytes // 3 + 1)
    assert sorted(values(maintenance.describe_files(scattered.read()), "files")) == [
        1,
        3,
    ]


def test_rollback_persists_and_partitions_accept_new_rows(spark, scattered):
    runs = [
        maintenance.roll_back_loads(scattered, night(2), night(3)) for _ in range(2)
    ]
    assert [sorted(values(run, "trips")) for run in runs] == [[1, 40], []]
    scattered.create()
    scattered.append(create_fact_df(spark, [fact_trip(), fact_trip(OTHER_DAY)]))
    for df in (scattered.read(), scattered.snapshot()):
        assert sorted(values(df.groupBy("pickup_date").count(), "count")) == [1, 161]
    with pytest.raises(SettingsError, match="rewritten partitions"):
        Warehouse(
            Namespace(spark, new_scratch_name(), scattered.namespace.location)
        ).create_tables()
