import shutil
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ridemill.errors import ConstraintError, MissingTableError, SourceError
from ridemill.operators import lineage
from ridemill.operators.cleaning import clean_trips
from ridemill.plans import load
from ridemill.plans.load import (
    backfill,
    load_batch,
    load_delivery,
    merge_batch,
    stage_batch,
)
from ridemill.plans.quarantine import load_with_quarantine, quarantine_table
from ridemill.plans.resumable import ResumableLoad
from ridemill.schemas import DELIVERY_SCHEMA
from ridemill.session import run_concurrently
from ridemill.sources.deliveries import number_rows, preview, read_delivery
from ridemill.sources.warehouse import Warehouse, create_scratch_warehouse
from tests.faults import patch_read_counter, with_read_counter, fail
from tests.rows import (
    RAW_SCHEMA,
    TEXT_SCHEMA,
    create_df,
    raw_trip,
    raw_trips,
    text_trip,
    values,
    write_file,
)

MONDAY = datetime(2026, 2, 2, 6)
TUESDAY = datetime(2026, 2, 3, 6)


def counters(report) -> tuple[int, int, int]:
    return report.rows_read, report.rows_kept, report.rows_inserted


def get_table_path(table) -> Path:
    return Path(urlparse(table.location).path)


def read_fact_keys(warehouse) -> list[int]:
    return sorted(values(warehouse.fact.read(), "trip_key"))


def get_trip_keys(spark, rows) -> list[int]:
    return sorted(set(values(clean_trips(create_df(spark, rows)), "trip_key")))


def assert_staging_is_empty(warehouse) -> None:
    assert warehouse.staging.read().isEmpty()
    assert not list(get_table_path(warehouse.staging.table).rglob("*.parquet"))


def test_load_drops_invalid_and_duplicate_trips(spark, warehouse):
    rows = [*raw_trips(5), *raw_trips(2), raw_trip(trip_miles=0)]
    assert counters(load_batch(warehouse, create_df(spark, rows))) == (8, 7, 5)
    assert read_fact_keys(warehouse) == get_trip_keys(spark, rows)
    assert_staging_is_empty(warehouse)


@pytest.mark.usefixtures("either_join")
def test_reload_does_not_overwrite_existing_rows(spark, warehouse):
    load_batch(warehouse, create_df(spark, raw_trips(4)), load_time=MONDAY)
    rows_before = set(values(warehouse.fact.read()))
    warehouse.create_tables()
    replayed_df = create_df(spark, [*raw_trips(4, first=2), raw_trip(tips=9.0)])
    assert counters(load_batch(warehouse, replayed_df, load_time=TUESDAY)) == (5, 5, 3)
    assert rows_before < set(values(warehouse.fact.read()))
    assert (
        sorted(values(warehouse.fact.read(), "ingested_at"))
        == [MONDAY] * 4 + [TUESDAY] * 3
    )


@pytest.mark.usefixtures("either_join")
def test_trips_with_key_collisions_are_inserted_and_reported(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("ridemill.operators.cleaning.trip_key", lambda: F.lit(7))
    batches = [raw_trips(1) * 2, raw_trips(1, first=1), raw_trips(3)]
    reports = [load_batch(warehouse, create_df(spark, batch)) for batch in batches]
    assert [(r.rows_inserted, r.key_collisions) for r in reports] == [
        (1, 0),
        (1, 1),
        (1, 1),
    ]
    assert "key collisions 1" in str(reports[-1])


def test_reload_scans_staging_and_fact_rows_once(spark, warehouse, monkeypatch):
    raw_df = create_df(spark, raw_trips(5) * 2)
    load_batch(warehouse, raw_df)
    monkeypatch.setattr(lineage, "MAX_BROADCAST_BYTES", -1)
    staging_rows_read = patch_read_counter(monkeypatch, warehouse.staging, "read")
    fact_rows_read = patch_read_counter(monkeypatch, load, "counterparts_in")
    assert counters(load_batch(warehouse, raw_df)) == (10, 10, 0)
    assert (staging_rows_read(), fact_rows_read()) == (5, 5)
    assert_staging_is_empty(warehouse)


@pytest.mark.usefixtures("either_join")
def test_reload_with_null_and_invalid_values_inserts_only_new_trips(spark, warehouse):
    invalid = [raw_trip(hvfhs_license_num=None), dict.fromkeys(RAW_SCHEMA.names)]
    rows = [raw_trip(tips=None), raw_trip(hvfhs_license_num=""), *invalid] * 2
    batches = [rows, rows, [], invalid, [*rows, raw_trip(driver_pay=None)]]
    reports = [load_batch(warehouse, create_df(spark, batch)) for batch in batches]
    assert list(map(counters, reports)) == [
        (8, 4, 2),
        (8, 4, 0),
        (0, 0, 0),
        (2, 0, 0),
        (9, 5, 1),
    ]
    assert read_fact_keys(warehouse) == get_trip_keys(spark, batches[-1])


@pytest.mark.usefixtures("either_join")
def test_reload_reports_collisions_only_for_keys_in_batch(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(
        "ridemill.operators.cleaning.trip_key", lambda: F.col("pu_location_id")
    )
    colliding = raw_trips(2)
    non_colliding = [raw_trip(PULocationID=11)] * 3
    batches = [colliding + non_colliding, non_colliding, colliding]
    reports = [load_batch(warehouse, create_df(spark, batch)) for batch in batches]
    assert [(r.rows_inserted, r.key_collisions) for r in reports] == [
        (3, 1),
        (0, 0),
        (0, 1),
    ]


def test_merge_deduplicates_before_acquiring_lock(spark, warehouse, monkeypatch):
    batch = stage_batch(warehouse, create_df(spark, raw_trips(3) * 9), "b")
    lock = warehouse.fact.lock
    staged_counts = []

    def count_and_lock():
        staging_dirs = get_table_path(warehouse.staging.table).iterdir()
        staged_counts.extend(
            spark.read.parquet(str(path)).count() for path in staging_dirs
        )
        return lock()

    monkeypatch.setattr(warehouse.fact, "lock", count_and_lock)
    assert merge_batch(warehouse, batch).rows_inserted == 3 and sorted(
        staged_counts
    ) == [3, 27]


def test_load_scans_source_and_stages_deduplicated_trips_once(
    spark, warehouse, monkeypatch
):
    df, rows_read = with_read_counter(
        create_df(spark, [*raw_trips(3) * 9, *[raw_trip(minutes=0)] * 4])
    )
    lock, staged_counts = warehouse.fact.lock, []

    def count_and_lock():
        staging_dirs = get_table_path(warehouse.staging.table).glob("version-*")
        staged_counts.extend(
            spark.read.parquet(str(path)).count() for path in staging_dirs
        )
        return lock()

    monkeypatch.setattr(warehouse.fact, "lock", count_and_lock)
    assert counters(load_batch(warehouse, df)) == (31, 27, 3)
    assert staged_counts == [3] and rows_read.value == 31


def test_batch_without_valid_rows_writes_no_files(spark, warehouse):
    null_miles_df = create_df(spark, raw_trips(2)).withColumn("trip_miles", F.lit(None))
    assert counters(load_batch(warehouse, null_miles_df)) == (2, 0, 0)
    assert not list(get_table_path(warehouse.namespace).rglob("*.parquet"))


def test_constraint_violations_fail_entire_batch_and_are_reported(spark, warehouse):
    load_batch(warehouse, create_df(spark, raw_trips(2)))
    bad_batch = [
        *raw_trips(5),
        raw_trip(PULocationID=40000, tips=1e8),
        raw_trip(tips=float("inf")),
    ]
    with pytest.raises(
        ConstraintError, match="zone_range.*amount_overflow"
    ) as exc_info:
        load_batch(warehouse, create_df(spark, bad_batch))
    assert exc_info.value.violations == {"zone_range": 1, "amount_overflow": 2}
    assert read_fact_keys(warehouse) == get_trip_keys(spark, raw_trips(2))
    assert_staging_is_empty(warehouse)


def test_missing_table_or_source_raises_descriptive_error(
    namespace, warehouse, tmp_path
):
    with pytest.raises(MissingTableError, match="fact_trips"):
        load_delivery(
            Warehouse(namespace), write_file(tmp_path / "a.parquet", raw_trips(1))
        )
    with pytest.raises(SourceError, match="does not exist"):
        load_delivery(warehouse, str(tmp_path / "absent.parquet"))


@pytest.mark.parametrize("other_id", ["other", "Other/batch 'x'"])
def test_load_preserves_other_staged_batches(spark, warehouse, other_id):
    stage_batch(warehouse, create_df(spark, raw_trips(2, first=10)), other_id, MONDAY)
    load_batch(warehouse, create_df(spark, raw_trips(3)))
    assert read_fact_keys(warehouse) == get_trip_keys(spark, raw_trips(3))
    staged_rows = values(warehouse.staging.read(), "load_batch_id", "loaded_at")
    assert staged_rows == [(other_id, MONDAY)] * 2


def test_restaging_overwrites_batch(spark, warehouse):
    for count in (3, 2):
        stage_batch(warehouse, create_df(spark, raw_trips(count)), "retried")
    assert warehouse.staging.read().count() == 2


def test_load_is_idempotent_for_extreme_years(spark, warehouse):
    def create_trip_df(year: str):
        times = {"pickup_datetime": "08:00:00", "dropoff_datetime": "08:30:00"}
        return create_df(spark, [raw_trip()]).withColumns(
            {
                name: F.lit(f"{year}-01-01 {time}").cast("timestamp_ntz")
                for name, time in times.items()
            }
        )

    raw_df = create_trip_df("0001").union(create_trip_df("+12026"))
    assert [load_batch(warehouse, raw_df).rows_inserted for _ in range(2)] == [2, 0]


@pytest.mark.parametrize(
    "left_in", ["", "_temporary/0/task_202601050800_0001_m_000000"]
)
def test_orphan_files_from_crashed_insert_do_not_create_duplicates(
    spark, warehouse, left_in
):
    """Cover files that were committed but never registered, or written but never committed."""
    rows = raw_trips(8)
    scratch_warehouse = create_scratch_warehouse(spark)
    load_batch(scratch_warehouse, create_df(spark, rows[:4]))
    orphan_dir = get_table_path(warehouse.fact) / left_in
    shutil.copytree(
        get_table_path(scratch_warehouse.fact), orphan_dir, dirs_exist_ok=True
    )
    load_batch(warehouse, create_df(spark, rows))
    assert read_fact_keys(warehouse) == get_trip_keys(spark, rows)


def test_concurrent_merges_do_not_insert_duplicate_keys(spark, warehouse):
    batches = [
        stage_batch(
            warehouse, create_df(spark, raw_trips(10, offset)), f"from-{offset}"
        )
        for offset in (0, 3, 6)
    ]
    reports = run_concurrently(
        spark, [partial(merge_batch, warehouse, batch) for batch in batches]
    )
    assert sum(report.rows_inserted for report in reports) == 16
    assert read_fact_keys(warehouse) == get_trip_keys(spark, raw_trips(16))
    assert_staging_is_empty(warehouse)


def test_loads_files_with_and_without_amount_columns(warehouse, tmp_path):
    write_file(tmp_path / "a.parquet", raw_trips(1), RAW_SCHEMA[:6])
    write_file(tmp_path / "b.parquet", raw_trips(1))
    load_delivery(warehouse, str(tmp_path))
    assert set(values(warehouse.fact.read(), "tips")) == {None, 2}


def test_loads_files_with_mixed_column_types(spark, warehouse, tmp_path):
    write_file(tmp_path / "a [1].parquet", raw_trips(2))
    write_file(tmp_path / "b%.parquet", raw_trips(3), DELIVERY_SCHEMA[::-1])
    write_file(tmp_path / "c.parquet", [text_trip(), text_trip(tips="7")], TEXT_SCHEMA)
    assert counters(load_delivery(warehouse, str(tmp_path))) == (7, 7, 4)
    delivery = read_delivery(spark, str(tmp_path))
    assert preview(delivery).columns == RAW_SCHEMA.names
    assert values(preview(delivery), "tips") == [2] * 6 + [7]
    assert values(number_rows(delivery).rows.filter("tips = 7"), "position") == [6]


def test_backfill_attributes_duplicates_to_first_source_and_is_idempotent(
    warehouse, tmp_path
):
    paths = {
        "zeta": write_file(tmp_path / "zeta.parquet", raw_trips(4)),
        "alpha": write_file(tmp_path / "alpha.parquet", raw_trips(5)),
    }
    runs = [backfill(warehouse, paths) for _ in range(2)]
    assert [[run[name].rows_inserted for name in paths] for run in runs] == [
        [4, 1],
        [0, 0],
    ]


def test_backfill_scans_fact_table_once_per_delivery(warehouse, tmp_path, monkeypatch):
    trips = [raw_trip(PULocationID=zone, tips=None) for zone in range(22)]
    null_license_trip = raw_trip(hvfhs_license_num=None)
    deliveries = {
        "first": trips[:20],
        "resent": [*trips[19:21], null_license_trip] * 2,
        "empty": [],
        "late": trips[20:],
    }
    paths = {
        name: write_file(tmp_path / name, rows) for name, rows in deliveries.items()
    }
    fact_rows_read = patch_read_counter(monkeypatch, warehouse.fact, "read")
    reports = backfill(warehouse, paths).values()
    assert list(map(counters, reports)) == [
        (20, 20, 20),
        (6, 4, 1),
        (0, 0, 0),
        (2, 2, 1),
    ]
    assert fact_rows_read() == 20 + 21
    assert read_fact_keys(warehouse) == get_trip_keys(warehouse.spark, trips)


def test_merge_planning_does_not_count_much_larger_table(spark, warehouse, monkeypatch):
    trips = [raw_trip(tips=float(tips)) for tips in range(5001)]
    load_batch(warehouse, create_df(spark, trips[:-1]))
    replayed_df = create_df(
        spark, [*trips[-20:], raw_trip(tips=None), raw_trip(trip_miles=None)] * 2
    )
    monkeypatch.setattr(lineage, "MAX_BROADCAST_BYTES", 1000)
    monkeypatch.setattr(type(replayed_df), "count", fail)
    assert counters(load_batch(warehouse, replayed_df)) == (44, 42, 2)
    assert read_fact_keys(warehouse) == get_trip_keys(
        spark, [*trips, raw_trip(tips=None)]
    )


@pytest.mark.parametrize("limit", [-1, 280])
def test_backfill_above_broadcast_threshold_detects_duplicates_and_collisions(
    warehouse, tmp_path, set_conf, monkeypatch, limit
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(lineage, "MAX_BROADCAST_BYTES", limit)
    monkeypatch.setattr(
        "ridemill.operators.cleaning.trip_key", lambda: F.col("pu_location_id")
    )
    trips = [raw_trip(PULocationID=zone) for zone in range(50)]
    colliding = raw_trip(PULocationID=0, hvfhs_license_num="RH0102")
    deliveries = {
        "first": trips[:40],
        "resent": [*trips[39:45] * 2, colliding],
        "late": trips[45:],
    }
    paths = {
        name: write_file(tmp_path / name, rows) for name, rows in deliveries.items()
    }
    runs = [backfill(warehouse, paths).values() for _ in range(2)]
    assert [[(r.rows_inserted, r.key_collisions) for r in run] for run in runs] == [
        [(40, 0), (6, 1), (5, 0)],
        [(0, 1), (0, 1), (0, 0)],
    ]
    assert read_fact_keys(warehouse) == [0, *range(50)]
    assert_staging_is_empty(warehouse)


def test_backfill_with_invalid_source_leaves_tables_unchanged(warehouse, tmp_path):
    paths = {
        "sound": write_file(tmp_path / "sound.parquet", raw_trips(4)),
        "faulty": write_file(
            tmp_path / "faulty.parquet", [raw_trip(PULocationID=40000)]
        ),
    }
    with pytest.raises(ConstraintError):
        backfill(warehouse, paths)
    assert read_fact_keys(warehouse) == []
    assert_staging_is_empty(warehouse)


@pytest.mark.parametrize("files", [1, 4])
def test_interrupted_load_resumes_from_persisted_state(
    spark, warehouse, tmp_path, files
):
    rows = [*raw_trips(10), raw_trip(), raw_trip(minutes=0)]
    size = len(rows) // files
    for index in range(files):
        write_file(
            tmp_path / f"part {index}.parquet", rows[index * size : (index + 1) * size]
        )

    first_run = ResumableLoad(warehouse, str(tmp_path), "january", 3).run(
        lambda index: index == 1
    )
    rows_before = set(values(warehouse.fact.read()))
    assert len(first_run) == 1 and len(rows_before) == first_run[0].rows_inserted
    assert not warehouse.staging.read().isEmpty()

    resumed = ResumableLoad(Warehouse(warehouse.namespace), str(tmp_path), "january", 3)
    reports = first_run + resumed.run()
    assert [sum(column) for column in zip(*map(counters, reports))] == [12, 11, 10]
    assert resumed.run() == [] and resumed.finished_batches().count() == 3
    assert rows_before < set(values(warehouse.fact.read()))
    assert read_fact_keys(warehouse) == get_trip_keys(spark, rows)
    assert warehouse.staging.read().isEmpty()
    # The resumed run did not write the already staged batch, so those files are listed as unused
    # rather than deleted.
    assert len(warehouse.staging.table.unused_folders(timedelta(0))) == 1


def test_resumable_load_scans_source_once_across_batches_and_restart(
    warehouse, tmp_path, monkeypatch
):
    path = write_file(tmp_path / "a.parquet", raw_trips(20), row_group_size=2)
    source = number_rows(read_delivery(warehouse.spark, path))
    df, rows_read = with_read_counter(source.rows)
    tracked_source = replace(source, rows=df)
    monkeypatch.setattr(
        "ridemill.plans.resumable.number_rows", lambda delivery: tracked_source
    )
    ResumableLoad(warehouse, path, "january", 10).run(lambda index: index == 1)
    reports = ResumableLoad(warehouse, path, "january", 10).run(
        lambda index: index == 3
    )
    assert list(map(counters, reports)) == [(2, 2, 2)] * 2
    assert (rows_read.value, warehouse.staging.read().count()) == (20, 14)


def test_quarantine_preserves_raw_values_lost_in_parsing(spark, warehouse):
    # These values are synthetic and deliberately malformed.
    rows = [text_trip(), text_trip(PULocationID="9" * 30), text_trip(trip_miles="3,75")]
    load_with_quarantine(warehouse, {"a": create_df(spark, rows, TEXT_SCHEMA)})
    columns = "reason", "delivered.PULocationID", "delivered.trip_miles"
    assert sorted(values(quarantine_table(warehouse).read(), *columns)) == [
        ("missing_field", "10", "3,75"),
        ("zone_range", "9" * 30, "5.0"),
    ]


def test_quarantine_accounts_for_every_row_and_is_idempotent(spark, warehouse):
    bad_zone_df = create_df(spark, [raw_trip()]).withColumn(
        "DOLocationID", F.lit(2**40)
    )
    deliveries = {
        "a": create_df(spark, [*raw_trips(3), *[raw_trip(minutes=0)] * 2]),
        "b": bad_zone_df,
    }
    reports = [load_with_quarantine(warehouse, deliveries) for _ in range(2)]
    assert list(map(counters, reports)) == [(6, 3, 3), (6, 3, 0)]
    rejected = values(
        quarantine_table(warehouse).read(), "source", "reason", "do_location_id"
    )
    assert sorted(rejected) == [("a", "duration", 20)] * 2 + [
        ("b", "zone_range", 2**40)
    ]
    assert read_fact_keys(warehouse) == get_trip_keys(spark, raw_trips(3))

    load_with_quarantine(warehouse, {"a": create_df(spark, raw_trips(3))})
    assert values(quarantine_table(warehouse).read(), "source") == ["b"]
