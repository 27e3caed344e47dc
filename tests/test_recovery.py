from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ridemill.errors import ConstraintError
from ridemill.plans import recovery
from ridemill.plans.load import stage_batch
from ridemill.sources.warehouse import Warehouse
from tests.rows import (
    create_fact_df,
    fact_trip,
    create_df,
    raw_trips,
    create_staging_df,
    staged_trip,
    values,
)

OLD = datetime(2026, 1, 2)
NEW = datetime(2026, 1, 3)
MERGED_AT = datetime(2026, 1, 10, 6)


@pytest.fixture
def stopped(spark, warehouse):
    """A warehouse with trip key 1 in the fact table and four leftover batches in staging."""
    warehouse.fact.append(create_fact_df(spark, [fact_trip(trip_key=1, tips=1)]))
    staged_trips = [
        staged_trip("old", OLD, trip_key=1, pickup=datetime(2020, 1, 1), tips=9),
        staged_trip("old", OLD, trip_key=2, tips=5),
        staged_trip("old", OLD, trip_key=2, tips=4),
        staged_trip("new", NEW, trip_key=2, tips=3),
        staged_trip("new", NEW, trip_key=3, tips=None),
        staged_trip("done", NEW, trip_key=1),
        staged_trip("broken", OLD, trip_key=3, tips=8),
        staged_trip("broken", OLD, trip_key=None),
    ]
    warehouse.staging.import_batches(create_staging_df(spark, staged_trips))
    return warehouse


def read_tips_by_key(warehouse) -> list[tuple]:
    return values(warehouse.fact.read().orderBy("trip_key"), "trip_key", "tips")


def read_staged_batch_ids(warehouse) -> set[str]:
    return set(values(warehouse.staging.read(), "load_batch_id"))


def test_merging_one_batch_leaves_other_data_unchanged(stopped, caplog):
    assert recovery.find_oldest_valid_batch(stopped.staging.read()) == "old"
    assert recovery.merge_leftover_batch(stopped, "old", MERGED_AT) == 1
    assert recovery.merge_leftover_batch(stopped, "old", MERGED_AT) == 0
    assert read_tips_by_key(stopped) == [(1, 1), (2, 4)]
    assert read_staged_batch_ids(stopped) == {"new", "done", "broken"}
    assert "lost 1 trips to key collisions" in caplog.text


def test_invalid_batch_is_rejected_and_stays_in_staging(stopped):
    with pytest.raises(ConstraintError, match="not_null"):
        recovery.merge_leftover_batch(stopped, "broken")
    assert read_tips_by_key(stopped) == [(1, 1)]
    assert stopped.staging.read("broken").count() == 2


@pytest.mark.usefixtures("either_join")
def test_recovery_matches_oldest_first_merge_and_is_idempotent(stopped):
    rejected_row = ("broken", "REFUSED", 2, 0, 0)
    assert values(recovery.recover_batches(stopped)) == [
        rejected_row,
        ("old", "MERGED", 3, 1, 1),
        ("done", "MERGED", 1, 0, 0),
        ("new", "MERGED", 2, 1, 0),
    ]
    assert values(recovery.recover_batches(stopped)) == [rejected_row]
    assert read_tips_by_key(stopped) == [(1, 1), (2, 4), (3, None)]


def test_recovery_completes_load_interrupted_after_staging(spark, warehouse):
    stage_batch(warehouse, create_df(spark, raw_trips(3) * 2), "stopped")
    assert values(recovery.recover_batches(warehouse)) == [
        ("stopped", "MERGED", 6, 3, 0)
    ]
    assert (
        warehouse.fact.read().count() == 3 and read_staged_batch_ids(warehouse) == set()
    )


def test_purge_removes_only_fully_merged_batches(stopped):
    assert [recovery.purge_merged_batches(stopped) for _ in range(2)] == [["done"], []]
    assert read_staged_batch_ids(stopped) == {"old", "new", "broken"}
    assert read_tips_by_key(stopped) == [(1, 1)]


@pytest.mark.parametrize("by_a_later_run", [False, True])
def test_purge_deletes_current_run_folders_and_lists_others_as_unused(
    stopped, by_a_later_run
):
    recovery.purge_merged_batches(
        Warehouse(stopped.namespace) if by_a_later_run else stopped
    )
    table = stopped.staging.table
    remaining_folders = list(Path(urlparse(table.location).path).glob("*/batch=done"))
    assert len(remaining_folders) == by_a_later_run
    assert [
        Path(urlparse(f).path) for f in table.unused_folders(timedelta(0))
    ] == remaining_folders
