import os
import time
from datetime import timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ridemill.errors import LockError, SettingsError
from ridemill.plans.load import load_batch
from ridemill.session import run_concurrently
from ridemill.sources import scratch
from ridemill.sources.catalog import Namespace, PublishedTable, ReplaceableTable
from ridemill.sources.locks import WriterLock
from ridemill.sources.stores import Stores
from ridemill.sources.warehouse import Warehouse
from tests.rows import create_fact_df, fact_trip, create_df, raw_trips, values


def test_lock_enforces_mutual_exclusion(spark, tmp_path):
    events = []

    def write() -> None:
        with WriterLock(spark, str(tmp_path)):
            events.append("enter")
            time.sleep(0.05)
            events.append("leave")

    run_concurrently(spark, [write] * 6)
    assert events == ["enter", "leave"] * 6
    assert not list(tmp_path.iterdir())


def test_active_lock_holder_renews_lease(spark, tmp_path):
    competing_lock = WriterLock(
        spark, str(tmp_path), lease_seconds=2, patience_seconds=3
    )
    with WriterLock(spark, str(tmp_path), lease_seconds=2):
        with pytest.raises(LockError, match="Another writer"), competing_lock:
            pass


def test_stale_lock_file_is_ignored_but_not_deleted(spark, tmp_path):
    lock_file = tmp_path / "crashed"
    lock_file.touch()
    os.utime(lock_file, (0, time.time() - 3600))
    with WriterLock(spark, str(tmp_path), patience_seconds=0):
        pass
    assert list(tmp_path.iterdir()) == [lock_file]


def test_expired_lease_raises_lock_error(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(WriterLock, "_keep_renewing", lambda lock: None)
    with pytest.raises(LockError, match="lapsed"), WriterLock(
        spark, str(tmp_path), 0.1
    ):
        time.sleep(0.2)


def test_failed_publish_preserves_previous_version(spark, namespace):
    table = PublishedTable(namespace, "report")
    table.publish(spark.range(1))
    with pytest.raises(PySparkException):
        table.publish(spark.range(5).filter(F.raise_error("made to fail").isNull()))
    with pytest.raises(SettingsError, match="other columns"):
        table.publish(spark.range(5).toDF("other"))
    assert values(table.read()) == [0]


def test_publish_deletes_only_superseded_versions_from_current_run(spark, namespace):
    PublishedTable(namespace, "report").publish(spark.range(1))
    folder = Path(urlparse(namespace.location).path) / "report"
    (previous_run_version,) = folder.iterdir()
    table = PublishedTable(namespace, "report")
    for _ in range(table.VERSIONS_KEPT + 2):
        table.publish(table.read().withColumn("id", F.col("id") + 1))
    assert values(table.read()) == [table.VERSIONS_KEPT + 2]
    assert (
        previous_run_version.exists()
        and len(list(folder.iterdir())) == table.VERSIONS_KEPT + 1
    )


def test_replacing_and_dropping_partitions_preserves_previous_run_files(
    spark, namespace
):
    def make_df(*ids: int):
        return spark.createDataFrame(
            [(n, f"part {n % 10}:") for n in ids], "id int, part string"
        )

    def open_table() -> ReplaceableTable:
        return ReplaceableTable(namespace, "parts", make_df().schema, "part")

    open_table().create()
    open_table().replace_partitions(make_df(1, 2, 3))
    previous_run_files = set(Path(urlparse(namespace.location).path).rglob("*.parquet"))

    table = open_table()
    assert table.replace_partitions(make_df(11, 14)) == {"part 1:", "part 4:"}
    table.drop_partitions(["part 2:"])
    assert sorted(values(table.read(), "id")) == [3, 11, 14]
    unused_folders = [
        Path(folder).name for folder in table.unused_folders(timedelta(0))
    ]
    assert unused_folders == ["part=part 1%3A", "part=part 2%3A"]

    table.drop_partitions(["part 3:"])
    assert [len(table.unused_folders(timedelta(days))) for days in (0, 1)] == [1, 0]
    assert all(file.exists() for file in previous_run_files)


def test_new_catalog_entry_discovers_existing_data(spark, warehouse):
    warehouse.fact.append(create_fact_df(spark, [fact_trip()]))
    new_warehouse = Warehouse(
        Namespace(spark, scratch.new_scratch_name(), warehouse.namespace.location)
    )
    new_warehouse.create_tables()
    assert new_warehouse.fact.read().count() == 1


def test_snapshot_is_isolated_from_later_loads(spark, warehouse):
    assert warehouse.fact.snapshot().isEmpty()
    warehouse.fact.append(create_fact_df(spark, [fact_trip()]))
    snapshot_df = warehouse.fact.snapshot()
    warehouse.fact.append(create_fact_df(spark, [fact_trip()]))
    assert (snapshot_df.count(), warehouse.fact.read().count()) == (1, 2)


def test_table_location_supports_special_characters(spark, tmp_path):
    folder = tmp_path / "it's 100% füll"
    warehouse = Warehouse(
        Namespace(spark, scratch.new_scratch_name(), str(folder)), "Facts", "Waiting"
    )
    warehouse.create_tables()
    delivery_df = create_df(spark, raw_trips(2))
    assert [load_batch(warehouse, delivery_df).rows_inserted for _ in range(2)] == [
        2,
        0,
    ]
    report = PublishedTable(warehouse.namespace, "copy")
    for _ in range(2):
        report.publish(warehouse.fact.snapshot())
        assert report.read().count() == 2
    assert list(tmp_path.iterdir()) == [folder]


@pytest.mark.parametrize("name", ["", "a.b", "a`; DROP TABLE b", "../a", "_locks"])
def test_namespace_rejects_invalid_identifiers(spark, name):
    with pytest.raises(SettingsError):
        Namespace(spark, name)


def test_scratch_path_uses_configured_shared_folder(spark, set_conf):
    set_conf("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    set_conf(scratch.SHARED_FOLDER_SETTING, "hdfs://cluster/shared")
    assert scratch.new_scratch_path(spark).startswith("hdfs://cluster/shared/")


def test_cluster_does_not_fall_back_to_local_folder(spark, set_conf, monkeypatch):
    set_conf("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    set_conf(scratch.SHARED_FOLDER_SETTING, "")
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(SettingsError, match=scratch.SHARED_FOLDER_SETTING):
        scratch.get_shared_folder(spark)


def test_s3_filesystem_uses_session_endpoint_and_credentials(
    spark, set_conf, monkeypatch
):
    # The endpoint and secret key are dummy test values.
    set_conf("fs.s3a.endpoint", "store.invalid")
    set_conf("fs.s3a.secret.key", "made-up")
    monkeypatch.setattr("pyarrow.fs.S3FileSystem", dict, raising=False)
    options, path = Stores.of(spark).locate("s3a://bucket/a b")
    assert options == {"endpoint_override": "store.invalid", "secret_key": "made-up"}
    assert path == "bucket/a b" and "made-up" not in repr(Stores.of(spark))
