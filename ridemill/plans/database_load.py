"""Load a delivery into the fact table of a relational database."""

import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import datetime
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from ridemill.errors import DatabaseError, SettingsError
from ridemill.operators.merging import count_key_collisions
from ridemill.plans.load import LoadReport, draft_batch, new_batch_id
from ridemill.plans.row_batches import ROWS_PER_BATCH
from ridemill.schemas import STORED_TRIP_SCHEMA
from ridemill.sources.database import Database, DatabaseSettings
from ridemill.sources.deliveries import read_with_schema
from ridemill.sources.files import OwnPath, absolute_path
from ridemill.sources.scratch import (
    is_local_mode,
    new_scratch_path,
    new_scratch_name,
    get_shared_folder,
)

log = logging.getLogger(__name__)

URL_SETTING = "spark.ridemill.database.url"
USER_SETTING = "spark.ridemill.database.user"
PASSWORD_SETTING = "spark.ridemill.database.password"


def create_embedded_database(spark: SparkSession) -> DatabaseSettings:
    """Return settings for a new embedded Derby database (bundled with Spark) for local testing.

    Derby runs in-process and opens no port, so separate executors cannot connect to it. Its files
    are written to the shared folder, which must therefore be on the local filesystem.
    """
    database_uri = urlparse(absolute_path(spark, new_scratch_path(spark)))
    if not is_local_mode(spark) or database_uri.scheme != "file":
        raise SettingsError(
            f"Set {URL_SETTING} to a database that all executors can reach"
        )
    if spark._jvm.java.util.TimeZone.getDefault().useDaylightTime():
        log.warning(
            "Derby shifts times that this JVM's time zone skips; use -Duser.timezone=UTC"
        )
    return DatabaseSettings(f"jdbc:derby:{database_uri.path};create=true")


def get_database_settings(spark: SparkSession) -> DatabaseSettings | None:
    """Return the database settings from the session config, or None if no URL is set."""
    url, user, password = (
        spark.conf.get(name, None)
        for name in (URL_SETTING, USER_SETTING, PASSWORD_SETTING)
    )
    return DatabaseSettings(url, user, password) if url else None


def create_scratch_database(spark: SparkSession) -> Database:
    """Create empty tables in a new schema of the configured database, or of an embedded one."""
    settings = get_database_settings(spark) or create_embedded_database(spark)
    database = Database(spark, replace(settings, schema=new_scratch_name()))
    database.create_tables()
    return database


@dataclass(frozen=True)
class MergedBatch:
    """One transaction of a database load: batch `number` (1-based) out of `count`."""

    batch_id: str
    number: int
    count: int
    rows_inserted: int


ConfirmCallback = Callable[[MergedBatch], None]


def _write_temp_copy(rows: DataFrame, rows_per_file: int = 0) -> OwnPath:
    temp_dir = OwnPath(
        rows.sparkSession, get_shared_folder(rows.sparkSession), "database-"
    )
    rows.write.option("maxRecordsPerFile", rows_per_file).parquet(temp_dir.path)
    return temp_dir


def _commit_batch(
    database: Database,
    rows: DataFrame,
    batch: MergedBatch,
    load_time: datetime | None,
    before_commit: ConfirmCallback,
) -> int:
    try:
        database.stage(rows, batch.batch_id, load_time)
        rows_inserted = database.merge(
            batch.batch_id, lambda n: before_commit(replace(batch, rows_inserted=n))
        )
    except Exception:
        with suppress(DatabaseError):
            database.discard(batch.batch_id)
        raise
    log.info(
        "Committed batch %d of %d: inserted %d",
        batch.number,
        batch.count,
        rows_inserted,
    )
    return rows_inserted


def copy_into_database(
    database: Database,
    trips: DataFrame,
    load_time: datetime | None = None,
    rows_per_batch: int = ROWS_PER_BATCH,
    before_commit: ConfirmCallback = lambda batch: None,
) -> int:
    """Insert trips with new keys in batches and return the number of rows inserted.

    `trips` must already have the storage types. The database is the bottleneck, so Spark first
    deduplicates at full parallelism and writes small files sorted by key. Each batch has one file
    per connection and commits independently, so a failure rolls back only that batch.

    `before_commit` is called for each batch and can abort its commit by raising. If `load_time` is
    omitted, the trips keep their own `ingested_at`.
    """
    if rows_per_batch < 1:
        raise SettingsError("A batch needs at least one row")
    files_per_batch = min(database.settings.connections, rows_per_batch)
    deduplicated = trips.dropDuplicates(["trip_key"]).sortWithinPartitions("trip_key")
    with _write_temp_copy(deduplicated, rows_per_batch // files_per_batch) as temp_dir:
        files = [
            file.path for file in temp_dir.entries() if file.name.endswith(".parquet")
        ]
        offsets, rows_inserted = range(0, len(files), files_per_batch), 0
        for batch_number, offset in enumerate(offsets, 1):
            rows = database.spark.read.schema(trips.schema).parquet(
                *files[offset : offset + files_per_batch]
            )
            batch = MergedBatch(new_batch_id(), batch_number, len(offsets), 0)
            rows_inserted += _commit_batch(
                database, rows, batch, load_time, before_commit
            )
    return rows_inserted


def load_into_database(
    database: Database,
    delivery: DataFrame,
    load_time: datetime | None = None,
    rows_per_batch: int = ROWS_PER_BATCH,
    before_commit: ConfirmCallback = lambda batch: None,
) -> LoadReport:
    """Clean raw rows in one pass and load them with `copy_into_database`.

    A rerun inserts only the missing rows. If the delivery violates a constraint, nothing is written
    to the database. The primary key allows one row per key, so only one trip is stored when keys
    collide.
    """
    database.require_tables()
    batch, draft = draft_batch(delivery, new_batch_id(), _write_temp_copy)
    with draft:
        trips = read_with_schema(database.spark, draft.path, STORED_TRIP_SCHEMA)
        load_time = load_time or datetime.now()
        rows_inserted = copy_into_database(
            database, trips, load_time, rows_per_batch, before_commit
        )
        collisions = count_key_collisions(trips).shared
    report = LoadReport(
        batch.batch_id, batch.rows_read, batch.rows_kept, rows_inserted, collisions
    )
    log.info("Loaded %s", report)
    return report
