"""Named load jobs over a data directory.

Each job runs in a new namespace in the shared directory, so the source tables are never modified,
and returns either the data it wrote or its run metrics.
"""

import math
from collections.abc import Mapping
from contextlib import suppress
from dataclasses import asdict
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridemill import cli
from ridemill.errors import ConstraintError
from ridemill.functions.hundredths import TOTAL_TYPE
from ridemill.functions.measures import build_base_aggregates
from ridemill.operators.cleaning import valid_trips
from ridemill.operators.grouping import count_trips
from ridemill.operators.lineage import checkpoint
from ridemill.plans import database_load, load, maintenance, quarantine, recovery
from ridemill.plans.current_rides import CurrentRidesTable, get_staged_versions
from ridemill.plans.resumable import ResumableLoad
from ridemill.quality.deliveries import reconcile
from ridemill.reports.metrics import daily_metrics, daily_totals
from ridemill.schemas import ROUTE
from ridemill.session import run_concurrently
from ridemill.sources import dataset
from ridemill.sources.catalog import Namespace
from ridemill.sources.dataset import (
    BARE_DELIVERY,
    FAULTY_DELIVERY,
    FIRST_DELIVERY,
    SECOND_DELIVERY,
    TEXT_DELIVERY,
)
from ridemill.sources.deliveries import number_rows
from ridemill.sources.literals import create_small_df
from ridemill.sources.scratch import (
    new_scratch_path,
    new_scratch_name,
    create_scratch_namespace,
)
from ridemill.sources.warehouse import Warehouse, create_scratch_warehouse

FIRST_LOAD_TIME = datetime(2026, 2, 1, 6)
SECOND_LOAD_TIME = datetime(2026, 2, 8, 6)
LEFTOVER_MERGE_TIME = datetime(2026, 1, 10, 6)
BAD_LOAD_WINDOW = datetime(2025, 12, 13), datetime(2025, 12, 14)

# Even a small delivery is split into this many batches.
MIN_BATCHES = 4


def _load_scratch_warehouse(spark: SparkSession, data_dir: str, name: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    load.load_delivery(warehouse, dataset.path(data_dir, name))
    return warehouse


def _copy_to_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    copy_fact = partial(warehouse.fact.append, dataset.fact(spark, data_dir))
    copy_staging = partial(
        warehouse.staging.import_batches, dataset.load_staged_trips(spark, data_dir)
    )
    run_concurrently(spark, [copy_fact, copy_staging])
    return warehouse


def _counters_by_source(
    spark: SparkSession, reports: Mapping[str, load.LoadReport]
) -> DataFrame:
    rows = ({"source": name, **asdict(report)} for name, report in reports.items())
    return create_small_df(spark, rows, f"source string, {load.COUNTER_COLUMNS}")


def load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery into an empty fact table and return that table."""
    return _load_scratch_warehouse(spark, data_dir, FIRST_DELIVERY).fact.read()


def load_text_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery whose columns are all strings and return the fact table."""
    return _load_scratch_warehouse(spark, data_dir, TEXT_DELIVERY).fact.read()


def load_bare_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery with the legacy schema (no tips or pay) and return the fact table."""
    return _load_scratch_warehouse(spark, data_dir, BARE_DELIVERY).fact.read()


def load_second_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two overlapping deliveries a week apart; resent trips keep their first load time."""
    warehouse = create_scratch_warehouse(spark)
    load.load_delivery(
        warehouse, dataset.path(data_dir, FIRST_DELIVERY), FIRST_LOAD_TIME
    )
    load.load_delivery(
        warehouse, dataset.path(data_dir, SECOND_DELIVERY), SECOND_LOAD_TIME
    )
    return warehouse.fact.read()


def run_pipeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the tables, load a delivery and return the counts of rows read, kept and inserted."""
    report = load.load_delivery(
        create_scratch_warehouse(spark), dataset.path(data_dir, FIRST_DELIVERY)
    )
    return _counters_by_source(spark, {FIRST_DELIVERY: report})


def load_rerun_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the `load` command twice; return each run's counters and resulting table row counts."""
    warehouse = Warehouse(Namespace(spark, new_scratch_name()))
    command = [
        "load",
        f"--source={dataset.path(data_dir, FIRST_DELIVERY)}",
        f"--namespace={warehouse.namespace.name}",
        f"--fact-table={warehouse.fact.name}",
        f"--staging-table={warehouse.staging.table.name}",
        f"--location={new_scratch_path(spark)}",
        "--create-tables",
    ]
    runs = []
    for run_no in (1, 2):
        (report,) = cli.run(spark, command)
        fact_rows = warehouse.fact.read().count()
        staged_rows = warehouse.staging.read().count()
        row_counts = {"fact_rows": fact_rows, "staged_rows": staged_rows}
        runs.append({"run_no": run_no, **asdict(report), **row_counts})
    schema = f"run_no int, {load.COUNTER_COLUMNS}, fact_rows long, staged_rows long"
    return create_small_df(spark, runs, schema)


def load_refuse_faulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try loading a valid and then an invalid delivery; return their violation and row counts."""
    warehouse = create_scratch_warehouse(spark)
    attempts = []
    for name in (FIRST_DELIVERY, FAULTY_DELIVERY):
        try:
            report = load.load_delivery(warehouse, dataset.path(data_dir, name))
            status, rows_kept, rows_inserted, violations = (
                "LOADED",
                report.rows_kept,
                report.rows_inserted,
                {},
            )
        except ConstraintError as error:
            status, rows_kept, rows_inserted, violations = (
                "FAILED",
                error.rows_kept,
                0,
                error.violations,
            )
        attempts.append(
            {
                "source": name,
                "rows_kept": rows_kept,
                "long_licenses": violations.get("license_length", 0),
                "bad_zones": violations.get("zone_range", 0),
                "bad_amounts": violations.get("amount_overflow", 0),
                "status": status,
                "rows_inserted": rows_inserted,
                "fact_rows": warehouse.fact.read().count(),
            }
        )
    return create_small_df(
        spark,
        attempts,
        "source string, rows_kept long, long_licenses long, bad_zones long, bad_amounts long, "
        "status string, rows_inserted long, fact_rows long",
    )


def load_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a two-batch load before the second merge, resume it and return the daily totals."""
    warehouse = create_scratch_warehouse(spark)
    path = dataset.path(data_dir, FIRST_DELIVERY)
    ResumableLoad(warehouse, path, FIRST_DELIVERY, batches=2).run(
        lambda index: index == 1
    )
    reopened = Warehouse(warehouse.namespace)
    ResumableLoad(reopened, path, FIRST_DELIVERY, batches=2).run()
    return daily_totals(reopened.fact.read())


def load_concurrent_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load two overlapping deliveries concurrently and return the daily totals."""
    warehouse = create_scratch_warehouse(spark)
    paths = [dataset.path(data_dir, name) for name in (FIRST_DELIVERY, SECOND_DELIVERY)]
    run_concurrently(
        spark, [partial(load.load_delivery, warehouse, path) for path in paths]
    )
    return daily_totals(warehouse.fact.read())


def load_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery into the session's database, or an embedded one; return the daily totals."""
    database = database_load.create_scratch_database(spark)
    database_load.load_into_database(database, dataset.load_delivery(spark, data_dir))
    return daily_totals(database.read_fact())


def backfill_mixed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a fact table from four deliveries with mixed schemas; return their counters."""
    names = (FIRST_DELIVERY, SECOND_DELIVERY, TEXT_DELIVERY, BARE_DELIVERY)
    paths = {name: dataset.path(data_dir, name) for name in names}
    return _counters_by_source(
        spark, load.backfill(create_scratch_warehouse(spark), paths)
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery, then reconcile its dropped, duplicate and stored row counts by date."""
    delivery = dataset.load_delivery(spark, data_dir)
    warehouse = create_scratch_warehouse(spark)
    load.load_batch(warehouse, delivery)
    return reconcile(delivery, warehouse.fact.read())


def quarantine_rejected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the first and faulty deliveries; return the quarantined rows with rejection reasons."""
    warehouse = create_scratch_warehouse(spark)
    deliveries = dataset.load_deliveries(
        spark, data_dir, FIRST_DELIVERY, FAULTY_DELIVERY
    )
    quarantine.load_with_quarantine(warehouse, deliveries)
    zone_casts = {name: F.col(name).cast("int") for name in ROUTE}
    rejected = quarantine.quarantine_table(warehouse).read().drop("delivered")
    return rejected.withColumns(zone_casts)


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of each storage constraint in the faulty delivery's cleaned rows."""
    trips = valid_trips(dataset.load_delivery(spark, data_dir, FAULTY_DELIVERY))
    return trips.agg(*load.constraint_audit_aggs())


def stage_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and stage a delivery under its own name without merging; return the staging table."""
    warehouse = create_scratch_warehouse(spark)
    load.stage_batch(
        warehouse,
        dataset.load_delivery(spark, data_dir),
        FIRST_DELIVERY,
        FIRST_LOAD_TIME,
    )
    return warehouse.staging.read()


def insert_new_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a delivery into a copy of the populated fact table and return the daily totals."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.fact.append(dataset.fact(spark, data_dir))
    load.load_delivery(warehouse, dataset.path(data_dir, FIRST_DELIVERY))
    return daily_totals(warehouse.fact.read())


def audit_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each leftover batch against the fact table's constraints and keys (read-only)."""
    return recovery.audit_batches(
        dataset.load_staged_trips(spark, data_dir), dataset.fact(spark, data_dir)
    )


def merge_staged_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the oldest valid leftover batch into a copy of the fact table; return that table."""
    warehouse = _copy_to_scratch_warehouse(spark, data_dir)
    batch_id = recovery.find_oldest_valid_batch(warehouse.staging.read())
    if batch_id is not None:
        recovery.merge_leftover_batch(warehouse, batch_id, LEFTOVER_MERGE_TIME)
    return warehouse.fact.read()


def recover_staged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover all leftover batches in a copy of the tables; return each batch's outcome."""
    warehouse = _copy_to_scratch_warehouse(spark, data_dir)
    outcomes = recovery.recover_batches(warehouse).drop("key_collisions")
    remaining = (
        warehouse.staging.read()
        .groupBy("load_batch_id")
        .agg(F.count("*").alias("rows_left"))
    )
    return outcomes.join(remaining, "load_batch_id", "left").fillna({"rows_left": 0})


def purge_merged_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge already merged batches from a copy of the staging table; return the remaining rows."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.staging.import_batches(dataset.load_staged_trips(spark, data_dir))
    recovery.purge_merged_batches(warehouse, dataset.fact(spark, data_dir))
    return warehouse.staging.read()


def cluster_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster a copy of the fact table by date and route, and describe its file layout by date."""
    trips = dataset.fact(spark, data_dir)
    table = maintenance.write_clustered(
        trips, create_scratch_namespace(spark), "clustered_trips"
    )
    return maintenance.describe_layout(table.read())


def compact_fact_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fact table as nightly loads would, compact it and return statistics by date."""
    table = create_scratch_warehouse(spark).fact
    maintenance.append_by_ingest_date(table, dataset.fact(spark, data_dir))
    compaction = maintenance.compact_dates(table)
    fact = table.read()
    date_stats = fact.groupBy("pickup_date").agg(
        F.count_if(F.col("_metadata.row_index") == 0).alias("files_after"),
        *build_base_aggregates("trips"),
        F.min("trip_key").alias("min_trip_key"),
        F.max("trip_key").alias("max_trip_key"),
        *build_base_aggregates("total_driver_pay"),
    )
    file_columns = "pickup_date", "files_before", "files_after", "compacted"
    return compaction.join(date_stats, "pickup_date").select(
        *file_columns, *date_stats.columns[2:]
    )


def undo_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back a nightly load in a fact table copy; return daily removed and remaining totals."""
    table = create_scratch_warehouse(spark).fact
    table.append(dataset.fact(spark, data_dir))
    removed = maintenance.roll_back_loads(table, *BAD_LOAD_WINDOW).alias("removed")
    latest = F.max("ingested_at").alias("latest_ingested_at")
    remaining = (
        table.read()
        .groupBy("pickup_date")
        .agg(*build_base_aggregates("trips", "total_driver_pay"), latest)
    )
    sides = ("removed", "left")
    zero_pay = F.lit(0).cast(TOTAL_TYPE)
    return removed.join(remaining.alias("left"), "pickup_date", "full").select(
        "pickup_date",
        *(F.coalesce(f"{s}.trips", F.lit(0)).alias(f"trips_{s}") for s in sides),
        *(
            F.coalesce(f"{s}.total_driver_pay", zero_pay).alias(f"driver_pay_{s}")
            for s in sides
        ),
        "latest_ingested_at",
    )


def upsert_corrected_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of current rides, upsert the staged corrections and return the table."""
    fact = dataset.fact(spark, data_dir)
    rides = CurrentRidesTable(create_scratch_namespace(spark))
    rides.build(fact)
    rides.upsert(get_staged_versions(dataset.load_staged_trips(spark, data_dir), fact))
    return rides.read()
