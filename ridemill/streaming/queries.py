"""Named streaming jobs over a data directory.

Each job streams the directory's files until all are processed, keeps its tables and checkpoints in
the shared scratch directory, and returns what it stored.
"""

from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridemill.operators.grouping import count_trips, summarise, tally
from ridemill.operators.lineage import checkpoint
from ridemill.plans.load import COUNTER_COLUMNS
from ridemill.schemas import DELIVERY_SCHEMA, FACT_SCHEMA
from ridemill.sources import dataset
from ridemill.sources.catalog import PublishedTable
from ridemill.sources.dataset import FIRST_DELIVERY, SECOND_DELIVERY
from ridemill.sources.literals import create_small_df
from ridemill.sources.scratch import new_scratch_path, create_scratch_namespace
from ridemill.sources.warehouse import create_scratch_warehouse
from ridemill.streaming import live_reports
from ridemill.streaming.files import Schedule, land_delivery, watch_folder
from ridemill.streaming.load import stream_load


def _read_stream(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    schema: StructType = DELIVERY_SCHEMA,
) -> DataFrame:
    return watch_folder(
        spark, data_dir, schema, only=[dataset.file_name(name) for name in names]
    )


def _run_report_to_completion(
    job: Callable[[DataFrame, PublishedTable, Schedule], StreamingQuery],
    stream_df: DataFrame,
) -> DataFrame:
    spark = stream_df.sparkSession
    table = PublishedTable(create_scratch_namespace(spark), "live_report")
    job(stream_df, table, Schedule(new_scratch_path(spark))).awaitTermination()
    return table.read()


def stream_load_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream a delivery into an empty fact table and return that table."""
    warehouse = create_scratch_warehouse(spark)
    config = Schedule(new_scratch_path(spark))
    stream_load(
        _read_stream(spark, data_dir, FIRST_DELIVERY), warehouse, config
    ).awaitTermination()
    return warehouse.fact.read()


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream two overlapping deliveries sequentially and return each batch's counters."""
    warehouse = create_scratch_warehouse(spark)
    reports = []
    for name in (FIRST_DELIVERY, SECOND_DELIVERY):
        delivery_df = _read_stream(spark, data_dir, name)
        config = Schedule(new_scratch_path(spark))
        stream_load(delivery_df, warehouse, config, reports.append).awaitTermination()
    rows = (
        {"batch_no": batch_no, **asdict(report)}
        for batch_no, report in enumerate(reports, 1)
    )
    return create_small_df(spark, rows, f"batch_no int, {COUNTER_COLUMNS}")


def stream_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fact table by date before and after a restart that loads a second delivery."""
    warehouse = create_scratch_warehouse(spark)
    config = Schedule(new_scratch_path(spark))
    landing_dir = new_scratch_path(spark)

    def ingest_delivery(name: str) -> datetime:
        land_delivery(dataset.load_delivery(spark, data_dir, name), landing_dir)
        stream_df = watch_folder(spark, landing_dir)
        started_at = datetime.now()
        stream_load(
            stream_df, warehouse, config, load_time=started_at
        ).awaitTermination()
        return started_at

    first_load_time = F.lit(ingest_delivery(FIRST_DELIVERY).isoformat()).cast(
        "timestamp_ntz"
    )
    ingest_delivery(SECOND_DELIVERY)
    # Rows keep their original ingestion time, so one scan gives the table state after each run.
    metrics = ["trips", "total_driver_pay"]
    by_run_df = checkpoint(
        tally(warehouse.fact.snapshot(), ["pickup_date", "ingested_at"], metrics)
    )
    first_run_df = by_run_df.filter(F.col("ingested_at") == first_load_time)
    before_df = count_trips(first_run_df, "pickup_date").toDF("pickup_date", "before")
    after_df = summarise(by_run_df, ["pickup_date"], metrics)
    trips_before = F.coalesce("before", F.lit(0))
    return after_df.join(before_df, "pickup_date", "left").select(
        "pickup_date",
        trips_before.alias("trips_before"),
        (F.col("trips") - trips_before).alias("trips_added"),
        "total_driver_pay",
    )


def stream_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily metrics for two overlapping deliveries read as one stream."""
    deliveries_df = _read_stream(spark, data_dir, FIRST_DELIVERY, SECOND_DELIVERY)
    return _run_report_to_completion(live_reports.stream_daily_metrics, deliveries_df)


def stream_zone_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and tipped trips per pickup zone and hourly window in a raw stream."""
    deliveries_df = _read_stream(spark, data_dir, FIRST_DELIVERY)
    counts_df = _run_report_to_completion(
        live_reports.stream_zone_demand, deliveries_df
    )
    zone_id_as_source_type = F.col("pu_location_id").cast("int")
    return counts_df.select(
        zone_id_as_source_type, "hour_start", "trips", "tipped_trips"
    )


def stream_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the fact table as a stream and return the twenty busiest routes."""
    fact_df = _read_stream(spark, data_dir, dataset.FACT, schema=FACT_SCHEMA)
    return _run_report_to_completion(live_reports.stream_top_routes, fact_df)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in a raw stream that fail cleaning, by operator and rejection reason."""
    deliveries_df = _read_stream(spark, data_dir, FIRST_DELIVERY)
    return _run_report_to_completion(live_reports.stream_quality_monitor, deliveries_df)
