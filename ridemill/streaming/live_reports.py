"""Report tables that are updated incrementally after each micro-batch.

Each batch is read once, and only its partial aggregates are added to the report's running sums.
Reports that deduplicate trips also store every trip's key in a date-partitioned table, and each
batch is compared only against the partitions for its own dates. If a report is missing from the
catalog at startup, it is republished from the running sums.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType

from ridemill.functions.clock import hours_since_epoch, hour_start
from ridemill.functions.rules import is_tipped
from ridemill.operators.cleaning import clean_trips, valid_trips
from ridemill.operators.grouping import tally
from ridemill.operators.layout import (
    filter_days_with_partitions,
    pickup_date_predicate,
    row_count_and_days_aggs,
)
from ridemill.operators.lineage import (
    checkpoint,
    checkpoint_and_aggregate,
    sum_variable_bytes,
)
from ridemill.operators.merging import (
    TRIP_IDENTITY,
    distinct_trips,
    find_candidate_matches,
    filter_new_trips,
)
from ridemill.quality.deliveries import rejection_counts
from ridemill.reports.rankings import ROUTE_ADDITIVE_METRICS, top_routes
from ridemill.schemas import LICENSE, ROUTE, build_schema
from ridemill.sources.catalog import AppendOnlyTable, PublishedTable
from ridemill.sources.files import join_path
from ridemill.streaming.files import ORIGIN, Schedule, read_batch
from ridemill.streaming.sums import RunningSums

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ReportSpec:
    """Definition of an incremental report.

    `tally` computes additive aggregates per `keys`; `finish` builds the report from their sums.
    """

    keys: Sequence[str]
    tally: Transform
    finish: Transform = lambda df: df

    def resume(
        self, df: DataFrame, state_dir: str, table: PublishedTable
    ) -> RunningSums:
        """Restore the running sums from `state_dir`, rebuilding the report table if missing."""
        sums = RunningSums(state_dir, self.tally(df), self.keys)
        step, totals_df = sums.latest()
        if step >= 0 and not table.exists():
            table.publish(self.finish(totals_df))
        table.create(self.finish(totals_df).schema)
        return sums


def _start_report_stream(
    stream_df: DataFrame, report: ReportSpec, table: PublishedTable, config: Schedule
) -> StreamingQuery:
    """Start a report stream that counts every row, using batch ids as running-sum steps."""
    sums = report.resume(stream_df, join_path(config.checkpoint, "sums"), table)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not batch_df.isEmpty():
            batch_totals_df = read_batch(
                batch_df, lambda df: checkpoint(report.tally(df))
            )
            table.publish(report.finish(sums.add(batch_id, batch_totals_df)))

    return config.start(stream_df, process_batch)


def _start_deduplicated_report_stream(
    raw_df: DataFrame,
    clean: Transform,
    report: ReportSpec,
    table: PublishedTable,
    config: Schedule,
) -> StreamingQuery:
    """Start a report stream that deduplicates trips within and across batches.

    New trips are stored with the next running-sum step, then all trips stored with that step are
    aggregated. Replays are therefore idempotent: they complete an unfinished step or add nothing.
    """
    trips_df = clean(raw_df)
    schema = build_schema(*trips_df.schema, step=LongType())
    seen_table = AppendOnlyTable(
        table.namespace, f"{table.name}_seen", schema, "pickup_date"
    )
    seen_table.create()
    sums = report.resume(trips_df, f"{table.location}_sums", table)

    def clean_and_checkpoint(df: DataFrame) -> tuple[DataFrame, list]:
        return checkpoint_and_aggregate(
            clean(df), *row_count_and_days_aggs(), sum_variable_bytes(trips_df)
        )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        incoming_df, (row_count, days, license_bytes) = read_batch(
            batch_df, clean_and_checkpoint
        )
        if row_count:
            step = sums.latest()[0] + 1
            existing_days = filter_days_with_partitions(
                days, seen_table.recover_partitions()
            )
            candidates_df = find_candidate_matches(
                incoming_df, seen_table.read(), row_count, existing_days, license_bytes
            )
            new_trips_df = filter_new_trips(distinct_trips(incoming_df), candidates_df)
            seen_table.append(new_trips_df.withColumn("step", F.lit(step)))
            step_df = seen_table.read().filter(
                pickup_date_predicate(days) & (F.col("step") == step)
            )
            table.publish(report.finish(sums.add(step, report.tally(step_df))))

    return config.start(raw_df, process_batch)


def stream_daily_metrics(
    raw_df: DataFrame, table: PublishedTable, config: Schedule
) -> StreamingQuery:
    """Maintain daily metrics from a raw stream. Late-arriving trips update their pickup date."""
    avg_aliases = {
        "trip_duration_minutes": "avg_duration_min",
        "driver_pay": "avg_driver_pay",
        "tips": "avg_tip",
    }

    def clean(df: DataFrame) -> DataFrame:
        return clean_trips(df).select(*TRIP_IDENTITY, *avg_aliases)

    def aggregate_by_date(trips_df: DataFrame) -> DataFrame:
        # Storage limits have not been checked here, so summing amounts as cents could overflow.
        totals = (F.sum(name).alias(f"{name}_sum") for name in avg_aliases)
        counts = (F.count(name).alias(f"{name}_count") for name in avg_aliases)
        return trips_df.groupBy("pickup_date").agg(
            F.count("*").alias("trips"), *totals, *counts
        )

    def compute_averages(totals_df: DataFrame) -> DataFrame:
        averages = (
            F.try_divide(f"{name}_sum", f"{name}_count").alias(alias)
            for name, alias in avg_aliases.items()
        )
        return totals_df.select("pickup_date", "trips", *averages)

    report = ReportSpec(["pickup_date"], aggregate_by_date, compute_averages)
    return _start_deduplicated_report_stream(raw_df, clean, report, table, config)


def stream_zone_demand(
    raw_df: DataFrame, table: PublishedTable, config: Schedule
) -> StreamingQuery:
    """Maintain total and tipped trip counts per pickup zone and hour from a raw stream."""

    def clean(df: DataFrame) -> DataFrame:
        tipped = is_tipped().alias("tipped")
        return valid_trips(df).select(*TRIP_IDENTITY, "pu_location_id", tipped)

    def aggregate_by_zone_and_hour(trips_df: DataFrame) -> DataFrame:
        hour = hours_since_epoch(F.col("pickup_datetime")).alias("hour")
        counts_df = trips_df.groupBy("pickup_date", "pu_location_id", hour).agg(
            F.count("*").alias("trips"), F.count_if("tipped").alias("tipped_trips")
        )
        hourly_df = counts_df.withColumn("hour", hour_start(F.col("hour")))
        return hourly_df.withColumnRenamed("hour", "hour_start")

    report = ReportSpec(
        ["pickup_date", "pu_location_id", "hour_start"], aggregate_by_zone_and_hour
    )
    return _start_deduplicated_report_stream(raw_df, clean, report, table, config)


def stream_top_routes(
    fact_df: DataFrame, table: PublishedTable, config: Schedule
) -> StreamingQuery:
    """Maintain the busiest routes from a stream of fact rows. Running sums cover all routes."""
    report = ReportSpec(
        ROUTE, partial(tally, keys=ROUTE, names=ROUTE_ADDITIVE_METRICS), top_routes
    )
    required = {*ROUTE, "trip_miles", "trip_duration_minutes", "driver_pay", *ORIGIN}
    return _start_report_stream(
        fact_df.drop(*set(fact_df.columns) - required), report, table, config
    )


def stream_quality_monitor(
    raw_df: DataFrame, table: PublishedTable, config: Schedule
) -> StreamingQuery:
    """Maintain raw row counts per operator, broken down by the cleaning rule violated."""
    return _start_report_stream(
        raw_df, ReportSpec([LICENSE], rejection_counts), table, config
    )
