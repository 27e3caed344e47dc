"""Optimise the fact table's layout for queries by pickup date, pickup zone and dropoff zone.

Parquet has no secondary indexes, so reads rely on the layout: date filters prune partitions, and
sorting files by route lets zone filters skip most pages.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridemill.errors import SettingsError
from ridemill.functions.measures import figures_of_tallies, build_base_aggregates
from ridemill.operators.grouping import tally
from ridemill.operators.layout import (
    pickup_date_predicate,
    pickup_days,
    repartition_by_file_size,
)
from ridemill.operators.lineage import checkpoint, checkpoint_and_aggregate
from ridemill.schemas import ROUTE
from ridemill.sources.catalog import Namespace
from ridemill.sources.warehouse import FactTable

# Compact a date partition once it has more than this many files below this size.
MAX_SMALL_FILES = 4
SMALL_FILE_BYTES = 32 << 20

FILE_BYTES = 128 << 20

# Estimated size of a fact row in a large Parquet file, used to size output files before writing.
BYTES_PER_ROW = 32


def write_clustered(trips: DataFrame, namespace: Namespace, name: str) -> FactTable:
    """Write fact rows, unchanged, to a new table partitioned by date with files sorted by route.

    This also compacts the small files created by repeated loads of late-arriving trips.
    """
    table = FactTable(namespace, name)
    with table.lock():
        table.create()
        if table.partition_values():
            raise SettingsError(
                f"Table {table.full_name} already has rows; choose a new name"
            )
        table.append(trips)
    return table


def append_by_ingest_date(table: FactTable, trips: DataFrame) -> None:
    """Append fact rows in one job, with the file layout of one load per `ingested_at` date."""
    with_ingest_date = trips.withColumn("night", F.col("ingested_at").cast("date"))
    estimated_bytes = (F.count("*") * BYTES_PER_ROW).alias("bytes")
    group_sizes = with_ingest_date.groupBy("pickup_date", "night").agg(estimated_bytes)
    with table.lock():
        table.append(
            repartition_by_file_size(with_ingest_date, group_sizes, FILE_BYTES),
            as_arranged=True,
        )


def describe_files(
    fact: DataFrame, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Return the number of `files` and `small_files` and the total `bytes` per date partition."""
    file_size = F.col("file_size")
    files = fact.select(
        "pickup_date", "_metadata.file_path", "_metadata.file_size"
    ).distinct()
    return files.groupBy("pickup_date").agg(
        F.count("*").alias("files"),
        F.count_if(file_size < small_file_bytes).alias("small_files"),
        F.sum(file_size).alias("bytes"),
    )


def _collect_dates_where(condition: Column) -> tuple[Column, Column]:
    """Build aggregates collecting matching rows' dates as epoch days and as partition values."""
    date = F.when(condition, F.col("pickup_date"))
    return F.collect_set(F.unix_date(date)), F.collect_set(date.cast("string"))


def compact_dates(
    table: FactTable,
    max_small_files: int = MAX_SMALL_FILES,
    small_file_bytes: int = SMALL_FILE_BYTES,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Compact only the date partitions where late-arriving data has left too many small files.

    Returns each date with its `files_before` and a `compacted` flag. Each partition is rewritten
    as one file, or one per `file_bytes`, and swapped atomically, so a failure changes no rows.
    """
    table.require()
    with table.lock():
        table.recover_partitions()
        fact, compacted = table.read(), F.col("compacted")
        file_stats = describe_files(fact, small_file_bytes)
        file_stats = file_stats.withColumn(
            "compacted", F.col("small_files") > max_small_files
        )
        file_stats, (days, partition_values) = checkpoint_and_aggregate(
            file_stats, *_collect_dates_where(compacted)
        )
        if days:
            sizes = file_stats.filter(compacted).select("pickup_date", "bytes")
            rows = repartition_by_file_size(
                fact.filter(pickup_date_predicate(days)), sizes, file_bytes
            )
            table.rewrite_partitions(partition_values, rows)
    return file_stats.select(
        "pickup_date", F.col("files").alias("files_before"), compacted
    )


def roll_back_loads(table: FactTable, start: datetime, end: datetime) -> DataFrame:
    """Delete the rows ingested from `start` (inclusive) to `end` (exclusive), on any pickup date.

    Reloading never overwrites a row, so use this to roll back a bad load. Only the affected
    partitions are rewritten, each atomically; rerun after a failure. Returns the affected dates
    with the `trips` and `total_driver_pay` removed from each.
    """
    table.require()
    start_ts, end_ts = (
        F.lit(time.isoformat()).cast("timestamp_ntz") for time in (start, end)
    )
    in_window = (F.col("ingested_at") >= start_ts) & (F.col("ingested_at") < end_ts)
    with table.lock():
        table.recover_partitions()
        fact = table.read()
        removed = tally(
            fact.filter(in_window), ["pickup_date"], ["trips", "total_driver_pay"]
        )
        removed, (days, partition_values) = checkpoint_and_aggregate(
            removed, *_collect_dates_where(F.lit(True))
        )
        if days:
            table.rewrite_partitions(
                partition_values,
                table.arrange(fact.filter(pickup_date_predicate(days) & ~in_window)),
            )
    return removed


def _count_unordered_rows(rows: DataFrame) -> DataFrame:
    route = F.struct(*ROUTE)
    previous_route = F.lag(route).over(Window.partitionBy("file").orderBy("position"))
    flagged = rows.select("pickup_date", (route < previous_route).alias("backwards"))
    return flagged.groupBy("pickup_date").agg(
        F.count_if("backwards").alias("unordered_rows")
    )


def describe_layout(fact: DataFrame) -> DataFrame:
    """Return trip statistics, file count and out-of-order row count per fact table partition.

    A file is sorted if and only if each route starts after the previous route ends, so the check
    needs just one aggregated row per file and route. Only the dates that fail this check are
    compared row by row.
    """
    rows = fact.withColumns(
        {"file": F.col("_metadata.file_path"), "position": F.col("_metadata.row_index")}
    )
    route_ranges = rows.groupBy("pickup_date", "file", *ROUTE).agg(
        F.min("position").alias("starts"),
        F.max("position").alias("ends"),
        F.min("trip_key").alias("min_trip_key"),
        F.max("trip_key").alias("max_trip_key"),
        *build_base_aggregates("trips", "total_driver_pay"),
    )
    previous_end = F.lag("ends", default=-1).over(
        Window.partitionBy("file").orderBy(*ROUTE)
    )
    per_date = (
        route_ranges.withColumn("follows", F.col("starts") > previous_end)
        .groupBy("pickup_date")
        .agg(
            *figures_of_tallies("trips"),
            F.count_distinct(*ROUTE).alias("routes"),
            F.min("min_trip_key").alias("min_trip_key"),
            F.max("max_trip_key").alias("max_trip_key"),
            *figures_of_tallies("total_driver_pay"),
            F.count_if(F.col("starts") == 0).alias("file_count"),
            F.bool_and("follows").alias("sorted"),
        )
    )
    date_stats = checkpoint(per_date)
    (unsorted_days,) = date_stats.filter(~F.col("sorted")).agg(pickup_days()).first()
    unordered = _count_unordered_rows(rows.filter(pickup_date_predicate(unsorted_days)))
    return (
        date_stats.drop("sorted")
        .join(unordered, "pickup_date", "left")
        .fillna({"unordered_rows": 0})
    )
