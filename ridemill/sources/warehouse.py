"""The staging table and the append-only fact table that loads write to."""

import hashlib
import re
from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ridemill.operators.layout import cluster_by_date_and_route
from ridemill.schemas import FACT_SCHEMA, STAGING_SCHEMA, build_schema
from ridemill.sources.catalog import AppendOnlyTable, Namespace, ReplaceableTable
from ridemill.sources.files import OwnPath, escape_glob
from ridemill.sources.scratch import create_scratch_namespace

DEFAULT_NAMESPACE = "rides"
DEFAULT_FACT_TABLE = "fact_trips"
DEFAULT_STAGING_TABLE = "staged_trips"


def _time_or_now(time: datetime | None) -> Column:
    return (
        F.localtimestamp()
        if time is None
        else F.lit(time.isoformat()).cast("timestamp_ntz")
    )


class FactTable(AppendOnlyTable):
    """Trip fact table, partitioned by pickup date and sorted by route within files."""

    def __init__(self, namespace: Namespace, name: str = DEFAULT_FACT_TABLE):
        super().__init__(namespace, name, FACT_SCHEMA, "pickup_date")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Cluster rows by date and route so that every write preserves the table's layout."""
        return cluster_by_date_and_route(df)

    def insert(self, new_trips_df: DataFrame, load_time: datetime | None = None) -> int:
        """Append trips known to be new, setting `ingested_at` to the load time."""
        return self.append(
            new_trips_df.withColumn("ingested_at", _time_or_now(load_time))
        )

    def snapshot(self) -> DataFrame:
        """Return a point-in-time snapshot of the table that is unaffected by later loads.

        Files are listed once, under the writer lock. No job deletes them, so the list stays valid.
        """
        self.require()
        with self.lock():
            paths_by_base = defaultdict(list)
            if self._has_versions():
                for folder in self.folders_in_use():
                    paths_by_base[folder.rpartition("/")[0]].append(escape_glob(folder))
            else:
                paths_by_base[self.location].append(self.location)
            dfs = [
                self.spark.read.schema(FACT_SCHEMA)
                .option("basePath", base_path)
                .parquet(*paths)
                for base_path, paths in paths_by_base.items()
            ]
        return reduce(DataFrame.union, dfs or [self.read().limit(0)]).select(
            *FACT_SCHEMA.names
        )


class StagingTable:
    """Batches waiting to be merged into the fact table, with one partition per batch.

    A path-safe batch id, such as a UUID, is used as the partition value and need not be stored in
    each row. Any other id is hashed with SHA-256 so that it never appears in a path.
    """

    PLAIN_ID = "[a-z0-9_-]{1,40}"

    def __init__(self, namespace: Namespace, name: str = DEFAULT_STAGING_TABLE):
        schema = build_schema(*STAGING_SCHEMA, batch=StringType())
        self.table = ReplaceableTable(namespace, name, schema, "batch")

    def _partition_of(self, batch_id: str) -> str:
        if re.fullmatch(self.PLAIN_ID, batch_id):
            return batch_id
        return hashlib.sha256(batch_id.encode()).hexdigest()

    def read(self, batch_id: str | None = None) -> DataFrame:
        """Read one batch, or all batches if `batch_id` is None."""
        df = self.table.read()
        if batch_id is not None:
            df = df.filter(F.col("batch") == self._partition_of(batch_id))
        return df.withColumn(
            "load_batch_id", F.coalesce("load_batch_id", "batch")
        ).drop("batch")

    def lacks(self, batch_ids: Iterable[str]) -> list[str]:
        """Return the ids in `batch_ids` that are not staged."""
        staged = self.table.partition_values()
        return [
            batch_id
            for batch_id in batch_ids
            if self._partition_of(batch_id) not in staged
        ]

    def write_draft(
        self, df: DataFrame, batch_id: str, load_time: datetime | None
    ) -> OwnPath:
        """Write a batch's files, which stay invisible to readers until committed by `accept`."""
        draft_df = df.withColumn("loaded_at", _time_or_now(load_time))
        if self._partition_of(batch_id) != batch_id:
            draft_df = draft_df.withColumn("load_batch_id", F.lit(batch_id))
        return self.table.write_draft(draft_df)

    def write_drafts(
        self, df: DataFrame, load_time: datetime | None
    ) -> dict[str, OwnPath]:
        """Write one draft per batch in a single pass. Column `batch` must hold path-safe ids."""
        return self.table.write_partitions(
            df.withColumn("loaded_at", _time_or_now(load_time))
        )

    def accept(self, draft: OwnPath, batch_id: str) -> None:
        """Commit a complete draft to staging, replacing any previous attempt at the same batch."""
        self.table.attach({self._partition_of(batch_id): draft})

    def import_batches(self, staged_df: DataFrame) -> None:
        """Import externally staged rows, preserving their batch ids and timestamps."""
        batch_id = F.col("load_batch_id")
        path_safe_id = F.when(batch_id.rlike(rf"\A{self.PLAIN_ID}\z"), batch_id)
        partition_value = path_safe_id.otherwise(F.sha2(batch_id, 256))
        self.table.replace_partitions(staged_df.withColumn("batch", partition_value))

    def remove(self, batch_ids: Iterable[str]) -> None:
        """Drop the partitions of the given batches."""
        self.table.drop_partitions(map(self._partition_of, batch_ids))


class Warehouse:
    """A staging table and a fact table in one namespace."""

    def __init__(
        self,
        namespace: Namespace,
        fact_table: str = DEFAULT_FACT_TABLE,
        staging_table: str = DEFAULT_STAGING_TABLE,
    ):
        self.spark = namespace.spark
        self.namespace = namespace
        self.fact = FactTable(namespace, fact_table)
        self.staging = StagingTable(namespace, staging_table)

    def create_tables(self) -> None:
        """Create the namespace and both tables if they do not exist."""
        self.namespace.create()
        self.staging.table.create()
        self.fact.create()

    def require_tables(self) -> None:
        """Raise `MissingTableError` unless both tables exist."""
        self.fact.require()
        self.staging.table.require()


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse with empty tables in a new scratch namespace."""
    warehouse = Warehouse(create_scratch_namespace(spark))
    warehouse.create_tables()
    return warehouse
