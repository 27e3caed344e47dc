"""Parquet tables in Spark's catalog.

Tables are never overwritten in place. A write either appends files or creates a new directory and
points the catalog at it. As a result, a failed job leaves the old data intact, active readers keep
their files, and new data can be derived from the old. All tables are external: a run deletes only
directories that it wrote itself, and `unused_folders` lists the remaining orphans.
"""

import re
import secrets
import time
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from datetime import timedelta
from functools import cached_property, partial
from itertools import pairwise
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemill.errors import MissingTableError, SettingsError
from ridemill.session import run_concurrently
from ridemill.sources import files
from ridemill.sources.files import OwnPath, join_path
from ridemill.sources.locks import WriterLock

MAX_ROWS_PER_FILE = 20_000_000

VERSION_PREFIX = "version-"


def validate_identifier(name: str) -> str:
    """Validate that `name` is safe to use in SQL statements and paths, and return it."""
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise SettingsError(
            f"{name!r} is not a valid name; use letters, digits and underscores"
        )
    return name


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _column_definitions(schema: StructType) -> str:
    return ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )


class Namespace:
    """A schema in the session's catalog; `location` defaults to Spark's warehouse directory."""

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = validate_identifier(name)
        self._requested_location = location

    def create(self) -> None:
        """Create the namespace if it does not exist."""
        statement = f"CREATE NAMESPACE IF NOT EXISTS `{self.name}`"
        if self._requested_location:
            path = files.absolute_path(self.spark, self._requested_location)
            statement += f" LOCATION {_quote_sql_literal(path)}"
        self.spark.sql(statement)

    @cached_property
    def location(self) -> str:
        """The namespace's directory, as registered in the catalog."""
        metadata = dict(self.spark.sql(f"DESCRIBE NAMESPACE `{self.name}`").collect())
        return unquote(metadata["Location"])

    def tables(self) -> list["Table"]:
        """List the non-temporary tables in the namespace."""
        rows = self.spark.sql(f"SHOW TABLES IN `{self.name}`").collect()
        return [Table(self, row.tableName) for row in rows if not row.isTemporary]


class Table:
    """A catalog table, stored under its own name in the namespace's directory."""

    def __init__(self, namespace: Namespace, name: str):
        self.spark = namespace.spark
        self.namespace = namespace
        self.name = validate_identifier(name).lower()
        self.full_name = f"`{namespace.name}`.`{self.name}`"

    @property
    def location(self) -> str:
        """The table's root directory."""
        return join_path(self.namespace.location, self.name)

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.full_name)

    def require(self) -> None:
        """Raise `MissingTableError` if the table does not exist."""
        if not self.exists():
            raise MissingTableError(
                f"Table {self.namespace.name}.{self.name} does not exist"
            )

    def read(self) -> DataFrame:
        """Refresh and read the table, so that writes from other sessions are visible."""
        self.require()
        self.spark.catalog.refreshTable(self.full_name)
        return self.spark.table(self.full_name)

    def lock(self) -> WriterLock:
        """Return a context manager for this table's exclusive, advisory write lock."""
        return WriterLock(
            self.spark, join_path(self.namespace.location, "_locks", self.name)
        )

    def create_view(self, name: str, struct_column: str) -> None:
        """Create a view that flattens `struct_column`, skipping rows where it is null."""
        column = validate_identifier(struct_column)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS `{self.namespace.name}`.`{validate_identifier(name)}` AS "
            f"SELECT `{column}`.* FROM {self.full_name} WHERE `{column}` IS NOT NULL"
        )

    def folders_in_use(self) -> set[str]:
        """Return the parent directories of the table's current data files."""
        return {unquote(file).rpartition("/")[0] for file in self.read().inputFiles()}

    def unused_folders(self, min_age: timedelta) -> list[str]:
        """List superseded or orphaned version and partition directories.

        Directories newer than `min_age` are skipped, as they may belong to a running job.
        """
        if not self._has_versions():
            return []
        in_use = {
            pair for path in self.folders_in_use() for pair in pairwise(path.split("/"))
        }
        cutoff = time.time() - min_age.total_seconds()

        def find_unused(parent: str) -> Iterator[str]:
            for name, mtime in sorted(
                files.modification_times(self.spark, parent).items()
            ):
                is_version = name.startswith(VERSION_PREFIX)
                if (parent.rpartition("/")[2], name) in in_use:
                    if is_version:
                        yield from find_unused(join_path(parent, name))
                elif (is_version or "=" in name) and mtime <= cutoff:
                    yield join_path(parent, name)

        return list(find_unused(self.location))

    def _has_versions(self) -> bool:
        return files.count_entries(self.spark, self.location, VERSION_PREFIX) > 0

    def _new_version(self) -> OwnPath:
        return OwnPath(self.spark, self.location, VERSION_PREFIX)

    def _write_version(self, df: DataFrame, partition_by: str | None = None) -> OwnPath:
        version = self._new_version()
        writer = df.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)
        writer.parquet(version.path, partitionBy=partition_by)
        return version


class PublishedTable(Table):
    """A report or summary table that is fully replaced on each publish."""

    # Each instance retains this many of the versions it wrote, for active readers.
    VERSIONS_KEPT = 3

    def __init__(self, namespace: Namespace, name: str):
        super().__init__(namespace, name)
        self._own_versions: deque[OwnPath] = deque()

    def create(self, schema: StructType) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists():
            empty_version = self._new_version()
            files.make_folder(self.spark, empty_version.path)
            self.switch_to(empty_version, schema)

    def publish(self, df: DataFrame) -> None:
        """Replace the table's data with `df`, creating the table if it does not exist."""
        self.switch_to(self.write_draft(df), df.schema)

    def write_draft(self, df: DataFrame) -> OwnPath:
        """Write a draft version of the table that is not yet visible to readers."""
        return self._write_version(df)

    def switch_to(self, draft: OwnPath, schema: StructType) -> None:
        """Point the table at a completed draft, making it visible to readers."""
        location = _quote_sql_literal(draft.path)
        columns = _column_definitions(schema)
        if not self.exists():
            self.spark.sql(
                f"CREATE TABLE {self.full_name} ({columns}) USING parquet LOCATION {location}"
            )
        elif _column_definitions(self.spark.table(self.full_name).schema) == columns:
            self.spark.sql(f"ALTER TABLE {self.full_name} SET LOCATION {location}")
        else:
            draft.discard()
            raise SettingsError(
                f"Table {self.full_name} already exists with other columns"
            )
        self._own_versions.append(draft)
        if len(self._own_versions) > self.VERSIONS_KEPT:
            self._own_versions.popleft().discard()


class PartitionedTable(Table):
    """A large table where jobs read and write only the partitions they need."""

    def __init__(
        self, namespace: Namespace, name: str, schema: StructType, partition_column: str
    ):
        super().__init__(namespace, name)
        self.schema = schema
        self.partition_column = partition_column

    def create(self) -> None:
        """Create the table if it does not exist, preserving any existing rows."""
        files.make_folder(self.spark, self.location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.full_name} ({_column_definitions(self.schema)}) "
            f"USING parquet PARTITIONED BY ({self.partition_column}) "
            f"OPTIONS (maxRecordsPerFile {MAX_ROWS_PER_FILE}) LOCATION {_quote_sql_literal(self.location)}"
        )

    def read(self) -> DataFrame:
        """Read the table with its columns in schema order."""
        return super().read().select(*self.schema.names)

    def partition_values(self) -> set[str]:
        """Return the partition values registered in the catalog, as strings."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.full_name}").collect()
        return {self._value_of(row.partition) for row in rows}

    def arrange(self, df: DataFrame) -> DataFrame:
        """Rebalance rows across write tasks to produce evenly sized files."""
        return df.hint("rebalance", self.partition_column)

    def write_partitions(self, df: DataFrame) -> dict[str, OwnPath]:
        """Write one draft per partition, not yet visible to readers, without rebalancing `df`."""
        entries = self._write_version(df, self.partition_column).entries()
        prefix = f"{self.partition_column}="
        return {
            self._value_of(entry.name): entry
            for entry in entries
            if entry.name.startswith(prefix)
        }

    def _point_at(self, drafts: Mapping[str, OwnPath]) -> None:
        registered_values = self.partition_values()
        clauses, new_partitions = [], []
        for value, draft in drafts.items():
            partition = self._partition(value)
            location = f"LOCATION {_quote_sql_literal(draft.path)}"
            if value in registered_values:
                clauses.append(f"{partition} SET {location}")
            else:
                new_partitions.append(f"{partition} {location}")
        if new_partitions:
            clauses.append(f"ADD {' '.join(new_partitions)}")
        statements = (f"ALTER TABLE {self.full_name} {clause}" for clause in clauses)
        run_concurrently(
            self.spark, [partial(self.spark.sql, statement) for statement in statements]
        )

    def _partition(self, value: str) -> str:
        return f"PARTITION ({self.partition_column} = {_quote_sql_literal(value)})"

    def _value_of(self, dir_name: str) -> str:
        return unquote(dir_name.removeprefix(f"{self.partition_column}="))


class AppendOnlyTable(PartitionedTable):
    """A partitioned table written by appending files. Concurrent writers are not supported."""

    def create(self) -> None:
        """Create the table if it does not exist and register partitions already in its directory."""
        if self._has_versions() and not self.exists():
            raise SettingsError(
                f"{self.location} has rewritten partitions; only its own catalog knows which count"
            )
        super().create()
        self.recover_partitions()

    def append(self, df: DataFrame, as_arranged: bool = False) -> int:
        """Append `df` and return the number of rows written."""
        data_columns = [
            name for name in self.schema.names if name != self.partition_column
        ]
        df = df.select(*data_columns, self.partition_column)
        output_df = df if as_arranged else self.arrange(df)
        # Count rows in the write stage, where Spark counts each task only once despite retries.
        observation = Observation()
        # Jobs share attempt id 0 by default, so a job would also commit task output that an earlier
        # crashed job left in the table's temporary directory, duplicating those rows.
        attempt_id = secrets.randbits(30) + 1
        df.sparkSession.sql(
            f"INSERT INTO {self.full_name} "
            f"WITH ('mapreduce.job.application.attempt.id' = '{attempt_id}') SELECT * FROM {{rows}}",
            rows=output_df.observe(observation, F.count("*").alias("rows")),
        )
        return observation.get["rows"]

    def rewrite_partitions(
        self, values: Iterable[str], repartitioned_df: DataFrame
    ) -> None:
        """Rewrite the given existing partitions, emptying any with no rows in `repartitioned_df`.

        Each partition is swapped atomically. Its old files are retained for active readers.
        """
        drafts = self.write_partitions(repartitioned_df)
        # Dropping an emptied partition would let `recover_partitions` re-register its old files.
        for value in set(values) - drafts.keys():
            empty_version = self._new_version()
            files.make_folder(
                self.spark,
                join_path(empty_version.path, f"{self.partition_column}={value}"),
            )
            (drafts[value],) = empty_version.entries()
        self._point_at(drafts)

    def recover_partitions(self) -> set[str]:
        """Register partitions that a crashed job left unregistered; return all partition values."""
        names = files.entry_names(self.spark, self.location)
        prefix = f"{self.partition_column}="
        written_values = {
            self._value_of(name) for name in names if name.startswith(prefix)
        }
        registered_values = self.partition_values() if names else set()
        if written_values - registered_values:
            self.spark.catalog.recoverPartitions(self.full_name)
        return written_values | registered_values


class ReplaceableTable(PartitionedTable):
    """A partitioned table where each partition is added, replaced or dropped as a unit."""

    def __init__(
        self, namespace: Namespace, name: str, schema: StructType, partition_column: str
    ):
        super().__init__(namespace, name, schema, partition_column)
        self._own_drafts: dict[str, OwnPath] = {}

    def write_draft(self, df: DataFrame) -> OwnPath:
        """Write a draft of one partition, which is not visible to readers until attached."""
        return self._write_version(df)

    def attach(self, drafts: Mapping[str, OwnPath]) -> None:
        """Point the given partitions at completed drafts, replacing any earlier attempts."""
        self._point_at(drafts)
        self._discard_own_drafts(drafts)
        self._own_drafts.update(drafts)

    def replace_partitions(self, df: DataFrame) -> set[str]:
        """Replace only the partitions present in `df` and return their values."""
        drafts = self.write_partitions(self.arrange(df.to(self.schema)))
        self._point_at(drafts)
        self._own_drafts.update(drafts)
        return set(drafts)

    def drop_partitions(self, values: Iterable[str]) -> None:
        """Drop the given partitions, deleting their files only if this run wrote them."""
        if values_to_drop := list(values):
            partitions = ", ".join(map(self._partition, values_to_drop))
            self.spark.sql(f"ALTER TABLE {self.full_name} DROP IF EXISTS {partitions}")
            self._discard_own_drafts(values_to_drop)

    def _discard_own_drafts(self, values: Iterable[str]) -> None:
        for value in values:
            if draft := self._own_drafts.pop(value, None):
                draft.discard()
