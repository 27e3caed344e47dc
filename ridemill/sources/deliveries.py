"""Read and inspect raw deliveries: Parquet files, directories or glob patterns with any schema."""

from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyarrow import parquet
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from ridemill.errors import SettingsError, SourceError
from ridemill.functions.parsing import parse_measure, parse_time, parse_zone
from ridemill.operators.lineage import (
    checkpoint_and_aggregate,
    broadcast_if_small,
    sum_variable_bytes,
)
from ridemill.operators.ranking import with_exclusive_prefix_sum
from ridemill.schemas import AMOUNTS, TIMES, ZONE_RENAMES
from ridemill.sources.files import escape_glob
from ridemill.sources.shipping import ship_package
from ridemill.sources.stores import Stores

PARSERS = {
    **dict.fromkeys(TIMES, parse_time),
    **dict.fromkeys(map(str.lower, ZONE_RENAMES), parse_zone),
    **dict.fromkeys(("trip_miles", *AMOUNTS), parse_measure),
}

FOOTER_FIELDS = pa.struct(
    {"row_groups": pa.int64(), "columns": pa.list_(pa.string()), "layout": pa.string()}
)

# Default, minimum and maximum number of rows in a preview.
PREVIEW_ROWS = 15
MIN_PREVIEW_ROWS = 5
MAX_PREVIEW_ROWS = 50


@contextmanager
def reading(path: str) -> Iterator[None]:
    """Re-raise Spark errors for a missing or unreadable `path` as `SourceError`."""
    try:
        yield
    except (PySparkException, Py4JJavaError) as error:
        if (
            isinstance(error, PySparkException)
            and error.getCondition() == "PATH_NOT_FOUND"
        ):
            raise SourceError(f"Source {path} does not exist") from error
        cause = (
            error.java_exception.getMessage()
            if isinstance(error, Py4JJavaError)
            else error
        )
        reason = str(cause).partition("\n")[0]
        raise SourceError(
            f"Source {path} cannot be read as Parquet: {reason}"
        ) from error


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the `path` and partition columns of each file without opening it."""
    with reading(path):
        files_df = spark.read.format("binaryFile").load(str(path))
    return files_df.drop("content", "length", "modificationTime")


def _describe_file(stores: Stores, path: str) -> dict | None:
    fs, fs_path = stores.locate(path)
    try:
        footer = parquet.read_metadata(fs_path, filesystem=fs)
    except pa.ArrowInvalid:
        return None
    schema = footer.schema.to_arrow_schema()
    schema_string = ",".join(f"{field.name} {field.type}" for field in schema)
    return {
        "row_groups": footer.num_row_groups,
        "columns": schema.names,
        "layout": schema_string,
    }


def read_footers(files_df: DataFrame) -> DataFrame:
    """Add Parquet footer metadata to `list_files` output: `row_groups`, `columns` and `layout`.

    Each task reads its footers concurrently. All three columns are null for non-Parquet files,
    which are left for Spark's reader to report.
    """
    ship_package(files_df.sparkSession)
    describe_file = partial(_describe_file, Stores.of(files_df.sparkSession))

    def append_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor() as pool:
            for batch in batches:
                footers = list(pool.map(describe_file, batch["path"].to_pylist()))
                yield batch.append_column("footer", pa.array(footers, FOOTER_FIELDS))

    footer_type = StructType.fromDDL(
        "row_groups long, columns array<string>, layout string"
    )
    schema = StructType([*files_df.schema, StructField("footer", footer_type)])
    return files_df.mapInArrow(append_footers, schema).select(
        *files_df.columns, "footer.*"
    )


def _read_grouped_by_schema(spark: SparkSession, path: str) -> DataFrame:
    footers_df = read_footers(list_files(spark, path).select("path"))
    paths_by_schema = defaultdict(list)
    for file_path, schema_string in footers_df.select(
        "path", "layout"
    ).toLocalIterator():
        paths_by_schema[schema_string].append(escape_glob(file_path))
    dfs = [
        spark.read.parquet(*paths)
        for paths in sorted(paths_by_schema.values(), key=min)
    ]
    types_by_column = defaultdict(set)
    for field in (field for df in dfs for field in df.schema):
        types_by_column[field.name.lower()].add(field.dataType)

    def conform_column(field: StructField) -> Column:
        name = field.name.lower()
        column = F.col(f"`{field.name}`")
        if len(types_by_column[name]) == 1:
            return column
        parse = PARSERS.get(name)
        return (
            parse(column, field.dataType) if parse else column.cast("string")
        ).alias(field.name)

    # The hidden `_metadata` column is unavailable after a union, so select it explicitly.
    dfs = [df.select(*map(conform_column, df.schema), "_metadata") for df in dfs]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def read_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Read a delivery, merging the schemas of all its files.

    Without schema merging, one older file with no amount columns could hide tips for every row.
    If column types conflict, files are read in groups by schema and the conflicting columns are
    parsed with the same rules as a load.
    """
    with reading(path):
        try:
            return spark.read.option("mergeSchema", True).parquet(str(path))
        except (PySparkException, Py4JJavaError) as error:
            if "CANNOT_MERGE" not in str(error):
                raise
        return _read_grouped_by_schema(spark, path)


def read_with_schema(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with an explicit schema, avoiding a schema inference job."""
    with reading(path):
        return spark.read.schema(schema).parquet(str(path)).select(*schema.names)


def filter_by_file_range(df: DataFrame, first_path: str, last_path: str) -> DataFrame:
    """Filter to an inclusive range of `inputFiles` paths. Other files are not opened."""
    return df.filter(
        F.col("_metadata.file_path").between(
            _normalise_file_uri(first_path), _normalise_file_uri(last_path)
        )
    )


def _normalise_file_uri(uri: str) -> str:
    """Convert the `scheme:///` prefix from `inputFiles` to the `scheme:/` used by `_metadata`."""
    return uri.replace(":///", ":/", 1)


def preview(df: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first rows of a delivery, ordered by file path and row index.

    Starts with the first file and widens the file range only until it contains enough rows.
    """
    if not MIN_PREVIEW_ROWS <= num_rows <= MAX_PREVIEW_ROWS:
        raise SettingsError(
            f"A preview shows {MIN_PREVIEW_ROWS} to {MAX_PREVIEW_ROWS} rows"
        )
    paths = sorted(df.inputFiles())
    source_df, num_files = df, 1
    while num_files < len(paths):
        candidate_df = filter_by_file_range(df, paths[0], paths[num_files - 1])
        if candidate_df.limit(num_rows).count() == num_rows:
            source_df = candidate_df
            break
        num_files *= 8
    row_index = F.col("_metadata.row_index")
    ordered_df = source_df.filter(row_index < num_rows).orderBy(
        "_metadata.file_path", row_index
    )
    return ordered_df.limit(num_rows).drop("_metadata")


@dataclass(frozen=True)
class NumberedRows:
    """Delivery `rows` with a zero-based `position`, and a `digest` of file paths and row counts."""

    rows: DataFrame
    row_count: int
    digest: int | None


def number_rows(df: DataFrame) -> NumberedRows:
    """Assign each row a global position, ordered by file path and row index.

    Offsets are computed from per-file row counts, which avoids sorting the rows themselves.
    """
    origin_cols = {
        "file": F.col("_metadata.file_path"),
        "position": F.col("_metadata.row_index"),
    }
    rows_df = df.withColumns(origin_cols)
    files_df = rows_df.groupBy("file").count()
    files_df, (row_count, digest, *size_stats) = checkpoint_and_aggregate(
        files_df,
        F.sum("count"),
        F.bit_xor(F.xxhash64("file", "count")),
        F.count("*"),
        sum_variable_bytes(files_df),
    )
    files_df = with_exclusive_prefix_sum(
        files_df, size_stats[0], "file", F.col("count"), "rows_before"
    )
    joined_df = rows_df.drop("rows_before").join(
        broadcast_if_small(files_df.drop("count"), *size_stats), "file"
    )
    numbered_df = joined_df.withColumn(
        "position", F.col("position") + F.col("rows_before")
    )
    return NumberedRows(numbered_df, row_count or 0, digest)
