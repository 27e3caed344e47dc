"""Read incoming Parquet files as a stream and process them in micro-batches."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import TypeVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ridemill.errors import SourceError
from ridemill.operators.cleaning import conform_delivery
from ridemill.operators.lineage import checkpoint
from ridemill.schemas import AMOUNTS, DELIVERY_SCHEMA
from ridemill.session import run_concurrently
from ridemill.sources.deliveries import read_delivery
from ridemill.sources.files import join_path, escape_glob, path_exists

Prepared = TypeVar("Prepared")

# Columns holding each row's source file path and its row index within that file.
FILE, POSITION = ORIGIN = ("origin_file", "origin_position")

FILES_PER_BATCH = 10_000

# By default Spark skips files that are a week older than the newest one it has seen.
MAX_FILE_AGE = "36500d"


def watch_folder(
    spark: SparkSession,
    folder: str,
    schema: StructType = DELIVERY_SCHEMA,
    only: Sequence[str] = (),
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new files from `folder`, optionally limited to the entries in `only`.

    Each row includes the `ORIGIN` columns, which `read_batch` uses to validate the source files.
    """
    if invalid_names := [name for name in only if not re.fullmatch(r"[\w .=-]+", name)]:
        raise SourceError(
            f"Cannot stream entries with special characters: {invalid_names}"
        )
    for path in [join_path(folder, name) for name in only] or [folder]:
        if not path_exists(spark, path):
            raise SourceError(f"Source {path} does not exist")
    pattern = join_path(folder, "{" + ",".join(only) + "}") if only else str(folder)
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    origin_cols = {
        FILE: F.col("_metadata.file_path"),
        POSITION: F.col("_metadata.row_index"),
    }
    return reader.parquet(pattern).withColumns(origin_cols)


def _require_columns(spark: SparkSession, file: str, names: Sequence[str]) -> None:
    path = unquote(file)
    file_columns = {
        name.lower() for name in read_delivery(spark, escape_glob(path)).columns
    }
    if missing_columns := [name for name in names if name.lower() not in file_columns]:
        raise SourceError(
            f"{path} lacks required columns: {', '.join(missing_columns)}"
        )


def read_batch(
    batch_df: DataFrame, prepare: Callable[[DataFrame], Prepared]
) -> Prepared:
    """Run `prepare` on a micro-batch and validate its source files.

    `prepare` must make one pass over the batch and be safe to rerun.

    A stream reads missing columns as nulls, so a file's footer is checked if its first row has a
    null in a required column. A missing column raises `SourceError`, failing the batch until the
    file is replaced. Spark reads files twice if a name in the batch contains a glob character
    such as `[`; in that case `prepare` is rerun on the deduplicated rows.
    """
    if FILE not in batch_df.columns:
        return prepare(batch_df)
    spark = batch_df.sparkSession
    observation = Observation()
    required = batch_df.drop(*AMOUNTS, *ORIGIN).columns
    null_summary = F.concat_ws(
        " ", FILE, *(F.when(F.isnull(name), name) for name in required)
    )
    first_rows = F.array_join(
        F.collect_list(F.when(F.col(POSITION) == 0, null_summary)), "\n"
    )
    result = prepare(
        batch_df.observe(observation, first_rows.alias("first_rows")).drop(*ORIGIN)
    )

    file_reads = [line.split(" ") for line in observation.get["first_rows"].split("\n")]
    nulls_by_file = {file: names for file, *names in file_reads}
    checks = (
        partial(_require_columns, spark, *item)
        for item in nulls_by_file.items()
        if item[1]
    )
    run_concurrently(spark, checks)
    if len(file_reads) > len(nulls_by_file):
        return prepare(checkpoint(batch_df.dropDuplicates(list(ORIGIN)).drop(*ORIGIN)))
    return result


def land_delivery(delivery_df: DataFrame, folder: str) -> None:
    """Conform a delivery to the streaming schema and append it to a watched directory."""
    conform_delivery(delivery_df).write.mode("append").parquet(str(folder))


@dataclass(frozen=True)
class Schedule:
    """Checkpoint location and trigger interval for a streaming query.

    If `poll_every` (e.g. "1 minute") is unset, the query processes all available files and then
    stops. Restarting with the same `checkpoint` resumes where it left off.
    """

    checkpoint: str
    poll_every: str | None = None

    def start(
        self,
        df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls `handler` with each micro-batch and its id.

        A failed batch is replayed on restart.
        """
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(handler)
            .trigger(**trigger)
        )
        return writer.option("checkpointLocation", str(self.checkpoint)).start()
