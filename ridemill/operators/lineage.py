"""Checkpoint intermediate results to survive executor loss, and broadcast them only if small."""

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ridemill.sources.scratch import new_scratch_path, get_shared_folder

MAX_BROADCAST_BYTES = 64 << 20

# A join's hash table uses one slot per value, plus about three slots of overhead per row.
SLOT_BYTES = 8
SLOTS_PER_ROW = 3


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows`, by default to the cluster's shared folder."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_to_parquet(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` as Parquet so that later reads of wide rows can prune columns."""
    path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def checkpoint_and_aggregate(
    rows: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Checkpoint `rows` and compute `aggregates` in the same pass."""
    observation = Observation()
    named_aggs = {f"measure_{index}": agg for index, agg in enumerate(aggregates)}
    checkpointed = checkpoint(
        rows.observe(
            observation, *(agg.alias(name) for name, agg in named_aggs.items())
        )
    )
    metrics = observation.get
    return checkpointed, [metrics[name] for name in named_aggs]


def checkpoint_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and count them in the same pass."""
    checkpointed, (row_count,) = checkpoint_and_aggregate(rows, F.count("*"))
    return checkpointed, row_count


def _variable_length_bytes(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        size = F.octet_length(column)
    elif isinstance(data_type, ArrayType):
        size = F.aggregate(
            column,
            F.lit(SLOT_BYTES).cast("long"),
            lambda acc, x: acc
            + SLOT_BYTES
            + _variable_length_bytes(x, data_type.elementType),
        )
    elif isinstance(data_type, StructType):
        size = sum(
            SLOT_BYTES + _variable_length_bytes(column[f.name], f.dataType)
            for f in data_type
        )
    else:
        return F.lit(0)
    return F.coalesce(size.cast("long"), F.lit(0))


def sum_variable_bytes(rows: DataFrame) -> Column:
    """Return an aggregate that sums the bytes in string, binary, array and struct columns."""
    row_bytes = sum(
        _variable_length_bytes(F.col(field.name), field.dataType)
        for field in rows.schema
    )
    return F.coalesce(F.sum(row_bytes), F.lit(0))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for `rows`. Files are listed but not opened."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(rows: DataFrame, row_count: int, variable_bytes: int = 0) -> bool:
    """Return whether `rows` fit the broadcast limit, given their count and `sum_variable_bytes`."""
    slots = row_count * (SLOTS_PER_ROW + len(rows.columns))
    return slots * SLOT_BYTES + variable_bytes <= MAX_BROADCAST_BYTES


def max_broadcast_rows(column_count: int) -> int:
    """Return how many rows of `column_count` fixed-width columns fit the broadcast limit."""
    return MAX_BROADCAST_BYTES // ((SLOTS_PER_ROW + column_count) * SLOT_BYTES)


def broadcast_if_small(
    rows: DataFrame, row_count: int, variable_bytes: int = 0
) -> DataFrame:
    """Hint a broadcast join if the measured size allows it, and a sort-merge join otherwise.

    Broadcasting avoids shuffling the other side. Above `MAX_BROADCAST_BYTES` both sides are
    shuffled, and adaptive query execution splits skewed partitions.
    """
    return rows.hint(
        "broadcast" if fits_broadcast(rows, row_count, variable_bytes) else "merge"
    )


def prepare_lookup_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Like `prepare_lookup`, but also return the row count."""
    checkpointed, size_metrics = checkpoint_and_aggregate(
        rows, F.count("*"), sum_variable_bytes(rows)
    )
    return broadcast_if_small(checkpointed, *size_metrics), size_metrics[0]


def prepare_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint and measure the smaller side of a join, and mark it for broadcast if it fits."""
    return prepare_lookup_with_count(rows)[0]
