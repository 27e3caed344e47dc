"""Apply vectorized functions to a DataFrame's text column in blocks of about 2 MB."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridemill.llm import ragged
from ridemill.sources.shipping import ship_package

# Vectorized operations need tens of bytes of working memory per byte of text.
BLOCK_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


def to_valid_utf8(col_name: str) -> Column:
    """Convert a column to valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(col_name).cast("string")), F.lit(""))


def iter_block_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices covering at most `BLOCK_BYTES` each; an oversized text gets its own slice."""
    offsets = ragged.lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop_within_limit = (
            int(np.searchsorted(offsets, offsets[start] + BLOCK_BYTES, "right")) - 1
        )
        stop = max(stop_within_limit, start + 1)
        yield slice(start, stop)
        start = stop


def split_batches(batches: Iterable[pa.RecordBatch], text_col: str) -> Batches:
    """Split record batches into blocks by applying `iter_block_slices` to `text_col`."""
    for batch in batches:
        for block_slice in iter_block_slices(batch[text_col]):
            yield batch[block_slice]


def map_text_blocks(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    text_col: str,
    result_type: str,
) -> Column:
    """Apply `func` to each block of texts in an Arrow UDF. It must return one value per text."""
    ship_package(spark)

    @F.arrow_udf(result_type)
    def process_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block_slice in iter_block_slices(texts):
                yield func(texts[block_slice])

    return process_blocks(to_valid_utf8(text_col))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Ship this package to the executors and apply `func` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def records(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def flatten_struct_with_id(df: DataFrame, id_col: str, struct_col: Column) -> DataFrame:
    """Select the id column and expand the fields of `struct_col` into top-level columns."""
    nested_df = df.select(F.col(id_col).alias("id"), struct_col.alias("found"))
    return nested_df.select(F.col("id").alias(id_col), "found.*")
