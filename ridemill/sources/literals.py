"""Pass small driver-side values to Spark, such as counters, file names and model parameters."""

import json
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from `rows`, keeping only the fields in `schema`.

    Using Arrow gives Spark a relation of known size that can be read without a Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = list(rows)
    columns = {name: [record[name] for record in records] for name in struct_type.names}
    return spark.createDataFrame(pyarrow.table(columns), struct_type)


def array_literal(values: np.ndarray) -> Column:
    """Convert a vector or matrix to one literal, avoiding the per-element JVM calls of `lit`."""
    ddl_type = "array<" * values.ndim + "double" + ">" * values.ndim
    return F.from_json(F.lit(json.dumps(values.tolist())), ddl_type)
