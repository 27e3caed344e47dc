"""Compact, mergeable sketches of large sets of values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers take at most 16 KB and give a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def distinct_sketch(column: Column | str) -> Column:
    """Aggregate a column into a HyperLogLog sketch for approximate distinct counts."""
    return F.hll_sketch_agg(column, HLL_LG_CONFIG_K)
