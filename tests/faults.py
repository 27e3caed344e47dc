"""Helpers for injecting failures into jobs and counting the rows they read."""

from collections.abc import Callable

from pyspark import Accumulator
from pyspark.sql import DataFrame


def fail(*arguments, **kwargs):
    raise RuntimeError("made to fail")


def with_read_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return the same rows and an accumulator that counts them each time they are read."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def patch_read_counter(
    monkeypatch, target: object, method_name: str
) -> Callable[[], int]:
    """Patch a method and return a function giving the total rows read so far from its results."""
    original = getattr(target, method_name)
    counters = []

    def counting_wrapper(*arguments, **kwargs) -> DataFrame:
        df, rows_read = with_read_counter(original(*arguments, **kwargs))
        counters.append(rows_read)
        return df

    monkeypatch.setattr(target, method_name, counting_wrapper)
    return lambda: sum(counter.value for counter in counters)
