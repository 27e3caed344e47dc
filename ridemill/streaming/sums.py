"""Additive aggregates that are updated per batch and recoverable from their files alone."""

from collections import deque
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemill.sources import files
from ridemill.sources.deliveries import read_with_schema
from ridemill.sources.files import OwnPath, join_path
from ridemill.sources.literals import create_small_df


class RunningSums:
    """Running sums per key, with one snapshot per batch in a directory prefixed by the batch ID.

    Each batch builds on the latest complete snapshot before it, so replays are idempotent.
    """

    def __init__(self, state_dir: str, aggregates_df: DataFrame, keys: Sequence[str]):
        self._spark = aggregates_df.sparkSession
        self._schema = aggregates_df.schema.toNullable()
        self._folder, self._keys = state_dir, keys
        self._own_steps: deque[OwnPath] = deque()
        files.make_folder(self._spark, state_dir)

    def latest(self, before: int | None = None) -> tuple[int, DataFrame]:
        """Return the batch ID and sums of the latest complete snapshot.

        If `before` is given, only lower batch IDs are considered. If no snapshot qualifies, return
        -1 and an empty DataFrame.
        """
        names = files.entry_names(self._spark, self._folder)
        for batch_id, name in sorted(
            ((int(n.partition("-")[0]), n) for n in names), reverse=True
        ):
            path = files.escape_glob(join_path(self._folder, name))
            if before is None or batch_id < before:
                if files.path_exists(self._spark, join_path(path, "_complete*")):
                    return batch_id, read_with_schema(self._spark, path, self._schema)
        return -1, create_small_df(self._spark, [], self._schema)

    def add(self, batch_id: int, aggregates_df: DataFrame) -> DataFrame:
        """Add `aggregates_df` to the sums before this batch, then write and return the result."""
        measures = (field for field in self._schema if field.name not in self._keys)
        sum_exprs = [
            F.sum(field.name).cast(field.dataType).alias(field.name)
            for field in measures
        ]
        sums_df = (
            self.latest(batch_id)[1]
            .unionByName(aggregates_df)
            .groupBy(*self._keys)
            .agg(*sum_exprs)
        )
        snapshot = OwnPath(self._spark, self._folder, f"{batch_id}-")
        sums_df.write.parquet(snapshot.path)
        OwnPath(self._spark, snapshot.path, "_complete").touch()
        self._own_steps.append(snapshot)
        # Replaying this batch requires the previous snapshot, but nothing older.
        if len(self._own_steps) > 2:
            self._own_steps.popleft().discard()
        return read_with_schema(self._spark, snapshot.path, self._schema)
