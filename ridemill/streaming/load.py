"""Load trips continuously as raw files arrive."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridemill.errors import SourceError
from ridemill.plans.load import (
    LoadReport,
    merge_batch,
    deterministic_batch_id,
    stage_batch,
)
from ridemill.sources.warehouse import Warehouse
from ridemill.streaming.files import Schedule, read_batch


def stream_load(
    raw_df: DataFrame,
    warehouse: Warehouse,
    config: Schedule,
    on_batch: Callable[[LoadReport], None] = lambda report: None,
    load_time: datetime | None = None,
) -> StreamingQuery:
    """Start a streaming load of raw rows. Batch metrics are logged and passed to `on_batch`.

    Each micro-batch runs as a regular load and is deduplicated against the fact table, so the
    stream is stateless, duplicates are detected however late they arrive, and replays are
    idempotent. A constraint violation or a file missing a required column fails the stream before
    the batch is inserted. `load_time` defaults to each batch's processing time.
    """
    warehouse.require_tables()

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        batch_id = deterministic_batch_id(str(config.checkpoint), batch_number)
        try:
            staged_batch = read_batch(
                batch_df, partial(stage_batch, warehouse, batch_id=batch_id)
            )
        except SourceError:
            warehouse.staging.remove([batch_id])
            raise
        on_batch(merge_batch(warehouse, staged_batch, load_time))

    return config.start(raw_df, process_batch)
