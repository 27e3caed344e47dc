"""Load a large delivery in batches to minimise reprocessing after a restart."""

import math
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from ridemill.errors import SettingsError
from ridemill.operators.layout import row_count_and_days_aggs
from ridemill.plans.load import (
    LoadReport,
    StagedBatch,
    merge_batch,
    deterministic_batch_id,
)
from ridemill.plans.row_batches import RowBatches
from ridemill.schemas import build_schema
from ridemill.sources.catalog import AppendOnlyTable, validate_identifier
from ridemill.sources.deliveries import number_rows, read_delivery
from ridemill.sources.literals import create_small_df
from ridemill.sources.warehouse import Warehouse

PROGRESS_SCHEMA = build_schema(
    load_name=StringType(),
    batch_id=StringType(),
    rows_read=LongType(),
    rows_kept=LongType(),
    rows_inserted=LongType(),
)


class ResumableLoad:
    """A named load of one delivery that persists all its progress in tables.

    All batches are staged in one pass over the delivery, then merged sequentially. Rerunning with
    the same name, files and batch count resumes the load: finished batches are skipped, and
    already staged batches are merged from staging without rereading the delivery's rows.
    """

    def __init__(self, warehouse: Warehouse, path: str, name: str, batches: int):
        if batches < 1:
            raise SettingsError("A load needs at least one batch")
        self._warehouse = warehouse
        self._name = validate_identifier(name)
        source = number_rows(read_delivery(warehouse.spark, path))
        self._batches = RowBatches(
            source, max(math.ceil(source.row_count / batches), 1)
        )
        # Truncate the prefix so that ids remain plain batch ids once the number is appended.
        self._id_prefix = deterministic_batch_id(name, source.digest, batches)[:24]
        self._progress = AppendOnlyTable(
            warehouse.namespace,
            f"{warehouse.fact.name}_loads",
            PROGRESS_SCHEMA,
            "load_name",
        )

    def run(
        self, should_stop: Callable[[int], bool] = lambda index: False
    ) -> list[LoadReport]:
        """Process the pending batches and return a report for each one merged by this call.

        `should_stop` is called with the zero-based index of each staged batch before it is
        merged into the fact table, so a load can stop gracefully at a deadline.
        """
        self._warehouse.require_tables()
        self._progress.create()
        finished_ids = {row.batch_id for row in self.finished_batches().collect()}
        reports = []
        batch_numbers = {
            f"{self._id_prefix}{batch_no}": batch_no
            for batch_no in self._batches.numbers
        }
        pending_ids = [
            batch_id for batch_id in batch_numbers if batch_id not in finished_ids
        ]
        staging = self._warehouse.staging
        first_invalid = self._stage(
            {
                batch_id: batch_numbers[batch_id]
                for batch_id in staging.lacks(pending_ids)
            }
        )
        for batch_id in pending_ids:
            batch_no = batch_numbers[batch_id]
            if batch_no == first_invalid:
                self._batches.refuse(batch_no)
            if should_stop(batch_no - 1):
                break
            batch_stats = staging.read(batch_id).agg(*row_count_and_days_aggs()).first()
            batch = StagedBatch(
                batch_id, self._batches.rows_read(batch_no), *batch_stats
            )
            reports.append(merge_batch(self._warehouse, batch))
            self._record(reports[-1])
        return reports

    def finished_batches(self) -> DataFrame:
        """Return the persisted counters of this load's merged batches across all its runs."""
        return self._progress.read().filter(F.col("load_name") == self._name)

    def _stage(self, batch_numbers: dict[str, int]) -> int | None:
        """Stage the batches preceding the first that violates a constraint; return its number."""
        if not batch_numbers:
            return None
        audit = Observation()
        staging = self._warehouse.staging
        trips = self._batches.storable_trips(
            F.col("batch_no").isin(*batch_numbers.values()), audit
        )
        batch_id = F.concat(F.lit(self._id_prefix), "batch_no")
        drafts = staging.write_drafts(
            trips.withColumn("batch", batch_id).drop("batch_no"), None
        )
        first_invalid = audit.get["first_faulty"]
        for rejected_id in [
            draft_id for draft_id in drafts if batch_numbers[draft_id] >= first_invalid
        ]:
            drafts.pop(rejected_id).discard()
        staging.table.attach(drafts)
        return first_invalid

    def _record(self, report: LoadReport) -> None:
        entry = {"load_name": self._name, **asdict(report)}
        with self._progress.lock():
            self._progress.append(
                create_small_df(self._warehouse.spark, [entry], PROGRESS_SCHEMA)
            )
