"""Load deliveries, quarantining invalid rows instead of dropping them or failing the load."""

from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField

from ridemill.functions.rules import (
    cleaning_rules,
    first_violation,
    storage_constraints,
)
from ridemill.operators.cleaning import (
    to_delivery_schema,
    parse_delivery,
    select_trip_columns,
)
from ridemill.plans.load import LoadReport, merge_batch, new_batch_id, stage_batch
from ridemill.schemas import DELIVERY_SCHEMA, ZONE_RENAMES, build_schema
from ridemill.session import run_concurrently
from ridemill.sources.catalog import ReplaceableTable, validate_identifier
from ridemill.sources.warehouse import Warehouse

QUARANTINE_SCHEMA = build_schema(
    StructField("source", StringType()),
    StructField("reason", StringType()),
    *(
        StructField(ZONE_RENAMES.get(field.name, field.name), field.dataType)
        for field in DELIVERY_SCHEMA
    ),
    delivered=MapType(StringType(), StringType()),
)


def quarantine_table(warehouse: Warehouse) -> ReplaceableTable:
    """Return the table of a fact table's rejected rows, with their parsed, unrounded values.

    `delivered` maps each trip column to its raw text, because parsing turns a value such as
    `3,75` into null and cannot represent a zone id beyond 64 bits.
    """
    name = f"{warehouse.fact.name}_quarantine"
    return ReplaceableTable(warehouse.namespace, name, QUARANTINE_SCHEMA, "source")


def rejection_reason() -> Column:
    """Return the first cleaning rule or storage constraint that a parsed row violates, or null."""
    return first_violation(cleaning_rules() | storage_constraints())


def _parse_with_raw_text(delivery: DataFrame) -> DataFrame:
    raw_values = F.array(
        *(F.col(name).cast("string") for name in DELIVERY_SCHEMA.names)
    )
    raw_by_column = F.map_from_arrays(F.lit(DELIVERY_SCHEMA.names), raw_values)
    rows = select_trip_columns(delivery).withColumn("delivered", raw_by_column)
    return parse_delivery(rows, "delivered")


def load_with_quarantine(
    warehouse: Warehouse, deliveries: Mapping[str, DataFrame]
) -> LoadReport:
    """Quarantine the rejected rows of named deliveries and load the valid rows as one batch.

    In the report, `rows_read` minus `rows_kept` is the number of quarantined rows. Reloading a
    delivery overwrites its quarantined rows instead of duplicating them.
    """
    warehouse.require_tables()
    parsed = (
        _parse_with_raw_text(delivery).withColumn(
            "source", F.lit(validate_identifier(name))
        )
        for name, delivery in deliveries.items()
    )
    checked = reduce(DataFrame.unionByName, parsed).withColumn(
        "reason", rejection_reason()
    )

    def quarantine_rejected_rows() -> None:
        quarantine = quarantine_table(warehouse)
        with quarantine.lock():
            quarantine.create()
            sources_with_rejects = quarantine.replace_partitions(
                checked.filter(F.isnotnull("reason"))
            )
            quarantine.drop_partitions(deliveries.keys() - sources_with_rejects)

    def load_valid_rows() -> LoadReport:
        read_metrics = Observation()
        accepted = checked.observe(read_metrics, F.count("*").alias("rows")).filter(
            F.isnull("reason")
        )
        # Stage without a shuffle so that the observed count stays exact when tasks are retried.
        batch = stage_batch(warehouse, to_delivery_schema(accepted), new_batch_id())
        return merge_batch(
            warehouse, replace(batch, rows_read=read_metrics.get["rows"])
        )

    return run_concurrently(
        warehouse.spark, [load_valid_rows, quarantine_rejected_rows]
    )[0]
