"""Builders for synthetic test rows. Each starts from a default valid trip and applies overrides."""

import itertools
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from ridemill.schemas import (
    DELIVERY_SCHEMA,
    FACT_SCHEMA,
    MEASURES,
    STAGING_SCHEMA,
    ZONE_RENAMES,
)

PICKUP_TIME = datetime(2026, 1, 5, 8)

RAW_SCHEMA = StructType(
    [
        StructField(
            field.name, IntegerType() if field.name in ZONE_RENAMES else field.dataType
        )
        for field in DELIVERY_SCHEMA
    ]
)
TEXT_SCHEMA = StructType(
    [StructField(name, StringType()) for name in DELIVERY_SCHEMA.names]
)

_keys = itertools.count(1000)


def raw_trip(pickup: datetime = PICKUP_TIME, minutes: float = 30, **overrides) -> dict:
    return {
        "hvfhs_license_num": "RH0101",
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(minutes=minutes),
        "PULocationID": 10,
        "DOLocationID": 20,
        "trip_miles": 5.0,
        "tips": 2.0,
        "driver_pay": 20.0,
    } | overrides


def raw_trips(count: int, first: int = 0) -> list[dict]:
    """Return distinct valid trips with pickup times seven hours apart."""
    return [
        raw_trip(PICKUP_TIME + timedelta(hours=7 * index))
        for index in range(first, first + count)
    ]


def text_trip(**overrides) -> dict:
    return {name: str(value) for name, value in raw_trip().items()} | overrides


def fact_trip(
    pickup: datetime = PICKUP_TIME,
    minutes: float = 30,
    route: tuple[int, int] = (10, 20),
    **overrides
) -> dict:
    trip = {
        "trip_key": next(_keys),
        "hvfhs_license_num": "RH0101",
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(minutes=minutes),
        "pu_location_id": route[0],
        "do_location_id": route[1],
        "trip_miles": 5,
        "tips": 2,
        "driver_pay": 20,
        "trip_duration_minutes": minutes,
        "pickup_date": pickup.date(),
        "pickup_hour": pickup.hour,
        "ingested_at": datetime(2026, 1, 6, 6),
    } | overrides
    measures = {name: trip[name] for name in MEASURES if trip[name] is not None}
    return trip | {
        name: round(Decimal(str(value)), 2) for name, value in measures.items()
    }


def staged_trip(
    batch: str, loaded_at: datetime = datetime(2026, 1, 8), **overrides
) -> dict:
    return fact_trip(**overrides) | {"load_batch_id": batch, "loaded_at": loaded_at}


def to_arrow_table(rows: Iterable[dict], schema: StructType) -> pyarrow.Table:
    return pyarrow.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = RAW_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def create_fact_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, FACT_SCHEMA)


def create_staging_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return create_df(spark, rows, STAGING_SCHEMA)


def write_file(
    path: Path, rows: Iterable[dict], schema: StructType = RAW_SCHEMA, **options
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pyarrow.parquet.write_table(to_arrow_table(rows, schema), path, **options)
    return str(path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect rows in Spark's output order as tuples, or as scalars for a single column."""
    rows: Sequence[tuple] = (df.select(*columns) if columns else df).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]
