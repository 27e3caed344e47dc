"""Compare Spark's results with DuckDB's."""

import math
from collections.abc import Sequence
from pathlib import Path

import duckdb
import pyarrow

from ridemill.sources import dataset


def run_sql(
    sql: str, data_dir: str, tables: Sequence[str] = dataset.TABLES
) -> pyarrow.Table:
    """Run SQL in DuckDB with the tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(dataset.path(data_dir, name))
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
        return pyarrow.table(connection.sql(sql))


def _sort_key(value: object) -> tuple:
    if value is None:
        return (0, 0)
    if isinstance(value, float):
        return (1, 0) if math.isnan(value) else (2, float(f"{value:.9g}"))
    return (2, value)


def _sorted_rows(table: pyarrow.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [_sort_key(value) for value in row])


def _same(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_tables_equal(actual: pyarrow.Table, expected: pyarrow.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for left, right in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_same, left, right)), f"{left} != {right}"
